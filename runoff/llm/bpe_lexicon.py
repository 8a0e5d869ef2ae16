"""Byte-level BPE with a lexicon of frequent words.

The corpus' frequent words and their ids are compiled into a minimal acyclic
transducer: words share prefixes and suffixes, and the numbers summed along a
word's path point to its ids. Tasks map the file into memory, so the Python
workers of a machine share its pages. Words outside the lexicon are merged
exactly by the tokenizer's rules.
"""

from __future__ import annotations

import hashlib
import heapq
import io
import json
from collections import Counter
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runoff.llm.shared import Scratch, field, text_of

#: How byte-level tokenizers split a text into words. Characters that Unicode added since 2024 may fall
#: into another class than in older tokenizer builds.
WORDS = regex.compile(
    r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Characters of documents that are encoded and returned at a time, and words that a Python worker remembers.
#: Its memory follows from these.
SLICE_CHARS, REMEMBERED = 500_000, 400_000
#: Longer words are never put into the lexicon.
LEXICON_WORD_BYTES = 48
#: Stands for the rank and id of neighbours that no rule joins.
NO_RULE = (1 << 60, -1)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in own)
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Rules of a byte-level BPE tokenizer: merges, ids and added tokens."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, symbols = spec["model"], byte_symbols()
        if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE without a normalizer is supported")
        vocab = model["vocab"]
        self.byte_ids = [0] * 256
        for symbol, byte in symbols.items():
            self.byte_ids[byte] = vocab[symbol]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if self.added else None
        self.token_bytes = {i: bytes(symbols[c] for c in token) for token, i in vocab.items() if token not in self.added}
        self.token_bytes |= {i: content.encode() for content, i in self.added.items()}

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: joins the neighbours of lowest rank, the leftmost first, until none can be joined."""
        ids = [self.byte_ids[b] for b in word]
        if len(ids) > LEXICON_WORD_BYTES:
            return self._merge_long(ids)
        rule = self.merges.get
        rules = [rule(pair, NO_RULE) for pair in zip(ids, ids[1:])]
        while rules and (best := min(rules)) is not NO_RULE:
            i = rules.index(best)
            ids[i : i + 2] = [best[1]]
            del rules[i]
            if i:
                rules[i - 1] = rule((ids[i - 1], best[1]), NO_RULE)
            if i < len(rules):
                rules[i] = rule((best[1], ids[i + 1]), NO_RULE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same by a heap of candidate pairs, so that very long words take n log n steps."""
        rule, n = self.merges.get, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*r, i) for i in range(n - 1) if (r := rule((ids[i], ids[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, joined, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] is None or j >= n or (r := rule((ids[i], ids[j]))) is None or r[1] != joined:
                continue
            ids[i], ids[j], after[i] = joined, None, after[j]
            if after[j] < n:
                before[after[j]] = i
                if r := rule((joined, ids[after[j]])):
                    heapq.heappush(heap, (*r, i))
            if before[i] >= 0 and (r := rule((ids[before[i]], joined))):
                heapq.heappush(heap, (*r, before[i]))
        return [i for i in ids if i is not None]

    def words(self, text: str) -> list[str]:
        """The text's words; an added token is a word of its own."""
        if self.added_pattern is None or not any(token in text for token in self.added):
            return WORDS.findall(text)
        parts = self.added_pattern.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else WORDS.findall(part))]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """Compiles words and their ids into a minimal acyclic transducer, as a flat ``.npy`` file.

    Words are added in order. Once a state can get no further arcs, an equal
    state (same arcs, same ending) takes its place, so suffixes are shared.
    Each arc carries how many words come before those behind it; along a path
    these add up to the word's number, which finds its ids.
    """
    words = sorted(entries)
    registry: dict[tuple, int] = {}
    states: list[tuple] = []
    sizes: list[int] = []

    def settle(node) -> int:
        key = (node[0], tuple(node[1]))
        if key not in registry:
            registry[key] = len(states)
            states.append(key)
            sizes.append(node[0] + sum(sizes[target] for _, target in node[1]))
        return registry[key]

    path, previous = [[0, []]], b""
    for word in [*words, b""]:
        shared = next((i for i, (a, b) in enumerate(zip(previous, word)) if a != b), min(len(previous), len(word)))
        while len(path) > shared + 1:
            node = path.pop()
            path[-1][1].append((previous[len(path) - 1], settle(node)))
        path += [[0, []] for _ in word[shared:]]
        if word:
            path[-1][0] = 1
        previous = word
    root = settle(path[0])
    keys, targets, skips = [], [], []
    for state, (final, arcs) in enumerate(states):
        before = final
        for label, target in arcs:
            keys.append(state << 8 | label)
            targets.append(target)
            skips.append(before)
            before += sizes[target]
    starts = np.cumsum([0, *(len(entries[w]) for w in words)])
    parts = [keys, targets, skips, [final for final, _ in states], starts, [i for w in words for i in entries[w]]]
    flat = np.concatenate([[root, *map(len, parts)], *(np.asarray(p, np.int64) for p in parts)])
    np.save(out := io.BytesIO(), flat.astype(np.int64))
    return out.getvalue()


class Lexicon:
    """A compiled lexicon, mapped into memory from its file."""

    def __init__(self, path: str):
        flat = np.load(path, mmap_mode="r")
        self.root = int(flat[0])
        ends = 7 + np.cumsum(flat[1:7])
        self.keys, self.targets, self.skips, self.finals, self.starts, self.ids = (
            flat[end - size : end] for end, size in zip(ends, flat[1:7])
        )

    def find(self, words: list[bytes]) -> dict[bytes, np.ndarray]:
        """Ids of those words that the lexicon has; all words take each step together."""
        words = [w for w in words if 0 < len(w) <= LEXICON_WORD_BYTES]
        if not words or not len(self.keys):
            return {}
        lengths = np.array([len(w) for w in words])
        letters = np.frombuffer(np.array(words, f"S{lengths.max()}").tobytes(), np.uint8).reshape(len(words), -1)
        alive, state, number = np.arange(len(words)), np.full(len(words), self.root), np.zeros(len(words), np.int64)
        found = {}
        for step in range(letters.shape[1] + 1):
            done = lengths[alive] == step
            for i in np.flatnonzero(done & (self.finals[state] == 1)):
                at = int(number[i])
                found[words[alive[i]]] = self.ids[self.starts[at] : self.starts[at + 1]]
            alive, state, number = alive[~done], state[~done], number[~done]
            if not len(alive):
                break
            key = state << 8 | letters[alive, step]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[arc] == key
            alive, number, state = alive[on], number[on] + self.skips[arc[on]], self.targets[arc[on]]
        return found


@lru_cache(maxsize=2)
def _rules(definition: str) -> ByteBpe:
    return ByteBpe(definition)


@lru_cache(maxsize=1)
def _lexicon(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))


@lru_cache(maxsize=1)
def _remembered(definition: str) -> dict[str, bytes]:
    """The words that this worker has met, as ids of 4 bytes each; they don't depend on the lexicon, so jobs share them."""
    return {}


def learn(bpe: ByteBpe, frequent: Lexicon, known: dict[str, bytes], words: set[str]) -> None:
    """Adds the ids of ``words`` to ``known``, which forgets the others once it has too many."""
    if len(known) > REMEMBERED:
        known.clear()
    known.update((token, pack("<I", i)) for token, i in bpe.added.items())
    by_bytes = {w.encode(): w for w in words.difference(known)}
    found = frequent.find(list(by_bytes))
    for own, word in by_bytes.items():
        ids = found[own] if own in found else bpe.merge(own)
        known[word] = pack(f"<{len(ids)}I", *ids)


def _slices(texts: pa.Array):
    """Positions and texts of neighbouring documents, with few characters in each slice."""
    start, own, chars = 0, [], 0
    for i in range(len(texts)):
        own.append(texts[i].as_py())
        chars += len(own[-1])
        if chars >= SLICE_CHARS or i == len(texts) - 1:
            yield start, own
            start, own, chars = i + 1, [], 0


def _count_words(definition):
    def count(batches):
        bpe, counts = _rules(definition.value), Counter()

        def rows():
            return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for _, texts in _slices(batch.column("text")):
                for text in texts:
                    counts.update(bpe.words(text))
                if len(counts) > REMEMBERED:
                    yield rows()
                    counts.clear()
        yield rows()

    return count


def frequent_words(docs: DataFrame, definition, scratch: Scratch, text_col: str, one_in: int) -> list[str]:
    """Words that make up at least one in ``one_in`` of the corpus' words; there are ``one_in`` of them at most."""
    counted = docs.select(text_of(text_col).alias("text")).mapInArrow(_count_words(definition), "word string, n long")
    counts = scratch.store(counted.groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where((F.col("n") * one_in >= total) & (F.octet_length("word") <= LEXICON_WORD_BYTES))
    words = [row.word for row in frequent.select("word").toLocalIterator()]
    scratch.drop("words")
    return words


def encode_corpus(
    docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", one_in: int = 400_000, with_ids: bool = True
) -> DataFrame:
    """Encodes every whole text to token ids and decodes them again.

    ``definition`` is the content of a tokenizer's JSON file (byte-level BPE).
    Returns ``id_col``, ``n_tokens``, ``ids`` (array of ids, unless
    ``with_ids`` is false), ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded text). A
    null text is an empty one and has no tokens. Each input row gives one row;
    repeated rows, null identifiers and other columns do no harm.
    """
    spark = docs.sparkSession
    scratch, rules = Scratch(spark, "bpe"), spark.sparkContext.broadcast(definition)
    bpe = ByteBpe(definition)
    words = [w.encode() for w in frequent_words(docs, rules, scratch, text_col, one_in) if w not in bpe.added]
    lexicon = scratch.add_file(compile_lexicon({w: bpe.merge(w) for w in words}), "lexicon.npy")

    def encode(batches):
        bpe, frequent, known = _rules(rules.value), _lexicon(lexicon), _remembered(rules.value)
        for batch in batches:
            for start, texts in _slices(batch.column("text")):
                out = {"n_tokens": [], "ids": [], "ids_sha256": [], "decoded_sha256": []}
                split = [bpe.words(text) for text in texts]
                learn(bpe, frequent, known, set().union(*split))
                for own in split:
                    data = b"".join(map(known.__getitem__, own))
                    ids = np.frombuffer(data, "<u4")
                    out["n_tokens"].append(len(ids))
                    out["ids_sha256"].append(hashlib.sha256(data).hexdigest())
                    out["decoded_sha256"].append(hashlib.sha256(bpe.decode(ids.tolist()).encode()).hexdigest())
                    if with_ids:
                        out["ids"].append(ids.astype(np.int32))
                columns = {"id": batch.column("id").slice(start, len(texts)), "n_tokens": pa.array(out["n_tokens"], pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array(out["ids"], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns | {k: pa.array(out[k], pa.string()) for k in ("ids_sha256", "decoded_sha256")})

    columns = f"n_tokens long, {'ids array<int>, ' * with_ids}ids_sha256 string, decoded_sha256 string"
    schema = f"id {field(docs, id_col, 'id').dataType.simpleString()}, {columns}"
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)
