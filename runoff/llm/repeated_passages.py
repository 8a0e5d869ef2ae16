"""Removes passages that occur more than once, by a radix sort of depth-limited suffixes.

Suffixes are ordered only through the threshold length, in passes over parts of
it. Each window has an anchor: the place in its first half with the least seed
hash, which equal windows have at equal places. Neighbouring windows with one
anchor form a run, and a pass looks at whole runs:

* If what all windows of a run have in common occurs only once, the run drops out.
* If the run as a whole occurs again, all its windows are repeated.
* Runs that differ but have a part in common, at the edges of passages, are
  split for the next pass: one of each kind, however many there are. The last
  pass looks at single windows.
"""

from __future__ import annotations

import hashlib
import math
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runoff.llm.shared import Scratch, field, text_of

FACTOR = 0x9E3779B97F4A7C15
#: Bytes whose hash decides where anchors are.
SEED_BYTES = 16


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each window of ``length`` bytes, put together from windows of halved lengths."""
    n = len(data) - length + 1
    if n < 1:
        return np.empty(0, np.uint64)
    level, size, at, total = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(FACTOR), 1, 0, np.zeros(n, np.uint64)
    while True:
        if length & size:
            total = (total ^ (total >> np.uint64(29))) * np.uint64(FACTOR + 2 * size) + level[at : at + n]
            at += size
        if 2 * size > length:
            return total
        mixed = (level[:-size] ^ (level[:-size] >> np.uint64(31))) * np.uint64(FACTOR - 4 * size)
        level, size = mixed + level[size:], 2 * size


class Substrings:
    """Hashes of any substrings of a text that are as long as a seed or longer, from running sums over its seeds."""

    def __init__(self, seeds: np.ndarray):
        powers, self.inverse = _powers(1 << len(seeds).bit_length())
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(seeds * powers[: len(seeds)])])

    def hashes(self, start: np.ndarray, end: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """One hash for each substring; those of different kinds differ."""
        sums = (self.sums[end - SEED_BYTES + 1] - self.sums[start]) * self.inverse[start] + kind.astype(np.uint64)
        sums = (sums ^ (sums >> np.uint64(32))) * np.uint64(FACTOR)
        return (sums ^ (sums >> np.uint64(29))).view(np.int64)


@lru_cache(maxsize=1)
def _longest_powers() -> list:
    return [np.ones(1, np.uint64)] * 2


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, at least ``count``; the longest ones so far are remembered."""
    known = _longest_powers()
    if len(known[0]) < count:
        for i, base in enumerate((FACTOR, pow(FACTOR, -1, 1 << 64))):
            known[i] = np.full(count, base, np.uint64)
            known[i][0] = 1
            np.multiply.accumulate(known[i], out=known[i])
    return known[0], known[1]


def least_places(seeds: np.ndarray, width: int) -> np.ndarray:
    """Place of the first least seed among ``width`` neighbours, from each start."""
    size, least, at = 1, seeds, np.arange(len(seeds), dtype=np.int32)
    while size < width:
        shift = min(size, width - size)
        left, right = least[:-shift], least[shift:]
        at = np.where(right < left, at[shift:], at[:-shift])
        least, size = np.minimum(left, right), size + shift
    return at


def runs(data: np.ndarray, length: int, step: int, places: np.ndarray | None, sizes: np.ndarray | None):
    """Runs of windows with one anchor, split where their distance from it reaches a multiple of ``step``.

    With ``places`` and ``sizes``, only windows in these earlier runs count.
    Returns starts, sizes, and hashes of the common part and of the whole.
    """
    width, count = length // 2 - SEED_BYTES + 1, len(data) - length + 1
    seeds = window_hashes(data, SEED_BYTES)
    anchor = least_places(seeds[: count + width - 1], width)
    node = (anchor - np.arange(count, dtype=np.int32)) // step
    starts = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(node, prepend=-1) != 0))
    ends = np.append(starts[1:], count)
    if places is not None:
        open_runs = covered(places, sizes, count)[starts]
        starts, ends = starts[open_runs], ends[open_runs]
    at, near = anchor[starts].astype(np.int64), node[starts].astype(np.int64) * step
    far = np.minimum(near + step, width) - 1
    texts = Substrings(seeds)
    common = texts.hashes(at - near, at - far + length, near)
    return starts, ends - starts, common, texts.hashes(starts, ends - 1 + length, (at - starts) * width + ends - starts)


def covered(starts: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` places lie in one of the given stretches."""
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + sizes, -1)
    return np.cumsum(steps[:-1]) > 0


def _bytes(value) -> np.ndarray:
    return np.frombuffer(value.as_py().encode(), np.uint8)


def _stretches(value) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes from a list of structs."""
    return tuple(value.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))


def _run_rows(length: int, step: int):
    def rows(batches):
        for batch in batches:
            before = batch.column("runs") if "runs" in batch.schema.names else [None] * batch.num_rows
            for text, value, own in zip(batch.column("text_id").to_pylist(), batch.column("text"), before):
                data = _bytes(value)
                if len(data) < length:
                    continue
                starts, sizes, common, whole = runs(data, length, step, *(_stretches(own) if own else (None, None)))
                yield pa.RecordBatch.from_pydict({
                    "text_id": pa.array(np.full(len(starts), text), pa.int64()), "at": pa.array(starts, pa.int32()),
                    "size": pa.array(sizes, pa.int32()), "common": pa.array(common), "whole": pa.array(whole),
                })

    return rows


def _cut(length: int):
    def cut(batches):
        for batch in batches:
            out = []
            for value, repeated, copies in zip(batch.column("text"), batch.column("runs"), batch.column("copies").to_pylist()):
                data = _bytes(value)
                if copies and copies > 1 and len(data) >= length:
                    gone = np.ones(len(data), bool)
                elif repeated.is_valid:
                    starts, sizes = _stretches(repeated)
                    gone = covered(starts, sizes + length - 1, len(data))
                else:
                    gone = np.zeros(len(data), bool)
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = data[~gone].tobytes()
                out.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
            names = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text")
            yield pa.RecordBatch.from_pydict({"id": batch.column("id")} | {name: [row[i] for row in out] for i, name in enumerate(names)})

    return cut


def remove_repeated(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Overlaps and the same document count, and strings are judged on the input.
    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` (of the remaining bytes) and ``kept_text``, those bytes as
    text, without characters that were cut in two. A null text is an empty one.
    Copies of a text, repeated rows too, repeat each other. Equal texts are
    looked at once, however many there are. ``length`` is 32 or more.
    """
    scratch, shape = Scratch(docs.sparkSession, "passages"), "text_id long, at int, size int, common long, whole long"
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).withColumn("key", F.unhex(F.sha2("text", 256)))
    texts = rows.groupBy("key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    texts = scratch.store(texts.withColumn("text_id", F.monotonically_increasing_id()), "texts")

    def again(found: DataFrame, column: str) -> DataFrame:
        return found.groupBy(column).agg(F.count("*").alias("n")).where("n > 1").select(column)

    def gathered(found: DataFrame) -> DataFrame:
        return found.groupBy("text_id").agg(F.collect_list(F.struct("at", "size")).alias("runs"))

    width = length // 2 - SEED_BYTES + 1
    left, repeated = texts.select("text_id", "text"), []
    for step in (width, math.isqrt(width) + 1, 1):
        found = scratch.store(left.mapInArrow(_run_rows(length, step), shape), f"runs{step}")
        alive = found.join(again(found, "common"), "common", "left_semi")
        if step > 1:
            alive = scratch.store(alive, f"alive{step}")
            scratch.drop(f"runs{step}")
            one = F.min(F.struct("text_id", "at", "size")).alias("one")
            wholes = scratch.store(alive.groupBy("common", "whole").agg(F.count("*").alias("n"), one), f"wholes{step}")
            # Where runs differ but have a part in common, one of each kind goes on.
            split = wholes.join(again(wholes, "common"), "common", "left_semi").select("one.*")
            left = texts.select("text_id", "text").join(gathered(split), "text_id")
            alive = alive.join(wholes.where("n > 1"), "whole", "left_semi")
        repeated.append(alive.select("text_id", "at", "size"))
    places = texts.select("key", "text_id", "copies").join(gathered(reduce(DataFrame.union, repeated)), "text_id", "left")
    places = scratch.store(places.where("copies > 1 OR runs IS NOT NULL").drop("text_id"), "places")
    kind = field(docs, id_col, "id").dataType.simpleString()
    results = f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    cut = rows.join(places, "key", "left").select("id", "text", "runs", "copies").mapInArrow(_cut(length), results)
    return cut.withColumnRenamed("id", id_col)
