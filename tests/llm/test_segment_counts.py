"""Groups of near copies by fingerprint against a comparison of all pairs, over rows made up for the test."""

import random
import re

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from runoff.llm.segment_counts import fingerprint_components, simhash_components
from runoff.llm.shared import Scratch


def plain_fingerprint(text, size):
    words = [w.encode().lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def smallest_linked(bits):
    """For each fingerprint, the smallest number among those that links of at most 4 bits lead to."""
    label, before = {i: i for i in range(len(bits))}, None
    links = [(i, j) for i, a in enumerate(bits) for j, b in enumerate(bits) if i < j and (a ^ b).bit_count() <= 4]
    while before != label:
        before = dict(label)
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    return label


def test_groups_of_fingerprints(spark):
    """Chains, dense groups and strangers."""
    rng = random.Random(4)
    made = {rng.getrandbits(64) for _ in range(200)} | {0, 1, (1 << 64) - 1}
    for steps, most in ((60, 4), (150, 5), (250, 3), (300, 8)):
        own = [rng.getrandbits(64)]
        for _ in range(steps):
            value = own[0] if rng.random() < 0.5 else rng.choice(own)
            for _ in range(rng.randint(1, most)):
                value ^= 1 << rng.randrange(64)
            own.append(value)
        made |= set(own)
    made = sorted(made)
    want = smallest_linked(made)
    signed = [b - (1 << 64) if b >> 63 else b for b in made]
    groups = fingerprint_components(spark.createDataFrame([(b,) for b in signed], "bits long"), Scratch(spark, "test"))
    label = {r.bits: r.label for r in groups.collect()}
    got = {}
    for i, b in enumerate(signed):
        got.setdefault(label.get(b, b), set()).add(i)
    expected = {}
    for i, first in want.items():
        expected.setdefault(first, set()).add(i)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, expected.values()))


def test_groups_of_texts(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("aeimnrstÜ漢", k=rng.randint(2, 7))) for _ in range(300)]
    base = rng.choices(words, k=400)
    texts = [None, "", " \n", "One two", "one\tTWO", "x" * 5000, " ".join(base * 500)]
    for _ in range(60):
        own = list(base) if rng.random() < 0.6 else rng.choices(words, k=90)
        for _ in range(rng.randint(0, 12)):
            own[rng.randrange(len(own))] = rng.choice(words)
        texts.append(" ".join(own))
    rows = [(i, text, 1, 2, 3) for i, text in enumerate(texts)] + [(2, texts[8], 1, 2, 3)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits long, label long, id long")
    bits = [plain_fingerprint(text, 4) for _, text, *_ in rows]
    want = smallest_linked(bits)
    lowest = {}
    for i, (doc_id, *_) in enumerate(rows):
        lowest[want[i]] = min(lowest.get(want[i], doc_id), doc_id)
    got = simhash_components(docs, words=4).collect()
    assert sorted(map(tuple, got)) == sorted((rows[i][0], f"{bits[i]:016x}", lowest[want[i]]) for i in range(len(rows)))


def test_rows_without_identifiers(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "A b"), (None, "c"), (7, "c")], "doc_id long, text string")
    assert sorted(r.component_id or 0 for r in simhash_components(docs).collect()) == [0, 0, 7, 7]
    assert simhash_components(docs.where(F.lit(False))).count() == 0
