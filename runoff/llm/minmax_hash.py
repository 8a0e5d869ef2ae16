"""Near-duplicate documents by min-max hashing of word shingles.

Each permutation of a document's shingles gives two signature values, its
minimum and its maximum, so half the hash evaluations do. Bands of the
signature put similar documents into common buckets. Then every link is
confirmed on the full sets:

* Documents with equal sets count as one from the start.
* In each bucket all members are compared with one, the most central.
* Two members can also be linked if one of them isn't linked with the centre.
  They then differ from the centre in much the same shingles. Only pairs that
  links with centres have not joined yet are looked for, by the rarest of
  these differences: the less two may differ, the fewer need to be looked at.
  Differences from the centre also tell how many shingles a pair shares, so
  no text is read again.
"""

from __future__ import annotations

import hashlib
import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runoff.llm.components import connected_components
from runoff.llm.shared import Scratch, field, text_of

#: Signature values in a band, and the chance that a pair at the threshold shares no band.
ROWS, MISSED = 5, 1e-6
#: Pairs that are compared and returned at a time. A task's memory follows from it.
COMPARED = 500
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles, with A-Z in lower case.

    A text with fewer words is one shingle; one without words has none. Word
    hashes agree between Spark's Python workers, which share a hash seed.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    width = min(words, len(tokens))
    ids = np.fromiter(map(hash, tokens), np.int64, len(tokens)).view(np.uint64)
    mixed = np.full(len(tokens) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * FACTOR + ids[i : i + len(mixed)]
    return np.unique((mixed ^ (mixed >> np.uint64(32))) * FACTOR)


@lru_cache(maxsize=4)
def _permutations(bands: int) -> np.ndarray:
    count = -(-bands * ROWS // 2)
    return np.random.default_rng(7).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_keys(shingles: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of the signature of minima and maxima."""
    factors = _permutations(bands)
    low, high = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64), np.zeros(len(factors), np.uint64)
    for start in range(0, len(shingles), 2048):
        values = shingles[start : start + 2048, None] * factors
        low, high = np.minimum(low, values.min(0)), np.maximum(high, values.max(0))
    signature = np.concatenate([low, high])[: bands * ROWS].reshape(bands, ROWS)
    keys = np.arange(bands, dtype=np.uint64)
    for i in range(ROWS):
        keys = (keys ^ (keys >> np.uint64(31))) * FACTOR + signature[:, i]
    return keys.view(np.int64)


def _signatures(words: int, bands: int):
    def sign(batches):
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                nodes.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                keys.append(band_keys(shingles, bands) if len(shingles) else [])
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "content": batch.column("content"), "n_shingles": pa.array(sizes, pa.int64()),
                "node": pa.array(nodes, pa.binary()), "keys": pa.array(keys, pa.list_(pa.int64())),
            })

    return sign


def _compare(words: int, threshold: float):
    """Compares the full sets of each pair: whether they are linked, the size of ``b``, what it has more and less than ``a``."""

    def compare(batches):
        sets = lru_cache(maxsize=64)(lambda text: shingle_set(text, words))
        for batch in (whole.slice(at, COMPARED) for whole in batches for at in range(0, whole.num_rows, COMPARED)):
            linked, sizes, more, less = [], [], [], []
            for a, b in zip(batch.column("text_a"), batch.column("text_b")):
                first, second = sets(a.as_py()), shingle_set(b.as_py(), words)
                more.append(np.setdiff1d(second, first, assume_unique=True).view(np.int64))
                less.append(np.setdiff1d(first, second, assume_unique=True).view(np.int64))
                both, either = len(second) - len(more[-1]), len(first) + len(more[-1])
                linked.append(100 * both >= round(100 * threshold) * either)
                sizes.append(len(second))
            yield pa.RecordBatch.from_pydict({
                "a": batch.column("a"), "b": batch.column("b"), "linked": pa.array(linked, pa.bool_()), "size": pa.array(sizes, pa.int64()),
                "more": pa.array(more, pa.list_(pa.int64())), "less": pa.array(less, pa.list_(pa.int64())),
            })

    return compare


def _links_off_centre(compared: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """Links around a centre between documents with different ``labels``.

    One of the two, x, isn't linked with the centre, as else both have its label. With
    t = (1 - threshold) / (1 + threshold), linked sets differ in at most t of the sum of their sizes. Where d counts the
    elements in which a set differs from the centre, two linked sets share at least (d(x) + d(y) - t * (size(x) + size(y))) / 2
    of these, and always one. So if each set's differences are ordered from rare to common, the first d - shared + 1 of
    both have one in common. Those with one label only come first in that order, since no pair sought shares them.
    """
    t = (1 - threshold) / (1 + threshold)
    members = compared.join(labels.withColumnRenamed("node", "b"), "b", "left").withColumn("label", F.coalesce("label", "b"))
    differences = F.concat("more", "less")
    elements = members.select("a", "b", "linked", "size", "label", F.size(differences).alias("apart"), F.explode(differences).alias("element"))
    shared = elements.groupBy("a", "element").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"), F.every("linked").alias("near"))
    shared = elements.join(shared.where("low != high and not near").drop("low", "high", "near"), ["a", "element"])
    own = Window.partitionBy("a", "b")
    rarest = (
        shared.withColumn("rank", F.row_number().over(own.orderBy("n", "element")) + F.col("apart") - F.count("*").over(own))
        # No linked set differs in more than this.
        .where(F.col("rank") <= (1 - threshold) / threshold * F.col("size") + 1 + 1e-6)
        .select("a", "element", "b", "linked", "size", "label", "apart", "rank")
    )
    x, y = rarest.where(~F.col("linked")).alias("x"), rarest.alias("y")
    least = F.greatest(F.lit(1), F.ceil((F.col("x.apart") + F.col("y.apart") - t * (F.col("x.size") + F.col("y.size"))) / 2 - 1e-6))
    pairs = x.join(
        y,
        (F.col("x.a") == F.col("y.a")) & (F.col("x.element") == F.col("y.element")) & (F.col("x.label") != F.col("y.label"))
        & (F.col("x.rank") + least <= F.col("x.apart") + 1) & (F.col("y.rank") + least <= F.col("y.apart") + 1),
    )
    pairs = pairs.groupBy(F.least("x.b", "y.b").alias("x"), F.greatest("x.b", "y.b").alias("y")).agg(F.min("x.a").alias("a"))
    for side in ("x", "y"):
        own_sets = members.select("a", F.col("b").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("size", "more", "less", "label")))
        pairs = pairs.join(own_sets, ["a", side])
    common = F.size(F.array_intersect("more_x", "more_y")) + F.size(F.array_intersect("less_x", "less_y"))
    apart = sum(F.size(f"{c}_{side}") for c in ("more", "less") for side in ("x", "y")) - 2 * common
    sizes = F.col("size_x") + F.col("size_y")
    # Half of sizes - apart is in both sets, half of sizes + apart in either.
    linked = 100 * (sizes - apart) >= round(100 * threshold) * (sizes + apart)
    return pairs.where(linked).select(F.col("label_x").alias("a"), F.col("label_y").alias("b"))


def near_duplicate_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Links documents whose sets of ``words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns a row for each input row: ``id_col``, ``n_shingles``,
    ``component_id`` (the smallest identifier that links lead to, its own
    included) and ``kept`` (whether that is its own). Null and empty texts have
    no shingles and are linked with nothing. Repeated rows have one component.
    Rows without an identifier are linked like others; if a group has only such
    rows, its ``component_id`` is null.
    A pair right at the threshold is missed with a chance of one in a million,
    more similar ones far less often.
    """
    bands = math.ceil(math.log(MISSED) / math.log1p(-(threshold**ROWS)))
    scratch, kind = Scratch(docs.sparkSession, "minmax"), field(docs, id_col, "id").dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).withColumn("content", F.xxhash64("text"))
    signed = scratch.store(
        rows.mapInArrow(_signatures(words, bands), f"id {kind}, content long, n_shingles long, node binary, keys array<long>"), "signed"
    )
    # Equal sets are one node, whose text is that of its first document.
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("id").alias("first"), F.first("keys").alias("keys"))
    members = scratch.store(nodes.select("node", F.explode("keys").alias("bucket")), "members")
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    crowded = scratch.store(members.join(crowded, "bucket"), "crowded")
    scratch.drop("members")
    # The most central member shares the most places with others over all its buckets.
    central = scratch.store(crowded.groupBy("node").agg(F.sum("n").alias("near")), "central")
    placed = crowded.join(central, "node")
    centres = placed.groupBy("bucket").agg(F.max(F.struct("near", "node"))["node"].alias("a"))
    pairs = crowded.join(centres, "bucket").where("node != a").select("a", F.col("node").alias("b")).distinct()

    # Identifiers may be null or repeat, so a text is found again by its content too.
    firsts = signed.where("node is not null").groupBy("node").agg(F.min(F.struct("id", "content")).alias("first")).join(central.select("node"), "node", "left_semi")
    found = (F.col("content") == F.col("first.content")) & F.col("id").eqNullSafe(F.col("first.id"))
    texts = scratch.store(rows.join(firsts, found).dropDuplicates(["node"]).select("node", "text"), "texts")

    both = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    both = both.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    shape = "a binary, b binary, linked boolean, size long, more array<long>, less array<long>"
    compared = scratch.store(both.select("a", "b", "text_a", "text_b").mapInArrow(_compare(words, threshold), shape), "compared")
    labels = connected_components(compared.where("linked").select("a", "b"), scratch, "near")
    # These links join labels; documents without any link are their own label.
    joined = connected_components(_links_off_centre(compared, labels, threshold), scratch, "joined")
    joined = joined.select(F.col("node").alias("label"), F.col("label").alias("lowest"))
    labelled = signed.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")).join(joined, "label", "left")
    labelled = labelled.select("id", "n_shingles", F.coalesce("lowest", "label").alias("label"))
    labelled = scratch.store(labelled, "labelled")
    smallest = labelled.where("label is not null").groupBy("label").agg(F.min("id").alias("component_id"))
    return labelled.join(smallest, "label", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.col("component_id").isNull()).alias("kept"),
    )
