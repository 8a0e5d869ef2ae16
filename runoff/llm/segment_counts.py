"""Near copies by SimHash fingerprints, found through the bit counts of their segments.

A fingerprint has 64 bits, and two documents are linked if theirs differ in
few. Each fingerprint is mapped to how many bits are set in each of its 32
segments of two bits. One differing bit moves one count by one, so the
Manhattan distance of the counts is never above the number of differing bits.

The join runs on three grids over these counts, each of which leaves out a
third of the segments. Fingerprints at distance 4 or less are at distance 2 or
less on one grid at least, and then a grid point within distance 1 of both
exists. So each fingerprint is put on its own point and all neighbouring ones
of each grid, and any pair to be linked shares a point. Every link is verified
on the fingerprints themselves.

Points with many fingerprints are not joined pair by pair. First each is
compared with the smallest one on its point and with the one before it, which
joins nearly all that belong together. Only pairs that this left in different
groups are then compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runoff.llm.components import connected_components
from runoff.llm.shared import Scratch, field, text_of

SEED, MAX_BITS = 42, 4
#: The lower bit of each segment; the bits of every third segment are left out of a grid.
LOW_BITS, GRIDS = 0x5555555555555555, 3


def fingerprint(text: str, words: int) -> int:
    """The 64-bit fingerprint of a text's shingles, A-Z in lower case, as a signed number.

    A bit is set if more than half of the shingles' XXH64 hashes have it. A
    text with fewer words is one shingle; without words it is 0.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(token) + 1 for token in tokens])
    width = min(words, len(tokens))
    starts = np.append(0, ends[:-width]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist())), np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start : start + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(words: int):
    def read(batches):
        for batch in batches:
            values = [fingerprint(text.as_py(), words) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "bits": pa.array(values, pa.int64())})

    return read


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _long(bits: int) -> Column:
    """64 bits as a signed number."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits)


def grid_points(bits: Column) -> Column:
    """The points of a fingerprint on each grid: its segments' bit counts, and those with one count moved by one.

    A count takes the two bits of its segment. Segments that a grid leaves out are 3, which is no count, so grids share no point.
    """
    first, second = (F.shiftrightunsigned(bits, i).bitwiseAND(_long(LOW_BITS)) for i in (0, 1))
    counts = F.shiftleft(first.bitwiseAND(second), 1).bitwiseOR(first.bitwiseXOR(second))
    points = []
    for grid in range(GRIDS):
        own = counts.bitwiseOR(_long(sum(3 << shift for shift in range(2 * grid, 64, 2 * GRIDS))))
        points.append(own)
        for shift in range(0, 64, 2):
            if shift // 2 % GRIDS != grid:
                # Counts are 00, 01 or 10: these turn 0 and 1, or 1 and 2, into each other.
                points.append(F.when(counts.bitwiseAND(_long(2 << shift)) == 0, own.bitwiseXOR(_long(1 << shift))))
                points.append(F.when(counts.bitwiseAND(_long(3 << shift)) != 0, own.bitwiseXOR(_long(3 << shift))))
    return F.array_compact(F.array(*points))


def fingerprint_components(bits: DataFrame, scratch: Scratch) -> DataFrame:
    """Groups of the distinct fingerprints ``bits`` that chains of links join: ``bits``, ``label``; those without links are left out."""
    on_point = Window.partitionBy("point").orderBy("bits")
    points = bits.select("bits", F.explode(grid_points(F.col("bits"))).alias("point"))
    points = points.select("point", "bits", F.first("bits").over(on_point).alias("lowest"), F.lag("bits").over(on_point).alias("before"), F.lead("bits").over(on_point).alias("after"))
    points = scratch.store(points.where("before IS NOT NULL OR after IS NOT NULL").drop("after"), "points")
    near = points.select("bits", F.explode(F.array("lowest", "before")).alias("pivot"))
    near = near.where((F.col("bits") != F.col("pivot")) & (_differing("bits", "pivot") <= MAX_BITS))
    links = scratch.store(near.select(F.col("bits").alias("a"), F.col("pivot").alias("b")).distinct(), "near")
    labels = connected_components(links, scratch, "near-pivots")

    labelled = points.select("point", "bits").join(labels.withColumnRenamed("node", "bits"), "bits", "left").withColumn("label", F.coalesce("label", "bits"))
    labelled = scratch.store(labelled, "labelled")
    # Of two groups on a point, one at least isn't that of the fingerprint named here.
    common = F.max_by("label", F.xxhash64("bits")).alias("common")
    mixed = labelled.groupBy("point").agg(F.min("label").alias("low"), F.max("label").alias("high"), common).where("low != high")
    left = labelled.join(mixed.select("point", "common"), "point").where("label != common").alias("x")
    right = labelled.alias("y")
    found = left.join(
        right, (F.col("x.point") == F.col("y.point")) & (F.col("x.label") != F.col("y.label")) & (_differing("x.bits", "y.bits") <= MAX_BITS)
    )
    joined = connected_components(found.select(F.col("x.label").alias("a"), F.col("y.label").alias("b")).distinct(), scratch, "joined")
    joined = joined.select(F.col("node").alias("label"), F.col("label").alias("lowest"))
    single = labels.unionByName(joined.select(F.col("label").alias("node"), "label")).dropDuplicates(["node"])
    return single.join(joined, "label", "left").select(F.col("node").alias("bits"), F.coalesce("lowest", "label").alias("label"))


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5) -> DataFrame:
    """Groups of documents whose fingerprints over ``words``-word shingles differ in at most 4 bits, directly or through others.

    Returns a row for each input row: ``id_col``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest identifier of its group. Null
    and empty texts have fingerprint 0 and are linked like any other. Rows
    without an identifier are linked too, but never name a group unless it has
    no other.
    """
    scratch, kind = Scratch(docs.sparkSession, "simhash"), field(docs, id_col, "id").dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    signed = scratch.store(rows.mapInArrow(_fingerprints(words), f"id {kind}, bits long"), "signed")
    firsts = scratch.store(signed.groupBy("bits").agg(F.min("id").alias("first")), "firsts")
    groups = firsts.join(fingerprint_components(firsts.select("bits"), scratch), "bits", "left").withColumn("label", F.coalesce("label", "bits"))
    groups = scratch.store(groups, "groups")
    smallest = groups.groupBy("label").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "label").select("bits", "component_id")
    return signed.join(named, "bits").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
