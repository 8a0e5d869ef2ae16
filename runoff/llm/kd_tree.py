"""Shards of near-equal size from a k-d tree over document metadata.

The tree splits a node along the dimension in which its documents spread
widest, at the median by bytes, until the leaves have the target size. Shards
then hold documents of like source, language and length. All nodes of a level
are split together. Their splits are a table that rows look their next node up
in, so the plan has the same size for any number of shards, and nothing
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runoff.llm.shared import Scratch, running_start, text_of

#: Cells along a dimension, and steps in which a median is looked for.
CELLS, STEPS = 1024, 4096
#: Levels after which rows are written with the node they have reached.
LEVELS = 5
#: Splits that are sent to every task. On deeper levels each node has only a small part of all rows, and a shuffle is even.
SENT = 1 << 14
#: What a row takes beside its text, in bytes.
ROW_BYTES = 16


def _cell(df: DataFrame, column: str) -> Column:
    """The cell of a value: numbers by their logarithm, others by their hash; nulls are a value of their own."""
    if df.schema[column].dataType.typeName() in ("byte", "short", "integer", "long", "float", "double", "decimal"):
        return F.coalesce((F.log2(1 + F.abs(F.col(column))) * (CELLS / 64)).cast("int"), F.lit(CELLS))
    return F.coalesce(F.pmod(F.xxhash64(column), F.lit(CELLS)).cast("int"), F.lit(CELLS))


def _place(rows: DataFrame, dimension: str) -> DataFrame:
    """Turns the cells of a dimension into places from 0 to 1, each cell as wide as its share of all bytes.

    Rows of a cell are spread over its width by their hash, so that a median
    can also part the rows of one frequent value.
    """
    order = Window.orderBy(dimension)
    sums = rows.groupBy(dimension).agg(F.sum("size").alias("width"))
    total = F.sum("width").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    start = F.sum("width").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("width")
    cells = sums.select(dimension, (start / total).alias("start"), (F.col("width") / total).alias("width"))
    inside = F.pmod(F.xxhash64("hash", F.lit(dimension)), F.lit(1 << 30)) / (1 << 30)
    # At most CELLS + 1 short rows.
    return rows.join(F.broadcast(cells), dimension).withColumn(dimension, F.col("start") + F.col("width") * inside).drop("start", "width")


def _splits(rows: DataFrame, dimensions: list[str], scratch: Scratch, level: int) -> DataFrame:
    """For each open node, its widest ``dimension`` and the ``value`` at its median by bytes there."""
    rows = rows.where("shards > 1")
    ends = [F.struct((F.max(d) - F.min(d)).alias("width"), F.lit(-i).alias("less"), F.min(d).alias("low")) for i, d in enumerate(dimensions)]
    widest = rows.groupBy("node").agg(F.sort_array(F.array(*ends), asc=False)[0].alias("widest"))
    widest = scratch.store(
        widest.select("node", (-F.col("widest.less")).alias("dimension"), "widest.low", F.greatest("widest.width", F.lit(1e-12)).alias("width")),
        f"widest{level}",
    )
    step = ((F.get(F.array(*dimensions), "dimension") - F.col("low")) / F.col("width") * STEPS).cast("int")
    steps = _look_up(rows, widest, level).groupBy("node", "shards", step.alias("step")).agg(F.sum("size").alias("bytes"))
    in_node = Window.partitionBy("node")
    share = F.sum("bytes").over(in_node.orderBy("step")) / F.sum("bytes").over(in_node)
    off = F.abs(share - F.floor(F.col("shards") / 2) / F.col("shards"))
    nearest = steps.withColumn("off", off).groupBy("node").agg(F.min_by("step", F.struct("off", "step")).alias("step"))
    value = F.col("low") + (F.col("step") + 1) * F.col("width") / STEPS
    return scratch.store(nearest.join(widest, "node").select("node", "dimension", value.alias("value")), f"splits{level}")


def _look_up(rows: DataFrame, table: DataFrame, level: int) -> DataFrame:
    """Joins a table of the open nodes of a level, of which there are at most ``2**level``."""
    return rows.join(F.broadcast(table) if 1 << level <= SENT else table, "node", "left")


def _descend(rows: DataFrame, splits: DataFrame, dimensions: list[str], level: int) -> DataFrame:
    """Moves rows of open nodes to the node below. A node is named by its first shard."""
    left = F.floor(F.col("shards") / 2).cast("int")
    right = F.get(F.array(*dimensions), "dimension") >= F.col("value")
    below = {
        "node": F.when(right, F.col("node") + left).otherwise(F.col("node")),
        "shards": F.when(right, F.col("shards") - left).when(~right, left).otherwise(F.col("shards")),
    }
    return _look_up(rows, splits, level).withColumns(below).drop("dimension", "value")


def kd_shards(
    docs: DataFrame,
    dimensions: list[str],
    shards: int | None = None,
    target_bytes: int = 256 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deals documents into shards of near-equal bytes, with like documents together.

    ``dimensions`` are metadata columns. There are ``shards`` shards, or as
    many as ``target_bytes`` asks for. Returns ``id_col``, ``size`` (UTF-8
    bytes of the text plus ``ROW_BYTES``), ``text_crc32``, ``shard`` (from 0)
    and ``slot`` (from 0 without gaps in each shard, in a shuffled order). A
    null text has no bytes; nulls in a dimension lie together. Equal rows each
    get a slot of their own. Reruns over the same rows agree. With fewer rows
    than shards some shards stay empty.
    """
    scratch, text = Scratch(docs.sparkSession, "kd-tree"), text_of(text_col)
    names = {f"dim{i}": column for i, column in enumerate(dimensions)}
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(F.col(id_col), text).alias("hash"),
        *(_cell(docs, column).alias(name) for name, column in names.items()),
    )
    rows = scratch.store(rows, "cells")
    if shards is None:
        shards = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    for name in names:
        rows = _place(rows, name)
    rows = scratch.store(rows.withColumns({"node": F.lit(0), "shards": F.lit(shards).cast("int")}), "places")
    for level in range((shards - 1).bit_length()):
        rows = _descend(rows, _splits(rows, list(names), scratch, level), list(names), level)
        if level % LEVELS == LEVELS - 1:
            rows = scratch.store(rows, f"level{level}")
    return running_start(rows.withColumnRenamed("node", "shard"), "shard", "hash", F.lit(1), "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot"
    )
