"""Exact deduplication by sorting whole texts.

Texts are compared without their white space. Sampled splitters range-partition
the rows, Spark's external sort puts equal texts next to each other, and each
row's whole text is compared with its neighbour's. A group of copies may be
larger than a partition: identifiers take part in the splitters, so such a
group runs over several partitions, and the texts at the partitions' edges
decide which runs belong together.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runoff.llm.shared import SPACE_CHARS, Scratch, field, keyed_rows, text_of

#: What a row of the sorted pass is: a document, or the first or last text of a partition.
ROW, FIRST, LAST = 0, 1, 2


def _mark_runs(batches):
    """Numbers the runs of equal neighbouring texts in one sorted partition.

    Yields a row for each document, then one each for the partition's first
    and last text. Run numbers hold the partition in their upper bits.
    """
    base = TaskContext.get().partitionId() << 32
    run, previous, digest, first = base - 1, None, b"", None

    def edge(kind, run, text):
        row = {"id": [None], "run": [run], "lead": [None], "digest": [None], "kind": [kind], "edge": [text]}
        return pa.RecordBatch.from_pydict(row, schema=schema)

    schema = None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, texts = batch.column("id"), batch.column("norm")
        if schema is None:
            schema = pa.schema([
                ("id", ids.type), ("run", pa.int64()), ("lead", pa.bool_()),
                ("digest", pa.binary()), ("kind", pa.int32()), ("edge", pa.string()),
            ])
            first = texts[0].as_py()
        lead = np.empty(len(texts), bool)
        lead[0] = previous is None or texts[0].as_py() != previous
        lead[1:] = ~pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        runs = run + np.cumsum(lead)
        digests = [] if lead[0] else [digest]
        digests += [hashlib.sha256(texts[int(i)].as_py().encode()).digest() for i in np.flatnonzero(lead)]
        own = pa.array(digests, pa.binary()).take(pa.array(np.cumsum(lead) - int(lead[0])))
        n = len(texts)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(runs), pa.array(lead), own, pa.array(np.full(n, ROW, np.int32)), pa.nulls(n, pa.string())],
            schema=schema,
        )
        run, previous, digest = int(runs[-1]), texts[n - 1].as_py(), digests[-1]
    if schema is not None:
        yield edge(FIRST, base, first)
        yield edge(LAST, run, previous)


def _joined_runs(marked: DataFrame) -> DataFrame:
    """Runs that continue the run before them in the previous partition, with the run where it all starts.

    One row for each partition at most: only a partition's first run can
    continue another. The windows hold one short row for each partition.
    """
    edges = marked.where(F.col("kind") != ROW).withColumn("part", F.shiftright("run", 32))
    in_order = Window.orderBy("part")
    parts = (
        edges.groupBy("part")
        .agg(F.min("run").alias("first_run"), F.max("run").alias("last_run"))
        .withColumn("before", F.lag("part").over(in_order))
    )
    first = edges.where(F.col("kind") == FIRST).select("part", F.col("edge").alias("text"))
    last = edges.where(F.col("kind") == LAST).select(F.col("part").alias("before"), F.col("edge").alias("text_before"))
    same = (
        parts.join(first, "part").join(last, "before")
        .where(F.col("text") == F.col("text_before"))
        .select("part", F.lit(True).alias("continues"))
    )
    whole = F.col("continues") & (F.col("first_run") == F.col("last_run"))
    return (
        parts.join(same, "part", "left")
        .withColumn("continues", F.coalesce("continues", F.lit(False)))
        .withColumn("start", F.when(~whole, F.col("last_run")))
        .withColumn("root", F.last("start", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
        .where("continues")
        .select(F.col("first_run").alias("run"), "root")
    )


def content_sort_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents whose texts are equal apart from white space.

    Returns one row for each input row: ``id_col``, ``keep_id`` (identifier of
    the row that stays), ``group_size``, ``kept`` and ``text_sha256`` (of the
    text without white space). The row with the most characters stays, then
    the one with the smallest identifier. A null text is an empty one, and all
    empty texts are equal. Repeated rows count as copies: exactly one row of a
    group is kept, also when identifiers repeat. Null identifiers come first.
    Other columns are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "content-sort")
    text = text_of(text_col)
    rows = (
        docs.select(
            F.col(id_col).alias("id"),
            (-F.length(text)).alias("shorter"),
            F.regexp_replace(text, f"[{SPACE_CHARS}]+", "").alias("norm"),
        )
        .withColumn("head", F.substring("norm", 1, 24))
        .withColumn("hash", F.xxhash64("norm"))
    )
    # Splitters are short: the head orders by content, the hash stands for the rest.
    in_order = (
        rows.repartitionByRange("head", "hash", "shorter", "id")
        .sortWithinPartitions("head", "hash", "norm", "shorter", "id")
        .select("id", "norm")
    )
    schema = T.StructType([
        field(docs, id_col, "id"),
        T.StructField("run", T.LongType()),
        T.StructField("lead", T.BooleanType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("kind", T.IntegerType()),
        T.StructField("edge", T.StringType()),
    ])
    marked = scratch.store(in_order.mapInArrow(_mark_runs, schema), "marked")
    members = marked.where(F.col("kind") == ROW)
    runs = members.groupBy("run").agg(F.count("*").alias("n"), F.max(F.when(F.col("lead"), F.col("id"))).alias("keep_id"))
    joined = scratch.store(_joined_runs(marked), "joined")
    # A run that continues in other partitions: its parts, one for each partition at most.
    parts = joined.union(joined.select(F.col("root").alias("run"), "root").distinct()).join(runs, "run")
    totals = parts.groupBy("root").agg(
        F.sum("n").alias("total"), F.max(F.when(F.col("run") == F.col("root"), F.col("keep_id"))).alias("first_id")
    )
    across = parts.select("run", "root").join(totals, "root")
    return (
        members.join(runs, "run")
        .join(F.broadcast(across), "run", "left")
        .select(
            F.col("id").alias(id_col),
            F.when(F.col("root").isNull(), F.col("keep_id")).otherwise(F.col("first_id")).alias("keep_id"),
            F.coalesce("total", "n").alias("group_size"),
            (F.col("lead") & (F.coalesce("root", "run") == F.col("run"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that ``content_sort_groups`` keeps, with all their columns; of repeated rows, one."""
    keyed = keyed_rows(docs, [text_col], id_col)
    kept = content_sort_groups(keyed, "row_key", text_col).where("kept").select("row_key")
    return keyed.join(kept, "row_key", "left_semi").select("doc.*").dropDuplicates()
