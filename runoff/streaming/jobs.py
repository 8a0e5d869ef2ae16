"""Streaming jobs over arriving payment rows and enrollment filings.

Each job reads its table as a file stream with a declared schema and
applies every micro-batch with ``foreachBatch`` to a stored state under the
shared state folder. Spark's checkpoint records which files each batch
read; the stores record which batch ids they have applied, so a restart
neither loses nor repeats a batch. No row is dropped for lateness: there is
no watermark, and a late payment simply re-decides its submission's first
payment.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession

from runoff.functions.clock import as_of_literal
from runoff.operators import exposure as exp
from runoff.plans import storage
from runoff.plans.cell_store import CellStore
from runoff.plans.merges import filings_schema, merge_filings_into
from runoff.plans.triangle import long_from_cells
from runoff.sources.schemas import schema_of
from runoff.sources.tables import table_path


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = 1) -> DataFrame:
    """Table ``name`` under ``base_dir`` as a file stream with its declared schema.

    A table stored as a single file is streamed from its folder with a file
    name filter; a table stored as a folder of files is streamed whole,
    ``files_per_batch`` files per micro-batch, in file order. With None a
    micro-batch takes all files that wait, so that catching up with many files
    costs what one batch of their rows costs.
    """
    path = table_path(base_dir, name, spark)
    reader = spark.readStream.schema(schema_of(name))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and not storage.is_folder(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path) or "."
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Processes everything available now, batch by batch, then stops."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def first_payment_cells(
    spark: SparkSession,
    stream: DataFrame,
    submissions: DataFrame,
    claims: DataFrame,
    store_root: str,
    checkpoint: str,
) -> DataFrame:
    """Keeps the first-paid cell table at ``store_root`` current with the payment ``stream``.

    The cells are built after each batch, and once more if none came, as
    submissions and claims may have changed since the last call.
    """
    store, built = CellStore(spark, store_root), []

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, f"batch{batch_id:012d}")
        built.append(store.build(submissions, claims))

    run_until_caught_up(stream, apply, checkpoint)
    return built[-1] if built else store.build(submissions, claims)


def enrollment_upsert(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Merges every micro-batch of filings into the current-filings ``table``.

    The merge keeps the latest filing per key, so applying a batch twice, or
    a filing arriving after a newer one, changes nothing.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_filings_into(spark, batch, table)

    run_until_caught_up(stream, apply, checkpoint)
    latest = storage.read_latest(spark, table)
    if latest is None:
        return spark.createDataFrame([], filings_schema())
    return latest


def triangle_refresh(
    spark: SparkSession,
    payments: DataFrame,
    filings: DataFrame,
    policies: DataFrame,
    submissions: DataFrame,
    claims: DataFrame,
    state_root: str,
    table: str,
    as_of=None,
) -> DataFrame:
    """Keeps the long triangle ``table`` current while payments and filings stream in.

    Payment batches are merged into a first-paid cell store; filing batches
    are appended, one part per batch id, to a stored filing set (every filing
    counts in exposure, restated and repeated ones included). After each batch
    the triangle for ``as_of`` is built from the stored cells and filings and
    written as the table's next version. It is also built if nothing arrived:
    policies, submissions, claims or the clock alone may change it.
    """
    store = CellStore(spark, posixpath.join(state_root, "cells"))
    filings_path = posixpath.join(state_root, "filings")
    clock, built = as_of_literal(as_of), []

    def build(cells: DataFrame) -> DataFrame:
        stored = storage.read_snapshots(spark, filings_path, schema_of("enrollment_reports"))
        exposure = exp.exposure_by_cohort(exp.project_exposure(exp.enrollment_base(stored, policies)))
        long = long_from_cells(cells, exposure, clock).select("cohort_month", "lag", "lives", "value")
        return storage.replace_table(spark, long, table)

    def on_payments(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, f"batch{batch_id:012d}")
        built.append(build(store.build(submissions, claims)))

    def on_filings(batch: DataFrame, batch_id: int) -> None:
        storage.write_snapshot(batch, filings_path, f"batch{batch_id:012d}")
        if not built:
            store.build(submissions, claims)
        built.append(build(store.cells()))

    run_until_caught_up(payments, on_payments, posixpath.join(state_root, "checkpoint_payments"))
    run_until_caught_up(filings, on_filings, posixpath.join(state_root, "checkpoint_filings"))
    return built[-1] if built else build(store.build(submissions, claims))
