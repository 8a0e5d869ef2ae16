"""A ledger of all submissions that follows submissions, claims and payments as they stream in.

The three streams are one to Spark: rows keyed by ``submission_id``, gathered
by a streaming aggregation. Its keyed state holds the few rows of each
submission, so a batch reads and writes in proportion to itself, and a payment
may come before its submission or claim.

Each row carries the time of its batch. From the gathered rows the aggregation
can therefore tell what a submission looked like before the batch as well as
after it. The difference of the two is what the claim cells gain and lose, so
the cell table is kept current without reading the ledger.

Each batch's changes are stored under its number, and its cells are those of the
batch before plus its changes. A batch that Spark runs again after a stop thus
replaces its own result.
"""

from __future__ import annotations

import posixpath
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.functions.months import month_floor
from runoff.plans import storage
from runoff.plans.history import source_key
from runoff.streaming.jobs import run_until_caught_up, stream_table

#: State in RocksDB may outgrow memory. It is packed tightly, and a restart needs the last versions only.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.compression": "zstd",
    "spark.sql.streaming.minBatchesToRetain": "2",
}
LEDGER = (
    "submission_id bigint, policy_id bigint, participant_id bigint, incurred_date date, first_check_date date, weight bigint, paid_amount decimal(22,2)"
)
CELLS = "cohort_month date, paid_month date, claims bigint"
#: A submission before or after a batch; ``known`` is false until its own row has come.
STATE = ["known", "policy_id", "participant_id", "incurred_date", "first_check_date", "weight", "paid_amount"]


def gathered_rows(submissions: DataFrame, claims: DataFrame, payments: DataFrame) -> DataFrame:
    """The rows of each submission: ``submissions``, ``claims`` and ``payments``, each with the time ``came`` of its batch."""
    came = F.current_timestamp().alias("came")
    rows = submissions.select("submission_id", F.struct(came, "policy_id", "participant_id").alias("submission"))
    rows = rows.unionByName(
        claims.select(F.col("claim_id").alias("submission_id"), F.struct(came, "incurred_date").alias("claim")), allowMissingColumns=True
    )
    columns = [c for c in payments.columns if c != "submission_id"]
    # Undated payments count nowhere, so they need no state.
    rows = rows.unionByName(payments.where("check_date IS NOT NULL").select("submission_id", F.struct(came, *columns).alias("payment")), allowMissingColumns=True)
    lists = [F.collect_list(c).alias(f"{c}s") for c in ("submission", "claim", "payment")]
    return rows.where("submission_id IS NOT NULL").groupBy("submission_id").agg(*lists)


def _state(seen: Column, columns: list[str]) -> Column:
    """A submission as its rows for which ``seen`` holds tell it; of several submission or claim rows the last counts."""
    submission, claim = (F.array_max(F.filter(c, seen)) for c in ("submissions", "claims"))
    payments = F.filter("payments", seen)
    # Nulls come last, as among first payments.
    candidate = lambda p: F.struct(
        p["check_date"].alias("check_date"), *(part.alias(f"{c}{i}") for c in ("payment_id", "policy_id") for i, part in enumerate((p[c].isNull(), p[c])))
    )
    candidates = F.transform(F.filter(payments, lambda p: p["check_date"].isNotNull()), candidate)
    rows = F.array_distinct(F.transform(F.filter(payments, lambda p: p["check_date"].isNotNull() & p["amount"].isNotNull()), lambda p: F.struct(*(p[c] for c in columns))))
    paid = F.aggregate(rows, F.lit(0).cast("decimal(22,2)"), lambda total, p: (total + p["amount"]).cast("decimal(22,2)"))
    first = F.array_min(candidates)
    weight = F.size(F.filter(candidates, lambda c: c.eqNullSafe(F.array_min(candidates)))).cast("long")
    values = (submission.isNotNull(), submission["policy_id"], submission["participant_id"], claim["incurred_date"], first["check_date"], F.when(first.isNotNull(), weight), paid)
    return F.struct(*(value.alias(name) for value, name in zip(values, STATE)))


def changed_submissions(gathered: DataFrame, payment_columns: list[str]) -> DataFrame:
    """Each submission ``now`` and ``before`` the last batch that had a row of it."""
    last = F.greatest(*(F.array_max(F.transform(c, lambda row: row["came"])) for c in ("submissions", "claims", "payments")))
    with_last = gathered.withColumn("last", last)
    now = _state(lambda row: F.lit(True), payment_columns)
    before = _state(lambda row: row["came"] < F.col("last"), payment_columns)
    return with_last.select("submission_id", now.alias("now"), before.alias("before"))


def cell_changes(changes: DataFrame) -> DataFrame:
    """What changed submissions add to and take from the claim cells."""
    sides = F.explode(F.array(F.struct(F.col("now").alias("state"), F.lit(1).alias("sign")), F.struct(F.col("before").alias("state"), F.lit(-1).alias("sign"))))
    counted = changes.select(sides.alias("side")).where("side.state.known AND side.state.incurred_date IS NOT NULL AND side.state.weight IS NOT NULL")
    return counted.select(
        month_floor("side.state.incurred_date").alias("cohort_month"), month_floor("side.state.first_check_date").alias("paid_month"),
        (F.col("side.state.weight") * F.col("side.sign")).alias("claims"),
    )


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Streams started inside keep their state by ``STATE_SETTINGS``."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class Ledger:
    """The stored ledger and its claim cells under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.changes, self.cell_tables, self.checkpoint = (posixpath.join(root, c) for c in ("changes", "cells", "checkpoint"))

    def refresh(self, submissions: DataFrame, claims: DataFrame, payments: DataFrame) -> None:
        """Takes in all that the three streams have and stops."""
        columns = [c for c in payments.columns if c != "submission_id"]
        with _state_on_disk(self.spark):
            run_until_caught_up(gathered_rows(submissions, claims, payments), lambda batch, number: self._apply(batch, number, columns), self.checkpoint, "update")

    def _apply(self, batch: DataFrame, number: int, columns: list[str]) -> None:
        key = f"batch{number:012d}"
        changes = changed_submissions(batch, columns)
        storage.write_snapshot(changes, self.changes, key)
        stored = storage.read_snapshots(self.spark, self.changes, changes.schema, [key])
        earlier = [k for k in storage.snapshot_folders(self.spark, self.cell_tables) if k < key]
        cells = storage.read_snapshots(self.spark, self.cell_tables, CELLS, [max(earlier)] if earlier else [])
        added = cells.unionByName(cell_changes(stored)).groupBy("cohort_month", "paid_month").agg(F.sum("claims").cast("bigint").alias("claims"))
        storage.write_snapshot(added.where("claims != 0"), self.cell_tables, key)

    def cells(self) -> DataFrame:
        """First-paid claims by incurred and paid month over all rows so far."""
        batches = list(storage.snapshot_folders(self.spark, self.cell_tables))
        return storage.read_snapshots(self.spark, self.cell_tables, CELLS, [max(batches)] if batches else [])

    def rows(self) -> DataFrame:
        """One row for each submission, as its last change left it."""
        folders = storage.snapshot_folders(self.spark, self.changes)
        if not folders:
            return self.spark.createDataFrame([], LEDGER)
        batch = F.regexp_extract(F.input_file_name(), r"/batch(\d+)/v\d+/[^/]*$", 1).cast("long")
        stored = self.spark.read.parquet(*folders.values()).select("submission_id", "now", batch.alias("batch"))
        last = stored.groupBy("submission_id").agg(F.max_by("now", "batch").alias("now"))
        return last.where("now.known").select("submission_id", *(f"now.{c}" for c in STATE[1:]))


def claim_ledger_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brings the ledger of this folder's submissions up to date and returns it.

    One row per submission with its claim's incurred date, its first payment's
    date and weight, and the sum of its dated payments, re-sent rows counted
    once. A later row of a known submission or claim replaces the earlier one.
    """
    ledger = Ledger(spark, storage.state_path(spark, "ledgers", source_key(base_dir)))
    ledger.refresh(*(stream_table(spark, base_dir, name, files_per_batch=None) for name in ("submissions", "claims", "payment_requests")))
    return ledger.rows()
