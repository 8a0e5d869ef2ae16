"""Merges of new rows into stored tables.

The current-filings table keeps one row per policy and period: the filing
received last, ties to the higher report id. Choosing the winner is a
maximum over a total order, so merging batches in any order or split, or
merging a batch twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.plans import storage
from runoff.sources.schemas import ENROLLMENT_REPORTS

FILING_KEY = ["policy_id", "report_year", "report_month"]
FILING_COLUMNS = [
    "policy_id",
    "report_year",
    "report_month",
    "report_id",
    "tier1",
    "tier2",
    "tier3",
    "tier4",
    "received_at",
]


def current_filings(rows: DataFrame) -> DataFrame:
    """One row per policy and period, the latest filing winning; placeholder periods skipped."""
    usable = rows.filter(
        F.col("report_year").isNotNull()
        & F.col("report_month").isNotNull()
        & (F.col("report_year") != 0)
        & (F.col("report_month") != 0)
    )
    order = F.struct("received_at", "report_id", "tier1", "tier2", "tier3", "tier4")
    best = usable.groupBy(*FILING_KEY).agg(F.max_by(F.struct(*FILING_COLUMNS), order).alias("_w"))
    return best.select(*[F.col(f"_w.{c}").alias(c) for c in FILING_COLUMNS])


def merge_filings(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current-filings table after merging ``batch`` into ``current``."""
    incoming = batch.select(*FILING_COLUMNS)
    if current is None:
        return current_filings(incoming)
    return current_filings(current.select(*FILING_COLUMNS).unionByName(incoming))


def filings_schema():
    by_name = {f.name: f for f in ENROLLMENT_REPORTS.fields}
    from pyspark.sql.types import StructType

    return StructType([by_name[c] for c in FILING_COLUMNS])


def merge_filings_into(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """Merges ``batch`` into stored table ``table`` and returns the new version."""
    current = storage.read_latest(spark, table)
    return storage.replace_table(spark, merge_filings(current, batch), table)
