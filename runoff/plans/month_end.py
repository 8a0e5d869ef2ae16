"""The month-end run: load, quarantine, publish and compare with last month.

Everything is computed from the loaded tables as they were known at the start
of the month: payment rows and filings loaded later are left for next month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.operators.quality import classify_enrollment_reports, classify_payment_requests
from runoff.plans import history, reports, storage
from runoff.plans.triangle import Inputs, triangles_by_query

PUBLISHED = "query_id bigint, cohort_month date, lag int, lives bigint, value decimal(10,2)"
CELL = ["query_id", "cohort_month", "lag"]


def quarantine(inputs: Inputs, database: str) -> None:
    """Writes payment rows and filings that can't be used, each with its reason, to tables of ``database``."""
    payments = classify_payment_requests(inputs.payment_requests, inputs.submissions, inputs.claims)
    filings = classify_enrollment_reports(inputs.enrollment_reports, inputs.policies)
    for name, rows in (("payment_requests", payments), ("enrollment_reports", filings)):
        rows.where("reason IS NOT NULL").write.mode("overwrite").format("parquet").saveAsTable(f"{database}.{name}_quarantine")


def report_at(inputs: Inputs, moment: dt.datetime) -> DataFrame:
    """Every saved query's triangle as known at ``moment``. Filings for a month outside 1 to 12 are left out."""
    known = history.known_at(inputs, moment)
    usable = known.enrollment_reports.where("report_month IS NULL OR report_month BETWEEN 0 AND 12")
    return triangles_by_query(known.replace(enrollment_reports=usable), moment)


def monthly_report_run(spark: SparkSession, base_dir: str, as_of=None, database: str = storage.INPUT_DATABASE) -> DataFrame:
    """Runs the month's report for the month of ``as_of`` (default: now) and returns its visible cells beside last month's.

    Afterwards ``database`` has the input tables and the quarantined rows, and
    the history ``triangles_by_month`` of this folder has all triangles at the
    start of the month, hidden cells included. A rerun for the same month and
    files replaces all of it with the same rows.

    ``change`` is ``new`` for a cell that last month didn't show, ``same`` or ``changed``.
    """
    this_month = history.moment_of(as_of).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    last_month = (this_month - dt.timedelta(days=1)).replace(day=1)
    reports.load_input_tables(spark, base_dir, database)
    inputs = Inputs(**{name: spark.table(f"{database}.{name}") for name in reports.INPUT_TABLES})
    quarantine(inputs, database)

    path, key = published_path(spark, base_dir), this_month.strftime(history.SNAPSHOT_FORMAT)
    storage.write_snapshot(report_at(inputs, this_month), path, key)
    now = storage.read_snapshots(spark, path, PUBLISHED, [key]).where("value IS NOT NULL")
    before = report_at(inputs, last_month).where("value IS NOT NULL").select(*CELL, F.col("value").alias("previous_value"))
    change = F.when(F.col("previous_value").isNull(), "new").when(F.col("previous_value") == F.col("value"), "same").otherwise("changed")
    return now.join(before, CELL, "left").select(*CELL, "lives", "value", "previous_value", change.alias("change"))


def published_path(spark: SparkSession, base_dir: str) -> str:
    """Where the published reports of an input folder are kept, one snapshot for each month."""
    return storage.history_root(spark, f"triangles_by_month_{history.source_key(base_dir)}")
