"""Triangles as they were known at past moments, and their stored history.

A triangle "as known at" a cutoff is computed from the payment rows loaded
before it (``created_at``) and the enrollment filings received before it
(``received_at``), with the cutoff as report clock. Each stored snapshot is a
table of its own that is replaced as a whole, so reruns change nothing and a
stop never leaves part of a snapshot.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.functions.clock import as_of_literal
from runoff.operators import known_cells as known
from runoff.plans import storage
from runoff.plans.triangle import Inputs, long_from_cells, long_triangle

LONG_COLUMNS = ["cohort_month", "lag", "lives", "value"]
SNAPSHOT_SCHEMA = "snapshot_at timestamp_ntz, cohort_month date, lag int, lives bigint, value decimal(10,2)"
SNAPSHOT_FORMAT = "%Y%m%dT%H%M%S%f"


def source_key(base_dir: str) -> str:
    """A short stable key of an input folder, so stored state of different sources never mixes."""
    has_scheme = re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", base_dir)
    return hashlib.sha1((base_dir.rstrip("/") if has_scheme else os.path.abspath(base_dir)).encode()).hexdigest()[:12]


def known_at(inputs: Inputs, cutoff) -> Inputs:
    """The inputs restricted to payment rows and filings loaded before ``cutoff``."""
    t = as_of_literal(cutoff)
    return inputs.replace(
        payment_requests=inputs.payment_requests.filter(F.col("created_at") < t),
        enrollment_reports=inputs.enrollment_reports.filter(F.col("received_at") < t),
    )


def triangle_as_known_at(inputs: Inputs, cutoff) -> DataFrame:
    """The long triangle with clock ``cutoff`` over rows loaded before it."""
    return long_triangle(known_at(inputs, cutoff), cutoff).select(*LONG_COLUMNS)


def triangle_restatements(inputs: Inputs, t0, t1) -> DataFrame:
    """Cells of the triangle published at ``t0`` that rows loaded before ``t1`` have changed.

    Both sides use ``t0`` as clock. Cells present on one side only show
    nulls on the other; ``present_before`` and ``present_after`` tell them
    apart. Nulls compare equal.
    """
    before = long_triangle(known_at(inputs, t0), t0).select(
        "cohort_month", "lag", F.col("lives").alias("lives_before"), F.col("value").alias("value_before"),
        F.lit(True).alias("present_before"),
    )
    after = long_triangle(known_at(inputs, t1), t0).select(
        "cohort_month", "lag", F.col("lives").alias("lives_after"), F.col("value").alias("value_after"),
        F.lit(True).alias("present_after"),
    )
    both = before.join(after, ["cohort_month", "lag"], "full_outer")
    changed = ~(
        F.col("present_before").eqNullSafe(F.col("present_after"))
        & F.col("lives_before").eqNullSafe(F.col("lives_after"))
        & F.col("value_before").eqNullSafe(F.col("value_after"))
    )
    return both.filter(changed).select(
        "cohort_month",
        "lag",
        F.coalesce("present_before", F.lit(False)).alias("present_before"),
        F.coalesce("present_after", F.lit(False)).alias("present_after"),
        "lives_before",
        "lives_after",
        "value_before",
        "value_after",
    )


def moment_of(value) -> dt.datetime:
    """``value`` as a moment without zone; now if None."""
    if value is None:
        return dt.datetime.now().replace(microsecond=0)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def _snapshot_rows(long: DataFrame, at: dt.datetime) -> DataFrame:
    return long.select(
        F.lit(at).cast("timestamp_ntz").alias("snapshot_at"),
        *LONG_COLUMNS,
    )


def read_history(spark: SparkSession, path: str, moments: list[dt.datetime] | None = None) -> DataFrame:
    """Stored snapshots of the given moments, by default all."""
    keys = None if moments is None else [t.strftime(SNAPSHOT_FORMAT) for t in moments]
    return storage.read_snapshots(spark, path, SNAPSHOT_SCHEMA, keys)


def triangle_snapshot_write(spark: SparkSession, inputs: Inputs, path: str, as_of=None) -> DataFrame:
    """Stores the long triangle for ``as_of`` as one snapshot of the history at ``path``.

    Only the snapshot of the same ``as_of`` is replaced; others stay as they
    are. Returns the stored snapshot.
    """
    at = moment_of(as_of)
    storage.write_snapshot(_snapshot_rows(long_triangle(inputs, at), at), path, at.strftime(SNAPSHOT_FORMAT))
    return read_history(spark, path, [at])


def month_ends(first_month: dt.date, last_month: dt.date) -> list[dt.datetime]:
    """For each month from ``first_month`` to ``last_month``, the first moment of the next month."""
    out = []
    y, m = first_month.year, first_month.month
    while (y, m) <= (last_month.year, last_month.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.datetime(ny, nm, 1))
        y, m = ny, nm
    return out


def triangles_by_month_start(inputs: Inputs, last: dt.date) -> DataFrame:
    """``triangle_as_known_at`` for every month start until ``last``, tagged ``valuation_date``, in one job.

    Every input is scanned once, however many months there are.
    """
    until = F.lit(last).cast("date")
    payments = known.first_payment_changes(inputs.payment_requests, inputs.submissions)
    cells = known.cells_by_month_start(payments, inputs.claims, until)
    filings = known.exposure_changes(inputs.enrollment_reports, inputs.policies)
    clock = F.col("valuation_date").cast("timestamp_ntz")
    long = long_from_cells(cells, known.exposure_by_month_start(filings, until), clock, keys=("valuation_date",))
    return long.select("valuation_date", *LONG_COLUMNS)


def triangle_snapshots_by_month(
    spark: SparkSession, inputs: Inputs, path: str, first_month: dt.date, last_month: dt.date
) -> DataFrame:
    """Month-end triangles as known at each month end, appended to the history at ``path``.

    Snapshots already stored are skipped, so a restart resumes at the first
    missing month; a month without cells is stored as an empty one. All
    missing months are built in one pass over the inputs. Their triangles are
    calendar-sized, so writing them one by one takes little.
    """
    cutoffs = month_ends(first_month, last_month)
    done = storage.snapshot_folders(spark, path)
    missing = [t for t in cutoffs if t.strftime(SNAPSHOT_FORMAT) not in done]
    if missing:
        wanted = F.col("valuation_date").isin([t.date() for t in missing])
        rows = triangles_by_month_start(inputs, missing[-1].date()).where(wanted).persist()
        for t in missing:
            at_month = rows.where(F.col("valuation_date") == F.lit(t.date()))
            storage.write_snapshot(_snapshot_rows(at_month, t).coalesce(1), path, t.strftime(SNAPSHOT_FORMAT))
        rows.unpersist()
    return read_history(spark, path, cutoffs)
