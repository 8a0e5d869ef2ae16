"""Validation laws, stored history and as-known-at triangles."""

import datetime as dt
import os

from pyspark.sql import functions as F

from runoff.operators.quality import classify_enrollment_reports, classify_payment_requests
from runoff.plans import history
from runoff.plans.triangle import Inputs, long_triangle


def test_every_payment_row_gets_one_outcome(spark, data_dir):
    i = Inputs.read(spark, os.path.join(data_dir, "odd"))
    out = classify_payment_requests(i.payment_requests, i.submissions, i.claims)
    assert out.count() == i.payment_requests.count()
    clean = out.filter(F.col("reason").isNull()).drop("reason")
    assert clean.count() == clean.distinct().count()
    reasons = {r[0] for r in out.select("reason").distinct().collect()}
    assert reasons <= {None, "undated", "unknown_submission", "no_claim", "no_incurred_date", "repeated_row"}


def test_every_filing_gets_one_outcome(spark, data_dir):
    i = Inputs.read(spark, os.path.join(data_dir, "odd"))
    out = classify_enrollment_reports(i.enrollment_reports, i.policies)
    assert out.count() == i.enrollment_reports.count()
    clean = out.filter(F.col("reason").isNull()).drop("reason")
    assert clean.count() == clean.distinct().count()


def test_known_at_a_late_cutoff_is_the_full_triangle(spark, data_dir):
    i = Inputs.read(spark, os.path.join(data_dir, "sf0.001"))
    t = dt.datetime(2030, 1, 1)
    late = sorted(map(tuple, history.triangle_as_known_at(i, t).collect()))
    full = sorted(map(tuple, long_triangle(i, t).select(*history.LONG_COLUMNS).collect()))
    assert late == full


def test_snapshot_write_replaces_only_its_snapshot(spark, data_dir, tmp_path):
    i = Inputs.read(spark, os.path.join(data_dir, "sf0.001"))
    path = str(tmp_path / "history")
    a, b = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    first = history.triangle_snapshot_write(spark, i, path, a).count()
    history.triangle_snapshot_write(spark, i, path, b)
    again = history.triangle_snapshot_write(spark, i, path, a).count()
    stored = history.read_history(spark, path)
    assert first == again
    assert stored.filter(F.col("snapshot_at") == F.lit(a)).count() == first
    assert stored.select("snapshot_at").distinct().count() == 2


def test_month_end_snapshots_resume(spark, data_dir, tmp_path):
    i = Inputs.read(spark, os.path.join(data_dir, "sf0.001"))
    path = str(tmp_path / "month_ends")
    part = history.triangle_snapshots_by_month(spark, i, path, dt.date(2024, 1, 1), dt.date(2024, 2, 1))
    whole = history.triangle_snapshots_by_month(spark, i, path, dt.date(2024, 1, 1), dt.date(2024, 4, 1))
    assert {r[0] for r in whole.select("snapshot_at").distinct().collect()} == {
        dt.datetime(2024, m, 1) for m in (2, 3, 4, 5)
    }
    first_two = whole.filter(F.col("snapshot_at") < F.lit(dt.datetime(2024, 4, 1)))
    assert sorted(map(tuple, first_two.collect())) == sorted(map(tuple, part.collect()))
