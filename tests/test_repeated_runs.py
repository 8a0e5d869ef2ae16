"""Jobs that keep state give the right result on every call, whatever was asked before."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from runoff.operators import development as dev
from runoff.plans import history, reports
from runoff.plans.triangle import Inputs, claim_events_of, long_triangle


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_overlapping_loads_are_counted_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    i = Inputs.read(spark, folder)
    for t1 in (dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1), dt.datetime(2024, 9, 1)):
        got = reports.incremental_cells_upsert(spark, folder, dt.datetime(2024, 6, 1), t1)
        known = i.replace(payment_requests=i.payment_requests.filter(F.col("created_at") < F.lit(t1)))
        want = dev.incremental_cells(claim_events_of(known))
        columns = ["cohort_month", "paid_month", "claims"]
        assert rows(got.select(columns)) == rows(want.select(columns))


def test_streamed_triangle_follows_the_clock(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    i = Inputs.read(spark, folder)
    for as_of in ("2020-01-01", "2025-07-01"):
        got = reports.streaming_triangle_refresh(spark, folder, as_of)
        assert rows(got.select(history.LONG_COLUMNS)) == rows(long_triangle(i, as_of).select(history.LONG_COLUMNS))


def test_stream_reads_table_folders_by_uri(spark, data_dir, tmp_path):
    for name in ("payment_requests", "submissions", "claims", "policies", "enrollment_reports"):
        (tmp_path / name).mkdir()
        shutil.copy(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), tmp_path / name / "part-0.parquet")
    got = reports.streaming_first_payment_cells(spark, f"file://{tmp_path}")
    assert got.count() == reports.incremental_cells(spark, os.path.join(data_dir, "sf0.001")).count() > 0


def test_snapshots_without_cells(spark, data_dir, tmp_path):
    i, path, at = Inputs.read(spark, os.path.join(data_dir, "sf0.001")), str(tmp_path / "history"), dt.datetime(2024, 1, 1)
    assert history.triangle_snapshot_write(spark, i, path, at).count() > 0
    none = i.replace(payment_requests=i.payment_requests.limit(0))
    assert history.triangle_snapshot_write(spark, none, path, at).count() == 0
    assert history.triangle_snapshots_by_month(spark, i, path, dt.date(2010, 1, 1), dt.date(2010, 2, 1)).count() == 0


def test_loaded_tables_are_managed_and_replaced(spark, data_dir):
    for folder in ("odd", "sf0.001"):
        counts = {r.table_name: r.rows for r in reports.load_input_tables(spark, os.path.join(data_dir, folder)).collect()}
        for name, n in counts.items():
            assert spark.table(f"runoff_inputs.{name}").count() == n == spark.read.parquet(os.path.join(data_dir, folder, f"{name}.parquet")).count()
            assert spark.catalog.getTable(f"runoff_inputs.{name}").tableType == "MANAGED"
