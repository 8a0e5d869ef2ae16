"""Merging loads and streaming batches gives the same cells as the batch job."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from runoff.operators import development as dev
from runoff.plans import reports
from runoff.plans.cell_store import CellStore
from runoff.plans.merges import current_filings, merge_filings
from runoff.plans.triangle import Inputs, claim_events_of
from runoff.streaming import jobs
from tests.fixtures import golden_rows, inputs_of


def _cells(df):
    return sorted(tuple(r) for r in df.select("cohort_month", "paid_month", "claims").collect())


def _batch_cells(i: Inputs):
    return _cells(dev.incremental_cells(claim_events_of(i)))


def test_merging_loads_equals_batch(spark, data_dir):
    i = Inputs.read(spark, os.path.join(data_dir, "odd"))
    store = CellStore(spark, tempfile.mkdtemp(prefix="cells-"))
    cuts = [dt.datetime(2020, 1, 1), dt.datetime(2023, 1, 1)]
    t = F.col("created_at")
    loads = [t >= cuts[1], t < cuts[0], (t >= cuts[0]) & (t < cuts[1])]
    for n, cond in enumerate(loads):
        assert store.merge(i.payment_requests.filter(cond), f"load-{n}")
    assert _cells(store.build(i.submissions, i.claims)) == _batch_cells(i)
    assert not store.merge(i.payment_requests.filter(loads[1]), "load-1")
    assert _cells(store.build(i.submissions, i.claims)) == _batch_cells(i)


def test_late_earlier_payment_moves_the_claim(spark):
    i = inputs_of(spark, golden_rows())
    store = CellStore(spark, tempfile.mkdtemp(prefix="cells-"))
    store.merge(i.payment_requests.filter(F.col("payment_id") != 1), "first")
    early = _cells(store.build(i.submissions, i.claims))
    store.merge(i.payment_requests.filter(F.col("payment_id") == 1), "late")
    assert _cells(store.build(i.submissions, i.claims)) == _batch_cells(i) != early


def test_stored_cells_follow_late_claims_and_submissions(spark, data_dir):
    """Between two calls claims and submissions are added and claims change their date."""
    source, folder = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="late-inputs-")
    whole = Inputs.read(spark, source)
    half = F.col("submission_id") % 2 == 0
    moved = F.when(F.col("claim_id") % 6 == 0, F.add_months("incurred_date", -1)).otherwise(F.col("incurred_date"))
    first_state = {"submissions": whole.submissions.filter(half | (F.col("submission_id") % 3 == 0)),
                   "claims": whole.claims.filter(F.col("claim_id") % 2 == 0).withColumn("incurred_date", moved)}
    for name in ("policies", "enrollment_reports", "payment_requests"):
        getattr(whole, name).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2030, 1, 1)
    for state in (first_state, {"submissions": whole.submissions, "claims": whole.claims}):
        for name, rows in state.items():
            rows.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
        spark.catalog.clearCache()
        want, now = _batch_cells(Inputs.read(spark, folder)), "2025-07-01"
        assert _cells(reports.incremental_cells_upsert(spark, folder, t0, t1)) == want
        assert _cells(reports.streaming_first_payment_cells(spark, folder)) == want
        triangle = reports.claim_frequency_triangle_long(spark, folder, now)
        assert sorted(map(tuple, reports.streaming_triangle_refresh(spark, folder, now).collect())) == sorted(map(tuple, triangle.collect()))


def _split_copy(spark, source: str, cuts) -> str:
    """A copy of the input folder with payment rows and filings split into one file per load period."""
    target = tempfile.mkdtemp(prefix="stream-inputs-")
    for name in ["policies", "submissions", "claims", "query_scopes", "saved_queries"]:
        shutil.copy(os.path.join(source, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))
    for name, col in [("payment_requests", "created_at"), ("enrollment_reports", "received_at")]:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        folder = os.path.join(target, name)
        bounds = [None, *cuts, None]
        for n, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
            part = df
            if lo is not None:
                part = part.filter(F.col(col) >= F.lit(lo))
            if hi is not None:
                part = part.filter(F.col(col) < F.lit(hi))
            part.coalesce(1).write.parquet(os.path.join(folder, f"part{n}"))
            for f in os.listdir(os.path.join(folder, f"part{n}")):
                if f.endswith(".parquet"):
                    os.rename(os.path.join(folder, f"part{n}", f), os.path.join(folder, f"{n:03d}.parquet"))
    return target


def test_stream_of_batches_equals_batch_and_survives_restart(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    folder = _split_copy(spark, source, [dt.datetime(2020, 1, 1), dt.datetime(2022, 6, 1), dt.datetime(2024, 6, 1)])
    i = Inputs.read(spark, source)
    state = tempfile.mkdtemp(prefix="stream-state-")
    args = (i.submissions, i.claims, os.path.join(state, "store"), os.path.join(state, "checkpoint"))
    first = jobs.first_payment_cells(spark, jobs.stream_table(spark, folder, "payment_requests"), *args)
    assert len(CellStore(spark, os.path.join(state, "store")).merged_loads()) == 4
    assert _cells(first) == _batch_cells(i)
    again = jobs.first_payment_cells(spark, jobs.stream_table(spark, folder, "payment_requests"), *args)
    assert _cells(again) == _batch_cells(i)


def test_filing_merges_in_any_split_and_order(spark, data_dir):
    reports = Inputs.read(spark, os.path.join(data_dir, "odd")).enrollment_reports
    whole = sorted(map(tuple, current_filings(reports).collect()))
    late, early = reports.filter(F.col("received_at") >= "2022-01-01"), reports.filter(F.col("received_at") < "2022-01-01")
    stepwise = merge_filings(merge_filings(None, late), early)
    assert sorted(map(tuple, stepwise.collect())) == whole
    twice = merge_filings(stepwise, late)
    assert sorted(map(tuple, twice.collect())) == whole
