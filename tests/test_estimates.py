"""Approximate reports against exact counts, and the projections' own laws."""

import math
import os

import pytest
from pyspark.sql import functions as F

from runoff.operators import diagnostics as diag
from runoff.operators import payments as pay
from runoff.plans import reports
from runoff.plans.triangle import Inputs, claim_events_of

AS_OF = "2024-03-15 00:00:00"


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_estimate_within_five_percent(spark, sf):
    events = claim_events_of(Inputs.read(spark, sf))
    exact = {r[0]: r[1] for r in diag.distinct_participants_by_cohort(events).collect()}
    for month, n, est in diag.approx_distinct_participants_by_cohort(events).collect():
        assert abs(est - exact[month]) <= 0.05 * exact[month]


def test_quantile_ranks_within_one_percent(spark, sf):
    lags = pay.months_to_first_payment(claim_events_of(Inputs.read(spark, sf), keep_dates=True)).withColumn(
        "cohort_month", F.trunc("incurred_date", "month")
    )
    days = {}
    for month, d in lags.select("cohort_month", "days").collect():
        days.setdefault(month, []).append(d)
    for month, n, p50, p90 in diag.approx_lag_quantiles(lags).collect():
        values = sorted(days[month])
        tolerance = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(r - target) <= tolerance for r in ranks)


def test_heavy_policies_are_exact(spark, sf):
    events = claim_events_of(Inputs.read(spark, sf)).filter(F.col("policy_id").isNotNull())
    total = events.agg(F.sum("weight")).first()[0]
    shares = {r[0]: r[1] / total for r in events.groupBy("policy_id").agg(F.sum("weight")).collect()}
    got = {r[0]: r[1] for r in diag.heavy_policies(events).collect()}
    assert set(got) == {p for p, s in shares.items() if s >= 0.01}
    for p, s in got.items():
        assert abs(s - shares[p]) <= 0.001


def test_projection_laws(spark, sf):
    factors = reports.development_factors(spark, sf, as_of=AS_OF).collect()
    assert [r["lag"] for r in factors] == list(range(1, 28))
    assert all(r["factor"] is None or r["factor"] >= 1.0 for r in factors)
    for r in reports.ultimate_frequency_projection(spark, sf, as_of=AS_OF).collect():
        assert r["projected_claims"] >= r["latest_claims"] - 1e-9
        if r["latest_lag"] == 28:
            assert r["projected_claims"] == pytest.approx(r["latest_claims"])


def test_forecast_keeps_visible_cells(spark, sf):
    forecast = reports.immature_cell_forecast(spark, sf, as_of=AS_OF)
    long = reports.claim_frequency_triangle_long(spark, sf, as_of=AS_OF, table=None)
    visible = {(r[0], r[1]): float(r[3]) for r in long.collect() if r[3] is not None}
    rows = forecast.collect()
    assert len(rows) == long.count()
    for r in rows:
        if not r["forecast"] and r["lives"]:
            assert r["rate"] == pytest.approx(visible[(r["cohort_month"], r["lag"])], abs=0.006)


def test_bootstrap_intervals_are_ordered(spark, data_dir):
    rows = reports.bootstrap_frequency_intervals(spark, os.path.join(data_dir, "sf0.001"), as_of=AS_OF, replicates=30).collect()
    assert rows
    for r in rows:
        if r["rate_p05"] is not None:
            assert r["rate_p05"] <= r["rate_p50"] <= r["rate_p95"]
            assert r["replicates"] == 30


def _rmse(df, prediction):
    return df.agg(F.sqrt(F.avg((prediction - F.col("lag_months")) ** 2))).first()[0]
