"""Reports by claim type and policy against values worked by hand from small made-up tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from runoff.operators import development as dev
from runoff.operators import projection as proj
from runoff.plans import reports, segments
from runoff.plans.history import known_at
from runoff.plans.triangle import Inputs, claim_events_of, exposure_of
from tests.fixtures import GOLDEN_AS_OF, frames, golden_rows

D = dt.date


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root, rows = tmp_path_factory.mktemp("tables"), golden_rows()
    # One claim type in several spellings.
    rows["claims"] = [(*r[:2], ("MEDICAL", " medical ", "Medical\t")[n % 3], *r[3:]) for n, r in enumerate(rows["claims"])]
    # A payment row that was sent twice.
    rows["payment_requests"].append(rows["payment_requests"][0])
    for name, df in frames(spark, rows).items():
        df.write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_one_claim_type_gives_the_whole_triangle(spark, folder):
    got = segments.triangle_by_claim_type(spark, folder, GOLDEN_AS_OF)
    whole = reports.claim_frequency_triangle_long(spark, folder, GOLDEN_AS_OF).collect()
    assert whole and {tuple(r) for r in got.collect()} == {("MEDICAL", *r) for r in whole}


def test_paid_amounts_develop_by_their_factors(spark, folder):
    got = {r.cohort_month: tuple(r)[1:] for r in segments.ultimate_paid_amount_projection(spark, folder, GOLDEN_AS_OF).collect()}
    # The sent-twice row adds 10 to January from its first month on, so the factors are 60/30, 90/50, 1, ...
    assert got == {
        D(2020, 1, 1): (5, Decimal("60.00"), 60.0),
        D(2020, 2, 1): (4, Decimal("20.00"), 20.0),
        D(2020, 3, 1): (3, Decimal("10.00"), 10.0),
        D(2020, 4, 1): (2, Decimal("10.00"), pytest.approx(18.0)),
    }


def test_policy_experience(spark, folder):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in segments.policy_month_experience(spark, folder).collect()}
    assert got[1, D(2020, 1, 1)] == (100, 2, Decimal("40.00"), Decimal("20.00"))
    assert got[1, D(2020, 2, 1)] == (110, 1, Decimal("10.00"), Decimal("9.09"))
    assert got[1, D(2020, 3, 1)] == (None, 1, Decimal("10.00"), None)
    assert got[3, D(2020, 3, 1)] == (None, 0, Decimal("0.00"), None)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_backtest_repeats_past_projections(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    inputs, as_of = Inputs.read(spark, folder), dt.datetime(2025, 6, 10, 12)

    def counts(known, clock):
        cells = dev.incremental_cells(claim_events_of(known_at(inputs, known)))
        return proj.count_development(dev.cumulate_cells(cells), F.lit(clock).cast("timestamp_ntz"))

    got = segments.projection_backtest(spark, folder, as_of).collect()
    reached = {r.cohort_month: r.n for r in counts(as_of, as_of).where("lag = 28").collect()}
    starts = sorted({r.valuation_date for r in got})
    assert starts and starts[-1] <= D(2025, 6, 1)
    for start in (starts[0], starts[len(starts) // 2], starts[-1]):
        then = counts(start, start)
        past = proj.ultimate_projection(then, proj.development_factors(then), exposure_of(inputs)).where("latest_lag < 28").collect()
        expected = {r.cohort_month: (r.latest_lag, pytest.approx(r.projected_claims), reached.get(r.cohort_month, 0)) for r in past if r.cohort_month < D(2023, 2, 2)}
        assert {r.cohort_month: tuple(r)[2:5] for r in got if r.valuation_date == start} == expected
