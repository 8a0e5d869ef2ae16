"""The golden triangle's variants: each changes the inputs to exercise one rule."""

import copy
import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from runoff.operators import scope as sc
from runoff.plans.triangle import claim_frequency_triangle, long_triangle
from runoff.sources.schemas import SCHEMAS
from tests.fixtures import GOLDEN_AS_OF, golden_rows, inputs_of

D = dt.date


def _cells(df, label):
    row = [r for r in df.collect() if r["incurred_month"] == label]
    assert len(row) == 1, label
    return row[0]


def _without_claims(rows, ids):
    rows = copy.deepcopy(rows)
    rows["payment_requests"] = [p for p in rows["payment_requests"] if p[1] not in ids]
    return rows


def test_running_total_restarts_per_cohort(spark):
    rows = _without_claims(golden_rows(), {102, 103})
    fixed = claim_frequency_triangle(inputs_of(spark, rows), GOLDEN_AS_OF)
    legacy = claim_frequency_triangle(inputs_of(spark, rows), GOLDEN_AS_OF, legacy=True)
    assert _cells(fixed, "02/01/2020")["dev_2"] == Decimal("6.67")
    assert _cells(legacy, "02/01/2020")["dev_2"] == Decimal("10.00")


def test_legacy_equals_plain_when_first_cohort_has_several_cells(spark):
    i = inputs_of(spark, golden_rows())
    plain = claim_frequency_triangle(i, GOLDEN_AS_OF).collect()
    legacy = claim_frequency_triangle(i, GOLDEN_AS_OF, legacy=True).collect()
    assert plain == legacy


def test_duplicate_report_doubles_exposure(spark):
    rows = golden_rows()
    rows["enrollment_reports"].append(rows["enrollment_reports"][3])
    df = claim_frequency_triangle(inputs_of(spark, rows), GOLDEN_AS_OF)
    assert _cells(df, "01/01/2020")["lives"] == 2610


def test_null_missing_gives_zero_rates(spark):
    df = claim_frequency_triangle(inputs_of(spark, golden_rows()), GOLDEN_AS_OF, on_missing="null")
    march = _cells(df, "03/01/2020")
    assert march["lives"] is None
    assert [march[f"dev_{k}"] for k in (1, 2, 3, 4)] == [Decimal("0.00")] * 3 + [None]


def test_zero_exposure_gives_zero_cells_without_error(spark):
    rows = golden_rows()
    rows["policies"] = [p if p[0] != 4 else p[:4] + (1,) + p[5:] for p in rows["policies"]]
    rows["enrollment_reports"] = [r if r[1] != 4 else r[:4] + (0, 0, 0, 0, r[8]) for r in rows["enrollment_reports"]]
    april = _cells(claim_frequency_triangle(inputs_of(spark, rows), GOLDEN_AS_OF), "04/01/2020")
    assert april["lives"] == 0
    assert [april["dev_1"], april["dev_2"], april["dev_3"]] == [Decimal("0.00"), Decimal("0.00"), None]


def test_null_tier_gives_null_lives_and_zero_cells(spark):
    rows = golden_rows()
    rows["enrollment_reports"] = [r if r[1] != 4 else r[:4] + (None,) + r[5:] for r in rows["enrollment_reports"]]
    april = _cells(claim_frequency_triangle(inputs_of(spark, rows), GOLDEN_AS_OF), "04/01/2020")
    assert april["lives"] is None
    assert [april["dev_1"], april["dev_2"]] == [Decimal("0.00"), Decimal("0.00")]


def test_scope_once_or_fan_out(spark):
    i = inputs_of(spark, golden_rows())
    # A made-up saved query 1 that lists policy 1 twice.
    scopes = spark.createDataFrame(
        [(1, 1, "A", "North", "B", dt.datetime(2020, 1, 1))] * 2, SCHEMAS["query_scopes"]
    )
    rows = sc.scope_rows(scopes, 1)
    once = _cells(claim_frequency_triangle(i, GOLDEN_AS_OF, scope_rows=rows), "01/01/2020")
    fan = _cells(claim_frequency_triangle(i, GOLDEN_AS_OF, scope_rows=rows, fan_out=True), "01/01/2020")
    assert (once["lives"], once["dev_3"]) == (1960, Decimal("1.02"))
    assert (fan["lives"], fan["dev_3"]) == (1960, Decimal("2.04"))


def test_identical_payment_rows_raise_weight(spark):
    rows = golden_rows()
    rows["payment_requests"].append(rows["payment_requests"][0])
    df = claim_frequency_triangle(inputs_of(spark, rows), GOLDEN_AS_OF)
    assert _cells(df, "01/01/2020")["dev_1"] == Decimal("1.02")


def test_mask_is_strict_at_month_start(spark):
    i = inputs_of(spark, golden_rows())
    at = _cells(claim_frequency_triangle(i, dt.datetime(2020, 6, 1)), "01/01/2020")
    after = _cells(claim_frequency_triangle(i, dt.datetime(2020, 6, 1, 0, 0, 1)), "01/01/2020")
    assert at["dev_5"] is None
    assert after["dev_5"] == Decimal("1.53")


def test_no_payments_gives_no_rows_and_thirty_columns(spark):
    rows = golden_rows()
    rows["payment_requests"] = []
    df = claim_frequency_triangle(inputs_of(spark, rows), GOLDEN_AS_OF)
    assert len(df.columns) == 30
    assert df.count() == 0


def test_long_and_wide_agree(spark):
    i = inputs_of(spark, golden_rows())
    long = long_triangle(i, GOLDEN_AS_OF)
    wide = claim_frequency_triangle(i, GOLDEN_AS_OF)
    from runoff.operators.development import to_long

    back = to_long(wide).select("cohort_month", "lag", "lives", "value")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, long.collect()))


def test_advancing_clock_only_reveals_cells(spark):
    i = inputs_of(spark, golden_rows())
    early = {(r[0], r[1]): r[3] for r in long_triangle(i, dt.datetime(2020, 4, 10)).collect()}
    late = {(r[0], r[1]): r[3] for r in long_triangle(i, dt.datetime(2020, 9, 10)).collect()}
    for key, value in early.items():
        if value is not None:
            assert late[key] == value


def test_visible_cells_never_fall_and_hidden_form_suffix(spark):
    df = claim_frequency_triangle(inputs_of(spark, golden_rows()), GOLDEN_AS_OF)
    for row in df.collect():
        cells = [row[f"dev_{k}"] for k in range(1, 29)]
        visible = [c for c in cells if c is not None]
        assert visible == sorted(visible)
        assert cells[: len(visible)] == visible
