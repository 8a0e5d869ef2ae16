"""Reports over a folder of small made-up tables, against cells worked out by hand."""

import collections
import datetime as dt
import os
from decimal import Decimal

import pytest

from runoff.operators.scope import scope_rows
from runoff.plans import reports
from runoff.plans.triangle import long_triangle
from runoff.sources.tables import read_table
from tests.fixtures import GOLDEN_AS_OF, frames, golden_rows

JAN, FEB, MARCH, APRIL, MAY = (dt.date(2020, month, 1) for month in range(1, 6))


def _folder(spark, path, rows) -> str:
    for name, df in frames(spark, rows).items():
        df.coalesce(1).write.parquet(os.path.join(path, f"{name}.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return _folder(spark, tmp_path_factory.mktemp("tables"), golden_rows())


def test_cells_by_development_month(spark, folder):
    expected = {
        (JAN, 1, JAN, 1, 1960, Decimal("0.51")), (JAN, 3, MARCH, 3, 1960, Decimal("1.53")),
        (FEB, 2, MARCH, 2, 300, Decimal("6.67")), (MARCH, 1, MARCH, 1, None, Decimal("1.00")), (APRIL, 2, MAY, 1, 100, Decimal("10.00")),
    }
    assert set(map(tuple, reports.align_development(spark, folder).collect())) == expected
    last = (MAY, 29, dt.date(2022, 9, 1), 1, None, Decimal("1.00"))
    assert set(map(tuple, reports.align_development(spark, folder, horizon=29).collect())) == expected | {last}


def test_gaps_carry_the_last_rate_before_masking(spark, folder):
    starts = {JAN: (1960, "0.51 0.51 1.53"), FEB: (300, "0.00 6.67 6.67"), MARCH: (None, "1.00 1.00 1.00"), APRIL: (100, "0.00 10.00 10.00")}
    expected = set()
    for month, (lives, values) in starts.items():
        values = [Decimal(v) for v in values.split()]
        expected |= {(month, lag, lives, values[min(lag, 3) - 1]) for lag in range(1, 29)}
    assert set(map(tuple, reports.fill_forward(spark, folder).collect())) == expected


def test_horizon_and_rate_base(spark, folder):
    got = reports.triangle_custom_horizon(spark, folder, GOLDEN_AS_OF, horizon=2, per=100).orderBy("cohort_month", "lag").collect()
    assert [(r.cohort_month, r.lag, str(r.value)) for r in got] == [
        (JAN, 1, "0.05"), (JAN, 2, "0.05"), (FEB, 1, "0.00"), (FEB, 2, "0.67"), (MARCH, 1, "1.00"), (MARCH, 2, "1.00"), (APRIL, 1, "0.00"), (APRIL, 2, "1.00"),
    ]
    with pytest.raises(ValueError):
        reports.triangle_custom_horizon(spark, folder, horizon=0)


def test_restatements_show_cells_that_only_one_side_has(spark, tmp_path):
    rows = golden_rows()
    late = dt.datetime(2020, 7, 1)
    # The only payment of March, a month without exposure, and the second one of January are loaded late.
    rows["payment_requests"] = [p[:-1] + (late,) if p[0] in (4, 9) else p for p in rows["payment_requests"]]
    got = reports.triangle_restatements(spark, _folder(spark, tmp_path, rows), GOLDEN_AS_OF, dt.datetime(2020, 8, 1)).collect()
    march = {r.lag: r for r in got if r.cohort_month == MARCH}
    assert sorted(march) == list(range(1, 29))
    assert all((r.present_before, r.present_after, r.lives_after) == (False, True, None) for r in march.values())
    assert [march[lag].value_after for lag in (1, 3, 4, 28)] == [Decimal("1.00"), Decimal("1.00"), None, None]
    others = {(r.cohort_month, r.lag, r.present_before, str(r.value_before), str(r.value_after)) for r in got if r.cohort_month != MARCH}
    assert others == {(JAN, lag, True, "1.02", "1.53") for lag in (3, 4, 5)}


def test_all_saved_queries_equal_each_alone(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    together = reports.triangles_for_all_saved_queries(spark, base, GOLDEN_AS_OF.replace(year=2025), table=None).collect()
    inputs, scopes = reports._inputs(spark, base), read_table(spark, base, "query_scopes")
    for query in sorted(r.query_id for r in read_table(spark, base, "saved_queries").collect())[:3]:
        alone = long_triangle(inputs, GOLDEN_AS_OF.replace(year=2025), scope_rows(scopes, query)).select("cohort_month", "lag", "lives", "value")
        own = [(r.cohort_month, r.lag, r.lives, r.value) for r in together if r.query_id == query]
        assert collections.Counter(own) == collections.Counter(map(tuple, alone.collect()))
