"""The month-end run, and triangles narrowed by an attribute of the saved query's policies."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from runoff.operators.scope import scope_rows
from runoff.plans import history, month_end, reports, storage
from runoff.plans.triangle import Inputs, long_triangle
from runoff.sources.schemas import SCHEMAS
from tests.fixtures import GOLDEN_AS_OF, golden_rows, inputs_of


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_run_and_rerun(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    i = Inputs.read(spark, folder, scopes=True)
    t0, t1 = dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1)
    got = month_end.monthly_report_run(spark, folder, "2024-06-17 12:00:00")
    first = rows(got)
    months = F.col("report_month").isNull() | F.col("report_month").between(0, 12)
    usable = i.replace(enrollment_reports=i.enrollment_reports.where(months))
    want, before = {}, {}
    for query in (r.query_id for r in i.saved_queries.select("query_id").distinct().limit(4).collect()):
        for t, cells in ((t0, before), (t1, want)):
            scope = scope_rows(i.query_scopes, query)
            for r in long_triangle(history.known_at(usable, t), t, scope).where("value is not null").collect():
                cells[query, r.cohort_month, r.lag] = (r.lives, r.value)
    queries = {key[0] for key in want}
    assert queries and {r[:5] for r in first if r[0] in queries} == {(*key, *cell) for key, cell in want.items()}
    for query, cohort, lag, _, value, previous, change in first:
        if query in queries:
            assert previous == before.get((query, cohort, lag), (None, None))[1]
            assert change == ("new" if previous is None else "same" if previous == value else "changed")

    path = month_end.published_path(spark, folder)
    published = lambda: rows(storage.read_snapshots(spark, path, month_end.PUBLISHED))
    once, hidden = published(), [r for r in published() if r[4] is None]
    bad = {name: spark.table(f"runoff_inputs.{name}_quarantine").count() for name in ("payment_requests", "enrollment_reports")}
    assert hidden and bad["payment_requests"] == reports.validate_payment_requests(spark, folder).where("reason is not null").count() > 0
    assert bad["enrollment_reports"] == reports.validate_enrollment_reports(spark, folder).where("reason is not null").count() > 0
    assert rows(month_end.monthly_report_run(spark, folder, "2024-06-01")) == first and published() == once


def test_nothing_is_changed_without_new_rows(spark, data_dir):
    got = month_end.monthly_report_run(spark, os.path.join(data_dir, "sf0.001"), "2027-03-05")
    assert {r.change for r in got.select("change").distinct().collect()} <= {"new", "same"}


def test_triangle_of_one_region(spark):
    """Claims of policy 1 only: the golden claims 101, 103 and 105, 106, 108; lives stay those of all policies."""
    t = dt.datetime(2020, 1, 1)
    scopes = [(7, 1, "Large", " North\t", None, t), (7, 2, "Large", "south", None, t), (7, 3, "Large", None, None, t), (8, 2, "Large", "NORTH", None, t)]
    i = inputs_of(spark, golden_rows())
    region = scope_rows(spark.createDataFrame(scopes, SCHEMAS["query_scopes"]), 7, region="nOrTh ")
    got = long_triangle(i, GOLDEN_AS_OF, region).where("value is not null").orderBy("cohort_month", "lag").collect()
    by_month = {}
    for r in got:
        by_month.setdefault(r.cohort_month.month, []).append(r.value)
    # January: claim 101 is paid in January and 103 in March, per 1,960 member-months. February: 105 in March, per 300.
    assert by_month[1] == [Decimal(x) for x in ("0.51", "0.51", "1.02", "1.02", "1.02")]
    assert by_month[2] == [Decimal(x) for x in ("0.00", "3.33", "3.33", "3.33")]
    assert by_month[3] == [Decimal("1.00")] * 3 and 4 not in by_month
