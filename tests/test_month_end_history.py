"""The monthly history built in one pass against one triangle for each month."""

import datetime as dt
import os
import re

import pytest

from runoff.operators import known_cells as known
from runoff.plans import history
from runoff.plans.triangle import Inputs
from tests.fixtures import frames, golden_rows


def by_month(inputs, months):
    got = {month: set() for month in months}
    for row in history.triangles_by_month_start(inputs, months[-1]).collect():
        if row.valuation_date in got:
            got[row.valuation_date].add(tuple(row)[1:])
    return got


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_each_month_equals_its_own_triangle(spark, data_dir, tables):
    inputs = Inputs.read(spark, os.path.join(data_dir, tables))
    months = [dt.date(2022, 3, 1), dt.date(2023, 8, 1), dt.date(2024, 6, 1), dt.date(2025, 5, 1)]
    got = by_month(inputs, months)
    assert any(got.values())
    for month in months:
        assert got[month] == {tuple(row) for row in history.triangle_as_known_at(inputs, month).collect()}


def test_filings_that_come_late_take_over_the_projection(spark):
    rows = golden_rows()
    # Made up: filings arrive out of order over four months, one on the first moment of a month, one never.
    arrivals = [dt.datetime(2020, 4, 9), dt.datetime(2020, 3, 1), dt.datetime(2020, 3, 5), dt.datetime(2020, 5, 31, 23), dt.datetime(2020, 6, 1), dt.datetime(2020, 3, 2), dt.datetime(2020, 5, 1), None]
    rows["enrollment_reports"] = [(*row[:-1], at) for row, at in zip(rows["enrollment_reports"], arrivals)]
    tables = frames(spark, {name: own for name, own in rows.items() if name != "enrollment_reports"})
    schema = "report_id long, policy_id long, report_year int, report_month int, tier1 int, tier2 int, tier3 int, tier4 int, received_at timestamp_ntz"
    inputs = Inputs(enrollment_reports=spark.createDataFrame(rows["enrollment_reports"], schema), **tables)
    months = [dt.date(2020, m, 1) for m in range(3, 9)]
    got = by_month(inputs, months)
    for month in months:
        assert got[month] == {tuple(row) for row in history.triangle_as_known_at(inputs, month).collect()}
    lives = {month.month: {row[2] for row in got[month] if row[0] == dt.date(2020, 1, 1)} for month in months}
    # Policy 1 has 110 members with 10 months left from April on, 100 more from May on; policy 2 has 50 with 12 left in June.
    assert lives[4] == {110 + 110 * 10} and lives[5] == {210 + 110 * 10} and lives[6] == {260 + 110 * 10 + 50 * 12}


def test_each_submission_is_gathered_once(spark):
    """Payments are dealt out once and followed without sorting them again for each step."""
    rows = frames(spark, golden_rows())
    changes = known.first_payment_changes(rows["payment_requests"], rows["submissions"])
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Window" not in plan and "Sort " not in plan


def test_what_a_task_gathers_does_not_grow_with_the_input(spark, monkeypatch):
    """Rows are dealt over more tasks the more there are, and before any of them are gathered."""
    rows = frames(spark, golden_rows())
    payments, submissions = rows["payment_requests"], rows["submissions"]
    expected = sorted(known.first_payment_changes(payments, submissions).collect())
    monkeypatch.setattr(known, "ROWS_PER_TASK", 1)
    changes = known.first_payment_changes(payments, submissions)
    plan = changes._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\(submission_id#\d+L?, (\d+)\)", plan)
    assert dealt == [str(payments.count() + submissions.count())]
    assert "Aggregate" not in plan[plan.index("Exchange") :]
    assert sorted(changes.collect()) == expected
