"""Plan checks: the triangle stays JVM-side, has no Cartesian product, scans each table once and prunes."""

import os

from runoff.plans.triangle import Inputs, claim_frequency_triangle
from runoff.sources.tables import SchemaMismatch, check_schema, read_table
from runoff.sources.schemas import SCHEMAS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_triangle_plan_shape(spark, data_dir):
    df = claim_frequency_triangle(Inputs.read(spark, os.path.join(data_dir, "sf0.01")), "2024-01-01 00:00:00")
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert plan.count("payment_requests.parquet") == 1
    assert plan.count("claims.parquet") == 1


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    from runoff.operators.payments import payment_candidates

    i = Inputs.read(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(payment_candidates(i.payment_requests, i.submissions))
    scan = [line for line in plan.splitlines() if "payment_requests.parquet" in line][0]
    assert "IsNotNull(check_date)" in scan
    assert "amount" not in scan.split("ReadSchema:")[1]


def test_building_the_plan_runs_no_job(spark, data_dir):
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    claim_frequency_triangle(Inputs.read(spark, os.path.join(data_dir, "sf0.01")), "2024-01-01 00:00:00")
    assert len(tracker.getJobIdsForGroup(None)) == before


def test_schema_mismatch_is_caught(spark):
    wrong = SCHEMAS["claims"].fromJson(SCHEMAS["claims"].jsonValue())
    wrong.fields[1].dataType = SCHEMAS["policies"]["policy_number"].dataType
    try:
        check_schema(wrong, SCHEMAS["claims"], "claims")
    except SchemaMismatch as e:
        assert "incurred_date" in str(e)
    else:
        raise AssertionError("mismatch not detected")


def test_declared_read_matches_files(spark, data_dir):
    for name in SCHEMAS:
        df = read_table(spark, os.path.join(data_dir, "sf0.001"), name, validate=True)
        assert df.schema == SCHEMAS[name]
