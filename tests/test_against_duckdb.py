"""Every report that plain SQL can state, compared with DuckDB on the sf0.01 tables."""

import os

import pytest

from runoff.plans import duckdb_sql as sql
from runoff.plans import reports
from tests.compare import assert_same, duck

CASES = [
    (reports.first_payment, sql.FIRST_PAYMENT_SQL),
    (reports.payment_sequence, sql.PAYMENT_SEQUENCE_SQL),
    (reports.claim_events, sql.CLAIM_EVENTS_SQL),
    (reports.duplicate_payment_rows, sql.DUPLICATE_PAYMENT_ROWS_SQL),
    (reports.unpaid_claims_by_incurred_month, sql.UNPAID_CLAIMS_BY_INCURRED_MONTH_SQL),
    (reports.months_to_first_payment, sql.MONTHS_TO_FIRST_PAYMENT_SQL),
    (reports.lag_distribution, sql.LAG_DISTRIBUTION_SQL),
    (reports.incremental_cells, sql.INCREMENTAL_CELLS_SQL),
    (reports.cumulate_cells, sql.CUMULATE_CELLS_SQL),
    (reports.rate_per_exposure, sql.RATE_PER_EXPOSURE_SQL),
    (reports.development_spine, sql.DEVELOPMENT_SPINE_SQL),
    (reports.incremental_count_triangle, sql.INCREMENTAL_COUNT_TRIANGLE_SQL),
    (reports.claim_count_triangle, sql.CLAIM_COUNT_TRIANGLE_SQL),
    (reports.cohort_ordinals, sql.COHORT_ORDINALS_SQL),
    (reports.paid_month_ordinals, sql.PAID_MONTH_ORDINALS_SQL),
    (reports.cell_row_numbers, sql.CELL_ROW_NUMBERS_SQL),
    (reports.triangle_dimensions, sql.TRIANGLE_DIMENSIONS_SQL),
    (reports.top_policies_by_first_payments, sql.TOP_POLICIES_BY_FIRST_PAYMENTS_SQL),
    (reports.distinct_participants_by_cohort, sql.DISTINCT_PARTICIPANTS_BY_COHORT_SQL),
    (reports.triangle_reconciliation, sql.TRIANGLE_RECONCILIATION_SQL),
    (reports.cohorts_without_exposure, sql.COHORTS_WITHOUT_EXPOSURE_SQL),
    (reports.enrollment_base, sql.ENROLLMENT_BASE_SQL),
    (reports.project_exposure, sql.PROJECT_EXPOSURE_SQL),
    (reports.exposure_by_policy, sql.EXPOSURE_BY_POLICY_SQL),
    (reports.exposure_by_cohort, sql.EXPOSURE_BY_COHORT_SQL),
    (reports.unknown_term_policies, sql.UNKNOWN_TERM_POLICIES_SQL),
    (reports.enrollment_gaps, sql.ENROLLMENT_GAPS_SQL),
    (reports.reports_past_contract_end, sql.REPORTS_PAST_CONTRACT_END_SQL),
    (reports.enrollment_by_report_month, sql.ENROLLMENT_BY_REPORT_MONTH_SQL),
    (reports.validate_payment_requests, sql.VALIDATE_PAYMENT_REQUESTS_SQL),
    (reports.validate_enrollment_reports, sql.VALIDATE_ENROLLMENT_REPORTS_SQL),
    (reports.enrollment_report_upsert, sql.CURRENT_FILINGS_SQL),
    (reports.apply_scope, sql.APPLY_SCOPE_SQL),
    (reports.scope_fan_out, sql.SCOPE_FAN_OUT_SQL),
]

AS_OF = "2024-03-15 00:00:00"
CLOCKED = [
    (reports.claim_frequency_triangle, sql.CLAIM_FREQUENCY_TRIANGLE_SQL),
    (reports.claim_frequency_triangle_long, sql.CLAIM_FREQUENCY_TRIANGLE_LONG_SQL),
    (reports.claim_frequency_triangle_null_missing, sql.CLAIM_FREQUENCY_TRIANGLE_NULL_MISSING_SQL),
    (reports.latest_diagonal, sql.LATEST_DIAGONAL_SQL),
    (reports.paid_amount_triangle, sql.PAID_AMOUNT_TRIANGLE_SQL),
    (reports.development_factors, sql.DEVELOPMENT_FACTORS_SQL),
    (reports.claim_frequency_triangle_scoped, sql.CLAIM_FREQUENCY_TRIANGLE_SCOPED_SQL),
    (reports.claim_frequency_triangle_fan_out, sql.CLAIM_FREQUENCY_TRIANGLE_FAN_OUT_SQL),
]


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf, con, job, query):
    assert_same(job(spark, sf), con, query)


@pytest.mark.parametrize("job,query", CLOCKED, ids=[c[0].__name__ for c in CLOCKED])
def test_matches_duckdb_with_clock(spark, sf, con, job, query):
    assert_same(job(spark, sf, as_of=AS_OF), con, sql.fill(query, AS_OF))
