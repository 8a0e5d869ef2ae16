"""Report jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables (one
Parquet file or folder per table) plus the report's parameters, and returns
the result as a DataFrame. Jobs whose purpose is to store a result write it
to a managed table and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import functools
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.functions.clock import as_of_literal
from runoff.operators import development as dev
from runoff.operators import diagnostics as diag
from runoff.operators import exposure as exp
from runoff.operators import payments as pay
from runoff.operators import scope as sc
from runoff.plans import storage
from runoff.plans.triangle import (
    Inputs,
    claim_frequency_triangle as claim_frequency_triangle_of,
    claim_events_of,
    enrollment_base_of,
    exposure_of,
    first_payments_of,
    long_triangle,
    projected_exposure_of,
    triangles_by_query,
)
from runoff.sources.tables import read_table

LONG_COLUMNS = ["cohort_month", "lag", "lives", "value"]


def _inputs(spark: SparkSession, base_dir: str, scopes: bool = False) -> Inputs:
    return Inputs.read(spark, base_dir, scopes=scopes)


def default_query_id(i: Inputs):
    """The saved query a scoped report uses when none is named: the one with the lowest id."""
    return i.saved_queries.select(F.min("query_id")).scalar()


def _query(i: Inputs, query_id):
    return default_query_id(i) if query_id is None else query_id


def _ordered_wide(table: DataFrame) -> DataFrame:
    return table.orderBy(F.to_date("incurred_month", "MM/dd/yyyy"))


# Claim path ---------------------------------------------------------------


def first_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest dated payment of each submission, weighted by its identical rows."""
    return first_payments_of(_inputs(spark, base_dir))


def payment_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dated payment candidate of a submission, numbered in check-date order."""
    i = _inputs(spark, base_dir)
    return pay.payment_sequence(i.payment_requests, i.submissions)


def claim_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """First payments with their claim's incurred month and the paid month."""
    return claim_events_of(_inputs(spark, base_dir))


def apply_scope(spark: SparkSession, base_dir: str, query_id=None) -> DataFrame:
    """Claim events of one saved query's policy population, each counted once."""
    i = _inputs(spark, base_dir, scopes=True)
    return sc.apply_scope(claim_events_of(i), sc.scope_rows(i.query_scopes, _query(i, query_id)))


def scope_fan_out(spark: SparkSession, base_dir: str, query_id=None) -> DataFrame:
    """Claim events paired with every matching scope row of one saved query."""
    i = _inputs(spark, base_dir, scopes=True)
    return sc.scope_fan_out(claim_events_of(i), sc.scope_rows(i.query_scopes, _query(i, query_id)))


def duplicate_payment_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment ids found in more than one payment row."""
    return pay.duplicate_payment_rows(read_table(spark, base_dir, "payment_requests"))


def unpaid_claims_by_incurred_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims per incurred month and those still without a dated payment."""
    i = _inputs(spark, base_dir)
    return diag.unpaid_claims_by_incurred_month(i.claims, first_payments_of(i))


def months_to_first_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months and days from incurred date to first check, per claim."""
    return pay.months_to_first_payment(claim_events_of(_inputs(spark, base_dir), keep_dates=True))


def lag_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-paid claim weight at each development month, all lags included."""
    return diag.lag_distribution(claim_events_of(_inputs(spark, base_dir)))


# Cells and development ------------------------------------------------------


def incremental_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-paid claim weight per incurred month and paid month."""
    return dev.incremental_cells(claim_events_of(_inputs(spark, base_dir)))


def cumulate_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total of first-paid claims within each incurred month."""
    return dev.cumulate_cells(dev.incremental_cells(claim_events_of(_inputs(spark, base_dir))))


def _rated(i: Inputs, per=dev.PER, on_missing: str = "count") -> DataFrame:
    cells = dev.incremental_cells(claim_events_of(i))
    return dev.rate_per_exposure(dev.cumulate_cells(cells), exposure_of(i), per=per, on_missing=on_missing)


def rate_per_exposure(spark: SparkSession, base_dir: str, per=dev.PER, on_missing: str = "count") -> DataFrame:
    """Cumulative first-paid claims per ``per`` member-months of the cohort month."""
    return _rated(_inputs(spark, base_dir), per, on_missing)


def align_development(spark: SparkSession, base_dir: str, horizon: int = dev.HORIZON) -> DataFrame:
    """Rated cells keyed by development month 1 to ``horizon``."""
    return dev.align_development(_rated(_inputs(spark, base_dir)), horizon)


def development_spine(spark: SparkSession, base_dir: str, horizon: int = dev.HORIZON) -> DataFrame:
    """Every lag 1 to ``horizon`` of every cohort with a cell in that range."""
    cells = dev.cumulate_cells(dev.incremental_cells(claim_events_of(_inputs(spark, base_dir))))
    return dev.development_spine(cells.withColumn("lag", dev.lag_of()).filter(F.col("lag").between(1, horizon)), horizon)


def fill_forward(spark: SparkSession, base_dir: str) -> DataFrame:
    """The triangle's cells with gaps carried forward, before masking."""
    aligned = dev.align_development(_rated(_inputs(spark, base_dir)))
    return dev.fill_development(aligned)


def incremental_count_triangle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims paid in each development month 1 to 28 alone."""
    return dev.incremental_count_triangle(dev.incremental_cells(claim_events_of(_inputs(spark, base_dir))))


def claim_count_triangle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative first-paid claim counts at observed lags 1 to 28."""
    cells = dev.incremental_cells(claim_events_of(_inputs(spark, base_dir)))
    return dev.claim_count_triangle(dev.cumulate_cells(cells))


def cohort_ordinals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense ordinal of each incurred month among claim events."""
    return diag.dense_ordinals(claim_events_of(_inputs(spark, base_dir)), "cohort_month")


def paid_month_ordinals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense ordinal of each paid month among claim events."""
    return diag.dense_ordinals(claim_events_of(_inputs(spark, base_dir)), "paid_month")


def cell_row_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of every cell in incurred-then-paid month order."""
    return diag.cell_row_numbers(dev.incremental_cells(claim_events_of(_inputs(spark, base_dir))))


def triangle_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells, incurred months and paid months of the cell table."""
    return diag.triangle_dimensions(dev.incremental_cells(claim_events_of(_inputs(spark, base_dir))))


def triangle_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts surviving each step from payment rows to triangle cells."""
    i = _inputs(spark, base_dir)
    return diag.triangle_reconciliation(i.payment_requests, i.submissions, first_payments_of(i), i.claims)


def top_policies_by_first_payments(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` policies with the most first-paid claims."""
    return diag.top_policies(claim_events_of(_inputs(spark, base_dir)), k)


def distinct_participants_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct members with a first-paid claim per incurred month."""
    return diag.distinct_participants_by_cohort(claim_events_of(_inputs(spark, base_dir)))


def approx_distinct_participants_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct members with a first-paid claim per incurred month."""
    return diag.approx_distinct_participants_by_cohort(claim_events_of(_inputs(spark, base_dir)))


def approx_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days to first check per incurred month."""
    lags = pay.months_to_first_payment(claim_events_of(_inputs(spark, base_dir), keep_dates=True))
    return diag.approx_lag_quantiles(lags)


def approx_heavy_policies(spark: SparkSession, base_dir: str, threshold: float = 0.01) -> DataFrame:
    """Policies holding at least ``threshold`` of all first-paid claims."""
    return diag.heavy_policies(claim_events_of(_inputs(spark, base_dir)), threshold)


def cohorts_without_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangle cohorts whose exposure is missing, null or zero."""
    i = _inputs(spark, base_dir)
    return diag.cohorts_without_exposure(dev.incremental_cells(claim_events_of(i)), exposure_of(i))


# Exposure path --------------------------------------------------------------


def enrollment_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable filings with tier total, start month, contract end and months remaining."""
    return enrollment_base_of(_inputs(spark, base_dir))


def project_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filings with the projection of each policy's latest filing to contract end."""
    return projected_exposure_of(_inputs(spark, base_dir))


def exposure_by_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported plus projected member-months per policy."""
    return exp.exposure_by_policy(projected_exposure_of(_inputs(spark, base_dir)))


def exposure_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member-months of the policies starting in each month."""
    return exposure_of(_inputs(spark, base_dir))


def unknown_term_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies with filings but no start date or term."""
    i = _inputs(spark, base_dir)
    return exp.unknown_term_policies(enrollment_base_of(i), i.policies)


def enrollment_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months inside a policy's filing history without a filing."""
    return exp.enrollment_gaps(enrollment_base_of(_inputs(spark, base_dir)))


def reports_past_contract_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filings dated after their policy's contract end."""
    return exp.reports_past_contract_end(enrollment_base_of(_inputs(spark, base_dir)))


def enrollment_by_report_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported member-months per calendar report month."""
    return exp.enrollment_by_report_month(enrollment_base_of(_inputs(spark, base_dir)))


# Triangles ------------------------------------------------------------------


def claim_frequency_triangle_long(
    spark: SparkSession, base_dir: str, as_of=None, table: str | None = "claim_frequency_triangle_long"
) -> DataFrame:
    """The long triangle, stored as ``table`` when a name is given."""
    long = long_triangle(_inputs(spark, base_dir), as_of).select(*LONG_COLUMNS)
    if table is None:
        return long
    return storage.replace_table(spark, long, table).orderBy("cohort_month", "lag")


def claim_frequency_triangle(
    spark: SparkSession, base_dir: str, as_of=None, table: str | None = "claim_frequency_triangle"
) -> DataFrame:
    """The wide claim frequency triangle, stored as ``table``, ordered by cohort date."""
    wide = claim_frequency_triangle_of(Inputs.read(spark, base_dir, validate=True), as_of)
    if table is None:
        return wide
    return _ordered_wide(storage.replace_table(spark, wide, table))


def claim_frequency_triangle_scoped(
    spark: SparkSession,
    base_dir: str,
    query_id=None,
    as_of=None,
    fan_out: bool = False,
    table: str | None = "claim_frequency_triangle_scoped",
    **attributes,
) -> DataFrame:
    """The triangle of one saved query's population, lives unscoped."""
    i = _inputs(spark, base_dir, scopes=True)
    rows = sc.scope_rows(i.query_scopes, _query(i, query_id), **attributes)
    wide = claim_frequency_triangle_of(i, as_of, scope_rows=rows, fan_out=fan_out)
    if table is None:
        return wide
    return _ordered_wide(storage.replace_table(spark, wide, table))


def claim_frequency_triangle_fan_out(spark: SparkSession, base_dir: str, query_id=None, as_of=None) -> DataFrame:
    """The scoped triangle with each claim counted once per matching scope row."""
    return claim_frequency_triangle_scoped(spark, base_dir, query_id, as_of, fan_out=True, table=None)


def scoped_triangle_with_filter(spark: SparkSession, base_dir: str, query_id=None, as_of=None, **attributes) -> DataFrame:
    """The scoped triangle after a filter on scope attributes (case and edge spaces ignored)."""
    return claim_frequency_triangle_scoped(spark, base_dir, query_id, as_of, table=None, **attributes)


def claim_frequency_triangle_null_missing(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The triangle with zero rates, not raw counts, for cohorts without exposure."""
    return claim_frequency_triangle_of(_inputs(spark, base_dir), as_of, on_missing="null")


def legacy_compatible_triangle(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The triangle with the legacy running total that could leak across the first two cohorts."""
    return claim_frequency_triangle_of(_inputs(spark, base_dir), as_of, legacy=True)


def triangle_custom_horizon(spark: SparkSession, base_dir: str, as_of=None, horizon: int = dev.HORIZON, per=dev.PER) -> DataFrame:
    """The long triangle with ``horizon`` development months and rates per ``per``."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    return long_triangle(
        _inputs(spark, base_dir), as_of, horizon=horizon, per=per, rate_type="decimal(18,2)"
    ).select(*LONG_COLUMNS)


def latest_diagonal(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The latest visible cell of each incurred month."""
    return dev.latest_diagonal(long_triangle(_inputs(spark, base_dir), as_of))


def triangles_for_all_saved_queries(
    spark: SparkSession, base_dir: str, as_of=None, table: str | None = "triangles_by_saved_query"
) -> DataFrame:
    """One scoped long triangle per saved query, all in one job, keyed by ``query_id``."""
    result = triangles_by_query(_inputs(spark, base_dir, scopes=True), as_of)
    if table is None:
        return result
    return storage.replace_table(spark, result, table).orderBy("query_id", "cohort_month", "lag")



# Validation and loading -----------------------------------------------------


def _split_outcomes(spark: SparkSession, classified: DataFrame, quarantine: str, validated: str) -> tuple[DataFrame, DataFrame]:
    """Writes rows with a reason to ``quarantine`` and the others (without reason) to ``validated``.

    The classification is written once, partitioned by outcome, and both
    tables are published from that single pass.
    """
    outcome = F.when(F.col("reason").isNotNull(), F.lit("quarantined")).otherwise(F.lit("validated"))
    both = storage.replace_table(
        spark, classified.withColumn("outcome", outcome), f"{quarantine}__{validated}", partition_by=["outcome"]
    )
    bad = storage.replace_table(spark, both.filter(F.col("outcome") == "quarantined").drop("outcome"), quarantine)
    good = storage.replace_table(
        spark, both.filter(F.col("outcome") == "validated").drop("outcome", "reason"), validated
    )
    return bad, good


def validate_payment_requests(
    spark: SparkSession,
    base_dir: str,
    quarantine: str = "payment_requests_quarantine",
    validated: str = "payment_requests_validated",
) -> DataFrame:
    """Classifies every payment row; quarantines those that cannot reach the triangle."""
    from runoff.operators.quality import classify_payment_requests

    i = _inputs(spark, base_dir)
    classified = classify_payment_requests(i.payment_requests, i.submissions, i.claims)
    bad, good = _split_outcomes(spark, classified, quarantine, validated)
    cols = ["payment_id", "submission_id", "check_date"]
    return bad.select(*cols, "reason").unionByName(good.select(*cols, F.lit(None).cast("string").alias("reason")))


def validate_enrollment_reports(
    spark: SparkSession,
    base_dir: str,
    quarantine: str = "enrollment_reports_quarantine",
    validated: str = "enrollment_reports_validated",
) -> DataFrame:
    """Classifies every enrollment filing; quarantines the rejected ones with their reason."""
    from runoff.operators.quality import classify_enrollment_reports

    i = _inputs(spark, base_dir)
    classified = classify_enrollment_reports(i.enrollment_reports, i.policies)
    bad, good = _split_outcomes(spark, classified, quarantine, validated)
    cols = ["report_id", "policy_id", "report_year", "report_month"]
    return bad.select(*cols, "reason").unionByName(good.select(*cols, F.lit(None).cast("string").alias("reason")))


INPUT_TABLES = (
    "policies",
    "enrollment_reports",
    "submissions",
    "claims",
    "payment_requests",
    "query_scopes",
    "saved_queries",
)


def load_input_tables(spark: SparkSession, base_dir: str, database: str = storage.INPUT_DATABASE) -> DataFrame:
    """Loads the seven input files into managed tables of ``database`` with their declared schemas.

    Each table has its own name there and replaces that of the previous load.
    Every file's schema is checked before anything is written, so a mismatch
    stops the job with no table changed. Rows are kept as given. Returns one
    row per table with the number of rows written.
    """
    frames = {name: read_table(spark, base_dir, name, validate=True) for name in INPUT_TABLES}
    storage.ensure_database(spark, database)
    for name, df in frames.items():
        df.write.mode("overwrite").format("parquet").saveAsTable(f"{database}.{name}")
    counts = [
        spark.table(f"{database}.{name}").select(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("rows"))
        for name in INPUT_TABLES
    ]
    return functools.reduce(DataFrame.unionByName, counts)


# Filing merges ---------------------------------------------------------------


def enrollment_report_upsert(spark: SparkSession, base_dir: str, table: str = "current_enrollment_filings") -> DataFrame:
    """Merges all enrollment filings of ``base_dir`` into its current-filings table and returns it.

    The stored table is kept per input folder, so filings of different
    sources never mix; merging the same filings again changes nothing.
    """
    from runoff.plans.history import source_key
    from runoff.plans.merges import merge_filings_into

    name = f"{table}_{source_key(base_dir)}"
    return merge_filings_into(spark, read_table(spark, base_dir, "enrollment_reports"), name)


# History ---------------------------------------------------------------------


def _month_start(d: dt.date) -> dt.date:
    return dt.date(d.year, d.month, 1)


def _months_back(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 - n, 12)
    return dt.date(y, m + 1, 1)


def triangle_as_known_at(spark: SparkSession, base_dir: str, cutoff=None) -> DataFrame:
    """The long triangle as it looked at ``cutoff`` (default: start of the current month)."""
    from runoff.plans import history

    cutoff = cutoff if cutoff is not None else _month_start(dt.date.today())
    return history.triangle_as_known_at(_inputs(spark, base_dir), cutoff)


def triangle_restatements(spark: SparkSession, base_dir: str, t0=None, t1=None) -> DataFrame:
    """Cells of the triangle published at ``t0`` changed by rows loaded before ``t1``.

    Defaults: ``t0`` twelve months before the start of the current month and
    ``t1`` the start of the current month.
    """
    from runoff.plans import history

    this_month = _month_start(dt.date.today())
    t0 = t0 if t0 is not None else _months_back(this_month, 12)
    t1 = t1 if t1 is not None else this_month
    return history.triangle_restatements(_inputs(spark, base_dir), t0, t1)


def triangle_snapshot_write(spark: SparkSession, base_dir: str, as_of=None, history_name: str = "triangle_history") -> DataFrame:
    """Stores the long triangle for ``as_of`` as one snapshot of the triangle history."""
    from runoff.plans import history

    path = storage.history_root(spark, f"{history_name}_{history.source_key(base_dir)}")
    return history.triangle_snapshot_write(spark, _inputs(spark, base_dir), path, as_of)


def triangle_snapshots_by_month(
    spark: SparkSession,
    base_dir: str,
    first_month=None,
    last_month=None,
    history_name: str = "triangle_month_end_history",
) -> DataFrame:
    """Month-end triangles as known at each month end, appended to a history and resumable.

    Defaults: the twelve months before the current one.
    """
    from runoff.plans import history

    this_month = _month_start(dt.date.today())
    first_month = first_month if first_month is not None else _months_back(this_month, 12)
    last_month = last_month if last_month is not None else _months_back(this_month, 1)
    path = storage.history_root(spark, f"{history_name}_{history.source_key(base_dir)}")
    return history.triangle_snapshots_by_month(spark, _inputs(spark, base_dir), path, first_month, last_month)


def paid_amount_triangle(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Cumulative paid amount by incurred month and development month 1 to 28."""
    from runoff.operators import amounts

    i = _inputs(spark, base_dir)
    cells = amounts.paid_amount_cells(i.payment_requests, i.submissions, i.claims)
    return amounts.paid_amount_triangle(cells, as_of_literal(as_of))


# Projection ------------------------------------------------------------------


def _counts(i: Inputs, as_of, keys=()):
    from runoff.operators import projection as proj

    cells = dev.incremental_cells(claim_events_of(i))
    return proj.count_development(dev.cumulate_cells(cells), as_of_literal(as_of))


def development_factors(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Volume-weighted age-to-age factors of first-paid claim counts from the visible triangle."""
    from runoff.operators import projection as proj

    counts = _counts(_inputs(spark, base_dir), as_of)
    return proj.all_lag_factors(proj.development_factors(counts))


def ultimate_frequency_projection(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Each incurred month's first-paid claims and frequency projected to development month 28."""
    from runoff.operators import projection as proj

    i = _inputs(spark, base_dir)
    counts = _counts(i, as_of)
    factors = proj.development_factors(counts)
    return proj.ultimate_projection(counts, factors, exposure_of(i))


def immature_cell_forecast(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The triangle with its hidden cells forecast by chain-ladder development."""
    from runoff.operators import projection as proj

    i = _inputs(spark, base_dir)
    counts = _counts(i, as_of)
    factors = proj.development_factors(counts)
    return proj.forecast_cells(counts, factors, exposure_of(i))


def bootstrap_frequency_intervals(
    spark: SparkSession, base_dir: str, as_of=None, replicates: int = 200, seed: int = 17
) -> DataFrame:
    """5th, 50th and 95th percentiles of each cohort's projected frequency over policy bootstrap samples."""
    from runoff.operators import projection as proj

    i = _inputs(spark, base_dir)
    clock = as_of_literal(as_of)
    exposure = exposure_of(i)
    events = claim_events_of(i)
    keys = ("replicate",)
    boot = proj.bootstrap_policy_cells(dev.policy_cells(events), replicates, seed)
    counts = proj.count_development(dev.cumulate_cells(boot, keys), clock, keys=keys)
    factors = proj.development_factors(counts, keys=keys)
    samples = proj.ultimate_projection(counts, factors, exposure, keys=keys)
    intervals = samples.groupBy("cohort_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("replicates"),
        F.percentile("projected_rate", [0.05, 0.5, 0.95]).alias("_q"),
    )
    point_counts = _counts(i, as_of)
    point = proj.ultimate_projection(point_counts, proj.development_factors(point_counts), exposure)
    return point.join(intervals, "cohort_month", "left").select(
        "cohort_month",
        "lives",
        "projected_rate",
        F.col("_q")[0].alias("rate_p05"),
        F.col("_q")[1].alias("rate_p50"),
        F.col("_q")[2].alias("rate_p95"),
        F.coalesce("replicates", F.lit(0)).cast("bigint").alias("replicates"),
    )


# Incremental and streaming ---------------------------------------------------


def incremental_cells_upsert(spark: SparkSession, base_dir: str, t0=None, t1=None) -> DataFrame:
    """Cells of rows loaded before ``t0``, with the load ``t0 <= created_at < t1`` merged in.

    The stored state holds the first payments of the rows before ``t0`` and
    of each load on its own, so merging a load never reads the rows before
    it; merging the same load again is skipped. Submissions and claims count
    as they are now. Defaults: ``t0`` twelve months before the start of the
    current month, ``t1`` the start of the current month.
    """
    from runoff.plans.cell_store import CellStore
    from runoff.plans.history import source_key

    this_month = _month_start(dt.date.today())
    t0 = t0 if t0 is not None else _months_back(this_month, 12)
    t1 = t1 if t1 is not None else this_month
    i = _inputs(spark, base_dir)
    lo, hi = as_of_literal(t0), as_of_literal(t1)
    store = CellStore(spark, storage.state_path(spark, "cell_stores", source_key(base_dir)))
    before = "before_" + re.sub(r"\W", "-", str(t0))
    # Loads that start at one time may overlap, so each is merged into what was there before all of them.
    load = before + "_to_" + re.sub(r"\W", "-", str(t1))
    store.merge(i.payment_requests.filter(F.col("created_at") < lo), before)
    store.merge(i.payment_requests.filter((F.col("created_at") >= lo) & (F.col("created_at") < hi)), load)
    return store.build(i.submissions, i.claims, [before, load], load)


def streaming_first_payment_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-paid cells maintained from payment rows read as a stream."""
    from runoff.plans.history import source_key
    from runoff.streaming import jobs

    i = _inputs(spark, base_dir)
    key = source_key(base_dir)
    return jobs.first_payment_cells(
        spark,
        jobs.stream_table(spark, base_dir, "payment_requests", files_per_batch=None),
        i.submissions,
        i.claims,
        storage.state_path(spark, "streams", f"first_payment_cells_{key}", "store"),
        storage.state_path(spark, "streams", f"first_payment_cells_{key}", "checkpoint"),
    )


def streaming_enrollment_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-filings table maintained from filings read as a stream."""
    from runoff.plans.history import source_key
    from runoff.streaming import jobs

    key = source_key(base_dir)
    return jobs.enrollment_upsert(
        spark,
        jobs.stream_table(spark, base_dir, "enrollment_reports", files_per_batch=None),
        f"streamed_enrollment_filings_{key}",
        storage.state_path(spark, "streams", f"enrollment_upsert_{key}", "checkpoint"),
    )


def payment_lag_model(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The month in which each unpaid claim will be paid, by a model of how long claims wait."""
    from runoff.operators import lag_model

    i, now = _inputs(spark, base_dir), as_of_literal(as_of)
    first = first_payments_of(i)
    features = lag_model.claim_features(i.claims, i.submissions, i.policies)
    claims = i.claims.count()
    spread = [lag_model.spread_claims(rows, claims) for rows in (features, first.select("submission_id", "check_date"))]
    model = lag_model.fit(lag_model.waiting_months(*spread, now))
    return lag_model.predict(model, lag_model.unpaid(features, first), now)


def streaming_triangle_refresh(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The long triangle kept current from payment rows and filings read as streams."""
    from runoff.plans.history import source_key
    from runoff.streaming import jobs

    i = _inputs(spark, base_dir)
    key = source_key(base_dir)
    return jobs.triangle_refresh(
        spark,
        jobs.stream_table(spark, base_dir, "payment_requests", files_per_batch=None),
        jobs.stream_table(spark, base_dir, "enrollment_reports", files_per_batch=None),
        i.policies,
        i.submissions,
        i.claims,
        storage.state_path(spark, "streams", f"triangle_refresh_{key}"),
        f"streamed_triangle_{key}",
        as_of,
    )
