"""Reports that explain the claim path: lags, ordinals, sizes and losses.

All of them aggregate claim events or cells with partial (map-side)
aggregation; the few that need an order over the whole result number the
small, calendar-bounded month or cell tables, never claim rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runoff.functions.months import month_floor
from runoff.operators.development import lag_of


def unpaid_claims_by_incurred_month(claims: DataFrame, first: DataFrame) -> DataFrame:
    """Claims per incurred month, and how many of them have no first payment yet."""
    dated = claims.filter(F.col("incurred_date").isNotNull()).select(
        F.col("claim_id").alias("submission_id"), month_floor("incurred_date").alias("cohort_month")
    )
    paid = first.select("submission_id", F.lit(True).alias("_paid"))
    joined = dated.join(paid, "submission_id", "left")
    return joined.groupBy("cohort_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        F.count_if(F.col("_paid").isNull()).cast("bigint").alias("unpaid"),
    )


def lag_distribution(events: DataFrame) -> DataFrame:
    """Claim weight and cohorts per development month, every lag included."""
    return (
        events.withColumn("lag", lag_of())
        .groupBy("lag")
        .agg(
            F.sum("weight").cast("bigint").alias("claims"),
            F.countDistinct("cohort_month").cast("bigint").alias("cohorts"),
        )
    )


def dense_ordinals(events: DataFrame, month: str) -> DataFrame:
    """Dense rank of each distinct month of ``month``, 1 for the earliest.

    Only distinct months reach the ranking window, a calendar-bounded table.
    """
    months = events.select(month).distinct()
    return months.select(month, F.dense_rank().over(Window.orderBy(month)).cast("int").alias("ordinal"))


def cell_row_numbers(cells: DataFrame) -> DataFrame:
    """Position of every cell in cohort-then-paid-month order, 1 to N.

    Cells are numbered within their cohort, and each cohort's offset is the
    number of cells in earlier cohorts; the running sum runs over one row per
    cohort only.
    """
    per_cohort = cells.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_cohort.select(
        "cohort_month",
        (
            F.sum("_n").over(Window.orderBy("cohort_month").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    )
    within = cells.select(
        "cohort_month",
        "paid_month",
        F.row_number().over(Window.partitionBy("cohort_month").orderBy("paid_month")).alias("_rn"),
    )
    return within.join(F.broadcast(offsets), "cohort_month").select(
        "cohort_month",
        "paid_month",
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rn")).cast("bigint").alias("row_number"),
    )


def triangle_dimensions(cells: DataFrame) -> DataFrame:
    """Cells, distinct cohorts and distinct paid months of the cell table, as one row."""
    return cells.agg(
        F.count(F.lit(1)).cast("bigint").alias("cells"),
        F.countDistinct("cohort_month").cast("bigint").alias("cohorts"),
        F.countDistinct("paid_month").cast("bigint").alias("paid_months"),
    )


def top_policies(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` policies with the most first-paid claim weight, ties by lowest policy id."""
    totals = (
        events.filter(F.col("policy_id").isNotNull())
        .groupBy("policy_id")
        .agg(F.sum("weight").cast("bigint").alias("claims"))
    )
    ranked = totals.orderBy(F.col("claims").desc(), F.col("policy_id").asc()).limit(k)
    w = Window.orderBy(F.col("claims").desc(), F.col("policy_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "policy_id", "claims")


def distinct_participants_by_cohort(events: DataFrame) -> DataFrame:
    """Distinct non-null members and event rows per cohort month."""
    return events.groupBy("cohort_month").agg(
        F.countDistinct("participant_id").cast("bigint").alias("participants"),
        F.count(F.lit(1)).cast("bigint").alias("events"),
    )


def approx_distinct_participants_by_cohort(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct members per cohort estimated with HyperLogLog++ (relative error ``rsd``)."""
    return events.groupBy("cohort_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.approx_count_distinct("participant_id", rsd).cast("double").alias("participants_estimate"),
    )


def approx_lag_quantiles(lags: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to first check per incurred month.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error is
    at most ``events / accuracy``.
    """
    return (
        lags.withColumn("cohort_month", month_floor("incurred_date"))
        .groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("events"),
            F.percentile_approx("days", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "cohort_month",
            "events",
            F.col("_q")[0].cast("int").alias("p50_days"),
            F.col("_q")[1].cast("int").alias("p90_days"),
        )
    )


def heavy_policies(events: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Policies holding at least ``threshold`` of all first-paid claim weight.

    Weights are summed per policy with map-side partial aggregation, so a
    policy with a large share costs one partial row per task. The total is a
    scalar subquery; the shares reported are exact.
    """
    known = events.filter(F.col("policy_id").isNotNull())
    total = known.select(F.sum("weight")).scalar()
    shares = known.groupBy("policy_id").agg((F.sum("weight") / total).cast("double").alias("share_estimate"))
    return shares.filter(F.col("share_estimate") >= threshold)


def cohorts_without_exposure(cells: DataFrame, exposure: DataFrame, horizon: int = 28) -> DataFrame:
    """Triangle cohorts whose exposure is missing, null or zero, with their total weight."""
    in_range = cells.filter(lag_of().between(1, horizon)).select("cohort_month").distinct()
    totals = cells.groupBy("cohort_month").agg(F.sum("claims").cast("bigint").alias("claims"))
    months = exposure.filter(F.col("start_month").isNotNull()).select(
        F.col("start_month").alias("cohort_month"), "lives", F.lit(True).alias("_matched")
    )
    joined = in_range.join(totals, "cohort_month").join(F.broadcast(months), "cohort_month", "left")
    reason = (
        F.when(F.col("_matched").isNull(), F.lit("no_policy_start"))
        .when(F.col("lives").isNull(), F.lit("null_lives"))
        .when(F.col("lives") == 0, F.lit("zero_lives"))
    )
    return joined.select("cohort_month", reason.alias("reason"), "claims").filter(F.col("reason").isNotNull())


RECONCILIATION_STAGES = [
    "payment_rows",
    "dated_rows",
    "matched_rows",
    "first_payments",
    "first_payment_weight",
    "claim_events",
    "event_weight",
    "weight_before_lag_1",
    "weight_in_lags_1_28",
    "weight_after_lag_28",
]


def triangle_reconciliation(payments: DataFrame, submissions: DataFrame, first: DataFrame, claims: DataFrame) -> DataFrame:
    """What survives each step from payment rows to triangle cells.

    Two aggregates do all the counting: one over the payment rows (joined to
    the known submissions) and one over the first payments left-joined to
    their claims, which yields both the first-payment and the claim-event
    counts in a single pass. The row is then stacked into one row per stage.
    """
    known = submissions.select("submission_id", F.lit(True).alias("_known"))
    incurred = claims.filter(F.col("incurred_date").isNotNull()).select(
        F.col("claim_id").alias("submission_id"), month_floor("incurred_date").alias("cohort_month")
    )
    paired = first.join(incurred, "submission_id", "left").withColumn("paid_month", month_floor("check_date"))
    is_event = F.col("cohort_month").isNotNull()
    lag = lag_of()

    def weight_where(cond):
        return F.coalesce(F.sum(F.when(is_event & cond, F.col("weight"))), F.lit(0)).cast("bigint")

    events = paired.select(
        F.struct(
            F.count(F.lit(1)).alias("firsts"),
            F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("first_weight"),
            F.count_if(is_event).alias("events"),
            weight_where(F.lit(True)).alias("event_weight"),
            weight_where(lag < 1).alias("before"),
            weight_where(lag.between(1, 28)).alias("inside"),
            weight_where(lag > 28).alias("after"),
        )
    ).scalar()
    counts = (
        payments.select("submission_id", "check_date")
        .join(known, "submission_id", "left")
        .agg(
            F.count(F.lit(1)).alias("payment_rows"),
            F.count_if(F.col("check_date").isNotNull()).alias("dated_rows"),
            F.count_if(F.col("check_date").isNotNull() & F.col("_known").isNotNull()).alias("matched_rows"),
        )
        .select(
            "*",
            events["firsts"].alias("first_payments"),
            events["first_weight"].alias("first_payment_weight"),
            events["events"].alias("claim_events"),
            events["event_weight"].alias("event_weight"),
            events["before"].alias("weight_before_lag_1"),
            events["inside"].alias("weight_in_lags_1_28"),
            events["after"].alias("weight_after_lag_28"),
        )
    )
    stack = ", ".join(f"{i + 1}, '{name}', cast({name} as bigint)" for i, name in enumerate(RECONCILIATION_STAGES))
    return counts.selectExpr(f"stack({len(RECONCILIATION_STAGES)}, {stack}) as (ordinal, stage, amount)").select(
        F.col("ordinal").cast("int"), "stage", "amount"
    )
