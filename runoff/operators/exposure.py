"""Exposure path: member-months per policy start month.

Enrollment filings are joined to their policies; each policy's latest
filings are projected to contract end; the totals are summed per start
month. That sum is the triangle's denominator, matched to claim cohorts by
month. All policy-level steps share one hash partitioning on ``policy_id``:
the join, the per-policy minimum and the per-policy sum reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runoff.functions.months import contract_end, month_floor, month_index

UNKNOWN_TERM_EXTRA = 99


def enrollment_base(reports: DataFrame, policies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable filings with tier total, start month, contract end and months remaining.

    Placeholder periods (year or month 0 or null) and filings of unknown
    policies are dropped; repeats are kept. A month outside 1 to 12 stops the
    job. The contract end uses the unfloored start date. ``keep`` names further
    columns of the filings to carry along.
    """
    usable = reports.filter(
        (F.col("report_year") != 0) & (F.col("report_month") != 0)
    ).select(
        "report_id",
        "policy_id",
        "report_year",
        "report_month",
        (
            F.col("tier1").cast("bigint")
            + F.col("tier2").cast("bigint")
            + F.col("tier3").cast("bigint")
            + F.col("tier4").cast("bigint")
        ).alias("enrollment"),
        *keep,
    )
    terms = policies.select("policy_id", "effective_date", "months_in_contract")
    joined = usable.join(terms, "policy_id", "inner")
    period = F.make_date(F.col("report_year"), F.col("report_month"), F.lit(1))
    end = contract_end("effective_date", "months_in_contract")
    return joined.select(
        "report_id",
        "policy_id",
        month_floor("effective_date").alias("start_month"),
        period.alias("report_month"),
        "enrollment",
        "months_in_contract",
        end.alias("contract_end"),
        (month_index(end) - month_index(period)).cast("int").alias("months_remaining"),
        *keep,
    )


def project_exposure(base: DataFrame, unknown_term_extra: int = UNKNOWN_TERM_EXTRA) -> DataFrame:
    """Extends each policy's latest filings to contract end.

    ``min_months`` is the least months remaining of the policy. Filings at
    that minimum, when it is positive, gain ``enrollment * min_months``; other
    filings gain nothing. When a null start date or term leaves both tests
    unknown, every filing of the policy gains ``unknown_term_extra``.
    """
    w = Window.partitionBy("policy_id")
    mins = base.withColumn("min_months", F.min("months_remaining").over(w))
    m, r = F.col("min_months"), F.col("months_remaining")
    extra = (
        F.when((m <= 0) | (m != r), F.lit(0).cast("bigint"))
        .when((m > 0) & (m == r), F.col("enrollment") * m.cast("bigint"))
        .otherwise(F.lit(unknown_term_extra).cast("bigint"))
    )
    return mins.select(
        "report_id",
        "policy_id",
        "start_month",
        "report_month",
        "enrollment",
        "months_remaining",
        F.col("min_months").cast("int").alias("min_months"),
        extra.alias("extra"),
        (F.col("enrollment") + extra).alias("total"),
    )


def exposure_by_policy(projected: DataFrame) -> DataFrame:
    """Reported plus projected member-months per policy."""
    return projected.groupBy("policy_id").agg(
        F.first("start_month", ignorenulls=True).alias("start_month"),
        F.sum("total").cast("bigint").alias("member_months"),
    )


def exposure_by_cohort(projected: DataFrame) -> DataFrame:
    """Member-months of all policies starting in each month (one row for a null start too)."""
    return projected.groupBy("start_month").agg(F.sum("total").cast("bigint").alias("lives"))


def unknown_term_policies(base: DataFrame, policies: DataFrame, extra: int = UNKNOWN_TERM_EXTRA) -> DataFrame:
    """Policies with filings but no start date or no term, and the flat fallback they receive."""
    missing = (
        policies.filter(F.col("effective_date").isNull() | F.col("months_in_contract").isNull())
        .select(
            "policy_id",
            F.when(
                F.col("effective_date").isNull() & F.col("months_in_contract").isNull(), F.lit("both")
            )
            .when(F.col("effective_date").isNull(), F.lit("effective_date"))
            .otherwise(F.lit("months_in_contract"))
            .alias("missing"),
        )
    )
    rows = base.groupBy("policy_id").agg(F.count(F.lit(1)).alias("report_rows"))
    return missing.join(rows, "policy_id", "inner").select(
        "policy_id",
        "missing",
        F.col("report_rows").cast("bigint"),
        (F.col("report_rows") * F.lit(extra)).cast("bigint").alias("added_member_months"),
    )


def enrollment_by_report_month(base: DataFrame) -> DataFrame:
    """Reported member-months, filings and distinct policies per calendar report month."""
    return base.groupBy("report_month").agg(
        F.sum("enrollment").cast("bigint").alias("member_months"),
        F.count(F.lit(1)).cast("bigint").alias("filings"),
        F.countDistinct("policy_id").cast("bigint").alias("policies"),
    )


def reports_past_contract_end(base: DataFrame) -> DataFrame:
    """Filings dated after their policy's contract end; they still count in exposure."""
    return (
        base.filter(F.col("months_remaining") < 0)
        .groupBy("policy_id", "report_month")
        .agg(
            F.first("contract_end").alias("contract_end"),
            F.first("months_remaining").alias("months_remaining"),
            F.count(F.lit(1)).cast("bigint").alias("filings"),
        )
        .select(
            "policy_id",
            "report_month",
            "contract_end",
            (-F.col("months_remaining")).cast("int").alias("months_past"),
            "filings",
        )
    )


def enrollment_gaps(base: DataFrame) -> DataFrame:
    """Months strictly between a policy's first and last filing that have no filing.

    The candidate months of a policy are generated from its own span and
    anti-joined with its filed months; both sides stay partitioned by policy.
    """
    filed = base.select("policy_id", "report_month").distinct()
    spans = filed.groupBy("policy_id").agg(
        F.min("report_month").alias("first"), F.max("report_month").alias("last")
    )
    between = spans.filter(F.months_between("last", "first") >= 2).select(
        "policy_id",
        F.explode(
            F.sequence(
                F.add_months("first", 1), F.add_months("last", -1), F.expr("interval 1 month")
            )
        ).alias("missing_month"),
    )
    return between.join(
        filed.withColumnRenamed("report_month", "missing_month"),
        ["policy_id", "missing_month"],
        "left_anti",
    )
