"""Row-level checks that sort input rows into clean and quarantined.

Every input row gets exactly one outcome: the first reason that applies, or
null when the row is clean. Exact copies are found with a window over all
columns; the window's partitioning includes the join key, so the joins and
the copy check share one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _copy_rank(columns: list[str], order: str) -> F.Column:
    """1 for the first of a set of identical rows, 2.. for the others."""
    return F.row_number().over(Window.partitionBy(*columns).orderBy(order))


def classify_payment_requests(payments: DataFrame, submissions: DataFrame, claims: DataFrame) -> DataFrame:
    """All payment rows (all columns) with ``reason``.

    Reasons, first that applies: undated, unknown_submission, no_claim,
    no_incurred_date, repeated_row (all but one of a set of identical rows).
    Status text is not checked.
    """
    cols = payments.columns
    known = submissions.select("submission_id", F.lit(True).alias("_known"))
    claimed = claims.select(
        F.col("claim_id").alias("submission_id"),
        F.lit(True).alias("_claim"),
        F.col("incurred_date").isNotNull().alias("_incurred"),
    )
    joined = payments.join(known, "submission_id", "left").join(claimed, "submission_id", "left")
    reason = (
        F.when(F.col("check_date").isNull(), F.lit("undated"))
        .when(F.col("_known").isNull(), F.lit("unknown_submission"))
        .when(F.col("_claim").isNull(), F.lit("no_claim"))
        .when(~F.col("_incurred"), F.lit("no_incurred_date"))
        .when(_copy_rank(cols, "payment_id") > 1, F.lit("repeated_row"))
    )
    return joined.select(*cols, reason.alias("reason"))


def classify_enrollment_reports(reports: DataFrame, policies: DataFrame) -> DataFrame:
    """All enrollment rows (all columns) with ``reason``.

    Reasons, first that applies: placeholder_period, bad_month,
    unknown_policy, null_tier, repeated_row.
    """
    cols = reports.columns
    known = policies.select("policy_id", F.lit(True).alias("_known"))
    joined = reports.join(known, "policy_id", "left")
    year, month = F.col("report_year"), F.col("report_month")
    tiers_null = F.col("tier1").isNull() | F.col("tier2").isNull() | F.col("tier3").isNull() | F.col("tier4").isNull()
    reason = (
        F.when(year.isNull() | month.isNull() | (year == 0) | (month == 0), F.lit("placeholder_period"))
        .when(~month.between(1, 12), F.lit("bad_month"))
        .when(F.col("_known").isNull(), F.lit("unknown_policy"))
        .when(tiers_null, F.lit("null_tier"))
        .when(_copy_rank(cols, "report_id") > 1, F.lit("repeated_row"))
    )
    return joined.select(*cols, reason.alias("reason"))
