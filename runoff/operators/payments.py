"""Claim path: payment candidates, the first payment and claim events.

A submission's payments are joined to the submission (for the member), rows
that are identical in the five identifying columns are merged into one
candidate whose weight is their number, and the earliest dated candidate is
the submission's first payment. Everything here is keyed by
``submission_id``: one hash exchange of the payment rows on that key serves
the join, the candidate aggregation and the per-submission choice, so no
later step reshuffles the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runoff.functions.months import month_floor, month_index

CANDIDATE_KEYS = ["submission_id", "payment_id", "policy_id", "participant_id", "check_date"]


def first_payment_order() -> list:
    """Order of a submission's candidates: check date, then payment id, then policy id (nulls last)."""
    return [
        F.col("check_date").asc(),
        F.col("payment_id").asc_nulls_last(),
        F.col("policy_id").asc_nulls_last(),
        F.col("participant_id").asc_nulls_last(),
    ]


def payment_candidates(payments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Dated payment rows of known submissions, merged into weighted candidates.

    Rows equal in ``(policy_id, participant_id, payment_id, check_date,
    submission_id)`` (nulls equal) form one candidate; ``weight`` is their
    number. Status and amount are ignored.

    The dated rows are hash-partitioned on ``submission_id`` once; the
    join, the candidate aggregation and any per-submission window after it
    reuse that partitioning instead of shuffling again.
    """
    dated = (
        payments.filter(F.col("check_date").isNotNull())
        .select("submission_id", "payment_id", "policy_id", "check_date")
        .repartition("submission_id")
    )
    members = submissions.select("submission_id", "participant_id")
    return (
        dated.join(members, "submission_id", "inner")
        .groupBy(*CANDIDATE_KEYS)
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def payment_sequence(payments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Every candidate of a submission numbered from 1 in first-payment order."""
    w = Window.partitionBy("submission_id").orderBy(*first_payment_order())
    return payment_candidates(payments, submissions).select(
        "submission_id",
        F.row_number().over(w).cast("int").alias("sequence"),
        "payment_id",
        "policy_id",
        "check_date",
        "weight",
    )


def first_payment(payments: DataFrame, submissions: DataFrame) -> DataFrame:
    """The earliest dated payment of each submission with its weight.

    The choice is made over all payments, before any scope or date filter.
    Spark plans the ``row_number() = 1`` filter as a per-partition top-1, so
    only the winner of each submission leaves the sort.
    """
    w = Window.partitionBy("submission_id").orderBy(*first_payment_order())
    return (
        payment_candidates(payments, submissions)
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select("submission_id", "payment_id", "policy_id", "participant_id", "check_date", "weight")
    )


def earliest_payment(payments: DataFrame) -> DataFrame:
    """The earliest dated payment of each submission in a part of the payment rows, with the number of identical rows.

    Needs no submissions. ``first_of_parts`` gives the first payments of all parts together.
    """
    keys = ["submission_id", "payment_id", "policy_id", "check_date"]
    dated = payments.filter(F.col("check_date").isNotNull() & F.col("submission_id").isNotNull()).select(*keys).repartition("submission_id")
    return _earliest(dated.groupBy(*keys).agg(F.count(F.lit(1)).alias("weight")), first_payment_order()[:-1])


def first_of_parts(parts: DataFrame, submissions: DataFrame) -> DataFrame:
    """First payments, as ``first_payment`` gives them, from the union of several parts' ``earliest_payment``."""
    keys = ["submission_id", "payment_id", "policy_id", "check_date"]
    together = parts.repartition("submission_id").groupBy(*keys).agg(F.sum("weight").alias("weight"))
    known = _earliest(together, first_payment_order()[:-1]).join(submissions.select("submission_id", "participant_id"), "submission_id")
    members = known.groupBy(*CANDIDATE_KEYS).agg(F.sum("weight").cast("bigint").alias("weight"))
    return _earliest(members, first_payment_order()).select("submission_id", "payment_id", "policy_id", "participant_id", "check_date", "weight")


def _earliest(candidates: DataFrame, order: list) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("submission_id").orderBy(*order))
    return candidates.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def claim_events(first: DataFrame, claims: DataFrame, keep_dates: bool = False) -> DataFrame:
    """First payments with their claim's incurred month and the paid month.

    Claims without an incurred date are dropped. Paid months before the
    incurred month are kept, as are implausible years. With ``keep_dates``
    the raw ``incurred_date`` and ``check_date`` are kept as well.
    """
    incurred = claims.filter(F.col("incurred_date").isNotNull()).select(
        F.col("claim_id").alias("submission_id"), "incurred_date"
    )
    events = first.join(incurred, "submission_id", "inner")
    cols = [
        "submission_id",
        "policy_id",
        "participant_id",
        month_floor("incurred_date").alias("cohort_month"),
        month_floor("check_date").alias("paid_month"),
        "weight",
    ]
    if keep_dates:
        cols += ["incurred_date", "check_date"]
    return events.select(*cols)


def duplicate_payment_rows(payments: DataFrame) -> DataFrame:
    """Payment ids found in two or more rows, with the number of copies and of distinct rows.

    One exchange on ``payment_id`` serves both aggregations; whole-row
    grouping compares nulls as equal.
    """
    cols = payments.columns
    by_row = (
        payments.repartition("payment_id")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        by_row.groupBy("payment_id")
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("copies") >= 2)
        .select("payment_id", F.col("copies").cast("bigint"), F.col("distinct_rows").cast("bigint"))
    )


def months_to_first_payment(events_with_dates: DataFrame) -> DataFrame:
    """Per claim event, month boundaries and days from incurred date to first check."""
    return events_with_dates.select(
        "submission_id",
        "incurred_date",
        "check_date",
        (month_index("check_date") - month_index("incurred_date")).cast("int").alias("lag_months"),
        F.datediff("check_date", "incurred_date").cast("int").alias("days"),
    )
