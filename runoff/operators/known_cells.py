"""Claim cells and exposure as they were known at each past month start, from one pass over the rows.

A later loaded payment row can move a claim's first payment to an earlier
month, and a later received filing can take over a policy's projection. Each
submission and each policy is followed over the months in which its rows came
in, and only the changes that this makes to the sums are kept. Their number is
bounded by the calendar, not by the claims or policies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runoff.functions.months import month_floor, month_index
from runoff.operators.exposure import UNKNOWN_TERM_EXTRA, enrollment_base

#: Payments and submissions that a task gathers at most, about; larger inputs take more tasks.
ROWS_PER_TASK = 500_000


def known_from(moment: str) -> Column:
    """The first month start after a row came in."""
    return F.add_months(month_floor(F.col(moment).cast("date")), 1)


def first_payment_changes(payments: DataFrame, submissions: DataFrame) -> DataFrame:
    """What each load month changes: ``submission_id``, ``known_from``, ``paid_month``, ``weight`` to add.

    ``known_from`` is the first month start after the row was loaded. The
    first payment and its weight follow the rules of ``first_payment`` over
    the rows loaded until then. Rows without a load time are never known.

    Each submission's few rows are gathered once and followed there, so a task
    holds and sorts them once. They are dealt out before they are gathered, so
    what a task holds doesn't grow with the input.
    """
    dated = payments.where("check_date IS NOT NULL AND created_at IS NOT NULL AND submission_id IS NOT NULL")
    # Nulls come last.
    order = [part for c in ("payment_id", "policy_id") for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    payment = F.struct(known_from("created_at").alias("known_from"), F.struct("check_date", *order).alias("candidate")).alias("payment")
    member = F.struct(F.col("participant_id").isNull().alias("no_participant"), "participant_id").alias("member")
    rows = dated.select("submission_id", payment).unionByName(submissions.select("submission_id", member), allowMissingColumns=True)
    parts = -(-(payments.count() + submissions.count()) // ROWS_PER_TASK)
    if parts > 1:
        usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartition(max(parts, usual), "submission_id")
    gathered = rows.groupBy("submission_id").agg(F.collect_list("payment").alias("payments"), F.collect_list("member").alias("members"))
    both = gathered.where((F.size("payments") > 0) & (F.size("members") > 0))
    # Of a submission that is stored several times, the least member's rows count.
    first_member = F.array_min("members")
    times = F.size(F.filter("members", lambda m: m.eqNullSafe(first_member)))

    def state(month: Column) -> Column:
        seen = F.transform(F.filter("payments", lambda p: p["known_from"] <= month), lambda p: p["candidate"])
        return F.struct(month.alias("known_from"), F.array_min(seen).alias("first"))

    def weight(first: Column, month: Column) -> Column:
        return F.size(F.filter("payments", lambda p: (p["known_from"] <= month) & p["candidate"].eqNullSafe(first)))

    months = F.array_sort(F.array_distinct(F.transform("payments", lambda p: p["known_from"])))
    weighed = lambda s: F.struct(
        s["known_from"].alias("known_from"), month_floor(s["first"]["check_date"]).alias("paid_month"),
        (weight(s["first"], s["known_from"]) * F.col("times")).cast("bigint").alias("weight"),
    )
    states = both.select("submission_id", "payments", times.alias("times"), F.transform(months, state).alias("states"))
    states = states.select("submission_id", F.transform("states", weighed).alias("states"))
    # Each state adds its weight when it becomes known and takes it back when the next one does.
    taken = F.transform(
        F.slice("states", 2, F.size("states")),
        lambda s, i: F.struct(s["known_from"].alias("known_from"), F.get("states", i)["paid_month"].alias("paid_month"), (-F.get("states", i)["weight"]).alias("weight")),
    )
    return states.select("submission_id", F.explode(F.concat("states", taken)).alias("move")).select("submission_id", "move.*")


def cells_by_month_start(changes: DataFrame, claims: DataFrame, last: Column) -> DataFrame:
    """Cells known at every month start until ``last``: ``valuation_date``, ``cohort_month``, ``paid_month``, ``claims``."""
    incurred = claims.where("incurred_date is not null").select(
        F.col("claim_id").alias("submission_id"), month_floor("incurred_date").alias("cohort_month")
    )
    moved = changes.join(incurred, "submission_id").groupBy("cohort_month", "paid_month", "known_from").agg(F.sum("weight").alias("weight"))
    starts = F.explode(F.sequence("known_from", last, F.expr("interval 1 month"))).alias("valuation_date")
    return (
        moved.where(F.col("known_from") <= last)
        .select("cohort_month", "paid_month", "weight", starts)
        .groupBy("valuation_date", "cohort_month", "paid_month")
        .agg(F.sum("weight").cast("bigint").alias("claims"))
        .where("claims > 0")
    )


def exposure_changes(filings: DataFrame, policies: DataFrame) -> DataFrame:
    """What each month's filings change: ``start_month``, ``known_from``, ``lives`` and ``counted`` filings to add.

    A policy's member-months follow the rules of ``project_exposure`` over the
    filings received until then. Filings without a time of receipt are never
    known.
    """
    received = filings.where("received_at is not null").withColumn("known_from", known_from("received_at"))
    rows = (
        enrollment_base(received, policies, keep=("known_from",))
        .groupBy("policy_id", "start_month", "months_remaining", "known_from")
        .agg(F.sum("enrollment").alias("enrollment"), F.count("enrollment").alias("counted"))
    )
    same = Window.partitionBy("policy_id", "months_remaining").orderBy("known_from")
    # The filings nearest to contract end come first, and of their states the latest.
    latest = F.struct("months_remaining", (-month_index("known_from")).alias("later"), F.sum("enrollment").over(same).alias("enrollment"))
    until = Window.partitionBy("policy_id").orderBy("known_from")
    states = rows.withColumn("latest", latest).select(
        "policy_id",
        "start_month",
        "known_from",
        F.min("latest").over(until).alias("latest"),
        F.sum("enrollment").over(until).alias("reported"),
        F.sum("counted").over(until).alias("counted"),
    ).distinct()
    months = F.col("latest.months_remaining")
    extra = F.when(months.isNull(), F.col("counted") * UNKNOWN_TERM_EXTRA).when(months > 0, F.col("latest.enrollment") * months)
    lives = F.coalesce("reported", F.lit(0)) + F.coalesce(extra, F.lit(0))
    totals = states.select("policy_id", "start_month", "known_from", lives.alias("lives"), "counted")
    added = [(F.col(c) - F.coalesce(F.lag(c).over(until), F.lit(0))).alias(c) for c in ("lives", "counted")]
    changes = totals.select("start_month", "known_from", *added)
    return changes.groupBy("start_month", "known_from").agg(F.sum("lives").alias("lives"), F.sum("counted").alias("counted"))


def exposure_by_month_start(changes: DataFrame, last: Column) -> DataFrame:
    """Exposure known at every month start until ``last``: ``valuation_date``, ``start_month``, ``lives``."""
    starts = F.explode(F.sequence("known_from", last, F.expr("interval 1 month"))).alias("valuation_date")
    return (
        changes.where(F.col("known_from") <= last)
        .select("start_month", "lives", "counted", starts)
        .groupBy("valuation_date", "start_month")
        .agg(F.when(F.sum("counted") > 0, F.sum("lives")).cast("bigint").alias("lives"))
    )
