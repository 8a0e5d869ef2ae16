"""Reports for underwriting: stop-loss recoveries and expected frequencies for renewals.

Each takes a session and the folder of input tables, like those in ``reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runoff.functions.clock import as_of_literal
from runoff.functions.months import contract_end, month_floor, month_index
from runoff.operators import development as dev
from runoff.operators import projection as proj
from runoff.operators.amounts import AMOUNT_TYPE
from runoff.plans import reports
from runoff.plans.merges import current_filings
from runoff.sources.tables import read_table


def stop_loss_recoveries(spark: SparkSession, base_dir: str, deductible=5000) -> DataFrame:
    """Members whose paid claims of a contract year exceed the deductible, when they passed it, and what is recoverable.

    A contract year starts on the effective date or its anniversary, clamped
    to a shorter month. Claims incurred within the contract count whenever
    paid; reversals subtract, and a payment that was sent again counts once.
    """
    tables = ("payment_requests", "submissions", "claims", "policies")
    payments, submissions, claims, policies = (read_table(spark, base_dir, name) for name in tables)
    incurred = claims.where("incurred_date is not null").select(F.col("claim_id").alias("submission_id"), "incurred_date")
    members = submissions.where("participant_id is not null").select("submission_id", "policy_id", "participant_id")
    terms = policies.select("policy_id", "effective_date", contract_end("effective_date", "months_in_contract").alias("contract_end"))
    once = (
        payments.where("check_date is not null and amount is not null")
        .select("submission_id", "payment_id", "check_date", "amount")
        .repartition("submission_id")
        .dropDuplicates(["submission_id", "payment_id"])
    )
    years = F.floor((month_index("incurred_date") - month_index("effective_date")) / 12).cast("int")
    # In the anniversary's own month, the days before it still belong to the year before.
    year = years + F.when(F.add_months("effective_date", years * 12) <= F.col("incurred_date"), 1).otherwise(0)
    keys = ["policy_id", "participant_id", "contract_year"]
    days = (
        once.join(members, "submission_id")
        .join(incurred, "submission_id")
        .join(terms, "policy_id")
        .where(F.col("incurred_date").between(F.col("effective_date"), F.col("contract_end")))
        .groupBy(*keys[:2], year.alias("contract_year"), "check_date")
        .agg(F.sum("amount").alias("amount"))
    )
    limit = F.lit(str(deductible)).cast(AMOUNT_TYPE)
    until = F.sum("amount").over(Window.partitionBy(*keys).orderBy("check_date"))
    sums = days.withColumn("until", until).groupBy(*keys).agg(
        F.sum("amount").cast(AMOUNT_TYPE).alias("paid_amount"),
        F.min(F.when(F.col("until") > limit, F.col("check_date"))).alias("reached_on"),
    )
    return sums.where(F.col("paid_amount") > limit).select(
        *keys, "paid_amount", "reached_on", (F.col("paid_amount") - limit).cast(AMOUNT_TYPE).alias("recoverable")
    )


def policy_renewal_rates(spark: SparkSession, base_dir: str, as_of=None, full: int = 1082) -> DataFrame:
    """Expected claims per 1,000 members of every policy: its own experience, weighted by credibility against the whole book's.

    Months that are still developing count with the share of their members
    whose claims are expected to be paid by now. ``full`` is the number of
    claims from which a policy's own rate counts alone.
    """
    tables = ("enrollment_reports", "payment_requests", "submissions", "claims", "policies")
    filings, payments, submissions, claims, policies = (read_table(spark, base_dir, name) for name in tables)
    now = as_of_literal(as_of)
    this_month = month_floor(now.cast("date"))
    ended = month_index(this_month) - month_index("month") - F.when(this_month.cast("timestamp_ntz") == now, 1).otherwise(0)
    lag = F.least(ended, F.lit(dev.HORIZON)).cast("int")
    tiers = sum((F.col(f"tier{n}").cast("bigint") for n in range(2, 5)), F.col("tier1").cast("bigint"))
    members = (
        current_filings(filings)
        .where("report_month between 1 and 12 and report_year between 1 and 9999")
        .select("policy_id", F.make_date("report_year", "report_month", F.lit(1)).alias("month"), tiers.alias("members"))
        .withColumn("lag", lag)
        .where("members > 0 and lag >= 1")
    )
    first_paid = payments.where("check_date is not null").groupBy("submission_id").agg(F.min("check_date").alias("check_date"))
    incurred = claims.where("incurred_date is not null").select(
        F.col("claim_id").alias("submission_id"), month_floor("incurred_date").alias("month")
    )
    paid = (
        first_paid.join(incurred, "submission_id")
        .join(submissions.select("submission_id", "policy_id"), "submission_id")
        .withColumn("lag", lag)
        .where(month_index("check_date") - month_index("month") < F.col("lag"))
        .groupBy("policy_id", "month")
        .agg(F.count("*").alias("claims"))
    )
    # One row for each development month but the last.
    tails = F.broadcast(proj.tail_products(reports.development_factors(spark, base_dir, as_of)).select("lag", "tail"))
    months = members.join(paid, ["policy_id", "month"], "left").join(tails, "lag", "left")
    own = months.groupBy("policy_id").agg(
        F.sum("claims").alias("claims"), F.sum(F.col("members") / F.coalesce("tail", F.lit(1.0))).alias("exposure")
    )
    sums = policies.select("policy_id").join(own, "policy_id", "left").select(
        "policy_id", F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"), F.coalesce("exposure", F.lit(0.0)).alias("exposure")
    )
    book = sums.agg(F.try_divide(F.sum("claims").cast("double"), F.sum("exposure")) * 1000).scalar()
    rated = sums.select(
        "*",
        (F.try_divide(F.col("claims").cast("double"), F.col("exposure")) * 1000).alias("own_rate"),
        book.alias("book_rate"),
        F.least(F.sqrt(F.col("claims") / F.lit(full)), F.lit(1.0)).alias("credibility"),
    )
    mixed = F.col("credibility") * F.col("own_rate") + (1 - F.col("credibility")) * F.col("book_rate")
    return rated.withColumn("rate", F.coalesce(mixed, F.col("book_rate")))
