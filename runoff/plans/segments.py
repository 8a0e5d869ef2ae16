"""Reports that split or look back on claim experience.

Each takes a session and the folder of input tables, like those in ``reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runoff.functions.clock import as_of_literal
from runoff.functions.months import month_floor
from runoff.functions.numbers import exact_rate
from runoff.operators import amounts
from runoff.operators import development as dev
from runoff.operators import payments as pay
from runoff.operators import projection as proj
from runoff.operators.known_cells import cells_by_month_start, first_payment_changes
from runoff.plans.merges import current_filings
from runoff.plans.triangle import Inputs, exposure_of, first_payments_of, long_from_cells
from runoff.sources.tables import read_table


def triangle_by_claim_type(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """One long claim frequency triangle for every claim type, in one job.

    Types are compared in upper case without white space at either end. The
    exposure is that of all policies starting in the month, whatever the type.
    """
    i = Inputs.read(spark, base_dir)
    kind = F.upper(F.regexp_replace("claim_type", r"^\s+|\s+$", ""))
    types = i.claims.select(F.col("claim_id").alias("submission_id"), kind.alias("claim_type"))
    events = pay.claim_events(first_payments_of(i), i.claims).join(types, "submission_id")
    cells = events.groupBy("claim_type", "cohort_month", "paid_month").agg(F.sum("weight").cast("bigint").alias("claims"))
    long = long_from_cells(cells, exposure_of(i), as_of_literal(as_of), keys=("claim_type",))
    return long.select("claim_type", "cohort_month", "lag", "lives", "value")


def ultimate_paid_amount_projection(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Each incurred month's paid amount projected to development month 28.

    Months develop by the volume-weighted factors of the paid amount triangle.
    A factor without visible months, or with nothing to divide by, is 1.
    """
    i = Inputs.read(spark, base_dir)
    cells = amounts.paid_amount_cells(i.payment_requests, i.submissions, i.claims)
    visible = amounts.paid_amount_triangle(cells, as_of_literal(as_of)).where("value is not null")
    following = F.lead("value").over(Window.partitionBy("cohort_month").orderBy("lag"))
    sums = (
        visible.withColumn("following", following)
        .where("following is not null")
        .groupBy("lag")
        .agg(F.sum("following").alias("after"), F.sum("value").alias("before"))
    )
    ratio = F.when(F.col("before") != 0, F.col("after").cast("double") / F.col("before").cast("double"))
    every_lag = spark.range(1, dev.HORIZON).select(F.col("id").cast("int").alias("lag"))
    tails = proj.tail_products(every_lag.join(sums.select("lag", ratio.alias("factor")), "lag", "left"))
    latest = visible.groupBy("cohort_month").agg(F.max(F.struct("lag", "value")).alias("latest"))
    return latest.join(F.broadcast(tails), F.col("latest.lag") == F.col("lag")).select(
        "cohort_month",
        F.col("lag").cast("int").alias("latest_lag"),
        F.col("latest.value").alias("latest_paid"),
        (F.col("latest.value").cast("double") * F.col("tail")).alias("projected_paid"),
    )


def policy_month_experience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members, paid claims by incurred month, amount paid and claims per 1,000 members of each policy and month.

    A claim with any dated payment counts once, under its submission's policy.
    Payments are summed per submission first, with copies of a row counted once.
    """
    tables = ("enrollment_reports", "payment_requests", "submissions", "claims")
    filings, payments, submissions, claims = (read_table(spark, base_dir, name) for name in tables)
    tiers = sum((F.col(f"tier{n}").cast("bigint") for n in range(2, 5)), F.col("tier1").cast("bigint"))
    members = (
        current_filings(filings)
        .where("report_month between 1 and 12 and report_year between 1 and 9999")
        .select("policy_id", F.make_date("report_year", "report_month", F.lit(1)).alias("month"), tiers.alias("members"))
    )
    paid = (
        payments.where("check_date is not null")
        .groupBy("submission_id", "payment_id")
        .agg(F.first("amount", ignorenulls=True).alias("amount"))
        .groupBy("submission_id")
        .agg(F.sum("amount").alias("amount"))
    )
    incurred = claims.where("incurred_date is not null").select(
        F.col("claim_id").alias("submission_id"), month_floor("incurred_date").alias("month")
    )
    experience = (
        paid.join(incurred, "submission_id")
        .join(submissions.select("submission_id", "policy_id"), "submission_id")
        .groupBy("policy_id", "month")
        .agg(F.count("*").alias("claims"), F.sum("amount").alias("amount"))
    )
    return members.join(experience, ["policy_id", "month"], "full").select(
        "policy_id",
        "month",
        "members",
        F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce("amount", F.lit(0)).cast(amounts.AMOUNT_TYPE).alias("paid_amount"),
        exact_rate(F.coalesce("claims", F.lit(0)), F.col("members"), result_type="decimal(18,2)").alias("rate"),
    )


def projection_backtest(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """How far past month-start projections of first-paid claims were from what the incurred months reached.

    A row for each past month start and each incurred month that was still
    developing then and has developed fully by ``as_of``. Projections use the
    payment rows loaded before the month start, actual counts those loaded
    before ``as_of``. All month starts are projected in one job.
    """
    payments, submissions, claims = (read_table(spark, base_dir, name) for name in ("payment_requests", "submissions", "claims"))
    now, start = as_of_literal(as_of), F.col("valuation_date").cast("timestamp_ntz")
    # The first month start that isn't before as_of: by then all payments used here are known.
    month = month_floor(now.cast("date"))
    last = F.when(month.cast("timestamp_ntz") == now, month).otherwise(F.add_months(month, 1))
    changes = first_payment_changes(payments.where(F.col("created_at") < now), submissions)
    keys = ("valuation_date",)
    counts = proj.count_development(dev.cumulate_cells(cells_by_month_start(changes, claims, last), keys), start, keys=keys)
    tails = proj.tail_products(proj.development_factors(counts, keys=keys), keys=keys).withColumnRenamed("lag", "latest_lag")
    grown = F.add_months("cohort_month", dev.HORIZON).cast("timestamp_ntz") < now
    projected = proj.latest_visible(counts, keys).where((start < now) & (F.col("latest_lag") < dev.HORIZON) & grown)
    actual = counts.where((F.col("valuation_date") == last) & (F.col("lag") == dev.HORIZON)).select("cohort_month", F.col("n").alias("actual"))
    claims_then = F.col("latest_claims").cast("double") * F.coalesce("tail", F.lit(1.0))
    reached = F.coalesce("actual", F.lit(0)).cast("bigint")
    return projected.join(tails, [*keys, "latest_lag"], "left").join(actual, "cohort_month", "left").select(
        "valuation_date",
        "cohort_month",
        F.col("latest_lag").cast("int").alias("latest_lag"),
        claims_then.alias("projected_claims"),
        reached.alias("actual_claims"),
        F.when(reached > 0, claims_then / reached).alias("ratio"),
    )
