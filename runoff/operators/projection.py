"""Projection of immature cohorts with volume-weighted development factors.

The counts triangle ``n(c, k)`` carries each cohort's cumulative first-paid
claims to every lag 1 to 28. A lag is visible when it has ended by
``as_of``. The age-to-age factor of lag ``k`` is the visible ``n(c, k+1)``
summed over cohorts divided by their ``n(c, k)``; the chain of factors from a
cohort's latest visible lag to 28 projects its ultimate count.

All tables here are bounded by cohorts times lags (times replicates for the
bootstrap); the only unpartitioned windows run over the 27 factors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runoff.operators import development as dev


def count_development(cumulated: DataFrame, as_of: Column, horizon: int = dev.HORIZON, keys: tuple[str, ...] = ()) -> DataFrame:
    """``n(c, k)`` for every lag 1 to ``horizon`` of every cohort with a cell there, and visibility."""
    aligned = (
        cumulated.withColumn("lag", dev.lag_of())
        .filter(F.col("lag").between(1, horizon))
        .select(*keys, "cohort_month", "lag", F.col("cumulative").alias("claims"))
    )
    filled = dev.fill_development(aligned, horizon, value="claims", keys=keys, value_type="bigint", with_lives=False)
    visible = F.add_months("cohort_month", F.col("lag")).cast("timestamp_ntz") < as_of
    return filled.select(*keys, "cohort_month", "lag", F.col("value").cast("bigint").alias("n"), visible.alias("visible"))


def development_factors(counts: DataFrame, horizon: int = dev.HORIZON, keys: tuple[str, ...] = ()) -> DataFrame:
    """Volume-weighted factor from lag ``k`` to ``k + 1`` for ``k`` = 1 to ``horizon - 1``."""
    w = Window.partitionBy(*keys, "cohort_month").orderBy("lag")
    paired = counts.select(
        *keys,
        "lag",
        "n",
        F.lead("n").over(w).alias("_next"),
        F.lead("visible").over(w).alias("_next_visible"),
    ).filter(F.col("lag") < horizon)
    nxt = F.coalesce(F.col("_next_visible"), F.lit(False))
    sums = paired.groupBy(*keys, "lag").agg(
        F.count_if(nxt).cast("bigint").alias("cohorts"),
        F.sum(F.when(nxt, F.col("_next"))).alias("_num"),
        F.sum(F.when(nxt, F.col("n"))).alias("_den"),
    )
    factor = F.when(F.col("_den") > 0, F.col("_num").cast("double") / F.col("_den").cast("double"))
    return sums.select(*keys, F.col("lag").cast("int").alias("lag"), "cohorts", factor.alias("factor"))


def all_lag_factors(factors: DataFrame, horizon: int = dev.HORIZON) -> DataFrame:
    """``factors`` with a row for every lag 1 to ``horizon - 1``, even without data."""
    spark = factors.sparkSession
    lags = spark.range(1, horizon).select(F.col("id").cast("int").alias("lag"))
    return (
        lags.join(factors, "lag", "left")
        .select("lag", F.coalesce("cohorts", F.lit(0)).cast("bigint").alias("cohorts"), "factor")
        .orderBy("lag")
    )


def tail_products(factors: DataFrame, horizon: int = dev.HORIZON, keys: tuple[str, ...] = ()) -> DataFrame:
    """For each lag ``L`` 1 to ``horizon``: the product of factors from ``L`` to ``horizon - 1`` (null counts as 1)."""
    f = F.coalesce(F.col("factor"), F.lit(1.0))
    w = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    tails = factors.select(*keys, "lag", F.product(f).over(w).alias("tail"))
    last = factors.select(*keys).distinct().select(*keys, F.lit(horizon).alias("lag"), F.lit(1.0).alias("tail"))
    return tails.unionByName(last)


def latest_visible(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per cohort with a visible lag: the greatest visible lag and its count."""
    best = counts.filter(F.col("visible")).groupBy(*keys, "cohort_month").agg(
        F.max_by(F.struct("lag", "n"), "lag").alias("_l")
    )
    return best.select(*keys, "cohort_month", F.col("_l.lag").alias("latest_lag"), F.col("_l.n").alias("latest_claims"))


def _lives(exposure: DataFrame) -> DataFrame:
    return exposure.filter(F.col("start_month").isNotNull()).select(
        F.col("start_month").alias("cohort_month"), F.col("lives").cast("bigint")
    )


def ultimate_projection(
    counts: DataFrame, factors: DataFrame, exposure: DataFrame, per=dev.PER, horizon: int = dev.HORIZON, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Each cohort's count and frequency projected to lag ``horizon``."""
    latest = latest_visible(counts, keys)
    tails = tail_products(factors, horizon, keys).withColumnRenamed("lag", "latest_lag")
    projected = latest.join(tails, [*keys, "latest_lag"], "left").join(F.broadcast(_lives(exposure)), "cohort_month", "left")
    claims = F.col("latest_claims").cast("double") * F.coalesce(F.col("tail"), F.lit(1.0))
    rate = F.when(F.col("lives") > 0, claims / F.col("lives").cast("double") * F.lit(float(per)))
    return projected.select(
        *keys,
        "cohort_month",
        F.col("latest_lag").cast("int").alias("latest_lag"),
        F.col("latest_claims").cast("bigint").alias("latest_claims"),
        claims.alias("projected_claims"),
        "lives",
        rate.alias("projected_rate"),
    )


def forecast_cells(counts: DataFrame, factors: DataFrame, exposure: DataFrame, per=dev.PER, horizon: int = dev.HORIZON) -> DataFrame:
    """Every cell of the triangle, visible ones observed and hidden ones forecast.

    A hidden lag ``k`` of a cohort whose latest visible lag is ``L`` gets
    ``n(c, L)`` times the factors of lags ``L`` to ``k - 1``. Cohorts with no
    visible lag start from their observed count at lag 1 and develop from
    there. Rates are per ``per`` member-months, or the count itself when the
    cohort has no exposure row; unknown lives give no rate.
    """
    f = F.coalesce(F.col("factor"), F.lit(1.0))
    head = Window.orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # cumulative[k] = product of factors of lags 1 .. k - 1
    cumulative = factors.select(
        (F.col("lag") + 1).cast("int").alias("lag"), F.product(f).over(head).alias("_cum")
    ).unionByName(factors.sparkSession.range(1).select(F.lit(1).cast("int").alias("lag"), F.lit(1.0).alias("_cum")))
    latest = latest_visible(counts)
    base = counts.join(latest, "cohort_month", "left").withColumn(
        "_from", F.coalesce(F.col("latest_lag"), F.lit(1))
    )
    start = counts.select("cohort_month", F.col("lag").alias("_from"), F.col("n").alias("_start"))
    cum = F.broadcast(cumulative)
    joined = (
        base.join(start, ["cohort_month", "_from"], "left")
        .join(cum, "lag", "left")
        .join(cum.select(F.col("lag").alias("_from"), F.col("_cum").alias("_cum_from")), "_from", "left")
        .join(F.broadcast(_lives(exposure).withColumn("_exposed", F.lit(True))), "cohort_month", "left")
    )
    hidden = ~F.col("visible")
    claims = F.when(hidden & (F.col("lag") > F.col("_from")), F.col("_start") * F.col("_cum") / F.col("_cum_from")).otherwise(
        F.col("n").cast("double")
    )
    rate = F.when(F.col("lives") > 0, claims / F.col("lives") * F.lit(float(per))).when(F.col("_exposed").isNull(), claims)
    return joined.select(
        "cohort_month",
        F.col("lag").cast("int").alias("lag"),
        "lives",
        hidden.alias("forecast"),
        claims.alias("claims"),
        rate.alias("rate"),
    )


def poisson_one(u: Column, terms: int = 16) -> Column:
    """A Poisson(1) draw from a uniform ``u`` in [0, 1) by inverting its distribution function."""
    expr = F.lit(terms)
    cdf = []
    total = 0.0
    for k in range(terms):
        total += math.exp(-1.0) / math.factorial(k)
        cdf.append(total)
    for k in reversed(range(terms)):
        expr = F.when(u < F.lit(cdf[k]), F.lit(k)).otherwise(expr)
    return expr


def bootstrap_policy_cells(policy_cells: DataFrame, replicates: int, seed: int = 17) -> DataFrame:
    """Cell counts of ``replicates`` Poisson bootstrap samples of policies.

    Each policy enters replicate ``b`` with multiplicity Poisson(1), drawn
    from a hash of (policy, b, seed), so the draws are the same on every
    retry. Replicates are generated and summed within each task.
    """
    rep = F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate")
    expanded = policy_cells.select("policy_id", "cohort_month", "paid_month", "claims", rep)
    h = F.xxhash64(F.col("policy_id"), F.col("replicate"), F.lit(seed))
    u = (F.abs(h % F.lit(1 << 52)).cast("double")) / F.lit(float(1 << 52))
    weighted = expanded.withColumn("claims", F.col("claims") * poisson_one(u))
    return weighted.groupBy("replicate", "cohort_month", "paid_month").agg(
        F.sum("claims").cast("bigint").alias("claims")
    )
