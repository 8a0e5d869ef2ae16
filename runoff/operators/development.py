"""Development operators: from claim events to the long triangle.

Order matters and is fixed: total per cell, cumulate per cohort, divide by
exposure, cut to the horizon, fill gaps, mask immature months, and only then
pivot. Cutting before cumulating would drop payments dated before the
cohort month, which the running total must include.

After ``incremental_cells`` the data is bounded by cohorts times paid months,
a calendar-sized table, whatever the number of claims. The windows below are
partitioned by cohort and never run over one unpartitioned frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runoff.functions.months import month_index, us_date_label
from runoff.functions.numbers import exact_rate

HORIZON = 28
PER = 1000
RATE_TYPE = "decimal(10,2)"


def incremental_cells(events: DataFrame) -> DataFrame:
    """Claim weight per cohort month and paid month (all paid months)."""
    return events.groupBy("cohort_month", "paid_month").agg(
        F.sum("weight").cast("bigint").alias("claims")
    )


def policy_cells(events: DataFrame) -> DataFrame:
    """Claim weight per policy, cohort month and paid month.

    Pre-aggregating before a join on ``policy_id`` keeps a policy that holds
    a large share of all claims down to one row per cell.
    """
    return events.groupBy("policy_id", "cohort_month", "paid_month").agg(
        F.sum("weight").cast("bigint").alias("claims")
    )


def cumulate_cells(cells: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Running total of claims within each cohort in paid-month order.

    ``keys`` name further columns that separate triangles (such as a saved
    query id); totals never cross their values.
    """
    w = (
        Window.partitionBy(*keys, "cohort_month")
        .orderBy("paid_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return cells.select(
        *keys, "cohort_month", "paid_month", "claims", F.sum("claims").over(w).cast("bigint").alias("cumulative")
    )


def cumulate_cells_legacy(cells: DataFrame) -> DataFrame:
    """Running total as the legacy report computed it.

    The legacy loop numbered all cells by cohort then paid month and always
    added cell 2 to cell 1. When the first cohort has exactly one cell, that
    cell's count therefore runs on through every cell of the second cohort.
    Otherwise the result equals ``cumulate_cells``.

    The leak is found with window functions over the cell table itself (one
    row per cohort and paid month, a calendar-bounded table), so the claim
    path beneath it runs once.
    """
    everything = Window.partitionBy(F.lit(0))
    ranked = cumulate_cells(cells).select(
        "*",
        F.dense_rank().over(Window.orderBy("cohort_month")).alias("_cohort_rank"),
        F.count(F.lit(1)).over(Window.partitionBy("cohort_month")).alias("_cells"),
    )
    leak = F.max(
        F.when((F.col("_cohort_rank") == 1) & (F.col("_cells") == 1), F.col("claims"))
    ).over(everything)
    bump = F.when(F.col("_cohort_rank") == 2, F.coalesce(leak, F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return ranked.select(
        "cohort_month", "paid_month", "claims", (F.col("cumulative") + bump).cast("bigint").alias("cumulative")
    )


def rate_per_exposure(
    cumulated: DataFrame,
    exposure: DataFrame,
    per=PER,
    on_missing: str = "count",
    rate_type: str = RATE_TYPE,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Cumulative claims per ``per`` member-months of the cohort month's starting policies.

    ``matched`` tells whether exposure has a row for the month. Matched rows
    get the exact rate (null when lives are null or 0); unmatched rows keep
    the count for ``on_missing='count'`` or get null for ``'null'``.

    Exposure has one row per start month, a calendar-bounded table, so it is
    broadcast. Where it has some of ``keys`` too, triangles have exposures of
    their own.
    """
    if on_missing not in ("count", "null"):
        raise ValueError("on_missing must be 'count' or 'null'")
    own = [key for key in keys if key in exposure.columns]
    months = exposure.filter(F.col("start_month").isNotNull()).select(
        *own, F.col("start_month").alias("cohort_month"), "lives", F.lit(True).alias("_matched")
    )
    joined = cumulated.join(F.broadcast(months), [*own, "cohort_month"], "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    unmatched = F.col("cumulative").cast(rate_type) if on_missing == "count" else F.lit(None).cast(rate_type)
    rate = F.when(matched, exact_rate(F.col("cumulative"), F.col("lives"), per, rate_type)).otherwise(unmatched)
    return joined.select(
        *keys,
        "cohort_month",
        "paid_month",
        "cumulative",
        matched.alias("matched"),
        F.col("lives").cast("bigint").alias("lives"),
        rate.alias("rate"),
    )


def lag_of(cohort: Column | str = "cohort_month", paid: Column | str = "paid_month") -> Column:
    """Development month: month boundaries from cohort to paid month, plus one."""
    return (month_index(paid) - month_index(cohort) + 1).cast("int")


def align_development(rated: DataFrame, horizon: int = HORIZON, keys: tuple[str, ...] = ()) -> DataFrame:
    """Cells keyed by development month, keeping lags 1 to ``horizon``."""
    return (
        rated.withColumn("lag", lag_of())
        .filter(F.col("lag").between(1, horizon))
        .select(*keys, "cohort_month", "lag", "paid_month", "cumulative", "lives", "rate")
    )


def development_spine(aligned: DataFrame, horizon: int = HORIZON, keys: tuple[str, ...] = ()) -> DataFrame:
    """Every lag 1 to ``horizon`` of every cohort with an aligned cell, with its calendar month."""
    cohorts = aligned.select(*keys, "cohort_month").distinct()
    spine = cohorts.select(
        *keys, "cohort_month", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("lag")
    )
    return spine.select(
        *keys,
        "cohort_month",
        F.col("lag").cast("int").alias("lag"),
        F.add_months("cohort_month", F.col("lag") - 1).alias("calendar_month"),
    )


def fill_forward(spine: DataFrame, aligned: DataFrame, value: str = "rate", keys: tuple[str, ...] = ()) -> DataFrame:
    """Carries the last non-null value over lags without one; 0 before the first.

    Joins ``spine`` to the aligned cells. ``lives`` is the cohort's exposure,
    taken from any aligned cell of the cohort (every spine cohort has one).
    ``fill_development`` computes the same from the cells alone.
    """
    lives = [F.col("lives")] if "lives" in aligned.columns else [F.lit(None).cast("bigint").alias("lives")]
    cells = aligned.select(*keys, "cohort_month", "lag", *lives, F.col(value).alias("_v"))
    on = [*keys, "cohort_month", "lag"]
    joined = spine.select(*on).join(cells, on, "left")
    running = (
        Window.partitionBy(*keys, "cohort_month")
        .orderBy("lag")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    whole = Window.partitionBy(*keys, "cohort_month")
    zero = F.lit(0).cast(aligned.schema[value].dataType)
    return joined.select(
        *keys,
        "cohort_month",
        "lag",
        F.max("lives").over(whole).cast("bigint").alias("lives"),
        F.coalesce(F.last("_v", ignorenulls=True).over(running), zero).alias("value"),
    )


def development_arrays(
    aligned: DataFrame,
    horizon: int = HORIZON,
    value: str = "rate",
    keys: tuple[str, ...] = (),
    value_type: str = RATE_TYPE,
    with_lives: bool = True,
) -> DataFrame:
    """One row per cohort: ``lives`` and ``values``, the filled value of lags 1 to ``horizon``.

    The cells of a cohort (at most ``horizon`` of them) are gathered into one
    array by a single aggregation; each lag then takes the non-null value at
    the greatest lag not above it (0 before the first), with higher-order
    functions. The claim path under ``aligned`` is planned and run once.
    """
    zero = F.lit(0).cast(value_type)
    cohorts = aligned.groupBy(*keys, "cohort_month").agg(
        (F.max("lives") if with_lives else F.lit(None)).cast("bigint").alias("lives"),
        F.collect_list(
            F.when(F.col(value).isNotNull(), F.struct(F.col("lag").alias("lag"), F.col(value).alias("v")))
        ).alias("_cells"),
    )

    def at(k):
        seen = F.filter(F.col("_cells"), lambda c: c["lag"] <= k)
        return F.coalesce(F.array_max(seen)["v"], zero)

    grid = F.transform(F.sequence(F.lit(1), F.lit(horizon)), at)
    return cohorts.select(*keys, "cohort_month", "lives", grid.alias("values"))


def mask_arrays(rows: DataFrame, as_of: Column) -> DataFrame:
    """Nulls the value of lag ``k`` unless cohort plus ``k`` months is before ``as_of``."""
    def visible(v, i):
        return F.when(F.add_months("cohort_month", i + 1).cast("timestamp_ntz") < as_of, v)

    return rows.withColumn("values", F.transform("values", visible))


def arrays_to_long(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per cohort and lag from the per-cohort value arrays."""
    exploded = rows.select(*keys, "cohort_month", "lives", F.posexplode("values").alias("_i", "value"))
    return exploded.select(*keys, "cohort_month", (F.col("_i") + 1).cast("int").alias("lag"), "lives", "value")


def arrays_to_wide(rows: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The wide report from the per-cohort value arrays, ordered by cohort date."""
    return rows.orderBy("cohort_month").select(
        us_date_label("cohort_month").alias("incurred_month"),
        F.col("lives").cast("bigint").alias("lives"),
        *[F.col("values")[k - 1].alias(f"dev_{k}") for k in range(1, horizon + 1)],
    )


def fill_development(
    aligned: DataFrame,
    horizon: int = HORIZON,
    value: str = "rate",
    keys: tuple[str, ...] = (),
    value_type: str = RATE_TYPE,
    with_lives: bool = True,
) -> DataFrame:
    """Every lag 1 to ``horizon`` of every cohort with its filled value, from the cells alone.

    Equal to ``fill_forward(development_spine(aligned), aligned)``.
    """
    rows = development_arrays(aligned, horizon, value, keys, value_type, with_lives)
    return arrays_to_long(rows, keys)


def mask_immature(filled: DataFrame, as_of: Column) -> DataFrame:
    """Nulls the value of lag ``k`` unless cohort plus ``k`` months is before ``as_of``."""
    visible = F.add_months("cohort_month", F.col("lag")).cast("timestamp_ntz") < as_of
    return filled.withColumn("value", F.when(visible, F.col("value")))


def to_wide(long: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """One row per cohort: ``incurred_month`` label, ``lives`` and ``dev_1`` .. ``dev_<horizon>``.

    The lag values are passed to ``pivot`` so no discovery job runs. Rows come
    ordered by cohort date.
    """
    lags = list(range(1, horizon + 1))
    wide = long.groupBy("cohort_month", "lives").pivot("lag", lags).agg(F.first("value"))
    return wide.orderBy("cohort_month").select(
        us_date_label("cohort_month").alias("incurred_month"),
        F.col("lives").cast("bigint").alias("lives"),
        *[F.col(f"`{k}`").alias(f"dev_{k}") for k in lags],
    )


def to_long(wide: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Inverse of ``to_wide``: one row per cohort and lag."""
    cols = [f"dev_{k}" for k in range(1, horizon + 1)]
    long = wide.unpivot(["incurred_month", "lives"], cols, "dev", "value")
    return long.select(
        F.to_date("incurred_month", "MM/dd/yyyy").alias("cohort_month"),
        F.substring("dev", 5, 3).cast("int").alias("lag"),
        "lives",
        "value",
    )


def latest_diagonal(long: DataFrame) -> DataFrame:
    """Per cohort, the visible cell with the greatest lag."""
    visible = long.filter(F.col("value").isNotNull())
    best = visible.groupBy("cohort_month").agg(
        F.max_by(F.struct("lag", "lives", "value"), "lag").alias("_d")
    )
    return best.select("cohort_month", "_d.lag", "_d.lives", "_d.value")


def incremental_count_triangle(cells: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Claims paid in each development month alone, lags 1 to ``horizon``."""
    return (
        cells.withColumn("lag", lag_of())
        .filter(F.col("lag").between(1, horizon))
        .select("cohort_month", "lag", "claims")
    )


def claim_count_triangle(cumulated: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Cumulative claim counts at the observed lags 1 to ``horizon``, without exposure."""
    return (
        cumulated.withColumn("lag", lag_of())
        .filter(F.col("lag").between(1, horizon))
        .select("cohort_month", "lag", F.col("cumulative").alias("claims"))
    )
