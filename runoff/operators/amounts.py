"""Paid amounts by incurred and check month.

Unlike the frequency triangle, every dated payment row counts (not only
first payments), copies each count, and reversals subtract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runoff.functions.months import month_floor
from runoff.operators import development as dev

AMOUNT_TYPE = "decimal(22,2)"


def paid_amount_cells(payments: DataFrame, submissions: DataFrame, claims: DataFrame) -> DataFrame:
    """Amount paid per incurred month and check month."""
    rows = payments.filter(F.col("check_date").isNotNull() & F.col("amount").isNotNull()).select(
        "submission_id", "check_date", "amount"
    )
    known = submissions.select("submission_id")
    incurred = claims.filter(F.col("incurred_date").isNotNull()).select(
        F.col("claim_id").alias("submission_id"), "incurred_date"
    )
    joined = rows.join(known, "submission_id", "left_semi").join(incurred, "submission_id", "inner")
    return joined.groupBy(
        month_floor("incurred_date").alias("cohort_month"), month_floor("check_date").alias("paid_month")
    ).agg(F.sum("amount").cast(AMOUNT_TYPE).alias("amount"))


def paid_amount_triangle(cells: DataFrame, as_of: Column, horizon: int = dev.HORIZON) -> DataFrame:
    """Cumulative paid amount per cohort and lag 1 to ``horizon``, filled and masked."""
    w = Window.partitionBy("cohort_month").orderBy("paid_month").rowsBetween(Window.unboundedPreceding, 0)
    cumulated = cells.withColumn("cum", F.sum("amount").over(w).cast(AMOUNT_TYPE)).withColumn("lag", dev.lag_of())
    aligned = cumulated.filter(F.col("lag").between(1, horizon)).select("cohort_month", "lag", "cum")
    rows = dev.development_arrays(aligned, horizon, value="cum", value_type=AMOUNT_TYPE, with_lives=False)
    long = dev.arrays_to_long(dev.mask_arrays(rows, as_of))
    return long.select("cohort_month", "lag", F.col("value").cast(AMOUNT_TYPE).alias("value"))
