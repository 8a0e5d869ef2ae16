"""Policy populations of saved queries.

A saved query names a population of policies (its scope rows). A report for
the query counts a claim event when the event's policy is in that population.
Exposure is never scoped: lives stay those of every policy starting in the
month.

Semi-joins leave the scope side's size to Spark: adaptive execution turns the
join into a broadcast when the population is small at run time and otherwise
keeps a sort-merge join whose hot partitions it splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPE_ATTRIBUTES = ("market_segment", "region", "broker")


def normalised(c: Column | str) -> Column:
    """Lower case without white space at either end; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def scope_rows(scopes: DataFrame, query_id=None, where: Column | None = None, **attributes) -> DataFrame:
    """Scope rows of one saved query, optionally narrowed.

    ``attributes`` (``market_segment``, ``region``, ``broker``) must equal
    the given values ignoring case and surrounding white space; a null
    attribute never equals. ``where`` is any further caller filter.
    """
    rows = scopes
    if query_id is not None:
        rows = rows.filter(F.col("query_id") == F.lit(query_id))
    for name, value in attributes.items():
        if name not in SCOPE_ATTRIBUTES:
            raise ValueError(f"unknown scope attribute {name!r}")
        if value is None:
            continue
        rows = rows.filter(normalised(name) == F.lit(str(value).strip().lower()))
    if where is not None:
        rows = rows.filter(where)
    return rows


def apply_scope(events: DataFrame, rows: DataFrame) -> DataFrame:
    """Events whose ``policy_id`` is in the scope rows, each once with its own weight."""
    members = rows.select("policy_id").filter(F.col("policy_id").isNotNull())
    return events.join(members, "policy_id", "left_semi").select(*events.columns)


def scope_fan_out(events: DataFrame, rows: DataFrame) -> DataFrame:
    """Each event paired with every matching scope row, as a literal join produces them."""
    pairs = rows.select("policy_id", *SCOPE_ATTRIBUTES).filter(F.col("policy_id").isNotNull())
    return events.join(pairs, "policy_id", "inner").select(*events.columns, *SCOPE_ATTRIBUTES)


def scope_multiplicity(rows: DataFrame) -> DataFrame:
    """Number of scope rows per policy: the factor a literal join multiplies claims by."""
    return (
        rows.filter(F.col("policy_id").isNotNull())
        .groupBy("policy_id")
        .agg(F.count(F.lit(1)).alias("multiplicity"))
    )
