"""The claim frequency triangle as one lazy plan.

``Inputs`` holds the five base tables (and optionally the scope tables).
``claim_events_of`` and ``exposure_of`` run the claim and exposure paths;
``long_triangle`` composes the development steps; ``claim_frequency_triangle``
pivots the result into one wide row per incurred month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.functions.clock import as_of_literal
from runoff.operators import development as dev
from runoff.operators import exposure as exp
from runoff.operators import payments as pay
from runoff.operators import scope as sc
from runoff.sources.tables import read_table

BASE_TABLES = ("policies", "enrollment_reports", "payment_requests", "submissions", "claims")


@dataclass(frozen=True)
class Inputs:
    """The input tables of a triangle. Scope tables are optional."""

    policies: DataFrame
    enrollment_reports: DataFrame
    payment_requests: DataFrame
    submissions: DataFrame
    claims: DataFrame
    query_scopes: DataFrame | None = None
    saved_queries: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str, scopes: bool = False, validate: bool = False) -> "Inputs":
        """Reads the tables under ``base_dir`` with their declared schemas."""
        names = list(BASE_TABLES) + (["query_scopes", "saved_queries"] if scopes else [])
        tables = {n: read_table(spark, base_dir, n, validate=validate) for n in names}
        return cls(**tables)

    def replace(self, **tables) -> "Inputs":
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(tables)
        return Inputs(**values)


def first_payments_of(inputs: Inputs) -> DataFrame:
    return pay.first_payment(inputs.payment_requests, inputs.submissions)


def claim_events_of(inputs: Inputs, keep_dates: bool = False) -> DataFrame:
    return pay.claim_events(first_payments_of(inputs), inputs.claims, keep_dates=keep_dates)


def enrollment_base_of(inputs: Inputs) -> DataFrame:
    return exp.enrollment_base(inputs.enrollment_reports, inputs.policies)


def projected_exposure_of(inputs: Inputs) -> DataFrame:
    return exp.project_exposure(enrollment_base_of(inputs))


def exposure_of(inputs: Inputs) -> DataFrame:
    return exp.exposure_by_cohort(projected_exposure_of(inputs))


def scoped_cells(
    events: DataFrame,
    scope_rows: DataFrame | None = None,
    fan_out: bool = False,
) -> DataFrame:
    """Cells of the events, restricted to a scope when one is given.

    With a scope, events are first summed per policy and cell, so the join on
    ``policy_id`` sees at most one row per policy and cell even for a policy
    that holds a large share of all claims. ``fan_out`` multiplies each
    policy's claims by its number of scope rows, as a literal join would.
    """
    if scope_rows is None:
        return dev.incremental_cells(events)
    per_policy = dev.policy_cells(events)
    if fan_out:
        kept = per_policy.join(sc.scope_multiplicity(scope_rows), "policy_id", "inner").withColumn(
            "claims", F.col("claims") * F.col("multiplicity")
        )
    else:
        members = scope_rows.select("policy_id").filter(F.col("policy_id").isNotNull())
        kept = per_policy.join(members, "policy_id", "left_semi")
    return kept.groupBy("cohort_month", "paid_month").agg(F.sum("claims").cast("bigint").alias("claims"))


def arrays_from_cells(
    cells: DataFrame,
    exposure: DataFrame,
    as_of: Column,
    horizon: int = dev.HORIZON,
    per=dev.PER,
    on_missing: str = "count",
    rate_type: str = dev.RATE_TYPE,
    legacy: bool = False,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Per cohort (and ``keys``): ``lives`` and the masked values of lags 1 to ``horizon``.

    ``keys`` name columns of ``cells`` that separate several triangles built
    in the same job.
    """
    if legacy and keys:
        raise ValueError("the legacy running total is defined for a single triangle")
    cumulated = dev.cumulate_cells_legacy(cells) if legacy else dev.cumulate_cells(cells, keys)
    rated = dev.rate_per_exposure(cumulated, exposure, per=per, on_missing=on_missing, rate_type=rate_type, keys=keys)
    aligned = dev.align_development(rated, horizon, keys)
    rows = dev.development_arrays(aligned, horizon, keys=keys, value_type=rate_type)
    return dev.mask_arrays(rows, as_of)


def long_from_cells(cells: DataFrame, exposure: DataFrame, as_of: Column, keys: tuple[str, ...] = (), **options) -> DataFrame:
    """Long triangle (cohort_month, lag, lives, value) from incremental cells."""
    return dev.arrays_to_long(arrays_from_cells(cells, exposure, as_of, keys=keys, **options), keys)


def _arrays(
    inputs: Inputs,
    as_of=None,
    scope_rows: DataFrame | None = None,
    fan_out: bool = False,
    **options,
) -> DataFrame:
    cells = scoped_cells(claim_events_of(inputs), scope_rows, fan_out)
    return arrays_from_cells(cells, exposure_of(inputs), as_of_literal(as_of), **options)


def long_triangle(inputs: Inputs, as_of=None, scope_rows: DataFrame | None = None, fan_out: bool = False, **options) -> DataFrame:
    """The claim frequency triangle in long form: one row per cohort and lag 1 to ``horizon``.

    Options: ``horizon``, ``per``, ``on_missing``, ``rate_type``, ``legacy``.
    """
    return dev.arrays_to_long(_arrays(inputs, as_of, scope_rows, fan_out, **options))


def claim_frequency_triangle(inputs: Inputs, as_of=None, scope_rows: DataFrame | None = None, fan_out: bool = False, **options) -> DataFrame:
    """Wide triangle: ``incurred_month``, ``lives``, ``dev_1`` .. ``dev_28``, ordered by cohort date.

    Built from one row per cohort with an array of its filled, masked
    values, so no pivot shuffle is needed.
    """
    horizon = options.get("horizon", dev.HORIZON)
    return dev.arrays_to_wide(_arrays(inputs, as_of, scope_rows, fan_out, **options), horizon)


def triangles_by_query(inputs: Inputs, as_of=None) -> DataFrame:
    """One scoped long triangle per saved query, all in one job, keyed by ``query_id``.

    Events are summed per policy and cell once; the distinct (query, policy)
    pairs of the saved queries are joined to them on ``policy_id``, and every
    later step is keyed by ``query_id`` as well.
    """
    pairs = (
        inputs.query_scopes.join(inputs.saved_queries.select("query_id"), "query_id", "left_semi")
        .filter(F.col("policy_id").isNotNull())
        .select("query_id", "policy_id")
        .distinct()
    )
    cells = (
        dev.policy_cells(claim_events_of(inputs))
        .join(pairs, "policy_id", "inner")
        .groupBy("query_id", "cohort_month", "paid_month")
        .agg(F.sum("claims").cast("bigint").alias("claims"))
    )
    long = long_from_cells(cells, exposure_of(inputs), as_of_literal(as_of), keys=("query_id",))
    return long.select("query_id", "cohort_month", "lag", "lives", "value")
