"""A stored first-paid cell table that follows new payments, claims and submissions.

The store keeps what each load of payment rows says about first payments: the
load's earliest dated payment of each submission and how many identical rows
it has. Such parts merge in any order: the earliest of all parts is the first
payment, and its weight is the sum over the parts that have it. So a merge
writes in proportion to its load and reads nothing stored.

Payments are kept before they meet submissions and claims. A payment whose
submission or claim arrives later, or whose claim changes its incurred date,
therefore counts as soon as the cells are next built.

Each part has the label of its load and counts from Spark's commit marker on.
A label that is already there is skipped, so a retried job or a restarted
stream counts nothing twice.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from runoff.operators import development as dev
from runoff.operators.payments import claim_events, earliest_payment, first_of_parts
from runoff.plans import storage

PART_SCHEMA = "submission_id bigint, payment_id bigint, policy_id bigint, check_date date, weight bigint"
CELL_SCHEMA = "cohort_month date, paid_month date, claims bigint"


class CellStore:
    """First payments by load, and the cells built from them, under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.parts, self.built = posixpath.join(root, "parts"), posixpath.join(root, "cells")

    def merged_loads(self) -> set[str]:
        return set(storage.snapshot_folders(self.spark, self.parts))

    def merge(self, payments: DataFrame, label: str) -> bool:
        """Adds a load of payment rows under ``label``; returns False if that label was merged before."""
        if storage.has_snapshot(self.spark, self.parts, label):
            return False
        storage.write_snapshot(earliest_payment(payments), self.parts, label)
        return True

    def build(self, submissions: DataFrame, claims: DataFrame, loads: Iterable[str] | None = None, name: str = "all") -> DataFrame:
        """Builds, stores and returns the cells of the given loads, by default of all, with these submissions and claims."""
        parts = storage.read_snapshots(self.spark, self.parts, PART_SCHEMA, None if loads is None else list(loads))
        cells = dev.incremental_cells(claim_events(first_of_parts(parts, submissions), claims))
        storage.write_snapshot(cells, self.built, name)
        return self.cells(name)

    def cells(self, name: str = "all") -> DataFrame:
        """The cells as last built under ``name``."""
        return storage.read_snapshots(self.spark, self.built, CELL_SCHEMA, [name])
