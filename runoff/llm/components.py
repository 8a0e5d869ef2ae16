"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runoff.llm.shared import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str = "graph") -> DataFrame:
    """Labels each node of ``links`` (``a``, ``b``) with the smallest node of its component: ``node``, ``label``.

    Each round takes the smallest label among neighbours and then the label of
    that label, so paths shorten by half or more. Rounds are stored, and only
    a count of changes reaches the driver. A node may have any number of links.
    ``name`` tells the midway tables of several graphs apart.
    """
    both = scratch.store(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{name}-links")
    labels = scratch.store(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), f"{name}0")
    step = 0
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").withColumn("lower", F.least("label", "near"))
        next_label = labels.select(F.col("node").alias("lower"), F.col("label").alias("farther"))
        step += 1
        found = scratch.store(
            lower.join(next_label, "lower").select("node", F.least("lower", "farther").alias("label"), F.col("label").alias("old")),
            f"{name}{step}",
        )
        changed = found.where("label != old").limit(1).count()
        scratch.drop(f"{name}{step - 1}")
        labels = found.drop("old")
        if not changed:
            return labels
