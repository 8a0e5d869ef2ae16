"""Mixing sources to target weights by Sainte-Lague apportionment.

Each word of a mix goes to the source with the highest quotient of its target
by 1, 3, 5, ...; the order in which words are given also deals them to shards,
so every shard has nearly the same mix. A source's words are taken from its
documents in a seeded order; once all are used, they start anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runoff.llm.shared import SPACE_CHARS, Scratch, running_start, text_of


def capped_targets(sources: DataFrame, share: float, cap: float) -> DataFrame:
    """Adds ``target``: ``share`` of all words, dealt to sources by ``weight`` but never above ``cap`` times their own.

    What a full source can't take goes to the others by weight. In ascending
    order of cap by weight the full sources come first, so running sums tell
    how much is left for the others. The window holds one row for each source.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source_key")
    upto, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = cap * F.col("source_size")
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(upto), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = sources.withColumn("limit", limit).withColumn("level", left / weights)
    full = F.col("level") * F.col("weight") >= F.col("limit")
    # The first source that isn't full sets the level of all after it.
    common = F.min(F.when(~full, F.struct(F.col("source_size") / F.col("weight"), "source_key", "level"))).over(everything)["level"]
    target = F.least("limit", F.coalesce(common * F.col("weight"), F.col("limit")))
    return level.withColumn("target", target.cast("double")).drop("limit", "level")


def apportion(sources: DataFrame, shards: int) -> DataFrame:
    """Deals as many words as all targets have together to sources by their ``target``.

    Adds ``words`` and ``shard_ends``: how many of the source's words lie in
    the shards up to each. Of the first n words, a source has its share of n
    give or take the number of sources, rounded. So only the few quotients
    between these bounds are ranked, however large the targets are.
    """
    everything, in_shard = Window.partitionBy(), Window.partitionBy("shard")
    sized = sources.withColumn("total", F.sum("target").over(everything)).withColumn("near", F.count("*").over(everything))
    upto = F.ceil(F.col("shard") * F.round("total") / shards)

    def share_of(words: Column) -> Column:
        return F.greatest(F.lit(0), F.floor(F.col("target") / F.col("total") * words + 0.5))

    bounded = (
        sized.where("target > 0")
        .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
        .withColumn("sure", share_of(upto - F.col("near")))
        .withColumn("open", upto - F.sum("sure").over(in_shard))
        .withColumn("word", F.explode(F.sequence("sure", share_of(upto + F.col("near")))))
    )
    highest = in_shard.orderBy((F.col("target") / (2 * F.col("word") + 1)).desc(), "source_key", "word")
    given = (
        bounded.withColumn("given", F.row_number().over(highest) <= F.col("open"))
        .groupBy("source_key", "shard")
        .agg((F.first("sure") + F.count_if("given")).alias("end"))
        .groupBy("source_key")
        .agg(F.max("end").alias("words"), F.array_sort(F.collect_list("end")).alias("shard_ends"))
    )
    return sources.join(given, "source_key", "left").withColumn("words", F.coalesce("words", F.lit(0)))


def mix_sources(
    docs: DataFrame,
    weight: Column | None = None,
    share: float = 1.5,
    cap: int = 2,
    shards: int = 16,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words a weighted mix takes from each document.

    ``weight`` may use ``ordinal``, a source's place from 0 in the order of
    names with null last; by default all sources weigh the same. The mix has
    ``share`` times all words; no source and no document gives more than
    ``cap`` times its own.

    Returns ``id_col``, ``size`` (words), ``source_size`` and ``target`` (of
    the source), ``taken`` (words taken, repeats counted) and ``shards`` (the
    shard that gets each copy of it, by the copy's first word). Nothing is taken from null or
    empty texts. Documents without a source form one. Equal rows are separate
    documents. Reruns over the same rows agree.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    rows = docs.select(
        F.col(id_col).alias("id"),
        # A name of its own for null, which joins would drop.
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(">")).alias("source_key"),
        F.regexp_count(text_of(text_col), F.lit(f"[^{SPACE_CHARS}]+")).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("order"),
    )
    rows = scratch.store(rows, "sizes")
    sources = (
        rows.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("ordinal", F.row_number().over(Window.orderBy("source_key")) - 1)
        .withColumn("weight", (F.lit(1) if weight is None else weight).cast("double"))
    )
    plan = scratch.store(apportion(capped_targets(sources, share, cap), shards), "plan")
    own, size = F.col("source_size"), F.col("size")
    words = F.least("words", cap * own)
    rounds = F.floor(words / F.greatest(own, F.lit(1)))
    rest = F.greatest(F.lit(0), F.least(size, words - rounds * own - F.col("start")))
    copies = F.transform(F.sequence(F.lit(0), F.lit(cap - 1)), lambda copy: F.col("start") + copy * own)
    used = F.filter(copies, lambda at: (at < words) & (size > 0))
    return (
        running_start(rows, "source_key", "order", F.col("size"), "start")
        .join(plan, "source_key")
        .withColumn("taken", (rounds * size + rest).cast("long"))
        .withColumn("shards", F.transform(used, lambda at: F.size(F.filter("shard_ends", lambda end: end <= at))))
        .select(F.col("id").alias(id_col), "size", "source_size", "target", "taken", "shards")
    )
