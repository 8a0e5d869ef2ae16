"""A trie of conversations: which share their first turns, and how much text that saves.

Each distinct sequence of first turns is a node. Spark SQL's ROLLUP over
columns with the turn at each position aggregates the conversations of all
prefixes together, and ``grouping_id`` tells how long a prefix is. There are
eight such columns. A longer conversation goes on in further rows, whose key is
the node at which the row before ended, so any length takes one pass.

A turn is known by a digest of its role and text; texts are never shuffled.

Sums over subtrees come from sums over conversations: the smallest member of
a node owns it, and from then on also all nodes further down its own path. So a
conversation shares the text before its first own node with smaller ones, and
what a subtree saves is the sum of that over its members, less what lies above.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runoff.llm.shared import Scratch

#: Turns in a row, and the key of the node without turns.
WIDTH, ROOT = 8, bytes(16)
TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
#: Bytes of text before the row and up to each of its turns.
SIZES = [f"s{i}" for i in range(WIDTH + 1)]
SHAPE = f"conv_id long, above binary, start long, {', '.join(f'{t} binary' for t in TURNS)}, {', '.join(f'{s} long' for s in SIZES)}, is_last boolean"
#: How many neighbouring identifiers are listed together before a node's list is hashed.
LISTED = 4096


def _key(turns: list[Column]) -> Column:
    """The key of the node that ``turns`` lead to from the node ``above``; null turns are none."""
    said = F.concat("above", *(F.coalesce(t, F.lit(b"")) for t in turns))
    return F.when(turns[0].isNull(), F.col("above")).otherwise(F.unhex(F.substring(F.sha2(said, 256), 1, 32)))


def _rows_of_turns(batches):
    """Turns in order to rows of ``WIDTH`` turns; each conversation has one row or more."""
    conversation, row = None, None

    def finish(is_last: bool) -> tuple:
        above, start, turns, sizes = row
        return conversation, above, start, *turns, *[None] * (WIDTH - len(turns)), *sizes, *[None] * (WIDTH - len(turns)), is_last

    fields = [pa.field("conv_id", pa.int64()), pa.field("above", pa.binary()), pa.field("start", pa.int64())]
    schema = pa.schema([*fields, *(pa.field(t, pa.binary()) for t in TURNS), *(pa.field(s, pa.int64()) for s in SIZES), pa.field("is_last", pa.bool_())])

    def batch_of(rows: list) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)

    for batch in batches:
        rows = []
        for conv_id, said, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "said", "size"))):
            if conv_id != conversation:
                if row:
                    rows.append(finish(True))
                conversation, row = conv_id, (ROOT, 0, [], [0])
            if said is None:
                continue
            above, start, turns, sizes = row
            if len(turns) == WIDTH:
                rows.append(finish(False))
                above = hashlib.sha256(above + b"".join(turns)).digest()[:16]
                row = above, start, turns, sizes = above, start + WIDTH, [], sizes[-1:]
            turns.append(said)
            sizes.append(sizes[-1] + size)
        yield batch_of(rows)
    if row:
        yield batch_of([finish(True)])


def _rollup(rows: DataFrame, sums: str) -> DataFrame:
    """Aggregates ``sums`` over the conversations of each prefix. ``own_depth`` counts the turns that the row adds to ``start``."""
    turns = ", ".join(TURNS)
    depth = f"({WIDTH} - bit_count(grouping_id()))"
    prefixes = rows.sparkSession.sql(
        f"SELECT above, {turns}, {depth} AS own_depth, start + {depth} AS depth, {sums} FROM {{rows}} GROUP BY above, start, ROLLUP({turns})", rows=rows
    )
    # Positions after a conversation's end are null and make no prefix.
    return prefixes.where(f"depth = 0 OR get(array({turns}), own_depth - 1) IS NOT NULL")


def _digest(batches):
    """SHA-256 of the lists of each node, which come in order."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        nodes, digests = [], []
        for name, listed in zip(batch.column("node").to_pylist(), batch.column("listed").to_pylist()):
            if name != node:
                if node is not None:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest = name, hashlib.sha256(listed.encode())
            else:
                digest.update(b"," + listed.encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.binary()), "ends_sha256": pa.array(digests, pa.string())})
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def _end_digests(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of its ``conv_id`` in ascending order, joined by commas.

    Ids are listed by ranges first, so even a node at which most conversations end has few rows to hash.
    """
    listed = ends.groupBy("node", F.floor(F.col("conv_id") / LISTED).alias("part")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("listed"))
    ordered = listed.repartition("node").sortWithinPartitions("node", "part").select("node", "listed")
    return ordered.mapInArrow(_digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation's turns are ordered by ``turn``, null first; ties go by the
    digests of role and text. Null roles and texts count as empty, repeated rows
    as turns of their own, and rows without ``conv_id`` are left out.
    ``conversations`` may name further ``conv_id``, which have no turns.

    Returns a row for each node: ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs`` (conversations that start with it),
    ``n_children``, ``n_leaves`` and ``saved_tokens`` (bytes of text that its
    subtree needs only once), and ``ends_sha256``, the digest of the
    conversations that end there. The root has depth 0; without
    conversations there are no nodes. One task reads a conversation's digests
    in order, a batch at a time.
    """
    scratch = Scratch(turns.sparkSession, "trie")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.where("conv_id is not null").select(conv_id, said.alias("said"), F.octet_length(text).cast("long").alias("size"), "turn")
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(conv_id).distinct(), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "said")
    paths = scratch.store(ordered.select("conv_id", "said", "size").mapInArrow(_rows_of_turns, SHAPE), "paths")

    sizes = ", ".join(f"max({s}) AS {s}" for s in SIZES)
    prefixes = _rollup(paths, f"min(conv_id) AS conv_id, count(*) AS n_convs, {sizes}")
    above = [F.when(F.col("own_depth") > i, F.col(t)) for i, t in enumerate(TURNS, 1)]
    before = F.coalesce(F.get(F.array(*SIZES), F.col("own_depth").cast("int") - 1), F.lit(0))
    nodes = scratch.store(
        prefixes.select(
            "conv_id", "depth", "n_convs", before.alias("before"), _key([F.col(t) for t in TURNS]).alias("node"),
            F.when(F.col("depth") > 0, _key(above)).alias("parent"),
        ),
        "nodes",
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = scratch.store(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "counted")

    # The text that a conversation shares with smaller ones, and whether it alone leads to a leaf.
    own = nodes.groupBy("conv_id").agg(F.min("before").alias("before_own"), F.max_by("n_children", "depth").alias("further"))
    whole = paths.where("is_last").select("conv_id", F.coalesce(*reversed(SIZES)).alias("whole")).join(own, "conv_id", "left")
    shares = whole.select("conv_id", F.coalesce("before_own", "whole").alias("shared"), F.coalesce(F.col("further") == 0, F.lit(False)).cast("long").alias("leaf"))
    sums = "min(conv_id) AS conv_id, sum(leaf) AS n_leaves, sum(shared) - min_by(shared, conv_id) AS shared"
    subtrees = _rollup(paths.join(shares, "conv_id"), sums).select("conv_id", "depth", "n_leaves", "shared")

    ends = _end_digests(paths.where("is_last").select("conv_id", _key([F.col(t) for t in TURNS]).alias("node")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = nodes.join(subtrees, ["conv_id", "depth"]).join(ends, "node", "left").join(parents, "parent", "left")
    saved = F.col("shared") - (F.col("n_convs") - 1) * F.col("before")
    return full.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
