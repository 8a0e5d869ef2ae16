"""Secrets in texts, told apart from examples by who owns them.

Patterns find assigned, access and hexadecimal secrets. Other strings that
look like credentials are candidates: the corpus is asked how many distinct
owners and repositories have each value. A value that many share is a widely
copied example; one that stays with its owner looks live, and its places
become spans too.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runoff.llm.shared import Scratch, field, text_of

#: Pattern, group that holds the secret, and its least length, by kind.
PATTERNS = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    # Shorter runs can't be part of a longer one, so the least length may stand in the pattern.
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
KINDS = [*PATTERNS, "owned"]
#: What else may be a credential: a long string with letters and digits and at least so many bits a character.
CANDIDATE, LEAST_BITS = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"), 3.5


def looks_random(value: str) -> bool:
    """Whether a string mixes letters and digits evenly enough for a generated credential."""
    if value.isalpha() or not any(c.isdigit() for c in value) or not any(c.isalpha() for c in value):
        return False
    n = len(value)
    return -sum(k / n * math.log2(k / n) for k in Counter(value).values()) >= LEAST_BITS


def find_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """Kind (its place in ``KINDS``), start, end and value of each match and candidate, by start and kind."""
    found = []
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        found += [(kind, *m.span(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    taken = sorted((start, end) for _, start, end, _ in found)
    starts, reached = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
    for m in CANDIDATE.finditer(text):
        # Of the spans that start before the candidate's end, none reaches into it.
        before = bisect_left(starts, m.end())
        if (not before or reached[before - 1] <= m.start()) and looks_random(m[0]):
            found.append((len(PATTERNS), *m.span(), m[0]))
    return sorted(found, key=lambda x: (x[1], x[0]))


def _scan(batches):
    item = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.binary())])
    for batch in batches:
        found = [
            [(kind, start, end, hashlib.sha256(value.encode()).digest()) for kind, start, end, value in find_secrets(text.as_py())]
            for text in batch.column("text")
        ]
        spans = pa.array([[dict(zip(("kind", "start", "end", "value"), x)) for x in row] for row in found], pa.list_(item))
        yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in ("id", "owner", "repo")} | {"spans": spans})


def _joined(spans) -> F.Column:
    """``kind:start:end`` of each span, joined by commas."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name[s["kind"]], s["start"], s["end"])), ",")


def secret_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repo_cols: tuple[str, ...] = ("source", "lang"),
    max_owners: int = 2,
    max_repos: int = 3,
) -> DataFrame:
    """Finds secrets in every whole text and tells live-looking ones from copied examples.

    A value is live if at most ``max_owners`` distinct owners and ``max_repos``
    repositories have it. Returns ``id_col``, the counts ``n_assign``,
    ``n_access`` and ``n_hex``, ``base_sha256`` (of the spans of these three
    kinds), ``spans`` (those and the live candidates, as ``kind:start:end`` in
    code points, by start, joined by commas), ``n_live`` and ``n_copied``
    (spans by verdict, of any kind). Spans of the three kinds stay whatever
    their verdict. A null text is an empty one and has no spans; null owners
    count as one owner. Each input row gives one row. Only hashes of values
    are stored.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    repo = F.concat_ws("\x1f", *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in repo_cols))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(F.coalesce(F.col(owner_col).cast("string"), F.lit(""))).alias("owner"),
        F.xxhash64(repo).alias("repo"),
        text_of(text_col).alias("text"),
    )
    schema = (
        f"id {field(docs, id_col, 'id').dataType.simpleString()}, owner long, repo long, "
        "spans array<struct<kind: int, start: long, end: long, value: binary>>"
    )
    found = rows.mapInArrow(_scan, schema).withColumn("row", F.monotonically_increasing_id())
    found = scratch.store(found, "found")
    places = found.where(F.size("spans") > 0).select("row", "owner", "repo", F.explode("spans").alias("span"))
    # Counted by value, owner and repository first: a value that a third of all documents copy gives few rows.
    seen = places.groupBy(F.col("span.value").alias("value"), "owner", "repo").agg(F.lit(1).alias("one"))
    live = (
        seen.groupBy("value")
        .agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repo").alias("repos"))
        .where((F.col("owners") <= max_owners) & (F.col("repos") <= max_repos))
        .select("value", F.lit(True).alias("live"))
    )
    verdicts = (
        places.withColumn("value", F.col("span.value"))
        .join(live, "value", "left")
        .withColumn("live", F.coalesce("live", F.lit(False)))
        .groupBy("row")
        .agg(
            F.collect_list(F.when(F.col("live") & (F.col("span.kind") == len(PATTERNS)), F.col("span.start"))).alias("owned"),
            F.count_if("live").alias("n_live"),
            F.count_if(~F.col("live")).alias("n_copied"),
        )
    )
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    every = F.filter("spans", lambda s: (s["kind"] < len(PATTERNS)) | F.array_contains(F.coalesce("owned", F.array().cast("array<long>")), s["start"]))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{name}")
        for kind, name in enumerate(PATTERNS)
    ]
    return found.join(verdicts, "row", "left").select(
        F.col("id").alias(id_col), *counts,
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(every).alias("spans"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_copied")),
    )
