"""Quality rules: base counts, then robust multivariate outliers.

Documents that pass the base rules become vectors of transformed statistics.
For each language and source, the minimum covariance determinant estimate is
found over all documents: from several starts, concentration steps move to the
mean and covariance of the nearest part of the group, the start that reaches
the least determinant goes on, and a last step takes in all documents that are
not outliers. Documents far from the estimate by Mahalanobis distance are
rejected. A small group's estimate leans on that of its language.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runoff.llm.shared import Scratch, field, text_of
from runoff.llm.text_counts import text_counts

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: A document's statistics in SQL, each with the least spread that it is taken to have.
STATISTICS = {
    "log_words": ("ln(greatest(n_words, 1))", 0.5),
    "word_length": ("word_chars / greatest(n_words, 1)", 0.3),
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", 0.01),
    "repeated_lines": ("n_dup_lines / greatest(n_words, 1)", 0.02),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", 0.1),
}
NAMES = list(STATISTICS)
PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i, len(NAMES))]
#: Share of a group that the estimate rests on, and the chi-square quantiles of that share and of all but outliers.
CORE, CORE_QUANTILE, CLEAN_QUANTILE = 0.6, 5.13, 12.83
#: Pieces over which the rows of a group are dealt where they meet its estimate.
PIECES = 64
ESTIMATE = "group string, start int, n long, mean array<double>, cov array<double>, inverse array<double>, volume double"


def _count(batches):
    for batch in batches:
        rows = [text_counts(text.as_py()) for text in batch.column("text")]
        columns = {name: pa.array([row[i] for row in rows], pa.int64()) for i, name in enumerate(COUNTS)}
        yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in ("id", "groups")} | columns)


def _distance() -> Column:
    """Squared Mahalanobis distance of a row's statistics from the joined ``mean`` and ``inverse``."""
    off = [F.col(name) - F.col("mean")[i] for i, name in enumerate(NAMES)]
    return sum((off[i] * off[j] * F.col("inverse")[n] * (1 if i == j else 2) for n, (i, j) in enumerate(PAIRS)), F.lit(0.0))


def _full(half) -> np.ndarray:
    """A symmetric matrix from its upper half."""
    full = np.zeros((len(NAMES), len(NAMES)))
    full[tuple(np.array(PAIRS).T)] = half
    return full + np.triu(full, 1).T


def _half(full: np.ndarray) -> np.ndarray:
    return full[tuple(np.array(PAIRS).T)]


def _measured(cov: np.ndarray) -> tuple[np.ndarray, float]:
    """Inverse (upper half) and log determinant of a covariance widened by the least spreads."""
    wide = cov + np.diag([spread**2 for _, spread in STATISTICS.values()])
    return _half(np.linalg.inv(wide)), float(np.linalg.slogdet(wide)[1])


def _estimate_rows(rows) -> pd.DataFrame:
    """Rows of ``ESTIMATE`` from (group, start, n, mean, covariance)."""
    names = [part.split()[0] for part in ESTIMATE.split(", ")]
    return pd.DataFrame([(*row[:4], _half(row[4]), *_measured(row[4])) for row in rows], columns=names)


def _starts(tables):
    """A group's starts: no correlation, that of squashed deviations and that of their directions."""
    for table in tables:
        rows = []
        for row in table.itertuples(index=False):
            spread = np.diag(row.spread)
            rows.append((row.group, 0, row.n, row.mean, spread @ spread))
            for start, half in enumerate((row.squashed, row.directions), 1):
                products = _full(half)
                size = np.sqrt(np.maximum(np.diag(products), 1e-12))
                correlation = products / np.outer(size, size)
                np.fill_diagonal(correlation, 1)
                rows.append((row.group, start, row.n, row.mean, spread @ correlation @ spread))
        yield _estimate_rows(rows)


def _measure(tables):
    for table in tables:
        yield _estimate_rows((row.group, row.start, row.n, row.mean, _full(row.cov)) for row in table.itertuples(index=False))


def _in_pieces(table: DataFrame) -> DataFrame:
    return table.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))))


def _beside(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Joins a table with few rows for each group, repeated for all pieces, so that a large group is spread over tasks."""
    return rows.join(_in_pieces(table), ["group", "piece"])


def _first_estimates(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Starts around the middle of the shortest half of each statistic, which two fifths of outliers can't move far."""
    steps = [i / 20 for i in range(21)]
    points = rows.groupBy("group").agg(F.count("*").alias("n"), *(F.percentile_approx(name, steps, 1000).alias(name) for name in NAMES))

    def shortest(name):
        def half(i):
            low, high = F.get(F.col(name), i), F.get(F.col(name), i + 10)
            return F.struct((high - low).alias("width"), ((low + high) / 2).alias("middle"))

        return F.array_min(F.transform(F.sequence(F.lit(0), F.lit(10)), half))

    halves = points.select("group", "n", *(shortest(name).alias(name) for name in NAMES))
    spreads = (F.greatest(F.col(name)["width"] / 1.35, F.lit(least)) for name, (_, least) in STATISTICS.items())
    middle = halves.select("group", "n", F.array(*(F.col(name)["middle"] for name in NAMES)).alias("mean"), F.array(*spreads).alias("spread"))
    middle = scratch.store(middle, "middle")
    scaled = [(F.col(name) - F.col("mean")[i]) / F.col("spread")[i] for i, name in enumerate(NAMES)]
    length = F.greatest(F.sqrt(sum((z * z for z in scaled), F.lit(0.0))), F.lit(1e-9))
    means = [
        F.array(*(F.avg(kind[i] * kind[j]) for i, j in PAIRS)).alias(name)
        for name, kind in (("squashed", [F.tanh(z) for z in scaled]), ("directions", [z / length for z in scaled]))
    ]
    shapes = _beside(rows, middle).groupBy("group").agg(*means)
    return scratch.store(middle.join(shapes, "group").mapInPandas(_starts, ESTIMATE), "starts")


def _concentrate(rows: DataFrame, estimates: DataFrame, scratch: Scratch, name: str, reach: float = 1.0) -> DataFrame:
    """Mean and covariance of the documents nearest to each estimate: its core, or ``reach`` times as far."""
    keys, near = ["group", "start"], _beside(rows, estimates).withColumn("distance", _distance())
    edges = near.groupBy(*keys).agg((F.percentile_approx("distance", CORE, 1000) * reach).alias("edge"))
    bounded = scratch.store(estimates.join(edges, keys), f"{name}-edges")
    off = [F.col(column) - F.col("mean")[i] for i, column in enumerate(NAMES)]
    moments = _beside(rows, bounded).where(_distance() <= F.col("edge")).groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.first("mean").alias("old"),
        *(F.avg(column).alias(f"m{i}") for i, column in enumerate(off)),
        *(F.avg(off[i] * off[j]).alias(f"c{i}{j}") for i, j in PAIRS),
    )
    moments = moments.select(
        *keys,
        "n",
        F.array(*(F.col("old")[i] + F.col(f"m{i}") for i in range(len(NAMES)))).alias("mean"),
        F.array(*(F.col(f"c{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}") for i, j in PAIRS)).alias("cov"),
    )
    return scratch.store(moments.mapInPandas(_measure, ESTIMATE), name)


def robust_estimates(rows: DataFrame, scratch: Scratch, steps: int = 3) -> DataFrame:
    """Minimum covariance determinant estimate of each group.

    ``rows`` has ``group``, ``piece`` (0 to ``PIECES`` - 1) and the statistics.
    Every start takes two steps, the one with the least determinant ``steps`` more.
    """
    estimates = _first_estimates(rows, scratch)
    for step in range(2):
        estimates = _concentrate(rows, estimates, scratch, f"trial{step}")
    columns = F.struct(*(F.col(c) for c in estimates.columns))
    estimates = scratch.store(estimates.groupBy("group").agg(F.min_by(columns, F.struct("volume", "start")).alias("best")).select("best.*"), "best")
    for step in range(steps):
        estimates = _concentrate(rows, estimates, scratch, f"step{step}")
    return _concentrate(rows, estimates, scratch, "clean", CLEAN_QUANTILE / CORE_QUANTILE)


def _blend(lean: int):
    """Mixes each group's estimate with that of the wider group, which counts as ``lean`` documents."""

    def blend(tables):
        for table in tables:
            rows = []
            for groups, levels in zip(table["groups"], table["levels"]):
                mean = cov = None
                for level in sorted(levels, key=lambda level: level["group"]):
                    own_mean, own_cov = np.array(level["mean"]), _full(level["cov"])
                    if mean is not None:
                        share, apart = level["n"] / (level["n"] + lean), own_mean - mean
                        cov = share * own_cov + (1 - share) * cov + share * (1 - share) * np.outer(apart, apart)
                        mean = share * own_mean + (1 - share) * mean
                    else:
                        mean, cov = own_mean, own_cov
                rows.append((groups, mean, _measured(cov)[0]))
            yield pd.DataFrame(rows, columns=["groups", "mean", "inverse"])

    return blend


def quality_verdicts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_cols: tuple[str, ...] = ("lang", "source"),
    cutoff: float = 50.0,
    lean: int = 200,
    steps: int = 3,
) -> DataFrame:
    """Judges every document by base rules and by its distance from its group.

    Returns ``id_col``, the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, ``base_failed`` (under 20 words, or
    over 30% of them in repeated windows of 8), ``distance`` (squared
    Mahalanobis distance; null if the base rules fail) and ``kept``.

    ``cutoff`` lies well above the chi-square quantiles, as statistics of clean
    texts have heavy tails. A group's estimate is mixed with that of its first
    column alone (all sources of its language), and that with the estimate for
    all documents; the wider one counts as ``lean`` documents. So a group's own
    documents decide more the more there are. Nulls in group
    columns form groups of their own. A null text has no words and fails.
    Each input row gives one row, repeated ones too.
    """
    scratch = Scratch(docs.sparkSession, "outliers")
    parts = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in group_cols]
    levels = [F.concat_ws("\x1f", F.lit(str(n)), *parts[:n]) for n in range(len(parts), -1, -1)]
    rows = docs.select(F.col(id_col).alias("id"), F.array(*levels).alias("groups"), text_of(text_col).alias("text"))
    schema = f"id {field(docs, id_col, 'id').dataType.simpleString()}, groups array<string>, {', '.join(f'{c} long' for c in COUNTS)}"
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    piece = F.pmod(F.monotonically_increasing_id(), F.lit(PIECES)).cast("int")
    counted = scratch.store(rows.mapInArrow(_count, schema).withColumns({"base_failed": failed, "piece": piece}), "counts")
    passing = counted.where(~F.col("base_failed")).select(
        F.explode("groups").alias("group"), "piece", *(F.expr(sql).alias(name) for name, (sql, _) in STATISTICS.items())
    )
    estimates = robust_estimates(passing, scratch, steps)
    levels = counted.where(~F.col("base_failed")).select("groups").distinct().withColumn("group", F.explode("groups")).join(estimates, "group")
    levels = levels.groupBy("groups").agg(F.collect_list(F.struct("group", "n", "mean", "cov")).alias("levels"))
    judged = scratch.store(levels.mapInPandas(_blend(lean), "groups array<string>, mean array<double>, inverse array<double>"), "judged")
    return (
        counted.join(_in_pieces(judged), ["groups", "piece"], "left")
        .withColumns({name: F.expr(sql) for name, (sql, _) in STATISTICS.items()})
        .withColumn("distance", F.when(~F.col("base_failed"), _distance()))
        .select(
            F.col("id").alias(id_col), *COUNTS, "base_failed", "distance",
            F.coalesce(F.col("distance") <= cutoff, F.lit(False)).alias("kept"),
        )
    )
