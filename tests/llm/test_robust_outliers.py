"""Robust estimates against the plain mean and covariance of clean rows, and text counts against their definitions."""

import random
import re

import numpy as np
import pytest

from runoff.llm import robust_outliers as outliers
from runoff.llm.shared import Scratch


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(8)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts(spark):
    rng = random.Random(2)
    texts = ["", " \n ", "a\n\na\n a", "x # $%\x1cy z", "one two " * 30]
    texts += ["".join(rng.choice(["ab ", "c ", "\n", "é# ", "d\t"]) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'en' AS lang", "'s' AS source")
    for row in outliers.quality_verdicts(docs).collect():
        counts = plain_counts(texts[row.doc_id])
        assert tuple(row)[1:6] == counts
        assert row.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert (row.distance is None) == row.base_failed


@pytest.mark.parametrize("share", [0.0, 0.3])
def test_estimate_ignores_a_far_cluster(spark, share):
    rng = np.random.default_rng(4)
    mix = np.eye(5) + 0.5 * np.eye(5, k=1)
    clean = rng.normal(size=(3000, 5)) @ mix + 5
    far = rng.normal(size=(int(len(clean) * share / (1 - share)), 5)) * 0.3 + [5, 5, 25, -5, 5]
    rows = [("g", i % outliers.PIECES, *map(float, row)) for i, row in enumerate(np.concatenate([clean, far]))]
    table = spark.createDataFrame(rows, "group string, piece int, " + ", ".join(f"{name} double" for name in outliers.NAMES))
    got = outliers.robust_estimates(table, Scratch(spark, "estimates")).first()
    assert got.n == len(rows)
    assert np.allclose(got["mean"], clean.mean(0), atol=0.1)
    true = np.cov(clean.T, bias=True)
    assert np.allclose(outliers._full(got["cov"]), true, atol=0.25)


def test_small_groups_lean_on_wider_ones():
    import pandas as pd

    def level(name, n, mean):
        return {"group": name, "n": n, "mean": [mean] * 5, "cov": outliers._half(np.eye(5))}

    def blended(n):
        table = pd.DataFrame({"groups": [["2", "0"]], "levels": [[level("2", n, 10.0), level("0", 9000, 0.0)]]})
        return next(outliers._blend(200)([table]))["mean"][0][0]

    assert [round(blended(n), 2) for n in (1, 199, 200, 201, 10**9)] == [0.05, 4.99, 5.0, 5.01, 10.0]
