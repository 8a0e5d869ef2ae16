"""Runs of repeated words against a plain search, over small rows made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from runoff.llm.periodic_runs import find_runs, periodic_runs, run_summary


def plain_runs(words):
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q) and not any(words[i : j + q - p] == words[i + p : j + q] for p in range(1, q)):
                found.append((i, j + q - i, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def sequences(count):
    """Sequences over few words, most with a stretch that repeats."""
    rng = random.Random(3)
    for _ in range(count):
        words = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(0, 70))
        if words:
            period, start = rng.randint(1, 9), rng.randrange(len(words))
            for i in range(start + period, min(len(words), start + rng.randint(1, 60))):
                words[i] = words[i - period]
        yield words


def test_runs_of_number_sequences():
    for words in sequences(2000):
        assert list(map(tuple, find_runs(np.array([ord(w) for w in words], np.int64)).tolist())) == plain_runs(words)


def test_runs_and_collapsed_texts(spark):
    made = [" ".join(words) for words in sequences(300)] + [None, "", " \t\n", "ü\x1cü " * 9, "x " * 300_000]
    rows = [(None if i % 7 == 0 else i % 50, text, 1, 2) for i, text in enumerate(made)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id long, runs long")
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        want.append((doc_id, len(words), runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    found = periodic_runs(docs)
    got = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    best = run_summary(found).where("doc_id is not null").orderBy(F.desc("length")).first()
    assert (best.start, best.length, best.period, best.exponent_milli) == (0, 300_000, 1, 300_000_000)


def test_no_rows(spark):
    assert run_summary(periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
