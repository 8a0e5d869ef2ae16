"""Near copies whose identifiers are missing or repeat, made up for the test."""

import random

from runoff.llm.minmax_hash import near_duplicate_components


def test_null_and_repeated_identifiers(spark):
    rng = random.Random(3)
    prose = lambda: [f"w{rng.randrange(10**6)}" for _ in range(200)]
    near = lambda words: " ".join(words[:-1] + ["end"])
    first, second, third = prose(), prose(), prose()
    rows = [(None, " ".join(first)), (4, near(first)), (7, " ".join(second)), (7, " ".join(third)), (5, near(second)), (6, near(third)), (None, "alone")]
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 4), (4, 4), (5, 5), (6, 6), (7, 5), (7, 6)]
