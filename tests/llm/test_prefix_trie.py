"""The trie of conversations against a plain version, over chat turns made up for the test."""

import collections
import hashlib
import random

from runoff.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth int"


def plain_trie(talks):
    members = collections.defaultdict(list)
    for c, turns in sorted(talks.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = collections.defaultdict(lambda: [0, 0, 0])
    children = collections.Counter(node[:-1] for node in members if node)
    for node, ids in members.items():
        for d in range(len(node) + 1):
            below[node[:d]][0] += not children[node]
            below[node[:d]][1] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    for node, ids in members.items():
        ends = ",".join(str(c) for c in ids if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        yield ids[0], len(node), parent, len(ids), children[node], *below[node][:2], hashlib.sha256(ends.encode()).hexdigest()


def test_trie_of_branching_talks(spark):
    rng, talks = random.Random(9), {-3: [("user", "hi")], 0: []}
    for c in rng.sample(range(20_000), 150):
        start = rng.choice(list(talks.values()))
        start = start[: rng.randint(0, len(start))]
        more = rng.choice([0, 1, 2, 9, 17])
        talks[c] = start + [(rng.choice(["user", "system", ""]), rng.choice(["", "so?", "näher", "so? 漢" * 3])) for _ in range(more)]
    talks[30_000] = talks[30_001] = [("user", f"{i}") for i in range(700)]
    rows = [(c, i or None, role or None, text or None, "x", 5) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of nobody", "x", 5))
    ids = spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(7), ids).collect()
    assert sorted(map(tuple, got)) == sorted(plain_trie(talks))


def test_order_of_ties_and_no_rows(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (2, None, "user", "a"), (2, 9, "user", "b"), (3, 1, "a", "x"), (3, 1, "b", "y"), (4, 0, "b", "y"), (4, 0, "a", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = sorted((r.conv_id, r.depth, r.n_convs) for r in prefix_trie(turns).collect())
    assert got == [(1, 0, 4), (1, 1, 2), (1, 2, 2), (3, 1, 2), (3, 2, 2)]
    assert prefix_trie(turns.where("conv_id > 9")).count() == 0
