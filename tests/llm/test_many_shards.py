"""Shards of a k-d tree: many of them, few rows, rows without identifiers."""

import collections

import pytest

from runoff.llm.kd_tree import ROW_BYTES, kd_shards

SCHEMA = "doc_id long, text string, source string, n_chars long"


def shares(spark, rows, shards):
    got = kd_shards(spark.createDataFrame(rows, SCHEMA), ["source", "n_chars"], shards=shards).collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for row in got:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert sum(sizes.values()) == sum(len(row[1] or "") + ROW_BYTES for row in rows)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert set(sizes) <= set(range(shards))
    return sizes


def test_many_shards_are_near_equal(spark):
    rows = [(i, "x" * (i % 50), f"s{i % 7 % 3}", i % 50) for i in range(20_000)]
    sizes = shares(spark, rows, 300)
    mean = sum(sizes.values()) / 300
    assert len(sizes) == 300 and max(sizes.values()) < 1.35 * mean and min(sizes.values()) > 0.65 * mean


@pytest.mark.parametrize("shards", [1, 3])
def test_texts_without_identifier_are_parted(spark, shards):
    sizes = shares(spark, [(None, f"{i:05}", "s", 5) for i in range(3000)], shards)
    assert len(sizes) == shards and max(sizes.values()) < 1.2 * min(sizes.values())


def test_fewer_rows_than_shards(spark):
    assert len(shares(spark, [(1, "a", None, None), (2, None, "s", 3)], 8)) == 2


def test_empty_table(spark):
    assert not shares(spark, [], 5)
