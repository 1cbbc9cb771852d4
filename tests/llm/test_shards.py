"""Sharding by weighted draws: shares, movement and numbering. All rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from roadlens.llm import shards


def _places(spark, tree, count=20_000):
    return [r[0] for r in spark.range(count).select(shards.shard_of(F.col("id"), tree)).collect()]


def test_rows_follow_weights_and_only_needed_ones_move(spark):
    tree = shards.regular_tree(12, per_rack=3, racks=2)
    before = _places(spark, tree)
    assert set(before) == set(range(12)) and max(Counter(before).values()) < 1.2 * min(Counter(before).values())
    after = _places(spark, shards.grow(tree, 12, weight=4.0))
    assert {b for a, b in zip(before, after, strict=True) if a != b} == {12}
    assert 0.22 < after.count(12) / len(after) < 0.28  # 4 of 16

    tree[0]["below"][0]["below"][0]["weight"] = 0.0  # shard 0 is emptied; its rack and region get lighter
    for node, weight in ((tree[0]["below"][0], 2.0), (tree[0], 5.0)):
        node["weight"] = weight
    emptied = _places(spark, tree)
    assert 0 not in emptied
    assert all(a < 6 for a, b in zip(before, emptied, strict=True) if a != b)  # nothing leaves the other region


def test_slots_are_gapless_in_a_large_group(spark):
    rows = spark.range(5000, numPartitions=7).selectExpr("IF(id % 3 = 0, 7, id % 11) AS doc_id", "'same' AS text", "-1 AS slot", "1 AS shard")
    rows = rows.unionByName(spark.createDataFrame([(None, None, 0, 0)] * 3, "doc_id bigint, text string, slot int, shard int"))
    got = shards.assign(rows, shards.regular_tree(40)).collect()
    assert len(got) == 5003 and len({r.shard for r in got if r.doc_id is None}) == 1
    by_shard = {}
    for r in got:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())


def test_no_rows(spark):
    assert shards.assign(spark.createDataFrame([], "doc_id bigint, text string"), shards.regular_tree(40)).count() == 0
