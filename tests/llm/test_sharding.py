import re
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starsift.llm import queries, sharding
from tests.llm.made_up import collect_by_id


def count_rows_per_shard(rows_by_id: dict) -> Counter:
    """Count rows per shard, asserting that each shard's slots are contiguous from 0."""
    counts = Counter(row.shard for row in rows_by_id.values())
    assignments = sorted((row.shard, row.slot) for row in rows_by_id.values())
    assert assignments == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    return counts


@pytest.mark.parametrize(
    "slack, room", [(0, [201, 201, 201, 200, 200]), (0.1, [221] * 5)]
)
def test_assignments_match_clockwise_hash_ring_probing(spark, slack, room):
    docs = spark.range(1_003).select(
        F.col("id").alias("doc_id"), F.xxhash64("id").alias("point")
    )
    actual = collect_by_id(
        sharding.assign_shards(docs, 5, virtual_nodes=4, slack=slack)
    )
    vnode_positions, vnode_shards = sharding.build_hash_ring(spark, 5, 4)

    sorted_rows = sorted(actual.values(), key=lambda row: row.point)
    room = list(room)
    expected = {}
    for hops in range(len(vnode_positions)):
        for row in sorted_rows:
            shard = vnode_shards[
                (bisect_left(vnode_positions, row.point) + hops) % len(vnode_positions)
            ]
            if row.doc_id not in expected and room[shard]:
                room[shard] -= 1
                expected[row.doc_id] = shard, hops
    assert {doc_id: (row.shard, row.hops) for doc_id, row in actual.items()} == expected
    assert count_rows_per_shard(actual).total() == 1_003 and any(
        row.hops for row in actual.values()
    )


def test_adding_a_shard_reassigns_few_documents(spark):
    docs = spark.range(20_000).toDF("doc_id")
    before, after = (
        collect_by_id(sharding.assign_shards(docs, num_shards))
        for num_shards in (16, 17)
    )
    assert set(count_rows_per_shard(after).values()) == {1_176, 1_177}
    assert (
        sum(before[doc_id].shard != after[doc_id].shard for doc_id in before)
        < 2 * 20_000 / 17
    )


def test_shards_sample_documents_without_python_udfs(spark, small_dir):
    result_df = queries.ring_shards(spark, small_dir)
    assert (
        sorted(count_rows_per_shard(collect_by_id(result_df)).values())
        == [12] * 8 + [13] * 8
    )
    assert not re.search(
        "Python|Arrow|RDD", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_shards_and_writes_edge_case_rows(
    spark, odd_docs, odd_texts, no_docs, tmp_path
):
    sharding.write_shards(
        sharding.assign_shards(odd_docs, 16), str(tmp_path / "shards")
    )
    actual = collect_by_id(spark.read.parquet(str(tmp_path / "shards")))
    assert {doc_id: row.text for doc_id, row in actual.items()} == odd_texts
    assert set(count_rows_per_shard(actual).values()) == {1}
    assert sharding.assign_shards(no_docs, 16).collect() == []
