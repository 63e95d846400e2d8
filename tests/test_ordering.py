import pytest
from pyspark.sql import functions as F

from starsift.operators import ordering
from tests.rows import collect_sorted


@pytest.fixture
def scattered(spark):
    """Return rows with unique keys across the 64-bit range, over a third of them in one group."""
    return spark.range(3_000).selectExpr(
        "xxhash64(id) AS key", "if(id < 1000, 0, id % 7) AS team"
    )


@pytest.mark.parametrize("splits", [1, 13])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    settings, scattered, splits
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = ordering.add_row_numbers(
        scattered.repartition(splits), ["key"], "number", start=10
    )
    assert [
        number for _, number in collect_sorted(numbered_df, "key", "number")
    ] == list(range(10, 3_010))


def test_add_row_numbers_handles_empty_input(scattered):
    assert ordering.add_row_numbers(scattered.limit(0), ["key"], "number").count() == 0


def test_rank_within_group_matches_row_number_window(any_size, scattered):
    ranked_df = ordering.rank_within_group(scattered, "team", [F.desc("key")], "rank")
    expected_rank = F.expr("row_number() OVER (PARTITION BY team ORDER BY key DESC)")
    assert collect_sorted(ranked_df) == collect_sorted(
        scattered.withColumn("rank", expected_rank)
    )


def test_first_per_key_preserves_nulls(spark):
    df = spark.createDataFrame(
        [("a", 2, "late"), ("a", 1, None)], "key string, n int, v string"
    )
    assert collect_sorted(ordering.first_per_key(df, "key", ["n"])) == [("a", 1, None)]


@pytest.mark.parametrize(
    "count, place", [(1, 0), (1_000, 999), (1_001, 1_000), (9_999, -1)]
)
def test_cutoff_key_is_max_of_n_smallest_keys(scattered, count, place):
    assert (ordering.get_cutoff_key(scattered, "key", count),) == collect_sorted(
        scattered, "key"
    )[place]


@pytest.mark.parametrize(
    "n, ends", [(0, []), (2, [0, 1]), (8, [1, 3, 5, 7]), (9, [2, 5, 8])]
)
def test_batch_boundaries_round_batch_size_up(spark, n, ends):
    assert ordering.compute_batch_boundaries(spark.range(n), "id", portions=4) == ends
