import pytest
from pyspark.sql import functions as F

from starsift.operators.joins import lookup_join, prefilter_lookup_table
from tests.rows import collect_sorted

JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")


@pytest.fixture
def skewed(spark):
    """Return rows with a skewed join key: one third 0, one third null and the rest unique."""
    return spark.range(3_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END key"
    )


def make_squares_df(spark, num_rows: int):
    return spark.range(num_rows).selectExpr("id AS key", "id * id AS square")


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_lookup_join_matches_plain_join(spark, any_size, skewed, how):
    lookup_df = make_squares_df(spark, 1_000)
    assert collect_sorted(
        lookup_join(skewed, lookup_df, "key", "id", how)
    ) == collect_sorted(skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_prefilters_large_lookup_table_for_small_input(spark, skewed, how):
    lookup_df = make_squares_df(spark, 2_000_000).filter("key % 2 = 0")
    expected_df = skewed.join(lookup_df.filter("key < 3000"), "key", how)
    assert collect_sorted(
        lookup_join(skewed, lookup_df, "key", "id", how)
    ) == collect_sorted(expected_df)
    assert prefilter_lookup_table(skewed, lookup_df, "key").count() == 501


def test_hot_and_null_keys_are_balanced_across_partitions(spark, as_if_large, skewed):
    joined_df = lookup_join(skewed, make_squares_df(spark, 1_000), "key", "id")
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.5 * 3_000 / 8


def test_int_and_long_join_keys_get_same_salts(spark, as_if_large, skewed):
    int_key_df = skewed.withColumn("key", F.col("key").cast("int"))
    long_key_df = spark.createDataFrame(
        [(0, "hot"), (2**40, "far")], "key long, name string"
    )
    assert lookup_join(int_key_df, long_key_df, "key", "id", "inner").count() == 1_000
