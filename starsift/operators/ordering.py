"""First-row selection, row numbering and ranking without single-partition sorts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.joins import lookup_join
from starsift.sources.scratch import stage

SortOrder = Sequence[Column | str]

# Largest k for which the per-partition top-k results can be merged in one task.
MAX_TOP_K = 1_000


def first_per_key(df: DataFrame, key: str, order_by: SortOrder) -> DataFrame:
    """Return the first row per key. Map-side partial aggregation avoids skew from hot keys."""
    value_cols = [name for name in df.columns if name != key]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    return df.groupBy(key).agg(first_row).select(key, "_first.*")


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. ``order_by`` must have no ties.

    Rows are range-partitioned, numbered within each partition, then offset by the row counts of
    earlier partitions. Staging fixes the sampled partition boundaries, which could otherwise
    change between counting and numbering. One row per partition is collected to the driver.
    """
    partitioned = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = start - first_id
        start += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    return partitioned.select(*df.columns, (F.col("_id") + offset).alias(output_col))


def rank_within_group(
    df: DataFrame, group_col: str, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Number rows from 1 within each non-null group. Scales to groups of any size."""
    numbered = add_row_numbers(df, [group_col, *order_by], "_number")
    group_starts = stage(
        numbered.groupBy(group_col).agg(F.min("_number").alias("_first"))
    )
    rank = F.col("_number") - F.col("_first") + 1
    return lookup_join(numbered, group_starts, group_col, "_number").select(
        *df.columns, rank.alias(output_col)
    )


def get_cutoff_key(df: DataFrame, key: str, limit: int) -> int | None:
    """Return the largest of the ``limit`` smallest keys, or None if there are none."""
    keys = df.select(key)
    if limit <= MAX_TOP_K:
        smallest_keys = keys.orderBy(key).limit(limit)
    else:
        smallest_keys = add_row_numbers(keys, [key], "_number").filter(
            F.col("_number") <= limit
        )
    return smallest_keys.agg(F.max(key)).first()[0]


def compute_batch_boundaries(df: DataFrame, key: str, portions: int) -> list[int]:
    """Return the last key of each key-ordered batch of up to ``ceil(row_count / portions)`` rows."""
    numbered = add_row_numbers(df.select(key), [key], "_number")
    row_number = F.col("_number")
    row_count = numbered.count()
    is_boundary = (row_number % max(math.ceil(row_count / portions), 1) == 0) | (
        row_number == row_count
    )
    return sorted(row[key] for row in numbered.filter(is_boundary).collect())
