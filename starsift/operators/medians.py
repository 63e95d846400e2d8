"""Exact medians for groups of any size."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.joins import recurring_join
from starsift.operators.sizing import is_small
from starsift.schemas import MONEY
from starsift.sources.scratch import stage


def exact_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Compute the count ``n_values`` and exact ``median`` (a double) for each non-empty group.

    ``weight`` is the frequency of each row's value and defaults to 1. Rows with a null value or
    grouping key are ignored. For an even count, the two middle values are averaged.

    Spark's ``percentile`` collects a group's distinct values in one task, so it is only used for
    small inputs. Larger inputs are pre-aggregated by value. If the result is still too large, the
    median is computed from evenly sized range partitions.
    """
    weight = F.lit(1) if weight is None else weight
    values = (
        df.select(
            *group_cols,
            value.cast("double").alias("_value"),
            weight.cast("long").alias("_n")
        )
        .dropna()
        .filter(F.col("_n") > 0)
    )
    if not is_small(values):
        values = stage(
            values.groupBy(*group_cols, "_value")
            .agg(F.sum("_n").alias("_n"))
            .repartitionByRange(*group_cols, "_value")
            .withColumn("_slice", F.spark_partition_id())
        )
        if not is_small(values):
            return _medians_from_buckets(values, group_cols)
    median = F.percentile("_value", 0.5, F.col("_n"))
    return values.groupBy(*group_cols).agg(
        F.sum("_n").alias("n_values"), median.alias("median")
    )


def _medians_from_buckets(bucketed: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Locate the one or two buckets holding each median by cumulative count; sort only those."""
    bucket_keys = [*group_cols, "_slice"]
    group_window = Window.partitionBy(*group_cols)
    median_buckets = stage(
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum("_n").alias("_n"))
        .withColumn("n_values", F.sum("_n").over(group_window))
        .withColumn(
            "_before", F.sum("_n").over(group_window.orderBy("_slice")) - F.col("_n")
        )
        .filter(_contains_median())
        .drop("_n")
    )
    cumulative_count = F.sum("_n").over(
        Window.partitionBy(*bucket_keys).orderBy("_value")
    )
    return (
        recurring_join(bucketed, median_buckets, bucket_keys)
        .withColumn("_before", F.col("_before") + cumulative_count - F.col("_n"))
        .filter(_contains_median())
        .groupBy(*group_cols)
        .agg(
            F.max("n_values").alias("n_values"),
            (F.min("_value") / 2 + F.max("_value") / 2).alias("median"),
        )
    )


def _contains_median() -> Column:
    """Check whether the ``_n`` values starting at offset ``_before`` include a middle value."""
    offset = F.col("_before")
    return F.col("n_values").between(2 * offset, 2 * (offset + F.col("_n")))


def median_prices(df: DataFrame, group_col: str) -> DataFrame:
    """Compute ``n_prices`` and ``median_price`` for each group with a decimal ``precio``.

    The result is exact to the cent. Prices are converted to cents so that whole and half cents
    are exact doubles, and half a cent always rounds away from zero.
    """
    medians = exact_medians(df, [group_col], F.col("precio") * 100)
    price = F.col("median").cast("decimal(16,0)") * Decimal("0.01")
    return medians.select(
        group_col,
        F.col("n_values").alias("n_prices"),
        price.cast(MONEY).alias("median_price"),
    )
