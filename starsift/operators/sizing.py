"""Size checks for choosing between a small-input plan and one that scales to any size.

The checks use Spark's size estimate, which is based on file sizes and does not trigger a job. It
greatly overestimates joins and aggregations, so ``stage`` those first if they are likely small.
"""

import math

from pyspark.sql import DataFrame

# Input bytes that justify a separate task when per-row processing is expensive.
MIN_BYTES_PER_TASK = 16 * 2**10
# Above this many bytes per core, file splits already distribute the work evenly.
EVEN_BYTES_PER_CORE = 64 * 2**20
# Approximate ratio of key size in a join's hash table to key size in compressed files.
DECOMPRESSION_RATIO = 16


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, in bytes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``.

    That setting is the cluster's own statement of what one task can hold. At -1 nothing is small.
    """
    return estimate_size_bytes(rows) <= _broadcast_threshold(rows)


def is_tiny(rows: DataFrame) -> bool:
    """Check whether the data is small even when decompressed, so repeated broadcasts are cheap."""
    return DECOMPRESSION_RATIO * estimate_size_bytes(rows) <= _broadcast_threshold(rows)


def ensure_parallelism(rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a moderately sized input across cores before expensive per-row processing.

    Large inputs are returned unchanged to avoid the shuffle. For a join result, pass a scan with
    the same row count as ``like`` to use its size estimate instead.
    """
    size_bytes = estimate_size_bytes(rows if like is None else like)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if not MIN_BYTES_PER_TASK < size_bytes <= cores * EVEN_BYTES_PER_CORE:
        return rows
    return rows.repartition(min(cores, math.ceil(size_bytes / MIN_BYTES_PER_TASK)))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with a fixed partition count, for small but compute-heavy groups.

    Adaptive query execution would otherwise coalesce the partitions into a few slow tasks.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()
