"""Replay a stored table through a streaming job, to backfill it or to test restart recovery."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starsift.functions.calendar import epoch_micros
from starsift.operators.sizing import ensure_parallelism
from starsift.session import using
from starsift.streaming.batches import read_table_stream

NUM_BATCHES = 2

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def split_into_batches(
    df: DataFrame, key: str, waves: int = NUM_BATCHES
) -> Iterator[DataFrame]:
    """Split ``df`` into ``waves`` batches by the hash of ``key``, ignoring row order."""
    for batch_index in range(waves):
        yield df.filter(F.pmod(F.xxhash64(key), waves) == batch_index)


def split_into_batches_by_time(
    df: DataFrame, column: str, waves: int = NUM_BATCHES
) -> Iterator[DataFrame]:
    """Split ``df`` into similarly sized batches in timestamp order, breaking ties arbitrarily."""
    sort_key = 2 * epoch_micros(F.col(column)) + F.pmod(F.xxhash64(*df.columns), 2)
    probabilities = [batch_index / waves for batch_index in range(1, waves)]
    boundaries = df.select(sort_key.alias("at")).approxQuantile(
        "at", probabilities, 0.01
    )
    for start, end in pairwise([float("-inf"), *boundaries, float("inf")]):
        yield df.filter((sort_key >= start) & (sort_key < end))


def replay_rows(
    waves: Iterable[DataFrame],
    schema: StructType,
    landing_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Write each batch to the landing directory, running the query to completion after each."""
    for batch_df in waves:
        batch_df.write.mode("append").parquet(landing_dir)
        start_query(
            read_table_stream(batch_df.sparkSession, landing_dir, schema)
        ).awaitTermination()


def replay_files(
    waves: Iterable[DataFrame],
    landing_dir: str,
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Replay archived files in batches, writing each ``contenido`` under ``file_id=<id>``."""
    for batch_df in waves:
        files_df = ensure_parallelism(batch_df.select("file_id", "contenido"))
        files_df.write.mode("append").partitionBy("file_id").text(landing_dir)
        # By default, Spark launches a listing task for each of these single-file directories.
        parallelism = str(batch_df.sparkSession.sparkContext.defaultParallelism)
        with using(batch_df.sparkSession, {_LISTING_PARALLELISM_SETTING: parallelism}):
            start_query().awaitTermination()


def replayed_file_id(path: Column) -> Column:
    """Extract the original file id from a path written by ``replay_files``."""
    return F.regexp_extract(path, r"file_id=(-?\d+)/[^/]*$", 1).cast("long")
