"""Materialize intermediate results in shared storage, so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from starsift.session import using
from starsift.sources.filesystem import FileSystem, literal

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="starsift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in a block or decorated function when it exits."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared directory, deleted when the ``scratch_scope`` ends, or otherwise at exit."""
    parent = get_shared_folder(spark)
    folder = FileSystem(spark, parent).new_folder(parent, f"starsift-{label}")
    if cleanup := _scope.get():
        cleanup.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return folder.path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, preserving row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, in scratch space or permanently at ``path``.

    Unlike ``checkpoint``, this gives Spark accurate size statistics and allows column pruning.
    """
    path = path or f"{create_scratch_folder(df.sparkSession, 'stage')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal(path))


def stage_partitions(
    df: DataFrame, part: Column, **columns: Sequence[str]
) -> list[DataFrame]:
    """Stage ``df`` in one pass, partitioned by ``part``, and return one DataFrame per partition.

    Each keyword is a value of ``part`` and lists the columns to read back from that partition.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    # Without a spare concurrent writer, Spark sorts each task's rows by the partition column.
    with using(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(len(columns) + 1)}
    ):
        df.withColumn("part", part).write.partitionBy("part").parquet(path)

    def read_partition(partition: str) -> DataFrame:
        folder = f"{path}/part={partition}"
        paths = [literal(folder)] if FileSystem(spark, path).exists(folder) else []
        return spark.read.schema(df.select(*columns[partition]).schema).parquet(*paths)

    return [read_partition(partition) for partition in columns]
