"""Spark session creation for the CLI and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Long-running streams checkpoint a few DataFrames per batch; let Spark clean them up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load overflows the default 100-class codegen cache, and streams run a load every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(
    app_name: str = "starsift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``SETTINGS`` doesn't affect results, so any other session works too.

    The master, memory and ``spark.checkpoint.dir`` are left to the cluster configuration.
    """
    merged_settings = {**SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def using(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings. Streams started inside the block keep the overrides."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
