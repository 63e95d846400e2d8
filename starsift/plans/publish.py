"""Jobs that publish warehouse data to dashboards, models and other downstream systems."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from starsift.reports import dashboard
from starsift.sources.exports import to_source_records, write_source_records
from starsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Rows per insert batch and the maximum number of concurrent database connections.
JDBC_DEFAULTS = {"batchsize": "5000", "numPartitions": "16"}


def refresh_dashboard(warehouse: Warehouse) -> DataFrame:
    """Recompute the side table ``dashboard_measures`` and return it."""
    return publish_table(
        warehouse, "dashboard_measures", dashboard.compute_measures(warehouse.star())
    )


def publish_wide_reviews(warehouse: Warehouse) -> DataFrame:
    """Recompute the denormalized side table ``wide_reviews``, with one row per review."""
    return publish_table(
        warehouse, "wide_reviews", dashboard.denormalize_reviews(warehouse.star())
    )


def publish_table(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Atomically overwrite a side table and return its new contents."""
    table = warehouse.side_table(name, df.schema)
    log.info("Published %d rows as %s", table.replace(df), table.folder)
    return table.read()


def export_records(warehouse: Warehouse, folder: str) -> None:
    """Export all reviews to a new folder in the source system's file format."""
    write_source_records(to_source_records(warehouse.star()), folder)
    log.info("Exported the reviews to %s", folder)


def copy_to_database(
    warehouse: Warehouse,
    url: str,
    options: Mapping[str, str] | None = None,
    replace: bool = False,
) -> None:
    """Copy the star schema to a relational database, for dashboards that can't read Parquet.

    Dimensions are written first. The copy fails if a table exists, unless ``replace`` is set.
    ``options`` are passed to Spark's JDBC writer, for example ``user`` and ``password``.
    """
    mode = "overwrite" if replace else "errorifexists"
    properties = JDBC_DEFAULTS | (options or {})
    for name, table in reversed(warehouse.star_tables().items()):
        table.read().write.jdbc(url, name, mode, properties)
        log.info("Copied %s to the database", name)
