"""Warehouse maintenance: initialization, auditing, dimension pruning and bulk loading of facts."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.concurrency import run_concurrently
from starsift.operators.cleaning import Rules
from starsift.operators.constraints import (
    BulkLoadRejected,
    BulkValidationResult,
    ConstraintViolation,
    audit_star,
    validate_incoming_facts,
)
from starsift.operators.facts import DIMENSIONS, Dimension
from starsift.reports.logbook import log_table
from starsift.schemas import LOADED_FACTS, STAR_TABLES, enforce_schema
from starsift.sources.exports import read_bulk_text
from starsift.sources.saved_table import Audit, VersionedTable
from starsift.sources.scratch import checkpoint, scratch_scope, stage
from starsift.sources.tables import table_path
from starsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def import_star(spark: SparkSession, source_folder: str, folder: str) -> Warehouse:
    """Initialize a warehouse from the plain Parquet star schema in ``source_folder``.

    The files are referenced in place and must physically contain all declared columns except the
    enrichment ones: a value stored only in a partition path would be lost when its row is updated.
    """
    for name, schema in {**STAR_TABLES, "fact_resenas": LOADED_FACTS}.items():
        enforce_schema(
            spark.read.parquet(
                table_path(source_folder, name), recursiveFileLookup=True
            ),
            schema,
        )
    warehouse = Warehouse(spark, folder, start_from=source_folder)
    for name, table in warehouse.star_tables().items():
        log.info("%s consists of %s", name, table.version.paths)
    return warehouse


def audit_warehouse(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Run and log all star schema checks. Use ``require_valid_keys`` to enforce the result."""
    checks = checkpoint(audit_star(warehouse.star(), rules))
    log_table("Audit of the star", checks)
    return checks


def prune_dimensions(warehouse: Warehouse) -> DataFrame:
    """Delete dimension rows that no fact references, and return their keys.

    Do not run during a load: its new dimension rows are unreferenced until its facts are committed.
    """
    tables = warehouse.star_tables()
    facts = warehouse.facts.read()
    steps = {
        dim.table: partial(_prune_dimension, tables[dim.table], dim, facts)
        for dim in DIMENSIONS
    }
    return reduce(DataFrame.union, run_concurrently(warehouse.spark, steps).values())


def _prune_dimension(
    table: VersionedTable, dimension: Dimension, facts: DataFrame
) -> DataFrame:
    key, original_df = dimension.key, table.read()
    referenced_keys = stage(facts.select(key).distinct())

    def check_referential_integrity(retained_df: DataFrame) -> None:
        if (
            not original_df.join(retained_df, key, "left_anti")
            .join(referenced_keys, key, "left_semi")
            .isEmpty()
        ):
            raise ConstraintViolation(
                f"Pruning {dimension.table} would leave facts without a row"
            )

    n_retained = table.replace(
        original_df.join(referenced_keys, key, "left_semi"),
        audit=check_referential_integrity,
    )
    log.info("Pruned %s to the %d rows in use", dimension.table, n_retained)
    return original_df.join(table.read(), key, "left_anti").select(
        F.lit(dimension.table).alias("table_name"),
        F.col(key).alias("member_key"),
        F.col(dimension.business_key).cast("string").alias("business_key"),
    )


@scratch_scope()
def bulk_load(
    warehouse: Warehouse, folder: str, check_references: bool = True
) -> BulkValidationResult:
    """Append facts from bulk text files, preserving their keys, or raise ``BulkLoadRejected``.

    Keys must be non-null, unique and new. With ``check_references``, foreign keys must also exist
    in their dimensions. The text is parsed once: validation reads the written rows before commit.
    """
    star, results = warehouse.star(), []

    def audit(written_df: DataFrame) -> None:
        results.append(
            result := validate_incoming_facts(written_df, star, check_references)
        )
        if any(result._replace(n_rows=0)):
            raise BulkLoadRejected(result)

    bulk_copy(warehouse.facts, folder, audit)
    return results[0]


def bulk_copy(facts: VersionedTable, folder: str, audit: Audit | None = None) -> int:
    """Append facts from bulk text files, unvalidated by default, and return the row count."""
    n_loaded = facts.append(
        read_bulk_text(facts.spark, folder, LOADED_FACTS), audit=audit
    )
    log.info("Bulk-loaded %d facts from %s", n_loaded, folder)
    return n_loaded
