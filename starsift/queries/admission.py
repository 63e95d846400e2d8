"""Pre-load validation of ``staged_reviews`` against the stored star schema."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.admission import (
    BUSINESS_KEYS,
    ID_FIELDS,
    get_valid_records,
    has_missing_key,
    standardize,
)
from starsift.operators.constraints import DuplicateReviews, find_conflicting_review_ids
from starsift.operators.facts import select_new_reviews
from starsift.plans.load import STAGED, load_delivery, quarantine_rejects
from starsift.queries.setting import create_empty_warehouse, create_working_copy
from starsift.reports import deliveries
from starsift.reports.logbook import log_table
from starsift.sources.scratch import stage
from starsift.sources.tables import read_star, read_table, read_tables

log = logging.getLogger(__name__)


def standardize_loader_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's business keys and publication time, standardized for matching."""
    records = standardize(read_table(spark, data_dir, "staged_reviews"))
    log.info("%d staged rows lack a key", records.filter(has_missing_key()).count())
    return records.select(
        "linea", *BUSINESS_KEYS, "published", (~has_missing_key()).alias("has_keys")
    )


def reject_unloadable_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that fail validation and return them with their rejection reasons."""
    warehouse = create_empty_warehouse(spark)
    quarantine_rejects(read_table(spark, data_dir, "staged_reviews"), warehouse)
    rejects = warehouse.side_table(STAGED.quarantine).read()
    log_table("Rejected rows by reason", rejects.groupBy("reason").count())
    return rejects.select("linea", "lote", *ID_FIELDS, "reason")


def check_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the warehouse's not-null, length and precision constraints."""
    return deliveries.summarize_constraint_violations(
        read_table(spark, data_dir, "staged_reviews")
    )


def allocate_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to new reviews in file order."""
    staged, facts = read_tables(spark, data_dir, "staged_reviews", "fact_resenas")
    return select_new_reviews(
        get_valid_records(staged).select("id_registro_bk", "linea"), facts
    )


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the dimension keys of records whose product and user already exist."""
    staged = read_table(spark, data_dir, "staged_reviews")
    keys = ["linea", "id_registro_bk", "id_producto_sk", "id_usuario_sk", "id_fecha"]
    resolution = deliveries.classify_key_resolution(staged, read_star(spark, data_dir))
    outcomes = stage(resolution.select(*keys, "outcome"))
    log_table("Staged rows by outcome", outcomes.groupBy("outcome").count())
    return outcomes.filter(F.col("outcome") == "resolved").select(*keys)


def orphan_reviews(spark: SparkSession, data_dir: str, shown: int = 10) -> DataFrame:
    """Quarantine rows with an unknown product or user; return the first ``shown`` and the total."""
    staged = read_table(spark, data_dir, "staged_reviews")
    resolution = deliveries.classify_key_resolution(staged, read_star(spark, data_dir))
    orphans = resolution.filter(F.col("outcome") == "orphan")
    quarantine = create_empty_warehouse(spark).side_table(
        "orphan_reviews", orphans.schema
    )
    total = F.lit(quarantine.append(orphans)).cast("long").alias("total_orphans")
    preview = quarantine.read().orderBy("linea").limit(shown)
    return preview.select(
        "linea", *BUSINESS_KEYS, "unknown_product", "unknown_user", total
    )


def duplicate_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict load and return any conflicting review ids."""
    staged, facts = read_tables(spark, data_dir, "staged_reviews", "fact_resenas")
    try:
        load_delivery(staged, create_working_copy(spark, data_dir), strict=True)
    except DuplicateReviews as error:
        log.warning("%s", error)
        return error.conflicts
    return find_conflicting_review_ids(get_valid_records(staged), facts)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, already loaded, duplicate and new rows in each delivery."""
    staged, facts = read_tables(spark, data_dir, "staged_reviews", "fact_resenas")
    return deliveries.build_reconciliation_report(staged, facts)


def product_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose incoming name or category conflicts with the retained value."""
    staged, products = read_tables(spark, data_dir, "staged_reviews", "dim_productos")
    return deliveries.find_attribute_conflicts(staged, products)
