"""Queries that load deliveries into a working copy of the star schema and maintain it."""

import logging
from contextlib import suppress
from datetime import datetime, timezone
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.admission import BUSINESS_KEYS, get_valid_records
from starsift.operators.constraints import ConstraintViolation, require_valid_keys
from starsift.operators.facts import join_dimensions
from starsift.plans.clean import clean_files
from starsift.plans.load import (
    backfill,
    load_clean_records,
    load_delivery,
    load_files,
    save_dates,
    save_products,
    save_users,
    validate_load,
)
from starsift.plans.maintain import audit_warehouse, prune_dimensions
from starsift.queries.files import read_archived_records
from starsift.queries.setting import (
    RULES,
    PlannedStop,
    create_empty_warehouse,
    stop,
    create_working_copy,
)
from starsift.reports.deliveries import compute_growth_per_run
from starsift.reports.reviews import union_reports
from starsift.sources.exports import read_clean_records
from starsift.sources.saved_table import VersionedTable
from starsift.sources.scratch import create_scratch_folder, scratch_scope
from starsift.sources.tables import read_table
from starsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_FACT_VALUES = ("fecha", "precio", "rating", "resena_texto", "anomaly_type")


def read_added_facts(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Return the facts added since the warehouse was created, joined to their dimensions."""
    star = warehouse.star()._replace(facts=warehouse.facts.read_written_since(0))
    return join_dimensions(star, *columns)


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_reviews")


def _mark_new_members(table: VersionedTable, inserted_count: int) -> DataFrame:
    log.info(
        "Inserted %d rows into %s, making %d",
        inserted_count,
        table.folder,
        table.read().count(),
    )
    existing_members = table.read(version=0).withColumn("is_new", F.lit(False))
    return existing_members.union(
        table.read_written_since(0).withColumn("is_new", F.lit(True))
    )


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job end to end and return the added facts joined to their dimensions."""
    warehouse = create_working_copy(spark, data_dir)
    load_delivery(_read_staged(spark, data_dir), warehouse)
    review_cols = ("id_resena_sk", "id_registro_bk")
    product_cols = ("id_producto_sk", "id_producto_bk", "categoria")
    user_cols = ("id_usuario_sk", "id_usuario_bk")
    return read_added_facts(
        warehouse, *review_cols, *product_cols, *user_cols, *_FACT_VALUES
    )


def load_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived files without cleaning them, and return the added facts."""
    warehouse = create_working_copy(spark, data_dir)
    load_files(read_archived_records(spark, data_dir), warehouse)
    source_cols = (
        "id_registro_bk",
        "file_id",
        "id_producto_bk",
        "categoria",
        "id_usuario_bk",
    )
    return read_added_facts(warehouse, *source_cols, *_FACT_VALUES)


def load_cleaned_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archived files, load the cleaned output and return the added facts."""
    warehouse = create_working_copy(spark, data_dir)
    with scratch_scope():
        folder = create_scratch_folder(spark, "cleaning")
        clean_files(read_archived_records(spark, data_dir), folder, RULES)
        load_clean_records(read_clean_records(spark, f"{folder}/clean"), warehouse)
    return read_added_facts(warehouse, *BUSINESS_KEYS, "categoria", *_FACT_VALUES)


def load_and_validate(
    spark: SparkSession, data_dir: str, skip_reports: bool = False
) -> DataFrame:
    """Load the delivery and return the union of the five post-load validation reports."""
    warehouse = create_working_copy(spark, data_dir)
    load_delivery(_read_staged(spark, data_dir), warehouse)
    return union_reports(
        spark, {} if skip_reports else validate_load(warehouse).results
    )


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load between the dimension and fact writes, restart it, then rerun it.

    Runs share only the persisted tables. Returns inserted and total row counts per run and table.
    """
    staged = _read_staged(spark, data_dir)
    warehouse = create_working_copy(spark, data_dir)
    snapshots = [warehouse.star()]
    with suppress(PlannedStop):
        load_delivery(staged, warehouse.reopen(), before_facts=stop)
    snapshots.append(warehouse.reopen().star())
    for _ in ("restart", "repeat"):
        load_delivery(staged, warehouse.reopen())
        snapshots.append(warehouse.reopen().star())
    return compute_growth_per_run(snapshots)


def load_deliveries_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse and return each product with the delivery that inserted it.

    Surrogate keys are assigned from 1 without gaps, so a product's key identifies its delivery.
    """
    warehouse = create_empty_warehouse(spark)
    results = backfill(_read_staged(spark, data_dir), warehouse)
    max_keys = accumulate(
        result.inserted["dim_productos"] for result in results.values()
    )
    delivery_exprs = [
        F.when(F.col("id_producto_sk") <= max_key, delivery_id)
        for delivery_id, max_key in zip(results, max_keys)
    ]
    review_counts = warehouse.facts.read().groupBy("id_producto_sk").count()
    return (
        warehouse.products.read()
        .join(review_counts, "id_producto_sk", "left")
        .select(
            "id_producto_bk",
            F.coalesce(*delivery_exprs, F.lit(None)).cast("int").alias("first_lote"),
            "nombre_producto",
            "categoria",
            "precio_base",
            F.coalesce("count", F.lit(0)).alias("n_resenas"),
        )
    )


def upsert_dim_tiempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the delivery's new dates into the date dimension and return them."""
    warehouse = create_working_copy(spark, data_dir)
    inserted_count = save_dates(
        get_valid_records(_read_staged(spark, data_dir)), warehouse
    )
    log.info("Added %d days to the calendar", inserted_count)
    return warehouse.days.read_written_since(0)


def upsert_dim_productos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the delivery's new products with their median price and return all products."""
    warehouse = create_working_copy(spark, data_dir)
    now = datetime.now(timezone.utc)
    inserted_count = save_products(
        get_valid_records(_read_staged(spark, data_dir)), warehouse, now
    )
    products = _mark_new_members(warehouse.products, inserted_count)
    attribute_cols = ("nombre_producto", "categoria", "precio_base")
    return products.select(
        "id_producto_bk", "id_producto_sk", *attribute_cols, "is_new"
    )


def upsert_dim_usuarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the delivery's new users and return the full business-to-surrogate key mapping."""
    warehouse = create_working_copy(spark, data_dir)
    now = datetime.now(timezone.utc)
    inserted_count = save_users(
        get_valid_records(_read_staged(spark, data_dir)), warehouse, now
    )
    users = _mark_new_members(warehouse.users, inserted_count)
    return users.select("id_usuario_bk", "id_usuario_sk", "is_new")


def audit_star_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fourteen star schema constraint checks, logging key violations as an error."""
    checks = audit_warehouse(create_working_copy(spark, data_dir), RULES)
    try:
        require_valid_keys(checks)
    except ConstraintViolation as exc:
        log.error("The audit failed. %s", exc)
    return checks


def delete_unreferenced_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete dimension rows that no fact references and return the deleted keys."""
    return prune_dimensions(create_working_copy(spark, data_dir))
