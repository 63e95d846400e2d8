"""Validation, reconciliation and table growth reports for loads of staged records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.measures import sum_or_zero
from starsift.operators.admission import (
    CONSTRAINTS,
    Constraint,
    get_valid_records,
    has_missing_key,
    validate_records,
    standardize,
)
from starsift.operators.dimensions import PRODUCT_ATTRIBUTES
from starsift.operators.facts import resolve_keys
from starsift.operators.joins import prefilter_lookup_table
from starsift.operators.ordering import first_per_key
from starsift.schemas import STAR_TABLES
from starsift.sources.scratch import stage
from starsift.sources.tables import StarSchema


def summarize_constraint_violations(staged: DataFrame) -> DataFrame:
    """Compute the violation count and first violating line per field and rule in a single pass."""

    def summarize_constraint(constraint: Constraint) -> Column:
        violating_line = F.when(F.expr(constraint.broken_if), F.col("linea"))
        return F.struct(
            F.lit(constraint.field).alias("field"),
            F.lit(constraint.rule).alias("rule"),
            F.count(violating_line).alias("violations"),
            F.min(violating_line).alias("first_linea"),
        )

    results = F.array(*map(summarize_constraint, CONSTRAINTS)).alias("results")
    return standardize(staged).agg(results).select(F.inline("results"))


def classify_key_resolution(staged: DataFrame, star: StarSchema) -> DataFrame:
    """Look up each record's surrogate keys in the existing dimensions and add an ``outcome``.

    The outcome is ``missing_key``, ``orphan`` (unknown product or user) or ``resolved``.
    """
    unknown_flags = {
        "unknown_product": F.col("id_producto_sk").isNull(),
        "unknown_user": F.col("id_usuario_sk").isNull(),
    }
    outcome = (
        F.when(has_missing_key(), "missing_key")
        .when(
            unknown_flags["unknown_product"] | unknown_flags["unknown_user"], "orphan"
        )
        .otherwise("resolved")
    )
    return resolve_keys(standardize(staged), star).withColumns(
        {**unknown_flags, "outcome": outcome}
    )


def build_reconciliation_report(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Count the rows per delivery that loading all deliveries would reject, skip and insert.

    Rows are pre-aggregated by review id and delivery to avoid skew: a heavily duplicated id
    reaches the join and the window only once per delivery.
    """
    key = "id_registro_bk"
    reason = F.col("reason")
    row_count = F.col("n")
    validated = validate_records(staged)
    existing_keys = prefilter_lookup_table(validated, facts.select(key), key).distinct()
    is_first = F.col("linea") == F.min("linea").over(Window.partitionBy(key))
    is_new = reason.isNull() & F.col("is_stored").isNull()
    count_exprs = {
        "n_rows": row_count,
        "n_missing_key": F.when(reason == "missing_key", row_count),
        "n_other_reject": F.when(reason != "missing_key", row_count),
        "n_already_loaded": F.when(F.col("is_stored"), row_count),
        "n_repeated": F.when(is_new, row_count - F.col("n_first")),
        "n_loaded": F.when(is_new, F.col("n_first")),
    }
    return (
        validated.groupBy(
            "lote", "reason", F.when(reason.isNull(), F.col(key)).alias(key)
        )
        .agg(F.count("*").alias("n"), F.min("linea").alias("linea"))
        .join(existing_keys.withColumn("is_stored", F.lit(True)), key, "left")
        .withColumn("n_first", is_first.cast("int"))
        .groupBy("lote")
        .agg(*(sum_or_zero(expr).alias(name) for name, expr in count_exprs.items()))
    )


def find_attribute_conflicts(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Find products whose staged name or category differs from their existing or new dimension row.

    Conflicts are counted as a product's total rows minus its matching rows. This keeps every join
    one-to-one, regardless of how many attribute variants a product has.
    """
    key = "id_producto_bk"
    attributes = PRODUCT_ATTRIBUTES
    variants = stage(
        get_valid_records(staged)
        .groupBy(key, *attributes)
        .agg(F.count("*").alias("n"), F.min("linea").alias("linea"))
    )
    existing_products = first_per_key(products, key, ["id_producto_sk"])
    report = (
        variants.groupBy(key)
        .agg(
            F.min_by(F.struct(*attributes), "linea").alias("first"),
            F.sum("n").alias("n_rows"),
        )
        .join(
            existing_products.select(key, F.struct(*attributes).alias("stored")),
            key,
            "left",
        )
        .withColumn("kept", F.coalesce("stored", "first"))
        .select(key, "kept.*", F.col("stored").isNotNull().alias("is_stored"), "n_rows")
    )
    for attribute, name in zip(
        attributes, ["n_name_conflicts", "n_category_conflicts"]
    ):
        match_counts = variants.groupBy(key, attribute).agg(
            F.sum("n").alias("n_agreeing")
        )
        conflict_count = F.col("n_rows") - F.coalesce("n_agreeing", F.lit(0))
        report = report.join(match_counts, [key, attribute], "left").select(
            *report.columns, conflict_count.alias(name)
        )
    return report.filter(F.col("n_name_conflicts") + F.col("n_category_conflicts") > 0)


def compute_growth_per_run(snapshots: Sequence[StarSchema]) -> DataFrame:
    """Count inserted and total rows per table, given an initial snapshot and one after each load."""
    row_counts = [
        table.selectExpr(
            f"{run_no} AS run_no", f"'{name}' AS table_name", "count(*) AS total_rows"
        )
        for run_no, star in enumerate(snapshots)
        for name, table in zip(STAR_TABLES, star)
    ]
    previous_total = F.lag("total_rows").over(
        Window.partitionBy("table_name").orderBy("run_no")
    )
    return (
        reduce(DataFrame.union, row_counts)
        .withColumn("inserted", F.col("total_rows") - previous_total)
        .filter(F.col("run_no") > 0)
        .select("run_no", "table_name", "inserted", "total_rows")
    )
