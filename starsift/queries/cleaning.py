"""Cleaning queries and data quality reports for the ``raw_reviews`` feed."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import sketches
from starsift.operators.cleaning import (
    hash_review_texts,
    deduplicate_records,
    cast_records,
    nullify_invalid_values,
)
from starsift.operators.imputation import with_single_file_id, compute_fill_values
from starsift.plans.clean import clean_feed
from starsift.plans.publish import publish_table
from starsift.queries.setting import RULES, create_empty_warehouse
from starsift.reports import feeds
from starsift.sources.scratch import create_scratch_folder, stage
from starsift.sources.tables import read_table, table_path


def _read_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_records(read_table(spark, data_dir, "raw_reviews"))


def _read_deduplicated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_records(hash_review_texts(_read_typed_records(spark, data_dir)))


def _stage_imputation_input(spark: SparkSession, data_dir: str) -> DataFrame:
    nullified = nullify_invalid_values(
        _read_deduplicated_records(spark, data_dir), RULES
    )
    imputation_input = nullified.select(
        "linea", "categoria", "precio", "rating", "fecha_publicacion"
    )
    return stage(with_single_file_id(imputation_input))


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning job and return its output records."""
    raw = spark.read.parquet(table_path(data_dir, "raw_reviews"))
    output_folder = f"{create_scratch_folder(spark, 'cleaning')}/clean"
    return clean_feed(raw, output_folder, RULES).records.drop("file_id")


def parse_review_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's price, rating and date, and count its parse failures."""
    return feeds.count_parse_failures(read_table(spark, data_dir, "raw_reviews"))


def find_repeated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records, comparing values after casting so that ``4`` equals ``4.0``."""
    return feeds.filter_duplicated_records(_read_deduplicated_records(spark, data_dir))


def cleaning_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows, output rows and matches for each cleaning rule."""
    return _read_deduplicated_records(spark, data_dir).agg(*feeds.rule_counters(RULES))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each field before and after imputation."""
    return feeds.compute_null_profile(
        nullify_invalid_values(_read_deduplicated_records(spark, data_dir), RULES)
    )


def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the exact medians used to impute prices and dates, one row per category."""
    fill_values = compute_fill_values(_stage_imputation_input(spark, data_dir))
    category_values = fill_values.dropna(subset=["categoria"]).drop("file_id")
    return publish_table(create_empty_warehouse(spark), "fill_values", category_values)


def imputation_effect_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's mean rating and price before and after imputation."""
    imputation_input = _stage_imputation_input(spark, data_dir)
    return feeds.compute_imputation_effect(
        imputation_input, compute_fill_values(imputation_input), RULES
    )


def approx_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's median valid price and date in a single pass."""
    return sketches.estimate_category_medians(
        nullify_invalid_values(_read_typed_records(spark, data_dir), RULES)
    )


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with any of the five anomaly types, before cleaning replaces their values."""
    return feeds.find_anomalous_records(_read_typed_records(spark, data_dir), RULES)


def anomaly_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source's anomaly labels with rule-based detections, per anomaly type."""
    return feeds.compare_anomaly_labels(_read_typed_records(spark, data_dir), RULES)
