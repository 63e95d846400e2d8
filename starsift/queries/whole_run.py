"""The end-to-end pipeline, from ``raw_reviews`` to a report on the resulting warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.end_to_end import run_pipeline
from starsift.plans.enrich import load_dictionary_enricher
from starsift.queries.setting import RULES, create_empty_warehouse
from starsift.reports.dashboard import summarize_categories
from starsift.sources.scratch import create_scratch_folder, scratch_scope
from starsift.sources.tables import table_path


def reviews_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw records, load them into an empty warehouse, enrich and summarize by category."""
    raw = spark.read.parquet(table_path(data_dir, "raw_reviews"))
    warehouse = create_empty_warehouse(spark)
    enricher = load_dictionary_enricher(spark, data_dir)
    with scratch_scope():
        run_pipeline(
            raw, create_scratch_folder(spark, "cleaning"), warehouse, enricher, RULES
        )
    return summarize_categories(warehouse.star())
