"""Queries on delimited files: deliveries archived in ``review_files`` and star schema exports."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.sizing import ensure_parallelism
from starsift.plans.clean import clean_files
from starsift.plans.maintain import bulk_copy
from starsift.plans.publish import export_records
from starsift.queries.setting import RULES, create_empty_warehouse, create_working_copy
from starsift.schemas import LOADED_FACTS, RECORD_FIELDS
from starsift.sources import deliveries, exports
from starsift.sources.scratch import create_scratch_folder, stage
from starsift.sources.tables import read_table


def read_archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived files and split them into unparsed text records."""
    return deliveries.split_records(
        ensure_parallelism(read_table(spark, data_dir, "review_files"))
    )


def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all files into one table of string fields, quarantining malformed records."""
    parsed = stage(deliveries.parse_records(read_archived_records(spark, data_dir)))
    deliveries.get_malformed_records(parsed).write.parquet(
        f"{create_scratch_folder(spark, 'reading')}/quarantine"
    )
    return deliveries.well_formed(parsed).select("file_id", *RECORD_FIELDS)


def profile_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file's delimiter, header problems and field counts before cleaning."""
    return deliveries.profile_files(read_archived_records(spark, data_dir)).drop(
        "file_name"
    )


def clean_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each file independently and return the written records."""
    folder = create_scratch_folder(spark, "cleaning")
    return clean_files(
        read_archived_records(spark, data_dir), folder, RULES
    ).records.drop("linea")


def export_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews in the source file format and read them back."""
    folder = f"{create_scratch_folder(spark, 'export')}/records"
    export_records(create_working_copy(spark, data_dir), folder)
    return exports.read_source_records(spark, folder)


def bulk_copy_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk copy the facts into an empty warehouse via text files and return the loaded rows."""
    folder = f"{create_scratch_folder(spark, 'bulk')}/text"
    facts = read_table(spark, data_dir, "fact_resenas")
    exports.write_bulk_text(facts.select(*LOADED_FACTS.names), folder)
    target_table = create_empty_warehouse(spark).facts
    bulk_copy(target_table, folder)
    return target_table.read().select(*LOADED_FACTS.names)
