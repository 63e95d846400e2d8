"""Readers for plain Parquet tables, stored in one directory as ``<name>.parquet``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starsift.schemas import STAR_TABLES, TABLES


class StarSchema(NamedTuple):
    """The four tables of the star schema."""

    facts: DataFrame
    products: DataFrame
    users: DataFrame
    days: DataFrame


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table, which may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same directory."""
    return [read_table(spark, folder, name) for name in names]


def read_star(spark: SparkSession, folder: str) -> StarSchema:
    """Read the fact table and its three dimension tables."""
    return StarSchema(*read_tables(spark, folder, *STAR_TABLES))
