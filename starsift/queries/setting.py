"""Shared query setup: a fixed reference date, scratch warehouses and failure injection."""

from datetime import date
from typing import NoReturn

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starsift.operators.cleaning import Rules
from starsift.sources.scratch import create_scratch_folder
from starsift.sources.warehouse import Warehouse

# Pin the current date so that results are reproducible regardless of the run date.
RULES = Rules(today=date(2025, 1, 1))


class PlannedStop(RuntimeError):
    """A failure injected at a critical point in a job to test its recovery."""


def stop(*_: object) -> NoReturn:
    """Abort a job by raising ``PlannedStop``. Can be passed as any job's hook."""
    raise PlannedStop


def create_working_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded from the stored star schema, which is never modified."""
    return Warehouse(
        spark, create_scratch_folder(spark, "warehouse"), start_from=data_dir
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty scratch warehouse."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def was_updated() -> Column:
    """Return whether a row read with its history has changed since the working copy was created."""
    return F.col("updated_in") > 0
