"""Helpers for building test DataFrames and collecting results. All IDs and texts are synthetic."""

from collections.abc import Callable, Iterable
from datetime import date, datetime

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift import schemas
from starsift.operators.cleaning import Rules

RULES = Rules(today=date(2025, 1, 1))
NOON = datetime(2024, 6, 1, 12)

_RECORD_DEFAULTS = {
    "id_producto": "P",
    "id_usuario": "U",
    "nombre_producto": "Olla",
    "categoria": "Cocina",
}


def make_raw_df(spark: SparkSession, *records: dict) -> DataFrame:
    """Build raw reviews numbered from 1. Values in each record override the defaults."""
    defaults = {**_RECORD_DEFAULTS, "recibido": NOON}
    rows = [
        {**defaults, "linea": n, "id_registro": f"R{n}", **r}
        for n, r in enumerate(records, 1)
    ]
    return _table(spark, rows, schemas.RAW_REVIEWS)


def make_staged_df(spark: SparkSession, *records: dict) -> DataFrame:
    """Build staged reviews numbered from 1. The defaults are valid for loading."""
    defaults = {**_RECORD_DEFAULTS, "lote": 1}
    rows = [
        {**defaults, "linea": n, "id_registro": f"R{n}", **r}
        for n, r in enumerate(records, 1)
    ]
    return _table(spark, rows, schemas.STAGED_REVIEWS)


def facts(spark: SparkSession, *reviews: dict, first_key: int = 1) -> DataFrame:
    """Build fact rows with consecutive surrogate keys starting at ``first_key``."""
    defaults = {"id_producto_sk": 1, "id_usuario_sk": 1, "fecha_carga": NOON}
    rows = [
        {**defaults, "id_resena_sk": key, "id_registro_bk": f"R{key}", **review}
        for key, review in enumerate(reviews, first_key)
    ]
    return _table(spark, rows, schemas.FACT_RESENAS)


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type="string",
) -> list:
    """Apply a column function to each value and collect the results."""
    input_df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in input_df.select(column_fn(F.col("value"))).collect()]


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    collected = [
        tuple(row) for row in rows.select(*(columns or rows.columns)).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def counting_reads(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a passthrough DataFrame and an accumulator incremented on every row read."""
    rows_read = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), rows_read


def _table(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
