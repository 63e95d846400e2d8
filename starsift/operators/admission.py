"""Validate staged records against the warehouse constraints and assign rejection reasons."""

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starsift.functions.parsing import (
    parse_any_date,
    parse_decimal,
    parse_iso_timestamp,
    saturating_decimal,
)
from starsift.functions.text import trim
from starsift.operators.columns import compute_once
from starsift.schemas import MONEY, STAGED_MONEY

ID_FIELDS = ("id_registro", "id_producto", "id_usuario")
BUSINESS_KEYS = tuple(f"{name}_bk" for name in ID_FIELDS)

# Placeholder values that upstream tools write for a missing id.
MISSING_ID_VALUES = ("", "nan", "None", "NaN")
# Widths of the warehouse's text columns, in characters.
MAX_ID_LENGTH = 20
MAX_LENGTHS = {"nombre_producto": 200, "categoria": 80, "anomaly_type": 40}
PRICE_LIMIT = 10 ** (MONEY.precision - MONEY.scale)

REJECTION_REASONS = ("missing_key", "missing_attribute", "too_long", "price_overflow")


class Constraint(NamedTuple):
    """A field constraint. ``broken_if`` is an SQL predicate on a standardised record."""

    field: str
    rule: str
    reason: str
    broken_if: str


# Order matters: the first violated constraint determines the rejection reason.
CONSTRAINTS = (
    *(
        Constraint(name, "not_null", "missing_key", f"{name}_bk IS NULL")
        for name in ID_FIELDS
    ),
    Constraint(
        "nombre_producto", "not_null", "missing_attribute", "nombre_producto IS NULL"
    ),
    Constraint("categoria", "not_null", "missing_attribute", "categoria IS NULL"),
    *(
        Constraint(name, "fits", "too_long", f"length({name}_bk) > {MAX_ID_LENGTH}")
        for name in ID_FIELDS
    ),
    *(
        Constraint(name, "fits", "too_long", f"length({name}) > {limit}")
        for name, limit in MAX_LENGTHS.items()
    ),
    Constraint("precio", "fits", "price_overflow", f"abs(precio) >= {PRICE_LIMIT}"),
)


def with_business_keys(records: DataFrame, *id_fields: str) -> DataFrame:
    """Add a trimmed copy of each id as ``<id>_bk``, or null if the id is missing."""
    trimmed = {f"{name}_bk": trim(F.col(name)) for name in id_fields}
    business_keys = {
        key: F.when(~F.col(key).isin(*MISSING_ID_VALUES), F.col(key)) for key in trimmed
    }
    return compute_once(records, trimmed).withColumns(business_keys)


def standardize(staged: DataFrame) -> DataFrame:
    """Add the three business keys, the ``published`` timestamp and its date, ``fecha``."""
    published = parse_iso_timestamp(F.col("fecha_publicacion"))
    time_columns = {"published": published, "fecha": published.cast("date")}
    return with_business_keys(staged, *ID_FIELDS).withColumns(time_columns)


def has_missing_key() -> Column:
    """Return whether any business key of a standardised record is null."""
    return reduce(or_, (F.col(key).isNull() for key in BUSINESS_KEYS))


def validate_records(staged: DataFrame) -> DataFrame:
    """Standardise the records and add a rejection ``reason``, which is null for valid records."""
    cases = " ".join(
        f"WHEN {constraint.broken_if} THEN '{constraint.reason}'"
        for constraint in CONSTRAINTS
    )
    return standardize(staged).withColumn("reason", F.expr(f"CASE {cases} END"))


def get_valid_records(staged: DataFrame) -> DataFrame:
    """Return the standardised records that can be loaded. Implausible values are not rejected."""
    return validate_records(staged).filter(F.col("reason").isNull()).drop("reason")


def as_staged(records: DataFrame) -> DataFrame:
    """Return the records unchanged; the converter for input already in the staging schema."""
    return records


def convert_and_validate(
    records: DataFrame, convert: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Convert and validate records. Rejected ones keep their original fields in ``_delivered``."""
    validated = validate_records(
        convert(records.withColumn("_delivered", F.struct(*records.columns)))
    )
    is_rejected = F.col("reason").isNotNull()
    return validated.withColumn("_delivered", F.when(is_rejected, F.col("_delivered")))


def rejected(
    records: DataFrame, convert: Callable[[DataFrame], DataFrame] = as_staged
) -> DataFrame:
    """Return the rejected records as they were before ``convert``, each with its ``reason``."""
    validated = convert_and_validate(records, convert)
    return validated.filter(F.col("reason").isNotNull()).select(
        "_delivered.*", "reason"
    )


def stage_text_records(records: DataFrame) -> DataFrame:
    """Convert raw all-string records to the staging schema, without cleaning or imputation."""
    iso_date = parse_any_date(F.col("fecha_publicacion")).cast("string")
    return stage_ten_column_records(records).withColumn("fecha_publicacion", iso_date)


def stage_ten_column_records(records: DataFrame) -> DataFrame:
    """Convert externally cleaned records to the staging schema. ISO dates may include a time."""
    return records.withColumns(
        {
            "precio": parse_decimal(F.col("precio"), STAGED_MONEY),
            "rating": parse_decimal(F.col("rating"), DecimalType(11, 0)),
        }
    )


def stage_clean_records(cleaned: DataFrame) -> DataFrame:
    """Convert the cleaning job's output to the staging schema: two-decimal prices, string dates."""
    return cleaned.withColumns(
        {
            "precio": saturating_decimal(
                F.col("precio"), F.col("precio"), STAGED_MONEY
            ),
            "fecha_publicacion": F.col("fecha_publicacion").cast("date").cast("string"),
        }
    )
