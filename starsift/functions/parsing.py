"""Strict number and date parsers that return null for invalid input instead of raising.

Spark's casts are lenient (``5f`` and ``inf`` are doubles, ``2023-1-2 junk`` is a date), so each
parser validates the format with a regex before casting.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_DAY_FIRST_DATE_PATTERN = rf"\A[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR_PATTERN}\z"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
_TIME_PATTERN = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_number(text: Column) -> Column:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces."""
    value = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal in ``parse_number`` format, rounding from the text rather than a double."""
    return saturating_decimal(text, parse_number(text), data_type)


def saturating_decimal(
    exact: Column, approximate: Column, data_type: DecimalType
) -> Column:
    """Round ``exact`` half away from zero, clamping to the range of ``data_type`` on overflow.

    Clamping keeps out-of-range values distinguishable from missing ones.
    ``approximate`` is the same number as a double; it guards the cast against extreme exponents.
    """
    max_value = Decimal(10**data_type.precision - 1).scaleb(-data_type.scale)
    bound = F.when(approximate < 0, F.lit(-max_value)).otherwise(F.lit(max_value))
    magnitude = F.abs(approximate)
    return (
        F.when(magnitude < 10.0 ** -(data_type.scale + 1), F.lit(Decimal(0)))
        .when(magnitude > float(max_value), bound)
        .when(magnitude.isNotNull(), F.coalesce(exact.try_cast(data_type), bound))
        .cast(data_type)
    )


def parse_day_first_date(text: Column) -> Column:
    """Parse a valid d/M/yyyy date with no surrounding characters."""
    day = F.substring_index(text, "/", 1)
    year = F.substring_index(text, "/", -1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    return F.when(
        text.rlike(_DAY_FIRST_DATE_PATTERN),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date with no surrounding characters."""
    return F.when(text.rlike(rf"{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_any_date(text: Column) -> Column:
    """Parse a date in either input file format: d/M/yyyy or yyyy-MM-dd."""
    return F.coalesce(parse_day_first_date(text), parse_iso_date(text))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, optionally followed by a space or ``T`` and HH:mm:ss."""
    return F.when(
        text.rlike(rf"{_ISO_DATE_PATTERN}(?:{_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )
