"""Calendar attributes and time arithmetic independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month and weekday names, starting with January and Monday.
MONTH_NAMES = (
    "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre"
).split()
WEEKDAY_NAMES = "Lunes Martes Miércoles Jueves Viernes Sábado Domingo".split()

_SATURDAY = 5
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def calendar_attributes(date: Column) -> list[Column]:
    """Return the ten calendar dimension columns for a date."""
    year = F.year(date)
    month = F.month(date)
    day_of_month = F.day(date)
    weekday = F.weekday(date)
    return [
        (year * 10000 + month * 100 + day_of_month).cast("long").alias("id_fecha"),
        date.alias("fecha"),
        year.alias("anio"),
        month.alias("mes"),
        day_of_month.alias("dia"),
        F.lit(MONTH_NAMES)[month - 1].alias("nombre_mes"),
        F.quarter(date).alias("trimestre"),
        weekday.alias("dia_semana"),
        F.lit(WEEKDAY_NAMES)[weekday].alias("nombre_dia"),
        (weekday >= _SATURDAY).cast("int").alias("es_fin_semana"),
    ]


def from_epoch_days(days: Column) -> Column:
    """Convert days since 1970-01-01, possibly fractional, to a ``timestamp_ntz``."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 DAY") * days


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01."""
    return ((timestamp - F.expr(_EPOCH)).cast("decimal(18,6)") * 1_000_000).cast("long")


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. A naive ``timestamp`` is assumed to be UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
