"""Exactly rounded ratios and the additive aggregates used to compute report means.

Means are derived from sums and counts because those can be re-aggregated: facts are pre-aggregated
per key, and only the aggregates are joined, rolled up or merged with earlier batches.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starsift.schemas import SCORE

# Maps each averaged fact column to the report column name and data type of its mean.
AVERAGE_MEASURES = {
    "rating": ("rating_promedio", DecimalType(12, 2)),
    "precio": ("precio_promedio", DecimalType(14, 0)),
    "sentimiento_score": ("score_promedio", SCORE),
}


def rounded_ratio(total: Column, count: Column, data_type: DecimalType) -> Column:
    """Return ``total / count`` rounded half away from zero, or null if the count is 0.

    ``round(avg(x))`` rounds twice and can be off in the last digit. Truncating the quotient to one
    extra decimal place means it is rounded only once, by the cast.
    """
    digits = data_type.scale + 1
    scaled = total.cast("decimal(30,4)") * 10**digits
    quotient = F.call_function("div", scaled, F.nullif(count, F.lit(0)))
    return (quotient * Decimal(1).scaleb(-digits)).cast(data_type)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(part * 100, total, DecimalType(5, 2))


def total_aggregates(*columns: str) -> list[Column]:
    """Build aggregates for the row count (``total_resenas``) and each column's sum and count."""
    aggregates = [F.count("*").alias("total_resenas")]
    for name in columns:
        aggregates += [
            F.sum(name).alias(f"{name}_sum"),
            F.count(name).alias(f"{name}_count"),
        ]
    return aggregates


def is_preaggregated(df: DataFrame) -> bool:
    """Return whether ``df`` holds ``total_aggregates`` output rather than individual facts."""
    return "total_resenas" in df.columns


def review_count(df: DataFrame) -> Column:
    """Build an aggregate that counts reviews in individual or pre-aggregated facts."""
    return sum_or_zero("total_resenas") if is_preaggregated(df) else F.count("*")


def rollup_aggregates(df: DataFrame, *columns: str) -> list[Column]:
    """Build ``total_aggregates`` for facts, or sum the totals if ``df`` is pre-aggregated."""
    if not is_preaggregated(df):
        return total_aggregates(*columns)
    names = [f"{name}_{suffix}" for name in columns for suffix in ("sum", "count")]
    return [
        review_count(df).alias("total_resenas"),
        *(F.sum(name).alias(name) for name in names),
    ]


def label_counts() -> list[Column]:
    """Build aggregates that count labelled facts, overall and per sentiment label."""
    label = F.col("sentimiento_etiqueta")
    counts = [
        F.count_if(label == name).alias(f"n_{name.lower()}")
        for name in ("POS", "NEU", "NEG")
    ]
    return [F.count(label).alias("n_labelled"), *counts]


def mean(column: str, name: str | None = None) -> Column:
    """Compute a fact column's rounded mean from its ``total_aggregates`` sum and count."""
    default_name, data_type = AVERAGE_MEASURES[column]
    ratio = rounded_ratio(F.col(f"{column}_sum"), F.col(f"{column}_count"), data_type)
    return ratio.alias(name or default_name)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))
