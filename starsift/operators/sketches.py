"""Single-pass approximate aggregations using mergeable, bounded-size sketches."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import split_terms
from starsift.operators.facts import join_dimensions
from starsift.sources.tables import StarSchema

# The relative rank error of an approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1_000
# 2^15 HyperLogLog registers: a standard error of 0.6% in at most 32 kB per group.
DISTINCT_PRECISION = 15
# A frequent-items sketch of N occurrences with k counters has an error below this factor * N / k.
SKETCH_SAFETY_FACTOR = 3


def _approx_median(column: str) -> Column:
    return F.percentile_approx(column, 0.5, MEDIAN_ACCURACY)


def estimate_category_medians(records: DataFrame) -> DataFrame:
    """Estimate the median price and date per category of typed records, with exact counts."""
    return (
        records.filter(F.col("categoria").isNotNull())
        .groupBy("categoria")
        .agg(
            F.count("precio").alias("n_prices"),
            F.count("fecha_publicacion").alias("n_dates"),
            _approx_median("precio").alias("median_price"),
            _approx_median("fecha_publicacion").alias("median_date"),
        )
    )


def estimate_base_prices(facts: DataFrame) -> DataFrame:
    """Return the exact count and approximate median of non-null prices per product."""
    return (
        facts.filter(F.col("precio").isNotNull())
        .groupBy("id_producto_sk")
        .agg(
            F.count("*").alias("n_prices"),
            _approx_median("precio").alias("precio_base"),
        )
    )


def estimate_distinct_users(star: StarSchema) -> DataFrame:
    """Count reviews and estimate distinct users per category and year; year 0 means all years.

    Category totals come from the union of the yearly sketches, so the facts are scanned once.
    """
    reviews = join_dimensions(
        star, "categoria", "anio", "id_usuario_sk", required=["id_producto_sk"]
    )
    yearly = reviews.groupBy("categoria", "anio").agg(
        F.count("*").alias("reviews"),
        F.hll_sketch_agg("id_usuario_sk", DISTINCT_PRECISION).alias("users"),
    )
    periods = F.array_distinct(F.array(F.coalesce("anio", F.lit(0)), F.lit(0)))
    return (
        yearly.withColumn("anio", F.explode(periods))
        .groupBy("categoria", "anio")
        .agg(
            F.sum("reviews").alias("total_resenas"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_usuarios"),
        )
    )


def estimate_frequent_terms(
    facts: DataFrame,
    min_support: Decimal = Decimal("0.005"),
    error: Decimal = Decimal("0.0005"),
) -> DataFrame:
    """Find terms with a relative frequency of at least ``min_support`` per sentiment label.

    A frequent-items sketch keeps a fixed number of counters per label, so the long tail of the
    vocabulary is never shuffled. It never undercounts, and overcounts by at most ``error`` times
    the label's exact ``total_terms``. The result includes every term that meets ``min_support``
    and none below ``min_support - error``.
    """
    label = "sentimiento_etiqueta"
    terms = split_terms(F.col("comentario_procesado"))
    top_k = math.ceil(1 / (min_support - error))
    n_counters = math.ceil(SKETCH_SAFETY_FACTOR / error)
    return (
        facts.filter(F.col(label).isNotNull())
        .select(label, F.explode(terms).alias("term"))
        .groupBy(label)
        .agg(
            F.expr(f"approx_top_k(term, {top_k}, {n_counters})").alias("top"),
            F.count("*").alias("total_terms"),
        )
        .select(label, F.inline("top").alias("term", "occurrences"), "total_terms")
        .filter(F.col("occurrences") >= F.col("total_terms") * min_support)
    )
