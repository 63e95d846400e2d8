"""Volume, rating and price reports on the loaded reviews.

Facts are pre-aggregated by dimension key before joining a dimension, so the join sees one row per
product or day regardless of skew. Implausible values are included as stored. The five post-load
reports also accept facts pre-aggregated with ``total_aggregates``, which lets them share one scan.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.functions.measures import (
    mean,
    review_count,
    total_aggregates,
    rollup_aggregates,
)
from starsift.operators.joins import lookup_join
from starsift.operators.medians import median_prices
from starsift.reports.logbook import memoize_step
from starsift.sources.scratch import stage_partitions
from starsift.sources.tables import StarSchema

_SUMMARY_SCHEMA = (
    "report string, label string, total long, "
    "rating_promedio decimal(12,2), precio_promedio decimal(14,0)"
)


def aggregate_by_attributes(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    attributes: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Compute additive aggregates grouped by dimension attributes, excluding unmatched facts."""
    per_key = facts.groupBy(join_key).agg(*aggregates)
    sums = [F.sum(name).alias(name) for name in per_key.columns if name != join_key]
    return (
        per_key.join(dimension.select(join_key, *attributes), join_key)
        .groupBy(*attributes)
        .agg(*sums)
    )


def filter_by_categories(
    facts: DataFrame, products: DataFrame, categories: Sequence[str] | None
) -> DataFrame:
    """Apply the dashboard's category filter, returning all facts if ``categories`` is None."""
    if categories is None:
        return facts
    selected_products = products.filter(
        F.col("categoria").isin(list(categories))
    ).select("id_producto_sk")
    return lookup_join(
        facts, selected_products, "id_producto_sk", "id_resena_sk", "left_semi"
    )


def count_reviews(facts: DataFrame) -> DataFrame:
    """Return one row with the review count."""
    return facts.agg(*rollup_aggregates(facts))


def by_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return the review count, mean rating and mean price per category, most reviewed first."""
    aggregates = rollup_aggregates(facts, "rating", "precio")
    return (
        aggregate_by_attributes(
            facts, products, "id_producto_sk", ["categoria"], aggregates
        )
        .select("categoria", "total_resenas", mean("rating"), mean("precio"))
        .orderBy(F.desc("total_resenas"))
    )


def get_top_rated_products(
    facts: DataFrame, products: DataFrame, top_n: int = 5, min_ratings: int = 3
) -> DataFrame:
    """Return the top-rated products, grouped by name, with at least ``min_ratings`` ratings."""
    sort_order = [F.desc("rating_avg"), F.asc("nombre_producto")]
    totals_by_name = aggregate_by_attributes(
        facts,
        products,
        "id_producto_sk",
        ["nombre_producto"],
        rollup_aggregates(facts, "rating"),
    )
    top_products = (
        totals_by_name.filter(F.col("rating_count") >= min_ratings)
        .select(
            "nombre_producto",
            F.col("rating_count").alias("n_resenas"),
            mean("rating", "rating_avg"),
        )
        .orderBy(*sort_order)
        .limit(top_n)
    )
    # An unpartitioned window is safe here because the limit leaves only a few rows.
    return top_products.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank_no"), "*"
    )


def count_by_anomaly_label(facts: DataFrame) -> DataFrame:
    """Count reviews per source anomaly label, most frequent first."""
    return (
        facts.filter(F.col("anomaly_type").isNotNull())
        .groupBy("anomaly_type")
        .agg(review_count(facts).alias("cantidad"))
        .orderBy(F.desc("cantidad"))
    )


def count_by_period(
    facts: DataFrame, date_dim: DataFrame, period_cols: Sequence[str]
) -> DataFrame:
    """Count reviews by the given date dimension columns, sorted by period in ascending order."""
    total = review_count(facts).alias("total")
    return aggregate_by_attributes(
        facts, date_dim, "id_fecha", period_cols, [total]
    ).orderBy(*period_cols)


def summarize_by_quarter_and_weekday(
    facts: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Return the review count and mean rating per year, quarter and day of the week."""
    group_cols = ["anio", "trimestre", "dia_semana", "nombre_dia", "es_fin_semana"]
    totals = aggregate_by_attributes(
        facts, date_dim, "id_fecha", group_cols, total_aggregates("rating")
    )
    return totals.select(*group_cols, "total_resenas", mean("rating"))


def compute_price_drift(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's median price minus the base price from its first load."""
    return (
        median_prices(facts, "id_producto_sk")
        .join(products, "id_producto_sk")
        .select(
            "id_producto_sk",
            "id_producto_bk",
            "n_prices",
            "precio_base",
            "median_price",
        )
        .withColumn("drift", F.col("median_price") - F.col("precio_base"))
    )


def build_post_load_reports(star: StarSchema) -> dict[str, Callable[[], DataFrame]]:
    """Build the five post-load validation reports, which share a single scan of the facts."""
    get_totals = memoize_step(
        lambda: _compute_load_totals(star.facts), _LoadTotals(star.facts, star.facts)
    )
    selection = F.lit("all").alias("selection")
    return {
        "total": lambda: count_reviews(get_totals().per_day).select(selection, "*"),
        "categoria": lambda: by_category(get_totals().per_product, star.products),
        "top_producto": lambda: get_top_rated_products(
            get_totals().per_product, star.products
        ).drop("rank_no"),
        "anomalia": lambda: count_by_anomaly_label(get_totals().per_day),
        "anio": lambda: count_by_period(get_totals().per_day, star.days, ["anio"]),
    }


class _LoadTotals(NamedTuple):
    """Fact totals per product, and fact counts per day and anomaly label."""

    per_product: DataFrame
    per_day: DataFrame


def _compute_load_totals(facts: DataFrame) -> _LoadTotals:
    product_keys = ["id_producto_sk"]
    day_keys = ["id_fecha", "anomaly_type"]
    grain = F.when(F.grouping("id_producto_sk") == 0, "product").otherwise("day")
    totals = facts.groupingSets([product_keys, day_keys], *product_keys, *day_keys).agg(
        *total_aggregates("rating", "precio"), grain.alias("grain")
    )
    cols_by_grain = {
        "product": totals.drop("grain", *day_keys).columns,
        "day": [*day_keys, "total_resenas"],
    }
    return _LoadTotals(*stage_partitions(totals, F.col("grain"), **cols_by_grain))


def union_reports(spark: SparkSession, results: dict[str, DataFrame]) -> DataFrame:
    """Union the post-load reports. Each must order its columns as label, count, then any means."""
    combined = spark.createDataFrame([], _SUMMARY_SCHEMA).limit(0)
    for name, report in results.items():
        label_col, *measure_cols = report.columns
        projected = report.select(
            F.lit(name), F.col(label_col).cast("string"), *measure_cols
        )
        renamed = projected.toDF(*combined.columns[: len(projected.columns)])
        combined = combined.unionByName(renamed, allowMissingColumns=True)
    return combined
