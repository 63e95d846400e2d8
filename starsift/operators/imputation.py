"""Impute missing values in typed records with medians and default values.

Medians are computed per file: records carry a ``file_id``, and a feed counts as a single file.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.calendar import from_epoch_days
from starsift.functions.measures import sum_or_zero
from starsift.operators.cleaning import Rules
from starsift.operators.joins import lookup_join
from starsift.operators.medians import exact_medians
from starsift.sources.scratch import stage

_CATEGORY_KEYS = ["file_id", "categoria"]


class WarehouseMedians(NamedTuple):
    """Median prices in the warehouse, per category (``category_median``) and overall."""

    by_category: DataFrame
    overall: float | None


def with_single_file_id(records: DataFrame) -> DataFrame:
    """Assign a constant ``file_id`` so that medians are computed across all records."""
    return records.withColumn("file_id", F.lit(0).cast("long"))


def compute_fill_values(records: DataFrame) -> DataFrame:
    """Compute exact medians for imputation. Invalid values must already be set to null.

    Returns one row per file and category: ``n_prices``, ``n_missing`` and ``category_median``
    (null for a null category), plus the file's ``overall_median`` and ``median_date``.

    The overall median includes prices imputed from category medians. To avoid imputing the rows
    first, each category median is unioned with the observed prices, weighted by ``n_missing``.
    """
    counts = stage(_count_values(records))
    value = F.col("value")
    weight = F.col("weight")
    prices = counts.filter("is_price")
    by_category = stage(
        prices.groupBy(*_CATEGORY_KEYS)
        .agg(
            sum_or_zero(F.when(value.isNotNull(), weight)).alias("n_prices"),
            sum_or_zero(F.when(value.isNull(), weight)).alias("n_missing"),
        )
        .join(
            exact_medians(prices, _CATEGORY_KEYS, value, weight), _CATEGORY_KEYS, "left"
        )
        .select(
            *_CATEGORY_KEYS,
            "n_prices",
            "n_missing",
            F.col("median").alias("category_median"),
        )
    )
    samples = counts.select("file_id", "is_price", value, weight).union(
        by_category.selectExpr("file_id", "true", "category_median", "n_missing")
    )
    by_file = (
        exact_medians(samples, ["file_id", "is_price"], value, weight)
        .groupBy("file_id")
        .agg(
            F.expr("max(median) FILTER (WHERE is_price)").alias("overall_median"),
            F.expr("max(median) FILTER (WHERE NOT is_price)").alias("median_date"),
        )
        .withColumn("median_date", from_epoch_days(F.col("median_date")))
    )
    return stage(lookup_join(by_category, by_file, "file_id", "categoria"))


def impute_missing_values(
    records: DataFrame, fill_values: DataFrame, rules: Rules
) -> DataFrame:
    """Impute prices and dates with medians, and ratings and texts with the configured defaults."""
    # Wrap the join keys in a struct for a null-safe match on category.
    join_key = F.struct(*_CATEGORY_KEYS).alias("_group")
    price = F.coalesce("category_median", "overall_median").alias("median_price")
    medians = fill_values.select(join_key, price, "median_date")
    published_at = F.col("fecha_publicacion").cast("timestamp_ntz")
    imputed = lookup_join(
        records.select("*", join_key), medians, "_group", "linea"
    ).withColumns(
        {
            "precio": F.coalesce("precio", "median_price"),
            "fecha_publicacion": F.coalesce(published_at, "median_date"),
        }
    )
    return _fill_defaults(imputed, rules).select(*records.columns)


def compute_warehouse_medians(
    facts: DataFrame, products: DataFrame
) -> WarehouseMedians:
    """Compute exact medians of non-negative warehouse prices, for records with no feed yet."""
    prices = facts.filter(F.col("precio") >= 0).select(
        "id_resena_sk", "id_producto_sk", "precio"
    )
    categories = products.select("id_producto_sk", "categoria")
    counts = stage(
        lookup_join(prices, categories, "id_producto_sk", "id_resena_sk")
        .groupBy("categoria", "precio")
        .count()
    )
    price, weight = F.col("precio"), F.col("count")
    by_category = exact_medians(counts, ["categoria"], price, weight)
    overall = exact_medians(
        with_single_file_id(counts), ["file_id"], price, weight
    ).first()
    return WarehouseMedians(
        stage(
            by_category.select("categoria", F.col("median").alias("category_median"))
        ),
        overall["median"] if overall else None,
    )


def impute_from_warehouse(
    records: DataFrame, prices: WarehouseMedians, rules: Rules
) -> DataFrame:
    """Impute prices with warehouse medians, and ratings and texts with defaults; skip dates."""
    price = F.coalesce(
        "precio", "category_median", F.lit(prices.overall).cast("double")
    )
    imputed = lookup_join(records, prices.by_category, "categoria", "linea").withColumn(
        "precio", price
    )
    return _fill_defaults(imputed, rules).select(*records.columns)


def _count_values(records: DataFrame) -> DataFrame:
    """Count each price per file and category, and each date per file, in a single scan."""
    stack_args = "true, categoria, double(precio), false, NULL, double(unix_date(fecha_publicacion))"
    values = records.selectExpr(
        "file_id", f"stack(2, {stack_args}) AS (is_price, categoria, value)"
    )
    return values.groupBy(values.columns).agg(F.count("*").alias("weight"))


def _fill_defaults(records: DataFrame, rules: Rules) -> DataFrame:
    defaults = {"rating": rules.default_rating, "resena": rules.default_text}
    return records.fillna(
        {name: defaults[name] for name in defaults if name in records.columns}
    )
