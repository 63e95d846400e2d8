"""Build new dimension rows from accepted records. Dimensions are insert-only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.calendar import calendar_attributes
from starsift.operators.joins import lookup_join, prefilter_lookup_table, recurring_join
from starsift.operators.medians import median_prices
from starsift.operators.ordering import first_per_key, add_row_numbers

PRODUCT_ATTRIBUTES = ("nombre_producto", "categoria")


def next_key(table: DataFrame, key: str) -> int:
    """Return the highest existing surrogate key plus one. Gaps below it are never reused."""
    return (table.agg(F.max(key)).first()[0] or 0) + 1


def select_new_members(
    records: DataFrame, table: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per business key not in ``table``: the first by ``order_by``, if given."""
    deduplicated = (
        first_per_key(records, key, order_by)
        if order_by
        else records.select(key).distinct()
    )
    return recurring_join(
        deduplicated,
        prefilter_lookup_table(records, table.select(key), key),
        key,
        "left_anti",
    )


def build_new_dates(accepted: DataFrame, dates: DataFrame) -> DataFrame:
    """Build date dimension rows for new publication dates."""
    new_dates = select_new_members(accepted, dates, "fecha").dropna()
    return new_dates.select(*calendar_attributes(F.col("fecha")))


def build_new_users(accepted: DataFrame, users: DataFrame, first_key: int) -> DataFrame:
    """Build dimension rows for new users, with surrogate keys starting at ``first_key``."""
    new_users = select_new_members(accepted, users, "id_usuario_bk")
    return add_row_numbers(new_users, ["id_usuario_bk"], "id_usuario_sk", first_key)


def build_new_products(
    accepted: DataFrame,
    products: DataFrame,
    first_key: int,
    order_by: Sequence[str] = ("linea",),
) -> DataFrame:
    """Build dimension rows for new products, with surrogate keys starting at ``first_key``.

    Name and category come from a product's first record by ``order_by``; ``precio_base`` is the
    median of all its prices.
    """
    key = "id_producto_bk"
    existing_keys = products.select(key)
    attributes = accepted.select(key, *PRODUCT_ATTRIBUTES, *order_by)
    new_products = select_new_members(attributes, existing_keys, key, order_by).drop(
        *order_by
    )
    prices = accepted.select(key, "precio", *order_by)
    new_prices = lookup_join(
        prices, existing_keys, key, order_by, "left_anti", recurring=True
    )
    medians = median_prices(new_prices, key).select(
        key, F.col("median_price").alias("precio_base")
    )
    with_base_price = recurring_join(new_products, medians, key, "left")
    return add_row_numbers(with_base_price, [key], "id_producto_sk", first_key)
