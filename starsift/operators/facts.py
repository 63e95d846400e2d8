"""Build facts by resolving business keys to surrogate keys, and join them back to dimensions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.dimensions import select_new_members, next_key
from starsift.operators.joins import lookup_join, shuffle_join
from starsift.operators.ordering import add_row_numbers
from starsift.schemas import MONEY
from starsift.sources.tables import StarSchema


class Dimension(NamedTuple):
    """A dimension's table name, surrogate key column and business key column."""

    table: str
    key: str
    business_key: str


DIMENSIONS = (
    Dimension("dim_productos", "id_producto_sk", "id_producto_bk"),
    Dimension("dim_usuarios", "id_usuario_sk", "id_usuario_bk"),
    Dimension("dim_tiempo", "id_fecha", "fecha"),
)


def get_dimensions(star: StarSchema) -> list[tuple[Dimension, DataFrame]]:
    """Return each dimension paired with its DataFrame."""
    return list(zip(DIMENSIONS, (star.products, star.users, star.days)))


def resolve_keys(
    records: DataFrame, star: StarSchema, row_key: str = "linea"
) -> DataFrame:
    """Add product, user and date surrogate keys to standardised records; null where unmatched.

    File storage doesn't enforce unique business keys. If one is duplicated, its lowest surrogate
    key is used so that the join does not fan out.
    """
    resolved = records
    for (_, key, business_key), dim_df in get_dimensions(star):
        key_lookup = dim_df.groupBy(business_key).agg(F.min(key).alias(key))
        resolved = lookup_join(
            resolved, key_lookup, business_key, row_key, origin=records, recurring=True
        )
    return resolved


def select_new_reviews(
    accepted: DataFrame,
    facts: DataFrame,
    order_by: Sequence[str] = ("linea",),
    first_key: int | None = None,
) -> DataFrame:
    """Return the first record of each new review id, and assign its ``id_resena_sk``.

    Keys are consecutive by ``order_by``, starting at ``first_key`` or after the highest stored key.
    """
    new_reviews = select_new_members(accepted, facts, "id_registro_bk", order_by)
    return add_row_numbers(
        new_reviews,
        order_by,
        "id_resena_sk",
        first_key or next_key(facts, "id_resena_sk"),
    )


def build_facts(
    reviews: DataFrame,
    staged: DataFrame,
    star: StarSchema,
    order_by: Sequence[str],
    lineage: Sequence[str],
) -> DataFrame:
    """Build facts from ``select_new_reviews`` output. Their dimension rows must already exist.

    Texts make up most of the input size, so they are left out of the key resolution shuffles and
    joined back from ``staged`` last, on the ``order_by`` columns, along with the ``lineage``.
    They are never broadcast: Spark's default string size estimate is far below their real size.
    """
    texts = staged.select(
        *dict.fromkeys([*order_by, *lineage]), F.col("resena").alias("resena_texto")
    )
    measures = {
        "precio": F.col("precio").cast(MONEY),
        "rating": F.round("rating").try_cast("int"),
    }
    resolved = resolve_keys(reviews, star, "id_resena_sk").withColumns(measures)
    # The last column has the highest cardinality; sorting by it first ends most comparisons early.
    return shuffle_join(resolved, texts, order_by[::-1])


def join_dimensions(
    star: StarSchema, *columns: str, required: Sequence[str] = ()
) -> DataFrame:
    """Return one row per fact with the given columns from the fact table or its dimensions.

    Only dimensions that supply a column are joined. Keys in ``required`` use an inner join, which
    drops unmatched facts; the others use a left join, which gives nulls.
    """
    joined = star.facts
    for (_, key, _), dim_df in get_dimensions(star):
        dim_columns = [
            name
            for name in columns
            if name in dim_df.columns and name not in joined.columns
        ]
        if dim_columns:
            how = "inner" if key in required else "left"
            joined = lookup_join(
                joined,
                dim_df.select(key, *dim_columns),
                key,
                "id_resena_sk",
                how,
                star.facts,
            )
    return joined.select(*columns)
