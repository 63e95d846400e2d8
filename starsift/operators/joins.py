"""Join helpers that salt skewed keys and broadcast small inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.sizing import estimate_size_bytes, is_small, is_tiny

ColumnNames = str | Sequence[str]

ROWS_PER_SALT = 20_000
# Maximum salts per hot key; enough to spread it across every task of a large cluster.
MAX_SALTS = 100_000
# The hot key list is broadcast, at 16 bytes per key. Any key beyond this limit has less than
# 1/100,000 of the rows and is joined without salting.
MAX_HOT_KEYS = 100_000
# Prefiltering scans the other side twice, so the table must be this many times larger to benefit.
PREFILTER_RATIO = 8


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: ColumnNames,
    row_key: ColumnNames,
    how: str = "left",
    origin: DataFrame | None = None,
    recurring: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with unique keys (left, inner, left_semi or left_anti).

    A small table is broadcast. If only ``rows`` is small, the table may be prefiltered by its join
    keys. Otherwise hot keys are salted in proportion to their row counts. The salt is a hash of
    ``row_key``, the columns that identify a row, so it is deterministic across task retries.

    When chaining lookups, pass the input of the first join as ``origin``. It is used for size
    estimates and key counts, which avoids recomputing the earlier joins.

    A ``recurring`` lookup, such as one per delivery, broadcasts the table only if ``is_tiny``
    holds, because every broadcast collects the whole table again.
    """
    keys = _as_list(on)
    origin = rows if origin is None else origin
    can_broadcast, join = (
        (is_tiny, shuffle_join) if recurring else (is_small, DataFrame.join)
    )
    if can_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    if is_small(origin):
        return join(rows, prefilter_lookup_table(origin, table, keys), keys, how)

    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    hot_keys = (
        origin.groupBy(key_hash.alias("_key_hash"))
        .agg(
            F.least(F.ceil(F.count("*") / ROWS_PER_SALT), F.lit(MAX_SALTS)).alias(
                "_salts"
            )
        )
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )

    def with_salt_counts(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_key_hash", key_hash)
        return hashed.join(F.broadcast(hot_keys), "_key_hash", "left")

    n_salts = F.coalesce("_salts", F.lit(1))
    left = with_salt_counts(rows).select(
        *rows.columns, F.pmod(F.xxhash64(*_as_list(row_key)), n_salts).alias("_salt")
    )
    right = with_salt_counts(table).select(
        *table.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    return join(left, right, [*keys, "_salt"], how).drop("_salt")


def shuffle_join(
    rows: DataFrame, table: DataFrame, on: ColumnNames, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join so that neither side is broadcast, regardless of estimated size."""
    return rows.join(table.hint("merge"), _as_list(on), how)


def recurring_join(
    rows: DataFrame, table: DataFrame, on: ColumnNames, how: str = "inner"
) -> DataFrame:
    """Broadcast ``table`` if it is tiny, otherwise shuffle. For repeated joins without skew."""
    if is_tiny(table):
        return rows.join(F.broadcast(table), _as_list(on), how)
    return shuffle_join(rows, table, on, how)


def prefilter_lookup_table(
    rows: DataFrame, table: DataFrame, on: ColumnNames
) -> DataFrame:
    """Filter ``table`` to the join keys in ``rows`` when that makes the join cheaper.

    A delivery is usually much smaller than the warehouse. A broadcast semi join on its keys
    filters the table during the scan, whereas a left or anti join would shuffle the whole table.
    """
    keys = rows.select(*_as_list(on))
    exceeds_ratio = estimate_size_bytes(table) > PREFILTER_RATIO * estimate_size_bytes(
        keys
    )
    if not exceeds_ratio or is_tiny(table) or not is_small(keys):
        return table
    return table.join(F.broadcast(keys.distinct()), keys.columns, "left_semi")


def _as_list(names: ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
