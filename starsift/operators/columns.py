"""Add expensive columns without downstream filters re-evaluating them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Predicate pushdown inlines a projection's expressions into the filter, once per reference.
    Spark does not inline generator output, so the columns are produced by a generator.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(*passthrough_columns, F.inline(F.array(values)))
