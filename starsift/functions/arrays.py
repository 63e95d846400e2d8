"""Helpers for higher-order array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An expression used inside an array lambda is otherwise re-evaluated for every element,
    which makes the cost quadratic in the text length.
    """
    return F.transform(F.array(value), func)[0]


def tally(terms: Column) -> Column:
    """Count each distinct non-null element, returning ``(term, uses)`` structs sorted by term."""

    def run_length_encode(sorted_terms: Column) -> Column:
        end_indices = F.transform(
            sorted_terms,
            lambda term, i: F.when(~term.eqNullSafe(F.get(sorted_terms, i + 1)), i),
        )
        return evaluate_once(
            F.filter(end_indices, lambda end: end.isNotNull()),
            lambda run_ends: F.transform(
                run_ends,
                lambda end, run_index: F.struct(
                    sorted_terms[end].alias("term"),
                    (end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))).alias(
                        "uses"
                    ),
                ),
            ),
        )

    return evaluate_once(F.sort_array(F.array_compact(terms)), run_length_encode)
