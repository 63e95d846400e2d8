"""Tests that compare approximate and sampling queries with exact results."""

import math
from collections import Counter

import pytest

from starsift.operators.sketches import estimate_frequent_terms
from starsift.queries import cleaning, reporting
from starsift.queries.cleaning_sql import TYPED_CTE
from starsift.reports import sentiment
from starsift.sources.tables import read_table
from tests.duck import connect
from tests.rows import collect_sorted


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_median(estimate, count: int, values: list | None) -> None:
    """Assert that the estimate is within 1% rank error of the exact median."""
    values = sorted(values or [])
    assert count == len(values)
    if values:
        low = max(math.floor(0.49 * count), 1)
        high = min(math.ceil(0.51 * count) + 1, count)
        assert values[low - 1] <= estimate <= values[high - 1]
    else:
        assert estimate is None


def test_approx_category_medians(spark, data_dir):
    exact = connect(data_dir).sql(f"""WITH {TYPED_CTE}
        SELECT categoria, list(precio) FILTER (precio >= 0),
            list(fecha_publicacion) FILTER (fecha_publicacion BETWEEN '2000-01-01' AND '2025-01-01')
        FROM typed WHERE categoria IS NOT NULL GROUP BY categoria ORDER BY categoria""")
    estimates = sorted(cleaning.approx_imputation_medians(spark, data_dir).collect())
    for row, (category, prices, dates) in zip(estimates, exact.fetchall(), strict=True):
        assert row.categoria == category
        assert_near_median(row.median_price, row.n_prices, prices)
        assert_near_median(row.median_date, row.n_dates, dates)


def test_approx_product_base_prices(spark, data_dir):
    exact = connect(data_dir).sql(
        """SELECT id_producto_sk, list(precio) FROM fact_resenas
        WHERE precio IS NOT NULL GROUP BY ALL ORDER BY id_producto_sk"""
    )
    estimates = sorted(reporting.approx_product_base_prices(spark, data_dir).collect())
    for row, (product_key, prices) in zip(estimates, exact.fetchall(), strict=True):
        assert row.id_producto_sk == product_key
        assert_near_median(row.precio_base, row.n_prices, prices)


def test_approx_distinct_reviewers(spark, data_dir):
    exact = connect(data_dir).sql(
        """SELECT categoria, coalesce(anio, 0), count(*), count(DISTINCT id_usuario_sk)
        FROM fact_resenas JOIN dim_productos USING (id_producto_sk)
        LEFT JOIN dim_tiempo USING (id_fecha)
        GROUP BY categoria, ROLLUP (anio) HAVING anio IS NOT NULL OR grouping(anio) = 1
        ORDER BY ALL"""
    )
    estimates = collect_sorted(reporting.approx_distinct_reviewers(spark, data_dir))
    for actual, expected in zip(estimates, exact.fetchall(), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_approx_frequent_terms(spark, data_dir):
    term_counts, totals = Counter(), Counter()
    facts_df = read_table(spark, data_dir, "fact_resenas")
    labelled_df = facts_df.select(
        "sentimiento_etiqueta", "comentario_procesado"
    ).dropna()
    for label, text in labelled_df.collect():
        terms = [term for term in text.split(" ") if term]
        term_counts.update((label, term) for term in terms)
        totals[label] += len(terms)

    actual = collect_sorted(reporting.approx_frequent_terms(spark, data_dir))

    frequent_terms = {
        (label, term)
        for (label, term), n in term_counts.items()
        if n >= 0.005 * totals[label]
    }
    assert frequent_terms <= {row[:2] for row in actual}
    for label, term, estimate, total in actual:
        assert total == totals[label] and term_counts[label, term] >= 0.004 * total
        assert abs(estimate - term_counts[label, term]) <= 0.001 * total


def test_detects_term_at_frequency_threshold_despite_long_tail(spark):
    reviews_df = spark.range(1_000_000).selectExpr(
        "'POS' AS sentimiento_etiqueta",
        "CASE WHEN id % 200 = 0 THEN 'due' WHEN id % 300 = 1 THEN 'rare' ELSE string(id) END"
        " AS comentario_procesado",
    )
    [(_, term, estimate, total)] = estimate_frequent_terms(reviews_df).collect()
    assert (term, total) == ("due", 1_000_000) and 5_000 <= estimate <= 5_500


def test_sampled_examples_match_facts_and_are_independent_of_partitioning(
    spark, small_dir
):
    facts_df = read_table(spark, small_dir, "fact_resenas")
    facts_by_key = {fact.id_resena_sk: fact for fact in facts_df.collect()}

    examples = collect_sorted(reporting.sentiment_examples(spark, small_dir))

    assert [label for label, *_ in examples] == ["NEG", "NEU", "POS"]
    for label, key, original, processed, score in examples:
        fact = facts_by_key[key]
        assert (label, score) == (fact.sentimiento_etiqueta, fact.sentimiento_score)
        assert original == fact.resena_texto[:100]
        assert processed == (
            fact.comentario_procesado and fact.comentario_procesado[:100]
        )
    assert collect_sorted(sentiment.examples(facts_df.repartition(7))) == examples
    assert collect_sorted(sentiment.examples(facts_df, seed=1)) != examples
