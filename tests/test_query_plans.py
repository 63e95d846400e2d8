"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from starsift.operators.facts import resolve_keys
from starsift.queries import cleaning, enrichment, reporting
from starsift.sources.tables import read_star


@pytest.fixture
def plan_of(spark, small_dir, capsys, monkeypatch):
    """Return a function that captures a query's plan, with small-input repartitioning disabled."""
    monkeypatch.setattr("starsift.operators.sizing.EVEN_BYTES_PER_CORE", 0)

    def explain(query) -> str:
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (cleaning.parse_review_fields, 0),
        (cleaning.flag_anomalies, 0),
        (cleaning.find_repeated_reviews, 1),
        (enrichment.strip_text_noise, 0),
        (enrichment.lemmatize_reviews, 0),
        (enrichment.score_sentiment, 0),
        (enrichment.review_term_counts, 0),
        (enrichment.merge_model_outputs, 0),
        (reporting.negative_review_trace, 0),
        (reporting.approx_frequent_terms, 1),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan_of, query, shuffles
):
    plan = plan_of(query)
    assert count_shuffles(plan) == shuffles
    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query",
    [
        reporting.reviews_by_category,
        reporting.dashboard_kpis,
        reporting.category_overview,
    ],
)
def test_reports_prune_review_text_column(plan_of, query):
    assert "resena_texto" not in plan_of(query)


@pytest.mark.parametrize(
    "query", [reporting.sentiment_distribution, reporting.dashboard_kpis]
)
def test_percent_of_total_queries_scan_fact_table_once(plan_of, query):
    assert (
        len(re.findall("^Location: .*fact_resenas", plan_of(query), re.MULTILINE)) == 1
    )


def test_distinct_counts_expand_only_key_columns(plan_of):
    expand_inputs = re.findall(
        r"^\(\d+\) Expand\n(.*)", plan_of(reporting.category_overview), re.M
    )
    assert len(expand_inputs) == 1 and expand_inputs[0].startswith("Input [3]")


def test_small_delivery_prefilters_dimensions_before_shuffle(
    spark, large_dir, settings, capsys
):
    settings("spark.sql.autoBroadcastJoinThreshold", "2000")
    key_exprs = (
        "string(id) id_producto_bk",
        "string(id) id_usuario_bk",
        "date_from_unix_date(id) fecha",
    )
    delivery_df = (
        spark.range(5).selectExpr("int(id) id").selectExpr("id linea", *key_exprs)
    )
    resolve_keys(delivery_df, read_star(spark, large_dir)).explain()
    aggregate_children = re.findall(r"partial_min.*\n(.*)", capsys.readouterr().out)
    assert len(aggregate_children) == 3
    assert all(
        re.search("BroadcastHashJoin .* LeftSemi", node) for node in aggregate_children
    )


def test_label_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(sentimiento_etiqueta,NEG)" in plan_of(
        reporting.negative_review_trace
    )


def test_filter_on_parsed_values_does_not_repeat_parsing(plan_of):
    conditions = re.findall(
        "^Condition : .*", plan_of(cleaning.flag_anomalies), re.MULTILINE
    )
    assert conditions and not any("RLIKE" in condition for condition in conditions)


def test_dimension_above_broadcast_threshold_uses_salted_join(plan_of, as_if_large):
    plan = plan_of(reporting.negative_review_trace)
    assert re.search(
        r"SortMergeJoin\nLeft keys \[2\]: \[id_producto_sk#\d+L, _salt", plan
    )
