"""Test that steps with the same input share a scan and match the results of separate runs."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starsift.operators.imputation import compute_fill_values
from starsift.plans import load
from starsift.reports import reviews, sentiment
from starsift.reports.logbook import run_reports
from starsift.sources.tables import read_star
from tests.rows import counting_reads, facts, make_staged_df, collect_sorted


@pytest.fixture
def odd_star(spark, odd_dir):
    """Extend the edge-case data with duplicate facts, null keys and texts, and an unknown label."""
    star = read_star(spark, odd_dir)
    unknown_label_df = facts(
        spark, {"sentimiento_etiqueta": "?"}, {"anomaly_type": ""}, first_key=-9
    )
    null_key_df = unknown_label_df.withColumn(
        "id_producto_sk", F.lit(None).cast("long")
    )
    duplicates_df = star.facts.filter("id_resena_sk % 3 = 0")
    return star._replace(facts=star.facts.union(null_key_df).union(duplicates_df))


def test_fill_values_are_computed_in_single_scan(spark, any_size):
    first_date = date(2023, 1, 1)
    second_date = date(2023, 1, 2)
    rows = [(1, "a", 10.0, first_date)] * 2 + [
        (1, "a", 40.0, second_date),
        (1, "a", None, second_date),
    ]
    rows += [(1, None, 500.0, None), (1, None, None, None), (2, "a", None, None)]
    schema = "file_id long, categoria string, precio double, fecha_publicacion date"
    records_df, rows_read = counting_reads(spark.createDataFrame(rows, schema))

    noon = datetime(2023, 1, 1, 12)
    assert collect_sorted(compute_fill_values(records_df)) == [
        (1, None, 1, 1, None, 10.0, noon),
        (1, "a", 3, 1, 10.0, 10.0, noon),
        (2, "a", 0, 1, None, None, None),
    ]
    assert rows_read.value == len(rows)


def test_load_scans_for_validation_and_text_without_rescanning_for_rejects(
    spark, warehouse
):
    invalid_row = {"linea": 9, "id_usuario": None, "id_registro": " X "}
    staged_df, rows_read = counting_reads(
        make_staged_df(spark, {}, {"resena": "buena"}, invalid_row, invalid_row)
    )

    result = load.load_delivery(staged_df, warehouse)

    assert (result.inserted["fact_resenas"], rows_read.value) == (2, 2 * 4)
    quarantine_df = warehouse.side_table(load.STAGED.quarantine).read()
    assert quarantine_df.columns == [*staged_df.columns, "reason"]
    assert (
        collect_sorted(quarantine_df, "id_registro", "resena", "reason")
        == [(" X ", None, "missing_key")] * 2
    )


def test_load_writes_only_to_quarantine_when_all_rows_are_rejected(spark, warehouse):
    result = load.load_delivery(make_staged_df(spark, {"categoria": None}), warehouse)

    assert set(result.inserted.values()) == {0}
    quarantine_df = warehouse.side_table(load.STAGED.quarantine).read()
    assert collect_sorted(quarantine_df, "linea", "reason") == [
        (1, "missing_attribute")
    ]


@pytest.mark.parametrize("kept", ["true", "false"])
def test_post_job_reports_share_scans(spark, odd_star, kept):
    facts_df = odd_star.facts.filter(kept)
    products_df = odd_star.products
    instrumented_df, rows_read = counting_reads(facts_df)
    expected_reports = {
        "total": reviews.count_reviews(facts_df).select(F.lit("all"), "*"),
        "categoria": reviews.by_category(facts_df, products_df),
        "top_producto": reviews.get_top_rated_products(facts_df, products_df).drop(
            "rank_no"
        ),
        "anomalia": reviews.count_by_anomaly_label(facts_df),
        "anio": reviews.count_by_period(facts_df, odd_star.days, ["anio"]),
        "distribution": sentiment.compute_label_distribution(facts_df),
        "examples": sentiment.examples(facts_df),
        "integrity": sentiment.check_integrity(facts_df),
    }

    actual_reports = run_reports(
        spark, reviews.build_post_load_reports(odd_star._replace(facts=instrumented_df))
    ).results
    assert rows_read.value == facts_df.count()
    actual_reports |= run_reports(
        spark, sentiment.build_post_enrichment_reports(instrumented_df)
    ).results
    assert rows_read.value == 3 * facts_df.count()

    for name, expected_df in expected_reports.items():
        assert collect_sorted(actual_reports[name]) == collect_sorted(expected_df)
        assert [dtype for _, dtype in actual_reports[name].dtypes] == [
            dtype for _, dtype in expected_df.dtypes
        ]


def test_unreadable_column_fails_only_dependent_reports(spark, small_dir):
    star = read_star(spark, small_dir)
    failing_price = F.expr("if(id_resena_sk > 0, raise_error('unreadable'), precio)")
    broken_star = star._replace(facts=star.facts.withColumn("precio", failing_price))
    outcome = run_reports(spark, reviews.build_post_load_reports(broken_star))
    assert list(outcome.failures) == ["categoria"] and len(outcome.results) == 4
