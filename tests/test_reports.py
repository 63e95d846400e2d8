"""Test report values and row order against hand-computed results on small synthetic datasets."""

import logging
from decimal import Decimal as D

import pytest

from starsift.queries import loading
from starsift.reports import dashboard, deliveries, logbook, reviews, sentiment
from tests.rows import facts, make_staged_df, collect_sorted

COLUMNS = (
    "id_producto_sk id_fecha rating precio anomaly_type sentimiento_etiqueta sentimiento_score"
).split()
REVIEWS = [
    (1, 20240201, 5, D(10), "a", "NEG", D("-0.5")),
    (2, 20230101, 4, D(10), "b", "POS", D("0.1")),
    (2, 20231201, 4, D(11), "b", "POS", D("0.2")),
    (2, 20230101, 5, None, "b", "POS", D("0.2")),
    (2, 20220301, None, None, "c", "NEU", D(0)),
    (3, None, 1, D(7), "c", "NEU", D("0.01")),
    (3, 20240201, 2, D(8), None, None, None),
]


@pytest.fixture
def stored(spark):
    return facts(spark, *(dict(zip(COLUMNS, review)) for review in REVIEWS))


@pytest.fixture
def products(spark):
    rows = [
        (1, "P", "Pala", "Jardín"),
        (2, "Q", "Olla", "Cocina"),
        (3, "R", "Bici", "Deporte"),
    ]
    return spark.createDataFrame(
        rows,
        "id_producto_sk long, id_producto_bk string, nombre_producto string, categoria string",
    )


def collect_tuples(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def test_categories_sort_by_count_descending_and_averages_ignore_nulls(
    stored, products
):
    assert collect_tuples(reviews.by_category(stored, products)) == [
        ("Cocina", 4, D("4.33"), 11),
        ("Deporte", 2, D("1.50"), 8),
        ("Jardín", 1, 5, 10),
    ]
    assert collect_tuples(
        reviews.get_top_rated_products(stored, products, min_ratings=2)
    ) == [
        (1, "Olla", 3, D("4.33")),
        (2, "Bici", 2, D("1.50")),
    ]


def test_anomalies_sort_by_count_descending(stored):
    assert collect_tuples(reviews.count_by_anomaly_label(stored)) == [
        ("b", 3),
        ("c", 2),
        ("a", 1),
    ]


def test_period_counts_sort_chronologically_and_exclude_null_dates(spark, stored):
    date_keys = (20240201, 20220301, 20231201, 20230101)
    rows = [(key, key // 10_000, key // 100 % 100) for key in date_keys]
    dates_df = spark.createDataFrame(rows, "id_fecha long, anio int, mes int")

    assert collect_tuples(reviews.count_by_period(stored, dates_df, ["anio"])) == [
        (2022, 1),
        (2023, 3),
        (2024, 2),
    ]
    expected_monthly = [(2022, 3, 1), (2023, 1, 2), (2023, 12, 1), (2024, 2, 2)]
    assert (
        collect_tuples(reviews.count_by_period(stored, dates_df, ["anio", "mes"]))
        == expected_monthly
    )


def test_label_percentages_exclude_unlabelled_reviews(stored, products):
    assert collect_tuples(sentiment.compute_label_distribution(stored)) == [
        ("POS", 3, 50, D("0.1667")),
        ("NEU", 2, D("33.33"), D("0.005")),
        ("NEG", 1, D("16.67"), D("-0.5")),
    ]
    assert collect_sorted(
        dashboard.compute_kpis(stored, products, ["Cocina", "Deporte"])
    ) == [
        ("all", 7, 50, D("3.5"), D("0.0017")),
        ("filtered", 6, 60, D("3.2"), D("0.102")),
    ]
    assert collect_sorted(dashboard.compute_kpis(stored, products, []))[1] == (
        "filtered",
        0,
        None,
        None,
        None,
    )
    assert ("Deporte", 2, 1, D("0.01")) in collect_sorted(
        sentiment.by_category(stored, products)
    )


def test_reconciliation_counts_each_staged_row_once(spark, stored):
    staged_df = make_staged_df(
        spark,
        {"id_registro": "R1"},
        {"id_registro": "new", "categoria": None},
        {"id_registro": "new", "lote": 2},
        {"id_registro": " new"},
        {"id_registro": "nan", "lote": 2},
    )
    assert collect_sorted(
        deliveries.build_reconciliation_report(staged_df, stored)
    ) == [
        (1, 3, 0, 1, 1, 1, 0),
        (2, 2, 1, 0, 0, 0, 1),
    ]


def test_row_is_counted_for_each_violated_constraint(spark):
    boundary_row = {"id_usuario": "u" * 20, "precio": D(10**12 - 1)}
    invalid_row = {"id_usuario": "u" * 21, "precio": D(-(10**12)), "categoria": None}
    summary_df = deliveries.summarize_constraint_violations(
        make_staged_df(spark, boundary_row, invalid_row, invalid_row)
    )
    assert collect_sorted(summary_df.filter("violations > 0")) == [
        ("categoria", "not_null", 2, 2),
        ("id_usuario", "fits", 2, 2),
        ("precio", "fits", 2, 2),
    ]


def test_attribute_conflicts_compare_against_stored_or_first_seen_value(
    spark, products
):
    product_names = [
        ("P", "Pala"),
        ("P", "Olla"),
        ("Q", "Olla"),
        ("N", "Uno"),
        ("N", "Dos"),
        ("N", "Dos"),
    ]
    staged_df = make_staged_df(
        spark,
        *({"id_producto": key, "nombre_producto": name} for key, name in product_names),
    )
    assert collect_sorted(deliveries.find_attribute_conflicts(staged_df, products)) == [
        ("N", "Uno", "Cocina", False, 3, 2, 0),
        ("P", "Pala", "Jardín", True, 2, 1, 2),
    ]


def test_unsaved_report_is_logged_without_truncation(spark, caplog):
    with caplog.at_level(logging.INFO, "starsift"):
        logbook.log_table("Numbers", spark.range(2_500))
    lines = [line for message in caplog.messages for line in message.splitlines()]
    assert [int(line) for line in lines if line.isdigit()] == list(range(2_500))


def test_audit_logs_failure_only_for_key_violations(spark, small_dir, odd_dir, caplog):
    loading.audit_star_constraints(spark, small_dir)
    assert "audit failed" not in caplog.text
    loading.audit_star_constraints(spark, odd_dir)
    assert "The audit failed. Broken keys" in caplog.text
