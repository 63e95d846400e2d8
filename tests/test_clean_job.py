from datetime import datetime, timedelta, timezone

import pytest

from starsift.operators.cleaning import Rules
from starsift.plans.clean import clean_feed, clean_files
from starsift.schemas import SchemaMismatchError
from starsift.sources.deliveries import split_records
from starsift.sources.exports import read_clean_records
from starsift.sources.tables import read_table
from tests.odd_tables import HEADER, RECORD
from tests.rows import RULES, make_raw_df, collect_sorted


def test_imputes_by_category_with_global_fallback_and_reports_counts(spark, tmp_path):
    raw_df = make_raw_df(
        spark,
        {"precio": "10", "rating": "4", "fecha_publicacion": "1/1/2023", "resena": ""},
        {
            "precio": "1e1",
            "rating": "4.0",
            "fecha_publicacion": "01/01/2023",
            "resena": "",
        }
        | {"id_registro": "R1"},
        {"precio": "-1", "rating": "6", "fecha_publicacion": "2/1/2023"},
        {"precio": "caro", "rating": "4.5", "fecha_publicacion": "2/1/2025"},
        {"categoria": None, "precio": "500"},
        {"categoria": "Muestras"},
    )

    result = clean_feed(raw_df, str(tmp_path / "clean"), RULES)

    imputed_date = datetime(2023, 1, 1, 12)
    assert collect_sorted(
        result.records, "linea", "precio", "rating", "fecha_publicacion", "resena"
    ) == [
        (1, 10.0, 4.0, datetime(2023, 1, 1), ""),
        (3, 10.0, 3.0, datetime(2023, 1, 2), "Sin comentarios"),
        (4, 10.0, 4.5, imputed_date, "Sin comentarios"),
        (5, 500.0, 3.0, imputed_date, "Sin comentarios"),
        (6, 10.0, 3.0, imputed_date, "Sin comentarios"),
    ]
    assert list(result.counts.values()) == [6, 5, 1, 1, 1, 2, 3, 1]
    assert (
        result.nulls_before["precio"] == 3 and "id_registro" not in result.nulls_before
    )
    assert result.nulls_after == 6


def test_output_files_match_cleaned_records(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "clean"
    cleaned_df = clean_feed(
        read_table(spark, odd_dir, "raw_reviews"), str(output_dir), RULES
    ).records

    assert collect_sorted(
        read_clean_records(spark, str(output_dir)), *cleaned_df.columns
    ) == collect_sorted(cleaned_df)
    assert all(part.read_text().startswith(HEADER) for part in output_dir.glob("*.csv"))


def test_writes_one_output_file_and_report_row_per_input_file(spark, tmp_path):
    texts = [
        f"{HEADER}\n{RECORD}\n{RECORD}\n{RECORD};extra",
        f"{HEADER}\n{RECORD}\nF-2",
    ]
    files = [(file_id, f"{file_id}.csv", text) for file_id, text in enumerate(texts)]
    files_df = spark.createDataFrame(
        files, "file_id long, file_name string, contenido string"
    )

    cleaned_df = clean_files(
        split_records(files_df), str(tmp_path), RULES, separately=True
    ).records

    partitions = sorted(part.parent.name for part in tmp_path.glob("clean/*/*.csv"))
    assert partitions == ["file_id=0", "file_id=1"]
    written_df = read_clean_records(spark, f"{tmp_path}/clean")
    assert collect_sorted(written_df, *cleaned_df.columns) == collect_sorted(cleaned_df)
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert collect_sorted(report_df) == [(0, "0.csv", 3, 1, 1), (1, "1.csv", 2, 0, 2)]
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 1


def test_schema_mismatch_raises_before_writing(spark, tmp_path):
    raw_df = make_raw_df(spark, {}).drop("resena").withColumnRenamed("linea", "line")
    with pytest.raises(SchemaMismatchError, match="linea .* absent; resena .* absent"):
        clean_feed(raw_df, str(tmp_path / "clean"), RULES)
    assert not (tmp_path / "clean").exists()


def test_does_not_overwrite_existing_output_dir(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        clean_feed(make_raw_df(spark, {}), str(tmp_path), RULES)
    assert [path.name for path in tmp_path.iterdir()] == ["keep.txt"]


def test_cleaning_rules_default_to_current_date():
    assert abs(Rules().latest_date - datetime.now(timezone.utc).date()) <= timedelta(
        days=1
    )
