"""Round-trip tests for the delimited text readers and writers."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.schemas import LOADED_FACTS
from starsift.sources import exports
from tests.odd_tables import ADVERSARIAL_TEXTS, EDGE_CASE_TEXTS
from tests.rows import facts, make_raw_df, collect_sorted

TEXTS = [*ADVERSARIAL_TEXTS, *EDGE_CASE_TEXTS]
# The first and last field of a line are the hardest to get right.
FIELDS = ("id_registro", "resena", "anomaly_type")


@pytest.fixture
def records(spark):
    indexed_texts = enumerate(TEXTS)
    return make_raw_df(
        spark,
        *(
            {"id_usuario": f"{n:05}", **dict.fromkeys(FIELDS, t)}
            for n, t in indexed_texts
        ),
    )


def find_mismatches(actual: list[tuple], wanted: list[str | None]) -> list[tuple]:
    return [
        (text, row)
        for row, text in zip(actual, wanted, strict=True)
        if set(row[1:]) != {text}
    ]


def test_clean_records_round_trip_preserves_empty_strings_and_nulls(
    spark, tmp_path, records
):
    exports.write_clean_records(
        records.withColumn("file_id", F.lit(0)), f"{tmp_path}/clean"
    )
    actual = collect_sorted(
        exports.read_clean_records(spark, f"{tmp_path}/clean"), "id_usuario", *FIELDS
    )
    assert find_mismatches(actual, TEXTS) == []


def test_source_records_round_trip_except_empty_strings_become_null(
    spark, tmp_path, records
):
    exports.write_source_records(records, f"{tmp_path}/source")
    actual = collect_sorted(
        exports.read_source_records(spark, f"{tmp_path}/source"), "id_usuario", *FIELDS
    )
    assert find_mismatches(actual, [text or None for text in TEXTS]) == []


@pytest.fixture(params=["whole", "in splits"])
def any_file_size(request, settings, monkeypatch):
    if request.param == "in splits":
        monkeypatch.setattr(exports, "MAX_BYTES_PER_TASK", 200)
        settings("spark.sql.files.maxPartitionBytes", "8000")


def test_bulk_text_round_trips_except_null_marker_becomes_null(
    spark, tmp_path, any_file_size
):
    fields = ("resena_texto", "anomaly_type")
    facts_df = facts(spark, *(dict.fromkeys(fields, text) for text in TEXTS))
    exports.write_bulk_text(facts_df.select(*LOADED_FACTS.names), f"{tmp_path}/bulk")
    reloaded_df = exports.read_bulk_text(spark, f"{tmp_path}/bulk", LOADED_FACTS)
    expected = [None if text == exports.NULL_MARKER else text for text in TEXTS]
    assert (
        find_mismatches(collect_sorted(reloaded_df, "id_resena_sk", *fields), expected)
        == []
    )


def test_external_bulk_files_parse_consistently_at_any_size(
    spark, tmp_path, any_file_size
):
    schema = StructType.fromDDL("id int, text string")
    cases = {
        'TV 55" LED': 'TV 55" LED',
        '"a\n\n""b"",\r\n"': 'a\n\n"b",\r\n',
        "\\N": None,
    }
    rows = list(enumerate(list(cases) * 500))
    (tmp_path / "large").write_bytes(
        "".join(f"{n},{field}\n" for n, field in rows[3:]).encode()
    )
    (tmp_path / "small").write_bytes(
        "\n\n".join(f"{n},{field}" for n, field in rows[:3]).encode()
    )
    actual = (
        exports.read_bulk_text(spark, str(tmp_path), schema).orderBy("id").collect()
    )
    assert actual == [(n, cases[field]) for n, field in rows]

    (tmp_path / "unfit").write_text("1,fits\n" * 50 + "one,does not\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        exports.read_bulk_text(spark, str(tmp_path), schema).collect()
