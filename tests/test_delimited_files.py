"""Tests for reading a directory of delimited files, using Python's csv module as a reference."""

import csv
import io
import random

import pyarrow.parquet as pq
import pytest

from starsift.plans.clean import clean_files
from starsift.schemas import RECORD_FIELDS, RECORD_HEADERS
from starsift.sources import folders
from starsift.sources.deliveries import (
    NULL_MARKERS,
    get_malformed_records,
    parse_records,
    well_formed,
)
from starsift.sources.folders import read_folder
from starsift.sources.tables import table_path
from tests.odd_tables import (
    HEADER,
    ADVERSARIAL_TEXTS,
    RECORD,
    make_csv_with_bare_quotes,
)
from tests.rows import RULES, collect_sorted


def write_with_python(delimiter: str) -> str:
    buffer = io.StringIO()
    records = zip(ADVERSARIAL_TEXTS, reversed(ADVERSARIAL_TEXTS))
    csv.writer(buffer, delimiter=delimiter).writerows(
        [("Resena", "Categoria"), *records]
    )
    return buffer.getvalue()


def read_with_python(text: str) -> list[tuple]:
    text = text.removeprefix("\N{BYTE ORDER MARK}").lstrip("\r\n")
    delimiter = ";" if ";" in text.partition("\n")[0] else ","
    rows = list(
        filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=delimiter))
    )
    header = [name.strip().replace("ñ", "n") for row in rows[:1] for name in row]
    records = []
    for row in rows[1:]:
        if len(row) <= len(header):
            values_by_column = dict(reversed(list(zip(header, row))))
            values = [values_by_column.get(name) for name in RECORD_HEADERS.values()]
            records.append(
                tuple(None if value in NULL_MARKERS else value for value in values)
            )
    return records


@pytest.mark.parametrize(
    "max_whole_bytes", [2**20, 300, 0], ids=["whole", "mixed", "in splits"]
)
def test_records_match_python_csv_regardless_of_file_splits(
    spark, odd_dir, tmp_path, settings, monkeypatch, max_whole_bytes
):
    monkeypatch.setattr(folders, "MAX_WHOLE_FILE_BYTES", max_whole_bytes)
    settings("spark.sql.files.maxPartitionBytes", "4000")
    texts = pq.read_table(table_path(odd_dir, "review_files"))["contenido"].to_pylist()
    texts.append(
        f'{HEADER}\n{RECORD}"' + "una línea más\r\n" * 2_000 + f'"\n{RECORD}\n'
    )
    texts += [write_with_python(delimiter) for delimiter in ";,"]
    for index, text in enumerate(texts):
        (tmp_path / f"{index:03d} día + 5%.csv").write_bytes(text.encode())

    parsed_df = parse_records(read_folder(spark, str(tmp_path)))

    actual = collect_sorted(
        well_formed(parsed_df), "file_name", "linea", *RECORD_FIELDS
    )
    assert [(name.rpartition("/")[2], *fields) for name, _, *fields in actual] == [
        (f"{index:03d} día + 5%.csv", *record)
        for index, text in enumerate(texts)
        for record in read_with_python(text)
    ]


def test_assigns_file_ids_by_path_and_flags_records_with_extra_fields(spark, tmp_path):
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "later.csv").write_text(f"{HEADER}\n{RECORD};extra\n{RECORD}")
    # Intentionally invalid UTF-8.
    (tmp_path / "a.csv").write_bytes("ID_Registro\naño".encode("latin-1"))

    parsed_df = parse_records(read_folder(spark, str(tmp_path)))

    assert collect_sorted(
        well_formed(parsed_df), "file_id", "linea", "id_registro"
    ) == [
        (1, 1, "a\N{REPLACEMENT CHARACTER}o"),
        (2, 2, "F-1"),
    ]
    assert collect_sorted(
        get_malformed_records(parsed_df), "file_id", "linea", "record", "reason"
    ) == [(2, 1, f"{RECORD};extra", "too_many_fields")]


def test_cleaning_report_includes_files_without_records(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in {
        "a é": "",
        "b": HEADER,
        "c": f"{HEADER}\n{RECORD}\n{RECORD}",
    }.items():
        (tmp_path / "in" / f"{name}.csv").write_text(text)

    clean_files(read_folder(spark, f"{tmp_path}/in"), f"{tmp_path}/out", RULES)

    report_df = spark.read.parquet(f"{tmp_path}/out/report")
    assert collect_sorted(report_df, "file_id", "rows_in", "rows_out") == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 1),
    ]


def test_bare_quotes_parse_identically_in_split_and_whole_file_reads(
    spark, tmp_path, settings, monkeypatch
):
    settings("spark.sql.files.maxPartitionBytes", "700")
    settings("spark.sql.files.openCostInBytes", "0")
    texts = [make_csv_with_bare_quotes(count) for count in (0, 1, 2)]
    # Fuzz with random quotes, delimiters and line endings; some inputs end in an unclosed quote.
    rng = random.Random(1)
    tokens = [*'"";,xy\n\n', "\r\n", '""']
    fuzz_texts = ["".join(rng.choices(tokens, k=900)) for _ in range(8)]
    texts += [
        f"\nResena{';,'[n % 2]}Rating\n{body}\n" for n, body in enumerate(fuzz_texts)
    ]
    texts += [
        f'{HEADER}\n{RECORD}"\n' + f'{RECORD}""\n\n' * 40,
        '"Res\nena";Rating\n1,"2;3\n4";5',
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"{index:02d}.csv").write_bytes(text.encode())

    def read_records(max_whole_bytes: int) -> list[tuple]:
        monkeypatch.setattr(folders, "MAX_WHOLE_FILE_BYTES", max_whole_bytes)
        parsed_df = parse_records(read_folder(spark, str(tmp_path)))
        return collect_sorted(
            parsed_df, "file_id", "linea", "malformed", *RECORD_FIELDS
        )

    split_rows = read_records(0)
    assert split_rows == read_records(2**20)
    assert split_rows[:180] == [
        (file_id, record_number, None, *record)
        for file_id, text in enumerate(texts[:3], 1)
        for record_number, record in enumerate(read_with_python(text), 1)
    ]


def test_quoted_field_exceeding_max_record_size_raises(
    spark, tmp_path, settings, monkeypatch
):
    settings("spark.sql.files.maxPartitionBytes", "4000")
    monkeypatch.setattr(folders, "MAX_WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(folders, "MAX_RECORD_BYTES", 10_000)
    (tmp_path / "broken.csv").write_text(
        f'{HEADER}\n{RECORD}"\n' + f"{RECORD}\n" * 1_000 + '"'
    )
    with pytest.raises(folders.UnclosedQuoteError, match="broken.csv"):
        read_folder(spark, str(tmp_path))
