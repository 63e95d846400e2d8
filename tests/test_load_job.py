import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from starsift.operators.constraints import ConstraintViolation, DuplicateReviews
from starsift.operators.sizing import estimate_size_bytes, is_small
from starsift.plans import load
from starsift.plans.load import count_rows, load_delivery
from starsift.queries.setting import PlannedStop, stop
from starsift.reports.logbook import ReportError, run_reports
from starsift.schemas import DIM_USUARIOS
from starsift.sources.exports import write_spreadsheet_csv
from starsift.sources.scratch import stage
from tests.rows import NOON, make_staged_df, collect_sorted


@pytest.fixture
def delivery(spark):
    return make_staged_df(
        spark,
        {
            "id_registro": " B ",
            "precio": Decimal(10),
            "rating": Decimal("2.5"),
            "resena": "buena",
        },
        {
            "id_registro": "B",
            "precio": Decimal(21),
            "id_usuario": "V",
            "resena": "editada",
        },
        {
            "id_registro": "A",
            "nombre_producto": "Otra",
            "fecha_publicacion": "2024-01-07 10:00:00",
        },
        {"id_usuario": "nan", "resena": "sin usuario"},
    )


@pytest.fixture
def broadcast_keys(monkeypatch) -> set[str]:
    """Collect the broadcast join keys from the plan of every Parquet write."""
    keys = set()
    original_write = DataFrameWriter.parquet

    def record_keys_and_write(writer: DataFrameWriter, path: str) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        keys.update(re.findall(r"BroadcastHashJoin \[[^#]*?(\w+)#", plan))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_keys_and_write)
    return keys


def make_reviews(ids: range) -> list[dict]:
    """Build synthetic reviews, each with a unique product and user."""
    return [
        {
            "id_registro": f"R{n}",
            "id_producto": f"P{n}",
            "id_usuario": f"U{n}",
            "resena": f"T{n}",
        }
        for n in ids
    ]


def test_load_creates_star_schema_and_is_idempotent(delivery, warehouse):
    first = load_delivery(delivery, warehouse)
    versions = [table.version for table in warehouse.star_tables().values()]
    second = load_delivery(delivery, warehouse.reopen())

    star = warehouse.reopen().star()
    assert collect_sorted(
        star.facts, "id_resena_sk", "id_registro_bk", "id_fecha", "rating"
    ) == [
        (1, "B", None, 3),
        (2, "A", 20240107, None),
    ]
    assert collect_sorted(star.facts, "resena_texto") == [(None,), ("buena",)]
    assert collect_sorted(star.products, "nombre_producto", "precio_base") == [
        ("Olla", Decimal("15.50"))
    ]
    assert first.inserted == count_rows(warehouse) and list(
        first.inserted.values()
    ) == [2, 1, 2, 1]
    assert (first.rejected["missing_key"], first.skipped) == (1, 1)
    assert (set(second.inserted.values()), second.skipped) == ({0}, 3)
    assert [
        table.version for table in warehouse.reopen().star_tables().values()
    ] == versions
    rejected_df = warehouse.side_table(load.STAGED.quarantine).read()
    assert collect_sorted(rejected_df, "resena", "reason") == [
        ("sin usuario", "missing_key")
    ]


def test_surrogate_keys_resume_from_metadata_unless_table_changed(
    spark, warehouse, monkeypatch
):
    def load_record(business_key: str) -> None:
        record = {
            "id_registro": business_key,
            "id_producto": business_key,
            "id_usuario": business_key,
        }
        load_delivery(make_staged_df(spark, record), warehouse.reopen())

    load_record("A")
    with monkeypatch.context() as no_scan_patch:
        no_scan_patch.setattr(load, "next_key", stop)
        load_record("B")
    warehouse.reopen().users.append(
        spark.createDataFrame([(7, "X", NOON)], DIM_USUARIOS)
    )
    load_record("C")

    keys = collect_sorted(
        warehouse.facts.read(), "id_resena_sk", "id_producto_sk", "id_usuario_sk"
    )
    assert keys == [(1, 1, 1), (2, 2, 2), (3, 3, 8)]


def test_load_does_not_broadcast_review_text_or_growing_tables(
    spark, warehouse, settings, broadcast_keys
):
    settings("spark.sql.autoBroadcastJoinThreshold", "40k")
    load_delivery(make_staged_df(spark, *make_reviews(range(1_000, 4_000))), warehouse)
    delivery_df = stage(
        make_staged_df(spark, *make_reviews(range(2_000, 5_000))).coalesce(1)
    )
    assert is_small(warehouse.users.read().select("id_usuario_bk"))
    broadcast_keys.clear()

    load_delivery(delivery_df, warehouse, load.STREAMED)

    assert broadcast_keys - {"_key_hash"} == {"fecha"}
    columns = "id_resena_sk", "id_producto_sk", "id_usuario_sk", "resena_texto"
    expected = [
        (key, key, key, f"T{n}") for key, n in enumerate(range(1_000, 5_000), 1)
    ]
    assert collect_sorted(warehouse.facts.read(), *columns) == expected


def test_reloading_files_does_not_broadcast_records_or_duplicate_rejects(
    delivery, warehouse, tmp_path, broadcast_keys
):
    input_dir = str(tmp_path / "files")
    write_spreadsheet_csv(delivery, input_dir, ["linea"])

    results = [
        load.load_folder(input_dir, warehouse, load.TEN_COLUMN_FILES) for _ in range(2)
    ]

    assert "fecha" in broadcast_keys and not broadcast_keys & {
        "file_id",
        "file_name",
        "linea",
    }
    assert [result.inserted["fact_resenas"] for result in results] == [2, 0]
    rejected_df = warehouse.side_table(load.TEN_COLUMN_FILES.quarantine).read()
    assert collect_sorted(rejected_df, "resena", "precio", "reason") == [
        ("sin usuario", None, "missing_key")
    ]


def test_dimension_size_estimate_reflects_file_size(spark, warehouse):
    warehouse.users.append(spark.createDataFrame([(7, "U", NOON)], DIM_USUARIOS))
    assert (
        estimate_size_bytes(warehouse.users.read()) > 0.9 * warehouse.users.sizes()[0]
    )


def test_loaded_rows_share_one_utc_timestamp(delivery, warehouse):
    load_delivery(delivery, warehouse)
    [(loaded_at,)] = {
        row for df in warehouse.star()[:3] for row in collect_sorted(df, "fecha_carga")
    }
    age = datetime.now(timezone.utc) - loaded_at.replace(tzinfo=timezone.utc)
    assert timedelta(0) < age < timedelta(minutes=30)


def test_restart_preserves_committed_surrogate_keys(delivery, warehouse):
    with pytest.raises(PlannedStop):
        load_delivery(delivery, warehouse, before_facts=stop)
    before_restart = warehouse.reopen().star()

    load_delivery(delivery, warehouse.reopen())

    after_restart = warehouse.reopen().star()
    assert (before_restart.facts.count(), after_restart.facts.count()) == (0, 2)
    assert (
        collect_sorted(after_restart.users)
        == collect_sorted(before_restart.users)
        != []
    )


def test_task_retries_do_not_lose_or_duplicate_rows(delivery, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    flaky_df = delivery.mapInArrow(fail_on_first_attempt, delivery.schema)

    result = load_delivery(flaky_df, warehouse)

    assert (
        list(result.inserted.values())
        == list(count_rows(warehouse).values())
        == [2, 1, 2, 1]
    )
    assert (result.rejected["missing_key"], result.skipped) == (1, 1)


def test_strict_load_fails_on_duplicates_before_writing(delivery, warehouse):
    with pytest.raises(
        DuplicateReviews, match="1 review ids .* such as 'B'"
    ) as exc_info:
        load_delivery(delivery, warehouse, strict=True)

    assert collect_sorted(exc_info.value.conflicts) == [("B", 2, 1, 2, False)]
    assert set(count_rows(warehouse.reopen()).values()) == {0}
    assert (
        load_delivery(delivery.filter("linea > 1"), warehouse, strict=True).skipped == 0
    )


def test_facts_with_unresolved_keys_are_never_published(delivery, warehouse):
    def truncate_users():
        warehouse.users.replace(warehouse.users.read().limit(0))

    with pytest.raises(ConstraintViolation, match="not_null_id_usuario_sk"):
        load_delivery(delivery, warehouse, before_facts=truncate_users)
    assert warehouse.reopen().facts.read().count() == 0


def test_duplicate_line_numbers_raise_constraint_violation(spark, warehouse):
    with pytest.raises(ConstraintViolation, match="unique_id_registro_bk"):
        load_delivery(
            make_staged_df(spark, {"resena": "buena"}, {"resena": "mala", "linea": 1}),
            warehouse,
        )


def test_duplicate_dimension_business_key_does_not_duplicate_facts(
    spark, delivery, warehouse
):
    warehouse.users.append(
        spark.createDataFrame([(7, "U", NOON), (4, "U", NOON)], DIM_USUARIOS)
    )

    load_delivery(delivery, warehouse)

    assert collect_sorted(warehouse.facts.read(), "id_usuario_sk") == [(4,), (4,)]
    assert (8, "V") in collect_sorted(
        warehouse.users.read(), "id_usuario_sk", "id_usuario_bk"
    )


def test_failing_report_does_not_block_other_reports(spark):
    reports = {
        "broken": lambda: spark.sql("SELECT 1 DIV 0"),
        "fine": lambda: spark.range(3),
    }

    outcome = run_reports(spark, reports)

    assert outcome.results["fine"].count() == 3 and list(outcome.failures) == ["broken"]
    with pytest.raises(ReportError, match="broken"):
        outcome.require_success()
