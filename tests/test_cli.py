"""End-to-end tests for typical CLI workflows."""

import shutil
import sys
from types import ModuleType

import pytest

from starsift.cli import main
from starsift.plans.load import DELIVERED_FILES, count_rows
from starsift.sources.tables import table_path
from starsift.sources.warehouse import Warehouse
from starsift.streaming import feeds, star
from tests.odd_tables import HEADER, RECORD
from tests.rows import collect_sorted


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture
def folder(spark, tmp_path):
    return tmp_path / "warehouse"


@pytest.fixture
def adopted(folder, small_dir):
    assert run("adopt", small_dir, folder) == 0
    return folder


@pytest.fixture
def inbox(tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    return inbox


def test_files_are_cleaned_loaded_and_enriched(
    spark, small_dir, tmp_path, inbox, folder
):
    (inbox / "may.csv").write_text(
        f"{HEADER}\n{RECORD}\nF-2;PROD-F;USR-G;Olla;Cocina;-5;;9;;\n"
    )

    assert run("profile-files", inbox, tmp_path / "profile") == 0
    assert run("clean-files", inbox, tmp_path / "out") == 0
    assert run("load", tmp_path / "out" / "clean", folder, "--format", "clean") == 0
    assert run("load", inbox, folder, "--format", "files", "--strict") == 1
    assert run("to-spreadsheet", tmp_path / "out" / "clean", tmp_path / "sheet") == 0
    [sheet_path] = (tmp_path / "sheet").glob("*.csv")
    assert sheet_path.read_text().startswith(f"\N{BYTE ORDER MARK}{HEADER}\nF-1;")
    assert run("enrich", folder, small_dir, "--limit", 1, "--skip-validation") == 0

    facts_df = Warehouse.open(spark, str(folder)).facts.read()
    assert collect_sorted(
        facts_df, "id_registro_bk", "precio", "id_fecha", "sentimiento_etiqueta"
    ) == [
        ("F-1", 100, 20230201, "POS"),
        ("F-2", 100, 20230201, None),
    ]


def test_loading_external_clean_files_preserves_dates_lineage_and_rejects(
    spark, inbox, folder
):
    files = {
        "may.csv": ["A;P;U;Olla;Cocina;10.0;2023-01-05 12:00:00;4.5;buena;"],
        "june.csv": [
            "B;P;U;Olla;Cocina;;2023-01-06;;;",
            "C;P;U;Olla;Cocina;1e20;31/2/2023;4.5;;",
        ],
    }
    for name, records in files.items():
        (inbox / name).write_text("\n".join([HEADER, *records]), encoding="utf-8-sig")
        assert (
            run("load", inbox / name, folder, "--format", "clean", "--skip-validation")
            == 0
        )

    warehouse = Warehouse.open(spark, str(folder))
    facts_df = warehouse.facts.read()
    rejected_df = warehouse.side_table(DELIVERED_FILES.quarantine).read()
    assert collect_sorted(
        facts_df, "id_registro_bk", "id_fecha", "rating", "file_name"
    ) == [
        ("A", 20230105, 5, f"file:{inbox}/may.csv"),
        ("B", 20230106, None, f"file:{inbox}/june.csv"),
    ]
    assert len(set(collect_sorted(facts_df, "file_id"))) == 2
    raw_values = collect_sorted(rejected_df, "precio", "fecha_publicacion", "rating")
    assert raw_values == [("1e20", "31/2/2023", "4.5")]


def test_running_stages_separately_matches_run_all(spark, small_dir, tmp_path, folder):
    raw_path = table_path(small_dir, "raw_reviews")
    run_all_dir = tmp_path / "at once"

    assert run("clean", raw_path, tmp_path / "clean", "--today", "2025-01-01") == 0
    assert (
        run(
            "load", tmp_path / "clean", folder, "--format", "clean", "--skip-validation"
        )
        == 0
    )
    assert run("enrich-backlog", folder, small_dir, "--portions", 2) == 0
    assert (
        run(
            "run-all",
            raw_path,
            tmp_path / "runs",
            run_all_dir,
            small_dir,
            "--today",
            "2025-01-01",
        )
        == 0
    )

    for stepwise_df, run_all_df in zip(
        *(Warehouse.open(spark, str(path)).star() for path in (folder, run_all_dir))
    ):
        assert collect_sorted(stepwise_df.drop("fecha_carga")) == collect_sorted(
            run_all_df.drop("fecha_carga")
        )


def test_export_load_round_trip(spark, tmp_path, adopted):
    assert run("export", adopted, tmp_path / "export") == 0
    assert run("load", tmp_path / "export", tmp_path / "copy", "--format", "files") == 0

    original, copy = (
        Warehouse.open(spark, str(path)) for path in (adopted, tmp_path / "copy")
    )
    columns = ("id_registro_bk", "id_fecha", "precio", "rating")
    assert collect_sorted(copy.facts.read(), *columns) == collect_sorted(
        original.facts.read(), *columns
    )


def test_warehouse_maintenance_and_reporting_commands(spark, tmp_path, adopted):
    for command in ("audit", "prune", "compact", "publish"):
        assert run(command, adopted) == 0
    assert (
        run(
            "report",
            adopted,
            "--categories",
            "Cocina",
            "--output",
            tmp_path / "reports",
        )
        == 0
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/reports/categoria"), "categoria"
    ) == [("Cocina",)]

    date_dim = Warehouse.open(spark, str(adopted)).days
    date_dim.replace(date_dim.read().limit(1))
    assert run("audit", adopted) == 1


def test_models_are_trained_and_applied(spark, small_dir, tmp_path, adopted):
    assert run("learn-lexicon", adopted) == run("learn-topics", adopted) == 0
    assert run("train", adopted, tmp_path / "model") == 0
    assert (
        run(
            "enrich",
            adopted,
            tmp_path / "model",
            "--model-kind",
            "trained",
            "--reprocess",
        )
        == 0
    )
    assert run("merge-outputs", table_path(small_dir, "model_outputs"), adopted) == 0

    facts_df = Warehouse.open(spark, str(adopted)).facts.read()
    assert facts_df.filter("sentimiento_etiqueta IS NULL").count() == 0


def test_audit_fails_without_creating_missing_warehouse(folder):
    assert run("audit", folder) == 1
    assert not folder.exists()


@pytest.mark.parametrize(
    "command, source, target",
    [
        ("stream-clean", "raw_reviews", feeds.CLEANED),
        ("stream-dedupe", "raw_reviews", feeds.PASSED),
        ("stream-quality", "raw_reviews", feeds.DAILY_QUALITY),
        ("stream-enrich", "staged_reviews", star.ENRICHED),
        ("stream-merge", "model_outputs", star.APPLIED_OUTPUTS),
        ("stream-dashboard", "fact_resenas", star.MONTHLY_FIGURES),
    ],
)
def test_streams_process_input_files(
    spark, small_dir, inbox, adopted, command, source, target
):
    shutil.copy(table_path(small_dir, source), inbox)
    assert (
        run(
            command,
            inbox,
            adopted,
            *([small_dir] if command == "stream-enrich" else []),
        )
        == 0
    )
    assert Warehouse.open(spark, str(adopted)).side_table(target).read().count() > 0


def test_stream_load_applies_multiple_batches_in_order(
    spark, small_dir, tmp_path, inbox, folder
):
    staged_df = spark.read.parquet(table_path(small_dir, "staged_reviews")).filter(
        "lote <= 2"
    )
    staged_df.write.mode("append").parquet(str(inbox))

    assert run("stream-load", inbox, folder) == 0
    assert (
        run(
            "load",
            inbox,
            tmp_path / "batch",
            "--format=deliveries",
            "--skip-validation",
        )
        == 0
    )

    streamed, batch = (
        Warehouse.open(spark, str(path)) for path in (folder, tmp_path / "batch")
    )
    assert count_rows(streamed) == count_rows(batch)
    columns = ("id_producto_bk", "precio_base")
    assert collect_sorted(streamed.products.read(), *columns) == collect_sorted(
        batch.products.read(), *columns
    )


def test_bulk_loaded_facts_are_enriched_with_custom_python_model(
    spark, inbox, folder, monkeypatch
):
    module = ModuleType("own_model")
    module.load = lambda: lambda texts: [(text.lower(), 0.5) for text in texts]
    monkeypatch.setitem(sys.modules, "own_model", module)
    (inbox / "facts.csv").write_text(
        "1,R,1,1,\\N,9.90,5,Buena,\\N,2024-06-01 12:00:00.000000\n"
    )

    assert run("bulk-load", inbox, folder) == 1
    assert run("bulk-load", inbox, folder, "--skip-references") == 0
    assert (
        run(
            "enrich",
            folder,
            "own_model:load",
            "--model-kind=python",
            "--skip-validation",
        )
        == 0
    )

    facts_df = Warehouse.open(spark, str(folder)).facts.read()
    assert collect_sorted(facts_df, "comentario_procesado", "sentimiento_etiqueta") == [
        ("buena", "POS")
    ]


def test_restarted_stream_processes_only_new_files(spark, inbox, folder):
    for name in ("may.csv", "june.csv"):
        (inbox / name).write_text(f"{HEADER}\n{RECORD}\n")
        assert run("stream-files", inbox, folder) == 0
    assert Warehouse(spark, str(folder)).side_table(feeds.INGESTED).read().count() == 2
