from decimal import Decimal

import pytest

from starsift.operators.enrichment import python_model_enricher
from starsift.plans import enrich
from starsift.plans.end_to_end import run_pipeline
from starsift.plans.enrich import (
    enrich_facts,
    merge_outputs,
    load_dictionary_enricher,
    process_backlog,
)
from starsift.queries.setting import PlannedStop, stop, create_working_copy
from starsift.schemas import ENRICHMENT, FACT_RESENAS, LOADED_FACTS, MODEL_OUTPUTS
from starsift.sources.saved_table import VersionedTable
from starsift.sources.tables import read_table
from starsift.sources.warehouse import Warehouse
from tests.rows import RULES, facts, collect_sorted


@pytest.fixture(scope="module")
def enricher(spark, small_dir):
    return load_dictionary_enricher(spark, small_dir)


@pytest.fixture
def stored(spark, odd_dir) -> VersionedTable:
    return create_working_copy(spark, odd_dir).facts


@pytest.mark.parametrize("job", ["pending", "reprocess", "merge"])
def test_job_is_idempotent_and_updates_only_enrichment(
    spark, odd_dir, stored, enricher, job
):
    def run_job():
        if job == "merge":
            merge_outputs(stored, read_table(spark, odd_dir, "model_outputs"))
        else:
            enrich_facts(stored, enricher, reprocess=job == "reprocess")
        return stored.read()

    before_df = stored.read()
    first_run_df = run_job()
    second_run_df = run_job()

    assert collect_sorted(first_run_df, *LOADED_FACTS.names) == collect_sorted(
        before_df, *LOADED_FACTS.names
    )
    assert (
        collect_sorted(before_df)
        != collect_sorted(first_run_df)
        == collect_sorted(second_run_df)
    )


def test_sparse_merge_avoids_write_amplification(
    spark, medium_dir, tmp_path, monkeypatch
):
    table = Warehouse(spark, str(tmp_path), start_from=medium_dir).facts
    keys = [key for (key,) in collect_sorted(table.read(), "id_resena_sk")[::40][:100]]
    outputs = [(1, key, "nuevo", Decimal(1), "POS") for key in keys]
    outputs = spark.createDataFrame(outputs, MODEL_OUTPUTS)

    assert merge_outputs(table, outputs) == 100

    written_files = list(tmp_path.rglob("*.parquet"))
    assert (
        sum(path.stat().st_size for path in written_files)
        < 5_000
        < table.sizes()[0] / 50
    )
    assert "resena_texto" not in spark.read.parquet(*map(str, written_files)).columns
    merged_rows = collect_sorted(table.read())
    assert [row[0] for row in merged_rows if "nuevo" in row] == keys

    monkeypatch.setattr(enrich, "MIN_BYTES_TO_FOLD", 0)
    monkeypatch.setattr(enrich, "MAX_PATCH_SHARE", 0.001)
    merge_outputs(table, outputs)
    assert table.sizes()[1] == 0 and collect_sorted(table.read()) == merged_rows


def test_adds_missing_columns_and_skips_no_op_writes(spark, tmp_path, enricher):
    table = VersionedTable(spark, str(tmp_path), LOADED_FACTS)
    table.append(facts(spark, {"resena_texto": "Una olla muy buena"}))

    assert enrich_facts(table, enricher) == 1
    version = table.version
    assert enrich_facts(table, enricher) == 0
    assert enrich_facts(table, enricher, limit=5) == 0

    assert table.version == version and table.read().columns == FACT_RESENAS.names
    assert collect_sorted(table.read(), "sentimiento_etiqueta") == [("POS",)]


def test_repeated_runs_eventually_rewrite_only_pending_facts(stored, enricher):
    for _ in range(3):
        version = stored.version.number
        updated_count = enrich_facts(stored, enricher)
    assert 0 < updated_count == stored.read_written_since(version).count()


def test_interrupted_batch_is_not_committed_and_backlog_resumes(
    spark, warehouse, enricher
):
    def fail_on_second_batch(batch_number, written):
        if batch_number == 2:
            raise PlannedStop

    reviews = [{"sentimiento_etiqueta": "NEG", "resena_texto": "buena"}, *[{}] * 8]
    warehouse.facts.append(facts(spark, *reviews))
    with pytest.raises(PlannedStop):
        process_backlog(warehouse.facts, enricher, audit=fail_on_second_batch)
    table = warehouse.reopen().facts
    assert table.read().filter("sentimiento_etiqueta IS NULL").count() == 6
    table.append(facts(spark, {}, first_key=10))

    assert process_backlog(table, enricher) == [2, 2, 3]
    assert collect_sorted(table.read(), "sentimiento_etiqueta") == [
        ("NEG",),
        *[("NEU",)] * 9,
    ]
    assert process_backlog(table, enricher) == []


def test_custom_model_does_not_receive_blank_text(spark, warehouse):
    def load_model():
        return lambda texts: [
            (t.split()[0].lower().strip("."), len(t) / -30) for t in texts
        ]

    texts = ["MALA olla", "...", " ", None]
    warehouse.facts.append(facts(spark, *({"resena_texto": text} for text in texts)))

    enrich_facts(warehouse.facts, python_model_enricher(load_model))

    assert collect_sorted(
        warehouse.facts.read(), "id_resena_sk", *ENRICHMENT.names
    ) == [
        (1, "mala", Decimal("-0.3"), "NEG"),
        (2, None, Decimal("-0.1"), "NEG"),
        (3, None, 0, "NEU"),
        (4, None, 0, "NEU"),
    ]


def test_resumed_pipeline_matches_uninterrupted_run(
    spark, small_dir, tmp_path, enricher
):
    def run_and_collect(name: str, model) -> list:
        warehouse = Warehouse(spark, str(tmp_path / name))
        raw_df = read_table(spark, small_dir, "raw_reviews")
        run_pipeline(
            raw_df, f"{tmp_path}/clean", warehouse, model, RULES
        ).reports.require_success()
        return [collect_sorted(df.drop("fecha_carga")) for df in warehouse.star()]

    with pytest.raises(PlannedStop):
        run_and_collect("stopped", stop)
    assert run_and_collect("stopped", enricher) == run_and_collect(
        "undisturbed", enricher
    )
