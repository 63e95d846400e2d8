"""Test streaming jobs across restarts and replayed micro-batches."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from starsift.operators.imputation import compute_warehouse_medians
from starsift.plans.enrich import load_dictionary_enricher
from starsift.plans.load import MALFORMED
from starsift.queries.setting import stop, create_working_copy
from starsift.schemas import MODEL_OUTPUTS
from starsift.sources import folders
from starsift.streaming import feeds, star
from starsift.streaming.batches import StreamRun, read_table_stream
from tests.odd_tables import HEADER, RECORD, make_csv_with_bare_quotes
from tests.rows import NOON, RULES, facts, make_raw_df, make_staged_df, collect_sorted


@pytest.fixture
def warehouse(spark, small_dir):
    return create_working_copy(spark, small_dir)


@pytest.fixture
def run_with_a_crash(warehouse, tmp_path):
    """Run a stream that fails between a batch write and its checkpoint commit, then restart it."""

    def run_job(job):
        run_config = StreamRun(str(tmp_path / "progress"))
        with pytest.raises(StreamingQueryException, match="PlannedStop"):
            job(
                warehouse=warehouse, run=replace(run_config, after_batch=stop)
            ).awaitTermination()
        job(warehouse=warehouse, run=run_config).awaitTermination()

    return run_job


@pytest.fixture
def deliver(spark, tmp_path, run_with_a_crash):
    """Write each batch to the input directory and have the job process it, then replay it."""

    def process_batches(job, *batches):
        for batch_df in batches:
            batch_df.write.mode("append").parquet(f"{tmp_path}/inbox")
            run_with_a_crash(
                partial(
                    job, read_table_stream(spark, f"{tmp_path}/inbox", batch_df.schema)
                )
            )

    return process_batches


@pytest.mark.parametrize("max_whole_bytes", [2**20, 0], ids=["whole", "in splits"])
def test_each_file_is_ingested_once_even_with_identical_content(
    warehouse, tmp_path, run_with_a_crash, monkeypatch, max_whole_bytes
):
    monkeypatch.setattr(folders, "MAX_WHOLE_FILE_BYTES", max_whole_bytes)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for filename in ("first [1].csv", "second.csv"):
        (input_dir / filename).write_text(
            f"{HEADER}\n{RECORD}\n{RECORD}\n{RECORD};extra"
        )
        run_with_a_crash(partial(feeds.ingest_files, str(input_dir)))

    assert warehouse.side_table(feeds.INGESTED).read().count() == 4
    assert warehouse.side_table(MALFORMED).read().count() == 2


def test_large_file_with_bare_quotes_loses_no_records(
    warehouse, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(folders, "MAX_WHOLE_FILE_BYTES", 0)
    settings("spark.sql.files.maxPartitionBytes", "2000")
    input_dir = tmp_path / "inbox"
    run_config = StreamRun(str(tmp_path / "progress"))
    input_dir.mkdir()
    for quote_count in (0, 1, 2):
        (input_dir / f"{quote_count}.csv").write_text(
            make_csv_with_bare_quotes(quote_count)
        )

    feeds.ingest_files(str(input_dir), warehouse, run_config).awaitTermination()

    ingested_df = warehouse.side_table(feeds.INGESTED).read()
    assert collect_sorted(ingested_df, "linea") == [
        (line_number,) for line_number in range(1, 61) for _ in range(3)
    ]
    assert collect_sorted(
        ingested_df.filter("nombre_producto LIKE 'TV%'"), "linea"
    ) == [(8,), (8,), (45,)]


def test_late_duplicate_is_dropped_after_batch_replay(spark, warehouse, deliver):
    median_prices = compute_warehouse_medians(
        warehouse.facts.read(), warehouse.products.read()
    )
    late_duplicate = {
        "id_registro": "R1",
        "rating": "4.0",
        "recibido": NOON + timedelta(days=900),
    }

    deliver(
        partial(feeds.clean_stream, prices=median_prices, rules=RULES),
        make_raw_df(spark, {"rating": "4"}),
        make_raw_df(spark, late_duplicate, {"rating": "9"}),
    )

    cleaned_df = warehouse.side_table(feeds.CLEANED).read()
    assert collect_sorted(cleaned_df, "id_registro", "rating") == [
        ("R1", 4.0),
        ("R2", 3.0),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_ids_are_deduplicated_across_batches_until_state_expires(
    spark, warehouse, deliver
):
    def make_batch(*days_and_ids):
        rows = [(day, key, NOON + timedelta(days=day)) for day, key in days_and_ids]
        return make_raw_df(
            spark,
            *(dict(zip(("linea", "id_registro", "recibido"), row)) for row in rows),
        )

    deliver(
        feeds.suppress_redeliveries,
        make_batch((0, "a"), (1, "b")),
        make_batch((6, "a"), (9, "a")),
    )

    output_table = warehouse.side_table(feeds.PASSED)
    state_df = feeds.read_dedup_state(output_table)
    assert collect_sorted(output_table.read(), "linea") == [(0,), (1,), (9,)]
    assert collect_sorted(state_df, "linea") == [(9,)]
    assert set(state_df.inputFiles()).isdisjoint(
        output_table.read(version=1).inputFiles()
    )
    assert spark.read.parquet(f"{output_table.folder}/data/*").count() == 3


def test_deduplication_of_tied_timestamps_ignores_batch_boundaries(
    spark, warehouse, deliver
):
    def make_batch(day_offset: int, **line_by_id: int):
        received_at = NOON + timedelta(days=day_offset)
        rows = [
            {"id_registro": key, "linea": line, "recibido": received_at}
            for key, line in line_by_id.items()
        ]
        return make_raw_df(spark, *rows)

    tied_batches = make_batch(0, a=1, b=12, c=23), make_batch(0, a=2, b=11, c=21)
    window_end_batches = make_batch(0, c=22).union(make_batch(7, d=30)), make_batch(
        7, a=0
    )
    deliver(feeds.suppress_redeliveries, *tied_batches, *window_end_batches)

    assert collect_sorted(warehouse.side_table(feeds.PASSED).read(), "linea") == [
        (1,),
        (11,),
        (21,),
        (30,),
    ]


def test_daily_counts_include_late_rows_once(spark, warehouse, deliver):
    next_year_row = {"recibido": NOON + timedelta(days=365)}
    deliver(
        feeds.monitor_quality,
        make_raw_df(spark, {}, next_year_row),
        make_raw_df(spark, {"precio": "-1"}),
    )

    counts_df = warehouse.side_table(feeds.DAILY_QUALITY).read()
    assert collect_sorted(counts_df, "n_rows", "n_negative_price") == [(1, 0), (2, 1)]


def test_reviews_are_enriched_once(spark, small_dir, warehouse, deliver):
    job = partial(
        star.enrich_stream, enricher=load_dictionary_enricher(spark, small_dir)
    )
    deliver(job, make_staged_df(spark, {"resena": "muy buena"}, {}))

    enriched_df = warehouse.side_table(star.ENRICHED).read()
    assert collect_sorted(enriched_df, "linea", "sentimiento_etiqueta") == [
        (1, "POS"),
        (2, "NEU"),
    ]


def test_stale_model_output_does_not_overwrite_newer_output(spark, warehouse, deliver):
    def make_model_outputs(*rows):
        score_and_label = (Decimal("0.5"), "POS")
        return spark.createDataFrame(
            [(*row, *score_and_label) for row in rows], MODEL_OUTPUTS
        )

    first_df = make_model_outputs((5, 1, "nuevo"), (6, 2, "viejo"))
    second_df = make_model_outputs((4, 1, "viejo"), (7, 2, ""))
    deliver(star.merge_output_stream, first_df, second_df)

    merged_df = warehouse.reopen().facts.read().filter("id_resena_sk <= 2")
    assert collect_sorted(merged_df, "id_resena_sk", "comentario_procesado") == [
        (1, "nuevo"),
        (2, None),
    ]


def test_monthly_averages_include_each_batch_once(spark, warehouse, deliver):
    def make_batch(*ratings):
        return facts(
            spark, *({"id_fecha": 20230105, "rating": rating} for rating in ratings)
        )

    deliver(star.track_months, make_batch(1, 2), make_batch(5, None))

    metrics_df = warehouse.side_table(star.MONTHLY_FIGURES).read()
    assert collect_sorted(metrics_df, "mes", "total_resenas", "rating_promedio") == [
        (1, 4, Decimal("2.67"))
    ]


def test_stream_with_trigger_interval_keeps_running(warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    run_config = StreamRun(str(tmp_path / "progress"), "200 milliseconds")
    input_dir.mkdir()
    query = feeds.ingest_files(str(input_dir), warehouse, run_config)
    try:
        for file_count in (1, 2):
            (tmp_path / "upload").write_text(f"{HEADER}\n{RECORD}\n")
            (tmp_path / "upload").rename(input_dir / f"{file_count}.csv")
            # The first call may return after a directory listing that began before the file landed.
            query.processAllAvailable()
            query.processAllAvailable()
            assert warehouse.side_table(feeds.INGESTED).read().count() == file_count
    finally:
        query.stop()
