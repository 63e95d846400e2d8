"""Queries that replay the stored tables through the streaming jobs, restarting between batches."""

from collections.abc import Callable, Iterable
from contextlib import suppress
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starsift.operators.imputation import compute_warehouse_medians
from starsift.plans.enrich import load_dictionary_enricher
from starsift.plans.load import split_deliveries
from starsift.queries.loading import read_added_facts
from starsift.queries.setting import RULES, stop, create_working_copy
from starsift.reports.dashboard import FINEST_GRAIN
from starsift.schemas import (
    ENRICHMENT,
    FACT_RESENAS,
    MODEL_OUTPUTS,
    RAW_REVIEWS,
    RECORD_FIELDS,
    STAGED_REVIEWS,
)
from starsift.sources.scratch import create_scratch_folder, scratch_scope
from starsift.sources.tables import read_table, read_tables
from starsift.sources.warehouse import Warehouse
from starsift.streaming import feeds, replay, star
from starsift.streaming.batches import StreamRun


def _replay_batches(
    warehouse: Warehouse,
    batches: Iterable[DataFrame],
    schema: StructType,
    job: Callable[..., StreamingQuery],
) -> Warehouse:
    """Run a streaming job over the batches with an explicit schema and return the warehouse."""
    start_query = partial(
        job, warehouse=warehouse, run=StreamRun(f"{warehouse.folder}/_progress")
    )
    with scratch_scope():
        replay.replay_rows(
            batches,
            schema,
            create_scratch_folder(warehouse.spark, "inbox"),
            start_query,
        )
    return warehouse.reopen()


def stream_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived files as they land in a directory and return the ingested records."""
    stream_dir = create_scratch_folder(spark, "stream")
    warehouse = create_working_copy(spark, data_dir)
    input_dir = f"{stream_dir}/inbox"
    run = StreamRun(f"{stream_dir}/progress")
    batches = replay.split_into_batches(
        read_table(spark, data_dir, "review_files"), "file_id", waves=3
    )
    job = partial(
        feeds.ingest_files, input_dir, warehouse, run, replay.replayed_file_id
    )
    replay.replay_files(batches, input_dir, job)
    return warehouse.side_table(feeds.INGESTED).read().select("file_id", *RECORD_FIELDS)


def stream_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw records as they arrive, imputing missing prices from the warehouse medians."""
    median_prices = compute_warehouse_medians(
        *read_tables(spark, data_dir, "fact_resenas", "dim_productos")
    )
    batches = replay.split_into_batches(
        read_table(spark, data_dir, "raw_reviews"), "linea"
    )
    job = partial(feeds.clean_stream, prices=median_prices, rules=RULES)
    warehouse = _replay_batches(
        create_working_copy(spark, data_dir), batches, RAW_REVIEWS, job
    )
    return warehouse.side_table(feeds.CLEANED).read()


def stream_dedupe_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate review ids, dropping redeliveries for seven days after an id is emitted."""
    arrivals = read_table(spark, data_dir, "raw_reviews").select(
        "linea", "recibido", "id_registro"
    )
    batches = replay.split_into_batches_by_time(arrivals, "recibido")
    job = feeds.suppress_redeliveries
    warehouse = _replay_batches(
        create_working_copy(spark, data_dir), batches, RAW_REVIEWS, job
    )
    return warehouse.side_table(feeds.PASSED).read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaning rule violations per arrival date as the raw records stream in."""
    batches = replay.split_into_batches(
        read_table(spark, data_dir, "raw_reviews"), "linea"
    )
    warehouse = _replay_batches(
        create_working_copy(spark, data_dir),
        batches,
        RAW_REVIEWS,
        feeds.monitor_quality,
    )
    return warehouse.side_table(feeds.DAILY_QUALITY).read()


def stream_load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one delivery per micro-batch and return the inserted facts.

    A failure is injected after the first batch is written but before it is committed to the
    checkpoint, so the restarted stream reprocesses that batch.
    """
    staged = read_table(spark, data_dir, "staged_reviews")
    deliveries = [df for _, df in split_deliveries(staged)]
    empty_batches = [staged.limit(0)]
    stream_dir = create_scratch_folder(spark, "stream")
    warehouse = create_working_copy(spark, data_dir)

    def load_batches(batches: list[DataFrame], run: StreamRun) -> None:
        job = partial(star.load_stream, warehouse=warehouse, run=run)
        replay.replay_rows(
            batches or empty_batches, STAGED_REVIEWS, f"{stream_dir}/inbox", job
        )

    # Any failure other than the injected one is raised again when the batch is replayed.
    with suppress(StreamingQueryException):
        load_batches(
            deliveries[:1], StreamRun(f"{stream_dir}/progress", after_batch=stop)
        )
    load_batches(deliveries[1:], StreamRun(f"{stream_dir}/progress"))
    review_cols = ("id_registro_bk", "id_resena_sk", "lote")
    product_cols = ("id_producto_bk", "categoria")
    return read_added_facts(
        warehouse.reopen(), *review_cols, *product_cols, "id_usuario_bk", "fecha"
    )


def stream_enrich_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add processed text, sentiment score and label to the staged reviews as they arrive."""
    batches = replay.split_into_batches(
        read_table(spark, data_dir, "staged_reviews"), "linea"
    )
    job = partial(
        star.enrich_stream, enricher=load_dictionary_enricher(spark, data_dir)
    )
    warehouse = _replay_batches(
        create_working_copy(spark, data_dir), batches, STAGED_REVIEWS, job
    )
    return (
        warehouse.side_table(star.ENRICHED)
        .read()
        .select("linea", "resena", *ENRICHMENT.names)
    )


def stream_merge_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge out-of-order model outputs and return the facts they were applied to."""
    batches = replay.split_into_batches(
        read_table(spark, data_dir, "model_outputs"), "seq"
    )
    working_copy = create_working_copy(spark, data_dir)
    warehouse = _replay_batches(
        working_copy, batches, MODEL_OUTPUTS, star.merge_output_stream
    )
    applied_seqs = star.get_applied_seqs(
        warehouse.side_table(star.APPLIED_OUTPUTS).read()
    )
    enrichment = warehouse.facts.read().select("id_resena_sk", *ENRICHMENT.names)
    return applied_seqs.join(enrichment, "id_resena_sk")


def stream_monthly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update counts, ratings and sentiment per category and month as facts arrive."""
    batches = replay.split_into_batches(
        read_table(spark, data_dir, "fact_resenas"), "id_resena_sk"
    )
    warehouse = _replay_batches(
        create_working_copy(spark, data_dir), batches, FACT_RESENAS, star.track_months
    )
    measure_cols = (
        "total_resenas",
        "n_labelled",
        "n_pos",
        "rating_promedio",
        "score_promedio",
    )
    return (
        warehouse.side_table(star.MONTHLY_FIGURES)
        .read()
        .select(*FINEST_GRAIN, *measure_cols)
    )
