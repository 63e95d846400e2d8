"""CLI commands for streaming jobs. Each watches a folder and resumes from its checkpoint."""

from argparse import Namespace

from pyspark.sql import SparkSession

from starsift.cli.commands import (
    ENRICHER_ARGS,
    TODAY_ARG,
    WAREHOUSE_ARG,
    CommandRegistry,
    argument,
    build_enricher,
    build_cleaning_rules,
)
from starsift.operators.imputation import compute_warehouse_medians
from starsift.schemas import FACT_RESENAS, MODEL_OUTPUTS, RAW_REVIEWS, STAGED_REVIEWS
from starsift.sources.warehouse import Warehouse
from starsift.streaming import feeds, star
from starsift.streaming.batches import StreamRun, read_table_stream

COMMANDS = CommandRegistry()

STREAM_ARGS = (
    argument("inbox", "folder in which the input lands"),
    WAREHOUSE_ARG,
    argument("--interval", "keep running, with a batch this often, such as '1 minute'"),
)


def _build_stream_target(
    spark: SparkSession, args: Namespace
) -> tuple[Warehouse, StreamRun]:
    """Return the warehouse and stream settings, checkpointing in the warehouse to stay in sync."""
    stream_run = StreamRun(f"{args.warehouse}/_progress/{args.command}", args.interval)
    return Warehouse(spark, args.warehouse), stream_run


@COMMANDS.add(*STREAM_ARGS)
def stream_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest delimited review files as they arrive."""
    feeds.ingest_files(
        args.inbox, *_build_stream_target(spark, args)
    ).awaitTermination()


@COMMANDS.add(*STREAM_ARGS, TODAY_ARG)
def stream_clean(spark: SparkSession, args: Namespace) -> None:
    """Clean raw records as they arrive, imputing prices from warehouse medians."""
    raw, (warehouse, stream_run) = read_table_stream(
        spark, args.inbox, RAW_REVIEWS
    ), _build_stream_target(spark, args)
    median_prices = compute_warehouse_medians(
        warehouse.facts.read(), warehouse.products.read()
    )
    feeds.clean_stream(
        raw, median_prices, build_cleaning_rules(args), warehouse, stream_run
    ).awaitTermination()


@COMMANDS.add(*STREAM_ARGS)
def stream_dedupe(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate by review id, dropping duplicates for seven days after an id is emitted."""
    raw = read_table_stream(spark, args.inbox, RAW_REVIEWS)
    feeds.suppress_redeliveries(
        raw, *_build_stream_target(spark, args)
    ).awaitTermination()


@COMMANDS.add(*STREAM_ARGS)
def stream_quality(spark: SparkSession, args: Namespace) -> None:
    """Count cleaning rule violations per arrival date."""
    raw = read_table_stream(spark, args.inbox, RAW_REVIEWS)
    feeds.monitor_quality(raw, *_build_stream_target(spark, args)).awaitTermination()


@COMMANDS.add(*STREAM_ARGS)
def stream_load(spark: SparkSession, args: Namespace) -> None:
    """Load staged deliveries into the star schema as they arrive."""
    staged = read_table_stream(spark, args.inbox, STAGED_REVIEWS)
    star.load_stream(staged, *_build_stream_target(spark, args)).awaitTermination()


@COMMANDS.add(*STREAM_ARGS, *ENRICHER_ARGS)
def stream_enrich(spark: SparkSession, args: Namespace) -> None:
    """Add processed text, sentiment score and label to staged reviews as they arrive."""
    staged = read_table_stream(spark, args.inbox, STAGED_REVIEWS)
    star.enrich_stream(
        staged, build_enricher(spark, args), *_build_stream_target(spark, args)
    ).awaitTermination()


@COMMANDS.add(*STREAM_ARGS)
def stream_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge external model outputs into the fact table as they arrive."""
    outputs = read_table_stream(spark, args.inbox, MODEL_OUTPUTS)
    star.merge_output_stream(
        outputs, *_build_stream_target(spark, args)
    ).awaitTermination()


@COMMANDS.add(*STREAM_ARGS)
def stream_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Update monthly metrics per category as facts arrive."""
    facts = read_table_stream(spark, args.inbox, FACT_RESENAS)
    star.track_months(facts, *_build_stream_target(spark, args)).awaitTermination()
