"""CLI commands for batch jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from starsift.cli.commands import (
    ENRICHER_ARGS,
    OUTPUT_ARG,
    TODAY_ARG,
    WAREHOUSE_ARG,
    CommandRegistry,
    argument,
    build_enricher,
    build_cleaning_rules,
)
from starsift.learning.ratings import RatingModel
from starsift.operators.constraints import require_valid_keys
from starsift.plans import clean as cleaning
from starsift.plans import enrich as enrichment
from starsift.plans import learn, maintain
from starsift.plans import load as loading
from starsift.plans import publish as publishing
from starsift.plans.end_to_end import run_pipeline
from starsift.reports.catalog import build_warehouse_reports
from starsift.reports.logbook import run_reports
from starsift.schemas import MODEL_OUTPUTS, STAGED_REVIEWS, enforce_schema
from starsift.sources import deliveries
from starsift.sources.exports import (
    has_lineage_columns,
    read_clean_records,
    write_spreadsheet_csv,
)
from starsift.sources.folders import read_folder
from starsift.sources.warehouse import Warehouse

COMMANDS = CommandRegistry()

RAW_FEED_ARG = argument("input", "Parquet feed of raw records")
DELIMITED_FILES_ARG = argument("input", "folder of delimited review files")
SKIP_VALIDATION_ARG = argument(
    "--skip-validation", "don't run the reports", action="store_true"
)


@COMMANDS.add(RAW_FEED_ARG, OUTPUT_ARG, TODAY_ARG)
def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean a feed of raw records and write semicolon-delimited files."""
    cleaning.clean_feed(
        spark.read.parquet(args.input), args.output, build_cleaning_rules(args)
    )


@COMMANDS.add(
    DELIMITED_FILES_ARG,
    OUTPUT_ARG,
    TODAY_ARG,
    argument(
        "--separately", "write one clean file per delivered file", action="store_true"
    ),
)
def clean_files(spark: SparkSession, args: Namespace) -> None:
    """Clean each input file independently."""
    records = read_folder(spark, args.input)
    cleaning.clean_files(
        records, args.output, build_cleaning_rules(args), args.separately
    )


@COMMANDS.add(argument("input", "folder that a cleaning job wrote"), OUTPUT_ARG)
def to_spreadsheet(spark: SparkSession, args: Namespace) -> None:
    """Export cleaned files as CSV with a byte order mark and only the ten review fields."""
    write_spreadsheet_csv(
        read_clean_records(spark, args.input), args.output, ["file_id", "linea"]
    )


@COMMANDS.add(DELIMITED_FILES_ARG, OUTPUT_ARG)
def profile_files(spark: SparkSession, args: Namespace) -> None:
    """Write a table profiling each input file's dialect, header errors and record structure."""
    deliveries.profile_files(read_folder(spark, args.input)).write.parquet(args.output)


@COMMANDS.add(
    argument("input", "folder with the four tables as <name>.parquet"), WAREHOUSE_ARG
)
def adopt(spark: SparkSession, args: Namespace) -> None:
    """Create a warehouse from an existing star schema without copying or modifying its data."""
    maintain.import_star(spark, args.input, args.warehouse)


@COMMANDS.add(
    argument("input", "the records to load"),
    WAREHOUSE_ARG,
    argument(
        "--format",
        "staged Parquet as one delivery (the default) or as several deliveries in order, "
        "uncleaned delimited files, or clean ones from a cleaning job or another tool",
        choices=("staged", "deliveries", "files", "clean"),
        default="staged",
    ),
    argument(
        "--strict", "refuse repeated or already stored review ids", action="store_true"
    ),
    SKIP_VALIDATION_ARG,
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Load new dates, products, users and reviews into the warehouse, creating it if needed."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.format == "files":
        loading.load_folder(args.input, warehouse, loading.DELIVERED_FILES, args.strict)
    elif args.format == "clean" and not has_lineage_columns(spark, args.input):
        loading.load_folder(
            args.input, warehouse, loading.TEN_COLUMN_FILES, args.strict
        )
    elif args.format == "clean":
        loading.load_clean_records(
            read_clean_records(spark, args.input), warehouse, args.strict
        )
    else:
        load_fn = (
            loading.backfill if args.format == "deliveries" else loading.load_delivery
        )
        load_fn(
            enforce_schema(spark.read.parquet(args.input), STAGED_REVIEWS),
            warehouse,
            strict=args.strict,
        )
    if not args.skip_validation:
        loading.validate_load(warehouse).require_success()


@COMMANDS.add(
    argument("input", "folder of headerless text with \\N for null"),
    WAREHOUSE_ARG,
    argument(
        "--skip-references", "accept keys that the dimensions lack", action="store_true"
    ),
)
def bulk_load(spark: SparkSession, args: Namespace) -> None:
    """Append facts with preassigned keys; reject the whole batch on any key violation."""
    maintain.bulk_load(
        Warehouse(spark, args.warehouse), args.input, not args.skip_references
    )


@COMMANDS.add(
    WAREHOUSE_ARG,
    *ENRICHER_ARGS,
    argument("--limit", "enrich only so many facts, lowest keys first", type=int),
    argument("--reprocess", "overwrite earlier results too", action="store_true"),
    SKIP_VALIDATION_ARG,
)
def enrich(spark: SparkSession, args: Namespace) -> None:
    """Add processed text, sentiment score and label to the pending reviews."""
    facts = Warehouse.open(spark, args.warehouse).facts
    enrichment.enrich_facts(
        facts, build_enricher(spark, args), args.limit, args.reprocess
    )
    if not args.skip_validation:
        enrichment.validate_enrichment(facts).require_success()


@COMMANDS.add(
    WAREHOUSE_ARG,
    *ENRICHER_ARGS,
    argument("--portions", "4 by default", type=int, default=4),
)
def enrich_backlog(spark: SparkSession, args: Namespace) -> None:
    """Label all unlabelled reviews, committing one batch at a time. Rerun to resume."""
    facts = Warehouse.open(spark, args.warehouse).facts
    enrichment.process_backlog(facts, build_enricher(spark, args), args.portions)


@COMMANDS.add(argument("input", "Parquet outputs of an outside model"), WAREHOUSE_ARG)
def merge_outputs(spark: SparkSession, args: Namespace) -> None:
    """Overwrite each review's enrichment with its latest model output."""
    outputs = enforce_schema(spark.read.parquet(args.input), MODEL_OUTPUTS)
    enrichment.merge_outputs(Warehouse.open(spark, args.warehouse).facts, outputs)


@COMMANDS.add(
    RAW_FEED_ARG,
    argument("clean", "folder for clean files"),
    WAREHOUSE_ARG,
    *ENRICHER_ARGS,
    TODAY_ARG,
)
def run_all(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline: clean, load, enrich and report."""
    raw = spark.read.parquet(args.input)
    warehouse = Warehouse(spark, args.warehouse)
    result = run_pipeline(
        raw,
        args.clean,
        warehouse,
        build_enricher(spark, args),
        build_cleaning_rules(args),
    )
    result.reports.require_success()


@COMMANDS.add(
    WAREHOUSE_ARG,
    argument("--categories", "count only the reviews of these categories", nargs="+"),
    argument(
        "--output", "new folder for the reports; the log then shows only their top"
    ),
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Report on volumes, ratings, prices, sentiment and the backlog."""
    star = Warehouse.open(spark, args.warehouse).star()
    run_reports(
        spark, build_warehouse_reports(star, args.categories), args.output
    ).require_success()


@COMMANDS.add(WAREHOUSE_ARG, TODAY_ARG)
def audit(spark: SparkSession, args: Namespace) -> None:
    """Audit the star schema's keys and values; fail on key or referential integrity violations."""
    warehouse = Warehouse.open(spark, args.warehouse)
    require_valid_keys(maintain.audit_warehouse(warehouse, build_cleaning_rules(args)))


@COMMANDS.add(WAREHOUSE_ARG)
def prune(spark: SparkSession, args: Namespace) -> None:
    """Delete products, users and dates that are not referenced by any review."""
    maintain.prune_dimensions(Warehouse.open(spark, args.warehouse))


@COMMANDS.add(
    WAREHOUSE_ARG, argument("--table", "the facts by default", default="fact_resenas")
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table, applying merged model outputs and compacting small files."""
    Warehouse(spark, args.warehouse).side_table(args.table).compact()


@COMMANDS.add(WAREHOUSE_ARG)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard's measure tables and the wide reviews table."""
    warehouse = Warehouse.open(spark, args.warehouse)
    publishing.refresh_dashboard(warehouse)
    publishing.publish_wide_reviews(warehouse)


@COMMANDS.add(WAREHOUSE_ARG, OUTPUT_ARG)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export all reviews as comma-delimited files in the source layout."""
    publishing.export_records(Warehouse.open(spark, args.warehouse), args.output)


@COMMANDS.add(
    WAREHOUSE_ARG,
    argument("url", "JDBC URL of the database"),
    argument("--replace", "replace the tables of an earlier copy", action="store_true"),
)
def copy_to_database(spark: SparkSession, args: Namespace) -> None:
    """Copy the star schema tables to a relational database."""
    warehouse = Warehouse.open(spark, args.warehouse)
    publishing.copy_to_database(warehouse, args.url, replace=args.replace)


@COMMANDS.add(WAREHOUSE_ARG, OUTPUT_ARG)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a sentiment model on star ratings and save it for use by 'enrich'."""
    RatingModel.train(Warehouse.open(spark, args.warehouse).facts.read()).save(
        args.output
    )


@COMMANDS.add(WAREHOUSE_ARG)
def learn_lexicon(spark: SparkSession, args: Namespace) -> None:
    """Learn a sentiment lexicon from star ratings and save it in the warehouse."""
    learn.publish_lexicon(Warehouse.open(spark, args.warehouse))


@COMMANDS.add(WAREHOUSE_ARG)
def learn_topics(spark: SparkSession, args: Namespace) -> None:
    """Learn topics per category and save their terms, review assignments and sentiment."""
    learn.publish_topics(Warehouse.open(spark, args.warehouse))
