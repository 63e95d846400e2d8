"""Incremental load job: append a delivery's new dates, products, users and facts to the warehouse.

Each step inserts only missing rows and commits atomically, with dimensions written before facts.
The load is therefore idempotent and can be rerun after a failure at any point.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starsift.concurrency import run_concurrently
from starsift.functions.calendar import utc_timestamp_literal
from starsift.operators import admission
from starsift.operators.constraints import (
    audit_new_facts,
    require_new_review_ids,
    require_valid_keys,
)
from starsift.operators.dimensions import (
    PRODUCT_ATTRIBUTES,
    build_new_dates,
    build_new_products,
    build_new_users,
    next_key,
)
from starsift.operators.enrichment import Enricher
from starsift.operators.facts import build_facts, select_new_reviews
from starsift.operators.sizing import ensure_parallelism
from starsift.reports.logbook import ReportSet, run_reports
from starsift.reports.reviews import build_post_load_reports
from starsift.schemas import ENRICHMENT, MALFORMED_RECORDS, STAR_TABLES
from starsift.sources.deliveries import (
    get_malformed_records,
    parse_records,
    well_formed,
)
from starsift.sources.folders import read_folder
from starsift.sources.saved_table import Notes, VersionedTable
from starsift.sources.scratch import scratch_scope, stage, stage_partitions
from starsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MALFORMED = "malformed_records"

_REVIEW_COLUMNS = (
    *admission.BUSINESS_KEYS,
    "fecha",
    "precio",
    "rating",
    "anomaly_type",
)


@dataclass(frozen=True)
class SourceConfig:
    """Load configuration for one type of input.

    ``order`` lists the columns that identify and order records. ``lineage`` columns are stored
    with each fact. ``convert`` maps records to the staging schema. Rejected records are written
    to the ``quarantine`` side table in their original form.
    """

    quarantine: str
    order: Sequence[str] = ("linea",)
    lineage: Sequence[str] = ()
    convert: Callable[[DataFrame], DataFrame] = admission.as_staged


STAGED = SourceConfig("rejected_reviews")
STREAMED = SourceConfig("rejected_reviews", order=("lote", "linea"), lineage=("lote",))
DELIVERED_FILES = SourceConfig(
    "rejected_file_records",
    order=("file_id", "linea"),
    lineage=("file_id", "file_name"),
    convert=admission.stage_text_records,
)
TEN_COLUMN_FILES = replace(DELIVERED_FILES, convert=admission.stage_ten_column_records)
CLEANED = SourceConfig("rejected_clean_records", order=("file_id", "linea"))


@dataclass(frozen=True)
class LoadResult:
    """Row counts for a load: inserted per table, rejected per reason, and skipped as duplicates."""

    inserted: dict[str, int]
    rejected: dict[str, int]
    skipped: int


@dataclass
class _SurrogateKeySequence:
    """A table's next surrogate key, cached in metadata by loads and recomputed after other writes."""

    table: VersionedTable
    column: str

    @cached_property
    def value(self) -> int:
        cached_version, cached_key = self.table.notes.get(
            f"next {self.column}", (None, None)
        )
        is_current = cached_version == self.table.version.number
        return cached_key if is_current else next_key(self.table.read(), self.column)

    def notes_after(self, n_inserted: int) -> Notes:
        entry = [self.table.version.number + 1, self.value + n_inserted]
        return {f"next {self.column}": entry} if n_inserted else {}


def load_delivery(
    records: DataFrame,
    warehouse: Warehouse,
    source: SourceConfig = STAGED,
    strict: bool = False,
    before_facts: Callable[[], None] = lambda: None,
    enricher: Enricher | None = None,
) -> LoadResult:
    """Load staged records, skipping duplicate and already loaded review ids.

    With ``strict``, such ids raise ``DuplicateReviews`` before anything is written.
    ``before_facts`` is called after the dimensions are committed and can abort the load by raising.
    If an ``enricher`` is given, new facts are enriched before the write to avoid rewriting them.
    """
    staged = source.convert(records)
    existing_facts = warehouse.facts.read()
    order = source.order
    load_time = datetime.now(timezone.utc)
    if strict:
        require_new_review_ids(admission.get_valid_records(staged), existing_facts)
    with scratch_scope():
        accepted, rejects, validation_counts = _validate_and_stage(records, source)
        rejected_counts = {
            reason: validation_counts[reason] for reason in admission.REJECTION_REASONS
        }
        to_quarantine = rejects if any(rejected_counts.values()) else rejects.limit(0)
        candidates = accepted.drop(*PRODUCT_ATTRIBUTES)
        key = _SurrogateKeySequence(warehouse.facts, "id_resena_sk")
        steps = {
            "quarantine": lambda: quarantine_rejects(to_quarantine, warehouse, source),
            "reviews": lambda: select_new_reviews(
                candidates, existing_facts, order, key.value
            ),
            "dim_tiempo": lambda: save_dates(accepted, warehouse),
            "dim_productos": lambda: save_products(
                accepted, warehouse, load_time, order
            ),
            "dim_usuarios": lambda: save_users(accepted, warehouse, load_time),
        }
        results = run_concurrently(warehouse.spark, steps)
        before_facts()
        reviews = results["reviews"].select("*", _load_timestamp_column(load_time))
        results["fact_resenas"] = _save_facts(
            reviews, key, staged, warehouse, source, enricher
        )

    inserted_counts = {name: results[name] for name in STAR_TABLES}
    n_skipped = validation_counts["accepted"] - inserted_counts["fact_resenas"]
    n_read = sum(validation_counts.values())
    log.info(
        "Read %d; inserted %s; rejected %s; skipped %d",
        n_read,
        inserted_counts,
        rejected_counts,
        n_skipped,
    )
    return LoadResult(inserted_counts, rejected_counts, n_skipped)


def quarantine_rejects(
    staged: DataFrame, warehouse: Warehouse, source: SourceConfig = STAGED
) -> int:
    """Quarantine full rejected records with their reasons and return the number of new rows."""
    rejects = admission.rejected(staged, source.convert)
    return warehouse.side_table(source.quarantine, rejects.schema).append_missing(
        rejects
    )


def save_dates(accepted: DataFrame, warehouse: Warehouse) -> int:
    """Insert new publication dates and return the number of rows inserted."""
    return warehouse.days.append(build_new_dates(accepted, warehouse.days.read()))


def save_products(
    accepted: DataFrame,
    warehouse: Warehouse,
    load_time: datetime,
    order: Sequence[str] = STAGED.order,
) -> int:
    """Insert new products and return the number of rows inserted."""
    key = _SurrogateKeySequence(warehouse.products, "id_producto_sk")
    products = build_new_products(accepted, warehouse.products.read(), key.value, order)
    return warehouse.products.append(
        products.select("*", _load_timestamp_column(load_time)), key.notes_after
    )


def save_users(accepted: DataFrame, warehouse: Warehouse, load_time: datetime) -> int:
    """Insert new users and return the number of rows inserted."""
    key = _SurrogateKeySequence(warehouse.users, "id_usuario_sk")
    users = build_new_users(accepted, warehouse.users.read(), key.value)
    return warehouse.users.append(
        users.select("*", _load_timestamp_column(load_time)), key.notes_after
    )


def validate_load(warehouse: Warehouse) -> ReportSet:
    """Run the post-load reports against the stored star schema."""
    return run_reports(warehouse.spark, build_post_load_reports(warehouse.star()))


@scratch_scope()
def load_files(
    records: DataFrame,
    warehouse: Warehouse,
    source: SourceConfig = DELIVERED_FILES,
    strict: bool = False,
) -> LoadResult:
    """Load raw files in order, preserving missing values and anomalies.

    ``records`` come from ``split_records``. Each fact keeps its ``file_id`` and ``file_name``.
    """
    parsed = stage(parse_records(records))
    warehouse.side_table(MALFORMED, MALFORMED_RECORDS).append_missing(
        get_malformed_records(parsed)
    )
    return load_delivery(well_formed(parsed), warehouse, source, strict)


@scratch_scope()
def load_folder(
    folder: str,
    warehouse: Warehouse,
    source: SourceConfig = DELIVERED_FILES,
    strict: bool = False,
) -> LoadResult:
    """Load a single file, or all files under a folder in path order.

    A file's id is a hash of its path, so it is unique to the file and stable across runs.
    """
    records = read_folder(warehouse.spark, folder, numbered=False)
    return load_files(
        records, warehouse, replace(source, order=("file_name", "linea")), strict
    )


def load_clean_records(
    clean_records: DataFrame,
    warehouse: Warehouse,
    strict: bool = False,
    enricher: Enricher | None = None,
) -> LoadResult:
    """Load the cleaning job's output, passed directly or read back by ``read_clean_records``."""
    staged = admission.stage_clean_records(clean_records)
    return load_delivery(staged, warehouse, CLEANED, strict, enricher=enricher)


def split_deliveries(staged: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield the id and rows of each delivery, in ascending id order."""
    for (delivery_id,) in sorted(staged.select("lote").distinct().collect()):
        yield delivery_id, staged.filter(F.col("lote") == delivery_id)


def backfill(
    staged: DataFrame, warehouse: Warehouse, strict: bool = False
) -> dict[int, LoadResult]:
    """Load deliveries sequentially. The first one containing a product sets its base price."""
    totals, results = count_rows(warehouse), {}
    for delivery_id, delivery in split_deliveries(staged):
        results[delivery_id] = load_delivery(delivery, warehouse, strict=strict)
        totals = {
            name: total + results[delivery_id].inserted[name]
            for name, total in totals.items()
        }
        log.info(
            "Delivery %d inserted %s, making %s",
            delivery_id,
            results[delivery_id].inserted,
            totals,
        )
    return results


def count_rows(warehouse: Warehouse) -> dict[str, int]:
    """Return the row count of each table in the star schema."""
    count_tasks = {
        name: table.read().count for name, table in warehouse.star_tables().items()
    }
    return run_concurrently(warehouse.spark, count_tasks)


def _validate_and_stage(
    records: DataFrame, source: SourceConfig
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Stage accepted records without review text and rejects in full, and count each outcome."""
    reason = F.col("reason")
    observation = Observation()
    reason_counts = [
        F.count_if(reason == name).alias(name) for name in admission.REJECTION_REASONS
    ]
    columns = [*source.order, *_REVIEW_COLUMNS, *PRODUCT_ATTRIBUTES]
    validated = (
        admission.convert_and_validate(records, source.convert)
        .select(*columns, "_delivered", reason)
        .observe(
            observation, F.count_if(reason.isNull()).alias("accepted"), *reason_counts
        )
    )
    partition = F.when(reason.isNull(), "accepted").otherwise("rejected")
    accepted, rejects = stage_partitions(
        validated, partition, accepted=columns, rejected=["_delivered"]
    )
    return accepted, rejects.select("_delivered.*"), observation.get


def _save_facts(
    reviews: DataFrame,
    key: _SurrogateKeySequence,
    staged: DataFrame,
    warehouse: Warehouse,
    source: SourceConfig,
    enricher: Enricher | None,
) -> int:
    star = warehouse.star()
    warehouse.facts.add_columns(staged.schema[name] for name in source.lineage)
    facts = build_facts(reviews, staged, star, source.order, source.lineage)
    if enricher:
        warehouse.facts.add_columns(ENRICHMENT)
        facts = enricher(
            ensure_parallelism(facts, like=reviews), "resena_texto", "id_resena_sk"
        )
    return warehouse.facts.append(
        facts,
        key.notes_after,
        lambda written_df: require_valid_keys(audit_new_facts(written_df, star)),
    )


def _load_timestamp_column(load_time: datetime) -> Column:
    return utc_timestamp_literal(load_time).alias("fecha_carga")
