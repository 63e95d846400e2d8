"""Enrichment job: add processed text, score and label to facts, leaving other columns unchanged."""

import logging
import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.dictionary import (
    build_lemma_dictionary,
    build_sentiment_dictionary,
)
from starsift.operators.enrichment import (
    Enricher,
    dictionary_enricher,
    enrich_where,
    get_latest_outputs,
)
from starsift.operators.ordering import get_cutoff_key, compute_batch_boundaries
from starsift.reports.logbook import ReportSet, run_reports
from starsift.reports.sentiment import build_post_enrichment_reports
from starsift.schemas import ENRICHMENT
from starsift.sources.saved_table import Audit, Notes, VersionedTable
from starsift.sources.scratch import scratch_scope, stage
from starsift.sources.tables import read_tables

log = logging.getLogger(__name__)

KEY = "id_resena_sk"
BACKLOG_METADATA_KEY = "backlog"
# Compact the fact table once its patches exceed both this fraction of its size and a minimum size.
# This keeps the amortized write amplification of a merge constant.
MAX_PATCH_SHARE, MIN_BYTES_TO_FOLD = 0.1, 2**23


def load_dictionary_enricher(spark: SparkSession, folder: str) -> Enricher:
    """Build an enricher from the lemma, stopword, lexicon and modifier tables in ``folder``."""
    return dictionary_enricher(
        build_lemma_dictionary(*read_tables(spark, folder, "lemmas", "stopwords")),
        build_sentiment_dictionary(*read_tables(spark, folder, "lexicon", "modifiers")),
    )


def enrich_facts(
    facts: VersionedTable,
    enricher: Enricher,
    limit: int | None = None,
    reprocess: bool = False,
) -> int:
    """Enrich facts that have no processed text, or all facts if ``reprocess`` is set.

    ``limit`` caps the number processed, lowest keys first. Returns the number of facts updated.
    """
    facts.add_columns(ENRICHMENT)
    predicate = F.lit(True) if reprocess else F.col("comentario_procesado").isNull()
    if limit is not None:
        last_key = get_cutoff_key(facts.read().filter(predicate), KEY, limit)
        predicate &= F.lit(False) if last_key is None else F.col(KEY) <= last_key
    return _save_enriched(facts, predicate, enricher)


def validate_enrichment(facts: VersionedTable) -> ReportSet:
    """Run the post-enrichment reports over the saved facts."""
    return run_reports(facts.spark, build_post_enrichment_reports(facts.read()))


def process_backlog(
    facts: VersionedTable,
    enricher: Enricher,
    portions: int = 4,
    audit: Callable[[int, DataFrame], None] = lambda batch_number, written: None,
) -> list[int]:
    """Label all unlabelled facts in equal batches, lowest keys first, and return the batch sizes.

    Pending facts are identified by a null label, so that facts with empty processed text can also
    be marked done. Each batch is committed with a checkpoint, from which an interrupted run
    resumes. ``audit`` receives the 1-based batch number and the contents of the written files, and
    can abort the run by raising.
    """
    facts.add_columns(ENRICHMENT)
    is_pending = F.col("sentimiento_etiqueta").isNull()
    checkpoint = facts.notes.get(BACKLOG_METADATA_KEY, {"last_keys": [], "saved": 0})
    last_keys = checkpoint["last_keys"]
    n_committed = checkpoint["saved"]
    if n_committed == len(last_keys):
        last_keys = compute_batch_boundaries(
            facts.read().filter(is_pending), KEY, portions
        )
        n_committed = 0
    batch_sizes = []
    for batch_number, last_key in enumerate(
        last_keys[n_committed:], start=n_committed + 1
    ):
        # The last batch also includes facts loaded while the run was interrupted.
        predicate = (
            is_pending
            if batch_number == len(last_keys)
            else is_pending & (F.col(KEY) <= last_key)
        )
        metadata = {
            BACKLOG_METADATA_KEY: {"last_keys": last_keys, "saved": batch_number}
        }
        batch_sizes.append(
            _save_enriched(
                facts, predicate, enricher, metadata, partial(audit, batch_number)
            )
        )
    return batch_sizes


def get_last_committed_batch(facts: VersionedTable, version: int) -> int | None:
    """Return the number of the last backlog batch committed as of ``version``."""
    return facts.notes_at(version).get(BACKLOG_METADATA_KEY, {}).get("saved")


def merge_outputs(facts: VersionedTable, outputs: DataFrame) -> int:
    """Merge an external model's latest outputs into the facts; return the number updated."""
    with scratch_scope():
        return merge_latest_outputs(facts, stage(get_latest_outputs(outputs)))


def merge_latest_outputs(facts: VersionedTable, latest_outputs: DataFrame) -> int:
    """Merge outputs already deduplicated to one per review; return the number of facts updated.

    Nulls overwrite existing values, and empty text is stored as null. The original review texts
    are not read.
    """
    facts.add_columns(ENRICHMENT)
    updates = latest_outputs.select(KEY, *ENRICHMENT.names).replace(
        "", None, "comentario_procesado"
    )
    n_updated = facts.patch(updates, [KEY])
    base_bytes, patch_bytes = facts.sizes()
    if patch_bytes > max(MAX_PATCH_SHARE * base_bytes, MIN_BYTES_TO_FOLD):
        facts.compact()
    log.info("Updated %d facts from model outputs", n_updated)
    return n_updated


def _save_enriched(
    facts: VersionedTable,
    predicate: Column,
    enricher: Enricher,
    notes: Notes | None = None,
    audit: Audit | None = None,
) -> int:
    start_time = time.monotonic()
    n_updated = facts.update(
        select=lambda df: df.filter(predicate),
        change=lambda df: enrich_where(df, predicate, enricher),
        notes=notes,
        audit=audit,
    )
    if n_updated:
        elapsed = time.monotonic() - start_time
        log.info(
            "Enriched %d facts in %.1f s, %.0f a second",
            n_updated,
            elapsed,
            n_updated / elapsed,
        )
    else:
        log.info("No fact is pending; nothing was written")
    return n_updated
