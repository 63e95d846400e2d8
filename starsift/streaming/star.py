"""Star schema streaming jobs: loading, enrichment, model output merges and dashboard metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.enrichment import Enricher, get_latest_outputs
from starsift.operators.joins import prefilter_lookup_table
from starsift.operators.sizing import ensure_parallelism
from starsift.plans.enrich import merge_latest_outputs
from starsift.plans.load import STREAMED, load_delivery, split_deliveries
from starsift.reports.dashboard import (
    merge_monthly_totals,
    compute_monthly_totals,
    with_monthly_means,
)
from starsift.schemas import STAGED_REVIEWS
from starsift.sources.scratch import stage
from starsift.sources.warehouse import Warehouse
from starsift.streaming.batches import MicroBatch, StreamRun

# Auxiliary warehouse tables maintained by these streams.
ENRICHED = "enriched_reviews"
APPLIED_OUTPUTS = "applied_model_outputs"
MONTHLY_FIGURES = "monthly_figures"


def load_stream(
    staged: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Load deliveries into the star schema as they arrive, keeping ``lote`` on each fact row.

    Multiple deliveries in one micro-batch are loaded sequentially. Loads insert only missing rows,
    so replaying a batch is idempotent.
    """
    warehouse.facts.add_columns([STAGED_REVIEWS["lote"]])

    def write_batch(batch: MicroBatch) -> None:
        for _, delivery_df in split_deliveries(batch.rows):
            load_delivery(delivery_df, warehouse.reopen(), STREAMED)

    return run.start(staged, write_batch)


def enrich_stream(
    staged: DataFrame, enricher: Enricher, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Append incoming reviews to a table, enriched with their processed text, score and label."""

    def write_batch(batch: MicroBatch) -> None:
        enriched_df = enricher(ensure_parallelism(batch.rows), "resena", "linea")
        batch.append_once(
            warehouse.side_table(ENRICHED, enriched_df.schema), enriched_df
        )

    return run.start(staged, write_batch)


def merge_output_stream(
    outputs: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Merge each review's latest model output into the fact table, regardless of arrival order.

    A log of applied outputs prevents stale outputs from overwriting newer ones. It is written after
    the fact table, so a batch that fails between the two writes is reapplied idempotently.
    """
    key = "id_resena_sk"

    def write_batch(batch: MicroBatch) -> None:
        applied_log = warehouse.side_table(
            APPLIED_OUTPUTS, batch.rows.select(key, "seq").schema
        )
        if batch.is_saved_in(applied_log):
            return
        updates_df = stage(
            get_latest_outputs(batch.rows)
            .join(
                get_applied_seqs(
                    prefilter_lookup_table(batch.rows, applied_log.read(), key)
                ),
                key,
                "left",
            )
            .filter(
                F.col("applied_seq").isNull() | (F.col("seq") > F.col("applied_seq"))
            )
        )
        fact_table = warehouse.reopen().facts
        merge_latest_outputs(fact_table, updates_df)
        applied_log.append(
            fact_table.read().select(key).join(updates_df, key), batch.notes
        )

    return run.start(outputs, write_batch)


def get_applied_seqs(applied_outputs_df: DataFrame) -> DataFrame:
    """Return the latest applied sequence number for each fact row, as ``applied_seq``."""
    return applied_outputs_df.groupBy("id_resena_sk").agg(
        F.max("seq").alias("applied_seq")
    )


def track_months(
    facts: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Maintain metrics per category and month. Late reviews count towards their original month.

    The table stores sums and counts alongside the means, so batches are merged incrementally. Each
    batch reads the dimension tables as of processing time.
    """

    def write_batch(batch: MicroBatch) -> None:
        star = warehouse.reopen().star()._replace(facts=batch.rows)
        totals_df = compute_monthly_totals(star).filter(F.col("anio").isNotNull())
        table = warehouse.side_table(
            MONTHLY_FIGURES, with_monthly_means(totals_df).schema
        )
        if not batch.is_saved_in(table):
            merged_df = merge_monthly_totals(
                totals_df.union(table.read().select(*totals_df.columns))
            )
            table.replace(with_monthly_means(merged_df), batch.notes)

    return run.start(facts, write_batch)
