"""Streaming jobs upstream of the warehouse: ingestion, cleaning, deduplication and monitoring."""

from collections.abc import Callable
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.calendar import epoch_micros
from starsift.operators.cleaning import Rules, cast_records, nullify_invalid_values
from starsift.operators.columns import compute_once
from starsift.operators.imputation import WarehouseMedians, impute_from_warehouse
from starsift.operators.redelivery import (
    KEY,
    extract_arrivals,
    find_earlier_duplicates,
    get_latest_emitted,
    deduplicate_arrivals,
)
from starsift.plans.load import MALFORMED
from starsift.reports.feeds import daily_quality
from starsift.schemas import INGESTED_RECORDS, MALFORMED_RECORDS, RECORD_FIELDS
from starsift.session import using
from starsift.sources.deliveries import (
    get_malformed_records,
    parse_records,
    well_formed,
)
from starsift.sources.filesystem import literal
from starsift.sources.folders import is_large, split_large_files, split_whole_files
from starsift.sources.saved_table import Notes, VersionedTable
from starsift.sources.scratch import stage
from starsift.sources.warehouse import Warehouse
from starsift.streaming.batches import MicroBatch, StreamRun

# Auxiliary warehouse tables maintained by these streams.
INGESTED = "ingested_records"
CLEANED = "cleaned_records"
PASSED = "passed_review_ids"
DAILY_QUALITY = "daily_quality"

MAX_FILES_PER_BATCH = 100_000

# State that grows with the input is stored in RocksDB rather than on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Every state partition is checkpointed on every batch, so small state should use few partitions.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

# Metadata key for the deduplication window's bounds and the table version before each recent day.
_DEDUP_STATE_KEY = "memory"
_MICROSECOND = timedelta(microseconds=1)
_DAY = 86_400_000_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def ingest_files(
    folder: str,
    warehouse: Warehouse,
    run: StreamRun,
    file_id: Callable[[Column], Column] = F.xxhash64,
) -> StreamingQuery:
    """Append the records of each delimited file that lands in ``folder``, exactly once per file.

    ``file_id`` maps a file path to a numeric id. Malformed records are quarantined.
    """
    ingested_table = warehouse.side_table(INGESTED, INGESTED_RECORDS)
    warehouse.side_table(MALFORMED, MALFORMED_RECORDS)

    def parse(df: DataFrame) -> DataFrame:
        return stage(
            parse_records(df.withColumn("file_id", file_id(F.col("file_name"))))
        )

    def write_batch(batch: MicroBatch) -> None:
        parsed_df = parse(split_whole_files(batch.rows))
        unread_df = batch.rows.where(F.col("content").isNull()).select("path")
        if paths := [literal(path) for (path,) in unread_df.collect()]:
            parsed_df = parsed_df.unionByName(
                parse(split_large_files(parsed_df.sparkSession, paths))
            )
        batch.append_once(
            warehouse.side_table(MALFORMED), get_malformed_records(parsed_df)
        )
        batch.append_once(ingested_table, well_formed(parsed_df))

    files_df = (
        warehouse.spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=MAX_FILES_PER_BATCH)
        .load(folder)
    )
    small_files_df = files_df.where(~is_large()).select("path", "content")
    large_files_df = files_df.where(is_large()).select("path")
    return run.start(
        small_files_df.unionByName(large_files_df, allowMissingColumns=True),
        write_batch,
    )


def clean_stream(
    raw: DataFrame,
    prices: WarehouseMedians,
    rules: Rules,
    warehouse: Warehouse,
    run: StreamRun,
) -> StreamingQuery:
    """Clean raw records as they arrive, imputing prices from precomputed medians.

    Duplicates are dropped however late they arrive, so the state holds a digest of every record.
    """

    # Streaming dropDuplicates has no map-side aggregation, so a heavily duplicated record would
    # skew a single task. This drops duplicates before the shuffle; only digests reach Python.
    @F.pandas_udf("boolean")
    def is_first_in_arrow_batch(digests: pd.Series) -> pd.Series:
        return ~digests.duplicated()

    typed_df = cast_records(raw)
    # Adding zero normalizes -0.0 to 0.0, as they are equal but serialize differently.
    typed_df = typed_df.withColumns(
        {name: F.col(name) + 0.0 for name in ("precio", "rating")}
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct(*RECORD_FIELDS)), 256))
    deduplicated_df = (
        compute_once(typed_df, {"digest": digest})
        .where(is_first_in_arrow_batch.asNondeterministic()("digest"))
        .dropDuplicates(["digest"])
        .select("linea", *RECORD_FIELDS)
    )

    def write_batch(batch: MicroBatch) -> None:
        cleaned_df = impute_from_warehouse(
            nullify_invalid_values(batch.rows, rules), prices, rules
        )
        table = warehouse.side_table(CLEANED, cleaned_df.drop("linea").schema)
        if batch.is_saved_in(table):
            # The state store only records a batch's digests when its rows are evaluated.
            batch.rows.write.format("noop").mode("append").save()
        batch.append_once(table, cleaned_df)

    with using(raw.sparkSession, _ROCKSDB_STATE_CONF):
        return run.start(deduplicated_df, write_batch)


def suppress_redeliveries(
    raw: DataFrame,
    warehouse: Warehouse,
    run: StreamRun,
    quiet_time: timedelta = timedelta(days=7),
) -> StreamingQuery:
    """Emit each review id, then drop duplicates for ``quiet_time``. Records must arrive in order.

    ``dropDuplicatesWithinWatermark`` evicts ids as the watermark advances, so its result depends on
    batch boundaries. Here the output table's recent rows serve as the state, and the result depends
    only on arrival times and positions. If records with the same timestamp span batches and a lower
    position arrives later, it replaces the previously emitted row.
    """

    def write_batch(batch: MicroBatch) -> None:
        emitted_table = warehouse.side_table(PASSED, batch.rows.schema)
        arrival_micros = epoch_micros(F.col("recibido"))
        min_micros, max_micros = batch.rows.agg(
            F.min(arrival_micros), F.max(arrival_micros)
        ).first()
        if max_micros is None or batch.is_saved_in(emitted_table):
            return
        state_df = get_latest_emitted(read_dedup_state(emitted_table))
        if (
            _DEDUP_STATE_KEY in emitted_table.notes
            and min_micros <= emitted_table.notes[_DEDUP_STATE_KEY]["until"]
        ):
            emitted_table.patch(
                find_earlier_duplicates(batch.rows, state_df), [KEY, "recibido"]
            )
        notes = {
            **batch.notes,
            _DEDUP_STATE_KEY: _build_dedup_state_metadata(
                max_micros, emitted_table, quiet_time
            ),
        }
        emitted_table.append(
            deduplicate_arrivals(batch.rows, state_df, quiet_time), notes
        )

    return run.start(extract_arrivals(raw), write_batch)


def read_dedup_state(table: VersionedTable) -> DataFrame:
    """Read the emitted rows within the deduplication window, skipping files from earlier days."""
    if not (metadata := table.notes.get(_DEDUP_STATE_KEY)):
        return table.read()
    recent_df = table.read_written_since(min(metadata["days"].values()))
    return recent_df.where(epoch_micros(F.col("recibido")) >= metadata["since"])


def _build_dedup_state_metadata(
    window_end: int, table: VersionedTable, quiet_time: timedelta
) -> Notes:
    window_start = window_end - quiet_time // _MICROSECOND
    if _DEDUP_STATE_KEY in table.notes:
        versions_by_day = {
            str(window_end // _DAY): table.version.number,
            **table.notes[_DEDUP_STATE_KEY]["days"],
        }
    else:
        versions_by_day = {str(window_end // _DAY): 0}
    recent_versions = {
        day: version
        for day, version in versions_by_day.items()
        if int(day) >= window_start // _DAY
    }
    return {"since": window_start, "until": window_end, "days": recent_versions}


def monitor_quality(
    raw: DataFrame, warehouse: Warehouse, run: StreamRun, rules: Rules = Rules()
) -> StreamingQuery:
    """Maintain counts of cleaning rule violations per arrival date.

    The state is only one row per day, so there is no watermark and late records are never dropped.
    """

    def write_batch(batch: MicroBatch) -> None:
        warehouse.side_table(DAILY_QUALITY, batch.rows.schema).replace(batch.rows)

    with using(raw.sparkSession, _SMALL_STATE_CONF):
        return run.start(
            daily_quality(cast_records(raw), rules), write_batch, output_mode="complete"
        )
