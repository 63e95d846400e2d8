"""Micro-batch processing with idempotent writes, so that a replayed batch is applied only once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starsift.sources.saved_table import Notes, VersionedTable
from starsift.sources.scratch import scratch_scope


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch whose id is committed atomically with its output, in the table's metadata."""

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def notes(self) -> Notes:
        """The commit metadata to attach to this batch's writes."""
        return {self.stream_id: self.number}

    def is_saved_in(self, table: VersionedTable) -> bool:
        """Return whether a previous attempt already committed this batch to the table."""
        return table.notes.get(self.stream_id, -1) >= self.number

    def append_once(self, table: VersionedTable, df: DataFrame) -> None:
        """Append this batch's output, unless a previous attempt already committed it."""
        if not self.is_saved_in(table):
            table.append(df, self.notes)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a streaming query.

    Without an ``interval`` such as "1 minute", the query processes the available data and stops.
    ``after_batch`` receives the batch id after the write, before Spark marks the batch complete.
    """

    checkpoint_folder: str
    interval: str | None = None
    after_batch: Callable[[int], None] | None = None

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the query, passing each micro-batch to ``write_batch``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch_scope():
                write_batch(
                    MicroBatch(
                        batch_df,
                        batch_id,
                        f"stream {query_id or self.checkpoint_folder}",
                    )
                )
            if self.after_batch:
                self.after_batch(batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint_folder)
            .trigger(**trigger)
            .start()
        )


def read_table_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files that land in a directory as a stream.

    Each batch reads all available files, as a limit could split a delivery and reorder its rows.
    """
    return spark.readStream.schema(schema).parquet(folder)
