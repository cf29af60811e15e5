"""Streaming sources for the collector's live feeds, and the monitor that consumes a stream."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadprism.run import COLLECTOR_COLUMNS, SCHEMAS, Run
from loadprism.sources import files
from loadprism.sources.scratch import scratch_scope
from loadprism.sources.tables import PARQUET_NAMES


def read_feeds(
    spark: SparkSession, folder: str, scripts_df: DataFrame, **options: str
) -> Run:
    """Stream an in-progress run from the Parquet files arriving in ``<folder>/tx``, ``tx_steps`` and ``tx_objects``.

    ``scripts_df`` is a static table. ``options``, such as ``maxFilesPerTrigger``, are passed to the file source.
    """

    def open_table(name: str) -> DataFrame:
        if name == "scripts":
            return scripts_df
        schema = StructType([*SCHEMAS[name], *COLLECTOR_COLUMNS[name]])
        reader = spark.readStream.schema(schema).options(
            **(files.NO_FILE_AGE_LIMIT_OPTIONS | options)
        )
        return reader.parquet(f"{files.literal(folder)}/{PARQUET_NAMES[name]}")

    return Run(open_table)


@dataclass(frozen=True)
class Monitor:
    """A streaming job: a source stream, an idempotent micro-batch writer, and a function to ``read`` the output.

    Progress is checkpointed in ``folder``, so a restarted monitor resumes where it stopped without
    losing or duplicating rows. Each micro-batch's scratch tables are deleted once it is written.
    ``sweep`` loads any input that the streaming source can't discover.
    """

    stream: DataFrame
    store_batch: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]
    folder: str
    sweep: Callable[[], object] = lambda: None

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the streaming query in the background with a trigger such as ``processingTime="1 minute"``."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.stream.sparkSession):
                self.store_batch(batch_df, batch_id)

        writer = self.stream.writeStream.outputMode("update").foreachBatch(write_batch)
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()
        self.sweep()

    def watch(self, interval_seconds: int) -> None:
        """Process new data at the given interval until the query is stopped or fails."""
        query = self.start(processingTime=f"{interval_seconds} seconds")
        while not query.awaitTermination(interval_seconds):
            self.sweep()
