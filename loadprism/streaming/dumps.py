"""Incrementally load SQL dumps as they arrive in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadprism.sources.dump_archive import DumpArchive
from loadprism.sources.dump_files import DumpFolder
from loadprism.sources.scratch import materialize, scratch_scope
from loadprism.streaming.feeds import Monitor


def dump_monitor(landing_folder: DumpFolder, folder: str, **options: str) -> Monitor:
    """Build a monitor that loads each dump exactly once into the ``DumpArchive`` at ``<folder>/archive``.

    Dumps must appear atomically: upload under a name with a leading dot, then rename. Spark's file streams
    ignore names with a leading underscore, so the monitor's ``sweep`` loads those dumps. ``options`` are passed to
    the file source. Don't limit files per trigger for multi-part dumps, whose parts must be in the same micro-batch.
    """
    archive = DumpArchive(
        landing_folder.spark, f"{folder}/archive", landing_folder.dump_format
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive.append(landing_folder.numbered(batch_df), f"batch {batch_id}")

    def load_unwatched_dumps() -> None:
        with scratch_scope(landing_folder.spark):
            unwatched_df = materialize(landing_folder.unwatched(), "unwatched-dumps")
            for (path,) in unwatched_df.select("dump_path").toLocalIterator():
                if not archive.has(delivery_id := f"file {path}"):
                    archive.append(
                        landing_folder.text(
                            only=unwatched_df.filter(col("dump_path") == path)
                        ),
                        delivery_id,
                    )

    return Monitor(
        landing_folder.arrivals(**options),
        write_batch,
        archive.control_totals,
        folder,
        load_unwatched_dumps,
    )
