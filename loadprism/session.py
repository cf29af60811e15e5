"""SparkSession setup and recommended configuration."""

from __future__ import annotations

import contextlib
import threading
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

# These settings do not affect results; they only improve performance and stability on large runs.
RECOMMENDED_SETTINGS = {
    # Split partitions skewed by a hot tx or label, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A task sees hundreds of labels; by default, more than 128 sketches trigger sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Live monitors accept arbitrarily late data, so keep their state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_WRITERS_LOCK = threading.RLock()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextlib.contextmanager
def concurrent_writers(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily allow ``count`` open output files per task before it sorts its remaining rows by partition.

    With 0, a task writes one file at a time. The setting is session-wide, so a lock serializes callers.
    """
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with _WRITERS_LOCK:
        previous_value = spark.conf.get(conf_key)
        spark.conf.set(conf_key, count)
        try:
            yield
        finally:
            spark.conf.set(conf_key, previous_value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("loadprism")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
