"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
query planner an actual size instead of an estimate.
"""

from __future__ import annotations

import contextlib
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from loadprism.session import is_local
from loadprism.sources import files

_log = logging.getLogger(__name__)

#: The maximum size of a broadcast lookup table, in bytes of Parquet.
BROADCAST_THRESHOLD_BYTES = 16 * 2**20

# Maps each shared folder to the scratch folder that this process created in it.
_app_scratch_folders: dict[str, str] = {}

# The folder of the innermost ``scratch_scope``.
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage. Its contents are deleted when the application exits or the scope ends."""
    shared_root = _shared_folder(spark)
    if shared_root not in _app_scratch_folders:
        if not is_local(spark) and files.is_on_local_disk(spark, shared_root):
            _log.warning(
                "%s is a local path; unless every machine mounts it, scratch tables will lose rows",
                shared_root,
            )
        folder = files.TemporaryFolder(
            spark, f"{shared_root.rstrip('/')}/loadprism-{uuid.uuid4().hex}"
        )
        _app_scratch_folders[shared_root] = folder.path
    return f"{_scope.get() or _app_scratch_folders[shared_root]}/{prefix}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. Long-running applications need this to clean up."""
    folder = files.TemporaryFolder(spark, scratch_folder(spark, "scope"))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, prefix: str, compression: str = "snappy") -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back, so it can be reused without recomputation."""
    folder = scratch_folder(df.sparkSession, prefix)
    # Dictionary encoding would make a low-cardinality table look far smaller than it is in memory.
    df.write.option("parquet.enable.dictionary", False).parquet(
        folder, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(files.literal(folder))


def is_small(
    materialized_df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
) -> bool:
    """Return whether a materialized table has files and their total size is at most ``limit`` bytes."""
    uris = materialized_df.inputFiles()
    sizes = (
        files.get_file_size(materialized_df.sparkSession, unquote(uri)) for uri in uris
    )
    return bool(uris) and all(total_size <= limit for total_size in accumulate(sizes))


def broadcast_if_small(
    materialized_df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized table if its files total at most ``limit`` bytes.

    Broadcasting avoids shuffling the other side of the join. A larger table falls back to a shuffle
    join, where adaptive query execution handles skewed keys.
    """
    return (
        broadcast(materialized_df)
        if is_small(materialized_df, limit)
        else materialized_df
    )


def prepare_lookup_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if its uncompressed size is within the threshold."""
    return broadcast_if_small(materialize(df, prefix, compression="none"))
