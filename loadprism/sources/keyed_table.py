"""A merge-on-read Parquet table that supports upserts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from loadprism.sources.versions import VersionLog


class _LiveVersion(NamedTuple):
    """A version not yet compacted into another. It holds the ``fan_in ** level`` upserts from version ``since`` on."""

    version: int
    level: int
    since: int


class KeyedTable:
    """A table that resolves each key to its latest row.

    Upserts write only the changed rows and are idempotent, which makes the table an exactly-once sink
    for a stream in update mode. Compaction is tiered: whenever ``fan_in`` versions accumulate at one level,
    they are merged into one and older versions are left untouched. Both the number of live versions and
    the write amplification therefore grow only logarithmically with the number of upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        fan_in: int = 8,
    ):
        self.versions = VersionLog(spark, root)
        self.schema = schema
        self.keys = list(keys)
        self.fan_in = fan_in

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the rows of ``df``, which must not contain duplicate keys."""
        live_parts, parts_to_compact, level = self._live_parts(), [], 0
        while (
            len(level_parts := [part for part in live_parts if part.level == level])
            >= self.fan_in - 1
        ):
            parts_to_compact, level = parts_to_compact + level_parts, level + 1
        version = self.versions.begin()
        if parts_to_compact:
            df = self._history(parts_to_compact).unionByName(
                df.withColumn("version", lit(version))
            )
            df = self._newest(df).sortWithinPartitions(self.keys)
        df.write.parquet(self.versions.folder(version, "rows"))
        self.versions.commit(
            version,
            f"{level}_{min((part.since for part in parts_to_compact), default=version)}",
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally semi-joined to ``matching``, which holds only key columns.

        A range filter on the first column of ``matching`` is pushed down to skip data outside that key range.
        """
        live_parts = self._live_parts()
        df = self._history(live_parts)
        if matching is not None:
            key = matching.columns[0]
            df = df.filter(
                col(key).between(*matching.agg(F.min(key), F.max(key)).first())
            )
            df = df.join(matching, matching.columns, "left_semi").select(df.columns)
        return self._newest(df) if len(live_parts) > 1 else df.drop("version")

    def last_written(self) -> DataFrame:
        """Return the rows of the latest version, which include at least those changed by the last upsert."""
        return self._history(self._live_parts()[:1]).drop("version")

    def unused_folders(self) -> list[str]:
        """List the version folders superseded by compaction, for a retention job to delete while no job is writing."""
        return self.versions.folders_except(part.version for part in self._live_parts())

    def _live_parts(self) -> list[_LiveVersion]:
        """Return the live versions, newest first."""
        parts = []
        while latest := self.versions.latest(before=parts[-1].since if parts else None):
            version, tag = latest
            parts.append(_LiveVersion(version, *map(int, tag.split("_"))))
        return parts

    def _history(self, parts: Sequence[_LiveVersion]) -> DataFrame:
        return self.versions.read("rows", self.schema, (part.version for part in parts))

    def _newest(self, history_df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(self.keys).orderBy(desc("version"))
        )
        return (
            history_df.withColumn("version", version_rank)
            .filter(col("version") == 1)
            .drop("version")
        )
