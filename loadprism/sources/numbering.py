"""Assign row numbers to text files that are read in parallel."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from loadprism.session import is_local
from loadprism.sources.scratch import is_small, prepare_lookup_table, materialize

_SPLIT_COLUMNS = ["file_uri", "split_start"]


def with_split_columns(scan_df: DataFrame) -> DataFrame:
    """Add the ``file_uri`` and ``split_start`` columns to a file scan or file stream."""
    metadata = scan_df.metadataColumn("_metadata")
    return scan_df.withColumns(
        {"file_uri": metadata["file_path"], "split_start": metadata["file_block_start"]}
    )


def _pin_split_size(spark: SparkSession) -> None:
    """Pin the split size. By default it depends on the current core count, which changes if an executor is lost."""
    config_key = "spark.sql.files.minPartitionNum"
    if not is_local(spark) and spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, spark.sparkContext.defaultParallelism)


class NumberedScan:
    """Adds a 1-based row number within each series of files, as the column ``name``.

    ``df`` must come directly from ``with_split_columns``. ``series`` holds the grouping keys: partition columns
    or expressions of ``file_uri``. Files with the same keys are numbered consecutively in name order. The first
    pass counts the rows of each split, and the second adds the split's offset to each row's position within
    it, so the rows themselves are neither sorted nor shuffled. ``note`` is a struct that is null for all but
    a few rows; the first pass collects it, so those rows can be retrieved without another scan.
    """

    def __init__(
        self,
        df: DataFrame,
        name: str,
        series: Mapping[str, Column],
        note: Column | None = None,
    ):
        _pin_split_size(df.sparkSession)
        self._name, self._series = name, list(series)
        self._located = df.withColumn("scan_id", monotonically_increasing_id())
        series_window = Window.partitionBy(*series).orderBy(
            length("file_uri"), *_SPLIT_COLUMNS
        )
        aggregations = [
            count("*").alias("split_rows"),
            F.min("scan_id").alias("first_id"),
        ]
        if note is not None:
            note_with_id = when(note.isNotNull(), struct("scan_id", note.alias("note")))
            aggregations.append(collect_list(note_with_id).alias("notes"))
        splits_df = (
            self._located.groupBy(
                *_SPLIT_COLUMNS, *(column for column in series if column in df.columns)
            )
            .agg(*aggregations)
            .withColumns(dict(series))
            .withColumn(
                "rows_before",
                F.sum("split_rows").over(series_window) - col("split_rows"),
            )
        )
        self._splits = materialize(splits_df, "splits")

    def rows(self) -> DataFrame:
        offsets_df = self._splits.drop("notes")
        offsets_df = (
            broadcast(offsets_df)
            if is_small(self._splits)
            else prepare_lookup_table(offsets_df, "split-offsets")
        )
        return self._numbered(
            self._located.drop(*self._series).join(offsets_df, _SPLIT_COLUMNS, "left")
        )

    def notes(self) -> DataFrame:
        """Return the series columns, row number and ``note`` fields of each row whose note is not null."""
        notes_df = self._splits.select("*", inline("notes")).select("*", "note.*")
        return self._numbered(notes_df.drop("notes", "note"))

    def _numbered(self, df: DataFrame) -> DataFrame:
        position_in_split = col("scan_id") - col("first_id") + 1
        row_number = when(
            position_in_split.between(1, col("split_rows")),
            col("rows_before") + position_in_split,
        ).otherwise(
            raise_error(
                concat(
                    "file_uri",
                    lit(" changed or was split anew while it was being read"),
                )
            )
        )
        return df.withColumn(self._name, row_number).drop(
            *_SPLIT_COLUMNS, "scan_id", "split_rows", "first_id", "rows_before"
        )
