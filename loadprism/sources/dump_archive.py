"""Archive of parsed dumps: four typed tables and a quarantine table, with the source location of each row."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    substring,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadprism.functions.moments import total
from loadprism.functions.text import encode_partition_value
from loadprism.run import REJECTS, REJECTS_SCHEMA, SCHEMAS, merge_schemas
from loadprism.session import concurrent_writers
from loadprism.sources.dump_format import DumpFormat, DumpText
from loadprism.sources.dump_rows import parse_dump_datasets
from loadprism.sources.tables import schema_to_ddl, union_by_name
from loadprism.sources.versions import VersionLog

# Enough for the tables and rejects of six dumps. Beyond that, a task sorts its remaining rows by partition.
_MAX_OPEN_FILES = 32


def _folder_name(dump_path: Column) -> Column:
    """Build a readable, bounded-length partition value from a dump's file name and a hash of its path."""
    file_name = substring(
        encode_partition_value(substring_index(dump_path, "/", -1)), 1, 100
    )
    return concat_ws("-", file_name, F.hex(xxhash64(dump_path)))


def _hash_delivery(delivery_id: str) -> str:
    return hashlib.sha256(delivery_id.encode()).hexdigest()


class DumpArchive:
    """Append-only store of parsed dumps. Unlike the run store, it has no run names: each path loads independently."""

    def __init__(
        self, spark: SparkSession, root: str, dump_format: DumpFormat = DumpFormat()
    ):
        self.dump_format = dump_format
        self._versions = VersionLog(spark, root)

    def has(self, delivery_id: str) -> bool:
        return self._versions.has_delivery(_hash_delivery(delivery_id))

    def append(self, dump_text: DumpText, delivery_id: str) -> bool:
        """Parse complete dumps and atomically append their rows and rejects. Return False if already committed.

        ``delivery_id`` is an idempotency key, so retries add no duplicates. Use a new ID for each set of dumps.
        """
        if dump_text.dump_format != self.dump_format:
            raise ValueError("the dumps are not in the format of the archive")
        if self.has(delivery_id):
            return False
        version = self._versions.begin()
        parsed_df = parse_dump_datasets(dump_text).withColumn(
            "dump", _folder_name(col("dump_path"))
        )
        with concurrent_writers(parsed_df.sparkSession, _MAX_OPEN_FILES):
            parsed_df.write.partitionBy("dataset", "dump").parquet(
                self._versions.folder(version)
            )
        self._versions.commit_delivery(version, _hash_delivery(delivery_id))
        return True

    def table(self, name: str, dump_path: str | None = None) -> DataFrame:
        """Read the ``scripts``, ``tx``, ``step`` or ``object`` table, optionally filtered to one dump."""
        schema = f"{self.dump_format.origin_schema}, {schema_to_ddl(self.dump_format.schemas[name])}"
        return self._read(name, schema, dump_path)

    def rejects(self, dump_path: str | None = None) -> DataFrame:
        return self._read(REJECTS, REJECTS_SCHEMA, dump_path)

    def rows(self) -> DataFrame:
        """Return the union of all four tables, with nulls for columns missing from a row's table."""
        origin_columns = StructType.fromDDL(self.dump_format.origin_schema).names
        return union_by_name(*map(self.table, SCHEMAS)).select(
            *origin_columns, *merge_schemas().names
        )

    def control_totals(self) -> DataFrame:
        """Return the row count, rejected statement count and total duration per dump and table."""
        return (
            union_by_name(self.rows(), self.rejects())
            .groupBy("dump_path", "table_name")
            .agg(
                count("tuple_no").alias("n_rows"),
                count("reason").alias("n_rejected"),
                total("time_active").alias("total_ms"),
            )
        )

    def _read(self, dataset: str, schema: str, dump_path: str | None) -> DataFrame:
        df = self._versions.read(
            dataset, f"{schema}, dump string", self._versions.committed()
        )
        if dump_path is not None:
            df = df.filter(
                (col("dump") == _folder_name(lit(dump_path)))
                & (col("dump_path") == dump_path)
            )
        return df.drop("dump")
