"""Read a run stored as a folder of Parquet tables."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadprism.run import SCHEMAS, Run

#: Maps each run table to its Parquet dataset name within the folder.
PARQUET_NAMES = {
    "scripts": "scripts",
    "tx": "tx",
    "step": "tx_steps",
    "object": "tx_objects",
}


def schema_to_ddl(schema: StructType) -> str:
    """Convert a schema to a DDL string of column names and types, ignoring nullability."""
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_run(
    spark: SparkSession, folder: str, schemas: Mapping[str, StructType] = SCHEMAS
) -> Run:
    """Read a run from the ``scripts``, ``tx``, ``tx_steps`` and ``tx_objects`` tables in ``folder``."""
    return Run(
        lambda name: read_table(spark, folder, PARQUET_NAMES[name]), schemas=schemas
    )
