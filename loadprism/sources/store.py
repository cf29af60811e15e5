"""Storage for loaded runs and their result tables, keyed by run name."""

from __future__ import annotations

import functools
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    first,
    lit,
    lower,
    struct,
    when,
)
from pyspark.sql.types import StructType

from loadprism.concurrency import run_concurrently
from loadprism.functions.sql import quote_literal
from loadprism.functions.text import decode_partition_value, encode_partition_value
from loadprism.run import (
    REJECTS,
    REJECTS_SCHEMA,
    RESULT_SCHEMAS,
    SCHEMAS,
    Run,
    SchemaError,
)
from loadprism.session import concurrent_writers
from loadprism.sources.scratch import broadcast_if_small, materialize
from loadprism.sources.tables import schema_to_ddl
from loadprism.sources.versions import VersionLog

COMPLETE = "complete"
LOADING = "loading"

#: The tables that every loaded run has, even if they are empty.
STANDARD_TABLES = {
    **{name: schema_to_ddl(schema) for name, schema in SCHEMAS.items()},
    **RESULT_SCHEMAS,
    REJECTS: REJECTS_SCHEMA,
}

# Each version's manifest lists its changes: one entry per run and table, or per run and load state.
_MANIFEST = "run-manifest"
_MANIFEST_SCHEMA = "db_name string, table_name string, table_schema string, appends boolean, load_state string"
_COMPLETE_ENTRY = f"NULL, NULL, false, '{COMPLETE}'"

# Must exceed a run's four tables plus its rejects table, so that Spark can write a large dump without sorting it.
_MAX_OPEN_FILES = 8


def single_run_df(spark: SparkSession, run_name: str) -> DataFrame:
    """Return a single-row DataFrame with the given ``run_name``."""
    return spark.sql(f"VALUES ({quote_literal(run_name)}) AS runs(run_name)")


def _table_entry(table_name: str, schema: str, appends: bool = False) -> str:
    return (
        f"{quote_literal(table_name)}, {quote_literal(schema)}, {appends}, string(NULL)"
    )


def _filter_current_entries(entries_df: DataFrame) -> DataFrame:
    """Return the manifest entries that have not been superseded by a later version."""
    last_overwrite_version = expr("max(if(appends, 0, version))").over(
        Window.partitionBy(lower("db_name"), "table_name")
    )
    return entries_df.withColumn("since", last_overwrite_version).filter(
        "version >= since"
    )


def _scan_table(
    versions: VersionLog, table_name: str, entries: Sequence[Row], extra_schema: str
) -> DataFrame:
    """Read a table for all runs from the versions in ``entries``, adding ``version`` and ``db_name`` columns."""
    schema = entries[0].table_schema if entries else STANDARD_TABLES[table_name]
    if any(entry.table_schema != schema for entry in entries):
        raise SchemaError(
            f"table {table_name} doesn't have the same columns in all of these runs"
        )
    read_schema = ", ".join(filter(None, [schema, extra_schema, "run string"]))
    df = versions.read(table_name, read_schema, {entry.version for entry in entries})
    return df.withColumn("db_name", decode_partition_value("run")).drop("run")


class StoredTables:
    """The current tables of any number of runs. Collects only one row per table, schema and version to the driver."""

    def __init__(self, versions: VersionLog, entries_df: DataFrame):
        self._versions = versions
        self._entries = materialize(entries_df, "manifest-entries")
        only_run = when(count("*") == 1, first(struct("db_name", "run_name"))).alias(
            "only_run"
        )
        self._parts = (
            self._entries.groupBy("table_name", "table_schema", "version")
            .agg(only_run)
            .collect()
        )

    def schemas(self, table_name: str) -> set[str]:
        return {
            part.table_schema for part in self._parts if part.table_name == table_name
        }

    def read(self, table_name: str, extra_schema: str = "") -> DataFrame:
        """Read a table for the runs that have it, adding ``run_name``. See ``RunStore.table`` for ``extra_schema``."""
        parts = [part for part in self._parts if part.table_name == table_name]
        df = _scan_table(self._versions, table_name, parts, extra_schema)
        if len(parts) == 1 and (run := parts[0].only_run):
            # Filter a single partition by name, so that downstream query plans don't each re-read the manifest.
            current_df = df.filter(col("db_name") == run.db_name).withColumn(
                "run_name", lit(run.run_name)
            )
        else:
            partitions_df = broadcast_if_small(self._entries).filter(
                col("table_name") == table_name
            )
            current_df = df.join(
                partitions_df.select("version", "db_name", "run_name"),
                ["version", "db_name"],
            )
        return current_df.selectExpr(
            "run_name", "* EXCEPT (run_name, db_name, version)"
        )


class RunStore:
    """Parquet tables in ``<root>/version=<n>/dataset=<table>/run=<name>``, with a manifest per version.

    Run names are case-insensitive. Methods whose names end in ``runs`` take a DataFrame of ``run_name``
    values, expect that column in any input data, and process any number of runs in one Spark job.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionLog(spark, root)

    def catalog(self) -> DataFrame:
        """Return the ``db_name`` and ``load_state`` of every registered name."""
        return (
            _filter_current_entries(self._manifests())
            .filter("table_name IS NULL")
            .select("db_name", "load_state")
        )

    def register(self, catalog_df: DataFrame) -> None:
        """Add ``db_name`` and ``load_state`` rows to the catalog. A null state reserves the name for another owner."""
        self._commit_manifest(
            self.versions.begin(),
            catalog_df.selectExpr("db_name", "load_state", "false AS appends"),
        )

    def load_runs(
        self,
        runs_df: DataFrame,
        df: DataFrame,
        schemas: Mapping[str, StructType] = SCHEMAS,
    ) -> None:
        """Load entire runs from ``df``, whose ``dataset`` column names each row's target table.

        The runs are marked as loading until all data is written. They are then marked complete atomically,
        with empty result tables and no leftover data from earlier attempts.
        """
        self._refuse_foreign_names(runs_df)
        self.register(
            runs_df.selectExpr("run_name AS db_name", f"'{LOADING}' AS load_state")
        )
        version = self.versions.begin()
        with concurrent_writers(self.spark, _MAX_OPEN_FILES):
            self._write(df, self.versions.folder(version), "dataset")
        self._commit_loaded(version, runs_df, schemas)

    def save_run(self, run_name: str, run: Run) -> None:
        """Save a run's four tables with all their columns, replacing any existing run of that name.

        Like every save or load method, raises ``PermissionError`` if the name is reserved for another owner.
        """
        self._refuse_foreign_names(single_run_df(self.spark, run_name))
        schemas = {name: run.table(name).schema for name in SCHEMAS}
        version = self.versions.begin()

        def write_table(name: str) -> None:
            self._write(
                run.table(name).withColumn("run_name", lit(run_name)),
                self.versions.folder(version, name),
            )

        run_concurrently(
            self.spark, *(functools.partial(write_table, name) for name in SCHEMAS)
        )
        self._commit_loaded(version, single_run_df(self.spark, run_name), schemas)

    def save_table(
        self,
        run_name: str,
        table_name: str,
        df: DataFrame,
        mode: str,
        extra_schema: str = "",
    ) -> None:
        """Write a run's table in ``append`` or ``replace`` mode, creating the table if it doesn't exist.

        ``extra_schema`` declares columns of ``df`` that are written to the files but excluded from the table schema.
        """
        with_run_name_df = df.withColumn("run_name", lit(run_name))
        self.save_table_of_runs(
            single_run_df(self.spark, run_name),
            table_name,
            with_run_name_df,
            mode,
            extra_schema,
        )

    def save_table_of_runs(
        self,
        runs_df: DataFrame,
        table_name: str,
        df: DataFrame,
        mode: str,
        extra_schema: str = "",
    ) -> None:
        """Apply ``save_table`` to every run in ``runs_df``, even those with no rows. Other runs are unaffected."""
        if mode not in ("append", "replace"):
            raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
        if not re.fullmatch(r"\w+", table_name, re.ASCII):
            raise ValueError(f"{table_name!r} is not a valid table name")
        self._refuse_foreign_names(runs_df)
        schema = schema_to_ddl(
            df.drop(
                "run_name",
                *(StructType.fromDDL(extra_schema).names if extra_schema else ()),
            ).schema
        )
        if mode == "append" and (
            conflicting_schemas := self.tables_of_runs(runs_df).schemas(table_name)
            - {schema}
        ):
            raise SchemaError(
                f"table {table_name} has columns {min(conflicting_schemas)}, not {schema}"
            )
        version = self.versions.begin()
        self._write(df, self.versions.folder(version, table_name))
        self._commit(
            version,
            runs_df,
            [_table_entry(table_name, schema, appends=mode == "append")],
        )

    def table(
        self, run_name: str, table_name: str, extra_schema: str = ""
    ) -> DataFrame:
        """Read a run's table. ``extra_schema`` declares additional columns, which are null where files lack them."""
        return self._tables_of_one(run_name, [table_name], extra_schema)[table_name]

    def run(self, run_name: str, schemas: Mapping[str, StructType] = SCHEMAS) -> Run:
        """Return a fully loaded run."""
        return Run(
            self._tables_of_one(run_name, list(SCHEMAS)).__getitem__,
            schemas=schemas,
            keys_may_repeat=True,
        )

    def tables_of_runs(self, runs_df: DataFrame) -> StoredTables:
        return StoredTables(self.versions, self._entries(runs_df))

    def runs(
        self, runs_df: DataFrame, schemas: Mapping[str, StructType] = SCHEMAS
    ) -> Run:
        """Return the fully loaded runs in ``runs_df`` as one ``Run`` scoped by ``run_name``."""
        stored_tables = self.tables_of_runs(runs_df)

        def open_table(name: str) -> DataFrame:
            if stored_tables.schemas(name):
                return stored_tables.read(name)
            return self.versions.read(
                name, f"run_name string, {schema_to_ddl(schemas[name])}", ()
            ).drop("version")

        return Run(open_table, ("run_name",), schemas, keys_may_repeat=True)

    def unused_folders(self) -> list[str]:
        """List the version folders with no current data, for a retention job to delete while no job is writing."""
        live_versions = (
            _filter_current_entries(self._manifests())
            .select("version")
            .distinct()
            .collect()
        )
        return self.versions.folders_except(row.version for row in live_versions)

    def _write(self, df: DataFrame, folder: str, *partition_columns: str) -> None:
        output_df = df.withColumn("run", encode_partition_value("run_name")).drop(
            "run_name"
        )
        output_df.write.partitionBy(*partition_columns, "run").parquet(folder)

    def _refuse_foreign_names(self, runs_df: DataFrame) -> None:
        is_reserved = f"table_name IS NULL AND (load_state IN ('{COMPLETE}', '{LOADING}')) IS NOT TRUE"
        if self.versions.latest() and (
            reserved_entry := self._entries(runs_df).filter(is_reserved).first()
        ):
            raise PermissionError(
                f"the name {reserved_entry.db_name!r} belongs to someone else"
            )

    def _commit_loaded(
        self, version: int, runs_df: DataFrame, schemas: Mapping[str, StructType]
    ) -> None:
        tables = STANDARD_TABLES | {
            name: schema_to_ddl(schema) for name, schema in schemas.items()
        }
        self._commit(
            version,
            runs_df,
            [*(_table_entry(*table) for table in tables.items()), _COMPLETE_ENTRY],
        )

    def _commit(self, version: int, runs_df: DataFrame, entries: Sequence[str]) -> None:
        stack_expr = f"stack({len(entries)}, {', '.join(entries)}) AS (table_name, table_schema, appends, load_state)"
        self._commit_manifest(
            version, runs_df.selectExpr("run_name AS db_name", stack_expr)
        )

    def _commit_manifest(self, version: int, manifest_df: DataFrame) -> None:
        manifest_df.write.parquet(self.versions.folder(version, _MANIFEST))
        self.versions.commit(version)

    def _manifests(self) -> DataFrame:
        return self.versions.read(
            _MANIFEST, _MANIFEST_SCHEMA, self.versions.committed()
        )

    def _entries(self, runs_df: DataFrame) -> DataFrame:
        """Return the current manifest entries of the given runs, preserving the caller's casing of ``run_name``."""
        return _filter_current_entries(
            self._manifests().join(
                runs_df.select("run_name"), lower("db_name") == lower("run_name")
            )
        )

    def _tables_of_one(
        self, run_name: str, table_names: Sequence[str], extra_schema: str = ""
    ) -> dict[str, DataFrame]:
        entries = _filter_current_entries(
            self._manifests().filter(lower("db_name") == lower(lit(run_name)))
        ).collect()
        if any(entry.load_state == LOADING for entry in entries):
            raise LookupError(f"run {run_name!r} is not completely loaded")
        tables = {}
        for name in table_names:
            if not (
                table_entries := [
                    entry for entry in entries if entry.table_name == name
                ]
            ):
                raise LookupError(f"the store has no table {name} of run {run_name!r}")
            # The filter references only partition columns, which enables partition pruning.
            partition_filter = concat_ws("/", "version", "db_name").isin(
                [f"{entry.version}/{entry.db_name}" for entry in table_entries]
            )
            tables[name] = (
                _scan_table(self.versions, name, table_entries, extra_schema)
                .filter(partition_filter)
                .drop("version", "db_name")
            )
        return tables
