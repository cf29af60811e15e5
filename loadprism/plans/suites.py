"""Merge the dumps of each suite (one folder) into a single run, remapping ids to avoid collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, lit, right, struct, xxhash64

from loadprism.concurrency import run_concurrently
from loadprism.functions.text import extract_parent_dir
from loadprism.operators.running import with_running_aggregate
from loadprism.plans.publish import publish_stored_runs
from loadprism.run import SCHEMAS, merge_schemas
from loadprism.sources.dump_files import DumpSource
from loadprism.sources.dump_format import DumpFormat
from loadprism.sources.dump_rows import parse_dump_datasets
from loadprism.sources.exports import ExportFolder
from loadprism.sources.scratch import prepare_lookup_table, materialize
from loadprism.sources.store import RunStore
from loadprism.sources.tables import union_by_name

_POSITION_COLUMNS = ["dump_path", "line_no", "tuple_no"]


def suite_run_name(suite: Column) -> Column:
    """Build the name of a suite's merged run. The hash distinguishes suites that share a suffix or differ only in case."""
    return format_string("suite %s %016x", right(suite, lit(16)), xxhash64(suite))


def _numbered(ids: DataFrame, id_column: str) -> DataFrame:
    """Map each ``dump_path`` and id to a sequential ``new_id``, starting at 1 per suite and ordered by path, then id."""
    ids = materialize(ids.select("dump_path", id_column).dropna().distinct(), "old-ids")
    id_counts = ids.groupBy(
        extract_parent_dir("dump_path").alias("suite"), "dump_path"
    ).count()
    offsets = with_running_aggregate(
        id_counts, ["suite"], "dump_path", "count", ()
    ).selectExpr("dump_path", "before AS earlier")
    ranked = with_running_aggregate(
        ids, ["dump_path"], id_column, "1", band_bits=(16, 16)
    ).join(offsets, "dump_path")
    return ranked.selectExpr(
        "dump_path",
        id_column,
        "coalesce(earlier, 0) + coalesce(before, 0) + 1 AS new_id",
    )


def _find_canonical_scripts(rows: DataFrame) -> DataFrame:
    """Map each dump's scripts to their canonical ``owner``: the position and id of the suite's first script of that name."""
    first_by_id = (
        rows.filter("dataset = 'scripts' AND script_id IS NOT NULL")
        .groupBy("dump_path", "script_id")
        .agg(F.min(struct(*_POSITION_COLUMNS, "script_id", "script_name")).alias("own"))
        .select("*", extract_parent_dir("dump_path").alias("suite"), "own.script_name")
    )
    first_by_name = first_by_id.groupBy("suite", "script_name").agg(
        F.min("own").alias("first")
    )
    joined = first_by_id.join(first_by_name, ["suite", "script_name"], "left")
    return joined.selectExpr("dump_path", "script_id", "coalesce(first, own) AS owner")


def _build_script_id_mapping(
    rows: DataFrame, canonical_scripts: DataFrame
) -> DataFrame:
    """Map each script id to its canonical script's ``new_id``. Orphaned ids get a new id that matches no script."""
    id_mapping = _numbered(rows, "script_id")
    canonical_ids = id_mapping.selectExpr(
        "dump_path AS owner_path", "script_id AS owner_id", "new_id AS owners_new_id"
    )
    canonical_mapping = canonical_scripts.join(
        canonical_ids,
        expr("owner.dump_path = owner_path AND owner.script_id = owner_id"),
    )
    return id_mapping.join(
        canonical_mapping, ["dump_path", "script_id"], "left"
    ).selectExpr("dump_path", "script_id", "coalesce(owners_new_id, new_id) AS new_id")


def merge_suite_rows(parsed_rows: DataFrame) -> DataFrame:
    """Remap the integer ids in ``parse_dump_datasets`` output to be unique per suite, and deduplicate scripts by name.

    Only the first script per id in a dump and per name in a suite is kept; rows of other tables are all kept. Foreign
    keys stay consistent: nulls stay null and orphans stay orphaned. Transactions stay ordered by dump, then original id.
    """
    rows = materialize(parsed_rows, "suite-rows")
    canonical_scripts = materialize(_find_canonical_scripts(rows), "script-owners")
    scripts = rows.filter("dataset = 'scripts'").join(
        canonical_scripts.select("owner.*"), _POSITION_COLUMNS, "left_semi"
    )
    merged = rows.filter("dataset != 'scripts'").unionByName(scripts)
    id_mappings = run_concurrently(
        rows.sparkSession,
        lambda: prepare_lookup_table(
            _build_script_id_mapping(rows, canonical_scripts), "script-ids"
        ),
        lambda: prepare_lookup_table(_numbered(rows, "tx_id"), "tx-ids"),
    )
    for id_column, mapping in zip(("script_id", "tx_id"), id_mappings):
        # Most rows have a null in one of the two ids. Union those back separately to avoid skew on the null join key.
        remapped = merged.join(mapping, ["dump_path", id_column]).withColumn(
            id_column, col("new_id")
        )
        merged = merged.filter(col(id_column).isNull()).unionByName(
            remapped.drop("new_id")
        )
    return merged


def merge_suite_runs(
    dumps: DumpSource, store: RunStore, exports: ExportFolder
) -> DataFrame:
    """Save each suite as one run, overwriting its previous merge, then export the reports and return the runs."""
    if dumps.dump_format.schemas != SCHEMAS:
        raise ValueError("only dumps with integer ids can be merged")
    run_name = suite_run_name(extract_parent_dir("dump_path")).alias("run_name")
    paths = materialize(dumps.paths(), "suite-dumps")
    runs = materialize(paths.select(run_name).distinct(), "suites")
    store.load_runs(
        runs,
        merge_suite_rows(parse_dump_datasets(dumps.text(paths))).select("*", run_name),
    )
    publish_stored_runs(store, runs, exports)
    return runs


def read_suite_rows(store: RunStore, runs: DataFrame) -> DataFrame:
    """Return the union of the merged runs' four tables, with each row's ``suite`` and position in its source dump."""
    tables = store.tables_of_runs(runs)
    rows = union_by_name(
        *(tables.read(name, DumpFormat().origin_schema) for name in SCHEMAS)
    )
    return rows.select(
        extract_parent_dir("dump_path").alias("suite"),
        *_POSITION_COLUMNS,
        "table_name",
        *merge_schemas().names,
    )
