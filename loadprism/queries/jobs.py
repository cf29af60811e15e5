"""Jobs for stored tables and exports. Each job writes to a scratch folder, then reads back and returns its output."""

from __future__ import annotations

import posixpath
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadprism.operators import request_reports, result_tables
from loadprism.operators.result_tables import rename_to_report_columns
from loadprism.plans import curation, incremental, publish, results
from loadprism.queries import sql_parts as sql
from loadprism.queries.reports import (
    API_BREAKDOWN_SQL,
    ERROR_SUMMARY_SQL,
    OVERALL_REPORT_SQL,
    PAGE_BREAKDOWN_SQL,
    STEP_SUMMARY_SQL,
)
from loadprism.run import API_BREAKDOWN, ID_COLUMNS, RESULT
from loadprism.sources.exports import ExportFolder
from loadprism.sources.scratch import scratch_folder
from loadprism.sources.store import RunStore
from loadprism.sources.tables import read_run, union_by_name

#: Cutoff timestamps of the collector's batches.
BATCH_END_TIMES = tuple(datetime(2025, 3, 12, hour, tzinfo=UTC) for hour in (0, 4, 8))

_ZERO_FILLED_RESULT_SQL = f"""
SELECT label, step_no, n, {sql.coalesce_to_zero("min_s", "max_s")}, p85_s, p90_s, p95_s,
       {sql.coalesce_to_zero("avg_s", "stddev_s", "avg_bytes")}
FROM ({sql.add_percentiles(STEP_SUMMARY_SQL)})"""

#: Select list that maps the report columns to the ``api_breakdown`` table schema.
STORED_API_COLUMNS = """
    label AS steps, path AS uri, coalesce(avg_ms, 0) AS avg_resp_time, coalesce(min_ms, 0)::DOUBLE AS min_resp_time,
    coalesce(max_ms, 0)::DOUBLE AS max_resp_time, coalesce(stddev_ms, 0) AS std_devi_time,
    coalesce(avg_bytes, 0) AS avg_bytes"""


def run_name_from_folder(data_dir: str) -> str:
    return posixpath.basename(data_dir.rstrip("/"))


def create_scratch_store(spark: SparkSession) -> RunStore:
    return RunStore(spark, scratch_folder(spark, "runs"))


def read_exported_sections(exports: ExportFolder, id_type: str = "bigint") -> DataFrame:
    """Read all three sections of a single run's report and union them by column name."""
    sections = (
        section.retyped(ID_COLUMNS, id_type) for section in publish.REPORT_SECTIONS
    )
    df = union_by_name(
        *(
            exports.read(section).withColumn("section", lit(section.name))
            for section in sections
        )
    )
    leading_columns = ["section", "label", "script_id"]
    return df.select(*leading_columns, *df.drop("run_name", *leading_columns).columns)


def publish_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the overall, error and breakdown sections as CSV and return their union."""
    exports = ExportFolder(spark, scratch_folder(spark, "reports"))
    publish.publish_run_report(
        read_run(spark, data_dir), run_name_from_folder(data_dir), exports
    )
    return read_exported_sections(exports)


PUBLISH_RUN_REPORT_SQL = f"""
SELECT section, label, script_id, * EXCLUDE (section, label, script_id) FROM (
    SELECT 'overall' AS section, * FROM ({OVERALL_REPORT_SQL})
    UNION ALL BY NAME SELECT 'errors' AS section, * FROM ({ERROR_SUMMARY_SQL})
    UNION ALL BY NAME SELECT 'breakdown' AS section, * FROM ({PAGE_BREAKDOWN_SQL}))"""


def result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that ``store_result_table`` would write, using the stored column names."""
    return result_tables.result_table(read_run(spark, data_dir))


_STORED_COLUMN_ALIASES = ", ".join(
    f'{name} AS "{alias}"' for name, alias in result_tables.RESULT_COLUMNS.items()
)

RESULT_TABLE_SQL = f"SELECT {_STORED_COLUMN_ALIASES} FROM ({_ZERO_FILLED_RESULT_SQL})"


def api_breakdown_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that ``store_api_breakdown`` would write, using the stored column names."""
    return result_tables.api_breakdown_table(read_run(spark, data_dir))


API_BREAKDOWN_TABLE_SQL = f"""
SELECT * RENAME (avg_bytes AS AvgBytes) FROM (SELECT {STORED_API_COLUMNS} FROM ({API_BREAKDOWN_SQL}))"""


def store_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write statistics and percentiles per label to the run's ``Result`` table."""
    store = create_scratch_store(spark)
    run_name = run_name_from_folder(data_dir)
    results.store_result_table(read_run(spark, data_dir), run_name, store)
    return rename_to_report_columns(store.table(run_name, RESULT))


STORE_RESULT_TABLE_SQL = f"SELECT * EXCLUDE (step_no) FROM ({_ZERO_FILLED_RESULT_SQL})"


def store_api_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write response times per label and API path to the run's ``api_breakdown`` table."""
    store = create_scratch_store(spark)
    run_name = run_name_from_folder(data_dir)
    results.store_api_breakdown(read_run(spark, data_dir), run_name, store)
    return store.table(run_name, API_BREAKDOWN).withColumnRenamed(
        "AvgBytes", "avg_bytes"
    )


STORE_API_BREAKDOWN_SQL = f"SELECT {STORED_API_COLUMNS} FROM ({API_BREAKDOWN_SQL})"


def export_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ``Result`` and export it as CSV in step order; ``row_no`` is the row number in the export."""
    run = read_run(spark, data_dir)
    store = create_scratch_store(spark)
    run_name = run_name_from_folder(data_dir)
    exports = ExportFolder(spark, scratch_folder(spark, "reports"))
    results.store_result_table(run, run_name, store)
    results.export_result_table(run_name, store, exports)
    return exports.read(results.RESULT_SECTION, numbered=True).drop("run_name")


EXPORT_RESULT_TABLE_SQL = f"""
SELECT row_number() OVER (ORDER BY step_no NULLS FIRST, label NULLS FIRST) AS row_no,
       label, n, min_s, max_s, avg_s, p85_s, p90_s, p95_s, stddev_s, avg_bytes
FROM ({_ZERO_FILLED_RESULT_SQL})"""


def request_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all steps and requests of successful transactions as a denormalized table for drill-down."""
    store = create_scratch_store(spark)
    run_name = run_name_from_folder(data_dir)
    store.save_table(
        run_name,
        "request_details",
        request_reports.request_details(read_run(spark, data_dir)),
        "replace",
    )
    return store.table(run_name, "request_details")


REQUEST_DETAILS_SQL = f"""
SELECT script_id, script_name, tx_id, step_id, step, label, path, url, o.time_active, o.bytes
FROM {sql.SUCCESSFUL_STEPS} LEFT JOIN scripts USING (script_id) LEFT JOIN tx_objects o USING (tx_id, step_id)"""


def validate_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rows that fail any of ten data quality checks and return the violation count per check."""
    return curation.validate_run(
        read_run(spark, data_dir),
        run_name_from_folder(data_dir),
        create_scratch_store(spark),
    )


VALIDATE_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{check_name}' AS check_name, count(*) AS n_rows, count(*) FILTER (is_bad) AS n_bad "
    f"FROM (SELECT {violation_predicate} AS is_bad FROM {table} r)"
    for check_name, table, violation_predicate in [
        (
            "script_never_ran",
            "scripts",
            "NOT EXISTS (FROM tx WHERE script_id = r.script_id)",
        ),
        (
            "tx_unknown_script",
            "tx",
            "NOT EXISTS (FROM scripts WHERE script_id = r.script_id)",
        ),
        ("tx_bad_success", "tx", "coalesce(success, -1) NOT IN (0, 1)"),
        ("tx_without_steps", "tx", "NOT EXISTS (FROM tx_steps WHERE tx_id = r.tx_id)"),
        ("step_orphan", "tx_steps", "NOT EXISTS (FROM tx WHERE tx_id = r.tx_id)"),
        ("step_no_label", "tx_steps", "coalesce(label, '') = ''"),
        ("step_bad_time", "tx_steps", "coalesce(time_active, -1) < 0"),
        (
            "object_orphan",
            "tx_objects",
            "NOT EXISTS (FROM tx_steps WHERE tx_id = r.tx_id AND step_id = r.step_id)",
        ),
        ("object_bad_time", "tx_objects", "coalesce(time_active, -1) < 0"),
        ("object_repeated", "tx_objects", "row_number() OVER (PARTITION BY r) > 1"),
    ]
)


def merge_result_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the run's rows into stored step statistics, in four batches split by ``logged_at``."""
    totals = incremental.StepTotals(spark, scratch_folder(spark, "step-totals"))
    incremental.merge_logged_batches(read_run(spark, data_dir), BATCH_END_TIMES, totals)
    return totals.statistics()


_BATCH_NO_TEMPLATE = "4 - " + " - ".join(
    f"coalesce({{0}}.logged_at < '{end}', false)::INT" for end in BATCH_END_TIMES
)

MERGE_RESULT_BATCHES_SQL = f"""
SELECT label, count(time_active) AS n, min(time_active) AS min_ms, max(time_active) AS max_ms,
       avg(time_active) AS avg_ms, stddev_pop(time_active) AS stddev_ms,
       min(entered) AS first_batch, max(entered) AS last_batch
FROM (SELECT s.*, greatest({_BATCH_NO_TEMPLATE.format("s")}, {_BATCH_NO_TEMPLATE.format("t")}) AS entered
      FROM tx_steps s JOIN tx t USING (tx_id) WHERE success = 1)
GROUP BY label"""


def sample_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store up to 20 whole transactions per script and outcome as a separate run; return them with sample weights."""
    sample_name = f"{run_name_from_folder(data_dir)}_sample"
    return curation.sample_run(
        read_run(spark, data_dir), sample_name, create_scratch_store(spark)
    )
