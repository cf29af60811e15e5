"""The main job: ingest SQL dumps and export a report with overall, error and breakdown sections."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from loadprism.concurrency import run_concurrently
from loadprism.operators.error_reports import error_summary
from loadprism.operators.request_reports import PAGE_ORDER, page_breakdown
from loadprism.operators.step_reports import overall_report
from loadprism.plans.ingest import ingest_dumps, stored_runs
from loadprism.run import SCHEMAS, Run, single_run
from loadprism.sources.dump_files import DumpFolder, DumpSource
from loadprism.sources.exports import CSV_OPTIONS, ExportFolder, Section
from loadprism.sources.store import RunStore, single_run_df
from loadprism.sources.versions import VersionLog

# Report sections. Each column is defined as (name, type, display header).
OVERALL = Section(
    "overall",
    (
        ("label", "string", "Steps"),
        ("script_name", "string", "ScriptName"),
        ("n", "bigint", "Count"),
        ("min_s", "double", "Min"),
        ("max_s", "double", "Max"),
        ("avg_s", "double", "Avg"),
        ("stddev_s", "double", "Std Dev"),
        ("avg_bytes", "double", "Avg Bytes"),
        ("p85_s", "double", "85th"),
        ("p90_s", "double", "90th"),
        ("p95_s", "double", "95th"),
    ),
    order=("label",),
)
ERRORS = Section(
    "errors",
    (
        ("err_msg", "string", "Error Message"),
        ("error_count", "bigint", "Error Count"),
        ("script_id", "bigint", "Script ID"),
        ("script_name", "string", "Script Name"),
    ),
    order=("script_name", "err_msg"),
)
BREAKDOWN = Section(
    "breakdown",
    (
        ("label", "string", "Step"),
        ("path", "string", "Path"),
        ("url", "string", "URL"),
        ("tx_id", "bigint", "Transaction"),
        ("time_active", "bigint", "Time Active"),
        ("script_id", "bigint", "Script ID"),
        ("script_name", "string", "Script Name"),
    ),
    order=PAGE_ORDER,
)
REPORT_SECTIONS = {
    OVERALL: overall_report,
    ERRORS: error_summary,
    BREAKDOWN: page_breakdown,
}


def _build_sections(run: Run) -> dict[Section, DataFrame]:
    run.validated()
    return {
        section: build_report(run) for section, build_report in REPORT_SECTIONS.items()
    }


@single_run
def publish_run_report(run: Run, run_name: str, exports: ExportFolder) -> None:
    """Export the full report for one run, overwriting its previous export."""
    sections = {
        section: df.withColumn("run_name", lit(run_name))
        for section, df in _build_sections(run).items()
    }
    exports.write(single_run_df(exports.spark, run_name), sections)


def publish_stored_runs(
    store: RunStore,
    runs: DataFrame,
    exports: ExportFolder,
    schemas: Mapping[str, StructType] = SCHEMAS,
    collation: str | None = None,
) -> None:
    """Export the full report for each run in ``runs``, using one query plan per section across all runs."""
    exports.write(runs, _build_sections(store.runs(runs, schemas).collated(collation)))


def open_output(
    spark: SparkSession, output_folder: str
) -> tuple[RunStore, ExportFolder]:
    """Return the run store and export folder under ``output_folder``."""
    return RunStore(spark, f"{output_folder}/runs"), ExportFolder(
        spark, f"{output_folder}/reports"
    )


def save_audit_log(df: DataFrame, output_folder: str, kind: str) -> str:
    """Write a job's findings or actions as CSV to a new folder under ``<output>/<kind>`` and return its path."""
    version_log = VersionLog(df.sparkSession, f"{output_folder}/{kind}")
    folder = version_log.folder(version_log.begin())
    df.orderBy(df.columns).write.options(**CSV_OPTIONS).csv(folder)
    return folder


def publish_dump_reports(
    spark: SparkSession,
    dumps: str | DumpSource,
    output_folder: str,
    collation: str | None = None,
) -> ExportFolder:
    """Ingest each dump in a folder as a stored run and export its report.

    Runs that are already stored aren't reloaded, but their reports are still exported. The action taken for each file
    is logged under ``<output>/ingests``. For other dump formats, such as those with string ids, pass a ``DumpFolder``
    instead of a path. Set ``collation`` to ``UTF8_LCASE`` to group labels and messages case-insensitively.
    """
    dumps = DumpFolder(spark, dumps) if isinstance(dumps, str) else dumps
    store, exports = open_output(spark, output_folder)
    actions = ingest_dumps(dumps, store)
    run_concurrently(
        spark,
        lambda: save_audit_log(actions, output_folder, "ingests"),
        lambda: publish_stored_runs(
            store, stored_runs(actions), exports, dumps.dump_format.schemas, collation
        ),
    )
    return exports
