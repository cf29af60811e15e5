"""Load SQL dumps of web load tests and report on them."""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loadprism.operators.request_reports import API_POSITIONS, API_PREFIX
from loadprism.operators.resent_dumps import reconcile_resent_dumps
from loadprism.plans import curation, ingest, publish, results, suites
from loadprism.run import SCHEMAS, TEXT_ID_SCHEMAS
from loadprism.session import build_session
from loadprism.sources.database import Database
from loadprism.sources.dump_definitions import dump_schema_check
from loadprism.sources.dump_files import NON_DUMP_PATTERN, DumpFolder
from loadprism.sources.dump_format import DumpFormat
from loadprism.sources.scratch import materialize
from loadprism.streaming.dumps import dump_monitor

#: Maps JDBC properties to environment variables, which keep passwords out of the process list.
_CREDENTIAL_ENV_VARS = {
    "user": "LOADPRISM_DB_USER",
    "password": "LOADPRISM_DB_PASSWORD",
}


def _open_dump_folder(spark: SparkSession, options: argparse.Namespace) -> DumpFolder:
    dump_format = DumpFormat(options.schemas, options.multiline, options.corrections)
    return DumpFolder(spark, options.dumps, dump_format, options.not_dumps)


def _write_and_summarize(
    df: DataFrame, options: argparse.Namespace, log_type: str, outcome_col: str
) -> None:
    """Write the full result under the output directory and print the row count per outcome."""
    log_dir = publish.save_audit_log(df, options.output, log_type)
    for outcome, count in sorted(df.groupBy(outcome_col).count().collect()):
        print(f"{outcome}: {count}")
    print(f"All rows are in {log_dir}")


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new dumps and export each run's overall, error and breakdown sections."""
    publish.publish_dump_reports(
        spark, _open_dump_folder(spark, options), options.output, options.collation
    )


def _run_results(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new dumps, fill each run's Result and api_breakdown tables and export Result."""
    store, exports = publish.open_output(spark, options.output)
    settings = options.api_prefix, options.positions, options.collation
    actions = results.dump_to_result_tables(
        _open_dump_folder(spark, options), store, exports, *settings
    )
    _write_and_summarize(actions, options, "ingests", "action")


def _run_check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Without loading, check that dumps declare the needed columns usably."""
    dumps = _open_dump_folder(spark, options)
    paths = dumps.paths()
    _write_and_summarize(
        dump_schema_check(paths, dumps.text(paths)), options, "checks", "status"
    )


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new dumps and record what was done with each file."""
    store, _ = publish.open_output(spark, options.output)
    actions = ingest.ingest_dumps(_open_dump_folder(spark, options), store)
    _write_and_summarize(
        ingest.ingest_summary(actions, store), options, "ingests", "action"
    )


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the dumps of each folder into one run and export its report."""
    suites.merge_suite_runs(
        _open_dump_folder(spark, options), *publish.open_output(spark, options.output)
    )


def _run_reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare re-sent dumps, which aren't loaded, with the first dump of their run."""
    _write_and_summarize(
        materialize(
            reconcile_resent_dumps(_open_dump_folder(spark, options)), "changes"
        ),
        options,
        "changes",
        "status",
    )


def _run_import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import a run from a database and export its report."""
    store, exports = publish.open_output(spark, options.output)
    properties = {
        name: os.environ[env_var]
        for name, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    database = Database(options.jdbc_url, properties)
    run = ingest.import_run_from_database(
        database, store, options.run, schemas=options.schemas
    )
    publish.publish_run_report(run.collated(options.collation), options.run, exports)


def _run_validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check a stored run for gaps and bad values."""
    store, _ = publish.open_output(spark, options.output)
    run = store.run(options.run, options.schemas)
    curation.validate_run(run, options.run, store).orderBy("check_name").show(
        truncate=False
    )


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep loading dumps into an archive as they arrive."""
    dump_monitor(_open_dump_folder(spark, options), options.output).watch(options.every)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadprism", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, *arguments: str, reports: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, schemas=SCHEMAS)
        add = subparser.add_argument
        for argument in arguments:
            add(argument)
        add(
            "--text-ids",
            dest="schemas",
            action="store_const",
            const=TEXT_ID_SCHEMAS,
            help="ids are text",
        )
        if "dumps" in arguments:
            add(
                "--multiline",
                action="store_true",
                help="statements may run over several lines",
            )
            add(
                "--corrections",
                action="store_true",
                help="apply INSERT IGNORE and REPLACE",
            )
            add(
                "--not-dumps",
                default=NON_DUMP_PATTERN,
                help="a regular expression for paths to pass over",
            )
        if reports:
            add(
                "--collation",
                help="how labels, paths and messages compare, such as UTF8_LCASE",
            )
        return subparser

    add_command("report", _run_report, "dumps", "output", reports=True)
    results_parser = add_command(
        "results", _run_results, "dumps", "output", reports=True
    )
    results_parser.add_argument("--api-prefix", default=API_PREFIX)
    results_parser.add_argument(
        "--positions", type=int, nargs="+", default=API_POSITIONS
    )
    add_command("check", _run_check, "dumps", "output")
    add_command("ingest", _run_ingest, "dumps", "output")
    add_command("merge", _run_merge, "dumps", "output")
    add_command("reconcile", _run_reconcile, "dumps", "output")
    add_command("import", _run_import, "jdbc_url", "run", "output", reports=True)
    add_command("validate", _run_validate, "run", "output")
    add_command("watch", _run_watch, "dumps", "output").add_argument(
        "--every", type=int, default=60, help="seconds"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.job(build_session(options.master), options)
