"""Data quality checks for missing, invalid and duplicate data that would silently affect a run's reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, explode, lit, struct, xxhash64

from loadprism.concurrency import run_concurrently
from loadprism.functions.moments import total
from loadprism.operators.skew import aggregate_with_scaled_partitions
from loadprism.run import Run, single_run
from loadprism.sources.scratch import prepare_lookup_table
from loadprism.sources.tables import union_by_name

#: Check names by table.
CHECKS = {
    "scripts": ["script_never_ran"],
    "tx": ["tx_unknown_script", "tx_bad_success", "tx_without_steps"],
    "step": ["step_orphan", "step_no_label", "step_bad_time"],
    "object": ["object_orphan", "object_bad_time", "object_repeated"],
}


def _find_unmatched_rows(
    df: DataFrame, reference_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return rows with no match in ``reference_df``. Missing keys are found first to avoid shuffling wide rows."""
    all_keys = union_by_name(
        df.selectExpr(*keys, "false AS is_known"),
        reference_df.selectExpr(*keys, "true AS is_known"),
    ).dropna()
    missing_keys = aggregate_with_scaled_partitions(
        all_keys, keys, bool_or("is_known").alias("is_known")
    ).filter("NOT is_known")
    unmatched_df = df.join(
        prepare_lookup_table(missing_keys.select(keys), "missing-keys"),
        keys,
        "left_semi",
    )
    return unmatched_df.unionByName(
        df.filter(" OR ".join(f"{key} IS NULL" for key in keys))
    )


def _find_duplicate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per set of exact duplicate requests, with the number of extra copies as ``occurrences``.

    Rows with a unique hash of their ids and measures are filtered out first. Only the rest are compared on all columns.
    """
    digest = xxhash64("tx_id", "step_id", "time_active", "bytes")
    digest_counts = aggregate_with_scaled_partitions(
        requests.select(digest.alias("digest")), ["digest"], count("*").alias("n")
    )
    duplicate_digests = prepare_lookup_table(
        digest_counts.filter("n > 1").select("digest"), "shared-digests"
    )
    candidates = requests.select(digest.alias("digest"), struct("*").alias("row")).join(
        duplicate_digests, "digest", "left_semi"
    )
    grouped_candidates = candidates.select("row.*").groupBy(
        [f"`{name}`" for name in requests.columns]
    )
    return grouped_candidates.agg((count("*") - 1).alias("occurrences")).filter(
        col("occurrences") > 0
    )


@single_run
def offending_rows(run: Run) -> DataFrame:
    """Return each row that fails a check with its ``check_name``, under the union of all tables' required columns.

    ``occurrences`` is 1, except that a duplicated request is listed once with its number of extra copies.
    """
    scripts = run.scripts
    tx = run.tx
    steps = run.steps
    requests = run.requests
    success, label = col("success"), col("label")
    has_invalid_duration = col("time_active").isNull() | (col("time_active") < 0)
    tx_without_steps, orphan_steps, orphan_requests, duplicate_requests = (
        run_concurrently(
            requests.sparkSession,
            lambda: _find_unmatched_rows(tx, steps, ["tx_id"]),
            lambda: _find_unmatched_rows(steps, tx, ["tx_id"]),
            lambda: _find_unmatched_rows(requests, steps, ["tx_id", "step_id"]),
            lambda: _find_duplicate_requests(requests),
        )
    )
    violations_by_check = {
        "script_never_ran": scripts.join(
            tx.select("script_id").distinct(), "script_id", "left_anti"
        ),
        "tx_unknown_script": tx.join(scripts, "script_id", "left_anti"),
        "tx_bad_success": tx.filter(success.isNull() | ~success.isin(0, 1)),
        "tx_without_steps": tx_without_steps,
        "step_orphan": orphan_steps,
        "step_no_label": steps.filter(label.isNull() | (label == "")),
        "step_bad_time": steps.filter(has_invalid_duration),
        "object_orphan": orphan_requests,
        "object_bad_time": requests.filter(has_invalid_duration),
        "object_repeated": duplicate_requests,
    }
    violation_dfs = [
        violations_by_check[check].select(
            lit(check).alias("check_name"),
            (
                "occurrences"
                if check == "object_repeated"
                else lit(1).alias("occurrences")
            ),
            *run.schemas[table].names,
        )
        for table, checks in CHECKS.items()
        for check in checks
    ]
    return union_by_name(*violation_dfs)


@single_run
def check_summary(run: Run, offenders: DataFrame) -> DataFrame:
    """Return one row per check, with its table's row count and the number of violations from ``offending_rows``."""
    row_counts = [
        run.table(table)
        .agg(count("*").alias("n_rows"))
        .withColumn("check_name", explode(lit(checks)))
        for table, checks in CHECKS.items()
    ]
    return (
        union_by_name(*row_counts)
        .unionByName(
            offenders.select("check_name", "occurrences"), allowMissingColumns=True
        )
        .groupBy("check_name")
        .agg(total("n_rows").alias("n_rows"), total("occurrences").alias("n_bad"))
    )
