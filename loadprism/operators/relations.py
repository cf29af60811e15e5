"""Joins and filters on a run's tables that are shared by the reports.

The joins keep every column and rely on Catalyst's column pruning. None forces a broadcast, since
all tables except ``scripts`` grow with the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from loadprism.functions.outcomes import succeeded
from loadprism.run import Run


def successful_tx(run: Run) -> DataFrame:
    """Return the ``tx_id`` and ``script_id`` of each successful tx."""
    return run.tx.filter(succeeded()).select(run.keys("tx_id", "script_id"))


def script_names(run: Run) -> DataFrame:
    return run.scripts.select(run.keys("script_id", "script_name"))


def filter_known_scripts(df: DataFrame, run: Run) -> DataFrame:
    """Keep the rows whose ``script_id`` exists in ``scripts``."""
    return df.join(run.scripts, run.keys("script_id"), "left_semi")


def successful_steps(run: Run) -> DataFrame:
    """Return the steps of successful tx, with the tx's ``script_id`` even if it is null or unknown."""
    return run.steps.join(successful_tx(run), run.keys("tx_id"))


def weighted_successful_steps(steps: DataFrame, run: Run) -> DataFrame:
    """Keep the steps of successful tx and add an aggregation ``weight``, the number of copies of the step's tx.

    If keys may repeat, duplicate tx rows are counted before the join to avoid fan-out.
    """
    tx = successful_tx(run)
    if run.keys_may_repeat:
        tx = tx.groupBy(tx.columns).agg(count("*").alias("weight"))
    else:
        tx = tx.withColumn("weight", lit(1))
    return steps.join(tx, run.keys("tx_id"))


def join_requests(
    steps: DataFrame, requests: DataFrame, run: Run, how: str = "inner"
) -> DataFrame:
    """Join steps to their requests. Shared non-key columns, such as ``time_active``, come from the request."""
    join_keys = run.keys("tx_id", "step_id")
    return steps.drop(*(set(requests.columns) - set(join_keys))).join(
        requests, join_keys, how
    )


def left_join_requests(steps: DataFrame, requests: DataFrame, run: Run) -> DataFrame:
    """Return ``join_requests`` plus one null-padded row for each step without requests.

    This avoids a left outer join, in which Spark can't split skewed partitions on the requests side.
    """
    join_keys = run.keys("tx_id", "step_id")
    unmatched_steps = steps.join(
        requests.select(join_keys).distinct(), join_keys, "left_anti"
    ).drop(*(set(requests.columns) - set(join_keys)))
    return join_requests(steps, requests, run).unionByName(
        unmatched_steps, allowMissingColumns=True
    )


def filter_labelled(steps: DataFrame) -> DataFrame:
    return steps.filter(col("label").isNotNull())


def filter_with_duration(df: DataFrame) -> DataFrame:
    return df.filter(col("time_active").isNotNull())


def filter_with_start_time(df: DataFrame) -> DataFrame:
    return df.filter(col("start_time").isNotNull())


def filter_by_path(requests: DataFrame, prefix: str = "") -> DataFrame:
    """Keep the requests whose path is non-null and starts with the literal ``prefix``."""
    return requests.filter(
        col("path").startswith(prefix) if prefix else col("path").isNotNull()
    )
