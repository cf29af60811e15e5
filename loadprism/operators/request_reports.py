"""Request-level reports for successful tx: requests per step and response times per API path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, lit

from loadprism.concurrency import run_concurrently
from loadprism.functions import moments
from loadprism.operators.relations import (
    filter_known_scripts,
    script_names,
    successful_tx,
    weighted_successful_steps,
    filter_by_path,
    join_requests,
    left_join_requests,
)
from loadprism.operators.skew import MAX_GROUP_ROWS, detect_skewed_groups
from loadprism.run import Run
from loadprism.sources.scratch import prepare_lookup_table, materialize

#: The API path prefix of the site under test, and the step positions included in the API breakdown.
API_PREFIX = "/app/api"
API_POSITIONS = (1, 2, 3, 4, 5)

#: Sort order of the page breakdown. The columns after the label are only deterministic tie-breakers.
PAGE_ORDER = ("script_name", "tx_id", "label", "path", "url", "time_active")


def api_breakdown(
    run: Run, prefix: str = API_PREFIX, positions: Sequence[int] = API_POSITIONS
) -> DataFrame:
    """Return response times per step label and API path, in script order and slowest first within a step."""
    steps = run.steps.filter(col("step").isin(list(positions))).withColumn(
        "copies", lit(1)
    )
    if run.keys_may_repeat:
        grouped_steps = steps.groupBy(run.keys("tx_id", "step_id", "label"))
        steps = grouped_steps.agg(
            F.min("step").alias("step"), count("*").alias("copies")
        )
    return (
        join_requests(
            weighted_successful_steps(steps, run),
            filter_by_path(run.requests, prefix),
            run,
        )
        .groupBy(run.keys("label", "path"))
        .agg(F.min("step").alias("step_no"), *moments.row_moments("copies * weight"))
        .select(*run.keys("label", "path", "step_no"), *moments.request_statistics())
        .orderBy(*run.keys("step_no"), desc_nulls_last("avg_ms"), "label", "path")
    )


def first_successful_tx(run: Run) -> DataFrame:
    """Return the lowest successful ``tx_id`` for each ``script_id``."""
    return (
        successful_tx(run)
        .groupBy(run.keys("script_id"))
        .agg(F.min("tx_id").alias("tx_id"))
    )


def representative_tx(run: Run) -> DataFrame:
    """Return each script's first successful tx as its representative. Scripts without one are excluded."""
    representatives = run.scripts.join(first_successful_tx(run), run.keys("script_id"))
    return representatives.select(run.keys("script_id", "title", "tx_id"))


def page_breakdown(run: Run) -> DataFrame:
    """Return every step and request of each script's representative tx; a step without requests keeps one row.

    The representative tx are selected first and used to filter both large tables, each of which is scanned once.
    """
    representatives = prepare_lookup_table(
        filter_known_scripts(first_successful_tx(run), run), "examples"
    )

    def materialize_representative_rows(df: DataFrame, *columns: str) -> DataFrame:
        matched_df = df.join(
            representatives,
            run.keys("tx_id"),
            "inner" if "script_id" in columns else "left_semi",
        )
        return materialize(
            matched_df.select(run.keys("tx_id", "step_id", *columns)), "example-rows"
        )

    steps, requests = run_concurrently(
        representatives.sparkSession,
        lambda: materialize_representative_rows(run.steps, "label", "script_id"),
        lambda: materialize_representative_rows(
            run.requests, "path", "url", "time_active"
        ),
    )
    return (
        left_join_requests(steps, requests, run)
        .join(script_names(run), run.keys("script_id"))
        .select(
            run.keys(
                "label",
                "path",
                "url",
                "tx_id",
                "time_active",
                "script_id",
                "script_name",
            )
        )
        .orderBy(run.keys(*PAGE_ORDER))
    )


def request_details(run: Run, max_step_requests: int = MAX_GROUP_ROWS) -> DataFrame:
    """Return all steps and requests of successful tx as one flat table; a step without requests keeps one row.

    The requests' join keys are checked for skew first. A single left join then reads each table once, unless a step
    has well over ``max_step_requests`` requests, in which case equivalent joins that Spark can split are used.
    """
    tx_with_script_name = successful_tx(run).join(
        script_names(run), run.keys("script_id"), "left"
    )
    steps = run.steps.join(tx_with_script_name, run.keys("tx_id"))
    step_columns = run.keys(
        "script_id", "script_name", "tx_id", "step_id", "step", "label"
    )
    if (
        detect_skewed_groups(
            run.requests, run.keys("tx_id", "step_id"), max_step_requests
        )
        is None
    ):
        details = join_requests(steps, run.requests, run, "left")
    else:
        details = left_join_requests(steps, run.requests, run)
    return details.select(*step_columns, "path", "url", "time_active", "bytes")
