"""Identify the requests responsible for slow steps and failed transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    max_by,
    row_number,
    struct,
    when,
)

from loadprism.functions.moments import coalesce_zero, safe_divide, total
from loadprism.functions.outcomes import is_bad_response, failed
from loadprism.functions.sql import named_expressions
from loadprism.operators.percentiles import build_ranked_histogram, reaches_percentile
from loadprism.operators.relations import (
    filter_labelled,
    filter_with_duration,
    filter_by_path,
    join_requests,
)
from loadprism.operators.running import with_running_aggregate
from loadprism.operators.skew import MAX_GROUP_ROWS, detect_skewed_groups
from loadprism.run import Run, single_run
from loadprism.sources.scratch import prepare_lookup_table

_STEP_KEY = ["tx_id", "step_id"]
_REQUEST_SUMS = ["n_requests", "request_ms", "request_bytes"]


@single_run
def slowest_requests_per_step(run: Run, top: int = 10) -> DataFrame:
    """Return the ``top`` slowest requests for each step label.

    These must belong to the label's ``top`` steps by maximum request duration, so those steps are
    selected first to avoid shuffling the URLs of all other steps. Spark applies both rank limits
    within each task before shuffling by label.
    """
    requests = filter_with_duration(run.requests)

    def select_slowest(df: DataFrame, *tie_breakers: str) -> DataFrame:
        window = Window.partitionBy("label").orderBy(
            desc("time_active"), *_STEP_KEY, *tie_breakers
        )
        return df.withColumn("rank_no", row_number().over(window)).filter(
            col("rank_no") <= top
        )

    max_durations = requests.groupBy(_STEP_KEY).agg(
        F.max("time_active").alias("time_active")
    )
    candidate_steps = prepare_lookup_table(
        select_slowest(join_requests(run.steps, max_durations, run)).select(
            *_STEP_KEY, "label"
        ),
        "slowest-steps",
    )
    ranked = select_slowest(requests.join(candidate_steps, _STEP_KEY), "path", "url")
    return ranked.select("label", "rank_no", *_STEP_KEY, "path", "url", "time_active")


@single_run
def tail_request_drivers(run: Run, percent: float = 95) -> DataFrame:
    """Compare each path's time per step between a label's slow steps (above the percentile) and its other steps."""
    steps = filter_with_duration(filter_labelled(run.steps))
    thresholds = (
        build_ranked_histogram(steps, ["label"])
        .filter(reaches_percentile(percent))
        .groupBy("label")
        .agg(
            F.min("time_active").alias("threshold_ms"),
            F.min(col("n_below") + col("n")).alias("n_usual_steps"),
            F.max(col("n_total") - col("n_below") - col("n")).alias("n_slow_steps"),
        )
    )
    thresholds = prepare_lookup_table(
        thresholds.filter(col("n_slow_steps") > 0), "thresholds"
    )
    flagged_steps = steps.join(thresholds, "label").select(
        *_STEP_KEY, "label", (col("time_active") > col("threshold_ms")).alias("is_slow")
    )
    is_slow = col("is_slow")
    duration = col("time_active")
    return (
        join_requests(
            flagged_steps, filter_with_duration(filter_by_path(run.requests)), run
        )
        .groupBy("label", "path")
        .agg(
            count_if(is_slow).alias("n_slow_requests"),
            total(when(is_slow, duration)).alias("slow_ms"),
            total(when(~is_slow, duration)).alias("usual_ms"),
        )
        .filter(col("n_slow_requests") > 0)
        .join(thresholds, "label")
        .select(
            "label",
            "path",
            "threshold_ms",
            "n_slow_steps",
            "n_slow_requests",
            safe_divide("slow_ms", "n_slow_steps").alias("slow_ms_per_step"),
            safe_divide("usual_ms", "n_usual_steps").alias("usual_ms_per_step"),
        )
    )


def _aggregate_step_totals(intervals: DataFrame, band_bits: Sequence[int]) -> DataFrame:
    """Sum request metrics per step and compute ``busy_ms``, the length of the union of its intervals.

    In start order, each interval contributes only the part after the latest preceding end time.
    """
    with_previous_finish = with_running_aggregate(
        intervals, _STEP_KEY, "start", "finish", band_bits, combine="max"
    )
    busy_ms = expr("sum(greatest(finish - greatest(start, before), 0)) AS busy_ms")
    return with_previous_finish.groupBy(_STEP_KEY).agg(
        *(F.sum(name).alias(name) for name in _REQUEST_SUMS), busy_ms
    )


@single_run
def step_network_time(run: Run, max_step_requests: int = MAX_GROUP_ROWS) -> DataFrame:
    """Return each step's time with and without requests in flight, and its bytes not attributed to any request.

    For skewed steps, requests are pre-aggregated by start millisecond and processed in buckets of about a minute.
    """
    duration_sql = "if(start_time IS NOT NULL AND time_active > 0, time_active, NULL)"
    intervals = run.requests.dropna(subset=_STEP_KEY).select(
        *_STEP_KEY,
        *named_expressions(
            start="unix_millis(start_time)",
            finish=f"unix_millis(start_time) + {duration_sql}",
        ),
        *named_expressions(
            n_requests="1", request_ms=duration_sql, request_bytes="bytes"
        ),
    )
    is_skewed = detect_skewed_groups(intervals, _STEP_KEY, max_step_requests)
    if is_skewed is None:
        totals = _aggregate_step_totals(intervals, band_bits=())
    else:
        merged = intervals.filter(is_skewed).groupBy(*_STEP_KEY, "start")
        merged = merged.agg(
            F.max("finish").alias("finish"),
            *(F.sum(name).alias(name) for name in _REQUEST_SUMS),
        )
        totals = _aggregate_step_totals(
            intervals.filter(~is_skewed), band_bits=()
        ).union(_aggregate_step_totals(merged, band_bits=(16,)))
    return run.steps.join(totals, _STEP_KEY, "left").select(
        *_STEP_KEY,
        "label",
        *(
            coalesce_zero(name).alias(name)
            for name in ("n_requests", "request_ms", "busy_ms")
        ),
        *named_expressions(
            other_ms="time_active - coalesce(busy_ms, 0)",
            byte_gap="bytes - coalesce(request_bytes, 0)",
        ),
    )


@single_run
def failed_tx_breakdown(run: Run) -> DataFrame:
    """Return each failed transaction with its last step and that step's earliest bad request."""
    failures = run.tx.filter(failed()).select("tx_id", "script_id", "err_msg")
    last_steps = (
        run.steps.join(failures, "tx_id", "left_semi")
        .groupBy("tx_id")
        .agg(
            F.max("step_id").alias("step_id"), max_by("label", "step_id").alias("label")
        )
    )
    request_columns = ["path", "status_code", "time_active"]
    nulls_last_key = [
        field
        for name in ["start_time", *request_columns]
        for field in (col(name).isNull(), col(name))
    ]
    bad_requests = (
        run.requests.filter(is_bad_response())
        .groupBy(_STEP_KEY)
        .agg(count("*").alias("n_bad"), F.min(struct(*nulls_last_key)).alias("first"))
    )
    return (
        failures.join(last_steps, "tx_id", "left")
        .join(bad_requests, _STEP_KEY, "left")
        .select(
            *failures.columns,
            "step_id",
            "label",
            coalesce_zero("n_bad").alias("n_bad_requests"),
            *(f"first.{name}" for name in request_columns),
        )
    )


@single_run
def failure_request_lift(run: Run) -> DataFrame:
    """For each path and bad status code, return the failure rate of affected transactions relative to all others."""
    outcomes = run.tx.select("tx_id", failed().alias("failed"))
    run_totals = outcomes.agg(
        struct(count("*").alias("n_tx"), count_if("failed").alias("n_failed"))
    ).scalar()
    other_rate = safe_divide(
        col("run.n_failed") - col("n_failed"), col("run.n_tx") - col("n_tx")
    )
    return (
        filter_by_path(run.requests)
        .filter(is_bad_response())
        .select("tx_id", "path", "status_code")
        .distinct()
        .join(outcomes, "tx_id")
        .groupBy("path", "status_code")
        .agg(count("*").alias("n_tx"), count_if("failed").alias("n_failed"))
        .withColumn("run", run_totals)
        .withColumns(
            {"failure_rate": safe_divide("n_failed", "n_tx"), "other_rate": other_rate}
        )
        .withColumn("lift", safe_divide("failure_rate", "other_rate"))
        .drop("run")
    )
