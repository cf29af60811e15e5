"""Attribute a step's blocking time to request paths, accounting for concurrent requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    lead,
    percentile_approx,
    try_divide,
    when,
)

from loadprism.functions.sql import named_expressions
from loadprism.operators.relations import (
    filter_with_start_time,
    successful_steps,
    join_requests,
)
from loadprism.operators.skew import MAX_GROUP_ROWS, detect_skewed_groups
from loadprism.run import Run, single_run
from loadprism.sources.scratch import prepare_lookup_table

_STEP_KEY = ["tx_id", "step_id"]

#: Number of time segments that a skewed step is split into, at quantiles of its request start times.
_NUM_SEGMENTS = 256


def _sweep_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Compute ``shared_ms`` and ``sole_ms`` contributions by label and path with a sweep line.

    Each interval represents ``n`` requests. Each group has two running sums of elapsed time: one weighted
    by 1 / requests in flight, and one that advances only while a single path is in flight. A path's time
    is the value of these sums at its end events minus their value at its start events.
    """
    events = intervals.selectExpr(
        *keys, "label", "path", "stack(2, start, n, finish, -n) AS (instant, change)"
    )
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    path_window = (
        Window.partitionBy(*keys, "path")
        .orderBy("instant", "change")
        .rowsBetween(*running_frame)
    )
    in_flight = F.sum("change").over(path_window)
    group_window = Window.partitionBy(keys).orderBy("instant")
    gap = lead("instant").over(group_window) - col("instant")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        events.withColumn(
            "path_change",
            (in_flight > 0).cast("int") - (in_flight > col("change")).cast("int"),
        )
        .withColumns(
            {
                "shared_gap": try_divide(
                    gap, F.sum("change").over(group_window.rowsBetween(*running_frame))
                ),
                "sole_gap": when(
                    F.sum("path_change").over(group_window.rowsBetween(*running_frame))
                    == 1,
                    gap,
                ),
            }
        )
        .select(
            "label",
            "path",
            (-col("change") * F.sum("shared_gap").over(preceding_window)).alias(
                "shared_ms"
            ),
            (-col("path_change") * F.sum("sole_gap").over(preceding_window)).alias(
                "sole_ms"
            ),
        )
    )


def _split_into_segments(intervals: DataFrame) -> DataFrame:
    """Clip intervals to each time segment (``stretch``) they overlap, merging identical ones and summing ``n``."""
    quantiles = [i / _NUM_SEGMENTS for i in range(1, _NUM_SEGMENTS)]
    boundaries = intervals.groupBy(_STEP_KEY).agg(
        array_distinct(percentile_approx("start", quantiles)).alias("cuts")
    )
    segment_ids_sql = "sequence(size(filter(cuts, cut -> cut <= start)), size(filter(cuts, cut -> cut < finish)))"
    clipped_bounds = named_expressions(
        start="greatest(start, get(cuts, stretch - 1))",
        finish="least(finish, get(cuts, stretch))",
    )
    return (
        intervals.join(prepare_lookup_table(boundaries, "stretches"), _STEP_KEY)
        .selectExpr("*", f"explode({segment_ids_sql}) AS stretch")
        .groupBy(*_STEP_KEY, "stretch", "label", "path", *clipped_bounds)
        .agg(F.sum("n").alias("n"))
    )


@single_run
def path_blocking_time(run: Run, max_step_requests: int = MAX_GROUP_ROWS) -> DataFrame:
    """Return total, shared and exclusive request time per label and path, for successful transactions.

    ``shared_ms`` splits each millisecond equally among a step's in-flight requests, so a label's shares sum
    to the total wait time of its steps. ``sole_ms`` is the time in which no other path was in flight: the
    guaranteed saving from a faster path. Skewed steps are split into time segments and processed in parallel.
    """
    requests = filter_with_start_time(run.requests).filter(col("time_active") > 0)
    start_sql = "unix_millis(start_time)"
    intervals = join_requests(successful_steps(run), requests, run).select(
        *_STEP_KEY,
        "label",
        "path",
        *named_expressions(
            start=start_sql, finish=f"{start_sql} + time_active", n="1L"
        ),
    )
    is_skewed = detect_skewed_groups(
        requests.dropna(subset=_STEP_KEY), _STEP_KEY, max_step_requests
    )
    contributions = _sweep_intervals(
        intervals if is_skewed is None else intervals.filter(~is_skewed), _STEP_KEY
    )
    if is_skewed is not None:
        contributions = contributions.union(
            _sweep_intervals(
                _split_into_segments(intervals.filter(is_skewed)),
                [*_STEP_KEY, "stretch"],
            )
        )
    return (
        contributions.unionByName(intervals.drop(*_STEP_KEY), allowMissingColumns=True)
        .groupBy("label", "path")
        .agg(
            *named_expressions(n_requests="sum(n)", request_ms="sum(finish - start)"),
            *named_expressions(
                shared_ms="sum(shared_ms)", sole_ms="coalesce(sum(sole_ms), 0)"
            ),
        )
        # Clamp the sum so that floating-point error cannot push it out of bounds.
        .withColumn(
            "shared_ms", expr("least(greatest(shared_ms, sole_ms), request_ms)")
        )
    )
