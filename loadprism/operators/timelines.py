"""Time series metrics for a run. Rows are bucketed into UTC-aligned time slots by their own ``start_time``."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    expr,
    row_number,
    timestamp_micros,
)

from loadprism.functions import moments
from loadprism.functions.clock import to_time_slot, slot_start
from loadprism.functions.moments import (
    coalesce_zero,
    safe_divide,
    total,
    cast_to_decimal38,
)
from loadprism.functions.outcomes import failed
from loadprism.functions.sql import named_expressions
from loadprism.operators.percentiles import (
    nearest_rank_percentile,
    build_ranked_histogram,
    strict_percentiles_s,
)
from loadprism.operators.relations import (
    filter_with_start_time,
    filter_labelled,
    successful_steps,
    filter_with_duration,
)
from loadprism.operators.running import with_running_aggregate
from loadprism.run import Run, single_run
from loadprism.sources.scratch import broadcast_if_small, materialize
from loadprism.sources.tables import union_by_name

_MICROS_PER_MS = 1000
_MICROS_PER_MINUTE = 60_000_000

#: Durations are capped so the end time can't overflow. A request this long already ends after any valid timestamp.
_MAX_DURATION_MS = 10**15


def _group_by_minute(df: DataFrame) -> GroupedData:
    return filter_with_start_time(df).groupBy(
        to_time_slot("start_time").alias("minute")
    )


@single_run
def load_timeline(run: Run) -> DataFrame:
    """Return per-minute totals of transactions, failures, steps, requests and bytes, plus mean step duration."""
    table_metrics = [
        _group_by_minute(run.tx).agg(
            count("*").alias("n_tx"), count_if(failed()).alias("n_failed")
        ),
        _group_by_minute(run.steps).agg(
            count("*").alias("n_steps"), avg("time_active").alias("avg_step_ms")
        ),
        _group_by_minute(run.requests).agg(
            count("*").alias("n_requests"), F.sum("bytes").alias("request_bytes")
        ),
    ]
    count_columns = ["n_tx", "n_failed", "n_steps", "n_requests", "request_bytes"]
    minute_metrics = (
        union_by_name(*table_metrics)
        .groupBy("minute")
        .agg(
            *(total(name).alias(name) for name in count_columns),
            F.max("avg_step_ms").alias("avg_step_ms"),
        )
    )
    return with_running_aggregate(
        minute_metrics, [], "minute", "n_tx", band_bits=(12,)
    ).select(
        slot_start(col("minute")).alias("minute_start"),
        *count_columns,
        "avg_step_ms",
        (coalesce_zero("before") + col("n_tx")).alias("tx_so_far"),
    )


@single_run
def concurrency_timeline(run: Run) -> DataFrame:
    """Return the peak number of in-flight requests per minute, measured at request start times.

    Start and end events are netted per microsecond, and the running sum is computed in buckets of about one
    second. This spreads bursts across tasks, and a request that spans hours costs no more than any other.
    """
    start_us = "unix_micros(start_time)"
    duration_us = f"least(time_active, {_MAX_DURATION_MS}) * {_MICROS_PER_MS}"
    event_counts = (
        filter_with_start_time(run.requests)
        .filter(col("time_active") > 0)
        .selectExpr(
            f"posexplode(array({start_us}, {start_us} + {duration_us})) AS (is_end, instant)"
        )
        .groupBy("instant")
        .agg(*named_expressions(started="sum(1 - is_end)", ended="sum(is_end)"))
    )
    # Pack the in-flight count and the time left in the minute into one number, so max() picks the earliest peak.
    max_offset_us = _MICROS_PER_MINUTE - 1
    in_flight = "coalesce(before, 0) + started - ended"
    remaining_us = f"{max_offset_us} - pmod(instant, {_MICROS_PER_MINUTE})"
    return (
        with_running_aggregate(
            event_counts, [], "instant", "started - ended", band_bits=(20, 16)
        )
        .filter(col("started") > 0)
        .groupBy(to_time_slot(timestamp_micros("instant")).alias("minute"))
        .agg(
            *named_expressions(
                n_started="sum(started)",
                peak=f"max(({in_flight}) * {_MICROS_PER_MINUTE} + {remaining_us})",
            )
        )
        .select(
            slot_start(col("minute")).alias("minute_start"),
            "n_started",
            *named_expressions(
                peak_in_flight=f"peak DIV {_MICROS_PER_MINUTE}",
                peak_at=f"timestamp_micros(minute * {_MICROS_PER_MINUTE} + {max_offset_us} - peak % {_MICROS_PER_MINUTE})",
            ),
        )
    )


def compute_load_per_minute(run: Run) -> DataFrame:
    """Count the steps that start in each ``minute`` as its ``load``, and materialize the result."""
    return materialize(
        _group_by_minute(run.steps).agg(count("*").alias("load")), "minute-loads"
    )


@single_run
def latency_under_load(run: Run, bands: int = 10) -> DataFrame:
    """Return the mean, median and p95 latency of successful steps per label and load band (10% of peak by default)."""
    minute_loads = compute_load_per_minute(run)
    load_band = ceil(
        col("load") * bands / minute_loads.agg(F.max("load")).scalar()
    ).cast("int")
    steps = (
        filter_with_duration(successful_steps(run))
        .withColumn("minute", to_time_slot("start_time"))
        .join(
            broadcast_if_small(minute_loads).withColumn("load_band", load_band),
            "minute",
        )
    )
    group_keys = ["label", "load_band"]
    return (
        build_ranked_histogram(steps, group_keys)
        .groupBy(group_keys)
        .agg(
            *moments.histogram_moments(),
            nearest_rank_percentile(50).alias("median_ms"),
            nearest_rank_percentile(95).alias("p95_ms"),
        )
        .select(
            *group_keys, "n", moments.mean_ms().alias("avg_ms"), "median_ms", "p95_ms"
        )
    )


@single_run
def rolling_step_percentiles(
    run: Run, window: str = "30 minutes", every: str = "10 minutes"
) -> DataFrame:
    """Compute the report percentiles of all steps per label over sliding windows."""
    steps = filter_labelled(run.steps).select(
        "label", "time_active", F.window("start_time", window, every)
    )
    group_keys = ["label", "window_start"]
    histogram = build_ranked_histogram(
        steps.withColumn("window_start", col("window.start")), group_keys
    )
    return histogram.groupBy(group_keys).agg(
        F.sum("n").alias("n_steps"), *strict_percentiles_s()
    )


@single_run
def failure_episodes(run: Run, slot_minutes: int = 5, factor: int = 2) -> DataFrame:
    """Find consecutive time slots in which a script's failure rate is at least ``factor`` times its overall rate."""
    slot_counts = (
        run.tx.dropna(subset=["script_id", "start_time"])
        .groupBy("script_id", to_time_slot("start_time", slot_minutes).alias("slot"))
        .agg(count("*").alias("n_tx"), count_if(failed()).alias("n_failed"))
    )
    # Pre-aggregation limits skew: even for a hot script, the window partition has only one row per slot.
    script_window = Window.partitionBy("script_id")
    return (
        slot_counts.withColumns(
            {
                "all_tx": F.sum("n_tx").over(script_window),
                "all_failed": F.sum("n_failed").over(script_window),
            }
        )
        .filter(
            f"{cast_to_decimal38('n_failed')} * all_tx >= {factor} * {cast_to_decimal38('n_tx')} * all_failed AND n_failed > 0"
        )
        .withColumn(
            "episode", col("slot") - row_number().over(script_window.orderBy("slot"))
        )
        .groupBy("script_id", "episode")
        .agg(
            slot_start(F.min("slot"), slot_minutes).alias("episode_start"),
            slot_start(F.max("slot") + 1, slot_minutes).alias("episode_end"),
            F.sum("n_tx").alias("n_tx"),
            F.sum("n_failed").alias("n_failed"),
        )
        .drop("episode")
    )


@single_run
def latency_change_points(run: Run, min_steps: int = 10) -> DataFrame:
    """For each label, find the minute that best splits its successful steps into two segments by mean duration."""
    minute_totals = (
        filter_with_start_time(
            filter_with_duration(filter_labelled(successful_steps(run)))
        )
        .groupBy("label", to_time_slot("start_time").alias("minute"))
        .agg(count("*").alias("n"), F.sum("time_active").alias("ms"))
    )
    # Pre-aggregation limits skew: even for a hot label, the window partition has only one row per minute.
    label_window = Window.partitionBy("label").orderBy("minute")
    preceding_window = label_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = label_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_totals = {}
    for name in ("n", "ms"):
        segment_totals[f"{name}_before"] = F.sum(name).over(preceding_window)
        segment_totals[f"{name}_after"] = F.sum(name).over(full_window) - F.sum(
            name
        ).over(preceding_window)
    # The score is n_before * n_after * (difference of means) ** 2, with the difference in exact integer arithmetic.
    scaled_mean_diff = f"{cast_to_decimal38('ms_before')} * n_after - {cast_to_decimal38('ms_after')} * n_before"
    score = expr(f"pow({scaled_mean_diff}, 2) / (double(n_before) * n_after)")
    return (
        minute_totals.withColumns(segment_totals)
        .filter((col("n_before") >= min_steps) & (col("n_after") >= min_steps))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("label").orderBy(score.desc(), "minute")
            ),
        )
        .filter(col("place") == 1)
        .select(
            "label",
            slot_start(col("minute")).alias("change_at"),
            "n_before",
            "n_after",
            safe_divide("ms_before", "n_before").alias("avg_before_ms"),
            safe_divide("ms_after", "n_after").alias("avg_after_ms"),
        )
    )
