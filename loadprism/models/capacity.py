"""Forecast the load at which each step would exceed its latency or failure rate threshold.

Load is the number of steps started per minute across the whole site.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    max_by,
    median,
    sqrt,
    struct,
    when,
)

from loadprism.functions.clock import to_time_slot
from loadprism.functions.moments import safe_divide
from loadprism.functions.outcomes import failed, succeeded
from loadprism.functions.sql import named_expressions
from loadprism.operators.relations import filter_labelled
from loadprism.run import Run, single_run
from loadprism.sources.scratch import prepare_lookup_table, materialize
from loadprism.sources.tables import union_by_name

#: Candidate exponents for ``a + b * (load / peak load) ** power``, from linear growth to a sharp knee.
_POWERS = [1, 2, 3, 4]

#: A positive slope is significant only if it is at least this many standard errors above zero.
_SIGNIFICANCE = 3.0
_LOAD_BANDS = 5


def _aggregate_by_label_and_slot(run: Run, slot_minutes: int) -> DataFrame:
    """Aggregate step counts, failures and log durations per label and time slot.

    A failure is attributed to the last step of its transaction. Durations come from successful transactions only.
    """
    steps = run.steps.withColumn("slot", to_time_slot("start_time", slot_minutes))
    log_ms = when(succeeded(), log("time_active")).alias("y")
    last_steps = steps.groupBy("tx_id").agg(
        max_by(struct("label", "slot"), "step_id").alias("last")
    )
    failures = last_steps.join(run.tx.filter(failed()), "tx_id").select(
        "last.*", lit(1).alias("failure")
    )
    return (
        union_by_name(
            steps.join(run.tx, "tx_id", "left").select(
                "label", "slot", "step_id", log_ms
            ),
            failures,
        )
        .dropna(subset="slot")
        .groupBy("label", "slot")
        .agg(
            *named_expressions(n="count(step_id)", n_failed="count(failure)"),
            *named_expressions(
                n_timed="count(y)", log_ms="sum(y)", log_ms_squared="sum(y * y)"
            ),
        )
    )


def _get_non_outage_slots(label_slot_stats: DataFrame, slot_minutes: int) -> DataFrame:
    """Return each slot's ``relative_load``, excluding outages (slots with far more failures than their load predicts)."""
    slots = label_slot_stats.groupBy("slot").agg(
        F.sum("n").alias("n"), F.sum("n_failed").alias("n_failed")
    )
    load_band_window = Window.partitionBy(ceil(col("relative_load") * _LOAD_BANDS))
    expected_failures = col("n") * median(col("n_failed") / col("n")).over(
        load_band_window
    )
    return (
        slots.withColumn("peak", slots.agg(F.max("n")).scalar())
        .withColumn("relative_load", col("n") / col("peak"))
        .withColumn(
            "tolerated",
            1.5 * expected_failures + _SIGNIFICANCE * sqrt(expected_failures + 1),
        )
        .filter(col("n_failed") <= col("tolerated"))
        .select(
            "slot", "relative_load", (col("peak") / slot_minutes).alias("peak_load")
        )
    )


def _fit_load_curve(count_col: str, sum_col: str, sum_squares_col: str) -> Column:
    """Build an aggregate for the least-squares fit of y on ``x``. The slope is 0 unless significantly positive."""
    count = f"nullif(sum({count_col}), 0)"
    sum_x = f"sum({count_col} * x)"
    sum_y = f"double(sum({sum_col}))"
    ss_xx = f"(sum({count_col} * x * x) - {sum_x} * {sum_x} / {count})"
    ss_xy = f"(sum({sum_col} * x) - {sum_x} * {sum_y} / {count})"
    slope = f"if({ss_xx} > 1e-9 * {count}, {ss_xy} / {ss_xx}, NULL)"
    ss_residual = (
        f"(sum({sum_squares_col}) - {sum_y} * {sum_y} / {count} - {slope} * {ss_xy})"
    )
    is_significant = (
        f"{slope} * {ss_xy} * ({count} - 2) > {_SIGNIFICANCE**2} * {ss_residual}"
    )
    effective_slope = f"if({slope} > 1e-9 AND {is_significant}, {slope}, 0)"
    intercept = f"({sum_y} - {effective_slope} * {sum_x}) / {count}"
    return struct(
        *named_expressions(
            residual=ss_residual, power="power", idle=intercept, rise=effective_slope
        )
    )


def _load_at_increase(curve_col: str, increase: Column) -> Column:
    """Return the load at which a curve exceeds its idle value by ``increase``, or null if it never does."""
    relative_load = F.pow(
        safe_divide(increase, f"{curve_col}.rise"), 1 / col(f"{curve_col}.power")
    )
    return when(increase <= 0, 0.0).otherwise(relative_load * col("peak_load"))


@single_run
def capacity_forecast(
    run: Run,
    max_slowdown: float = 2.0,
    max_failure_rate: float = 0.05,
    slot_minutes: int = 5,
    min_steps: int = 30,
) -> DataFrame:
    """Estimate the load at which each label would get ``max_slowdown`` times slower or exceed ``max_failure_rate``.

    Geometric mean duration and failure rate are each regressed on load over the run's ramps, excluding
    outages. A limit is null if the data shows no significant increase. ``capacity`` is the lower of the two
    limits and ``headroom`` is its ratio to the run's peak load; values above 1 are extrapolations.

    Returns one row per non-null label. ``status`` is ``limited``, ``no_rise`` or ``too_few_steps``. The last means
    fewer than ``min_steps`` timestamped steps outside outages (``n_steps``), in which case the estimates are null.
    """
    label_slot_stats = materialize(
        _aggregate_by_label_and_slot(run, slot_minutes), "load-cells"
    )
    has_enough_steps = col("n_steps") >= max(min_steps, 1)
    curves = (
        filter_labelled(label_slot_stats)
        .join(
            prepare_lookup_table(
                _get_non_outage_slots(label_slot_stats, slot_minutes), "calm-slots"
            ),
            "slot",
        )
        .withColumn("power", explode(lit(_POWERS)))
        .withColumn("x", F.pow("relative_load", "power"))
        .groupBy("label", "peak_load", "power")
        .agg(
            F.sum("n").alias("n_steps"),
            _fit_load_curve("n_timed", "log_ms", "log_ms_squared").alias("latency"),
            _fit_load_curve("n", "n_failed", "n_failed").alias("failures"),
        )
        .groupBy("label", "n_steps", "peak_load")
        .agg(
            *(
                F.min(when(has_enough_steps, col(name))).alias(name)
                for name in ("latency", "failures")
            )
        )
        .join(filter_labelled(run.steps).select("label").distinct(), "label", "right")
        .fillna(0, ["n_steps"])
    )
    idle_failure_rate = col("failures.idle")
    limits = curves.select(
        "label",
        "n_steps",
        "peak_load",
        exp("latency.idle").alias("idle_ms"),
        exp(col("latency.idle") + col("latency.rise")).alias("peak_ms"),
        _load_at_increase("latency", lit(math.log(max_slowdown))).alias(
            "latency_limit"
        ),
        when(has_enough_steps, greatest(idle_failure_rate, lit(0.0))).alias(
            "idle_failure_rate"
        ),
        when(
            has_enough_steps, least(idle_failure_rate + col("failures.rise"), lit(1.0))
        ).alias("peak_failure_rate"),
        _load_at_increase("failures", max_failure_rate - idle_failure_rate).alias(
            "failure_limit"
        ),
    )
    capacity = least("latency_limit", "failure_limit")
    limited_by = when(capacity == col("latency_limit"), "latency").when(
        capacity.isNotNull(), "failures"
    )
    headroom = capacity / col("peak_load")
    status = (
        when(~has_enough_steps, "too_few_steps")
        .when(capacity.isNull(), "no_rise")
        .otherwise("limited")
    )
    return limits.withColumns(
        {
            "capacity": capacity,
            "limited_by": limited_by,
            "headroom": headroom,
            "status": status,
        }
    )
