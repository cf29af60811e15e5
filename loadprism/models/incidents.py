"""Detect latency and error incidents in a run and rank their likely root causes.

A request counts as an ``error`` *hit* if its response is bad, and as a ``latency`` hit if it takes several
times as long as its endpoint's baseline. A *slice* is the traffic with given values for a subset of the
dimensions script, step label, host and endpoint.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping,
    log,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from loadprism.functions.clock import to_time_slot, slot_start
from loadprism.functions.outcomes import is_bad_response
from loadprism.functions.sql import named_expressions
from loadprism.functions.text import extract_authority, normalize_endpoint, extract_host
from loadprism.operators.relations import filter_with_start_time, script_names
from loadprism.run import Run, single_run
from loadprism.sources.scratch import prepare_lookup_table, materialize

DIMENSIONS = ["script_id", "label", "host", "endpoint"]

_KINDS = ["latency", "error"]
_INCIDENT_KEY = ["kind", "first_slot", "last_slot"]

#: Minimum number of affected transactions and minimum log-likelihood ratio for a slot to raise an alarm.
_MIN_AFFECTED_TX = 5
_MIN_LOG_LIKELIHOOD_RATIO = 12.0

#: Complexity penalty: each extra dimension must raise a cause's log-likelihood ratio by this fraction to pay off.
_DIMENSION_PENALTY = 0.05

#: Pseudo-count of baseline requests that smooths rare dimension combinations towards the site-wide rate.
_PRIOR_REQUESTS = 10


def _log_likelihood_ratio() -> Column:
    """Return the Poisson log-likelihood ratio of ``hits`` against ``expected``, as in Kulldorff's scan statistic.

    It peaks for the slice that exactly matches the affected traffic: a wider one dilutes it, a narrower one loses hits.
    """
    return expr("if(hits > expected, hits * ln(hits / expected) - hits + expected, 0)")


def _unpivot_by_kind(df: DataFrame) -> DataFrame:
    return df.unpivot(df.drop(*_KINDS).columns, _KINDS, "kind", "hits")


def _aggregate_slices(
    df: DataFrame, keys: Sequence[str], max_dimensions: int, **aggregates: str
) -> DataFrame:
    """Aggregate by ``keys`` and ``slice``, a struct of the grouped dimensions' names (``named``) and values."""
    grouping_sets = [
        [*keys, *dims]
        for size in range(max_dimensions + 1)
        for dims in combinations(DIMENSIONS, size)
    ]
    grouped_dims = array_compact(
        array(*(when(grouping(name) == 0, name) for name in DIMENSIONS))
    ).alias("named")
    grouped = df.groupingSets(grouping_sets, *keys, *DIMENSIONS).agg(
        grouped_dims, *named_expressions(**aggregates)
    )
    return grouped.select(
        *keys, struct("named", *DIMENSIONS).alias("slice"), *aggregates
    )


def _aggregate_by_slot_and_dimensions(
    run: Run, slot_minutes: int, slow_factor: float
) -> DataFrame:
    """Count requests (``n``) and hits of each kind by slot and all dimensions. Hits are also grouped by ``hit_tx``."""
    requests = filter_with_start_time(run.requests)
    path_stats = requests.groupBy("path").agg(
        *named_expressions(n="count(ln(time_active))", log_ms="sum(ln(time_active))")
    )
    baselines = path_stats.groupBy(normalize_endpoint("path").alias("endpoint")).agg(
        expr("try_divide(sum(log_ms), sum(n)) AS usual")
    )
    is_slow = log("time_active") > col("usual") + math.log(slow_factor)
    steps = run.steps.join(run.tx, "tx_id", "left").select(
        "tx_id", "step_id", "script_id", "label"
    )
    return (
        requests.withColumns(
            {"endpoint": normalize_endpoint("path"), "host": extract_authority("url")}
        )
        .join(prepare_lookup_table(baselines, "usual-durations"), "endpoint", "left")
        .join(steps, ["tx_id", "step_id"], "left")
        .withColumn("hit_tx", when(is_slow | is_bad_response(), col("tx_id")))
        .groupBy(
            to_time_slot("start_time", slot_minutes).alias("slot"),
            *DIMENSIONS,
            "hit_tx",
        )
        .agg(
            count("*").alias("n"),
            count_if(is_slow).alias("latency"),
            count_if(is_bad_response()).alias("error"),
        )
        .withColumn("host", extract_host("host"))
    )


def _detect_incident_slots(slot_counts: DataFrame, alarm_factor: float) -> DataFrame:
    """Return the slots that raise an alarm site-wide or for any single script, label, host or endpoint.

    Consecutive slots form an incident, from ``first_slot`` to ``last_slot``. Hits within a transaction are
    correlated, so the log-likelihood ratio is scaled down to the number of distinct affected transactions.
    Every window partition holds at most one row per slot.
    """
    totals = _aggregate_slices(
        slot_counts, ["slot"], 1, n="sum(n)", latency="sum(latency)", error="sum(error)"
    )
    slice_window = Window.partitionBy("kind", "slice")
    baseline_rate = (F.sum("hits").over(slice_window) - col("hits") + 1) / (
        F.sum("n").over(slice_window) - col("n") + 1
    )
    tx_counts = _aggregate_slices(
        _unpivot_by_kind(slot_counts).filter("hits > 0"),
        ["kind", "slot"],
        1,
        n_hit_tx="count(DISTINCT hit_tx)",
    )
    incident_window = Window.partitionBy("kind", "streak")
    return (
        _unpivot_by_kind(totals)
        .withColumn("expected", col("n") * baseline_rate)
        .filter(col("hits") >= col("expected") * alarm_factor)
        .join(
            tx_counts.filter(col("n_hit_tx") >= _MIN_AFFECTED_TX),
            ["kind", "slot", "slice"],
        )
        .filter(
            _log_likelihood_ratio() * col("n_hit_tx")
            >= col("hits") * _MIN_LOG_LIKELIHOOD_RATIO
        )
        .select("kind", "slot")
        .distinct()
        .withColumn(
            "streak",
            col("slot") - row_number().over(Window.partitionBy("kind").orderBy("slot")),
        )
        .withColumns(
            {
                "first_slot": F.min("slot").over(incident_window),
                "last_slot": F.max("slot").over(incident_window),
            }
        )
    )


def _compare_to_baseline(
    slot_counts: DataFrame, incident_slots: DataFrame
) -> DataFrame:
    """Return requests, hits and the hits ``expected`` at the non-incident rate, by incident and all dimensions."""
    # Wrap the dimensions in a struct to get a null-safe join key.
    periods = (
        _unpivot_by_kind(slot_counts)
        .join(incident_slots, ["kind", "slot"], "left")
        .groupBy(*_INCIDENT_KEY, struct(*DIMENSIONS).alias("leaf"))
        .agg(*named_expressions(n="sum(n)", hits="sum(hits)"))
    )
    periods = materialize(periods, "incident-periods")
    baseline = periods.filter("first_slot IS NULL").selectExpr(
        "kind", "leaf", "n AS calm_n", "hits AS calm_hits"
    )
    site_rates = baseline.groupBy("kind").agg(
        expr("(sum(calm_hits) + 1) / (sum(calm_n) + 1) AS site_rate")
    )
    baseline_rate = f"(coalesce(calm_hits, 0) + {_PRIOR_REQUESTS} * site_rate) / (coalesce(calm_n, 0) + {_PRIOR_REQUESTS})"
    return (
        periods.filter("first_slot IS NOT NULL")
        .join(baseline, ["kind", "leaf"], "left")
        .join(site_rates, "kind")
        .selectExpr(
            *_INCIDENT_KEY, "leaf.*", "n", "hits", f"n * {baseline_rate} AS expected"
        )
    )


def _deduplicate_slices(slices: DataFrame) -> DataFrame:
    """Deduplicate slices that cover the same traffic, keeping the one with the fewest dimensions.

    For example, an endpoint served by a single host covers the same traffic with or without that host.
    """
    by_traffic = slices.groupBy(*_INCIDENT_KEY, "n", "hits", "traffic")
    return by_traffic.agg(
        *named_expressions(
            expected="max(expected)", slice="min_by(slice, (size(slice.named), slice))"
        )
    )


@single_run
def incident_root_causes(
    run: Run,
    top: int = 5,
    slot_minutes: int = 5,
    slow_factor: float = 3.0,
    alarm_factor: float = 2.5,
) -> DataFrame:
    """Return the ``top`` candidate root causes of each incident; ``rank_no`` 1 is the best.

    ``cause`` lists the dimensions that define the slice, or is ``site`` for all traffic; the other
    dimensions are null. ``explained_share`` is the slice's share of the site-wide excess hits.
    """
    slot_counts = materialize(
        _aggregate_by_slot_and_dimensions(run, slot_minutes, slow_factor),
        "incident-cells",
    )
    leaves = _compare_to_baseline(
        slot_counts,
        prepare_lookup_table(
            _detect_incident_slots(slot_counts, alarm_factor), "incident-slots"
        ),
    )
    # Slices with the same leaves cover the same traffic, so fingerprint each slice by XORing its leaf hashes.
    hashed_leaves = leaves.withColumn("mark", xxhash64(to_json(struct(*DIMENSIONS))))
    sum_exprs = {name: f"sum({name})" for name in ("n", "hits", "expected")}
    slices = _aggregate_slices(
        hashed_leaves,
        _INCIDENT_KEY,
        len(DIMENSIONS),
        **sum_exprs,
        traffic="bit_xor(mark)",
    )
    site_excess = leaves.groupBy(_INCIDENT_KEY).agg(
        expr("sum(hits - expected) AS site_excess")
    )
    rank_window = Window.partitionBy(_INCIDENT_KEY).orderBy(desc("score"), "slice")
    return (
        _deduplicate_slices(slices.filter("hits > expected"))
        .withColumn(
            "score",
            _log_likelihood_ratio()
            / F.pow(1 + _DIMENSION_PENALTY, F.size("slice.named")),
        )
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top)
        .select("*", "slice.*")
        .join(site_excess, _INCIDENT_KEY)
        .join(script_names(run), "script_id", "left")
        .select(
            "kind",
            slot_start(col("first_slot"), slot_minutes).alias("incident_start"),
            slot_start(col("last_slot") + 1, slot_minutes).alias("incident_end"),
            "rank_no",
            expr("if(size(named) = 0, 'site', array_join(named, '+')) AS cause"),
            "script_name",
            *DIMENSIONS,
            *named_expressions(n_requests="n", n_hit="hits", n_expected="expected"),
            expr(
                "(hits - expected) / greatest(hits - expected, site_excess) AS explained_share"
            ),
            "score",
        )
    )
