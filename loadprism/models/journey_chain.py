"""Model user journeys as an absorbing Markov chain over step labels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count_if, expr

from loadprism.functions.outcomes import succeeded
from loadprism.functions.sql import named_expressions
from loadprism.operators.relations import filter_labelled
from loadprism.operators.running import with_running_aggregate
from loadprism.operators.skew import MAX_GROUP_ROWS, detect_skewed_groups
from loadprism.run import Run, single_run
from loadprism.sources.scratch import broadcast_if_small, materialize

_log = logging.getLogger(__name__)

#: A label is eliminated once its fan-out is at most this multiple of the median fan-out.
_MAX_FAN_OUT = 8


@single_run
def observed_moves(run: Run, max_tx_steps: int = MAX_GROUP_ROWS) -> DataFrame:
    """Count the transitions (``n``) from each label to each ``next_label``, which is null at the end of a transaction.

    ``n_successes`` counts the transitions that end a successful transaction.
    """
    reversed_steps = filter_labelled(run.steps).select(
        "tx_id", bitwise_not("step_id").alias("place"), "label"
    )
    is_skewed = (
        detect_skewed_groups(reversed_steps, ["tx_id"], max_tx_steps) is not None
    )
    with_next_step = with_running_aggregate(
        reversed_steps,
        ["tx_id"],
        "place",
        "struct(place, label)",
        (16,) if is_skewed else (),
        "max",
    )
    is_success = col("next_label").isNull() & succeeded()
    return (
        with_next_step.groupBy(
            "tx_id", "label", col("before.label").alias("next_label")
        )
        .count()
        .join(run.tx, "tx_id")
        .groupBy("label", "next_label")
        .agg(F.sum("count").alias("n"), count_if(is_success).alias("n_successes"))
    )


def _aggregate_label_transitions(edges: DataFrame) -> DataFrame:
    """Return each label's ``total`` outgoing weight, its ``fan_out`` and whether it has in-edges (``is_target``)."""
    stack_expr = "stack(2, label, weight, next_label, next_label, double(NULL), string(NULL)) AS (label, weight, onward)"
    agg_exprs = named_expressions(
        total="sum(weight)",
        fan_out="count(onward)",
        is_target="bool_or(weight IS NULL)",
    )
    return (
        edges.selectExpr(stack_expr)
        .dropna(subset="label")
        .groupBy("label")
        .agg(*agg_exprs)
    )


def _eliminate_states(
    edges: DataFrame, label_stats: DataFrame, max_fan_out: int, tolerance: float
) -> DataFrame:
    """Replace each edge into a low fan-out label with that label's outgoing edges, and drop the resulting self-loops.

    A label with no incoming edges left affects no other label, so it is deferred until its successors are solved.
    """
    normalized_cols = named_expressions(
        **{name: f"{name} / total" for name in ("weight", "successes", "moves")}
    )
    normalized = edges.join(broadcast_if_small(label_stats), "label")
    normalized = normalized.select(
        "label", "next_label", *normalized_cols, "fan_out", "is_target"
    )
    first_hop = normalized.alias("own")
    second_hop = normalized.filter(col("fan_out") <= max_fan_out).alias("ahead")
    return (
        first_hop.filter(f"next_label IS NULL OR weight > {tolerance}")
        .join(
            second_hop,
            expr(
                "own.next_label = ahead.label AND (own.is_target OR ahead.fan_out = 0)"
            ),
            "left",
        )
        .groupBy(
            "own.label",
            expr(
                "if(ahead.label IS NULL, own.next_label, ahead.next_label) AS next_label"
            ),
        )
        .agg(
            expr("sum(own.weight * coalesce(ahead.weight, 1)) AS weight"),
            expr(
                "sum(own.successes + own.weight * coalesce(ahead.successes, 0)) AS successes"
            ),
            expr("sum(own.moves + own.weight * coalesce(ahead.moves, 0)) AS moves"),
        )
        .filter("NOT label <=> next_label")
    )


@single_run
def journey_success_chance(run: Run, tolerance: float = 1e-17) -> DataFrame:
    """Compute the success probability and expected length of a random walk from each label over observed transitions.

    The chain is solved by state elimination with iterative joins. Each label has weighted edges to other labels,
    plus a terminal edge that accumulates its successes and moves. Each iteration bypasses the low fan-out labels,
    so the many rare labels are eliminated first and the hub labels leading to them never cause a join explosion.
    Among the hubs, each iteration doubles the walk length covered, so even a long polling loop converges in a few
    iterations. An edge is pruned once its probability falls below ``tolerance``. The computation uses no
    subtraction, so a label that can't reach success gets exactly 0.
    """
    transitions = materialize(observed_moves(run), "moves")
    terminal_edges = transitions.groupBy(
        "label", expr("string(NULL) AS next_label")
    ).agg(
        *named_expressions(
            weight="sum(if(next_label IS NULL, n, 0D))",
            successes="sum(n_successes)",
            moves="sum(n)",
        )
    )
    # Excluding self-loops from a label's total weight accounts for any number of repetitions.
    edges = terminal_edges.union(
        transitions.filter("label != next_label").selectExpr(
            "label", "next_label", "n", "0", "0"
        )
    )
    while True:
        label_stats = materialize(_aggregate_label_transitions(edges), "labels")
        median_expr = "approx_percentile(fan_out, 0.5) FILTER (WHERE is_target)"
        n_unsolved, median_fan_out = (
            label_stats.filter("fan_out > 0")
            .selectExpr("count(*)", median_expr)
            .first()
        )
        _log.debug("%d labels are not solved yet", n_unsolved)
        if not n_unsolved:
            break
        edges = materialize(
            _eliminate_states(
                edges, label_stats, _MAX_FAN_OUT * (median_fan_out or 0), tolerance
            ),
            "ways",
        )
    result_cols = named_expressions(
        success_chance="least(successes / weight, 1)",
        expected_moves="greatest(moves / weight, 1)",
    )
    return terminal_edges.selectExpr("label", "moves AS n_steps").join(
        edges.select("label", *result_cols), "label"
    )
