"""Step duration statistics with iterative outlier removal (sigma clipping).

Clipping only removes values from the two tails of a label's histogram. Spark therefore aggregates the whole
histogram, and a task receives only those sums and a fixed number of bins from each tail, regardless of skew.
The task iterates until the label converges or a tail is exhausted, in which case the next pass loads new tails.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadprism.functions.moments import cast_to_decimal38
from loadprism.functions.sql import named_expressions
from loadprism.operators.percentiles import build_histogram
from loadprism.operators.relations import successful_steps, filter_with_duration
from loadprism.run import Run, single_run
from loadprism.sources.scratch import broadcast_if_small, materialize
from loadprism.sources.tables import union_by_name

#: Output schema of a pass. Until a label converges, ``min_ms`` and ``max_ms`` are only bounds on the remaining durations.
_PASS_SCHEMA = (
    "label string, n bigint, n_kept bigint, rounds int, min_ms bigint, max_ms bigint, avg_ms double, "
    "stddev_ms double, is_settled boolean"
)

# Split each duration into its upper and lower 32 bits so that sums of squares stay exact for any 64-bit value.
_HALF_BITS = 32
_UPPER = cast_to_decimal38(f"shiftright(time_active, {_HALF_BITS})")
_LOWER = cast_to_decimal38(f"time_active & {2**_HALF_BITS - 1}")


def _make_clipping_pass(deviations: int) -> Callable:
    """Return a ``mapInArrow`` function that clips each label until it converges or exhausts ``lows`` or ``highs``.

    Uses Python's arbitrary-precision integers to keep the arithmetic exact.
    """
    schema = to_arrow_schema(StructType.fromDDL(_PASS_SCHEMA))

    def clip_label(summary: dict) -> tuple:
        n, total = summary["n"], int(summary["total"])
        sum_squares = sum(
            int(term) << _HALF_BITS * power
            for power, term in enumerate(summary["squares"])
        )
        bin_counts = dict(summary["lows"] + summary["highs"])
        lower_tail = sorted(dict(summary["lows"]), reverse=True)
        upper_tail = sorted(dict(summary["highs"]))
        low = lower_tail[-1]
        high = upper_tail[-1]
        rounds = 0
        while lower_tail and upper_tail:
            scaled_variance = n * sum_squares - total**2
            scaled_margin = math.isqrt(deviations**2 * scaled_variance)
            low = max(lower_tail[-1], -((scaled_margin - total) // n))
            high = min(upper_tail[-1], (total + scaled_margin) // n)
            if (low, high) == (lower_tail[-1], upper_tail[-1]):
                return (
                    n,
                    rounds,
                    low,
                    high,
                    total / n,
                    math.sqrt(scaled_variance) / n,
                    True,
                )
            rounds += 1
            for tail in (lower_tail, upper_tail):
                while tail and not low <= tail[-1] <= high:
                    count = bin_counts[value := tail.pop()]
                    n = n - count
                    total = total - count * value
                    sum_squares = sum_squares - count * value**2
        return None, rounds, low, high, None, None, False

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                (summary,) = batch.slice(row_index, 1).to_pylist()
                yield pa.record_batch(
                    [
                        [value]
                        for value in (
                            summary["label"],
                            summary["n"],
                            *clip_label(summary),
                        )
                    ],
                    schema,
                )

    return clip_batches


def _summarize_histograms(bins: DataFrame, end_bins: int) -> DataFrame:
    """Return one row per label with its exact sums and the counts of its ``end_bins`` lowest and highest durations."""

    def collect_tail(name: str, order_by: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy("key").orderBy(expr(order_by)))
        tail_bins = bins.withColumn("place", rank).where(col("place") <= end_bins)
        return tail_bins.groupBy("key").agg(
            expr(f"map_from_entries(collect_list((time_active, n))) AS {name}")
        )

    square_terms = (
        f"{_LOWER} * {_LOWER}",
        f"2 * {_LOWER} * {_UPPER}",
        f"{_UPPER} * {_UPPER}",
    )
    squares_sql = f"array({', '.join(f'sum({term} * n)' for term in square_terms)})"
    sums = bins.groupBy("key").agg(
        *named_expressions(
            total=f"sum({cast_to_decimal38('time_active')} * n)",
            squares=squares_sql,
            n="sum(n)",
        )
    )
    tails = collect_tail("lows", "time_active").join(
        collect_tail("highs", "~time_active"), "key"
    )
    return sums.join(tails, "key").selectExpr("key.label", "* EXCEPT (key)")


@single_run
def clipped_step_summary(
    run: Run, deviations: int = 3, end_bins: int = 999
) -> DataFrame:
    """Return duration statistics of successful steps per label, after iterative sigma clipping around the mean.

    ``rounds`` counts the iterations that removed outliers. All comparisons are exact for any duration.
    ``end_bins`` affects only the number of passes, each of which completes at least one iteration.
    """
    # Wrap the label in a struct to make the join key null-safe.
    join_key = struct("label").alias("key")
    bins = remaining_bins = materialize(
        build_histogram(filter_with_duration(successful_steps(run)), ["label"]).select(
            join_key, "*"
        ),
        "histogram",
    )
    pass_results = []
    while True:
        clipped = _summarize_histograms(remaining_bins, end_bins).mapInArrow(
            _make_clipping_pass(deviations), _PASS_SCHEMA
        )
        pass_results.append(materialize(clipped, "clipped-labels"))
        unconverged = (
            broadcast_if_small(pass_results[-1])
            .where("NOT is_settled")
            .select(join_key, "min_ms", "max_ms")
        )
        if unconverged.isEmpty():
            break
        remaining_bins = bins.join(unconverged, "key").where(
            "time_active BETWEEN min_ms AND max_ms"
        )
    converged_stats = {
        name: f"max({name}) FILTER (WHERE is_settled)"
        for name in ("min_ms", "max_ms", "avg_ms", "stddev_ms")
    }
    aggregates = named_expressions(
        n="max(n)", n_kept="max(n_kept)", rounds="int(sum(rounds))", **converged_stats
    )
    return union_by_name(*pass_results).groupBy("label").agg(*aggregates)
