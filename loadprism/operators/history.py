"""Compare runs across dumps. Dumps in the same directory form a suite, and path order is treated as chronological."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, lead, lit, struct, when

from loadprism.functions import moments
from loadprism.functions.moments import coalesce_zero, safe_divide
from loadprism.functions.outcomes import succeeded
from loadprism.functions.text import extract_parent_dir
from loadprism.operators.percentiles import (
    nearest_rank_percentile,
    build_ranked_histogram,
)
from loadprism.operators.relations import filter_labelled, filter_with_duration
from loadprism.sources.dump_rows import parse_dump_rows
from loadprism.sources.scratch import materialize


def _assign_to_current_and_next_dump(metrics: DataFrame, lines: DataFrame) -> DataFrame:
    """Emit each row of ``metrics`` once for its own dump (``is_own``) and once for the next dump in the suite.

    Adds ``suite`` and ``base_path``, the dump before ``dump_path``. Grouping the result aligns each
    run with its predecessor without computing the metrics twice.
    """
    suite_window = Window.partitionBy("suite").orderBy("dump_path")
    current_path = col("dump_path")

    def build_assignment(dump_path: Column, base_path: Column, is_own: bool) -> Column:
        return struct(
            dump_path.alias("dump_path"),
            base_path.alias("base_path"),
            lit(is_own).alias("is_own"),
        )

    assignments = array(
        build_assignment(current_path, lag(current_path).over(suite_window), True),
        build_assignment(lead(current_path).over(suite_window), current_path, False),
    )
    dumps = (
        lines.select("dump_path")
        .distinct()
        .withColumn("suite", extract_parent_dir("dump_path"))
        .withColumn("uses", assignments)
    )
    return (
        metrics.join(dumps, "dump_path")
        .select(*metrics.drop("dump_path").columns, "suite", inline("uses"))
        .filter(col("dump_path").isNotNull())
    )


def run_regression(lines: DataFrame) -> DataFrame:
    """Compare each label's mean and 95th percentile duration of successful steps with the previous run."""
    rows = parse_dump_rows(lines, ["tx", "step"]).select(
        "dump_path", "tx_id", "success", "label", "time_active"
    )
    rows = materialize(rows, "dump-rows")
    steps = filter_with_duration(filter_labelled(rows)).join(
        rows.filter(succeeded()), ["dump_path", "tx_id"], "left_semi"
    )
    statistics = (
        build_ranked_histogram(steps, ["dump_path", "label"])
        .groupBy("dump_path", "label")
        .agg(*moments.histogram_moments(), nearest_rank_percentile(95).alias("p95_ms"))
        .select("dump_path", "label", "n", moments.mean_ms().alias("avg_ms"), "p95_ms")
    )
    comparison_columns = [
        F.max(when(col("is_own") == is_own, col(name))).alias(prefix + name)
        for name in ("n", "avg_ms", "p95_ms")
        for prefix, is_own in (("", True), ("base_", False))
    ]
    return (
        _assign_to_current_and_next_dump(statistics, lines)
        .filter(col("base_path").isNotNull())
        .groupBy("dump_path", "base_path", "label")
        .agg(*comparison_columns)
        .fillna(0, ["n", "base_n"])
        .withColumn("avg_ratio", safe_divide("avg_ms", "base_avg_ms"))
    )


def error_history_across_runs(lines: DataFrame) -> DataFrame:
    """Classify each run's error messages as ``new``, ``ongoing``, ``back`` (reappeared) or ``gone``."""
    counts = (
        parse_dump_rows(lines, ["tx"])
        .dropna(subset="err_msg")
        .groupBy("dump_path", "err_msg")
        .count()
    )
    is_own, count = col("is_own"), col("count")
    # Each window partition has at most one row per dump in the suite; the earliest is the message's first occurrence.
    first_dump = F.min("dump_path").over(Window.partitionBy("suite", "err_msg"))
    status = (
        when(col("error_count") == 0, "gone")
        .when(col("previous_count") > 0, "ongoing")
        .when(first_dump < col("dump_path"), "back")
        .otherwise("new")
    )
    return (
        _assign_to_current_and_next_dump(counts, lines)
        .groupBy("suite", "dump_path", "err_msg")
        .agg(
            coalesce_zero(F.max(when(is_own, count))).alias("error_count"),
            coalesce_zero(F.max(when(~is_own, count))).alias("previous_count"),
        )
        .withColumn("status", status)
        .drop("suite")
    )
