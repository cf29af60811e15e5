"""Step-level latency reports.

Statistics cover the steps of successful tx. The accompanying percentiles cover every step with the
label, including failed and orphan steps, so a percentile can exceed the maximum in its row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, lower, struct, when

from loadprism.functions import moments
from loadprism.operators.percentiles import (
    REPORT_PERCENTS,
    percentile_name,
    build_ranked_histogram,
    strict_percentile,
    strict_percentiles_s,
)
from loadprism.operators.relations import (
    filter_labelled,
    script_names,
    successful_steps,
    weighted_successful_steps,
)
from loadprism.run import Run


def step_labels(run: Run) -> DataFrame:
    """Return the labels that occur in a successful tx, in script order; ``step_no`` is a label's lowest position."""
    labels = (
        weighted_successful_steps(run.steps, run)
        .groupBy(run.keys("label"))
        .agg(F.min("step").alias("step_no"))
    )
    return labels.orderBy(run.keys("step_no", "label"))


def step_summary(run: Run) -> DataFrame:
    """Return duration and size statistics per label, in script order. Includes tx with an unknown script."""
    return (
        weighted_successful_steps(run.steps, run)
        .groupBy(run.keys("label"))
        .agg(F.min("step").alias("step_no"), *moments.row_moments("weight"))
        .select(*run.keys("label", "step_no"), *moments.step_statistics())
        .orderBy(run.keys("step_no", "label"))
    )


def _moments_by_script(run: Run) -> DataFrame:
    """Compute moments per known script and label. Scripts are joined after aggregation to avoid a skewed join."""
    return (
        weighted_successful_steps(run.steps, run)
        .groupBy(run.keys("script_id", "label"))
        .agg(*moments.row_moments("weight"))
        .join(script_names(run), run.keys("script_id"))
    )


def step_summary_by_script(run: Run) -> DataFrame:
    """Return statistics per script and label, so a label shared by several scripts is reported separately for each."""
    columns = run.keys("script_id", "script_name", "label")
    return _moments_by_script(run).select(*columns, *moments.step_statistics())


def script_step_summary(run: Run) -> DataFrame:
    """Return statistics per label across known scripts, with the first contributing script in name order."""
    return (
        _moments_by_script(run)
        .groupBy(run.keys("label"))
        .agg(F.min("script_name").alias("script_name"), *moments.merge_moments())
        .select(*run.keys("label", "script_name"), *moments.step_statistics())
        .orderBy(run.keys("label"))
    )


def label_percentiles(
    run: Run, percents: Sequence[float] = REPORT_PERCENTS, successful_only: bool = False
) -> DataFrame:
    """Return the strict percentiles of each non-null label, in seconds."""
    steps = successful_steps(run) if successful_only else run.steps
    keys = run.keys("label")
    return (
        build_ranked_histogram(filter_labelled(steps), keys)
        .groupBy(keys)
        .agg(*strict_percentiles_s(percents))
    )


def add_percentiles(
    summary: DataFrame,
    run: Run,
    percents: Sequence[float] = REPORT_PERCENTS,
    successful_only: bool = False,
) -> DataFrame:
    """Add each label's percentile columns to a summary; they are 0 for a null label."""
    joined = summary.join(
        label_percentiles(run, percents, successful_only), run.keys("label"), "left"
    )
    return joined.fillna(0.0, [percentile_name(percent, "s") for percent in percents])


def step_percentiles(
    run: Run, percents: Sequence[float] = REPORT_PERCENTS, successful_only: bool = False
) -> DataFrame:
    """Return the percentiles of each label that occurs in a successful tx."""
    return add_percentiles(
        step_labels(run).drop("step_no"), run, percents, successful_only
    )


def overall_report(run: Run) -> DataFrame:
    """Build the main report: statistics and the 85th, 90th and 95th percentiles per label, sorted by label."""
    return add_percentiles(script_step_summary(run), run).orderBy(run.keys("label"))


def overall_report_ignore_case(run: Run) -> DataFrame:
    """Build the main report grouped by the lowercased label, returned as ``label_key``."""
    lowercased_run = run.transformed(
        lambda table_name, df: (
            df.withColumn("label", lower("label")) if table_name == "step" else df
        )
    )
    return overall_report(lowercased_run).withColumnRenamed("label", "label_key")


def successful_step_percentiles(
    run: Run, percents: Sequence[float] = (50, 85, 90, 95, 99)
) -> DataFrame:
    """Return one row per label and percentile, using only successful tx so that timeouts don't distort the values."""
    keys = run.keys("label")
    percentile_structs = [
        struct(lit(percent).alias("pct"), strict_percentile(percent).alias("ms"))
        for percent in percents
    ]
    value_s = when(col("label").isNull(), 0.0).otherwise(
        moments.ms_to_seconds(col("ms"))
    )
    return (
        build_ranked_histogram(successful_steps(run), keys)
        .groupBy(keys)
        .agg(F.sum("n").alias("n_steps"), array(*percentile_structs).alias("levels"))
        .select(*keys, "n_steps", inline("levels"))
        .select(*keys, "pct", "n_steps", value_s.alias("value_s"))
    )


def latency_distribution(run: Run) -> DataFrame:
    """Return each label's full latency histogram, with the count and share of faster steps for each bin."""
    ranked = build_ranked_histogram(filter_labelled(run.steps), run.keys("label"))
    return ranked.withColumn("share_below", moments.safe_divide("n_below", "n_total"))
