"""Transaction-level reports per script: duration, latency rollup, step funnel and journey variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    grouping,
    lit,
    sort_array,
    struct,
    when,
)

from loadprism.functions import moments
from loadprism.functions.moments import safe_divide, ms_to_seconds
from loadprism.functions.outcomes import failed
from loadprism.operators.percentiles import (
    build_histogram,
    build_ranked_histogram,
    strict_percentile,
    strict_percentiles_s,
    with_ranks,
)
from loadprism.operators.relations import (
    filter_known_scripts,
    script_names,
    successful_tx,
    filter_with_duration,
)
from loadprism.run import Run, single_run
from loadprism.sources.tables import union_by_name


def _outcomes(run: Run) -> DataFrame:
    """Return each tx of a known script with a ``failed`` flag."""
    return filter_known_scripts(run.tx, run).select(
        "tx_id", "script_id", failed().alias("failed")
    )


@single_run
def tx_duration_summary(run: Run) -> DataFrame:
    """Return per-script statistics and percentiles of the total step time of successful tx, in unrounded seconds."""
    durations = (
        filter_with_duration(run.steps)
        .groupBy("tx_id")
        .agg(moments.saturated_sum("time_active").alias("time_active"))
    )
    return (
        build_ranked_histogram(
            durations.join(successful_tx(run), "tx_id"), ["script_id"]
        )
        .groupBy("script_id")
        .agg(
            *moments.histogram_moments(),
            struct(*strict_percentiles_s()).alias("percentiles"),
        )
        .join(script_names(run), "script_id")
        .select(
            "script_id",
            "script_name",
            col("n").alias("n_tx"),
            ms_to_seconds(col("min_ms")).alias("min_s"),
            ms_to_seconds(col("max_ms")).alias("max_s"),
            ms_to_seconds(moments.mean_ms()).alias("avg_s"),
            ms_to_seconds(moments.stddev_ms()).alias("stddev_s"),
            "percentiles.*",
        )
    )


def _explode_by_grain(df: DataFrame, grains: Column) -> DataFrame:
    """Emit each row once per ``grain``, setting the grouping keys that the grain doesn't use to null."""
    grain = col("grain")
    return df.withColumn("grain", explode(grains)).withColumns(
        {
            "script_id": when(grain.isin("script_label", "script"), col("script_id")),
            "label": when(grain.isin("script_label", "label"), col("label")),
        }
    )


@single_run
def latency_rollup(run: Run) -> DataFrame:
    """Aggregate the latency of successful steps at four grains: ``script_label``, ``script``, ``label`` and ``run``.

    Steps are pre-aggregated per script, and only those aggregates are exploded to the coarser grains.
    This is also valid for distinct tx counts, because each tx belongs to one script.
    """
    keys = ["grain", "script_id", "label"]
    steps = filter_with_duration(run.steps)
    tx = filter_known_scripts(successful_tx(run), run)
    histogram = build_histogram(steps.join(tx, "tx_id"), ["script_id", "label"])
    histogram = _explode_by_grain(
        histogram, lit(["script_label", "script", "label", "run"])
    )
    ranked = with_ranks(
        histogram.groupBy(*keys, "time_active").agg(F.sum("n").alias("n")), keys
    )

    grouped_steps = steps.groupingSets(
        [["tx_id", "label"], ["tx_id"]], "tx_id", "label"
    )
    distinct_tx_labels = grouped_steps.agg(grouping("label").alias("any_label"))
    tx_counts = (
        distinct_tx_labels.join(tx, "tx_id")
        .groupBy("script_id", "label", "any_label")
        .count()
    )
    grains = expr(
        "if(any_label = 1, array('script', 'run'), array('script_label', 'label'))"
    )
    return (
        union_by_name(ranked, _explode_by_grain(tx_counts, grains))
        .groupBy(keys)
        .agg(
            *moments.histogram_moments(),
            F.sum("count").alias("n_tx"),
            strict_percentile(95).alias("p95_ms"),
        )
        .select(
            *keys, "n", "n_tx", moments.mean_ms().alias("avg_ms"), "max_ms", "p95_ms"
        )
    )


@single_run
def step_funnel(run: Run) -> DataFrame:
    """Count, per script and step position, the tx that ran it, retried it, reached or passed it, and failed there."""
    step_attempts = (
        run.steps.dropna(subset="step")
        .groupBy("tx_id", "step")
        .agg(count("*").alias("attempts"))
    )
    furthest_steps = step_attempts.groupBy("tx_id").agg(
        F.max("step").alias("step"), lit(True).alias("is_furthest")
    )
    position_counts = (
        step_attempts.unionByName(furthest_steps, allowMissingColumns=True)
        .join(_outcomes(run), "tx_id")
        .groupBy("script_id", col("step").alias("step_no"))
        .agg(
            count("attempts").alias("n_ran"),
            count_if(col("attempts") > 1).alias("n_retried"),
            count("is_furthest").alias("n_reached"),
            count_if(col("is_furthest") & col("failed")).alias("n_failed_here"),
        )
    )
    # Each window partition has one row per position, so it stays small even for a skewed script.
    step_desc_window = Window.partitionBy("script_id").orderBy(desc("step_no"))
    funnel = position_counts.withColumn(
        "n_reached", F.sum("n_reached").over(step_desc_window)
    )
    return funnel.withColumn("drop_rate", safe_divide("n_failed_here", "n_reached"))


@single_run
def journey_variants(run: Run) -> DataFrame:
    """Return the distinct label sequences of each script, with their frequency and failure count.

    Each sequence is collected into an array, so the steps of a single tx must fit in one row.
    """
    outcomes = _outcomes(run)
    sorted_steps = sort_array(collect_list(struct("step_id", "label")))
    sequences = run.steps.groupBy("tx_id").agg(sorted_steps["label"].alias("labels"))
    script_tx_counts = outcomes.groupBy("script_id").agg(count("*").alias("script_tx"))
    return (
        outcomes.join(sequences, "tx_id", "left")
        .groupBy("script_id", coalesce("labels", array()).alias("labels"))
        .agg(
            F.min("tx_id").alias("first_tx_id"),
            count("*").alias("n_tx"),
            count_if("failed").alias("n_failed"),
        )
        .join(script_tx_counts, "script_id")
        .withColumn("script_share", safe_divide("n_tx", "script_tx"))
        .select(
            "script_id", "first_tx_id", "labels", "n_tx", "n_failed", "script_share"
        )
    )
