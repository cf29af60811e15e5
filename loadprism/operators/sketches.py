"""Reports based on bounded-size sketches, for runs where the exact report is too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    log,
    map_from_entries,
    percentile_approx,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from loadprism.functions.clock import to_time_slot, slot_start
from loadprism.operators.percentiles import (
    REPORT_PERCENTS,
    percentile_name,
    reaches_percentile,
)
from loadprism.operators.relations import filter_with_duration, filter_by_path
from loadprism.run import Run, single_run
from loadprism.sources.scratch import broadcast_if_small, materialize

#: Duration buckets grow by this factor, so a bucket's midpoint is within 1% of every value in it.
_BUCKET_GROWTH = 1.02
_ZERO_BUCKET = -1

#: 2 ** 15 HyperLogLog registers give a standard error of 0.6%.
_HLL_BITS = 15


@single_run
def approx_step_percentiles(
    run: Run,
    percents: Sequence[float] = (50, 85, 90, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate nearest-rank percentiles per label in one pass; each is an observed duration within ``rank_error``."""
    estimates = percentile_approx(
        "time_active",
        [percent / 100 for percent in percents],
        math.ceil(1 / rank_error),
    )
    percentile_columns = [
        col("estimates")[index].alias(percentile_name(percent, "ms"))
        for index, percent in enumerate(percents)
    ]
    summaries = (
        filter_with_duration(run.steps)
        .groupBy("label")
        .agg(count("*").alias("n"), estimates.alias("estimates"))
    )
    return summaries.select("label", "n", *percentile_columns)


@single_run
def hourly_path_summaries(run: Run) -> DataFrame:
    """Build one mergeable latency sketch per path and hour: request counts in logarithmic ``buckets``.

    This follows DDSketch (Masson, Rim and Lee, 2019). About 2,200 buckets cover all 64-bit durations,
    which bounds a sketch's size. Requests without a start time are grouped under a null ``hour_start``.
    """
    duration = col("time_active")
    bucket = (
        when(duration == 0, _ZERO_BUCKET)
        .otherwise(ceil(log(_BUCKET_GROWTH, duration)))
        .cast("int")
    )
    return (
        filter_by_path(run.requests)
        .filter(duration >= 0)
        .groupBy(
            "path",
            slot_start(to_time_slot("start_time", 60), 60).alias("hour_start"),
            bucket.alias("bucket"),
        )
        .count()
        .groupBy("path", "hour_start")
        .agg(map_from_entries(collect_list(struct("bucket", "count"))).alias("buckets"))
    )


def merged_path_percentiles(
    summaries: DataFrame, percents: Sequence[float] = REPORT_PERCENTS
) -> DataFrame:
    """Estimate nearest-rank percentiles per path, within 1%, by merging any subset of ``hourly_path_summaries``."""
    merged = (
        summaries.select("path", posexplode("buckets").alias("place", "bucket", "n"))
        .groupBy("path", "bucket")
        .agg(F.sum("n").alias("n"), count_if(col("place") == 0).alias("n_hours"))
    )
    path_window = Window.partitionBy("path")
    ranked = merged.withColumns(
        {
            "n_below": F.sum("n").over(path_window.orderBy("bucket")) - col("n"),
            "n_total": F.sum("n").over(path_window),
        }
    )
    bucket = col("bucket")
    midpoint = when(bucket == _ZERO_BUCKET, 0.0).otherwise(
        F.pow(_BUCKET_GROWTH, bucket) * 2 / (1 + _BUCKET_GROWTH)
    )
    estimates = [
        F.min(when(reaches_percentile(percent), midpoint)).alias(
            percentile_name(percent, "ms")
        )
        for percent in percents
    ]
    return ranked.groupBy("path").agg(
        F.sum("n").alias("n"), F.sum("n_hours").alias("n_hours"), *estimates
    )


@single_run
def approx_distinct_urls(run: Run) -> DataFrame:
    """Estimate the distinct URL count per script, plus a grand total row with a null ``script_id``."""
    # Hash URLs before the join to avoid shuffling long strings.
    requests = run.requests.dropna(subset="url").select(
        "tx_id", xxhash64("url").alias("url_hash")
    )
    return (
        requests.join(run.tx.dropna(subset="script_id"), "tx_id")
        .groupBy("script_id")
        .agg(
            count("*").alias("n"), hll_sketch_agg("url_hash", _HLL_BITS).alias("sketch")
        )
        .rollup("script_id")
        .agg(
            F.sum("n").alias("n_requests"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_urls"),
        )
    )


@single_run
def frequent_urls(run: Run, one_in: int = 1000) -> DataFrame:
    """Return the URLs that account for at least ``1 / one_in`` of requests (heavy hitters), with exact counts.

    The first pass only counts rows per hash bucket. A frequent URL always falls in a frequent bucket, so
    the second pass counts only the URLs in those few buckets and the long tail is never shuffled.
    """
    urls = run.requests.dropna(subset="url").select(
        "url", pmod(xxhash64("url"), 64 * one_in).alias("bucket")
    )
    bucket_counts = materialize(urls.groupBy("bucket").count(), "url-buckets")
    n_total = bucket_counts.agg(F.sum("count")).scalar()
    is_frequent = col("count") * one_in >= n_total
    return (
        urls.join(
            broadcast_if_small(bucket_counts).filter(is_frequent), "bucket", "left_semi"
        )
        .groupBy("url")
        .count()
        .filter(is_frequent)
        .select("url", col("count").alias("n_estimate"), n_total.alias("n_total"))
    )
