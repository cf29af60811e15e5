"""Request traffic metrics for a run, aggregated by path, endpoint, path prefix, host and URL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    regexp_replace,
    struct,
    when,
)

from loadprism.functions.moments import coalesce_zero, safe_divide, total
from loadprism.functions.outcomes import status_class
from loadprism.functions.text import extract_authority, normalize_endpoint, extract_host
from loadprism.operators.percentiles import (
    REPORT_PERCENTS,
    percentile_name,
    build_ranked_histogram,
    strict_percentile,
)
from loadprism.operators.relations import (
    filter_known_scripts,
    successful_tx,
    filter_by_path,
)
from loadprism.operators.request_reports import API_PREFIX, first_successful_tx
from loadprism.run import Run, single_run
from loadprism.sources.scratch import broadcast_if_small, materialize


@single_run
def path_percentiles(
    run: Run, percents: Sequence[float] = REPORT_PERCENTS
) -> DataFrame:
    """Compute latency percentiles over all requests per path, using the same percentile method as the reports."""
    percentiles = [
        strict_percentile(percent).alias(percentile_name(percent, "ms"))
        for percent in percents
    ]
    histogram = build_ranked_histogram(filter_by_path(run.requests), ["path"])
    return histogram.groupBy("path").agg(F.sum("n").alias("n_requests"), *percentiles)


@single_run
def endpoint_summary(run: Run, prefix: str = API_PREFIX) -> DataFrame:
    """Summarize the API time of successful transactions per endpoint, grouping paths that differ only in ids."""
    path_stats = (
        filter_by_path(run.requests, prefix)
        .join(successful_tx(run), "tx_id", "left_semi")
        .groupBy("path")
        .agg(
            count("*").alias("n_requests"),
            count("time_active").alias("n_timed"),
            F.sum("time_active").alias("total_ms"),
            F.max("time_active").alias("max_ms"),
        )
    )
    endpoints = path_stats.groupBy(normalize_endpoint("path").alias("endpoint")).agg(
        F.sum("n_requests").alias("n_requests"),
        count("*").alias("n_paths"),
        F.sum("total_ms").alias("total_ms"),
        safe_divide(F.sum("total_ms"), F.sum("n_timed")).alias("avg_ms"),
        F.max("max_ms").alias("max_ms"),
    )
    endpoints = materialize(endpoints, "endpoints")
    return endpoints.withColumn(
        "time_share", safe_divide("total_ms", endpoints.agg(F.sum("total_ms")).scalar())
    )


@single_run
def path_prefix_rollup(run: Run) -> DataFrame:
    """Roll up requests, distinct transactions, time and bytes at each level of the path hierarchy; depth 0 is ``/``."""
    # Normalize to exactly one slash before each segment, so prefixes can be split off at slashes.
    normalized_path = regexp_replace(concat(lit("/"), "path"), r"/(?![^/])", "")
    prefix = when(col("depth") == 0, "/").otherwise(
        expr("substring_index(path, '/', depth + 1)")
    )
    return (
        filter_by_path(run.requests)
        .withColumn("path", normalized_path)
        .withColumn(
            "depth",
            expr("explode(sequence(0, length(path) - length(replace(path, '/'))))"),
        )
        .groupBy(prefix.alias("prefix"), "depth")
        .agg(
            count("*").alias("n_requests"),
            count_distinct("tx_id").alias("n_tx"),
            total("time_active").alias("total_ms"),
            total("bytes").alias("total_bytes"),
        )
    )


@single_run
def host_breakdown(run: Run) -> DataFrame:
    """Summarize traffic and latency per host and HTTP status class. Relative and inline URLs have a null host."""
    authority_stats = run.requests.groupBy(
        extract_authority("url").alias("authority"),
        status_class().alias("status_class"),
    ).agg(
        count("*").alias("n_requests"),
        count("time_active").alias("n_timed"),
        F.sum("time_active").alias("total_ms"),
        F.max("time_active").alias("max_ms"),
        F.sum("bytes").alias("total_bytes"),
    )
    host_share = safe_divide(
        "n_requests", F.sum("n_requests").over(Window.partitionBy("host"))
    )
    return (
        authority_stats.groupBy(extract_host("authority").alias("host"), "status_class")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            safe_divide(F.sum("total_ms"), F.sum("n_timed")).alias("avg_ms"),
            F.max("max_ms").alias("max_ms"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        .withColumn("host_share", host_share)
        .select(
            "host",
            "status_class",
            "n_requests",
            "host_share",
            "avg_ms",
            "max_ms",
            "total_bytes",
        )
    )


@single_run
def repeated_requests(run: Run) -> DataFrame:
    """Find URLs fetched more than once within a transaction, with the requests and bytes that caching could save."""
    size_bytes = coalesce_zero("bytes")
    return (
        run.requests.dropna(subset=["tx_id", "url"])
        .groupBy("tx_id", "url")
        .agg(
            count("*").alias("fetches"),
            (F.sum(size_bytes) - F.max(size_bytes)).alias("extra_bytes"),
        )
        .filter(col("fetches") > 1)
        .groupBy("url")
        .agg(
            count("*").alias("n_tx"),
            F.sum(col("fetches") - 1).alias("extra_requests"),
            F.max("fetches").alias("max_fetches"),
            F.sum("extra_bytes").alias("extra_bytes"),
        )
    )


@single_run
def breakdown_coverage(run: Run) -> DataFrame:
    """Return the share of each script's successful traffic its example transaction covers, and the top missed path."""
    example_tx = materialize(
        filter_known_scripts(first_successful_tx(run), run), "examples"
    )
    flagged_tx = (
        successful_tx(run)
        .join(
            broadcast_if_small(example_tx).withColumnRenamed("tx_id", "example_id"),
            "script_id",
        )
        .select(
            "tx_id",
            "script_id",
            (col("tx_id") == col("example_id")).alias("is_example"),
        )
    )
    path_stats = (
        filter_by_path(run.requests)
        .join(flagged_tx, "tx_id")
        .groupBy("script_id", "path")
        .agg(count("*").alias("n"), bool_or("is_example").alias("shown"))
    )
    is_covered = col("shown")
    coverage = path_stats.groupBy("script_id").agg(
        F.sum("n").alias("n_requests"),
        count("*").alias("n_paths"),
        count_if(is_covered).alias("n_paths_shown"),
        safe_divide(total(when(is_covered, col("n"))), F.sum("n")).alias(
            "request_share"
        ),
        F.min(when(~is_covered, struct(-col("n"), "path")))["path"].alias(
            "top_missed_path"
        ),
    )
    return example_tx.join(coverage, "script_id", "left").fillna(
        0, ["n_requests", "n_paths", "n_paths_shown"]
    )
