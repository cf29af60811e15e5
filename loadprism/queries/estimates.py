"""Queries for approximate aggregations, iterative algorithms and fitted models."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from loadprism.models import (
    capacity,
    incidents,
    journey_chain,
    path_profiles,
    step_duration,
    tx_failure,
)
from loadprism.models.latency_modes import latency_modes as fit_latency_modes
from loadprism.operators import clipping, sketches
from loadprism.operators.error_families import error_families as find_error_families
from loadprism.queries.jobs import run_name_from_folder, create_scratch_store
from loadprism.sources.tables import read_run

#: Train/test cutoff: models train on rows that start before this timestamp and score the rest.
TRAINING_END = datetime(2025, 3, 12, 5, tzinfo=UTC)


def approx_step_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles per label in a single pass."""
    return sketches.approx_step_percentiles(read_run(spark, data_dir))


def merged_path_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly latency summaries per path, then compute run-level percentiles from the summaries alone."""
    store = create_scratch_store(spark)
    run_name = run_name_from_folder(data_dir)
    store.save_table(
        run_name,
        "path_summaries",
        sketches.hourly_path_summaries(read_run(spark, data_dir)),
        "replace",
    )
    return sketches.merged_path_percentiles(store.table(run_name, "path_summaries"))


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of URLs requested by each script."""
    return sketches.approx_distinct_urls(read_run(spark, data_dir))


def frequent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs that account for at least 0.1% of all requests."""
    return sketches.frequent_urls(read_run(spark, data_dir))


FREQUENT_URLS_SQL = """
SELECT url, count(*) AS n_estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM tx_objects WHERE url IS NOT NULL GROUP BY url QUALIFY n_estimate * 1000 >= n_total"""


def clipped_step_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize step duration per label after iteratively removing outliers."""
    return clipping.clipped_step_summary(read_run(spark, data_dir))


def error_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster error messages into connected components, linking messages that differ by one word."""
    return find_error_families(read_run(spark, data_dir))


def journey_success_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a journey's success probability and expected remaining length from each label."""
    return journey_chain.journey_success_chance(read_run(spark, data_dir))


def tx_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of each holdout transaction from its first step."""
    return tx_failure.tx_failure_model(read_run(spark, data_dir), TRAINING_END)


def step_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each holdout step from its requests."""
    return step_duration.step_duration_model(read_run(spark, data_dir), TRAINING_END)


def path_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group request paths into five clusters by latency and response size."""
    return path_profiles.path_profile_clusters(read_run(spark, data_dir))


def transfer_time_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression per path to estimate base latency and transfer time per kilobyte."""
    return path_profiles.transfer_time_fit(read_run(spark, data_dir))


TRANSFER_TIME_FIT_SQL = """
SELECT path, count(*) AS n, regr_intercept(time_active, bytes / 1000) AS base_ms,
       regr_slope(time_active, bytes / 1000) AS ms_per_kb,
       if(min(time_active) < max(time_active), corr(time_active, bytes) ** 2, NULL) AS r_squared
FROM tx_objects WHERE path IS NOT NULL AND status_code = 200 AND time_active >= 0 AND bytes >= 0
GROUP BY path HAVING n >= 30 AND count(DISTINCT bytes) >= 2"""


def latency_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fast and a slow mode to each label's duration distribution."""
    return fit_latency_modes(read_run(spark, data_dir))


def capacity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the load at which each step's latency doubles or its failure rate reaches 5%."""
    return capacity.capacity_forecast(read_run(spark, data_dir))


def incident_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect latency and error incidents and return the traffic segments that best explain each one."""
    return incidents.incident_root_causes(read_run(spark, data_dir))
