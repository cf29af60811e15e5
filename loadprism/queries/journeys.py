"""Queries for end-to-end journeys per script."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadprism.operators import journeys
from loadprism.queries import sql_parts as sql
from loadprism.sources.tables import read_run


def tx_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the total duration of successful transactions per script."""
    return journeys.tx_duration_summary(read_run(spark, data_dir))


TX_DURATION_SUMMARY_SQL = f"""
WITH durations AS (
    SELECT script_id, tx_id, sum(time_active) AS time_active FROM {sql.SUCCESSFUL_STEPS}
    WHERE time_active IS NOT NULL GROUP BY script_id, tx_id)
SELECT script_id, script_name, count(*) AS n_tx, min(time_active) / 1000 AS min_s, max(time_active) / 1000 AS max_s,
       avg(time_active) / 1000 AS avg_s, stddev_pop(time_active) / 1000 AS stddev_s, {sql.PERCENTILES_S}
FROM {sql.with_rank("durations", "script_id")} JOIN scripts USING (script_id) GROUP BY script_id, script_name"""


def latency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate step latency by script and label, with subtotals for each and a grand total for the run."""
    return journeys.latency_rollup(read_run(spark, data_dir))


LATENCY_ROLLUP_SQL = f"""
WITH steps AS (
    SELECT * FROM {sql.SUCCESSFUL_STEPS} JOIN scripts USING (script_id) WHERE time_active IS NOT NULL),
grains AS (
    SELECT 'script_label' AS grain, script_id, label, tx_id, time_active FROM steps
    UNION ALL SELECT 'script', script_id, NULL, tx_id, time_active FROM steps
    UNION ALL SELECT 'label', NULL, label, tx_id, time_active FROM steps
    UNION ALL SELECT 'run', NULL, NULL, tx_id, time_active FROM steps)
SELECT grain, script_id, label, count(*) AS n, count(DISTINCT tx_id) AS n_tx, avg(time_active) AS avg_ms,
       max(time_active) AS max_ms, {sql.strict_percentile(95)} AS p95_ms
FROM {sql.with_rank("grains", "grain, script_id, label")} GROUP BY grain, script_id, label"""


def step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a funnel per script, counting the transactions that reached, retried and failed at each step."""
    return journeys.step_funnel(read_run(spark, data_dir))


STEP_FUNNEL_SQL = f"""
WITH visits AS (
    SELECT script_id, tx_id, {sql.FAILED} AS failed, step, count(*) AS attempts
    FROM tx_steps JOIN tx USING (tx_id) JOIN scripts USING (script_id) WHERE step IS NOT NULL GROUP BY ALL),
ends AS (SELECT script_id, tx_id, failed, max(step) AS furthest FROM visits GROUP BY ALL),
positions AS (
    SELECT script_id, step AS step_no, count(*) AS n_ran, count(*) FILTER (attempts > 1) AS n_retried
    FROM visits GROUP BY ALL)
SELECT script_id, step_no, n_ran, n_retried, count(*) FILTER (furthest >= step_no) AS n_reached,
       count(*) FILTER (furthest = step_no AND failed) AS n_failed_here, n_failed_here / n_reached AS drop_rate
FROM positions JOIN ends USING (script_id) GROUP BY script_id, step_no, n_ran, n_retried"""


def journey_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct step sequences executed by each script."""
    return journeys.journey_variants(read_run(spark, data_dir))


JOURNEY_VARIANTS_SQL = f"""
WITH sequences AS (SELECT tx_id, list(label ORDER BY step_id) AS taken FROM tx_steps GROUP BY tx_id)
SELECT script_id, min(tx_id) AS first_tx_id, coalesce(taken, []) AS labels, count(*) AS n_tx,
       count(*) FILTER ({sql.FAILED}) AS n_failed,
       count(*) / sum(count(*)) OVER (PARTITION BY script_id) AS script_share
FROM tx JOIN scripts USING (script_id) LEFT JOIN sequences USING (tx_id) GROUP BY script_id, taken"""
