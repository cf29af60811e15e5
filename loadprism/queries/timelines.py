"""Time series queries over a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadprism.operators import timelines
from loadprism.queries import sql_parts as sql
from loadprism.sources.tables import read_run

_MINUTE = "time_bucket(INTERVAL 1 MINUTE, start_time)"


def load_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, failures, steps, requests, bytes and mean step duration per minute."""
    return timelines.load_timeline(read_run(spark, data_dir))


LOAD_TIMELINE_SQL = f"""
WITH t AS (SELECT {_MINUTE} AS minute_start, count(*) AS n_tx, count(*) FILTER ({sql.FAILED}) AS n_failed
           FROM tx GROUP BY 1),
s AS (SELECT {_MINUTE} AS minute_start, count(*) AS n_steps, avg(time_active) AS avg_step_ms
      FROM tx_steps GROUP BY 1),
o AS (SELECT {_MINUTE} AS minute_start, count(*) AS n_requests, sum(bytes)::BIGINT AS request_bytes
      FROM tx_objects GROUP BY 1)
SELECT minute_start, {sql.coalesce_to_zero("n_tx", "n_failed", "n_steps", "n_requests", "request_bytes")}, avg_step_ms,
       coalesce(sum(t.n_tx) OVER (ORDER BY minute_start), 0)::BIGINT AS tx_so_far
FROM t FULL JOIN s USING (minute_start) FULL JOIN o USING (minute_start) WHERE minute_start IS NOT NULL"""


def concurrency_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of in-flight requests per minute."""
    return timelines.concurrency_timeline(read_run(spark, data_dir))


CONCURRENCY_TIMELINE_SQL = f"""
WITH requests AS (
    SELECT start_time, epoch_us(start_time) AS begins, epoch_us(start_time) + time_active * 1000 AS ends
    FROM tx_objects WHERE start_time IS NOT NULL AND time_active > 0),
begun AS (SELECT start_time, begins, count(*) OVER (ORDER BY begins) AS n_begun FROM requests),
ended AS (SELECT DISTINCT ends, count(*) OVER (ORDER BY ends) AS n_ended FROM requests),
levels AS (SELECT start_time, n_begun - coalesce(n_ended, 0) AS level FROM begun ASOF LEFT JOIN ended ON begins >= ends)
SELECT {_MINUTE} AS minute_start, count(*) AS n_started, max(level) AS peak_in_flight,
       first(start_time ORDER BY level DESC, start_time) AS peak_at
FROM levels GROUP BY 1"""


def latency_under_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each label's latency across ten equal-width load bands."""
    return timelines.latency_under_load(read_run(spark, data_dir))


LATENCY_UNDER_LOAD_SQL = f"""
WITH loaded AS (
    SELECT *, count(*) OVER (PARTITION BY {_MINUTE}) AS steps FROM tx_steps WHERE start_time IS NOT NULL),
banded AS (SELECT *, ((10 * steps - 1) // max(steps) OVER () + 1)::INT AS load_band FROM loaded)
SELECT label, load_band, count(*) AS n, avg(time_active) AS avg_ms,
       quantile_disc(time_active, 0.5) AS median_ms, quantile_disc(time_active, 0.95) AS p95_ms
FROM banded JOIN tx USING (tx_id) WHERE success = 1 AND time_active IS NOT NULL GROUP BY ALL"""


def rolling_step_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles per label over 30-minute sliding windows with a 10-minute slide."""
    return timelines.rolling_step_percentiles(read_run(spark, data_dir))


ROLLING_STEP_PERCENTILES_SQL = f"""
WITH windowed AS (
    SELECT label, time_active,
           time_bucket(INTERVAL 10 MINUTE, start_time) - to_minutes(unnest([0, 10, 20])) AS window_start
    FROM tx_steps WHERE label IS NOT NULL AND start_time IS NOT NULL)
SELECT label, window_start, count(*) AS n_steps, {sql.PERCENTILES_S}
FROM {sql.with_rank("windowed", "label, window_start")} GROUP BY label, window_start"""


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a script's failure rate was at least twice its overall rate."""
    return timelines.failure_episodes(read_run(spark, data_dir))


FAILURE_EPISODES_SQL = f"""
WITH slots AS (
    SELECT script_id, time_bucket(INTERVAL 5 MINUTE, start_time) AS slot, count(*) AS n,
           count(*) FILTER ({sql.FAILED}) AS failures
    FROM tx WHERE script_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL),
bad AS (
    SELECT * FROM slots WINDOW script AS (PARTITION BY script_id)
    QUALIFY failures > 0 AND failures * sum(n) OVER script >= 2 * n * sum(failures) OVER script),
openings AS (
    SELECT script_id, slot AS episode_start FROM bad
    EXCEPT SELECT script_id, slot + INTERVAL 5 MINUTE FROM bad)
SELECT bad.script_id, episode_start, max(slot) + INTERVAL 5 MINUTE AS episode_end,
       sum(n)::BIGINT AS n_tx, sum(failures)::BIGINT AS n_failed
FROM bad ASOF JOIN openings ON bad.script_id = openings.script_id AND slot >= episode_start GROUP BY 1, 2"""


def latency_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each label's change point: the minute at which its mean duration shifted most."""
    return timelines.latency_change_points(read_run(spark, data_dir))


LATENCY_CHANGE_POINTS_SQL = f"""
WITH minutes AS (
    SELECT label, {_MINUTE} AS minute_start, count(*) AS n, sum(time_active) AS ms FROM {sql.SUCCESSFUL_STEPS}
    WHERE label IS NOT NULL AND start_time IS NOT NULL AND time_active IS NOT NULL GROUP BY ALL),
sides AS (
    SELECT label, minute_start AS change_at, sum(n) OVER up - n AS n1, sum(ms) OVER up - ms AS ms1,
           sum(n) OVER down AS n2, sum(ms) OVER down AS ms2
    FROM minutes
    WINDOW up AS (PARTITION BY label ORDER BY minute_start), down AS (PARTITION BY label ORDER BY minute_start DESC))
SELECT label, change_at, n1::BIGINT AS n_before, n2::BIGINT AS n_after,
       ms1 / n1 AS avg_before_ms, ms2 / n2 AS avg_after_ms
FROM sides WHERE n1 >= 10 AND n2 >= 10
QUALIFY row_number() OVER (PARTITION BY label ORDER BY (ms1 * n2 - ms2 * n1) ** 2 / (n1 * n2) DESC, change_at) = 1"""
