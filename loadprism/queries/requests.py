"""Request-level queries: traffic breakdowns and root cause analysis of slow steps and failed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadprism.operators import blocking, diagnosis, traffic
from loadprism.queries import sql_parts as sql
from loadprism.queries.reports import REPRESENTATIVE_TX_SQL
from loadprism.sources.tables import read_run


def path_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report percentiles (p85, p90, p95) for every request path."""
    return traffic.path_percentiles(read_run(spark, data_dir))


PATH_PERCENTILES_SQL = f"""
SELECT path, count(*) AS n_requests,
       {sql.strict_percentile(85)} AS p85_ms, {sql.strict_percentile(90)} AS p90_ms, {sql.strict_percentile(95)} AS p95_ms
FROM {sql.with_rank("tx_objects", "path")} WHERE path IS NOT NULL GROUP BY path"""


def endpoint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize API response time per endpoint, normalizing ID path segments to ``{id}``."""
    return traffic.endpoint_summary(read_run(spark, data_dir))


ENDPOINT_SUMMARY_SQL = """
SELECT *, total_ms / nullif(sum(total_ms) OVER (), 0) AS time_share FROM (
    SELECT array_to_string([if(regexp_full_match(piece, '[0-9]+|[0-9a-fA-F]{16,}'), '{id}', piece)
                            FOR piece IN string_split(path, '/')], '/') AS endpoint,
           count(*) AS n_requests, count(DISTINCT path) AS n_paths, sum(time_active)::BIGINT AS total_ms,
           avg(time_active) AS avg_ms, max(time_active) AS max_ms
    FROM tx_objects JOIN tx USING (tx_id) WHERE success = 1 AND starts_with(path, '/app/api') GROUP BY 1)"""


def path_prefix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up request count, duration and bytes at every level of the path hierarchy."""
    return traffic.path_prefix_rollup(read_run(spark, data_dir))


PATH_PREFIX_ROLLUP_SQL = """
WITH cut AS (
    SELECT *, [piece FOR piece IN string_split(path, '/') IF piece <> ''] AS pieces
    FROM tx_objects WHERE path IS NOT NULL)
SELECT '/' || coalesce(array_to_string(pieces[1:depth], '/'), '') AS prefix, depth::INT AS depth,
       count(*) AS n_requests, count(DISTINCT tx_id) AS n_tx,
       coalesce(sum(time_active), 0)::BIGINT AS total_ms, coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM (SELECT *, unnest(range(len(pieces) + 1)) AS depth FROM cut) GROUP BY 1, 2"""


def host_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic and latency per host and HTTP status class."""
    return traffic.host_breakdown(read_run(spark, data_dir))


HOST_BREAKDOWN_SQL = """
WITH requests AS (
    SELECT *, string_split(regexp_extract(url, '^[A-Za-z]+://([^/?#]*)', 1), '@')[-1] AS address,
           nullif(lower(regexp_replace(address, ':[0-9]+$', '')), '') AS host,
           if(status_code BETWEEN 100 AND 599, status_code // 100, NULL) AS status_class
    FROM tx_objects)
SELECT host, status_class, count(*) AS n_requests, count(*) / sum(count(*)) OVER (PARTITION BY host) AS host_share,
       avg(time_active) AS avg_ms, max(time_active) AS max_ms, sum(bytes)::BIGINT AS total_bytes
FROM requests GROUP BY host, status_class"""


def repeated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs fetched more than once within a transaction and estimate the savings from caching them."""
    return traffic.repeated_requests(read_run(spark, data_dir))


REPEATED_REQUESTS_SQL = """
WITH fetches AS (
    SELECT tx_id, url, coalesce(bytes, 0) AS size,
           row_number() OVER (PARTITION BY tx_id, url ORDER BY coalesce(bytes, 0) DESC) AS fetch_no
    FROM tx_objects WHERE tx_id IS NOT NULL AND url IS NOT NULL)
SELECT url, count(DISTINCT tx_id) AS n_tx, count(*) AS extra_requests, max(fetch_no) AS max_fetches,
       sum(size)::BIGINT AS extra_bytes
FROM fetches WHERE fetch_no > 1 GROUP BY url"""


def breakdown_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each script's traffic is covered by its representative transaction."""
    return traffic.breakdown_coverage(read_run(spark, data_dir))


BREAKDOWN_COVERAGE_SQL = f"""
WITH examples AS ({REPRESENTATIVE_TX_SQL}),
shown AS (SELECT DISTINCT script_id, path, true AS is_shown FROM examples JOIN tx_objects USING (tx_id)),
paths AS (
    SELECT script_id, path, count(*) AS n FROM tx JOIN tx_objects USING (tx_id)
    WHERE success = 1 AND path IS NOT NULL GROUP BY ALL)
SELECT script_id, tx_id, coalesce(sum(n), 0)::BIGINT AS n_requests, count(n) AS n_paths,
       count(is_shown) AS n_paths_shown, coalesce(sum(n) FILTER (is_shown), 0) / sum(n) AS request_share,
       first(path ORDER BY n DESC, path) FILTER (is_shown IS NULL) AS top_missed_path
FROM examples LEFT JOIN paths USING (script_id) LEFT JOIN shown USING (script_id, path) GROUP BY script_id, tx_id"""


def slowest_requests_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest requests for each step label."""
    return diagnosis.slowest_requests_per_step(read_run(spark, data_dir))


SLOWEST_REQUESTS_PER_STEP_SQL = """
SELECT label, row_number() OVER (
           PARTITION BY label ORDER BY o.time_active DESC, tx_id, step_id, path NULLS FIRST, url NULLS FIRST
       )::INT AS rank_no, tx_id, step_id, path, url, o.time_active
FROM tx_steps JOIN tx_objects o USING (tx_id, step_id) WHERE o.time_active IS NOT NULL QUALIFY rank_no <= 10"""


def tail_request_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each path's request time in a label's tail-latency steps (above p95) with its time in the rest."""
    return diagnosis.tail_request_drivers(read_run(spark, data_dir))


TAIL_REQUEST_DRIVERS_SQL = """
WITH timed AS (
    SELECT *, quantile_disc(time_active, 0.95) OVER (PARTITION BY label) AS threshold_ms
    FROM tx_steps WHERE label IS NOT NULL AND time_active IS NOT NULL),
steps AS (
    SELECT tx_id, step_id, label, threshold_ms, time_active > threshold_ms AS is_slow,
           count(*) FILTER (time_active > threshold_ms) OVER (PARTITION BY label) AS n_slow_steps,
           count(*) FILTER (time_active <= threshold_ms) OVER (PARTITION BY label) AS n_usual_steps
    FROM timed)
SELECT label, path, threshold_ms, n_slow_steps, count(*) FILTER (is_slow) AS n_slow_requests,
       sum(time_active) FILTER (is_slow) / n_slow_steps AS slow_ms_per_step,
       coalesce(sum(time_active) FILTER (NOT is_slow), 0) / n_usual_steps AS usual_ms_per_step
FROM steps JOIN tx_objects USING (tx_id, step_id) WHERE path IS NOT NULL AND time_active IS NOT NULL
GROUP BY label, path, threshold_ms, n_slow_steps, n_usual_steps HAVING n_slow_requests > 0"""


def step_network_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each step's duration into network and non-network time, and report bytes its requests don't account for."""
    return diagnosis.step_network_time(read_run(spark, data_dir))


STEP_NETWORK_TIME_SQL = """
WITH edges AS (
    SELECT tx_id, step_id, unnest([epoch_us(start_time) // 1000, epoch_us(start_time) // 1000 + time_active]) AS ms,
           unnest([1, -1]) AS change
    FROM tx_objects WHERE start_time IS NOT NULL AND time_active > 0),
stretches AS (
    SELECT tx_id, step_id, sum(change) OVER w AS in_flight, lead(ms) OVER w - ms AS length
    FROM edges WINDOW w AS (PARTITION BY tx_id, step_id ORDER BY ms)),
times AS (
    SELECT tx_id, step_id, sum(length * in_flight) AS summed, sum(length) FILTER (in_flight > 0) AS busy
    FROM stretches GROUP BY ALL),
sizes AS (SELECT tx_id, step_id, count(*) AS n, sum(bytes) AS size FROM tx_objects GROUP BY ALL)
SELECT tx_id, step_id, label, coalesce(n, 0) AS n_requests, coalesce(summed, 0)::BIGINT AS request_ms,
       coalesce(busy, 0)::BIGINT AS busy_ms, time_active - busy_ms AS other_ms,
       (bytes - coalesce(size, 0))::BIGINT AS byte_gap
FROM tx_steps LEFT JOIN times USING (tx_id, step_id) LEFT JOIN sizes USING (tx_id, step_id)"""


def failed_tx_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed transaction's last step and the request that most likely caused the failure."""
    return diagnosis.failed_tx_breakdown(read_run(spark, data_dir))


FAILED_TX_BREAKDOWN_SQL = f"""
WITH last_steps AS (SELECT * FROM tx_steps QUALIFY step_id = max(step_id) OVER (PARTITION BY tx_id)),
bad AS (
    SELECT *, count(*) OVER (PARTITION BY tx_id, step_id) AS n FROM tx_objects WHERE {sql.BAD_RESPONSE}
    QUALIFY row_number() OVER (PARTITION BY tx_id, step_id ORDER BY start_time, path, status_code, time_active) = 1)
SELECT tx_id, script_id, err_msg, step_id, label, coalesce(n, 0) AS n_bad_requests, path, status_code, bad.time_active
FROM tx LEFT JOIN last_steps USING (tx_id) LEFT JOIN bad USING (tx_id, step_id) WHERE {sql.FAILED}"""


def failure_request_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift in transaction failure rate for bad responses, by path and status code."""
    return diagnosis.failure_request_lift(read_run(spark, data_dir))


FAILURE_REQUEST_LIFT_SQL = f"""
WITH counts AS (
    SELECT path, status_code, count(DISTINCT tx_id) AS n_tx, count(DISTINCT tx_id) FILTER ({sql.FAILED}) AS n_failed
    FROM tx_objects JOIN tx USING (tx_id) WHERE path IS NOT NULL AND {sql.BAD_RESPONSE} GROUP BY ALL),
rates AS (
    SELECT *, n_failed / n_tx AS failure_rate,
           ((SELECT count(*) FROM tx WHERE {sql.FAILED}) - n_failed)
               / nullif((SELECT count(*) FROM tx) - n_tx, 0) AS other_rate
    FROM counts)
SELECT *, failure_rate / nullif(other_rate, 0) AS lift FROM rates"""


def path_blocking_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each step's blocking time to request paths, splitting it evenly among concurrent requests."""
    return blocking.path_blocking_time(read_run(spark, data_dir))


PATH_BLOCKING_TIME_SQL = f"""
WITH used AS (
    SELECT tx_id, step_id, label, path, epoch_us(o.start_time) // 1000 AS start, start + o.time_active AS finish
    FROM {sql.SUCCESSFUL_STEPS} JOIN tx_objects o USING (tx_id, step_id)
    WHERE o.start_time IS NOT NULL AND o.time_active > 0),
stretches AS (
    SELECT *, lead(since) OVER (PARTITION BY tx_id, step_id ORDER BY since) - since AS ms
    FROM (SELECT DISTINCT tx_id, step_id, unnest([start, finish]) AS since FROM used)),
in_flight AS (
    SELECT label, path, ms, count(*) AS own, sum(count(*)) OVER (PARTITION BY tx_id, step_id, since) AS everyone
    FROM used JOIN stretches USING (tx_id, step_id) WHERE start <= since AND since < finish
    GROUP BY tx_id, step_id, since, ms, label, path)
SELECT label, path, count(start) AS n_requests, sum(finish - start)::BIGINT AS request_ms,
       sum(ms * own / everyone) AS shared_ms, coalesce(sum(ms) FILTER (own = everyone), 0)::BIGINT AS sole_ms
FROM (FROM used UNION ALL BY NAME FROM in_flight) GROUP BY label, path"""
