"""Queries for the step, error and request reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadprism.operators import error_reports, request_reports, step_reports
from loadprism.queries import sql_parts as sql
from loadprism.sources.tables import read_run


def step_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step labels of successful transactions in script order."""
    return step_reports.step_labels(read_run(spark, data_dir))


STEP_LABELS_SQL = (
    f"SELECT label, min(step) AS step_no FROM {sql.SUCCESSFUL_STEPS} GROUP BY label"
)


def step_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration and size statistics per label for successful transactions, in script order."""
    return step_reports.step_summary(read_run(spark, data_dir))


STEP_SUMMARY_SQL = f"""
SELECT label, min(step) AS step_no, {sql.STEP_STATISTICS} FROM {sql.SUCCESSFUL_STEPS} GROUP BY label"""


def script_step_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per label across known scripts, with one script name per label, sorted by label."""
    return step_reports.script_step_summary(read_run(spark, data_dir))


SCRIPT_STEP_SUMMARY_SQL = f"""
SELECT label, min(script_name) AS script_name, {sql.STEP_STATISTICS}
FROM {sql.SUCCESSFUL_STEPS} JOIN scripts USING (script_id) GROUP BY label"""


def step_summary_by_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute step statistics per script and label."""
    return step_reports.step_summary_by_script(read_run(spark, data_dir))


STEP_SUMMARY_BY_SCRIPT_SQL = f"""
SELECT script_id, script_name, label, {sql.STEP_STATISTICS}
FROM {sql.SUCCESSFUL_STEPS} JOIN scripts USING (script_id) GROUP BY script_id, script_name, label"""


def step_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 85th, 90th and 95th percentiles for each label that occurs in a successful transaction."""
    return step_reports.step_percentiles(read_run(spark, data_dir))


STEP_PERCENTILES_SQL = sql.add_percentiles(
    f"SELECT DISTINCT label FROM {sql.SUCCESSFUL_STEPS}"
)


def overall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: statistics and percentiles per step label."""
    return step_reports.overall_report(read_run(spark, data_dir))


OVERALL_REPORT_SQL = sql.add_percentiles(SCRIPT_STEP_SUMMARY_SQL)


def overall_report_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report, grouping labels case-insensitively."""
    return step_reports.overall_report_ignore_case(read_run(spark, data_dir))


OVERALL_REPORT_IGNORE_CASE_SQL = f"""
WITH lowered AS (SELECT * REPLACE (lower(label) AS label) FROM tx_steps)
SELECT * RENAME (label AS label_key) FROM ({OVERALL_REPORT_SQL.replace("tx_steps", "lowered")})"""


def successful_step_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five percentiles per label over successful transactions only."""
    return step_reports.successful_step_percentiles(read_run(spark, data_dir))


SUCCESSFUL_STEP_PERCENTILES_SQL = f"""
SELECT label, pct, count(*) AS n_steps, if(label IS NULL, 0, {sql.strict_percentile("pct")}) / 1000 AS value_s
FROM (SELECT *, unnest([50, 85, 90, 95, 99]) AS pct FROM {sql.with_rank(sql.SUCCESSFUL_STEPS, "label")})
GROUP BY label, pct"""


def latency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a duration histogram per label, with the cumulative count and share of strictly faster steps."""
    return step_reports.latency_distribution(read_run(spark, data_dir))


LATENCY_DISTRIBUTION_SQL = f"""
SELECT label, time_active, count(*) AS n, if(time_active IS NULL, NULL, faster) AS n_below,
       total AS n_total, n_below / total AS share_below
FROM {sql.with_rank("tx_steps", "label")} WHERE label IS NOT NULL GROUP BY label, time_active, faster, total"""


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each error message, with one example script per message."""
    return error_reports.error_summary(read_run(spark, data_dir))


ERROR_SUMMARY_SQL = """
SELECT err_msg, count(err_msg) OVER (PARTITION BY err_msg) AS error_count, script_id, script_name
FROM scripts LEFT JOIN tx USING (script_id)
QUALIFY row_number() OVER (PARTITION BY err_msg ORDER BY script_name NULLS FIRST, script_id) = 1"""


def error_summary_by_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per script and message, including scripts that had no errors or never ran."""
    return error_reports.error_summary_by_script(read_run(spark, data_dir))


ERROR_SUMMARY_BY_SCRIPT_SQL = """
SELECT script_id, script_name, err_msg, count(err_msg) AS error_count
FROM scripts LEFT JOIN tx USING (script_id) GROUP BY ALL"""


def script_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, failure count and most frequent error for every script."""
    return error_reports.script_outcomes(read_run(spark, data_dir))


SCRIPT_OUTCOMES_SQL = f"""
WITH commonest AS (
    SELECT script_id, err_msg AS top_error, count(*) AS n FROM tx
    WHERE {sql.FAILED} AND err_msg IS NOT NULL GROUP BY script_id, err_msg
    QUALIFY row_number() OVER (PARTITION BY script_id ORDER BY count(*) DESC, err_msg) = 1)
SELECT script_id, script_name, count(tx_id) AS n_tx, count(tx_id) FILTER ({sql.FAILED}) AS n_failed,
       n_failed / nullif(n_tx, 0) AS failure_rate, top_error, coalesce(n, 0) AS top_error_count
FROM scripts LEFT JOIN tx USING (script_id) LEFT JOIN commonest USING (script_id)
GROUP BY script_id, script_name, top_error, n"""


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group error messages by their first line, after masking numbers and normalizing case and whitespace."""
    return error_reports.error_signatures(read_run(spark, data_dir))


ERROR_SIGNATURES_SQL = r"""
SELECT trim(regexp_replace(regexp_replace(lower(split_part(err_msg, chr(10), 1)), '[0-9]+', '#', 'g'),
                           '[ \t\r]+', ' ', 'g'), ' ') AS signature,
       count(*) AS n_tx, count(DISTINCT err_msg) AS n_messages, count(DISTINCT script_id) AS n_scripts,
       min(start_time) AS first_seen, max(start_time) AS last_seen, min(err_msg) AS example
FROM tx WHERE err_msg IS NOT NULL GROUP BY signature"""


def api_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize response times per step label and API path for the first five steps of successful transactions."""
    return request_reports.api_breakdown(read_run(spark, data_dir))


API_BREAKDOWN_SQL = f"""
SELECT label, path, min(step) AS step_no, {sql.REQUEST_STATISTICS}
FROM {sql.SUCCESSFUL_STEPS} JOIN tx_objects o USING (tx_id, step_id)
WHERE step BETWEEN 1 AND 5 AND starts_with(path, '/app/api') GROUP BY label, path"""


def representative_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first successful transaction of each script."""
    return request_reports.representative_tx(read_run(spark, data_dir))


REPRESENTATIVE_TX_SQL = """
SELECT script_id, title, min(tx_id) AS tx_id FROM scripts JOIN tx USING (script_id) WHERE success = 1 GROUP BY ALL"""


def page_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every step and request of each script's first successful transaction."""
    return request_reports.page_breakdown(read_run(spark, data_dir))


PAGE_BREAKDOWN_SQL = f"""
SELECT label, path, url, tx_id, o.time_active, script_id, script_name
FROM ({REPRESENTATIVE_TX_SQL}) JOIN scripts USING (script_id) JOIN tx_steps USING (tx_id)
LEFT JOIN tx_objects o USING (tx_id, step_id)"""
