"""DuckDB SQL fragments shared by the query definitions."""

from __future__ import annotations

SUCCESSFUL_STEPS = "(SELECT s.*, t.script_id FROM tx_steps s JOIN tx t ON t.tx_id = s.tx_id AND t.success = 1)"
FAILED = "success IS DISTINCT FROM 1"
BAD_RESPONSE = "(status_code IS NULL OR status_code >= 400)"


def round_quotient(dividend: str, divisor: str, decimals: int) -> str:
    """Build an expression that divides two integers and rounds the result half away from zero."""
    scale = 10**decimals
    return f"sign({dividend}) * ((2 * {scale} * abs({dividend})::HUGEINT + {divisor}) // (2 * {divisor})) / {scale}"


def stddev(unit: int, decimals: int, column: str = "time_active") -> str:
    variance_numerator = f"count({column}) * sum({column}::HUGEINT * {column}) - sum({column}) * sum({column})"
    return f"round(sqrt({variance_numerator}) * {10**decimals} / (count({column}) * {unit})) / {10**decimals}"


STEP_STATISTICS = f"""
    count(time_active) AS n,
    {round_quotient("min(time_active)", "1000", 1)} AS min_s,
    {round_quotient("max(time_active)", "1000", 1)} AS max_s,
    {round_quotient("sum(time_active)", "1000 * count(time_active)", 1)} AS avg_s,
    {stddev(1000, 1)} AS stddev_s,
    {round_quotient("sum(bytes)", "count(bytes)", 1)} AS avg_bytes"""

REQUEST_STATISTICS = f"""
    {round_quotient("sum(o.time_active)", "count(o.time_active)", 4)} AS avg_ms,
    min(o.time_active) AS min_ms,
    max(o.time_active) AS max_ms,
    {stddev(1, 4, "o.time_active")} AS stddev_ms,
    {round_quotient("sum(o.bytes)", "count(o.bytes)", 4)} AS avg_bytes"""


def with_rank(relation: str, partition_keys: str) -> str:
    """Build a subquery that adds each row's count of strictly ``faster`` rows and its partition's ``total`` count."""
    return f"""(
    SELECT *, rank() OVER (PARTITION BY {partition_keys} ORDER BY time_active NULLS LAST) - 1 AS faster,
           count(*) OVER (PARTITION BY {partition_keys}) AS total
    FROM {relation})"""


def strict_percentile(percent: int | str) -> str:
    """Build an aggregate over the output of ``with_rank`` that computes the report percentile in milliseconds."""
    return f"coalesce(min(time_active) FILTER (faster * 100 > {percent} * total), 0)"


PERCENTILES_S = ", ".join(
    f"{strict_percentile(percent)} / 1000 AS p{percent}_s" for percent in (85, 90, 95)
)


def coalesce_to_zero(*columns: str) -> str:
    return ", ".join(f"coalesce({column}, 0) AS {column}" for column in columns)


def add_percentiles(
    summary_sql: str, steps_table: str = "tx_steps", join_keys: str = "label"
) -> str:
    """Build a query that left-joins a summary to the percentiles of all steps with matching join keys."""
    return f"""
SELECT s.*, {coalesce_to_zero("p85_s", "p90_s", "p95_s")}
FROM ({summary_sql}) s
LEFT JOIN (SELECT {join_keys}, {PERCENTILES_S} FROM {with_rank(steps_table, join_keys)} GROUP BY ALL) USING ({join_keys})"""
