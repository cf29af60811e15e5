"""Map reports to the schemas of the two result tables stored with every run. Their measures are never null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructType

from loadprism.operators.request_reports import API_POSITIONS, API_PREFIX, api_breakdown
from loadprism.operators.step_reports import step_summary, add_percentiles
from loadprism.run import API_BREAKDOWN, RESULT, RESULT_SCHEMAS, Run

#: Maps report column names to stored column names, in table schema order.
RESULT_COLUMNS = {
    "label": "Steps",
    "n": "Count",
    "min_s": "Min",
    "max_s": "Max",
    "p85_s": "85th",
    "p90_s": "90th",
    "p95_s": "95th",
    "avg_s": "Avg",
    "stddev_s": "Std_Dev",
    "avg_bytes": "Avg_Bytes",
}
API_BREAKDOWN_COLUMNS = {
    "label": "steps",
    "path": "uri",
    "avg_ms": "avg_resp_time",
    "min_ms": "min_resp_time",
    "max_ms": "max_resp_time",
    "stddev_ms": "std_devi_time",
    "avg_bytes": "AvgBytes",
}

# Strings are stored with binary collation, regardless of the collation the report grouped by.
_BINARY_COLLATION_TYPES = {"string": "string COLLATE UTF8_BINARY"}


def _to_table_schema(
    report: DataFrame,
    table_name: str,
    column_mapping: Mapping[str, str],
    extra_columns: Sequence[str],
) -> DataFrame:
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(RESULT_SCHEMAS[table_name])
    }
    casts = [
        f"CAST({source} AS {_BINARY_COLLATION_TYPES.get(types[target], types[target])}) AS `{target}`"
        for source, target in column_mapping.items()
    ]
    return report.selectExpr(*extra_columns, *casts).fillna(
        0, list(column_mapping.values())
    )


def result_table_with_step_no(run: Run) -> DataFrame:
    """Build the ``Result`` table with each label's ``step_no``, the sort key for its export."""
    return _to_table_schema(
        add_percentiles(step_summary(run), run),
        RESULT,
        RESULT_COLUMNS,
        run.keys("step_no"),
    )


def result_table(run: Run) -> DataFrame:
    """Build the ``Result`` table: statistics and percentiles per label of successful steps."""
    return result_table_with_step_no(run).drop("step_no")


def api_breakdown_table(
    run: Run, prefix: str = API_PREFIX, positions: Sequence[int] = API_POSITIONS
) -> DataFrame:
    """Build the ``api_breakdown`` table: response times per step label and API path."""
    return _to_table_schema(
        api_breakdown(run, prefix, positions),
        API_BREAKDOWN,
        API_BREAKDOWN_COLUMNS,
        run.scope,
    )


def rename_to_report_columns(result: DataFrame) -> DataFrame:
    """Rename the stored ``Result`` columns to the names used in the reports."""
    return result.withColumnsRenamed(
        {
            stored_name: report_name
            for report_name, stored_name in RESULT_COLUMNS.items()
        }
    )


def update_percentiles(result: DataFrame, percentiles: DataFrame) -> DataFrame:
    """Update the percentile columns of ``Result`` from ``percentiles``, which must have one row per label.

    No rows are added or dropped, and rows without new percentiles keep their existing values.
    """
    old_df = result.alias("old")
    new_df = percentiles.alias("new")
    columns = {
        stored_name: col(f"old.`{stored_name}`") for stored_name in result.columns
    }
    for report_name in ("p85_s", "p90_s", "p95_s"):
        stored_name = RESULT_COLUMNS[report_name]
        columns[stored_name] = coalesce(
            col(f"new.{report_name}"), columns[stored_name]
        ).alias(stored_name)
    return old_df.join(new_df, col("old.Steps") == col("new.label"), "left").select(
        *columns.values()
    )
