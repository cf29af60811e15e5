"""Test the reports against hand-computed results, including row order."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from loadprism.operators import (
    error_reports,
    request_reports,
    result_tables,
    step_reports,
    traffic,
)
from loadprism.run import SCHEMAS, Run, SchemaError
from tests.builders import (
    time_at,
    make_run,
    make_table,
    collect_rows,
    make_run_from_durations,
    sorted_rows,
)


def test_step_summary_keeps_unknown_scripts_and_is_in_step_order(small_run):
    assert collect_rows(step_reports.step_labels(small_run)) == [
        ("Login", 1),
        ("Cart", 2),
        ("Find", 2),
        ("Pay", 6),
    ]
    assert collect_rows(step_reports.step_summary(small_run)) == [
        ("Login", 1, 4, 1.0, 6.0, 3.0, 1.9, 300.3),
        ("Cart", 2, 1, 0.3, 0.3, 0.3, 0.0, 12.5),
        ("Find", 2, 0, None, None, None, None, None),
        ("Pay", 6, 1, 4.0, 4.0, 4.0, 0.0, 400.0),
    ]


def test_overall_report_percentiles_include_failed_tx(small_run):
    assert collect_rows(step_reports.overall_report(small_run)) == [
        ("Cart", "checkout", 1, 0.3, 0.3, 0.3, 0.0, 12.5, 0.0, 0.0, 0.0),
        ("Find", "search", 0, None, None, None, None, None, 0.0, 0.0, 0.0),
        ("Login", "checkout", 3, 1.0, 3.0, 2.0, 0.8, 200.3, 9.0, 0.0, 0.0),
        ("Pay", "checkout", 1, 4.0, 4.0, 4.0, 0.0, 400.0, 0.0, 0.0, 0.0),
    ]


def test_percentiles_can_be_limited_to_successful_tx(small_run):
    report_df = step_reports.step_percentiles(
        small_run, percents=(50, 62.5), successful_only=True
    )
    assert report_df.columns == ["label", "p50_s", "p62_5_s"]
    assert ("Login", 6.0, 6.0) in collect_rows(report_df)


def test_api_breakdown_lists_slowest_path_first_within_step(small_run):
    assert collect_rows(request_reports.api_breakdown(small_run)) == [
        ("Login", "/app/api/me", 1, 400.0, 400, 400, 0.0, 40.0),
        ("Login", "/app/api/auth", 1, 200.0, 100, 300, 100.0, 20.0),
        ("Cart", "/app/api/cart", 2, 50.0, 50, 50, 0.0, 5.0),
        ("Find", "/app/api/find", 2, None, None, None, None, None),
    ]


def test_api_breakdown_filters_by_literal_prefix_and_positions(small_run):
    assert request_reports.api_breakdown(small_run, prefix="/app/a_i").isEmpty()
    assert [
        row.path
        for row in request_reports.api_breakdown(small_run, positions=[6]).collect()
    ] == ["/app/api/pay"]


def test_error_summary_reports_zero_count_for_null_message(small_run):
    assert collect_rows(error_reports.error_summary(small_run)) == [
        ("HTTP 500", 1, 4, "broken"),
        (None, 0, 1, "checkout"),
        ("Timeout", 2, 1, "checkout"),
    ]


def test_page_breakdown_uses_first_successful_tx_per_script(small_run):
    assert sorted_rows(request_reports.representative_tx(small_run)) == [
        (1, "Checkout", 10),
        (2, "Search", 20),
    ]
    assert collect_rows(request_reports.page_breakdown(small_run)) == [
        ("Cart", None, None, 10, None, 1, "checkout"),
        ("Login", "/app/api/auth", "u1", 10, 100, 1, "checkout"),
        ("Login", "/static/a.js", "u2", 10, 20, 1, "checkout"),
        ("Pay", "/app/api/pay", "u3", 10, 900, 1, "checkout"),
        ("Find", "/app/api/find", "u8", 20, None, 2, "search"),
        ("Login", None, None, 20, None, 2, "search"),
    ]


def test_result_tables_fill_nulls_with_zero(small_run):
    result = result_tables.result_table(small_run)
    api = result_tables.api_breakdown_table(small_run)
    assert result.columns == [
        "Steps",
        "Count",
        "Min",
        "Max",
        "85th",
        "90th",
        "95th",
        "Avg",
        "Std_Dev",
        "Avg_Bytes",
    ]
    assert {
        ("Find", 0, *[0.0] * 8),
        ("Login", 4, 1.0, 6.0, 9.0, 0.0, 0.0, 3.0, 1.9, 300.3),
    } < set(collect_rows(result))
    assert api.columns[-1] == "AvgBytes"
    assert ("Find", "/app/api/find", *[0.0] * 5) in collect_rows(api)


def test_statistics_round_exact_values_half_away_from_zero(spark):
    series = {
        f"pair {low}": [low, low + 100 * (low % 7)] for low in range(-1500, 1500, 50)
    }
    series |= {
        "far from zero": [10**13, 10**13 + 100],
        "wide": [-(10**12), 3, 10**12],
        "near zero": [-49],
    }

    def round_to_tenths(value: Fraction) -> float:
        return math.copysign(math.floor(abs(value) * 10 + Fraction(1, 2)), value) / 10

    report = {
        row.label: row
        for row in step_reports.step_summary(
            make_run_from_durations(spark, series)
        ).collect()
    }
    for label, values in series.items():
        mean = Fraction(sum(values), len(values))
        variance_in_tenths = (
            sum((value - mean) ** 2 for value in values) / len(values) / 100**2
        )
        assert report[label].min_s == round_to_tenths(Fraction(min(values), 1000))
        assert report[label].avg_s == round_to_tenths(mean / 1000)
        assert report[label].avg_bytes == round_to_tenths(mean)
        assert (
            report[label].stddev_s
            == (math.isqrt(math.floor(4 * variance_in_tenths)) + 1) // 2 / 10
        )
    assert str(report["near zero"].avg_s) == "0.0"


def test_overall_report_handles_extreme_durations(spark):
    run = make_run_from_durations(
        spark, {"mixed": [-(2**63), 2**63 - 1], "constant": [2**63 - 1] * 3}
    )
    constant, mixed = step_reports.overall_report(run).collect()
    assert (constant.avg_s, constant.stddev_s) == (pytest.approx(2**63 / 1000), 0.0)
    assert (mixed.avg_s, mixed.stddev_s) == (0.0, pytest.approx(2**63 / 1000))


def test_byte_totals_beyond_64_bits_do_not_overflow(spark):
    run = make_run(
        spark,
        tx=[(1, 1, 1)],
        steps=[(1, step_id, 1, "Big", 1, 2**62) for step_id in range(4)],
    )
    assert step_reports.step_summary(run).first().avg_bytes == 2.0**62


def test_run_without_successful_tx_reports_only_errors(spark):
    run = make_run(
        spark,
        scripts=[(1, "shop")],
        tx=[(1, 1, 0, "Timeout")],
        steps=[(1, 1, 1, "Login", 5, 5)],
    )
    assert step_reports.overall_report(run).isEmpty()
    assert request_reports.page_breakdown(run).isEmpty()
    assert collect_rows(error_reports.error_summary(run)) == [("Timeout", 1, 1, "shop")]


def test_case_insensitive_collation_merges_labels(spark):
    run = make_run_from_durations(
        spark, {"Login": range(1, 51), "LOGIN": range(51, 101)}
    )
    (merged,) = step_reports.overall_report(run.collated("UTF8_LCASE")).collect()
    assert (merged.label.lower(), merged.n, merged.p85_s) == ("login", 100, 0.087)


def test_reports_support_string_ids(small_run):
    schemas = {
        name: StructType(
            [
                StructField(f.name, StringType()) if f.name.endswith("_id") else f
                for f in schema
            ]
        )
        for name, schema in SCHEMAS.items()
    }
    run = Run(lambda name: small_run.table(name).to(schemas[name]), schemas=schemas)
    assert collect_rows(step_reports.overall_report(run)) == collect_rows(
        step_reports.overall_report(small_run)
    )
    assert request_reports.page_breakdown(run).first().tx_id == "10"


def test_schema_error_lists_all_mismatches_in_table(spark, small_run):
    tx = make_table(spark, "tx_id string, script_id int, success boolean", [])
    with pytest.raises(
        SchemaError,
        match="table tx: column tx_id is string, not bigint; column err_msg is missing",
    ):
        Run.of(small_run.scripts, tx, small_run.steps, small_run.requests)


def test_booleans_and_narrow_integers_are_upcast_and_extra_columns_kept(spark):
    tx = make_table(
        spark,
        "tx_id int, script_id int, success boolean, err_msg string, agent string",
        [(1, 2, True)],
    )
    assert collect_rows(Run(lambda _: tx).tx) == [(1, 2, 1, None, None)]
    assert dict(Run(lambda _: tx).tx.dtypes)["success"] == "int"


def test_timestamp_ntz_is_interpreted_as_utc(small_run):
    tx = small_run.tx.withColumn(
        "start_time", expr("TIMESTAMP_NTZ '2025-03-11 20:00:00.000007'")
    )
    assert Run(lambda _: tx).tx.toArrow()["start_time"][0].as_py() == time_at(
        microseconds=7
    )


def test_single_run_analysis_rejects_multiple_runs(small_run):
    runs = Run(
        lambda name: small_run.table(name).withColumn("run_name", lit("a")),
        scope=("run_name",),
    )
    with pytest.raises(ValueError, match="one run at a time"):
        traffic.repeated_requests(runs)
