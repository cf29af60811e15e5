"""Test that every query with a SQL definition matches DuckDB on both realistic and edge-case tables."""

from __future__ import annotations

import pytest

from loadprism.queries import (
    dumps,
    estimates,
    jobs,
    journeys,
    reports,
    requests,
    timelines,
)
from tests.builders import write_edge_case_tables
from tests.comparison import assert_matches_sql

QUERIES = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        sql,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in (reports, requests, journeys, timelines, dumps, jobs, estimates)
    for name, sql in vars(module).items()
    if name.endswith("_SQL") and hasattr(module, name.removesuffix("_SQL").lower())
]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (estimates.approx_step_percentiles, ["label"]),
        (estimates.merged_path_percentiles, ["path"]),
        (estimates.approx_distinct_urls, ["script_id"]),
        (estimates.clipped_step_summary, ["label"]),
        (estimates.error_families, ["err_msg"]),
        (estimates.journey_success_chance, ["label"]),
        (estimates.tx_failure_model, ["tx_id"]),
        (estimates.step_duration_model, ["tx_id", "step_id"]),
        (estimates.path_profile_clusters, ["path"]),
        (estimates.latency_modes, ["label"]),
        (estimates.capacity_forecast, ["label"]),
        (estimates.incident_root_causes, ["kind", "incident_start", "rank_no"]),
        (jobs.sample_run, ["script_id", "successful", "sample_no"]),
    ],
)
def test_query_without_sql_returns_one_row_per_key(spark, data_dir, query, key):
    keys = [
        tuple(row[col_name] for col_name in key)
        for row in query(spark, data_dir).collect()
    ]
    assert 0 < len(keys) == len(set(keys))


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_query_matches_sql_on_realistic_run(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_query_matches_sql_on_edge_cases_with_shuffle_joins(
    spark, awkward_dir, setting, query, sql
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
