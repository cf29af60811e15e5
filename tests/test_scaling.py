"""Tests for performance at scale: physical plans, size thresholds and skew handling."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from loadprism import Run, read_run
from loadprism.models.journey_chain import observed_moves
from loadprism.operators.diagnosis import step_network_time
from loadprism.operators.request_reports import api_breakdown, request_details
from loadprism.operators.skew import detect_skewed_groups
from loadprism.operators.step_reports import overall_report
from loadprism.plans import publish
from loadprism.queries import journeys, reports, requests, timelines
from loadprism.sources.catalog import read_catalog_run, save_to_catalog
from loadprism.sources.dump_archive import DumpArchive
from loadprism.sources.dump_files import DumpFolder, DumpTable
from loadprism.sources.dump_rows import parse_dump_datasets
from loadprism.sources.exports import format_section
from loadprism.sources.keyed_table import KeyedTable
from loadprism.sources.scratch import broadcast_if_small, materialize, scratch_folder
from loadprism.sources.store import RunStore
from tests.builders import (
    time_at,
    make_edge_case_rows,
    dump_lines,
    make_run,
    make_table,
    collect_rows,
    make_simple_dump,
    sorted_rows,
    write_dumps,
)


@pytest.fixture
def plan_of(capsys, setting):
    """Provide a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.maxMetadataStringLength", 1000)

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        reports.overall_report,
        reports.error_summary,
        reports.api_breakdown,
        requests.path_percentiles,
        requests.failure_request_lift,
        journeys.latency_rollup,
        timelines.rolling_step_percentiles,
    ],
)
def test_reports_avoid_cartesian_products_broadcasts_and_python_udfs(
    spark, data_dir, plan_of, query
):
    assert not re.search(
        "CartesianProduct|Broadcast|Python|Pandas|Arrow",
        plan_of(query(spark, data_dir)),
    )


def test_api_breakdown_pushes_down_filters_and_prunes_url_column(
    spark, data_dir, plan_of
):
    plan = plan_of(reports.api_breakdown(spark, data_dir))
    for pushed_filter in ("StringStartsWith(path,/app/api)", "In(step,", "(success,1)"):
        assert pushed_filter in plan
    assert "url" not in plan


def test_percentile_windows_use_duration_bands_to_avoid_full_label_sort(
    spark, data_dir, plan_of
):
    plan = plan_of(reports.overall_report(spark, data_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("time_active_band" in window for window in windows)


@pytest.fixture
def all_plans_of(plan_of, monkeypatch):
    """Provide a function that returns the plans of all intermediate Parquet writes plus a DataFrame's own plan."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return lambda df: "".join(plans) + plan_of(df)


def test_page_breakdown_scans_each_large_table_once(spark, data_dir, all_plans_of):
    plans = all_plans_of(reports.page_breakdown(spark, data_dir))
    assert plans.count("tx_objects.parquet") == plans.count("tx_steps.parquet") == 1


def test_dump_parsing_scans_text_twice(spark, tmp_path, all_plans_of):
    dumps = DumpFolder(
        spark, write_dumps(tmp_path, {"a.sql": make_simple_dump("A", 1)})
    )
    assert all_plans_of(parse_dump_datasets(dumps.text())).count("FileScan text") == 2


def test_archive_uses_concurrent_file_writers_to_avoid_sort(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_write = DataFrameWriter.parquet

    def record_limit_and_write(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_limit_and_write)
    lines_df = dump_lines(
        spark, {f"{i}.sql": make_simple_dump("A", i) for i in range(12)}
    ).coalesce(1)
    archive = DumpArchive(spark, str(tmp_path))
    archive.append(DumpTable(lines_df).text(), "more dumps than one task keeps open")
    assert writer_limits[-1] > 10 and spark.conf.get(conf_key) == "0"
    stored_df = archive.table("step").select("dump_path", "time_active")
    assert sorted_rows(stored_df) == sorted_rows((f"{i}.sql", i) for i in range(12))


def test_single_run_table_read_skips_manifest_scan(spark, tmp_path, plan_of):
    def make_runs_df(*names: str | None):
        return make_table(spark, "run_name string", zip(names))

    store = RunStore(spark, str(tmp_path))
    night_rows = [(1, "a"), (1, "a"), (None, None), (2, "")]
    rows = [
        *(("Night 5%", *row) for row in night_rows),
        ("", 3, "unnamed"),
        ("other", 4, "b"),
    ]
    notes_df = make_table(spark, "run_name string, id bigint, text string", rows)
    store.save_table_of_runs(
        make_runs_df("Night 5%", "", "other", "idle"), "notes", notes_df, "replace"
    )

    for name, expected in (
        ("NIGHT 5%", night_rows),
        ("", [(3, "unnamed")]),
        ("idle", []),
    ):
        result_df = store.tables_of_runs(make_runs_df(name, None, "unknown")).read(
            "notes"
        )
        assert plan_of(result_df).count("FileScan") == 1
        assert sorted_rows(result_df) == sorted_rows((name, *row) for row in expected)
    repeated_run_df = store.tables_of_runs(make_runs_df("other", "OTHER")).read("notes")
    assert sorted_rows(repeated_run_df) == [("OTHER", 4, "b"), ("other", 4, "b")]


def test_exported_section_is_sorted_once(small_run, plan_of):
    for section, report in publish.REPORT_SECTIONS.items():
        report_df = report(small_run).selectExpr("*", "'nightly' AS run_name")
        assert (
            plan_of(format_section(section, report_df)).count("rangepartitioning") == 1
        )


def test_key_range_is_pushed_down_for_dump_batches_and_lookups(
    spark, data_dir, tmp_path, plan_of
):
    dumps = DumpTable(spark.read.parquet(f"{data_dir}/dump_lines.parquet"))
    assert "LessThanOrEqual(dump_path," in plan_of(
        dumps.text(only=dumps.paths().limit(2)).lines
    )
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(100))
    assert "GreaterThanOrEqual(id,90)" in plan_of(
        table.read(matching=spark.range(90, 95))
    )


def test_broadcasts_only_tables_within_size_limit(spark, data_dir, plan_of):
    run = read_run(spark, data_dir)
    materialized_df = materialize(run.tx, "tx")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert "Broadcast" in plan_of(
        run.steps.join(broadcast_if_small(materialized_df), "tx_id")
    )
    assert "Broadcast" not in plan_of(
        run.steps.join(broadcast_if_small(materialized_df, limit=100), "tx_id")
    )
    assert "Broadcast" not in plan_of(
        run.steps.join(broadcast_if_small(spark.range(5).toDF("tx_id")), "tx_id")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "anything")


def test_local_scratch_folder_warns_once_on_cluster(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(
        "loadprism.sources.scratch._shared_folder", lambda spark: str(tmp_path)
    )
    monkeypatch.setattr("loadprism.sources.scratch.is_local", lambda spark: False)
    assert scratch_folder(spark, "one") != scratch_folder(spark, "two")
    assert caplog.text.count("is a local path") == 1


def test_request_details_use_single_outer_join_unless_skewed(spark, data_dir, plan_of):
    run = read_run(spark, data_dir)
    assert plan_of(request_details(run)).count("FileScan") == 4
    assert "LeftAnti" in plan_of(request_details(run, max_step_requests=0))


def test_skew_handling_preserves_request_details(small_run):
    details = sorted_rows(request_details(small_run))
    assert len(details) == 10 and details == sorted_rows(
        request_details(small_run, max_step_requests=0)
    )


def test_bucketed_catalog_tables_join_without_shuffle(
    spark, small_run, plan_of, setting
):
    setting("spark.sql.requireAllClusterKeysForCoPartition", False)
    save_to_catalog(small_run, "nightly", buckets=2)
    report_df = api_breakdown(read_catalog_run(spark, "nightly"))
    assert "hashpartitioning(tx_id" not in plan_of(report_df)
    assert collect_rows(report_df) == collect_rows(api_breakdown(small_run))
    with pytest.raises(AnalysisException, match="already exists"):
        save_to_catalog(small_run, "NIGHTLY", buckets=2)


def test_skew_detection_flags_only_oversized_groups(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert detect_skewed_groups(df, ["key"]) is None
    assert (
        1000 <= df.where(detect_skewed_groups(df, ["key"], max_rows=500)).count() < 1010
    )


def test_overlapping_request_time_counts_once_with_and_without_skew(spark):
    intervals = [
        (0, 100_000),
        (0, 10),
        (50, 100),
        (70_000, 40_000),
        (200_000, 5),
        (200_005.9, 5),
        (300_000, -5),
    ]
    requests = [
        (1, 1, "/", "u", duration, 1, 200, time_at(milliseconds=start))
        for start, duration in intervals
    ]
    run = make_run(
        spark,
        steps=[(1, 1, 1, "A", 500, 20)],
        requests=[*requests, (1, 1, "/", "u", 9)],
    )
    for max_step_requests in (100, 1):
        assert collect_rows(step_network_time(run, max_step_requests)) == [
            (1, 1, "A", 8, 140_120, 110_010, -109_510, 13)
        ]


def test_pre_aggregating_duplicate_keys_matches_plain_join(spark):
    tables = {
        name: rows + rows[::2] + rows[::3]
        for name, rows in make_edge_case_rows(seed=6, n_tx=40).items()
    }
    plain_join_run = make_run(spark, *tables.values())
    pre_aggregated_run = Run(plain_join_run.table, keys_may_repeat=True)
    for report in (overall_report, api_breakdown):
        assert collect_rows(report(pre_aggregated_run)) == collect_rows(
            report(plain_join_run)
        )


def test_skew_handling_preserves_network_time_and_transitions(spark):
    tables = make_edge_case_rows(seed=5)
    tables["step"] += [
        (tables["tx"][0][0], 30_000 * i, 1, f"Poll {i % 3}") for i in range(1, 40)
    ]
    run = make_run(spark, *tables.values())
    assert sorted_rows(step_network_time(run, max_step_requests=20)) == sorted_rows(
        step_network_time(run)
    )
    assert sorted_rows(observed_moves(run, max_tx_steps=20)) == sorted_rows(
        observed_moves(run)
    )
