"""Tests for streaming monitors and incremental merges: arrival order, replays and restarts must not affect results."""

from __future__ import annotations

import dataclasses
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadprism.operators.step_reports import label_percentiles, step_summary
from loadprism.plans.incremental import StepTotals
from loadprism.sources import files, versions
from loadprism.sources.dump_archive import DumpArchive
from loadprism.sources.dump_files import DumpFolder
from loadprism.sources.tables import PARQUET_NAMES
from loadprism.streaming import monitors
from loadprism.streaming.dumps import dump_monitor
from loadprism.streaming.feeds import Monitor, read_feeds
from tests.builders import (
    make_edge_case_rows,
    make_run,
    collect_rows,
    make_run_table,
    make_simple_dump,
    sorted_rows,
    write_dumps,
)

ROWS = make_edge_case_rows(seed=4, n_tx=60)


def crash_before_checkpoint(monitor: Monitor) -> None:
    """Fail the query after a micro-batch is stored but before it is checkpointed, so a restart replays it."""

    def store_then_fail(batch_df, batch_id):
        monitor.store_batch(batch_df, batch_id)
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        dataclasses.replace(monitor, store_batch=store_then_fail).catch_up()


@pytest.fixture(scope="module")
def whole_run(spark):
    return make_run(spark, *ROWS.values())


@pytest.fixture
def replay(spark, whole_run, tmp_path):
    """Provide a function that streams each table to a monitor in two random halves, with a crash between them."""

    def run_monitor(monitor_factory):
        for split_index in range(2):
            for name in ("tx", "step", "object"):
                shuffled_rows = random.Random(name).sample(ROWS[name], len(ROWS[name]))
                folder = tmp_path / "feeds" / PARQUET_NAMES[name]
                folder.mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    make_run_table(name, shuffled_rows[split_index::2]),
                    folder / f"{split_index}.parquet",
                )
            monitor = monitor_factory(
                read_feeds(spark, str(tmp_path / "feeds"), whole_run.scripts),
                str(tmp_path / "monitor"),
            )
            if split_index == 0:
                crash_before_checkpoint(monitor)
        monitor.catch_up()
        return monitor.read()

    return run_monitor


def test_step_monitor_matches_batch_summary(replay, whole_run):
    assert sorted_rows(replay(monitors.step_monitor)) == sorted_rows(
        step_summary(whole_run).drop("step_no")
    )


def test_percentile_monitor_matches_batch_percentiles(replay, whole_run):
    result_df = replay(monitors.percentile_monitor)
    assert sorted_rows(result_df.drop("n_steps")) == sorted_rows(
        label_percentiles(whole_run)
    )
    labels = [row[3] for row in ROWS["step"] if row[3] is not None]
    assert dict(collect_rows(result_df.select("label", "n_steps"))) == Counter(labels)


def test_error_monitor_counts_each_tx_once(replay):
    expected = Counter(
        (row[1], row[3])
        for row in ROWS["tx"]
        if row[1] in (1, 2, 3) and row[3] is not None
    )
    assert sorted_rows(
        replay(monitors.error_monitor).select("script_id", "err_msg", "error_count")
    ) == sorted_rows((*key, count) for key, count in expected.items())


def test_api_monitor_updates_windows_with_late_data(replay):
    api_calls = [
        (row[7], row[2])
        for row in ROWS["object"]
        if (row[2] or "").startswith("/app/api")
    ]
    expected = Counter(
        (start.timestamp() // 300 * 300, path) for start, path in api_calls if start
    )
    windows = replay(monitors.api_monitor).collect()
    assert len(windows) == len(expected)
    assert {
        (row.window_start.timestamp(), row.path): row.n_requests for row in windows
    } == expected


def test_tx_monitor_merges_rows_across_micro_batches(replay):
    records = {row.tx_id: row for row in replay(monitors.tx_monitor).collect()}
    outcomes = {row[0]: "success" if row[2] == 1 else "failed" for row in ROWS["tx"]}
    assert set(records) == {
        row[0] for name in ("tx", "step", "object") for row in ROWS[name]
    } - {None}
    assert set(records) > set(outcomes)
    for tx_id, record in records.items():
        steps = sorted(row for row in ROWS["step"] if row[0] == tx_id)
        assert record.outcome == outcomes.get(tx_id, "open")
        assert (record.n_steps, record.step_ms) == (
            len(steps),
            sum(row[4] or 0 for row in steps),
        )
        assert record.request_bytes == sum(
            row[5] or 0 for row in ROWS["object"] if row[0] == tx_id
        )
        assert record.last_label == (steps[-1][3] if steps else None)


def test_dump_monitor_loads_each_dump_exactly_once_regardless_of_file_age(
    spark, tmp_path
):
    # The truncated statement is synthetic test data.
    landing_dir = write_dumps(
        tmp_path / "drop",
        {"a/run.sql": [*make_simple_dump("A", 100), "INSERT INTO `step` VALUES ("]},
    )
    monitor = dump_monitor(DumpFolder(spark, landing_dir), str(tmp_path / "monitor"))
    crash_before_checkpoint(monitor)
    write_dumps(
        tmp_path / "drop",
        {
            "b/RUN.sql": make_simple_dump("B", 300),
            "_c/_run.sql": make_simple_dump("C", 500),
        },
    )
    os.utime(tmp_path / "drop" / "b" / "RUN.sql", (1e9, 1e9))
    monitor.catch_up()
    monitor.sweep()

    assert sorted_rows(monitor.read().filter("table_name = 'step'")) == [
        ("_c/_run.sql", "step", 1, 0, 500),
        ("a/run.sql", "step", 1, 1, 100),
        ("b/RUN.sql", "step", 1, 0, 300),
    ]
    archive = DumpArchive(spark, str(tmp_path / "monitor" / "archive"))
    assert collect_rows(archive.rejects().select("dump_path", "line_no", "reason")) == [
        ("a/run.sql", 5, "syntax")
    ]
    assert collect_rows(archive.table("step", "b/RUN.sql").select("label")) == [("B",)]


def test_stream_skips_in_progress_uploads_without_row_level_filter(
    spark, tmp_path, capsys
):
    # The duplicate, empty and truncated lines are synthetic test data.
    dump = [
        *make_simple_dump("A", 100) * 2,
        "",
        *make_simple_dump(None, 0),
        "INSERT INTO `step` VALUES (",
    ]
    ignored_paths = [
        ".a.sql",
        ".staging/a.sql",
        "b/_temporary/0/a.sql",
        "b/_SUCCESS",
        "b/a.sql._COPYING_",
    ]
    dumps = dict.fromkeys(["b/a +5%.sql", *ignored_paths], dump) | {"empty.sql": []}
    dump_folder = DumpFolder(spark, write_dumps(tmp_path / "drop", dumps))
    monitor = dump_monitor(dump_folder, str(tmp_path / "monitor"))
    monitor.catch_up()
    assert collect_rows(monitor.read().filter("table_name = 'step'")) == [
        ("b/a +5%.sql", "step", 3, 1, 200)
    ]
    dump_folder.arrivals().explain()
    assert "Filter" not in capsys.readouterr().out


def test_stream_never_opens_files_matching_custom_exclude_pattern(spark, tmp_path):
    # The invalid gzip file is synthetic test data.
    landing_dir = write_dumps(
        tmp_path / "drop",
        {"a.sql": make_simple_dump("A", 100), "incoming/b.sql.gz": ["half an upload"]},
    )
    monitor = dump_monitor(
        DumpFolder(spark, landing_dir, not_dumps="^incoming/"),
        str(tmp_path / "monitor"),
    )
    monitor.catch_up()
    assert collect_rows(monitor.read().filter("table_name = 'step'")) == [
        ("a.sql", "step", 1, 0, 100)
    ]


def test_merge_buffers_steps_until_tx_arrives_and_is_idempotent(spark, tmp_path):
    batch_1 = make_run(
        spark,
        tx=[(1, 1, 1)],
        steps=[(2, 1, 1, "A", 300), (3, 1, 1, "A", 900), (2, 2, 2, None, None)],
    )
    batch_2 = make_run(spark, tx=[(3, 1, 0)], steps=[(1, 1, 1, "A", 100)])
    batch_3 = make_run(spark, tx=[(2, 1, 1)], steps=[(3, 2, 2, "B", 900)])

    def merge(batch_id, batch) -> bool:
        return StepTotals(spark, str(tmp_path)).merge(batch_id, batch.tx, batch.steps)

    assert [
        merge(1, batch_1),
        merge(2, batch_2),
        merge(1, batch_1),
        merge(3, batch_3),
    ] == [True, True, False, True]
    assert sorted_rows(StepTotals(spark, str(tmp_path)).statistics()) == [
        ("A", 2, 100, 300, 200.0, 100.0, 2, 3),
        (None, 0, None, None, None, None, 3, 3),
    ]


def test_micro_batch_cost_scales_with_batch_size_not_history(
    spark, whole_run, tmp_path, monkeypatch
):
    """Each batch contains ten transactions, step 1 of the next ten and step 2 of the previous ten."""
    n_batches = 26
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for batch_id in range(n_batches):
        tx_ids = range(10 * batch_id, 10 * batch_id + 10)
        steps = [(tx_id + 10, 1, 1, "Early", 100) for tx_id in tx_ids] + [
            (tx_id - 10, 2, 2, "Late", 100) for tx_id in tx_ids
        ]
        for name, rows in (
            ("tx", [(tx_id, 1, 1) for tx_id in tx_ids]),
            ("step", steps),
        ):
            (folder := tmp_path / "feeds" / PARQUET_NAMES[name]).mkdir(
                parents=True, exist_ok=True
            )
            pq.write_table(make_run_table(name, rows), folder / f"{batch_id}.parquet")
            os.utime(folder / f"{batch_id}.parquet", (1e9 + batch_id, 1e9 + batch_id))
    original_glob = files.glob
    listing_sizes = []
    initial_scratch_paths = set(scratch_dir.glob("*/*"))
    monkeypatch.setattr(
        files,
        "glob",
        lambda *args: listing_sizes.append(len(matches := original_glob(*args)))
        or matches,
    )
    feeds = read_feeds(
        spark, str(tmp_path / "feeds"), whole_run.scripts, maxFilesPerTrigger="1"
    )
    monitor = monitors.step_monitor(feeds, str(tmp_path / "monitor"))

    monitor.catch_up()

    assert sorted_rows(monitor.read().select("label", "n")) == [
        ("Early", 250),
        ("Late", 250),
    ]
    assert max(listing_sizes) <= 2 * versions.VERSIONS_PER_PAGE < 2 * n_batches
    assert set(scratch_dir.glob("*/*")) == initial_scratch_paths
    rows_per_version = Counter()
    for path in tmp_path.glob("monitor/table/outcomes/version=*/*/*.parquet"):
        rows_per_version[path.parents[1].name] += pq.read_metadata(path).num_rows
    assert Counter(rows_per_version.values()) == {10: 23, 80: 3}
