"""Tests for exports and the jobs that write them."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from loadprism.plans import publish
from loadprism.sources import files
from loadprism.sources.dump_files import DumpFolder
from loadprism.sources.exports import ExportFolder, Section
from loadprism.sources.store import single_run_df
from tests.builders import (
    EDGE_CASE_TEXTS,
    make_table,
    collect_rows,
    make_simple_dump,
    sorted_rows,
    write_dumps,
)

NOTES = Section(
    "notes",
    (("note", "string", "A Note"), ("place", "bigint", "Place")),
    order=("place",),
)


def notes(spark, rows):
    return make_table(spark, "run_name string, note string, place bigint", rows)


def read_part_files(
    root: Path, run_name: str, export_no: int, section: str
) -> list[list[list[str]]]:
    """Return the records of each CSV part file, read without Spark as an external consumer would."""
    section_dir = (
        root / f"run={run_name}" / f"export={export_no}" / f"section={section}"
    )
    return [
        list(csv.reader(path.read_bytes().decode().splitlines(True)))
        for path in sorted(section_dir.glob("*.csv"))
    ]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_edge_case_text_round_trips(spark, tmp_path, file_format):
    rows = [
        ("a ü/b", text, position)
        for position, text in [
            *enumerate([*EDGE_CASE_TEXTS, "x" * 100_000]),
            (None, None),
        ]
    ]
    exports = ExportFolder(spark, str(tmp_path), file_format)
    exports.write(single_run_df(spark, "a ü/b"), {NOTES: notes(spark, rows * 2)})
    assert sorted_rows(exports.read(NOTES)) == sorted_rows(rows * 2)


def test_preserves_row_order_across_part_files(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (run_name, "x", i * 7919 % 500 + 1)
        for i in range(500)
        for run_name in ("a", "b", "c")
    ]
    exports = ExportFolder(spark, str(tmp_path))
    exports.write(
        make_table(spark, "run_name string", ["a", "b", "c"]),
        {NOTES: notes(spark, rows)},
    )

    parts = read_part_files(tmp_path, "b", 1, "notes")
    assert len(parts) > 1 and all(part[0] == ["A Note", "Place"] for part in parts)
    assert [int(record[1]) for part in parts for record in part[1:]] == list(
        range(1, 501)
    )
    exported_rows = exports.read(NOTES, numbered=True).collect()
    assert len(exported_rows) == len(rows) and all(
        row.row_no == row.place for row in exported_rows
    )


def test_preserves_row_order_when_task_writes_many_runs_and_spills(
    spark, tmp_path, setting
):
    setting("spark.sql.shuffle.partitions", 1)
    setting("spark.sql.maxConcurrentOutputFileWriters", 8)
    runs_df = spark.range(30).selectExpr("string(id) AS run_name")
    notes_df = spark.range(300_000).selectExpr(
        "string(id % 30) AS run_name", "'x' AS note", "10000 - id DIV 30 AS place"
    )
    exports = ExportFolder(spark, str(tmp_path))
    exports.write(runs_df, {NOTES: notes_df})
    assert (
        exports.read(NOTES, numbered=True).filter("row_no = place").count() == 300_000
    )


def test_new_export_replaces_only_its_own_run(spark, tmp_path):
    exports = ExportFolder(spark, str(tmp_path))
    assert exports.read(NOTES).isEmpty()
    for run_name, rows in [
        ("a", [("a", "old", 1)]),
        ("b", [("b", "kept", 1)]),
        ("a", []),
    ]:
        exports.write(single_run_df(spark, run_name), {NOTES: notes(spark, rows)})
    assert collect_rows(exports.read(NOTES)) == [("b", "kept", 1)]
    assert read_part_files(tmp_path, "a", 3, "notes") == [[["A Note", "Place"]]]


def test_only_latest_complete_export_is_visible(spark, tmp_path, monkeypatch):
    exports = ExportFolder(spark, str(tmp_path))
    extra_section = Section("more", NOTES.columns, NOTES.order)

    def write_export(run_name: str, text: str, extra_note_expr: str = "note") -> None:
        notes_df = notes(spark, [(run_name, text, 1)]).repartition(1)
        exports.write(
            single_run_df(spark, run_name),
            {
                NOTES: notes_df,
                extra_section: notes_df.selectExpr(
                    "run_name", extra_note_expr, "place"
                ),
            },
        )

    def read_visible_sections() -> list[tuple]:
        paths = sorted(tmp_path.glob("[!_]*/[!_]*/*/*.csv"))
        assert all((path.parents[1] / "_COMPLETE").exists() for path in paths)
        return [(path.parent.name, path.read_text().split()[-1]) for path in paths]

    write_export("nightly", "first")
    write_export("Nightly", "second")
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_export(
            "nightly", "stopped", extra_note_expr="string(raise_error('lost')) AS note"
        )
    assert read_visible_sections() == [
        ("section=more", "second,1"),
        ("section=notes", "second,1"),
    ]
    assert len(list(tmp_path.glob("run=nightly/_replaced/export=1/*/*.csv"))) == 2

    with monkeypatch.context() as patch:
        patch.setattr(exports, "_retire", lambda *_: None)
        write_export("nightly", "stopped_late")
    assert collect_rows(exports.read(NOTES)) == [("nightly", "stopped_late", 1)]
    write_export("nightly", "last")
    assert read_visible_sections() == [
        ("section=more", "last,1"),
        ("section=notes", "last,1"),
    ]


def test_every_file_is_loaded_or_logged_as_skipped(spark, tmp_path):
    names = ["_smoke test+%41.sql", "_old/b.sql", "plain.sql", ".upload.sql"]
    input_dir = write_dumps(
        tmp_path / "drop",
        {name: make_simple_dump(name, 1000) for name in names} | {"empty.sql": []},
    )

    exports = publish.publish_dump_reports(spark, input_dir, str(tmp_path / "output"))

    overall = sorted_rows(exports.read(publish.OVERALL).select("run_name", "label"))
    assert overall == [
        ("_smoke test+%41", names[0]),
        ("b", names[1]),
        ("plain", names[2]),
    ]
    assert read_part_files(tmp_path / "output/reports", "empty", 1, "overall") == [
        [list(publish.OVERALL.headers.values())]
    ]
    (ingest_log,) = tmp_path.glob("output/ingests/*/*.csv")
    assert ".upload.sql,.upload,passed_over" in ingest_log.read_text()
    assert (
        DumpFolder(spark, input_dir, not_dumps="^_")
        .text()
        .lines.select("dump_path")
        .distinct()
        .count()
        == 2
    )


def test_raises_when_locale_hides_non_ascii_file_names(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "hides_non_ascii_names", lambda *_: True)
    assert (
        DumpFolder(spark, write_dumps(tmp_path, {"plain.sql": []})).paths().count() == 1
    )
    with pytest.raises(OSError, match="LC_ALL"):
        DumpFolder(spark, write_dumps(tmp_path, {"früh.sql": []})).paths()


def test_report_has_three_sections_with_display_headers(spark, small_run, tmp_path):
    publish.publish_run_report(small_run, "nightly", ExportFolder(spark, str(tmp_path)))
    overall, errors, breakdown = (
        read_part_files(tmp_path, "nightly", 1, section.name)[0]
        for section in publish.REPORT_SECTIONS
    )
    assert (
        ",".join(overall[0])
        == "Steps,ScriptName,Count,Min,Max,Avg,Std Dev,Avg Bytes,85th,90th,95th"
    )
    assert ",".join(overall[3]) == "Login,checkout,3,1.0,3.0,2.0,0.8,200.3,9.0,0.0,0.0"
    assert errors[0] == ["Error Message", "Error Count", "Script ID", "Script Name"]
    assert errors[1] == ["HTTP 500", "1", "4", "broken"]
    assert breakdown[0] == [
        "Step",
        "Path",
        "URL",
        "Transaction",
        "Time Active",
        "Script ID",
        "Script Name",
    ]
    assert [record[0] for record in breakdown[1:]] == [
        "Cart",
        "Login",
        "Login",
        "Pay",
        "Find",
        "Login",
    ]


def test_publishes_dump_reports_without_reloading_stored_runs(spark, tmp_path):
    dumps = {
        "one.sql": make_simple_dump("Login", 1000),
        "sub/two.sql": make_simple_dump("Login", 3000),
    }
    input_dir = write_dumps(
        tmp_path / "drop",
        dumps | {"failing.sql": make_simple_dump("Login", 9000, success=0)},
    )
    output_dir = tmp_path / "output"
    publish.publish_dump_reports(spark, input_dir, str(output_dir))
    write_dumps(tmp_path / "drop", {"one.sql": make_simple_dump("Changed since", 5000)})

    exports = publish.publish_dump_reports(spark, input_dir, str(output_dir))

    overall_df = exports.read(publish.OVERALL).select("run_name", "label", "n", "avg_s")
    assert sorted_rows(overall_df) == [
        ("one", "Login", 1, 1.0),
        ("two", "Login", 1, 3.0),
    ]
    breakdown_df = exports.read(publish.BREAKDOWN).select("run_name", "time_active")
    assert sorted_rows(breakdown_df) == [("one", 500), ("two", 1500)]
    assert ("failing", "Timeout", 1, 1, "shop") in collect_rows(
        exports.read(publish.ERRORS)
    )
    assert read_part_files(output_dir / "reports", "failing", 2, "overall") == [
        [list(publish.OVERALL.headers.values())]
    ]
