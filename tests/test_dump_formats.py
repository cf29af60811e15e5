"""Tests for other exporters' dump formats, re-sent dumps and merged suites. All dump text is synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name

from loadprism.operators.resent_dumps import reconcile_resent_dumps
from loadprism.plans import publish, suites
from loadprism.run import TEXT_ID_SCHEMAS
from loadprism.sources.dump_files import DumpTable
from loadprism.sources.dump_format import DumpFormat
from loadprism.sources.dump_rows import parse_dump_datasets
from loadprism.sources.dump_statements import assemble_statements
from tests.builders import (
    make_create_table,
    dump_lines,
    make_insert,
    make_table,
    collect_rows,
    sorted_rows,
)

MULTILINE_DUMP = [
    *make_create_table("tx", "tx_id bigint", "err_msg text"),
    "INSERT INTO `notes` VALUES (0);",
    "INSERT INTO `tx`",
    "VALUES",
    "(1,'semicolon; and",
    "CREATE TABLE `tx` ('),",
    "(2,",
    "NULL);",
    "-- it's a comment",
    "INSERT INTO `tx` VALUES (3,'still the first layout');",
    "INSERT INTO `tx` VALUES (4,'never closed),",
    *make_create_table("tx", "err_msg text", "tx_id bigint"),
    "INSERT INTO `tx` VALUES ('swapped',5);",
    "INSERT INTO `tx` VALUES ('cut by',6),",
    "REPLACE something ('x',7);",
]


def test_parses_multiline_statements(spark):
    dumps = DumpTable(
        dump_lines(spark, {"a.sql": MULTILINE_DUMP}), DumpFormat(multiline=True)
    )
    rows = parse_dump_datasets(dumps.text()).orderBy("line_no", "tuple_no").collect()
    assert [
        (row.statement_no, row.tx_id, row.err_msg) for row in rows if not row.reason
    ] == [
        (2, 1, "semicolon; and\nCREATE TABLE `tx` ("),
        (2, 2, None),
        (3, 3, "still the first layout"),
        (5, 5, "swapped"),
    ]
    rejects = [
        (row.line_no, row.reason, row.line.split("\n")) for row in rows if row.reason
    ]
    assert rejects == [
        (15, "syntax", MULTILINE_DUMP[14:20]),
        (22, "syntax", MULTILINE_DUMP[21:22]),
    ]


def test_statements_are_independent_of_line_bucket_size(spark):
    lines_df = dump_lines(spark, {"a.sql": MULTILINE_DUMP, "b.sql": MULTILINE_DUMP[6:]})
    text = DumpTable(lines_df, DumpFormat(multiline=True)).text()
    with_small_buckets, with_large_buckets = (
        assemble_statements(text, bucket_size) for bucket_size in (2, 1000)
    )
    assert sorted_rows(with_small_buckets.lines.dropna()) == sorted_rows(
        with_large_buckets.lines.dropna()
    )
    assert sorted_rows(with_small_buckets.outline) == sorted_rows(
        with_large_buckets.outline
    )


def test_statements_are_independent_of_partition_size_with_edge_case_lines(spark):
    lines = [
        ("a.sql", 1, "CREATE TABLE `tx` ("),
        ("a.sql", 3, "INSERT INTO `tx` VALUES"),
        *[("a.sql", 4, None), ("a.sql", 5, None)],
        *[("a.sql", 70, "(1),")] * 2,
        *[("a.sql", 71, ""), ("a.sql", 72, "(2);"), ("a.sql", None, "(3);")],
        (None, 1, "INSERT INTO `tx` VALUES (4);"),
        ("b.sql", -1, "INSERT INTO `tx` VALUES (5);"),
    ]
    lines_df = make_table(spark, "dump_path string, line_no bigint, line string", lines)
    for partition_bytes in (200, 10**6):
        text = assemble_statements(
            DumpTable(lines_df, DumpFormat(multiline=True)).text(), 2, partition_bytes
        )
        assert sorted_rows(text.lines) == [
            ("a.sql", 3, 1, "INSERT INTO `tx` VALUES\n(1),\n(1),\n\n(2);"),
            ("a.sql", None, 0, "CREATE TABLE `tx` ("),
            ("b.sql", -1, 1, "INSERT INTO `tx` VALUES (5);"),
        ]
        assert collect_rows(text.outline) == [lines[0]]
    assert assemble_statements(
        DumpTable(lines_df.limit(0), DumpFormat(multiline=True)).text()
    ).lines.isEmpty()


def test_partitions_scale_with_input_size_and_hold_contiguous_lines(spark):
    def get_partition_stats(n_lines: int) -> list[tuple]:
        lines_df = dump_lines(
            spark, {"a.sql": ["INSERT INTO `tx` VALUES (1);"] * n_lines}
        )
        statements_df = assemble_statements(
            DumpTable(lines_df, DumpFormat(multiline=True)).text(), 10, 12_000
        ).lines
        by_file = statements_df.groupBy(input_file_name().alias("file"))
        return collect_rows(
            by_file.agg(count("*"), F.max("line_no") - F.min("line_no") + 1).drop(
                "file"
            )
        )

    small_input_stats = get_partition_stats(500)
    large_input_stats = get_partition_stats(2000)
    assert len(large_input_stats) > 3 * len(small_input_stats)
    assert all(
        n_statements == span <= 100
        for n_statements, span in small_input_stats + large_input_stats
    )


def test_replace_and_insert_ignore_match_sequential_replay(spark):
    rng, dumps, expected = random.Random(3), {}, []
    for path in ("a.sql", "b.sql"):
        dumps[path], stored_rows = [], []
        for statement_index in range(80):
            command = rng.choices(["INSERT", "INSERT IGNORE", "REPLACE"], [2, 3, 1])[0]
            rows = [
                (
                    rng.choice([*range(25), None]),
                    rng.randrange(2),
                    statement_index,
                    "A",
                    tuple_index,
                    0,
                )
                for tuple_index in range(3)
            ]
            dumps[path].append(make_insert("step", rows).replace("INSERT", command))
            for row in rows:
                conflicts = [
                    existing
                    for existing in stored_rows
                    if existing[:2] == row[:2] and row[0] is not None
                ]
                if command == "REPLACE":
                    stored_rows = [
                        existing
                        for existing in stored_rows
                        if existing not in conflicts
                    ]
                if command != "INSERT IGNORE" or not conflicts:
                    stored_rows.append(row)
        dumps[path].append(
            make_insert("step", stored_rows).replace("INSERT", "REPLACE")[:-2]
        )
        expected += [(path, *row[:3], row[4]) for row in stored_rows] + [
            (path, None, None, None, None)
        ]
    parsed_df = parse_dump_datasets(
        DumpTable(dump_lines(spark, dumps), DumpFormat(corrections=True)).text()
    )
    assert sorted_rows(
        parsed_df.select("dump_path", "tx_id", "step_id", "step", "time_active")
    ) == sorted_rows(expected)


def test_resent_dumps_are_compared_by_value(spark):
    tx_rows = [(1, 1, 1, None), (2, 1, 0, "Timeout"), (3, 1, 1, None)]
    request = (1, None, "/", "u", 5, 5)
    dumps = {
        "a/run.sql": [make_insert("tx", tx_rows), make_insert("object", [request] * 3)],
        "b/RUN.sql": [
            make_insert("tx", [(4, 1, 1, None), (2, 7, 0, "Timeout"), tx_rows[0]]),
            make_insert("object", [request] * 2),
        ],
        "c/Run.sql": [
            *[make_insert("object", [request])] * 3,
            make_insert("tx", tx_rows[::-1]).replace("(1,", "('1',"),
        ],
        "c/other.sql": [make_insert("tx", tx_rows[:1])],
    }
    assert sorted_rows(reconcile_resent_dumps(DumpTable(dump_lines(spark, dumps)))) == [
        ("b/RUN.sql", "a/run.sql", "object", None, 1, None, "changed", 3, 2, 2),
        ("b/RUN.sql", "a/run.sql", "tx", None, 2, None, "changed", 1, 1, 0),
        ("b/RUN.sql", "a/run.sql", "tx", None, 3, None, "removed", 1, 0, 0),
        ("b/RUN.sql", "a/run.sql", "tx", None, 4, None, "added", 0, 1, 0),
    ]


def test_suite_merges_into_one_run_preserving_referential_integrity(spark, tmp_path):
    def make_dump(
        script_rows: list[tuple], tx_rows: list[tuple], duration: int
    ) -> list[str]:
        step_rows = [(tx_id, 1, 1, "Login", duration, 0) for tx_id in (5, 6)]
        return [
            make_insert("scripts", script_rows),
            make_insert("tx", tx_rows),
            make_insert("step", step_rows),
        ]

    dumps = {
        "shop/1.sql": make_dump(
            [(7, "buy", "first"), (7, "again", None)],
            [(5, 7, 1, None), (9, 8, 1, None)],
            1000,
        ),
        "shop/2.sql": make_dump(
            [(8, "buy", "second"), (7, None, None)],
            [(6, 8, 1, None), (None, None, 0, "x")],
            3000,
        ),
        "SHOP/1.sql": make_dump([(1, "buy", None)], [(5, 1, 1, None)], 9000),
    }
    store, exports = publish.open_output(spark, str(tmp_path))
    for _ in range(2):
        runs = suites.merge_suite_runs(
            DumpTable(dump_lines(spark, dumps)), store, exports
        )

    suite_df = (
        suites.read_suite_rows(store, runs)
        .filter("suite = 'shop'")
        .orderBy("dump_path", "line_no", "tuple_no")
    )
    assert collect_rows(
        suite_df.select("table_name", "script_id", "title", "tx_id")
    ) == [
        *[("scripts", 1, "first", None), ("tx", 1, None, 1), ("tx", 2, None, 3)],
        *[("step", None, None, 1), ("step", None, None, 2)],
        *[("scripts", 3, None, None), ("tx", 1, None, 5), ("tx", None, None, None)],
        *[("step", None, None, 4), ("step", None, None, 5)],
    ]
    assert sorted_rows(exports.read(publish.OVERALL).select("n", "avg_s")) == [
        (1, 9.0),
        (2, 2.0),
    ]
    with pytest.raises(ValueError, match="integer ids"):
        suites.merge_suite_runs(
            DumpTable(dump_lines(spark, dumps), DumpFormat(TEXT_ID_SCHEMAS)),
            store,
            exports,
        )
