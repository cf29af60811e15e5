"""Tests for SQL dump parsing. All dump text, including the malformed statements, is synthetic."""

from __future__ import annotations

import gzip
import itertools
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.pandas.types import to_arrow_schema

from loadprism.run import SCHEMAS
from loadprism.sources.dump_definitions import dump_schema_check
from loadprism.sources.dump_files import DumpFolder, DumpTable
from loadprism.sources.dump_rows import find_dump_rejects, parse_dump_rows
from loadprism.sources.insert_lines import parse_batch
from tests.builders import (
    EDGE_CASE_TEXTS,
    make_create_table,
    dump_lines,
    make_insert,
    collect_rows,
    sorted_rows,
    write_dumps,
)

TX_COLUMNS = SCHEMAS["tx"].names
TX_DEFINITION = make_create_table(
    "tx", "tx_id bigint", "script_id bigint", "success tinyint(1)", "err_msg text"
)


def parse(
    *lines: str, defined: str | None = "`tx_id`,`script_id`,`success`,`err_msg`"
) -> tuple[list, list]:
    """Parse ``tx`` statements as a single batch and return the rows and reject reasons."""
    source_fields = [
        ("dump_path", pa.string()),
        ("line_no", pa.int64()),
        ("table_name", pa.string()),
        ("line", pa.string()),
    ]
    batch = pa.RecordBatch.from_pylist(
        [
            {"table_name": "tx", "line": line, "defined_columns": defined}
            for line in lines
        ],
        pa.schema([*source_fields, ("defined_columns", pa.string())]),
    )
    schema = pa.schema(
        [*source_fields, ("reason", pa.string()), *to_arrow_schema(SCHEMAS["tx"])]
    )
    rows, rejects = parse_batch(batch, schema, {"tx": TX_COLUMNS})
    return [
        tuple(row.values()) for row in rows.select(TX_COLUMNS).to_pylist()
    ], rejects["reason"].to_pylist()


@pytest.mark.parametrize(
    ("field", "text"),
    [
        ("NULL", None),
        ("'NULL'", "NULL"),
        ("''", ""),
        ("''''", "'"),
        ("'it''s'", "it's"),
        (r"'a),(b, it\'s;'", "a),(b, it's;"),
        (r"'\'\''''", "'''"),
        (r"'c:\\'", "c:\\"),
        (r"'\\n\\\n'", "\\n\\\n"),
        (r"'\n\r\t\b\0\Z\q\ü\%'", "\n\r\t\b\0\x1aqü%"),
        ("' VALUES (1); '", " VALUES (1); "),
        ("-007.50", "-007.50"),
    ],
)
def test_strings_are_unescaped_once_from_left_to_right(field, text):
    assert parse(f"INSERT INTO `tx` VALUES (1,2,0,{field});") == ([(1, 2, 0, text)], [])


@pytest.mark.parametrize(
    ("values", "reason"),
    [
        ("(1,2,0,'open);", "syntax"),
        ("(1,2,0,'x')", "syntax"),
        ("(1,2,0,'x'),;", "syntax"),
        ("(1,2,0,'x')(1,2,0,'x');", "syntax"),
        ("(1,2,0,'x'); -- done", "syntax"),
        ("(1,2,0,null);", "syntax"),
        ("(1e3,2,0,'x');", "syntax"),
        ("(1,2,0,'x'),(1,2);", "field_count"),
        ("('x',2,0,'x'),(1,2,0,'x',5);", "field_count"),
        ("(1,2,0,'x'),(1.0,2,0,'x');", "bad_value"),
        ("(' 1',2,0,'x');", "bad_value"),
        ("('+1',2,0,'x');", "bad_value"),
        ("('--1',2,0,'x');", "bad_value"),
        ("('0x1',2,0,'x');", "bad_value"),
        ("('',2,0,'x');", "bad_value"),
        ("('NULL',2,0,'x');", "bad_value"),
        ("(9223372036854775808,2,0,'x');", "bad_value"),
        (f"({'9' * 50},2,0,'x');", "bad_value"),
        ("(1,2,2147483648,'x');", "bad_value"),
    ],
)
def test_invalid_statement_is_rejected_without_affecting_adjacent_statements(
    values, reason
):
    valid_statement = f"INSERT INTO `tx` VALUES ( '-9223372036854775808' , {'0' * 45}7 , -0 , NULL ) ;  "
    assert parse(
        valid_statement, f"INSERT INTO `tx` VALUES {values}", valid_statement
    ) == ([(-(2**63), 7, 0, None)] * 2, [reason])


def test_column_list_overrides_table_definition():
    line = "INSERT INTO `tx` (`success`, `label`, `tx_id`) VALUES (1,'other',8);"
    assert parse(line) == parse(line, defined=None) == ([(8, None, 1, None)], [])
    assert parse(
        "INSERT INTO `tx` VALUES (1);", "INSERT INTO `tx` VALUES (1", defined=None
    ) == (
        [],
        ["no_columns", "syntax"],
    )
    assert parse("INSERT INTO `tx` SELECT 1;") == ([], ["syntax"])


BIGINTS = st.none() | st.integers(-(2**63), 2**63 - 1)
TEXTS = st.none() | st.text() | st.text("'\\,();nN0 ")


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.tuples(BIGINTS, BIGINTS, st.integers(0, 1), TEXTS), min_size=1),
        min_size=1,
    )
)
def test_arbitrary_rows_round_trip(statements):
    assert parse(*(make_insert("tx", rows) for rows in statements)) == (
        [row for rows in statements for row in rows],
        [],
    )


def reference_parse_values(values: str) -> list[tuple] | str:
    """Parse a VALUES list with a simple left-to-right parser and return its rows or the reject reason."""
    tokens = re.findall(
        r"(?s)'(?:[^'\\]|\\.|'')*+'|-?[0-9]+(?:\.[0-9]+)?|NULL|[^ ]", values
    )
    token_kinds = "".join(
        "f" if len(token) > 1 or token.isdigit() else token if token in "(),;" else "?"
        for token in tokens
    )
    if not re.fullmatch(r"\(f(,f)*\)(,\(f(,f)*\))*;", token_kinds):
        return "syntax"
    if token_kinds.replace("(f,f,f,f)", "").strip(",;"):
        return "field_count"
    control_chars = dict(zip("nrtb0Z", "\n\r\t\b\0\x1a"))
    fields = []
    for token in (token for token, kind in zip(tokens, token_kinds) if kind == "f"):
        text = re.sub(
            r"(?s)\\.|''",
            lambda match: control_chars.get(match[0][1], match[0][1]),
            token[1:-1],
        )
        fields.append(text if token[0] == "'" else None if token == "NULL" else token)
    for index, (field, bits) in enumerate(
        zip(fields, itertools.cycle([63, 63, 31, None]))
    ):
        if bits and field is not None:
            if (
                not re.fullmatch("-?[0-9]+", field)
                or not -(2**bits) <= int(field) < 2**bits
            ):
                return "bad_value"
            fields[index] = int(field)
    return [tuple(fields[start : start + 4]) for start in range(0, len(fields), 4)]


def test_fuzzed_statements_match_reference_parser():
    rng, value_lists = random.Random(13), []
    for _ in range(5000):
        rows = [
            (rng.choice([1, None, "7", 2**63 - 1]), -5, 1, rng.choice(EDGE_CASE_TEXTS))
        ] * rng.randint(1, 2)
        chars = list(make_insert("tx", rows).partition("VALUES")[2])
        for index in rng.sample(range(len(chars)), rng.randint(0, 2)):
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                [*"'\\, )(;9.-Nü", "", ",1", "''", "\\\\"]
            )
        value_lists.append("".join(chars))
    expected = [reference_parse_values(values) for values in value_lists]

    rows, reasons = parse(
        *(f"INSERT INTO `tx` VALUES{values}" for values in value_lists)
    )

    assert rows == [
        row for result in expected if isinstance(result, list) for row in result
    ]
    assert reasons == [result for result in expected if isinstance(result, str)]
    assert set(reasons) == {"syntax", "field_count", "bad_value"}


def test_statement_uses_nearest_preceding_definition_in_same_file(spark):
    statement = "INSERT INTO `tx` VALUES (1,2);"
    filler = ["-- filler"] * 1200
    original_ddl = make_create_table("tx", "tx_id int", "script_id int")
    reordered_ddl = make_create_table("tx", "script_id int", "tx_id int")
    unrelated_lines = make_create_table("tx_notes", "note text") + [
        "INSERT INTO `tx_notes` VALUES ('x');",
        f"-- {statement}",
    ]
    dump = [
        statement,
        *original_ddl,
        *unrelated_lines,
        statement,
        *filler,
        statement,
        *reordered_ddl,
        statement,
        *original_ddl,
        statement,
    ]
    lines_df = dump_lines(spark, {"a.sql": dump, "b.sql": [*filler, statement]})

    parsed_df = (
        parse_dump_rows(lines_df).orderBy("line_no").select("tx_id", "script_id")
    )

    assert collect_rows(parsed_df) == [(1, 2), (1, 2), (2, 1), (1, 2)]
    assert sorted_rows(find_dump_rejects(DumpTable(lines_df).text())) == [
        ("a.sql", 1, "tx", "no_columns", statement),
        ("b.sql", 1201, "tx", "no_columns", statement),
    ]


def test_parses_megabyte_lines_without_truncation(spark):
    rows = [(tx_id, 1, 1, "it's (a), test") for tx_id in range(40_000)] + [
        (-1, 1, 1, "\\'" * 300_000)
    ]
    parsed_df = parse_dump_rows(
        dump_lines(spark, {"big.sql": [make_insert("tx", rows)] * 3}).coalesce(1)
    )
    expected = [
        (line_no, tuple_no, *row)
        for line_no in (1, 2, 3)
        for tuple_no, row in enumerate(rows, start=1)
    ]
    assert (
        collect_rows(parsed_df.select("line_no", "tuple_no", *TX_COLUMNS)) == expected
    )


def test_schema_check_validates_last_definition(spark):
    last_ddl = make_create_table(
        "tx",
        "extra blob",
        "tx_id VARCHAR(9)",
        "err_msg MediumText",
        "success int(1)",
        "success text",
    )
    dumps = DumpTable(dump_lines(spark, {"a.sql": TX_DEFINITION + last_ddl}))
    checks_df = dump_schema_check(dumps.paths(), dumps.text())
    actual = {
        (row.table_name, row.column_name): tuple(row[3:]) for row in checks_df.collect()
    }
    assert len(actual) == 19
    assert [actual["tx", name] for name in TX_COLUMNS] == [
        (2, "varchar", "wrong_type"),
        (None, None, "missing"),
        (4, "int", "ok"),
        (3, "mediumtext", "ok"),
    ]
    assert actual["step", "label"] == (None, None, "no_definition")


def numbered(dumps: dict[str, list[str]]) -> list[tuple]:
    return sorted_rows(
        (path, *line)
        for path, lines in dumps.items()
        for line in enumerate(lines, start=1)
    )


def test_lines_are_numbered_across_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 2000)
    dumps = {
        "suite/big ü+%41[1].sql": [f"line {n}" * (n % 5) for n in range(900)],
        "small.sql": ["a\rb", ""],
    }
    folder = DumpFolder(spark, write_dumps(tmp_path / "drop [x]", dumps))

    assert sorted_rows(folder.text().lines) == numbered(dumps)
    assert sorted_rows(folder.text(only=folder.paths()).lines) == numbered(dumps)
    assert (
        folder.text(only=folder.paths().where("dump_path = 'small.sql'")).lines.count()
        == 2
    )
    assert collect_rows(
        DumpFolder(spark, f"{folder.folder}/small.sql").paths().drop("files")
    ) == [("small.sql",)]


def test_line_numbering_raises_instead_of_dropping_rows_when_splits_change(
    spark, tmp_path, setting
):
    lines_df = (
        DumpFolder(spark, write_dumps(tmp_path, {"a.sql": ["some text"] * 500}))
        .text()
        .lines
    )
    setting("spark.sql.files.maxPartitionBytes", 2000)
    with pytest.raises(PySparkException, match="split anew"):
        lines_df.collect()


def test_reads_gzipped_multipart_and_crlf_dumps(spark, tmp_path):
    write_dumps(
        tmp_path,
        {
            "dump_path=a~2Fb.sql/part-0": ["one", "two"],
            "dump_path=a~2Fb.sql/part-1": ["three"],
        },
    )
    (tmp_path / "packed.sql.gz").write_bytes(gzip.compress(b"one\ntwo"))
    (tmp_path / "windows.sql").write_bytes(b"\xef\xbb\xbfone\r\ntwo\r\n")
    (tmp_path / ".uploading.sql").write_bytes(b"half")
    assert sorted_rows(DumpFolder(spark, str(tmp_path)).text().lines) == numbered(
        {
            "a/b.sql": ["one", "two", "three"],
            "packed.sql.gz": ["one", "two"],
            "windows.sql": ["one", "two"],
        }
    )


def test_non_utf8_statement_is_rejected(spark, tmp_path):
    statements = [
        make_insert("tx", [(1, 1, 0, "früh")]),
        make_insert("tx", [(2, 1, 0, "plain")]),
    ]
    (tmp_path / "latin.sql").write_bytes("\n".join(statements).encode("latin-1"))
    text = DumpFolder(spark, str(tmp_path)).text()
    assert collect_rows(find_dump_rejects(text).select("line_no", "reason")) == [
        (1, "syntax")
    ]
    assert collect_rows(parse_dump_rows(text.lines).select("tx_id")) == [(2,)]
