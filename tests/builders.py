"""Builders for small test runs and SQL dumps. All data is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadprism.run import COLLECTOR_COLUMNS, SCHEMAS, Run
from loadprism.sources.tables import PARQUET_NAMES

START = datetime(2025, 3, 11, 20, tzinfo=UTC)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "null",
    "Login",
    "login",
    " Login ",
    "it's",
    "''",
    '"',
    '""',
    'say "hi", twice',
    "a),(b;",
    "back\\slash\\",
    "\\n",
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "\ttab",
    "#hash",
    "nul\0byte",
    "Übersicht 💳",
    "line\u2028separator",
]

_ESCAPES = str.maketrans(
    {"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r", "\0": "\\0", "\x1a": "\\Z"}
)


def time_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def _arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_run_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build the named run table as an Arrow table. Omitted trailing values default to null."""
    return _arrow_table(rows, StructType([*SCHEMAS[name], *COLLECTOR_COLUMNS[name]]))


def make_table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(_arrow_table(rows, StructType.fromDDL(schema)))


def make_run(spark: SparkSession, scripts=(), tx=(), steps=(), requests=()) -> Run:
    tables = dict(zip(SCHEMAS, (scripts, tx, steps, requests)))
    return Run(lambda name: spark.createDataFrame(make_run_table(name, tables[name])))


def make_run_from_durations(
    spark: SparkSession, durations: dict[str | None, Sequence[int | None]]
) -> Run:
    """Build a run with a single successful tx and one step for each duration of each label."""
    pairs = [
        (label, duration) for label, values in durations.items() for duration in values
    ]
    steps = [
        (1, step_id, 1, label, duration, duration)
        for step_id, (label, duration) in enumerate(pairs)
    ]
    return make_run(spark, scripts=[(1, "only")], tx=[(1, 1, 1)], steps=steps)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        collect_rows(result) if isinstance(result, DataFrame) else result, key=repr
    )


def make_insert(table: str, rows: Iterable[Sequence], listed: bool = True) -> str:
    """Build an INSERT statement with the required columns of a run table."""

    def to_sql_literal(value: object) -> str:
        return (
            "NULL"
            if value is None
            else (
                f"'{value.translate(_ESCAPES)}'"
                if isinstance(value, str)
                else str(value)
            )
        )

    column_names = SCHEMAS[table].names
    column_list = (
        f"({','.join(f'`{name}`' for name in column_names)}) " if listed else ""
    )
    values_list = ",".join(
        f"({','.join(map(to_sql_literal, row[: len(column_names)]))})" for row in rows
    )
    return f"INSERT INTO `{table}` {column_list}VALUES {values_list};"


def make_create_table(table: str, *columns: str) -> list[str]:
    """Return the lines of a CREATE TABLE statement. Each column is given as ``"name type"``."""
    column_defs = ["  `{}` {},".format(*column.split()) for column in columns]
    return [
        f"CREATE TABLE `{table}` (",
        *column_defs,
        "  PRIMARY KEY (`id`)",
        ") DEFAULT CHARSET=utf8mb4;",
    ]


def dump_lines(spark: SparkSession, dumps: dict[str, Sequence[str]]) -> DataFrame:
    rows = [
        (path, line_no, line)
        for path, lines in dumps.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return make_table(spark, "dump_path string, line_no bigint, line string", rows)


def write_dumps(folder: Path, dumps: dict[str, Sequence[str]]) -> str:
    for path, lines in dumps.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


def make_simple_dump(label: str, duration: int, success: int = 1) -> list[str]:
    """Build the dump of a run with a single script, tx, step and API request."""
    return [
        make_insert("scripts", [(1, "shop", None)]),
        make_insert("tx", [(1, 1, success, None if success else "Timeout")]),
        make_insert("step", [(1, 1, 1, label, duration, 10)]),
        make_insert("object", [(1, 1, "/app/api/cart", "u", duration // 2, 5)]),
    ]


def make_edge_case_rows(seed: int, n_tx: int = 150) -> dict[str, list[tuple]]:
    """Generate a random run with nulls, ties, negative numbers, orphaned ids, duplicate rows and edge-case strings."""
    rng = random.Random(seed)
    paths = [
        None,
        "",
        "/",
        "//a//b/",
        "a/b",
        "/app/api",
        "/app/apidocs",
        "/APP/API",
        "/app/api/7/x",
        "/app/api/12/x",
    ]
    paths += [
        "/app/api/0123456789abcdeF",
        "/app/api/1/2/",
        "/app/api/3\n",
        "/app/api/ü/",
    ]
    urls = [
        None,
        "",
        "/a",
        "data:x",
        "HTTP://Ab.test:80/",
        "http://:1",
        "ftp://h:/",
        "h2://x",
    ]
    # These are dummy credentials for the test.
    urls.append("http://u:p@x@ab.test?q")

    def random_duration() -> int | None:
        return rng.choice(
            [
                None,
                -250,
                0,
                50,
                250,
                30_000,
                200_000,
                rng.randrange(9_000),
                rng.randrange(90_000),
            ]
        )

    def random_size() -> int | None:
        return rng.choice([None, -3, 0, 5, 2**33, rng.randrange(1_000)])

    def random_timestamps() -> tuple:
        start = time_at(
            minutes=rng.randrange(45),
            milliseconds=rng.choice([0, 50, 250, 0.5, 59_999.999]),
        )
        return rng.choice([None] + [start] * 9), rng.choice(
            [None, time_at(hours=rng.randrange(15))]
        )

    labels = EDGE_CASE_TEXTS + ["Login"] * 12
    tx_ids = [2**32 + 7 * i for i in range(n_tx)]
    outcomes = [None, 0, 2, 1, 1, 1, 1, 1]
    script_ids = [None, 1, 1, 1, 2, 3, 99]
    tx = [
        (
            tx_id,
            rng.choice(script_ids),
            rng.choice(outcomes),
            rng.choice(EDGE_CASE_TEXTS),
        )
        for tx_id in tx_ids[3:]
    ]
    steps = [
        (
            tx_id,
            step_id,
            rng.choice([None, -1, 1, 2, 3, 5, 6]),
            rng.choice(labels),
            random_duration(),
            random_size(),
            *random_timestamps(),
        )
        for tx_id in tx_ids
        for step_id in rng.sample(range(-1, 9), rng.randrange(9))
    ]
    step_keys = [
        (None, 1),
        (tx_ids[5], None),
        (tx_ids[5], 77),
        *(step[:2] for step in steps),
        *[steps[-1][:2]] * 200,
    ]
    statuses = [None, 0, 200, 200, 200, 200, 404, 503, 600]
    requests = [
        (
            *step_key,
            rng.choice(paths),
            rng.choice(urls),
            random_duration(),
            random_size(),
            rng.choice(statuses),
            *random_timestamps(),
        )
        for step_key in step_keys[:3] + rng.choices(step_keys, k=4 * len(steps))
    ]
    return {
        "scripts": [
            (1, "shop", None),
            (2, "shop", "Same name"),
            (3, None, ""),
            (4, "idle", "Never run"),
        ],
        "tx": [(*row, *random_timestamps()) for row in tx],
        "step": steps,
        "object": requests + requests[:40] * 2,
    }


def _make_edge_case_dump(seed: int) -> list[str]:
    tables = make_edge_case_rows(seed, n_tx=20)
    lines = []
    for name, rows in tables.items():
        lines += make_create_table(
            name,
            *(
                f"{field.name} {field.dataType.simpleString()}"
                for field in SCHEMAS[name]
            ),
        )
        lines += [
            make_insert(name, rows, listed=seed % 2 == 0),
            make_insert(name, rows[:2]),
            make_insert(name, rows[:1])[:-3],
        ]
    return lines


def write_edge_case_tables(folder: Path) -> str:
    """Write a data directory with the ``make_edge_case_rows`` tables, dumps with duplicate keys, and a run catalog."""
    for name, rows in make_edge_case_rows(seed=1).items():
        pq.write_table(
            make_run_table(name, rows), folder / f"{PARQUET_NAMES[name]}.parquet"
        )
    paths = [
        "a/01.sql",
        "a/03 ü+[x]%41.sql",
        "a/04.sql",
        "b/_Run:1.sql",
        "b/Old.sql",
        "c/old.SQL",
        "top.txt",
        ".sql",
    ]
    dumps = {path: _make_edge_case_dump(seed) for seed, path in enumerate(paths)} | {
        "a/02.sql": ["-- nothing"]
    }
    lines = [
        {"dump_path": path, "line_no": line_no, "line": line}
        for path, dump in dumps.items()
        for line_no, line in enumerate(dump, start=1)
    ]
    pq.write_table(pa.Table.from_pylist(lines), folder / "dump_lines.parquet")
    load_states = {
        "OLD": "loading",
        "old": None,
        "04": "loading",
        "TOP": None,
        "top": "complete",
    }
    pq.write_table(
        pa.table({"db_name": [*load_states], "load_state": [*load_states.values()]}),
        folder / "run_catalog.parquet",
    )
    return str(folder)
