"""Parse the ``INSERT`` statements of SQL dumps into typed rows. The SQL is pattern-matched, never executed.

Each statement is parsed within its input partition, so a large dump is processed by one task per
split. A statement is loaded in full or rejected in full. The rejection ``reason`` is the first of
these that applies:

* ``syntax``: it isn't a complete ``INSERT INTO `table` [(columns)] VALUES (...), ...;``
* ``no_columns``: neither the statement nor an earlier definition gives the column order
* ``field_count``: a tuple has too few or too many fields
* ``bad_value``: an integer column holds something other than NULL or an in-range integer
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadprism.operators.corrections import apply_corrections
from loadprism.run import REJECTS, SCHEMAS, merge_schemas
from loadprism.sources import insert_lines
from loadprism.sources.dump_definitions import with_defined_columns
from loadprism.sources.dump_format import DumpText
from loadprism.sources.dump_statements import assemble_statements
from loadprism.sources.tables import schema_to_ddl

# Pickle the parser module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(insert_lines)


def _parse_statements(
    dump_text: DumpText,
    tables: Sequence[str] = tuple(SCHEMAS),
    rejects_only: bool = False,
) -> DataFrame:
    """Return one row per tuple of each valid statement, and one row with ``reason`` and ``line`` per invalid one."""
    dump_format = dump_text.dump_format
    if dump_format.multiline:
        dump_text = assemble_statements(dump_text)
    table_by_prefix = {
        f"{verb} INTO `{table}`": table
        for verb in dump_format.verbs
        for table in tables
    }
    when_clauses = " ".join(
        f"WHEN startswith(line, '{prefix}') THEN '{table}'"
        for prefix, table in table_by_prefix.items()
    )
    statements_df = dump_text.lines.selectExpr(
        "*", f"CASE {when_clauses} END AS table_name"
    ).dropna(subset="table_name")
    ddl_parts = [
        dump_format.origin_schema,
        schema_to_ddl(merge_schemas(dump_format.schemas)),
        "reason string, line string",
    ]
    if dump_format.corrections:
        statements_df = statements_df.withColumn(
            "verb", substring_index("line", " INTO ", 1)
        )
        ddl_parts.append("verb string")
    schema = StructType.fromDDL(", ".join(ddl_parts))
    arrow_schema = to_arrow_schema(schema)
    required_columns = {table: dump_format.schemas[table].names for table in tables}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in insert_lines.slice_batch(batch):
                yield from insert_lines.parse_batch(
                    chunk, arrow_schema, required_columns, rejects_only
                )

    parsed_df = with_defined_columns(statements_df, dump_text.outline).mapInArrow(
        parse_batches, schema
    )
    return apply_corrections(parsed_df) if dump_format.corrections else parsed_df


def parse_dump_rows(
    lines_df: DataFrame, tables: Sequence[str] = tuple(SCHEMAS)
) -> DataFrame:
    """Return one row per tuple of each valid single-line statement for ``tables``, with its source location.

    The output uses the merged schema of all four run tables; columns missing from a row's table are null.
    """
    return (
        _parse_statements(DumpText(lines_df, lines_df), tables)
        .where("reason IS NULL")
        .drop("reason", "line")
    )


def find_dump_rejects(dump_text: DumpText) -> DataFrame:
    """Return the source location, rejection reason and text of each invalid statement, without building valid rows."""
    return _parse_statements(dump_text, rejects_only=True).select(
        "dump_path", "line_no", "table_name", "reason", "line"
    )


def parse_dump_datasets(dump_text: DumpText) -> DataFrame:
    """Parse dumps of any format into valid rows and rejects in one pass, tagged by ``dataset`` for a single write."""
    return _parse_statements(dump_text).withColumn(
        "dataset", expr(f"if(reason IS NULL, table_name, '{REJECTS}')")
    )
