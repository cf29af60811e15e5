"""The ``CREATE TABLE`` blocks of SQL dumps: which columns a dump declares, and where they apply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    element_at,
    expr,
    last,
    lead,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType

from loadprism.run import SCHEMAS
from loadprism.sources.dump_format import DumpText
from loadprism.sources.scratch import prepare_lookup_table

_CREATE_TABLE_PATTERN = r"\ACREATE TABLE `([^`]*+)`"
_COLUMN_PATTERN = r"\A *+`([^`]*+)` *+([A-Za-z]*+)"
_DEFINITION_END_PATTERN = r"\A\)"

#: SQL types accepted for integer columns, and type name suffixes accepted for string columns.
_INTEGER_TYPES = ["tinyint", "smallint", "mediumint", "int", "integer", "bigint"]
_TEXT_TYPE_PATTERN = r"(char|text)\z"

_LINES_PER_BLOCK = 1000


def is_definition_candidate(line: Column) -> Column:
    """Return whether a line could be part of a table definition."""
    return ~line.startswith("INSERT") & line.rlike(
        rf"\A(?:{_CREATE_TABLE_PATTERN}|{_COLUMN_PATTERN}|{_DEFINITION_END_PATTERN})"
    )


def parse_table_definitions(lines_df: DataFrame) -> DataFrame:
    """Return one row per definition of a run table, with its ``names`` and ``types`` in column order.

    A definition applies from line ``defined_at`` until line ``redefined_at``, which is null for the
    table's last definition in a file. Only the few candidate definition lines are shuffled.
    """
    line = col("line")
    is_column_def = line.rlike(_COLUMN_PATTERN)
    column_def = struct(
        "line_no",
        regexp_extract(line, _COLUMN_PATTERN, 1).alias("name"),
        lower(regexp_extract(line, _COLUMN_PATTERN, 2)).alias("type"),
    )
    boundary = struct(
        regexp_extract(line, _CREATE_TABLE_PATTERN, 1).alias("table_name"),
        col("line_no").alias("defined_at"),
    )
    file_window = Window.partitionBy("dump_path").orderBy("line_no")
    table_window = Window.partitionBy("dump_path", "table_name").orderBy("defined_at")
    return (
        lines_df.filter(is_definition_candidate(line))
        .select(
            "dump_path",
            when(is_column_def, column_def).alias("column"),
            last(when(~is_column_def, boundary), ignorenulls=True)
            .over(file_window)
            .alias("block"),
        )
        .filter(col("block.table_name").isin(list(SCHEMAS)))
        .groupBy("dump_path", "block.table_name", "block.defined_at")
        .agg(sort_array(collect_list("column")).alias("columns"))
        .select(
            "dump_path",
            "table_name",
            "defined_at",
            lead("defined_at").over(table_window).alias("redefined_at"),
            col("columns.name").alias("names"),
            col("columns.type").alias("types"),
        )
    )


def with_defined_columns(statements_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add ``defined_columns``, the column list from the nearest preceding definition of each statement's table.

    A table's last definition is joined on file and table only. Earlier ones are rare and use a range join
    binned by blocks of lines, which avoids join fan-out when a file redefines a table many times.
    """
    blocks_expr = f"sequence(defined_at DIV {_LINES_PER_BLOCK}, redefined_at DIV {_LINES_PER_BLOCK})"
    definitions_df = parse_table_definitions(lines_df).selectExpr(
        "* EXCEPT (names, types)",
        "array_join(transform(names, name -> '`' || name || '`'), ',') AS columns",
        f"explode_outer({blocks_expr}) AS block",
    )
    definitions_df = prepare_lookup_table(definitions_df, "definitions")

    def build_join_condition(alias: str) -> str:
        same_table = (
            f"s.dump_path = {alias}.dump_path AND s.table_name = {alias}.table_name"
        )
        return f"{same_table} AND s.line_no > {alias}.defined_at"

    in_range = f"s.line_no DIV {_LINES_PER_BLOCK} = earlier.block AND s.line_no < earlier.redefined_at"
    return (
        statements_df.alias("s")
        .join(
            definitions_df.filter("block IS NULL").alias("final"),
            expr(build_join_condition("final")),
            "left",
        )
        .join(
            definitions_df.alias("earlier"),
            expr(f"{build_join_condition('earlier')} AND {in_range}"),
            "left",
        )
        .selectExpr(
            "s.*", "coalesce(final.columns, earlier.columns) AS defined_columns"
        )
    )


def dump_schema_check(paths_df: DataFrame, dump_text: DumpText) -> DataFrame:
    """Validate each required column against the last definition of its table in each listed dump.

    ``status`` is ``ok``, ``wrong_type``, ``missing``, or ``no_definition`` if the table is not defined.
    """
    required_columns = [
        f"struct('{table}', '{field.name}', {isinstance(field.dataType, StringType)})"
        for table, schema in dump_text.dump_format.schemas.items()
        for field in schema
    ]
    last_definitions_df = parse_table_definitions(dump_text.outline).filter(
        col("redefined_at").isNull()
    )
    column_no = nullif(array_position("names", col("column_name")), lit(0)).cast("int")
    sql_type = element_at("types", column_no)
    is_compatible = when(col("is_text"), sql_type.rlike(_TEXT_TYPE_PATTERN)).otherwise(
        sql_type.isin(_INTEGER_TYPES)
    )
    status = (
        when(col("names").isNull(), "no_definition")
        .when(column_no.isNull(), "missing")
        .when(is_compatible, "ok")
        .otherwise("wrong_type")
    )
    return (
        paths_df.selectExpr(
            "dump_path",
            f"inline(array({', '.join(required_columns)})) AS (table_name, column_name, is_text)",
        )
        .join(last_definitions_df, ["dump_path", "table_name"], "left")
        .withColumns({"column_no": column_no, "sql_type": sql_type, "status": status})
        .select(
            "dump_path", "table_name", "column_name", "column_no", "sql_type", "status"
        )
    )
