"""The data model: a run is four tables.

A *script* is a user journey, a *tx* one execution of it, a *step* one named action in a tx and an
*object* one HTTP request in a step. Durations (``time_active``) are in milliseconds.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _build_struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampType()

#: The columns that every run has, by the table names used in dumps, databases and the run store.
SCHEMAS = {
    "scripts": _build_struct(script_id=_LONG, script_name=_TEXT, title=_TEXT),
    "tx": _build_struct(tx_id=_LONG, script_id=_LONG, success=_INT, err_msg=_TEXT),
    "step": _build_struct(
        tx_id=_LONG,
        step_id=_LONG,
        step=_INT,
        label=_TEXT,
        time_active=_LONG,
        bytes=_LONG,
    ),
    "object": _build_struct(
        tx_id=_LONG,
        step_id=_LONG,
        path=_TEXT,
        url=_TEXT,
        time_active=_LONG,
        bytes=_LONG,
    ),
}

#: Columns that a collector adds. Timelines, models and live monitors need them; reports don't.
COLLECTOR_COLUMNS = {
    "scripts": _build_struct(),
    "tx": _build_struct(start_time=_TIME, logged_at=_TIME),
    "step": _build_struct(start_time=_TIME, logged_at=_TIME),
    "object": _build_struct(status_code=_INT, start_time=_TIME, logged_at=_TIME),
}

ID_COLUMNS = ("script_id", "tx_id", "step_id")

#: ``SCHEMAS`` for exporters whose ids are text. Ids are only ever compared and ordered, by code point.
TEXT_ID_SCHEMAS = {
    name: _build_struct(
        **{
            field.name: _TEXT if field.name in ID_COLUMNS else field.dataType
            for field in schema
        }
    )
    for name, schema in SCHEMAS.items()
}

#: The text that reports group and filter by.
_COMPARED_TEXT_COLUMNS = ("label", "path", "url", "err_msg")

#: The two result tables that every stored run has.
RESULT = "Result"
API_BREAKDOWN = "api_breakdown"
RESULT_SCHEMAS = {
    RESULT: (
        "`Steps` string, `Count` bigint, `Min` double, `Max` double, `85th` double, `90th` double, `95th` double, "
        "`Avg` double, `Std_Dev` double, `Avg_Bytes` double"
    ),
    API_BREAKDOWN: (
        "`steps` string, `uri` string, `avg_resp_time` double, `min_resp_time` double, `max_resp_time` double, "
        "`std_devi_time` double, `AvgBytes` double"
    ),
}

#: The table in which a dump's unsound statements are quarantined.
REJECTS = "rejects"
REJECTS_SCHEMA = "`dump_path` string, `line_no` bigint, `table_name` string, `reason` string, `line` string"


def merge_schemas(schemas: Mapping[str, StructType] = SCHEMAS) -> StructType:
    """Each column once, measures last, for rows of several tables side by side."""
    fields = {field.name: field for schema in schemas.values() for field in schema}
    return StructType(
        sorted(
            fields.values(), key=lambda field: field.name in ("time_active", "bytes")
        )
    )


class SchemaError(ValueError):
    """A table lacks a needed column or holds it in an unusable type."""


def _is_compatible_type(found: DataType, needed: DataType) -> bool:
    if isinstance(needed, IntegralType):
        # Databases hand over flags as booleans and wide integers as decimals.
        whole_decimal = isinstance(found, DecimalType) and found.scale == 0
        return whole_decimal or isinstance(found, (IntegralType, BooleanType))
    return type(found) is type(needed)


def conform_to_schema(table: DataFrame, name: str, schema: StructType) -> DataFrame:
    """Give the needed columns their declared types and keep any others; times without a zone are UTC.

    Raises one ``SchemaError`` that names every missing or mistyped column.
    """
    found = {field.name: field.dataType for field in table.schema}
    problems = []
    casts = {
        time: expr(
            f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {time}))"
        )
        for time in COLLECTOR_COLUMNS[name].names
        if found.get(time) == TimestampNTZType()
    }
    for field in schema:
        if field.name not in found:
            problems.append(f"column {field.name} is missing")
        elif not _is_compatible_type(found[field.name], field.dataType):
            actual = found[field.name].simpleString()
            needed = field.dataType.simpleString()
            problems.append(f"column {field.name} is {actual}, not {needed}")
        elif type(found[field.name]) is not type(field.dataType):
            casts[field.name] = col(field.name).cast(field.dataType)
    if problems:
        raise SchemaError(f"table {name}: {'; '.join(problems)}")
    return table.withColumns(casts) if casts else table


class Run:
    """The four tables of a load test, each opened and validated when it is first used.

    ``scope`` names columns of all four tables that tell several runs apart. The reports add them to
    every join and grouping, so one plan reports on any number of runs without mixing them.
    ``schemas`` overrides the declared columns, for instance where ids are text. ``keys_may_repeat``
    changes no result: it makes the reports count copies before joining, as rows from dumps need.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        scope: tuple[str, ...] = (),
        schemas: Mapping[str, StructType] = SCHEMAS,
        keys_may_repeat: bool = False,
    ):
        self.scope = scope
        self.schemas = schemas
        self.keys_may_repeat = keys_may_repeat
        self._open_table = open_table
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def of(
        cls,
        scripts: DataFrame,
        tx: DataFrame,
        steps: DataFrame,
        requests: DataFrame,
        **options,
    ) -> Run:
        """A run made of four DataFrames; ``options`` are those of the class."""
        tables = dict(zip(SCHEMAS, (scripts, tx, steps, requests)))
        return cls(tables.__getitem__, **options).validated()

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = conform_to_schema(
                self._open_table(name), name, self.schemas[name]
            )
        return self._tables[name]

    @property
    def scripts(self) -> DataFrame:
        return self.table("scripts")

    @property
    def tx(self) -> DataFrame:
        return self.table("tx")

    @property
    def steps(self) -> DataFrame:
        return self.table("step")

    @property
    def requests(self) -> DataFrame:
        return self.table("object")

    def keys(self, *columns: str) -> list[str]:
        """``columns`` preceded by the scope: what to select, join or group on."""
        return [*self.scope, *columns]

    def validated(self) -> Run:
        """Open all four tables now, so that a job fails before it has written anything."""
        for name in self.schemas:
            self.table(name)
        return self

    def transformed(self, change: Callable[[str, DataFrame], DataFrame]) -> Run:
        """This run with ``change(name, table)`` in place of each table."""
        return Run(
            lambda name: change(name, self.table(name)),
            self.scope,
            self.schemas,
            self.keys_may_repeat,
        )

    def collated(self, collation: str | None) -> Run:
        """This run with labels, paths, URLs and messages compared under a Spark collation, such as ``UTF8_LCASE``."""

        def collate(name: str, table: DataFrame) -> DataFrame:
            texts = [
                text
                for text in _COMPARED_TEXT_COLUMNS
                if text in self.schemas[name].names
            ]
            return table.withColumns(
                {text: col(text).cast(StringType(collation)) for text in texts}
            )

        return self.transformed(collate) if collation else self


def single_run(analysis: Callable) -> Callable:
    """Mark an analysis of one run, so that it refuses several runs instead of mixing their ids."""

    @functools.wraps(analysis)
    def guarded(run: Run, *args, **kwargs):
        if run.scope:
            raise ValueError(f"{analysis.__name__} analyses one run at a time")
        return analysis(run, *args, **kwargs)

    return guarded
