"""Exporter-specific dump format options and a container for dump text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loadprism.run import SCHEMAS

INSERT = "INSERT"
INSERT_IGNORE = "INSERT IGNORE"
REPLACE = "REPLACE"


@dataclass(frozen=True)
class DumpFormat:
    """Dump parsing options. Defaults to integer IDs and plain single-line ``INSERT`` statements."""

    #: Required columns and their types. Use ``run.TEXT_ID_SCHEMAS`` for string IDs.
    schemas: Mapping[str, StructType] = field(default_factory=SCHEMAS.copy)
    #: Whether statements can span multiple lines. Requires a shuffle of the text.
    multiline: bool = False
    #: Whether ``INSERT IGNORE`` and ``REPLACE`` are applied as corrections. Requires a join of the keyed rows.
    corrections: bool = False

    @property
    def verbs(self) -> tuple[str, ...]:
        """SQL keywords allowed before ``INTO`` at the start of a statement."""
        return (INSERT, INSERT_IGNORE, REPLACE) if self.corrections else (INSERT,)

    @property
    def origin_schema(self) -> str:
        """DDL schema of the lineage columns that record a row's source location."""
        statement_columns = (
            "line_no bigint, statement_no bigint"
            if self.multiline
            else "line_no bigint"
        )
        return f"dump_path string, {statement_columns}, tuple_no int, table_name string"


@dataclass(frozen=True)
class DumpText:
    """The text of complete dumps, as rows of ``dump_path``, ``line_no`` and ``line``."""

    lines: DataFrame
    #: Contains at least every candidate table definition line. May be much cheaper to read than ``lines``.
    outline: DataFrame
    dump_format: DumpFormat = DumpFormat()
