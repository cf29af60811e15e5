"""The rows that a dump leaves when its ``INSERT IGNORE`` and ``REPLACE`` statements are applied in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadprism.functions.sql import named_expressions
from loadprism.sources.dump_format import INSERT, REPLACE
from loadprism.sources.scratch import prepare_lookup_table, materialize

#: The primary keys of the run tables. Requests have none.
PRIMARY_KEYS = {"scripts": ["script_id"], "tx": ["tx_id"], "step": ["tx_id", "step_id"]}

#: The key columns that identify a row of any run table. For a request, they identify its step.
ROW_KEYS_SQL = (
    "if(table_name = 'scripts', script_id, NULL) AS script_id, tx_id, step_id"
)


def apply_corrections(rows: DataFrame) -> DataFrame:
    """Return the parsed rows that would remain after replaying each dump, based on each row's statement ``verb``.

    ``INSERT`` always adds its row, ``INSERT IGNORE`` adds it only if the key is new, and ``REPLACE`` first deletes
    all rows with the same key. No sequential replay is needed: each key keeps its last ``REPLACE`` (or its first
    row if there is none) and every later plain ``INSERT``. Rows with an incomplete key and rejected rows are kept.
    """
    rows = materialize(rows, "uncorrected-rows")
    has_key = " OR ".join(
        " AND ".join(
            [
                f"table_name = '{table}'",
                *(f"{column} IS NOT NULL" for column in key_columns),
            ]
        )
        for table, key_columns in PRIMARY_KEYS.items()
    )
    keyed_rows = rows.filter(has_key).select(
        "*",
        *named_expressions(
            key=f"struct(dump_path, table_name, {ROW_KEYS_SQL})",
            place="struct(line_no, tuple_no)",
        ),
    )
    anchor_sql = f"coalesce(max(place) FILTER (WHERE verb = '{REPLACE}'), min(place))"
    anchors = keyed_rows.groupBy("key").agg(
        *named_expressions(
            anchor=anchor_sql, is_corrected=f"bool_or(verb != '{INSERT}')"
        )
    )
    retained_rows = keyed_rows.join(
        prepare_lookup_table(anchors.filter(col("is_corrected")), "corrected-keys"),
        "key",
        "left",
    ).filter(
        f"anchor IS NULL OR place = anchor OR place > anchor AND verb = '{INSERT}'"
    )
    return (
        rows.filter(f"NOT ({has_key})")
        .union(retained_rows.select(rows.columns))
        .drop("verb")
    )
