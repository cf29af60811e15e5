"""Running aggregates over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def _window_clause(keys: Sequence[str], order_by: str, frame_end: str) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition_clause} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_sql: str,
    band_bits: Sequence[int],
    combine: str = "sum",
) -> DataFrame:
    """Add ``before`` and ``overall``: ``value_sql`` aggregated over a group's preceding rows and over all its rows.

    A plain window would sort each group in one task. Instead, the integer column ``order_col`` is split
    into bands of ``2 ** band_bits[0]`` values, which bounds a band's row count if the input is aggregated
    per ``order_col``. Each band is its own window partition, starting with a carry row that holds the
    aggregate of the preceding bands. The carry rows are computed recursively from one row per band,
    using the remaining ``band_bits``; the base case is a plain window.

    ``value_sql`` is a SQL expression and ``combine`` is ``sum``, ``min`` or ``max``. Nulls in ``order_col``
    sort last, and ``before`` is null in a group's first row.
    """
    if not band_bits:
        return df.selectExpr(
            "*",
            f"{combine}({value_sql}) {_window_clause(keys, f'{order_col} NULLS LAST', '1 PRECEDING')} AS before",
            f"{combine}({value_sql}) {_window_clause(keys, f'{order_col} NULLS LAST', 'UNBOUNDED FOLLOWING')} AS overall",
        )

    band_col = f"{order_col}_band"
    partial_col = f"{order_col}_part"
    banded_df = df.selectExpr(
        "*",
        f"shiftright({order_col}, {band_bits[0]}) AS {band_col}",
        f"{value_sql} AS {partial_col}",
    )
    band_aggregates = banded_df.groupBy(*keys, band_col).agg(
        expr(f"{combine}({partial_col}) AS {partial_col}")
    )
    carry_rows = with_running_aggregate(
        band_aggregates, keys, band_col, partial_col, band_bits[1:], combine
    ).selectExpr(
        *keys,
        band_col,
        f"before AS {partial_col}",
        "overall AS carried_overall",
        "true AS is_carry",
    )
    preceding_window = _window_clause(
        [*keys, band_col], f"is_carry NULLS LAST, {order_col}", "1 PRECEDING"
    )
    return (
        banded_df.unionByName(carry_rows, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"{combine}({partial_col}) {preceding_window} AS before",
            f"first(carried_overall) {preceding_window} AS overall",
        )
        .filter("is_carry IS NULL")
        .drop(band_col, partial_col, "carried_overall", "is_carry")
    )
