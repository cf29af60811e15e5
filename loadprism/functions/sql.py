"""Helpers for expressions written as Spark SQL.

This library writes long expressions as SQL strings. Spark parses each in a single call, whereas every
Column API operator is a JVM round trip, and thousands of those take longer than running a small report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_expressions(**exprs: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword."""
    return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]


def quote_literal(text: str) -> str:
    """Quote text as a SQL string literal. Dollar signs are also escaped to prevent Spark variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\u0027").replace("$", "\\u0024")
        + "'"
    )
