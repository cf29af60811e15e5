"""Column expressions that classify success and failure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def succeeded() -> Column:
    """Return true only where ``success = 1``; null and all other values are failures."""
    return col("success").eqNullSafe(1)


def failed() -> Column:
    return ~succeeded()


def is_bad_response() -> Column:
    """Return true for requests with no response or an HTTP error status."""
    return col("status_code").isNull() | (col("status_code") >= 400)


def status_class() -> Column:
    """Return the HTTP status class (1 to 5), or null for an invalid status code."""
    status = col("status_code")
    return when(status.between(100, 599), (status / 100).cast("int"))
