"""Exact percentiles of durations.

Rows are first counted per distinct duration, which shrinks skewed groups before any shuffle. The
histogram is then ranked in bands of about four seconds, so no task sorts a whole group, and all
percentiles of a group are computed in a single aggregation over the ranks.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from loadprism.functions.moments import ms_to_seconds
from loadprism.functions.sql import named_expressions
from loadprism.operators.running import with_running_aggregate

#: The percentiles shown in the reports.
REPORT_PERCENTS = (85, 90, 95)

_BAND_BITS = (12,)


def build_histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows (``n``) per group and ``time_active``; null durations get their own bin."""
    return df.groupBy(*keys, "time_active").agg(count("*").alias("n"))


def with_ranks(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``n_below``, the count of strictly faster rows, and ``n_total``, the group's row count, to a histogram.

    Rows with a null duration count towards ``n_total`` but never towards ``n_below``; their own ``n_below`` is null.
    """
    rank_columns = named_expressions(
        n_below="if(time_active IS NULL, NULL, coalesce(before, 0))", n_total="overall"
    )
    return with_running_aggregate(
        histogram, keys, "time_active", "n", _BAND_BITS
    ).select(*keys, "time_active", "n", *rank_columns)


def build_ranked_histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a histogram with ranks, to be grouped by ``keys`` and aggregated with the percentile functions below."""
    return with_ranks(build_histogram(df, keys), keys)


def _percentile_margin_sql(count_sql: str, percent: float) -> str:
    """Return an integer SQL expression with the same sign as ``count_sql / n_total - percent / 100``."""
    if not 0 <= percent <= 100:
        raise ValueError(f"a percent must lie between 0 and 100, not {percent}")
    quantile = Fraction(str(percent)) / 100
    return f"({count_sql}) * {quantile.denominator} - n_total * {quantile.numerator}"


def strict_percentile(percent: float) -> Column:
    """Return the smallest duration with more than ``percent`` of the rows strictly faster, as used in the reports.

    The result is 0 if no duration qualifies, as in a short or constant series. For the values 1 to 100
    the 85th percentile is 87, so none of Spark's built-in percentile functions is equivalent.
    """
    return expr(
        f"coalesce(min(time_active) FILTER (WHERE {_percentile_margin_sql('n_below', percent)} > 0), 0)"
    )


def reaches_percentile(percent: float) -> Column:
    """Return whether at least ``percent`` of the rows are at or below the current bin."""
    return expr(f"{_percentile_margin_sql('n_below + n', percent)} >= 0")


def nearest_rank_percentile(percent: float) -> Column:
    """Return the smallest duration with at least ``percent`` of the rows at or below it (nearest-rank method)."""
    return F.min(when(reaches_percentile(percent), col("time_active")))


def percentile_name(percent: float, unit: str) -> str:
    """Return the column name for a percentile, such as ``p95_s`` or ``p99_9_ms``."""
    return f"p{percent:g}_{unit}".replace(".", "_")


def strict_percentiles_s(percents: Sequence[float] = REPORT_PERCENTS) -> list[Column]:
    """Return one aliased ``strict_percentile`` aggregate per percent, in unrounded seconds."""
    return [
        ms_to_seconds(strict_percentile(percent)).alias(percentile_name(percent, "s"))
        for percent in percents
    ]
