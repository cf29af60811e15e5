"""Duration and size statistics computed from exact integer sums.

Counts, sums and sums of squares merge without rounding error, so results are independent of
partitioning, batch size and arrival order, and a mean of exactly 0.25 s always rounds to 0.3.
Aggregate with ``row_moments``, re-aggregate with ``merge_moments``, then derive statistics from the
result with the functions defined after them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from loadprism.functions.sql import named_expressions

MS_PER_SECOND = 1000

MOMENTS_SCHEMA = (
    "n bigint, min_ms bigint, max_ms bigint, sum_ms decimal(38,0), sum_squares decimal(38,0), "
    "rough_squares double, n_sized bigint, sum_bytes decimal(38,0)"
)

_LOW_BITS = 20

# Durations beyond 2 ** 50 ms are invalid and may overflow when squared. To avoid failing the report, the
# standard deviation falls back to floating point for any group that contains one.
_EXACT_RANGE = f"BETWEEN {-(2**50)} AND {2**50}"
_STDDEV_TIMES_N_SQL = f"""sqrt(coalesce(
    CASE WHEN min_ms = max_ms THEN 0
         WHEN min_ms {_EXACT_RANGE} AND max_ms {_EXACT_RANGE}
         THEN try_multiply(n, sum_squares) - try_multiply(sum_ms, sum_ms) END,
    greatest(n * rough_squares - pow(sum_ms, 2), 0)))"""


def cast_to_decimal38(expr: str) -> str:
    """Return SQL casting ``expr`` to ``DECIMAL(38,0)``, for products that would overflow 64 bits."""
    return f"CAST({expr} AS DECIMAL(38,0))"


def _split_high_low_bits(expr: str) -> tuple[str, str]:
    return f"shiftright({expr}, {_LOW_BITS})", f"(({expr}) & {2**_LOW_BITS - 1})"


def _decimal_sum(expr: str, weight: str) -> str:
    """Return SQL for a sum that may exceed 64 bits. Sums high and low bits separately, as per-row decimals are slow."""
    high, low = _split_high_low_bits(expr)
    return f"({cast_to_decimal38(f'sum({high} * {weight})')} * {2**_LOW_BITS} + sum({low} * {weight}))"


def _decimal_sum_of_squares(expr: str, weight: str) -> str:
    high, low = _split_high_low_bits(expr)
    terms = {
        f"{high} * {high}": 4**_LOW_BITS,
        f"{high} * {low}": 2 * 2**_LOW_BITS,
        f"{low} * {low}": 1,
    }
    return " + ".join(
        f"{_decimal_sum(term, weight)} * {factor}" for term, factor in terms.items()
    )


def row_moments(weight: str = "1") -> list[Column]:
    """Aggregate the moments of ``time_active`` and ``bytes``, weighted by ``weight`` and ignoring nulls per column."""
    return named_expressions(
        n=f"sum(if(time_active IS NULL, 0, {weight}))",
        min_ms="min(time_active)",
        max_ms="max(time_active)",
        sum_ms=_decimal_sum("time_active", weight),
        sum_squares=_decimal_sum_of_squares(
            f"if(time_active {_EXACT_RANGE}, time_active, 0)", weight
        ),
        rough_squares=f"sum(double(time_active) * time_active * {weight})",
        n_sized=f"sum(if(bytes IS NULL, 0, {weight}))",
        sum_bytes=_decimal_sum("bytes", weight),
    )


def histogram_moments(count_col: str = "n") -> list[Column]:
    """Aggregate the moments of ``time_active`` from a histogram of non-null durations."""
    return named_expressions(
        n=f"sum({count_col})",
        min_ms="min(time_active)",
        max_ms="max(time_active)",
        sum_ms=f"sum({cast_to_decimal38('time_active')} * {count_col})",
        sum_squares=f"try_sum(try_multiply({cast_to_decimal38('time_active')} * time_active, {count_col}))",
        rough_squares=f"sum(double(time_active) * time_active * {count_col})",
    )


def saturated_sum(expr: str) -> Column:
    """Sum integers, clamping the result to the 64-bit range instead of failing on overflow."""
    return F.expr(
        f"bigint(least(greatest({_decimal_sum(expr, '1')}, {-(2**63)}), {2**63 - 1}))"
    )


def merge_moments() -> list[Column]:
    """Return aggregates that merge the partial results of ``row_moments``."""
    sums = {
        name: f"sum({name})"
        for name in ("sum_ms", "sum_squares", "rough_squares", "n_sized", "sum_bytes")
    }
    return named_expressions(
        n="sum(n)", min_ms="min(min_ms)", max_ms="max(max_ms)", **sums
    )


def mean_ms() -> Column:
    return F.expr("try_divide(double(sum_ms), n)")


def stddev_ms() -> Column:
    """Return the population standard deviation, which is 0 for a single value."""
    return F.expr(f"try_divide({_STDDEV_TIMES_N_SQL}, n)")


def _rounded_quotient(dividend: str, divisor: str | int, scale: int) -> str:
    """Return SQL for the exact quotient of two integers, rounded half away from zero. The divisor must be positive."""
    denominator = f"(2 * {cast_to_decimal38(divisor)})"
    numerator = f"(abs({cast_to_decimal38(dividend)}) * {2 * 10**scale} + {divisor})"
    scaled_quotient = (
        f"({numerator} - try_mod({numerator}, {denominator})) / {denominator}"
    )
    return f"double(if({dividend} < 0, -1, 1) * {scaled_quotient}) / {10**scale}"


def _rounded_stddev(unit_ms: int, scale: int) -> str:
    """Return SQL for the population standard deviation in units of ``unit_ms``, rounded half away from zero.

    On a rounding tie the square root is an integer, so scaling before the single division keeps it exact.
    """
    return f"round(try_divide({_STDDEV_TIMES_N_SQL} * {10**scale}, n * {unit_ms})) / {10**scale}"


def step_statistics() -> list[Column]:
    """Return the step report statistics, in seconds and bytes rounded to one decimal place."""
    return named_expressions(
        n="n",
        min_s=_rounded_quotient("min_ms", MS_PER_SECOND, 1),
        max_s=_rounded_quotient("max_ms", MS_PER_SECOND, 1),
        avg_s=_rounded_quotient("sum_ms", f"n * {MS_PER_SECOND}", 1),
        stddev_s=_rounded_stddev(MS_PER_SECOND, 1),
        avg_bytes=_rounded_quotient("sum_bytes", "n_sized", 1),
    )


def request_statistics() -> list[Column]:
    """Return the request report statistics, in milliseconds and bytes rounded to four decimal places."""
    return named_expressions(
        avg_ms=_rounded_quotient("sum_ms", "n", 4),
        min_ms="min_ms",
        max_ms="max_ms",
        stddev_ms=_rounded_stddev(1, 4),
        avg_bytes=_rounded_quotient("sum_bytes", "n_sized", 4),
    )


def ms_to_seconds(milliseconds: Column) -> Column:
    return milliseconds / MS_PER_SECOND


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is null or 0."""
    return try_divide(numerator, denominator)


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(value))
