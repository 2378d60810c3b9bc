"""Rounding and averaging with the exact semantics the reports promise.

Spark's ``round`` on a double rounds half up on the value's shortest decimal
text (1.005 gives 1.01); the helpers below keep that behaviour and make the
inputs to it independent of partitioning and summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles are averaged as decimals so the mean, and hence its rounding, does not
# depend on the order in which partitions are summed.
_EXACT_DOUBLE = "decimal(38,12)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(column: Column | str) -> Column:
    """Round half up to two places (Spark ``round``, not banker's ``bround``)."""
    return F.round(_col(column), 2)


def sum_or_null(column: Column | str) -> Column:
    """Sum of the stored values as bigint; NULLs skipped, NULL when all are NULL."""
    return F.sum(_col(column).cast("bigint"))


def exact_mean(column: Column | str, dtype: str) -> Column:
    """Mean of the non-NULL values as a double, exact before the final conversion.

    Integral columns are summed as longs by ``avg`` itself; doubles are summed as
    decimals so that a mean lying exactly on a rounding boundary stays there.
    """
    c = _col(column)
    if dtype in ("double", "float"):
        exact = c.try_cast(_EXACT_DOUBLE)
        # A value too large for the decimal would drop out of the exact mean.
        return F.when(F.count(exact) == F.count(c), F.avg(exact).cast("double")).otherwise(F.avg(c))
    return F.avg(c)


def hundredths(column: Column | str) -> Column:
    """A two-place double as an exact count of hundredths (bigint)."""
    return F.round(_col(column) * 100).cast("bigint")


def _half_up_div(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator) half away from zero, in exact integer arithmetic.

    Both operands are whole decimals and the denominator is positive; the
    quotient is floored as (x - x mod d) / d, which a decimal divides exactly.
    """
    x = F.abs(numerator) * 2 + denominator
    d = denominator * 2
    magnitude = ((x - F.pmod(x, d)) / d).cast("decimal(38,0)")
    return F.when(numerator < 0, -magnitude).otherwise(magnitude)


def mean_of_hundredths(column: Column | str) -> Column:
    """Exact mean of two-place values, rounded half up to two places, as a double.

    The values are summed as integer hundredths and divided once, so the result
    does not depend on summation order. NULLs are skipped; NULL when none.
    """
    c = _col(column)
    total = F.sum(hundredths(c)).cast("decimal(38,0)")
    n = F.count(c).cast("decimal(38,0)")
    return F.when(n > 0, _half_up_div(total, n).cast("double") / 100)


def half_up_ratio_decimal(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator * 100 / denominator as an exact decimal(27,2), rounded half up.

    NULL when the numerator is NULL or the denominator is not positive.
    """
    num = _col(numerator).cast("decimal(38,0)") * 10000
    den = _col(denominator).cast("decimal(38,0)")
    h = _half_up_div(num, den)
    return F.when(den > 0, (h / 100).cast("decimal(27,2)"))
