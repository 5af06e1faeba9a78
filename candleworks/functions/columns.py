"""Null handling, symbols, safe ratios and warehouse casts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c) -> Column:
    """NaN becomes NULL; every other value, including infinities, is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c) -> Column:
    """NULL for NaN and for positive or negative infinity."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def is_missing(c, floating: bool = True) -> Column:
    """True when the cell is NULL, or NaN for floating-point columns."""
    c = _col(c)
    if floating:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def normalized_symbol(c="symbol") -> Column:
    """Trimmed, upper-case trading pair, the key used downstream."""
    return F.upper(F.trim(_col(c)))


def ratio(numerator, denominator) -> Column:
    """numerator / denominator in double, NULL when the denominator is zero."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def to_warehouse_decimal(c, dtype) -> Column:
    """Cast to a warehouse decimal, rounding half away from zero.

    Spark's cast from double to decimal rounds half up on the magnitude, which
    is rounding half away from zero; an overflow raises under ANSI mode so a
    value too large for the warehouse fails the load instead of turning NULL.
    """
    return _col(c).cast(dtype)
