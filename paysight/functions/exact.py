"""Exact decimal arithmetic on columns.

Money and rates are decimals. Dividing them in Spark keeps only a few extra
places, and rounding such a quotient again to cents can land on the wrong
side of a half cent (5.9999 / 1200 would become 0.01). The helpers here keep
numerators and denominators as exact integers and round once, half away from
zero, with integer division. Thresholds on ratios are tested by
cross-multiplying, so no quotient is ever formed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INT = "decimal(38,0)"


def scaled(col: Column, places: int) -> Column:
    """``col * 10**places`` as an exact integer-valued ``decimal(38,0)``.

    ``places`` must be at least the scale of ``col``, so nothing is rounded.
    """
    if places == 0:
        return col.cast(WIDE_INT)
    return (col * F.lit(10 ** places)).cast(WIDE_INT)


def int_div(a: Column, b: Column) -> Column:
    """Floor division of two integer-valued columns, exactly, as ``decimal(38,0)``.

    ``a - pmod(a, b)`` is an exact multiple of ``b``, so the decimal quotient
    has no fraction to round.
    """
    a = a.cast(WIDE_INT)
    b = b.cast(WIDE_INT)
    return ((a - F.pmod(a, b)) / b).cast(WIDE_INT)


def round_div(numerator: Column, denominator: Column, digits: int = 2,
              null_on_zero: bool = False) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``digits`` places.

    Both arguments must hold integer values (see :func:`scaled`). The result
    is a ``decimal(38, digits)``. A zero denominator fails the job, as a
    division by zero does, unless ``null_on_zero`` turns it into NULL.
    """
    num = numerator.cast(WIDE_INT)
    den = denominator.cast(WIDE_INT)
    if null_on_zero:
        den = F.nullif(den, F.lit(0).cast(WIDE_INT))
    else:
        # Fail the job as SQL division by zero would.
        den = F.when(den == 0, F.raise_error(F.lit("[DIVIDE_BY_ZERO] Division by zero")))\
            .otherwise(den).cast(WIDE_INT)
    num_abs = F.abs(num)
    den_abs = F.abs(den)
    # round(|n| / |d|) to `digits` places = floor((2 |n| 10^digits + |d|) / (2 |d|))
    units = int_div(num_abs * F.lit(2 * 10 ** digits) + den_abs, den_abs * F.lit(2))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -units).otherwise(units)
    step = Decimal(1).scaleb(-digits)
    return (signed * F.lit(step)).cast(f"decimal(38,{digits})")


def round_money(value: Column, digits: int = 2) -> Column:
    """Round a decimal column half away from zero to ``digits`` places."""
    return F.round(value, digits).cast(f"decimal(38,{digits})")


def ratio_exceeds(numerator: Column, denominator: Column, k) -> Column:
    """Whether ``numerator / denominator > k``, exactly, for any sign of the denominator.

    NULL when an input is NULL or the denominator is zero, so a band ladder
    treats it as no match.
    """
    bound = F.lit(Decimal(str(k))) * denominator
    return (F.when(denominator > 0, numerator > bound)
            .when(denominator < 0, numerator < bound))
