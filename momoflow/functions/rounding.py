"""Exact rounding helpers.

Percentages and means in the reports are defined on exact ratios, rounded half
away from zero.  Doubles cannot do that (23/160 = 14.375 is stored just below),
so the ratio is computed with integer division on ``decimal(38,0)`` operands and
only the final, already rounded value becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def _idiv(a: Column, b: Column) -> Column:
    """Integer division of two non-negative exact numbers."""
    return F.call_function("div", a, b)


def half_up_ratio(num: Column, den: Column, scale: int) -> Column:
    """``round(num / den * scale)`` half away from zero, as a long.

    Null when either side is null or ``den`` is 0.
    """
    n = num.cast(_DEC) * F.lit(scale).cast(_DEC)
    d = den.cast(_DEC)
    q = _idiv(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(d != 0, signed)


def pct(num: Column, den: Column, places: int = 2) -> Column:
    """``100 * num / den`` from the exact ratio, half away from zero, as a double."""
    unit = 10 ** places
    return (half_up_ratio(num, den, 100 * unit).cast("double") / F.lit(float(unit))).cast("double")


def rounded_mean(total: Column, n: Column) -> Column:
    """Exact mean ``total / n`` rounded half away from zero to a whole number."""
    return half_up_ratio(total, n, 1).cast("long")


def truncated_mean(total: Column, n: Column) -> Column:
    """Mean with its fraction dropped (``total div n``); null when ``n`` is 0."""
    return F.when(n != 0, _idiv(total.cast(_DEC), n.cast(_DEC)).cast("long"))


def float_pct_1(num: Column, den: Column) -> Column:
    """``100 * num / den`` in double, rounded to one place as the binary value
    rounds (0.15 gives 0.1), as a double.  Null when ``den`` is 0."""
    x = num.cast("double") / den.cast("double") * F.lit(100.0)
    return F.when(den != 0, F.format_number(x, 1).cast("double"))


def fee_rate_pct(fee: Column, amount: Column) -> Column:
    """Fee as a percentage of the amount, two places, half to even on the
    double value: ``rint(fee / amount * 100 * 100) / 100``."""
    x = fee.cast("double") / amount.cast("double") * F.lit(100.0)
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)
