"""Exact decimal ratios.

Report means and percentages are rounded once, half away from zero, from exact integer
arithmetic: numerator and denominator become integers (cents, counts) and the rounded quotient
is an exact integer division. Nothing passes through floating point or an intermediate
decimal scale, so nothing is rounded twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _int_div(a: Column, b: Column) -> Column:
    """Exact integer quotient of non-negative integral decimals: (a - a mod b) / b."""
    return ((a - a % b) / b).cast(_INT)


def round_ratio(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half away from zero to ``scale`` places, as decimal(38, scale).

    ``num`` and ``den`` must hold integral values. NULL when either is NULL or ``den`` is 0.
    """
    n = num.cast(_INT)
    d = den.cast(_INT)
    a = F.abs(n) * F.lit(10**scale).cast(_INT)
    b = F.abs(d)
    quotient = _int_div(a * F.lit(2).cast(_INT) + b, b * F.lit(2).cast(_INT))
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    scaled = signed.cast(f"decimal(38,{scale})") / F.lit(10**scale).cast(_INT)
    return F.when(d != 0, scaled.cast(f"decimal(38,{scale})"))


def money_cents(c: Column) -> Column:
    """A scale-2 money amount as an integral number of cents."""
    return (c * F.lit(100)).cast(_INT)


def mean_money(total: Column, n: Column, scale: int = 6) -> Column:
    """Mean of money values as total / n, rounded half away from zero to ``scale`` places."""
    return round_ratio(money_cents(total), n.cast(_INT) * F.lit(100).cast(_INT), scale)


def percent_change(change: Column, previous: Column, scale: int = 2) -> Column:
    """change / previous * 100 rounded half away from zero; NULL when previous is NULL or 0."""
    return round_ratio(money_cents(change) * F.lit(100).cast(_INT), money_cents(previous), scale)
