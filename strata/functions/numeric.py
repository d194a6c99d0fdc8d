"""Exact decimal helpers for shares, ratios and company groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(n: Column, d: Column) -> Column:
    """Exact ``floor(n / d)`` for whole decimals and ``d > 0``.

    Decimal division keeps a limited number of fractional digits, so flooring its result
    can round a quotient just below an integer up to it; subtracting the remainder first
    makes the division exact.
    """
    return ((n - F.pmod(n, d)) / d).cast("decimal(38,0)")


def percent_half_up(part, total, places: int = 2) -> Column:
    """``100 * part / total`` rounded half up to ``places`` decimals, computed exactly.

    Both inputs are non-negative counts. The value is formed in integer arithmetic
    (``floor((2 * 100 * 10^places * part + total) / (2 * total))`` with an exact floor
    division), so 1 of 32 gives 3.13 and no intermediate rounding can push a value across a
    half, however large the total. NULL when total is 0.
    """
    scale = 10 ** places
    p = _col(part).cast("decimal(38,0)")
    t = _col(total).cast("decimal(38,0)")
    scaled = _floor_div(p * F.lit(2 * 100 * scale) + t, t * F.lit(2))
    value = scaled / F.lit(scale)
    return F.when(t > 0, value.cast(f"decimal(38,{places})"))


def ratio_half_up(num, den, places: int = 6) -> Column:
    """``num / den`` for non-negative integers, rounded half up to ``places`` decimals exactly."""
    scale = 10 ** places
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    scaled = _floor_div(n * F.lit(2 * scale) + d, d * F.lit(2))
    value = scaled / F.lit(scale)
    return F.when(d > 0, value.cast(f"decimal(38,{places})"))


def safe_ratio(num, den) -> Column:
    """Exact division on whole numbers; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(num).cast("decimal(19,0)"), F.nullif(_col(den).cast("decimal(19,0)"), F.lit(0)))


def parent_or_self(subsidiary_of="subsidiary_of", account="account") -> Column:
    """The company group an account reports under: its parent if named, else itself (one level)."""
    return F.coalesce(_col(subsidiary_of), _col(account))
