"""Exact money arithmetic.

Amounts stay decimal end to end: rates are decimal literals, products are
summed unrounded and rounded half up exactly once, where a table stores them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from forkyard.schemas import MONEY


def dec(value: str | int, precision: int = 10, scale: int = 4) -> Column:
    """A decimal literal; never a Python float."""
    return F.lit(Decimal(str(value))).cast(f"decimal({precision},{scale})")


def to_money(col: Column) -> Column:
    """Round half up to cents and store as ``decimal(14,2)``."""
    return F.round(col, 2).cast(MONEY)


def to_exact(col: Column) -> Column:
    """Keep five decimals, as the unbounded intermediate amounts of the marts."""
    return F.round(col, 5).cast("decimal(19,5)")


def mean_half_up(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded half up to ``scale`` places, exactly.

    The sum is widened to a fixed decimal and the count to a small one so that
    Spark's decimal division keeps at least 13 fractional digits; rounding a
    quotient that precise to two places equals rounding the exact fraction for
    any realistic count.
    """
    q = total.cast("decimal(24,2)") / count.cast("decimal(12,0)")
    return F.round(q, scale)
