"""Decimal and rounding helpers.

Feature values are stored as DECIMAL(10,2).  Sums are cast to decimal before
any division so that the arithmetic is exact, and Spark's ``round`` on a
decimal rounds half away from zero, which is the rounding the stored table
uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.schemas import DEC5_2, DEC10_2


def as_dec10_2(col: Column) -> Column:
    return col.cast(DEC10_2)


def div_round2(numerator: Column, denominator: int, multiplier: int = 1) -> Column:
    """round(numerator * multiplier / denominator, 2) in exact decimal arithmetic."""
    num = numerator.cast("decimal(28,2)") * F.lit(multiplier).cast("decimal(4,0)")
    return F.round(num / F.lit(denominator).cast("decimal(4,0)"), 2).cast(DEC10_2)


def projection_72h(consumo_7d: Column) -> Column:
    """Cylinders needed in the next three days at the 7-day pace: round(c7 * 3 / 7, 2)."""
    return div_round2(consumo_7d, 7, 3)


def risk_indicator(consumo_7d: Column) -> Column:
    """0 when nothing was consumed in the 7-day window, otherwise unknown (NULL)."""
    return F.when(consumo_7d == 0, F.lit(0)).cast(DEC5_2)
