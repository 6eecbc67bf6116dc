"""Exact money arithmetic.

Amounts are doubles holding cents. Summing doubles depends on the order of
addition, which changes with partitioning, so sums are taken in decimals and
returned as doubles: every total is then exact to the cent and reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 2
PRECISION = 18


def cents(col: Column | str, scale: int = SCALE) -> Column:
    """The amount as a decimal with ``scale`` places (rounded to the cent)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal({PRECISION},{scale})")


def exact_sum(col: Column | str, scale: int = SCALE) -> Column:
    """Sum of amounts, exact at ``scale`` places, as a decimal (null if all null)."""
    return F.sum(cents(col, scale))


def money_sum(col: Column | str, scale: int = SCALE) -> Column:
    """Sum of amounts, exact at ``scale`` places, returned as a double."""
    return exact_sum(col, scale).cast("double")


def exact_mean(col: Column | str, scale: int = SCALE) -> Column:
    """Exact sum divided by the count of non-null amounts, as a decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return exact_sum(c, scale) / F.count(c)


def round_half_even(col: Column, places: int = 2) -> Column:
    """Round half to even; decimals stay exact, doubles round by their shortest text."""
    return F.bround(col, places)
