"""Sums of amounts that don't depend on the order of the rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Larger amounts don't fit the decimals and are added as doubles.
LARGEST_DECIMAL = 1e15


def exact_total(amount: Column, counted: Column | None = None) -> Column:
    """The sum of the (counted) amounts, added up as decimals; 0 if there are none."""
    small = F.abs(amount) < LARGEST_DECIMAL
    counted = F.lit(True) if counted is None else counted
    exact = F.sum(F.when(counted & small, amount.cast("decimal(28,10)"))).cast("double")
    return F.coalesce(exact, F.lit(0.0)) + F.coalesce(F.sum(F.when(counted & ~small, amount)), F.lit(0.0))
