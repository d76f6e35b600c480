"""Rounding money to cents the way a decimal-aware client would.

Money values are doubles. ``round(x, 2)`` is defined on the exact binary value
of ``x``: the result is the double nearest to that value rounded to two
decimals, and only an exact tie goes to the even digit. So 2.675 (stored as
2.67499999...) gives 2.67 while 0.125 (an exact tie) gives 0.12.

Spark's ``round`` and ``bround`` work on the decimal expansion instead and
disagree on such values, so the rule is built from plain double arithmetic:

1. ``y = 100 * x`` is the product rounded to a double; ``e`` is its exact
   rounding error, found by splitting ``x`` into two 26-bit halves
   (Dekker, "A floating-point technique for extending the available
   precision", 1971), so that ``100 * x == y + e`` exactly.
2. If ``y`` sits exactly on a half and ``e`` is non-zero, the true value lies
   on the side given by the sign of ``e``. Otherwise round half to even.
3. Divide by 100, which is correctly rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1: multiplying by it and subtracting splits a double into halves.
_SPLITTER = 134217729.0
# From 2**53 on, 100*x has no fraction left and is not exact to one cent.
_NO_FRACTION = 9007199254740992.0


def round_money(x: Column) -> Column:
    """Round a double to 2 decimal places, half to even on its exact binary value."""
    y = x * F.lit(100.0)
    t = x * F.lit(_SPLITTER)
    hi = t - (t - x)
    err = (hi * F.lit(100.0) - y) + (x - hi) * F.lit(100.0)
    fl = F.floor(y).cast("double")
    on_half = (y - fl) == F.lit(0.5)
    cents = (
        F.when(on_half & (err > 0), fl + F.lit(1.0))
        .when(on_half & (err < 0), fl)
        .otherwise(F.rint(y))
    )
    finite_small = ~F.isnan(x) & (F.abs(y) < F.lit(_NO_FRACTION))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(finite_small, cents / F.lit(100.0)).otherwise(x)
