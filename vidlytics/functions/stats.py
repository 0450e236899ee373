"""Aggregate expressions with exact, engine-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean(c: Column) -> Column:
    """Mean of the non-NULL values as a double, from an exact sum.

    Integers and decimals are summed exactly, then divided once, so the result
    does not depend on partitioning. NULL when there are no values.
    """
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def total(c: Column) -> Column:
    """Sum with NULL treated as 0 (0 on empty input)."""
    return F.coalesce(F.sum(c), F.lit(0).cast("long"))


def corr(x: Column, y: Column) -> Column:
    """Pearson r over pairs where both sides are non-NULL.

    NULL with fewer than two pairs or when either side is constant, instead of
    raising or returning NaN. Both sums of squares are positive only with at
    least two pairs holding different values (they are exactly 0 otherwise),
    so no separate pair count is needed.
    """
    sxy = F.regr_sxy(y.cast("double"), x.cast("double"))
    sxx = F.regr_sxx(y.cast("double"), x.cast("double"))
    syy = F.regr_syy(y.cast("double"), x.cast("double"))
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((sxx > 0) & (syy > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))


def rounded_quotient(num: Column, den: Column, places: int, times: int = 1) -> Column:
    """``times * num / den`` rounded half-up (away from zero) at ``places`` decimals, exactly.

    Integer inputs are scaled and divided in exact decimal arithmetic, so a
    value such as 12.345 always rounds to 12.35 whatever its binary form.
    NULL when ``den`` is 0 or either side is NULL.
    """
    n = num.cast("decimal(38,0)") * F.lit(times * 10 ** places)
    d = den.cast("decimal(38,0)")
    an, ad = F.abs(n), F.abs(d)
    a = an * F.lit(2) + ad
    b = F.when(ad != 0, ad * F.lit(2))
    units = F.try_divide(a - F.pmod(a, b), b).cast("decimal(38,0)")
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -units).otherwise(units)
    return F.when(d != 0, (signed / F.lit(10 ** places)).cast("double"))
