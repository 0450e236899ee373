"""Histograms and Gaussian kernel densities as single-pass aggregates.

The grid is fixed in size. A density is the sum, per grid point, of every
value's kernel contribution: the grid indices are generated next to each
value inside the task and summed by a map-side partial aggregate, so the
pairs are never stored or shuffled, only one partial sum per grid point and
task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SQRT_2PI = math.sqrt(2.0 * math.pi)


def gaussian_kernel_sum(x: Column, g: Column, h: Column, weight: Column | None = None) -> Column:
    """Aggregate sum of exp(-(g - x)^2 / (2 h^2)) over the rows of a group.

    ``weight`` counts each row that many times, for rows that stand for
    several equal values.
    """
    k = F.exp(-F.pow(g - x, 2) / (h * h * 2))
    return F.sum(k if weight is None else k * weight)


def kde_scale(n: Column, h: Column) -> Column:
    return F.lit(1.0) / (n * h * _SQRT_2PI)


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: Column) -> Column:
    """1-based bin of ``x`` among ``bins`` equal bins of [lo, hi]; the maximum falls in the last bin."""
    raw = F.floor((x - lo) / (hi - lo) * bins) + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), bins)).cast("int")
