"""Ordinary least squares from sums, so a fit is one aggregation with map-side combine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ols_from_sums(n: Column, sx: Column, sy: Column, sxy: Column, sxx: Column) -> tuple[Column, Column]:
    """Slope and intercept of y = a + b x from count and sums."""
    n = n.cast("double")
    den = n * sxx - sx * sx
    slope = F.when(den != 0, (n * sxy - sx * sy) / den)
    intercept = (sy - slope * sx) / n
    return slope, intercept


def arithmetic_sums(x0: Column, x1: Column) -> tuple[Column, Column, Column]:
    """Count, sum and sum of squares of the integers x0..x1 (closed form)."""
    x0 = x0.cast("double")
    x1 = x1.cast("double")
    n = x1 - x0 + 1
    sx = (x0 + x1) * n / 2

    def sq(k: Column) -> Column:
        return k * (k + 1) * (2 * k + 1) / 6

    sxx = sq(x1) - sq(x0 - 1)
    return n, sx, sxx
