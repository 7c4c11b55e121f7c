"""Aggregate expressions: counts, harmonic means, correlation, exact quantiles.

Each helper returns Column expressions meant for one ``agg`` call, so a
table is reduced in a single pass with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalstat.functions.columns import col_of


def harmonic_mean(x: str | Column) -> Column:
    """``count / sum(1/x)`` over non-NULL values; 0 if any value is 0."""
    x = col_of(x)
    plain = F.try_divide(F.count(x).cast("double"), F.sum(F.try_divide(F.lit(1.0), x)))
    return F.when(F.bool_or(x == 0), F.lit(0.0)).otherwise(plain)


def weighted_harmonic_mean(x: str | Column, weight: str | Column) -> Column:
    """``sum(w) / sum(w/x)`` over rows where both are present; 0 if any x is 0."""
    x, w = col_of(x), col_of(weight)
    both = x.isNotNull() & w.isNotNull()
    num = F.sum(F.when(both, w))
    den = F.sum(F.when(both, F.try_divide(w, x)))
    return F.when(F.bool_or(both & (x == 0)), F.lit(0.0)).otherwise(F.try_divide(num, den))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over complete pairs; NULL when n < 2 or a side is constant."""
    x, y = col_of(x), col_of(y)
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
    r = F.try_divide(F.covar_samp(xs, ys), sx * sy)
    return F.when((F.count(xs) >= 2) & (sx > 0) & (sy > 0), r)


def exact_percentiles(x: str | Column, probs: Sequence[float]) -> Column:
    """Array of interpolated quantiles (position 1 + (n-1)p), exact.

    Spark's ``percentile`` keeps a map of distinct values per group, so it is
    meant for columns with a bounded set of values (ages, whole-second
    durations, station ids). Unbounded columns such as timestamps use
    :func:`pedalstat.operators.quantiles.exact_quantiles`.
    """
    return F.percentile(col_of(x).cast("double"), F.array(*[F.lit(float(p)) for p in probs]))
