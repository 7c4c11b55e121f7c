"""Binning and distribution summaries: bands, histograms, box plots, densities.

Histograms count per bin with a partial aggregate, then fill empty bins by
generating the bin range per group (``explode(sequence)``) and left-joining
the counts. Bounds travel as one-row or one-row-per-group tables.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalstat.functions.columns import col_of

# Executor-side Python in this module is shipped with the task itself, so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def band_index(x: str | Column, breaks: Column, max_breaks: int) -> Column:
    """Index i of the right-closed band (b_{i-1}, b_i] holding x, or NULL.

    ``breaks`` is an ascending array column of at most ``max_breaks``
    values (it may come from a scalar subquery, so the comparisons are
    unrolled rather than written as a higher-order function). Values at or
    below the lowest break, above the highest, or NULL fall in no band.
    """
    x = col_of(x)
    idx = F.lit(0)
    for i in range(max_breaks):
        idx = idx + F.coalesce((F.get(breaks, i) < x).cast("int"), F.lit(0))
    return F.when(x.isNotNull() & (idx > 0) & (idx < F.size(breaks)), idx)


def fixed_band_lower(x: str | Column, start: int, width: int, stop: int) -> Column:
    """Lower bound a of the band (a, a + width] holding x for a = start, start+width, ...

    NULL at or below ``start``, above ``stop`` or for NULL.
    """
    x = col_of(x)
    lower = F.lit(start) + F.lit(width) * F.ceil((x - F.lit(start)) / F.lit(width)).cast("int") - F.lit(width)
    return F.when(x.isNotNull() & (x > start) & (x <= stop), lower.cast("int"))


def bin_of(x: Column, width: Column) -> Column:
    """Bin k with (k - 0.5)w < x <= (k + 0.5)w, the right-closed rule."""
    return F.ceil(x / width - F.lit(0.5)).cast("long")


def lowest_bin(lo: Column, width: Column) -> Column:
    """Bin of the smallest value when the lowest bin also holds its lower edge."""
    return (F.floor(lo / width - F.lit(0.5)) + F.lit(1)).cast("long")


def histogram(df: DataFrame, value: str, width: float | None = None,
              bins: int | None = None, by: Sequence[str] = (),
              count_name: str = "count", density: bool = False) -> DataFrame:
    """Histogram with bins centred on multiples of the width, empty bins kept.

    Bin k holds (k - 0.5)w < x <= (k + 0.5)w and the lowest bin also holds
    its lower edge. Give either a fixed ``width`` or a number of ``bins``
    over each group's observed range (w = (max - min)/(bins - 1)); if all
    values are equal the group gets one bin 0 centred on the value. With
    ``density`` a column count/(m*w) is added.
    """
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("__x"))
    rng = vals.groupBy(*by).agg(F.min("__x").alias("__lo"), F.max("__x").alias("__hi"),
                                F.count(F.lit(1)).alias("__m"))
    if width is not None:
        rng = rng.withColumn("__w", F.lit(float(width)))
    elif bins is not None:
        rng = rng.withColumn("__w", (F.col("__hi") - F.col("__lo")) / F.lit(float(bins - 1)))
    else:
        raise ValueError("give width or bins")
    degenerate = F.col("__w") <= 0
    rng = rng.withColumns({
        "__k_lo": F.when(degenerate, F.lit(0).cast("long")).otherwise(lowest_bin(F.col("__lo"), F.col("__w"))),
        "__k_hi": F.when(degenerate, F.lit(0).cast("long")).otherwise(bin_of(F.col("__hi"), F.col("__w"))),
    })
    ranges = rng if by else F.broadcast(rng)
    joined = vals.join(ranges, list(by), "inner") if by else vals.crossJoin(ranges)
    k = F.when(F.col("__w") <= 0, F.lit(0).cast("long")).otherwise(
        F.greatest(bin_of(F.col("__x"), F.col("__w")), F.col("__k_lo")))
    counts = joined.groupBy(*by, k.alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    grid = rng.select(*by, "__w", "__lo", "__m",
                      F.explode(F.sequence(F.col("__k_lo"), F.greatest("__k_lo", "__k_hi"))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left")
    center = F.when(F.col("__w") <= 0, F.col("__lo")).otherwise(F.col("bin") * F.col("__w"))
    cols = [*by, F.col("bin"), center.alias("bin_center"),
            F.coalesce(F.col(count_name), F.lit(0).cast("long")).alias(count_name)]
    if density:
        cols.append(F.try_divide(F.coalesce(F.col(count_name), F.lit(0)).cast("double"),
                                 F.col("__m") * F.col("__w")).alias("density"))
    return out.select(*cols)


def array_histogram(arrays: DataFrame, values: str, by: Sequence[str], width: float) -> DataFrame:
    """As :func:`histogram` with a ``width`` and density, from one array of values per group.

    NULL and non-finite values are left out; a group without any has no rows.
    """
    @F.pandas_udf("array<struct<bin: bigint, count: bigint, density: double>>")
    def bins(groups: pd.Series) -> pd.Series:
        out = []
        for array in groups:
            v = np.asarray(array if array is not None else [], dtype=float)
            v = v[np.isfinite(v)]
            if not v.size:
                out.append([])
                continue
            lowest = int(np.floor(v.min() / width - 0.5)) + 1
            counts = np.bincount(np.maximum(np.ceil(v / width - 0.5).astype(np.int64) - lowest, 0))
            out.append([{"bin": lowest + i, "count": int(c), "density": c / (v.size * width)} for i, c in enumerate(counts)])
        return pd.Series(out)

    rows = arrays.select(*by, F.inline(bins(F.col(values))))
    return rows.select(*by, "bin", (F.col("bin") * F.lit(float(width))).alias("bin_center"), "count", "density")


def boxplot_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per group: n, quartiles, whiskers at the furthest values within 1.5 IQR, outliers.

    Quartiles interpolate (position 1 + (n-1)p). Equal values are counted
    first, and only the counts are used after that. The fences, one row per
    group, are joined back to them for the conditional extremes.
    """
    vals = (df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("__x"))
            .agg(F.count(F.lit(1)).alias("__c")))
    q = vals.groupBy(*by).agg(
        F.sum("__c").alias("n"),
        F.percentile("__x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("__c")).alias("__q"))
    q = q.select(*by, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                 F.col("__q")[2].alias("q3"))
    q = q.withColumns({"__lf": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                       "__uf": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    joined = vals.join(q.select(*by, "__lf", "__uf"), list(by), "inner")
    # Values below the lower fence are exactly those below the lower whisker
    # (the smallest value inside the fence), and likewise above, so one pass
    # gives whiskers and outlier counts.
    ext = joined.groupBy(*by).agg(
        F.min(F.when(F.col("__x") >= F.col("__lf"), F.col("__x"))).alias("lower_whisker"),
        F.max(F.when(F.col("__x") <= F.col("__uf"), F.col("__x"))).alias("upper_whisker"),
        F.sum(F.when((F.col("__x") < F.col("__lf")) | (F.col("__x") > F.col("__uf")), F.col("__c"))
              .otherwise(0)).alias("outliers"))
    return q.join(ext, list(by), "inner").select(
        *by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def kernel_sums(values: np.ndarray, start: float, step: float, points: int, bandwidth: float) -> np.ndarray:
    """Sum of exp(-z^2 / 2) over all values at evenly spaced points, z their distance in bandwidths.

    From one point to the next, a kernel changes by a factor that is the same
    all along, apart from one that all values share. So exponentials are only
    needed at the start of each block of points, at most 8 bandwidths wide.
    """
    h = step / bandwidth
    size = int(np.clip(8 / h, 1, 64))
    z = (start + step * np.arange(0, points, size)[:, None] - values) / bandwidth
    kernels = np.exp(-z * z / 2)
    # what is zero at a block's start stays below 1e-190 within it
    change = np.exp(np.where(kernels > 0, np.minimum(-z * h, 700.0), 0.0))
    sums = np.empty((len(z), size))
    for j in range(size):
        sums[:, j] = kernels.sum(axis=1)
        kernels *= change
    return (sums * np.exp(-(h * np.arange(size)) ** 2 / 2)).reshape(-1)[:points]


def _kde_arrays(points: int):
    @F.pandas_udf(T.StructType([T.StructField("x", T.ArrayType(T.DoubleType())),
                                T.StructField("density", T.ArrayType(T.DoubleType()))]))
    def kde(values: pd.Series) -> pd.DataFrame:
        xs, ds = [], []
        for arr in values:
            v = np.asarray(arr if arr is not None else [], dtype=float)
            v = v[np.isfinite(v)]
            m = v.size
            if m == 0:
                xs.append(None)
                ds.append(None)
                continue
            lo, hi = float(v.min()), float(v.max())
            grid = lo + (hi - lo) * np.arange(points) / (points - 1)
            s = float(np.std(v, ddof=1)) if m > 1 else float("nan")
            q1, q3 = np.quantile(v, [0.25, 0.75])
            bw = 0.9 * min(s, (q3 - q1) / 1.34) * m ** -0.2 if m > 1 else float("nan")
            if not (bw > 0 and math.isfinite(bw)):
                dens = np.full(points, np.nan)
            else:
                dens = kernel_sums(v, lo, (hi - lo) / (points - 1), points, bw)
                dens = dens / (m * bw * math.sqrt(2.0 * math.pi))
            xs.append(grid.tolist())
            ds.append([None if not math.isfinite(d) else float(d) for d in dens])
        return pd.DataFrame({"x": xs, "density": ds})
    return kde


def kernel_density(df: DataFrame, value: str, by: Sequence[str], points: int = 512) -> DataFrame:
    """Gaussian kernel density per group at ``points`` evenly spaced points.

    Bandwidth 0.9 * min(sd, IQR/1.34) * m^(-1/5), evaluated exactly (no
    binning) from the minimum to the maximum value. Each group's values are
    gathered into one array, so groups must be of bounded size, such as a
    fixed number of bootstrap replicates; the arrays are then evaluated many
    groups per Arrow batch in a vectorised pandas UDF.
    """
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    arrays = vals.groupBy(*by).agg(F.collect_list(F.col(value).cast("double")).alias("__v"))
    return kernel_density_arrays(arrays, "__v", by, points)


def kernel_density_arrays(arrays: DataFrame, values: str, by: Sequence[str], points: int = 512) -> DataFrame:
    """As :func:`kernel_density`, from one array of values per group (NULLs ignored)."""
    dens = arrays.select(*by, _kde_arrays(points)(F.col(values)).alias("__k"))
    exploded = dens.select(*by, F.posexplode(F.arrays_zip(F.col("__k.x").alias("x"),
                                                          F.col("__k.density").alias("density")))
                           .alias("__p", "__e"))
    return exploded.select(*by, (F.col("__p") + 1).cast("int").alias("point"),
                           F.col("__e.x").alias("x"), F.col("__e.density").alias("density"))
