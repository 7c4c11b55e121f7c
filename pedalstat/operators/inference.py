"""Statistical tests as distributed aggregations.

Every test first reduces the data to sufficient statistics per group with a
single ``groupBy().agg()`` (count, mean, sample variance, success counts),
then applies a closed form to the few aggregated rows. Tail probabilities
and quantiles come from :mod:`pedalstat.functions.distributions`.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalstat.functions import distributions as D
from pedalstat.functions.columns import col_of, effect_size_h
from pedalstat.functions.studentized_range import ptukey, qtukey

# Executor-side Python in this module is shipped with the task itself, so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def mean_interval(df: DataFrame, by: Sequence[str], value: str,
                  confidence: float = 0.95, prefix: str = "") -> DataFrame:
    """Per group: n, mean and the Student t confidence interval of the mean.

    Bounds are NULL with fewer than two values; with zero spread they equal
    the mean.
    """
    stats = df.groupBy(*by).agg(
        F.count(value).alias("__n"), F.avg(value).alias("__mean"),
        F.stddev_samp(value).alias("__sd"))
    q = D.t_quantile(F.lit(1.0 - (1.0 - confidence) / 2.0), F.col("__n") - 1)
    half = q * F.col("__sd") / F.sqrt(F.col("__n").cast("double"))
    ok = F.col("__n") >= 2
    return stats.select(
        *by,
        F.col("__n").alias(f"{prefix}n"),
        F.col("__mean").alias(f"{prefix}mean"),
        F.when(ok, F.when(F.col("__sd") == 0, F.col("__mean"))
               .otherwise(F.col("__mean") - half)).alias(f"{prefix}ci_low"),
        F.when(ok, F.when(F.col("__sd") == 0, F.col("__mean"))
               .otherwise(F.col("__mean") + half)).alias(f"{prefix}ci_high"),
    )


def welch_moments(df: DataFrame, value: str, is_x: Column, is_y: Column,
                  by: Sequence[str] = ()) -> DataFrame:
    """One pass: count, mean and sample variance of the x and y samples per group."""
    v = col_of(value)
    x, y = F.when(is_x, v), F.when(is_y, v)
    aggs = [F.count(x).alias("n_x"), F.count(y).alias("n_y"),
            F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"),
            F.var_samp(x).alias("var_x"), F.var_samp(y).alias("var_y")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def welch_from_moments(stats: DataFrame, alternative: str = "two-sided",
                       confidence: float = 0.95, keep: Sequence[str] = ()) -> DataFrame:
    """Welch's unequal-variance t-test from columns n_x, n_y, mean_x, mean_y, var_x, var_y.

    Returns t, df (Welch-Satterthwaite, unrounded), p_value and the interval
    for mean_x - mean_y. Statistics are NULL if a side has fewer than two
    values or the standard error is 0. ``alternative`` is 'two-sided',
    'greater' (x exceeds y) or 'less'.
    """
    n_x, n_y = F.col("n_x").cast("double"), F.col("n_y").cast("double")
    a, b = F.col("var_x") / n_x, F.col("var_y") / n_y
    se2 = a + b
    se = F.sqrt(se2)
    diff = F.col("mean_x") - F.col("mean_y")
    ok = (F.col("n_x") >= 2) & (F.col("n_y") >= 2) & (se2 > 0)
    t = F.when(ok, diff / se)
    dof = F.when(ok, se2 * se2 / (a * a / (n_x - 1.0) + b * b / (n_y - 1.0)))
    inner = stats.select(*keep, "n_x", "n_y", "mean_x", "mean_y",
                         t.alias("t"), dof.alias("df"), F.when(ok, se).alias("__se"),
                         F.when(ok, diff).alias("__diff"))
    alpha = 1.0 - confidence
    if alternative == "two-sided":
        p = D.t_two_sided_p("t", "df")
        q = D.t_quantile(F.lit(1.0 - alpha / 2.0), F.col("df"))
        low, high = F.col("__diff") - q * F.col("__se"), F.col("__diff") + q * F.col("__se")
    elif alternative == "greater":
        p = D.t_upper_tail("t", "df")
        q = D.t_quantile(F.lit(1.0 - alpha), F.col("df"))
        low = F.col("__diff") - q * F.col("__se")
        high = F.when(F.col("t").isNotNull(), F.lit(float("inf")))
    elif alternative == "less":
        p = 1.0 - D.t_upper_tail("t", "df")
        q = D.t_quantile(F.lit(1.0 - alpha), F.col("df"))
        low = F.when(F.col("t").isNotNull(), F.lit(float("-inf")))
        high = F.col("__diff") + q * F.col("__se")
    else:
        raise ValueError(f"unknown alternative {alternative!r}")
    return inner.select(*keep, "n_x", "n_y", "mean_x", "mean_y", "t", "df",
                        p.alias("p_value"), low.alias("ci_low"), high.alias("ci_high"))


def binomial_test(stats: DataFrame, successes: str, trials: str, p0: float,
                  alternative: str = "less", confidence: float = 0.95) -> DataFrame:
    """Exact binomial test and one-sided Clopper-Pearson bound per row.

    For 'less': p = P(X <= successes) and the interval is [0, upper] with
    upper the ``confidence`` quantile of Beta(successes + 1, n - successes),
    1 when all trials succeed. For 'greater' the mirror image.
    """
    x, n = F.col(successes).cast("double"), F.col(trials).cast("double")
    estimate = F.try_divide(x, n)
    if alternative == "less":
        p = D.binomial_cdf(x, n, p0)
        bound = F.when(x >= n, F.lit(1.0)).otherwise(D.beta_quantile(F.lit(confidence), x + 1.0, n - x))
        return stats.withColumns({"estimate": estimate, "p_value": p, "ci_low": F.lit(0.0),
                                  "ci_high": bound})
    if alternative == "greater":
        p = D.binomial_upper_cdf(x, n, p0)
        bound = F.when(x <= 0, F.lit(0.0)).otherwise(D.beta_quantile(F.lit(1.0 - confidence), x, n - x + 1.0))
        return stats.withColumns({"estimate": estimate, "p_value": p, "ci_low": bound,
                                  "ci_high": F.lit(1.0)})
    raise ValueError(f"unsupported alternative {alternative!r}")


def proportion_power_curve(stats: DataFrame, trials: str, p0: float,
                           p_from: float, p_step: float, steps: int,
                           sig_level: float = 0.05, alternative: str = "less") -> DataFrame:
    """Power of a one-sample proportion test over a grid of true proportions.

    Uses the arcsine approximation with Cohen's h: for 'less',
    power = Phi(z_alpha - h * sqrt(n)); for 'greater', Phi(z_alpha + h * sqrt(n)).
    A curve depends on the number of trials only, so it is worked out once for
    each distinct number and joined back.
    """
    grid = stats.select(trials).distinct().withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps))))
    p = F.lit(p_from) + F.lit(p_step) * F.col("step").cast("double")
    grid = grid.withColumn("p", p)
    h = effect_size_h("p", p0)
    z = D.normal_quantile(F.lit(sig_level))
    root_n = F.sqrt(F.col(trials).cast("double"))
    if alternative == "less":
        power = D.normal_cdf(z - h * root_n)
    elif alternative == "greater":
        power = D.normal_cdf(z + h * root_n)
    else:
        raise ValueError(f"unsupported alternative {alternative!r}")
    return stats.join(grid.withColumn("power", power), trials)


def group_moments(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Per-group n, mean and sample variance of ``value`` (NULL values dropped)."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*group_cols)
            .agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                 F.var_samp(value).alias("var")))


def anova_from_moments(moments: DataFrame) -> DataFrame:
    """One-way ANOVA table from per-group n, mean, var (one row).

    ss_between = sum n_i (mean_i - grand)^2; ss_within = sum (n_i - 1) var_i.
    """
    g = moments.where(F.col("n") > 0)
    totals = g.agg(
        F.count(F.lit(1)).alias("k"), F.sum("n").alias("total_n"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"))
    joined = g.crossJoin(F.broadcast(totals))
    table = joined.agg(
        F.first("k").alias("k"), F.first("total_n").alias("total_n"),
        F.sum(F.col("n") * (F.col("mean") - F.col("grand")) ** 2).alias("ss_between"),
        F.sum(F.coalesce((F.col("n") - 1) * F.col("var"), F.lit(0.0))).alias("ss_within"))
    d1 = F.col("k") - 1
    d2 = F.col("total_n") - F.col("k")
    f = F.try_divide(F.try_divide(F.col("ss_between"), d1.cast("double")),
                     F.try_divide(F.col("ss_within"), d2.cast("double")))
    out = table.select(d1.cast("long").alias("df_between"), d2.cast("long").alias("df_within"),
                       "ss_between", "ss_within", f.alias("f_value"))
    return out.withColumn("p_value", D.f_upper_tail("f_value", "df_between", "df_within"))


@F.pandas_udf(T.DoubleType())
def _ptukey_upper(q: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    out = []
    for qi, ki, di in zip(q, k, df):
        if pd.isna(qi) or pd.isna(ki) or pd.isna(di) or ki < 2 or di <= 0:
            out.append(None)
        else:
            out.append(max(0.0, 1.0 - ptukey(float(qi), int(ki), float(di))))
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def _qtukey(p: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    out = []
    for pi, ki, di in zip(p, k, df):
        if pd.isna(pi) or pd.isna(ki) or pd.isna(di) or ki < 2 or di <= 0:
            out.append(None)
        else:
            out.append(qtukey(float(pi), int(ki), float(di)))
    return pd.Series(out, dtype="float64")


def tukey_hsd(moments: DataFrame, order_col: str, label_cols: Sequence[str],
              confidence: float = 0.95) -> DataFrame:
    """Tukey-Kramer honest significant differences for every pair of groups.

    ``moments`` holds one row per group with n, mean and var plus the
    ``label_cols``. Pairs are i < j by ``order_col``; diff = mean_j - mean_i,
    se = sqrt(MSE/2 (1/n_i + 1/n_j)), interval diff -/+ q se with q the
    studentized range quantile, and p_adj its upper tail at |diff|/se. The
    pair table has k(k-1)/2 rows for k groups; the studentized range is
    evaluated there with a small pandas UDF.
    """
    g = moments.where(F.col("n") > 0)
    totals = g.agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("total_n"),
                   F.sum(F.coalesce((F.col("n") - 1) * F.col("var"), F.lit(0.0))).alias("ssw"))
    dfw = F.col("total_n") - F.col("k")
    totals = totals.select("k", dfw.alias("dfw"),
                           F.try_divide(F.col("ssw"), dfw.cast("double")).alias("mse"))
    left = g.select(*[F.col(c).alias(f"i_{c}") for c in [order_col, *label_cols, "n", "mean"]])
    right = g.select(*[F.col(c).alias(f"j_{c}") for c in [order_col, *label_cols, "n", "mean"]])
    pairs = left.join(right, F.col(f"i_{order_col}") < F.col(f"j_{order_col}"))
    pairs = pairs.crossJoin(F.broadcast(totals))
    se = F.sqrt(F.col("mse") / 2.0 * (1.0 / F.col("i_n") + 1.0 / F.col("j_n")))
    diff = F.col("j_mean") - F.col("i_mean")
    pairs = pairs.withColumns({"diff": diff, "__se": se})
    q = _qtukey(F.lit(confidence), F.col("k").cast("double"), F.col("dfw").cast("double"))
    stat = F.try_divide(F.abs(F.col("diff")), F.col("__se"))
    pairs = pairs.withColumns({
        "__q": q,
        "p_adj": _ptukey_upper(stat, F.col("k").cast("double"), F.col("dfw").cast("double")),
    })
    return pairs.withColumns({
        "ci_low": F.col("diff") - F.col("__q") * F.col("__se"),
        "ci_high": F.col("diff") + F.col("__q") * F.col("__se"),
    })
