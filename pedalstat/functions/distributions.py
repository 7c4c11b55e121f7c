"""Distribution functions as Spark column expressions.

Tail probabilities and quantiles of the normal, Student t, F, beta and
binomial distributions, evaluated on the executors through Spark's bundled
Apache Commons Math special functions (``reflect``), with quantiles found by
bisection inside a SQL higher-order function. They are meant for aggregated
rows (one per group), after the distributed reduction to sufficient
statistics; ``reflect`` is not allowed inside an aggregate function.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"

BISECTION_STEPS = 64


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def _reflect(cls: str, method: str, *args: Column) -> Column:
    call = F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args])
    return call.cast("double")


def _all_present(*args: Column) -> Column:
    cond = F.lit(True)
    for a in args:
        cond = cond & a.isNotNull() & ~F.isnan(a.cast("double"))
    return cond


def regularized_beta(x, a, b) -> Column:
    """I(x; a, b), the regularised incomplete beta function; NULL outside its domain."""
    x, a, b = _c(x), _c(a), _c(b)
    ok = _all_present(x, a, b) & (a > 0) & (b > 0)
    return (F.when(ok & (x <= 0), F.lit(0.0))
            .when(ok & (x >= 1), F.lit(1.0))
            .when(ok, _reflect(_BETA, "regularizedBeta", x, a, b)))


def beta_quantile(p, a, b, steps: int = BISECTION_STEPS) -> Column:
    """The p-quantile of Beta(a, b), by bisection of I(x; a, b) on [0, 1]."""
    p, a, b = _c(p), _c(a), _c(b)
    ok = _all_present(p, a, b) & (a > 0) & (b > 0) & (p >= 0) & (p <= 1)

    def step(acc, _i):
        mid = (acc["lo"] + acc["hi"]) / 2.0
        below = _reflect(_BETA, "regularizedBeta", mid, a, b) < p
        return F.when(below, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))) \
                .otherwise(F.struct(acc["lo"].alias("lo"), mid.alias("hi")))

    start = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step,
                        lambda acc: (acc["lo"] + acc["hi"]) / 2.0)
    return (F.when(ok & (p <= 0), F.lit(0.0))
            .when(ok & (p >= 1), F.lit(1.0))
            .when(ok, found))


def normal_cdf(z) -> Column:
    """Phi(z), the standard normal distribution function."""
    z = _c(z)
    return F.when(_all_present(z), 0.5 * _reflect(_ERF, "erfc", -z / math.sqrt(2.0)))


def normal_quantile(p) -> Column:
    """The p-quantile of the standard normal distribution."""
    p = _c(p)
    ok = _all_present(p) & (p > 0) & (p < 1)
    return F.when(ok, math.sqrt(2.0) * _reflect(_ERF, "erfInv", 2.0 * p - 1.0))


def t_upper_tail(t, df) -> Column:
    """P(T >= t) for Student's t with ``df`` degrees of freedom (df may be fractional)."""
    t, df = _c(t), _c(df)
    half = 0.5 * regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5))
    return F.when(_all_present(t, df) & (df > 0),
                  F.when(t >= 0, half).otherwise(1.0 - half))


def t_two_sided_p(t, df) -> Column:
    """P(|T| >= |t|) for Student's t."""
    t, df = _c(t), _c(df)
    return F.when(_all_present(t, df) & (df > 0),
                  regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5)))


def t_quantile(p, df) -> Column:
    """The p-quantile of Student's t with ``df`` degrees of freedom.

    Uses P(|T| > t) = I(df/(df+t^2); df/2, 1/2), solved for y = t^2/(df+t^2)
    on the complementary beta so that large df keep full precision.
    """
    p, df = _c(p), _c(df)
    upper = F.greatest(p, 1.0 - p)
    tail = 2.0 * (1.0 - upper)
    y = beta_quantile(1.0 - tail, F.lit(0.5), df / 2.0)
    magnitude = F.sqrt(df * y / (1.0 - y))
    value = F.when(p >= 0.5, magnitude).otherwise(-magnitude)
    return F.when(_all_present(p, df) & (df > 0) & (p > 0) & (p < 1), value)


def f_upper_tail(f, d1, d2) -> Column:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    f, d1, d2 = _c(f), _c(d1), _c(d2)
    return F.when(_all_present(f, d1, d2) & (d1 > 0) & (d2 > 0) & (f >= 0),
                  regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0))


def binomial_cdf(k, n, p) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), via I(1 - p; n - k, k + 1)."""
    k, n, p = _c(k), _c(n), _c(p)
    return (F.when(_all_present(k, n, p) & (k >= n), F.lit(1.0))
            .when(_all_present(k, n, p) & (k < 0), F.lit(0.0))
            .when(_all_present(k, n, p), regularized_beta(1.0 - p, n - k, k + 1.0)))


def binomial_upper_cdf(k, n, p) -> Column:
    """P(X >= k) for X ~ Binomial(n, p), via I(p; k, n - k + 1)."""
    k, n, p = _c(k), _c(n), _c(p)
    return (F.when(_all_present(k, n, p) & (k <= 0), F.lit(1.0))
            .when(_all_present(k, n, p) & (k > n), F.lit(0.0))
            .when(_all_present(k, n, p), regularized_beta(p, k, n - k + 1.0)))
