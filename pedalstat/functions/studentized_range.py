"""Distribution of the studentized range, for Tukey's pairwise comparisons.

P(Q < q) for k groups and df error degrees of freedom is

    integral over s of f_df(s) * W(q * s),
    W(w) = k * integral over z of phi(z) * (Phi(z) - Phi(z - w))^(k - 1),

where f_df is the density of sqrt(chi2_df / df). Both integrals use
Gauss-Legendre quadrature on ranges outside which the integrands vanish to
double precision. Quantiles are found by bisection. These run in a pandas
UDF over the few rows of a pairwise table, never over raw data.
"""

from __future__ import annotations

import math
import sys

import numpy as np
from pyspark import cloudpickle

# Executor-side Python in this module is shipped with the task itself, so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_Z_NODES, _Z_WEIGHTS = np.polynomial.legendre.leggauss(240)
_S_NODES, _S_WEIGHTS = np.polynomial.legendre.leggauss(160)
_Z_LIMIT = 8.5
_INFINITE_DF = 1e9


def _norm_cdf(x: np.ndarray) -> np.ndarray:
    erfc = np.frompyfunc(math.erfc, 1, 1)
    return 0.5 * erfc(-np.asarray(x, dtype=float) / math.sqrt(2.0)).astype(float)


def _range_cdf(w: np.ndarray, k: int) -> np.ndarray:
    """P(range of k independent standard normals < w), for each w."""
    w = np.atleast_1d(np.asarray(w, dtype=float))
    z = _Z_LIMIT * _Z_NODES
    dz = _Z_LIMIT * _Z_WEIGHTS
    density = np.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)
    inside = _norm_cdf(z)[None, :] - _norm_cdf(z[None, :] - w[:, None])
    inside = np.clip(inside, 0.0, 1.0)
    out = k * np.sum(dz * density * inside ** (k - 1), axis=1)
    return np.clip(np.where(w <= 0, 0.0, out), 0.0, 1.0)


def _scale_nodes(df: float) -> tuple[np.ndarray, np.ndarray]:
    """Quadrature nodes and weights (density included) for s = sqrt(chi2_df / df)."""
    spread = 12.0 / math.sqrt(2.0 * df)
    lo, hi = max(0.0, 1.0 - spread), 1.0 + spread
    s = 0.5 * (hi - lo) * _S_NODES + 0.5 * (hi + lo)
    ws = 0.5 * (hi - lo) * _S_WEIGHTS
    half = df / 2.0
    log_f = (half * math.log(df) - math.lgamma(half) - (half - 1.0) * math.log(2.0)
             + (df - 1.0) * np.log(s) - half * s * s)
    weights = ws * np.exp(log_f)
    return s, weights / weights.sum()


def ptukey(q: float, k: int, df: float) -> float:
    """P(Q < q) for the studentized range with k groups and df degrees of freedom."""
    if q is None or math.isnan(q):
        return float("nan")
    if q <= 0:
        return 0.0
    if not math.isfinite(q):
        return 1.0
    if df is None or df >= _INFINITE_DF or not math.isfinite(df):
        return float(_range_cdf(np.array([q]), k)[0])
    s, weights = _scale_nodes(float(df))
    return float(min(1.0, max(0.0, np.sum(weights * _range_cdf(q * s, k)))))


_QUANTILES: dict = {}


def qtukey(p: float, k: int, df: float, iterations: int = 60) -> float:
    """The p-quantile of the studentized range, by bisection on ptukey (memoised)."""
    memo = (p, k, df, iterations)
    if memo not in _QUANTILES:
        _QUANTILES[memo] = _qtukey_search(p, k, df, iterations)
    return _QUANTILES[memo]


def _qtukey_search(p: float, k: int, df: float, iterations: int) -> float:
    lo, hi = 0.0, 2.0
    while ptukey(hi, k, df) < p:
        lo, hi = hi, hi * 2.0
        if hi > 1e6:
            return float("inf")
    for _ in range(iterations):
        mid = 0.5 * (lo + hi)
        if ptukey(mid, k, df) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)
