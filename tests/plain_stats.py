"""Plain-Python distribution functions used only to cross-check the Spark jobs."""

import math
from statistics import NormalDist


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I(x; a, b) by continued fraction (modified Lentz)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    if x > (a + 1) / (a + b + 2):
        return 1.0 - betainc(b, a, 1.0 - x)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x)) / a
    tiny = 1e-300
    f, c, d = 1.0, 1.0, 0.0
    for i in range(0, 20000):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        else:
            num = -((a + m) * (a + b + m) * x) / ((a + 2 * m) * (a + 2 * m + 1))
        d = 1.0 + num * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + num / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        f *= c * d
        if abs(1.0 - c * d) < 1e-15:
            break
    return front * (f - 1.0)


def t_sf(t: float, df: float) -> float:
    half = 0.5 * betainc(df / 2, 0.5, df / (df + t * t))
    return half if t >= 0 else 1.0 - half


def t_ppf(p: float, df: float) -> float:
    lo, hi = -1e4, 1e4
    for _ in range(200):
        mid = (lo + hi) / 2
        if 1.0 - t_sf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def f_sf(f: float, d1: float, d2: float) -> float:
    return betainc(d2 / 2, d1 / 2, d2 / (d2 + d1 * f))


def binom_cdf(k: int, n: int, p: float) -> float:
    total = 0.0
    for i in range(0, k + 1):
        total += math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                          + i * math.log(p) + (n - i) * math.log1p(-p))
    return min(1.0, total)


def beta_ppf(q: float, a: float, b: float) -> float:
    lo, hi = 0.0, 1.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if betainc(a, b, mid) < q:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def norm_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2))


def norm_ppf(p: float) -> float:
    return NormalDist().inv_cdf(p)


def welch(x, y, alternative="two-sided", conf=0.95):
    """Welch test from two samples: (t, df, p, ci_low, ci_high)."""
    import statistics as st
    nx, ny = len(x), len(y)
    vx, vy = st.variance(x), st.variance(y)
    se2 = vx / nx + vy / ny
    t = (st.mean(x) - st.mean(y)) / math.sqrt(se2)
    df = se2 ** 2 / ((vx / nx) ** 2 / (nx - 1) + (vy / ny) ** 2 / (ny - 1))
    diff = st.mean(x) - st.mean(y)
    if alternative == "two-sided":
        q = t_ppf(1 - (1 - conf) / 2, df)
        return t, df, 2 * t_sf(abs(t), df), diff - q * math.sqrt(se2), diff + q * math.sqrt(se2)
    q = t_ppf(conf, df)
    return t, df, t_sf(t, df), diff - q * math.sqrt(se2), math.inf
