"""Student-t probabilities and quantiles with NumPy only.

The two-sided p-value of a t statistic is the regularized incomplete beta
function ``I_x(df / 2, 1 / 2)`` at ``x = df / (df + t^2)``; it is evaluated by
its continued fraction (modified Lentz), vectorised over arrays so the same
code serves a handful of model terms on the driver and an Arrow batch inside a
pandas UDF.
"""

from __future__ import annotations

import math

import numpy as np


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    lg = np.vectorize(math.lgamma, otypes=[float])
    return lg(a) + lg(b) - lg(a + b)


def _beta_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray, iterations: int = 300) -> np.ndarray:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iterations + 1):
        m2 = 2.0 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h *= delta
        if np.all(np.abs(delta - 1.0) < 1e-15):
            break
    return h


def betainc(a, b, x) -> np.ndarray:
    """Regularized incomplete beta ``I_x(a, b)`` for arrays (NaN where undefined)."""
    a, b, x = np.broadcast_arrays(np.asarray(a, float), np.asarray(b, float), np.asarray(x, float))
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(x) & (a > 0) & (b > 0)
    out[ok & (x <= 0)] = 0.0
    out[ok & (x >= 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if mid.any():
        am, bm, xm = a[mid], b[mid], x[mid]
        front = np.exp(am * np.log(xm) + bm * np.log1p(-xm) - _log_beta(am, bm))
        direct = (xm < (am + 1.0) / (am + bm + 2.0))
        res = np.empty_like(xm)
        if direct.any():
            res[direct] = front[direct] * _beta_fraction(am[direct], bm[direct], xm[direct]) / am[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _beta_fraction(bm[flip], am[flip], 1.0 - xm[flip]) / bm[flip]
        out[mid] = res
    return out


def t_two_sided_p(t, df) -> np.ndarray:
    """Two-sided p-value of Student-t statistics ``t`` with ``df`` degrees of freedom."""
    t = np.asarray(t, float)
    df = np.asarray(df, float)
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t (``p`` in (0, 1)) by bisection on the distribution function."""
    if not (0.0 < p < 1.0) or not df > 0:
        return float("nan")
    if p == 0.5:
        return 0.0
    upper = p > 0.5
    tail = 1.0 - p if upper else p

    def tail_prob(t: float) -> float:
        return float(t_two_sided_p(t, df)) / 2.0

    lo, hi = 0.0, 1.0
    while tail_prob(hi) > tail:
        hi *= 2.0
        if hi > 1e12:
            break
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if tail_prob(mid) > tail:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, hi):
            break
    q = 0.5 * (lo + hi)
    return q if upper else -q
