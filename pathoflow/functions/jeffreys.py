"""Jeffreys interval for a binomial proportion (Brown, Cai and DasGupta, 2001).

The bounds are quantiles of Beta(k + 1/2, n - k + 1/2).  Spark has no beta
quantile, so a vectorised NumPy routine evaluates the regularised incomplete
beta function by its power series and inverts it by bracketed Newton steps.  It runs inside an Arrow-batched pandas UDF, once per
distinct (k, n) pair.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so Python workers need only NumPy and
# pandas, not this package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = 1e-17
#: Series terms summed at once.
SERIES_BLOCK = 256


def _lg(x: np.ndarray) -> np.ndarray:
    """Elementwise log-gamma (NumPy has none; the ufunc is built per call so
    nothing unpicklable is captured by the UDF)."""
    return np.frompyfunc(math.lgamma, 1, 1)(x).astype(float)


def _series(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Sum of (a + b)_n x^n / (a + 1)_n over n >= 0, elementwise.

    Every term is positive.  For x up to the mean of the distribution the
    terms fall from the start, so the sum ends once they no longer count.
    """
    total, term = np.ones_like(x), np.ones_like(x)
    start, open_ = 0, np.arange(len(x))
    while len(open_):
        n = start + np.arange(SERIES_BLOCK)
        factors = (a[open_, None] + b[open_, None] + n) / (a[open_, None] + 1 + n) * x[open_, None]
        terms = term[open_, None] * np.cumprod(factors, axis=1)
        total[open_] += terms.sum(axis=1)
        term[open_] = terms[:, -1]
        start += SERIES_BLOCK
        open_ = open_[terms[:, -1] > _EPS * (1 - x[open_]) * total[open_]]
    return total


def betainc(a, b, x) -> np.ndarray:
    """Regularised incomplete beta I_x(a, b), elementwise over arrays.

    I_x(a, b) = x^a (1 - x)^b / (a B(a, b)) times the series above
    (DLMF 8.17.8).  Beyond the mean, the other tail is summed instead.
    """
    a, b, x = (np.array(v, float) for v in np.broadcast_arrays(a, b, x))
    out = np.where(x <= 0.0, 0.0, 1.0)
    inner = (x > 0.0) & (x < 1.0)
    if not inner.any():
        return out
    a, b, x = a[inner], b[inner], x[inner]
    upper = x > a / (a + b)
    p, q, y = np.where(upper, b, a), np.where(upper, a, b), np.where(upper, 1 - x, x)
    scale = _lg(a + b) - _lg(a) - _lg(b) + a * np.log(x) + b * np.log1p(-x)
    tail = np.exp(scale) / p * _series(p, q, y)
    out[inner] = np.where(upper, 1 - tail, tail)
    return out


def beta_quantile(q: float, a, b, bracket_steps: int = 8, newton_steps: int = 40) -> np.ndarray:
    """x with I_x(a, b) = q.

    A few bisection steps bracket the root; safeguarded Newton steps (the
    beta density is the derivative) then converge quadratically, falling
    back to bisection whenever a step leaves the bracket.
    """
    a = np.asarray(a, float)
    b = np.asarray(b, float)
    lo = np.zeros_like(a)
    hi = np.ones_like(a)
    for _ in range(bracket_steps):
        mid = 0.5 * (lo + hi)
        below = betainc(a, b, mid) < q
        lo = np.where(below, mid, lo)
        hi = np.where(below, hi, mid)
    log_beta = _lg(a) + _lg(b) - _lg(a + b)
    x = 0.5 * (lo + hi)
    for _ in range(newton_steps):
        f = betainc(a, b, x) - q
        lo = np.where(f < 0, x, lo)
        hi = np.where(f < 0, hi, x)
        with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
            density = np.exp((a - 1.0) * np.log(x) + (b - 1.0) * np.log1p(-x) - log_beta)
            step = x - f / density
        ok = np.isfinite(step) & (step > lo) & (step < hi)
        nxt = np.where(ok, step, 0.5 * (lo + hi))
        if np.all(np.abs(nxt - x) <= 1e-15 * np.maximum(x, 1e-300)):
            return nxt
        x = nxt
    return x


def jeffreys_bounds(k, n, confidence: float = 0.95) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper Jeffreys bounds; NaN where k or n is missing or k is
    outside [0, n].  Lower is 0 when k = 0; otherwise upper is 1 when k = n."""
    k = np.asarray(k, float)
    n = np.asarray(n, float)
    valid = np.isfinite(k) & np.isfinite(n) & (k >= 0) & (k <= n)
    lower = np.full(k.shape, np.nan)
    upper = np.full(k.shape, np.nan)
    if valid.any():
        a = k[valid] + 0.5
        b = n[valid] - k[valid] + 0.5
        alpha = (1.0 - confidence) / 2.0
        lo = beta_quantile(alpha, a, b)
        hi = beta_quantile(1.0 - alpha, a, b)
        kv, nv = k[valid], n[valid]
        lo = np.where(kv == 0, 0.0, lo)
        hi = np.where((kv != 0) & (kv == nv), 1.0, hi)
        lower[valid] = lo
        upper[valid] = hi
    return lower, upper


INTERVAL_TYPE = T.StructType([T.StructField("lower", T.DoubleType()),
                              T.StructField("upper", T.DoubleType())])


@F.pandas_udf(INTERVAL_TYPE)
def _jeffreys_udf(k: pd.Series, n: pd.Series) -> pd.DataFrame:
    lower, upper = jeffreys_bounds(k.astype("float64").to_numpy(),
                                   n.astype("float64").to_numpy())
    return pd.DataFrame({"lower": lower, "upper": upper})


def jeffreys_interval(k: Column, n: Column) -> Column:
    """Struct (lower, upper) of the 95% Jeffreys interval; null where undefined.

    Call it on distinct (k, n) pairs and join back: the count of distinct
    pairs is bounded by the range of daily counts, not by the row count.
    """
    return _jeffreys_udf(k.cast("double"), n.cast("double"))
