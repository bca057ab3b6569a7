"""Logistic growth of a share over time by maximum likelihood."""

from __future__ import annotations

import numpy as np


def has_finite_fit(days: np.ndarray, hits: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Whether hits and misses overlap in time, series by series; otherwise no finite fit exists."""
    hit, miss = hits > 0, trials > hits
    first_hit, last_hit = np.where(hit, days, np.inf).min(-1), np.where(hit, days, -np.inf).max(-1)
    first_miss, last_miss = np.where(miss, days, np.inf).min(-1), np.where(miss, days, -np.inf).max(-1)
    return (first_hit < last_miss) & (first_miss < last_hit)


def fit_growth(days: np.ndarray, hits: np.ndarray, trials: np.ndarray) -> tuple[np.ndarray, ...]:
    """(level, rate, error) of the model p = 1 / (1 + exp(-level - rate * day)).

    ``hits`` and ``trials`` hold one series per row, ``days`` belongs to all
    of them; hits may be fractions.  ``error`` is the standard error of the
    rate.  Series without a finite fit give NaN.  Newton steps are halved
    until they do not lower the likelihood.
    """
    scale = max(np.abs(days).max(), 1.0)
    x = days / scale
    fits = has_finite_fit(days, hits, trials)
    y, n = hits[fits], trials[fits]
    share = y.sum(-1) / n.sum(-1)
    level, rate = np.log(share / (1 - share)), np.zeros(len(y))

    def likelihood(a, r):
        z = a[:, None] + r[:, None] * x
        return (y * z - n * np.logaddexp(0, z)).sum(-1)

    def information(a, r):
        p = 1 / (1 + np.exp(-np.clip(a[:, None] + r[:, None] * x, -700, 700)))
        w = n * p * (1 - p)
        return p, w.sum(-1), (w * x).sum(-1), (w * x * x).sum(-1)

    now = likelihood(level, rate)
    for _ in range(200):
        p, i0, i1, i2 = information(level, rate)
        g0, g1 = (y - n * p).sum(-1), ((y - n * p) * x).sum(-1)
        det = np.maximum(i0 * i2 - i1 * i1, 1e-300)
        da, dr = (i2 * g0 - i1 * g1) / det, (i0 * g1 - i1 * g0) / det
        size = np.ones(len(y))
        for _ in range(60):
            then = likelihood(level + size * da, rate + size * dr)
            worse = ~(then >= now - 1e-12 * np.abs(now))
            if not worse.any():
                break
            size[worse] /= 2
        size[worse] = 0
        level, rate = level + size * da, rate + size * dr
        now = likelihood(level, rate)
        if not len(y) or np.max(size * (np.abs(da) + np.abs(dr)) / (1 + np.abs(level) + np.abs(rate))) < 1e-12:
            break
    _, i0, i1, i2 = information(level, rate)
    out = np.full((3, len(fits)), np.nan)
    out[:, fits] = level, rate / scale, np.sqrt(i0 / np.maximum(i0 * i2 - i1 * i1, 1e-300)) / scale
    return tuple(out)
