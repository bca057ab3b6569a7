"""Least-squares fit of the five-component logistic growth mixture.

Parameters are non-negative and span many orders of magnitude (starting
values from 1e-11 to 0.1), so the fit runs Levenberg-Marquardt on their
logarithms.  The covariance is ``pinv(J'J) * RSS / (n - p)`` with ``J`` the
Jacobian in the original parameters; sigma is the root of its diagonal.
One series is fitted per call, inside ``applyInPandas`` grouped by lab.

A series can leave a component without any effect; its parameters then drift
towards zero or infinity.  They stop at ``MOST_LOG``, where the squares that
the covariance needs are still finite numbers.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


#: Largest size of a parameter's natural logarithm.
MOST_LOG = 300.0


def _logistic(t, x0, r):
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        return 1.0 / (1.0 + (1.0 / x0 - 1.0) * np.exp(-r * t))


def mixture(t, p):
    """L1 - L2 + L3 - L4 + L5(t - 50) for p = (x0_1, r_1, ..., x0_5, r_5)."""
    return (_logistic(t, p[0], p[1]) - _logistic(t, p[2], p[3]) + _logistic(t, p[4], p[5])
            - _logistic(t, p[6], p[7]) + _logistic(t - 50.0, p[8], p[9]))


def _jacobian_log(t, q, step=1e-6):
    cols = []
    for i in range(len(q)):
        hi, lo = q.copy(), q.copy()
        hi[i] += step
        lo[i] -= step
        cols.append((mixture(t, np.exp(hi)) - mixture(t, np.exp(lo))) / (2 * step))
    return np.stack(cols, axis=1)


def fit_mixture(t, y, start, max_iter: int = 400, tol: float = 1e-12):
    """Return (theta, sigma, converged, rss) for one series.

    sigma is infinite if the series gives no finite covariance.
    """
    t = np.asarray(t, float)
    y = np.asarray(y, float)
    q = np.log(np.asarray(start, float))
    lam = 1e-3
    resid = mixture(t, np.exp(q)) - y
    rss = float(resid @ resid)
    converged = False
    for _ in range(max_iter):
        jac = _jacobian_log(t, q)
        jtj = jac.T @ jac
        if not np.all(np.isfinite(jtj)):
            break
        grad = jac.T @ resid
        step = np.linalg.lstsq(jtj + lam * np.diag(np.diag(jtj) + 1e-12), -grad, rcond=None)[0]
        trial = np.clip(q + step, -MOST_LOG, MOST_LOG)
        r_new = mixture(t, np.exp(trial)) - y
        rss_new = float(r_new @ r_new)
        if np.isfinite(rss_new) and rss_new < rss:
            improvement = rss - rss_new
            q, resid, rss = trial, r_new, rss_new
            lam = max(lam / 10.0, 1e-12)
            if improvement <= tol * max(rss, 1e-300):
                converged = True
                break
        else:
            lam *= 10.0
            if lam > 1e12:
                converged = True
                break
    theta = np.exp(q)
    jac_p = _jacobian_log(t, q) / theta
    dof = max(len(t) - len(theta), 1)
    information = jac_p.T @ jac_p
    if not np.all(np.isfinite(information)):
        return theta, np.full(len(theta), np.inf), converged, rss
    cov = np.linalg.pinv(information) * rss / dof
    sigma = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    return theta, sigma, converged, rss


def fit_groups(start):
    """applyInPandas function: one lab's (ndays, percent_filter) rows in, one row out."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pdf.dropna(subset=["percent_filter"]).sort_values("ndays")
        lab = pdf["lab"].iloc[0]
        if len(rows) <= len(start):
            return pd.DataFrame({"lab": [lab], "theta": [None], "sigma": [None],
                                 "converged": [False], "rss": [None], "days": [len(rows)]})
        theta, sigma, ok, rss = fit_mixture(rows["ndays"].to_numpy(float),
                                            rows["percent_filter"].to_numpy(float), start)
        return pd.DataFrame({"lab": [lab], "theta": [theta.tolist()], "sigma": [sigma.tolist()],
                             "converged": [bool(ok)], "rss": [rss], "days": [len(rows)]})
    return fit


FIT_SCHEMA = ("lab string, theta array<double>, sigma array<double>, converged boolean, "
              "rss double, days long")
