"""Quantiles of the gamma distribution, which Spark lacks."""

from __future__ import annotations

import sys
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship this module's code with the UDF, so Python workers need only NumPy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Log density, relative to the mode, below which a tail no longer counts.
_NEGLIGIBLE = 40.0
_NEWTON_STEPS = 10


def _mass(shape: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Signed integral from 0 to ``end`` of the density of y = log(x / shape), scaled to 1 at its mode 0."""
    nodes, weights = np.polynomial.legendre.leggauss(64)
    y = end[:, None] * (nodes + 1) / 2
    return end / 2 * (np.exp(shape[:, None] * (y - np.expm1(y))) @ weights)


def gamma_quantile(probability: float, shape) -> np.ndarray:
    """Quantile of the gamma distribution with rate 1, elementwise over shapes of at least 1.

    The distribution function is integrated numerically on a log scale, where
    the density has one smooth peak whatever the shape, and inverted by Newton
    steps from the Wilson-Hilferty approximation.
    """
    a = np.atleast_1d(np.asarray(shape, float))
    cut = _NEGLIGIBLE / a
    below = -_mass(a, -cut - np.sqrt(2 * cut))
    total = below + _mass(a, np.sqrt(2 * cut))
    root = 1 - 1 / (9 * a) + NormalDist().inv_cdf(probability) / (3 * np.sqrt(a))
    y = 3 * np.log(np.maximum(root, 0.05))
    for _ in range(_NEWTON_STEPS):
        y = y - (below + _mass(a, y) - probability * total) / np.exp(a * (y - np.expm1(y)))
    return a * np.exp(y)


def gamma_interval(shape: str | Column, lower: float = 0.025, upper: float = 0.975) -> Column:
    """Column (lower, upper) with two quantiles of the gamma distribution with rate 1."""
    @F.pandas_udf("lower double, upper double")
    def run(shapes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"lower": gamma_quantile(lower, shapes), "upper": gamma_quantile(upper, shapes)})

    return run(shape)
