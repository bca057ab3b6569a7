"""Spatial scan statistic: circles of places with more cases than expected."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

# Ship this module's code with the tasks, so Python workers need only NumPy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def circles(x: np.ndarray, y: np.ndarray, usual: np.ndarray, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each place, its neighbours by distance and the numbers of them that make a circle.

    Neighbours at the same distance enter together.  A circle holds at most
    half of all usual cases.
    """
    by_x, reach = np.argsort(x, kind="stable"), radius + 1e-9
    for px, py in zip(x, y):
        near = by_x[np.searchsorted(x, px - reach, "left", by_x):np.searchsorted(x, px + reach, "right", by_x)]
        away = np.round(np.hypot(x[near] - px, y[near] - py), 9)
        order = np.argsort(away, kind="stable")[:np.count_nonzero(away <= radius)]
        members, away = near[order], away[order]
        complete = np.append(away[1:] > away[:-1], True)
        small = 2 * np.cumsum(usual[members]) <= usual.sum()
        sizes = np.flatnonzero(complete & small) + 1
        if len(sizes):
            yield members[:sizes[-1]], sizes


def excess(cases: np.ndarray, expected: np.ndarray, total: float) -> np.ndarray:
    """Log likelihood ratio of more cases inside than expected; 0 where there are not more."""
    rest = np.maximum(total - cases, 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        outside = np.where(rest > 0, rest * np.log(rest / (total - expected)), 0)
        return np.where(cases > expected, cases * np.log(cases / expected) + outside, 0)


def best_clusters(x, y, usual, recent, radius: float) -> list[tuple[np.ndarray, float, float, float]]:
    """(members, cases, expected, score) of the best circle, then of the best without its places, and so on."""
    total, share, found = recent.sum(), usual / usual.sum(), []
    for members, sizes in circles(x, y, usual, radius):
        cases, expected = np.cumsum(recent[members])[sizes - 1], total * np.cumsum(share[members])[sizes - 1]
        scores = excess(cases, expected, total)
        found += [(members[:sizes[i]], cases[i], expected[i], scores[i]) for i in np.flatnonzero(scores > 0)]
    taken, chosen = np.zeros(len(x), bool), []
    for circle in sorted(found, key=lambda c: (-c[3], len(c[0]))):
        if not taken[circle[0]].any():
            taken[circle[0]] = True
            chosen.append(circle)
    return chosen


def chance_scores(x, y, usual, total: int, radius: float, draws: int, seed) -> np.ndarray:
    """Best score of any circle in each of ``draws`` maps where ``total`` cases fall by chance alone."""
    share = usual / usual.sum()
    drawn = np.random.default_rng(seed).multinomial(total, share, size=draws)
    best = np.zeros(draws)
    for members, sizes in circles(x, y, usual, radius):
        cases = np.cumsum(drawn[:, members], axis=1)[:, sizes - 1]
        best = np.maximum(best, excess(cases, total * np.cumsum(share[members])[sizes - 1], total).max(axis=1))
    return best
