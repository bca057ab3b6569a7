"""Simplified outlines: fewer points, none of them moved."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

POINT = re.compile(r"\[[^\[\]]*\]")
RING = re.compile(r"\[\s*\[[^\[\]]*\](?:\s*,\s*\[[^\[\]]*\])*\s*\]")


def _distances(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Distance of every point to the segment from ``start`` to ``end``."""
    along = end - start
    length = along @ along
    at = np.clip((points - start) @ along / length, 0, 1) if length else np.zeros(len(points))
    return np.hypot(*(points - start - at[:, None] * along).T)


def kept_points(points: np.ndarray, tolerance: float) -> np.ndarray:
    """Which points of a ring stay (Ramer-Douglas-Peucker); all of them if fewer than four would."""
    keep = np.zeros(len(points), bool)
    keep[[0, -1]] = True
    spans = [(0, len(points) - 1)]
    while spans:
        first, last = spans.pop()
        if last - first < 2:
            continue
        away = _distances(points[first + 1:last], points[first], points[last])
        farthest = int(np.argmax(away))
        if away[farthest] > tolerance:
            middle = first + 1 + farthest
            keep[middle] = True
            spans += [(first, middle), (middle, last)]
    return keep if keep.sum() >= 4 else np.ones(len(points), bool)


def simplify(geometry: str, tolerance: float) -> tuple[str, int]:
    """GeoJSON text with points dropped from its rings, and the number of points left."""
    left = 0

    def ring(found: re.Match) -> str:
        nonlocal left
        text, points = found[0], list(POINT.finditer(found[0], 1))
        keep = kept_points(np.array([[float(x) for x in p[0][1:-1].split(",")[:2]] for p in points]), tolerance)
        left += int(keep.sum())
        # A dropped point goes with the comma and white space before it; the first and last point stay.
        after_first = [text[last.end():point.end()] for last, point, k in zip(points, points[1:], keep[1:]) if k]
        return "".join([text[:points[0].end()], *after_first, text[points[-1].end():]])

    return RING.sub(ring, geometry), left


def simplified(geometry: str, tolerance: float) -> F.Column:
    """Column (geometry, points) with the outlines in column ``geometry`` simplified."""
    @F.pandas_udf("geometry string, points int")
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([simplify(t, tolerance) for t in texts], columns=["geometry", "points"])

    return run(geometry)
