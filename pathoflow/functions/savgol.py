"""Savitzky-Golay smoothing by row position (Savitzky and Golay, 1964).

The smoothed value at 0-based position ``i`` of a series of ``n`` rows is the
value at ``i`` of the degree-``p`` least-squares polynomial fitted to the
``w`` rows starting at ``s = min(max(i - (w-1)/2, 0), n - w)``.  Interior rows
use the centred window; the first and last ``(w-1)/2`` rows reuse the first
and last full window instead of padding.  A series shorter than ``w`` has no
smoothed values.

The fit is linear in the inputs, so every output is a dot product of ``w``
inputs with one row of the hat matrix ``H = A pinv(A)`` of the ``w x (p+1)``
Vandermonde matrix ``A``.  ``H`` is tiny (w x w) and computed once; the dot
product runs as a JVM expression over a bounded sliding window.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@lru_cache(maxsize=None)
def hat_matrix(window: int, polyorder: int) -> tuple[tuple[float, ...], ...]:
    """Row ``r`` holds the weights giving the fitted value at window row ``r``."""
    if window < 1 or window % 2 == 0:
        raise ValueError("window must be a positive odd number")
    if polyorder >= window:
        raise ValueError("polyorder must be less than window")
    x = np.arange(window, dtype=float) - (window - 1) / 2.0
    a = np.vander(x, polyorder + 1, increasing=True)
    h = a @ np.linalg.pinv(a)
    return tuple(tuple(float(v) for v in row) for row in h)


def centre_weights(window: int, polyorder: int) -> tuple[float, ...]:
    return hat_matrix(window, polyorder)[(window - 1) // 2]


def smooth_numpy(values, window: int, polyorder: int):
    """Plain NumPy evaluation of the same rule, for checks on small inputs."""
    y = np.asarray(values, dtype=float)
    n = len(y)
    if n < window:
        return [None] * n
    h = np.array(hat_matrix(window, polyorder))
    half = (window - 1) // 2
    out = []
    for i in range(n):
        s = min(max(i - half, 0), n - window)
        out.append(float(h[i - s] @ y[s:s + window]))
    return out


def savgol_column(value: str | Column, partition_by: list, order_by: list,
                  window: int, polyorder: int, position: Column | None = None,
                  length: Column | None = None) -> Column:
    """Savitzky-Golay smoothed ``value`` per partition, ordered by ``order_by``.

    ``value`` must be non-null on every row of the partition (filter nulls
    out first).  The sliding frame holds at most ``2w - 1`` rows, so work per
    row is bounded whatever the series length.  By default the partition is
    the whole series; ``position`` (0-based index in the series) and
    ``length`` (series length) let a partition be one block of a longer
    series, provided it also holds the ``w - 1`` neighbouring rows on each
    side of its own rows.
    """
    v = F.col(value) if isinstance(value, str) else value
    h = hat_matrix(window, polyorder)
    half = (window - 1) // 2
    ordered = Window.partitionBy(*partition_by).orderBy(*order_by)
    frame = ordered.rowsBetween(-(window - 1), window - 1)

    i = position if position is not None else F.row_number().over(ordered) - 1
    n = length if length is not None else F.count(F.lit(1)).over(Window.partitionBy(*partition_by))
    vals = F.collect_list(v.cast("double")).over(frame)
    start = F.greatest(i - (window - 1), F.lit(0))
    s = F.least(F.greatest(i - half, F.lit(0)), n - window)
    weights = F.array(*[F.array(*[F.lit(x) for x in row]) for row in h])
    row_w = F.try_element_at(weights, (i - s + 1).cast("int"))
    offset = (s - start).cast("int")
    dot = F.aggregate(
        F.sequence(F.lit(0), F.lit(window - 1)),
        F.lit(0.0),
        lambda acc, j: acc + F.try_element_at(row_w, j + 1) * F.try_element_at(vals, offset + j + 1))
    return F.when(n >= window, dot)


def savgol_smooth_series(df: DataFrame, keys: list[str], day: str, ties: list,
                         value: str, out: str, window: int, polyorder: int,
                         block: int = 8192) -> DataFrame:
    """Add ``out``: Savitzky-Golay smoothing of ``value`` along each series.

    A series is the rows of one ``keys`` value ordered by ``day`` and then
    ``ties``; ``value`` must be non-null.  No window ever holds a whole
    series, so one site or lab with a large share of all rows is still
    spread over many tasks:

    1. each row's rank within its (series, day) and the day counts give its
       position in the series (a running sum over one row per day);
    2. positions are cut into blocks of ``block`` rows; the ``w - 1`` rows
       at either edge of a block are copied into the neighbouring block;
    3. the smoothing window runs per (series, block) over bounded frames,
       and the copies are dropped again.
    """
    if block < window:
        raise ValueError("block must hold at least one window")
    halo = window - 1
    in_day = Window.partitionBy(*keys, day).orderBy(*ties)
    ranked = df.withColumn("_sg_rank", F.row_number().over(in_day) - 1)
    days = ranked.groupBy(*keys, day).agg(F.count(F.lit(1)).alias("_sg_count"))
    before = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = (days.withColumn("_sg_start", F.coalesce(F.sum("_sg_count").over(before), F.lit(0)))
            .withColumn("_sg_length", F.sum("_sg_count").over(Window.partitionBy(*keys)))
            .drop("_sg_count"))
    placed = (ranked.join(days, [*keys, day])
              .withColumn("_sg_pos", F.col("_sg_start") + F.col("_sg_rank"))
              .drop("_sg_start", "_sg_rank"))
    home = F.floor(F.col("_sg_pos") / block)
    within = F.col("_sg_pos") - home * block
    copies = F.array(
        F.struct(home.alias("b"), F.lit(False).alias("halo")),
        F.when(within >= block - halo, F.struct((home + 1).alias("b"), F.lit(True).alias("halo"))),
        F.when(within < halo, F.struct((home - 1).alias("b"), F.lit(True).alias("halo"))))
    spread = (placed.withColumn("_sg_copy", F.explode(F.filter(copies, lambda c: c.isNotNull())))
              .withColumn("_sg_block", F.col("_sg_copy.b"))
              .withColumn("_sg_halo", F.col("_sg_copy.halo"))
              .drop("_sg_copy"))
    smoothed = spread.withColumn(out, savgol_column(
        value, [*keys, "_sg_block"], ["_sg_pos"], window, polyorder,
        position=F.col("_sg_pos"), length=F.col("_sg_length")))
    return smoothed.filter(~F.col("_sg_halo")).drop("_sg_block", "_sg_halo", "_sg_pos",
                                                     "_sg_length")
