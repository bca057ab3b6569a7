"""Keyed time-series operators.

Each operator takes a long-form DataFrame, the series key columns and the
order column, so one call repairs every ZIP, site or lab at once.  Windows
are always partitioned by the series key: a series is bounded by the calendar
span (one row per day or sample), never by the size of the raw tables, which
are aggregated to that grain first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH = "1970-01-01"


def day_number(day: str | Column) -> Column:
    """Days since 1970-01-01, so range frames can count calendar days."""
    d = F.col(day) if isinstance(day, str) else day
    return F.datediff(d, F.lit(EPOCH).cast("date"))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_seconds(t) / F.lit(86400)).cast("int")
    return F.date_add(F.lit(EPOCH).cast("date"), days)


def incident(df: DataFrame, keys: list[str], order: str, total: str, out: str,
             first: str = "value") -> DataFrame:
    """Cumulative totals to incident counts: difference from the previous row,
    negatives set to 0.  ``first='value'`` keeps the first total as the first
    difference; ``first='zero'`` makes it 0."""
    if first not in ("value", "zero"):
        raise ValueError("first must be 'value' or 'zero'")
    w = Window.partitionBy(*keys).orderBy(order)
    prev = F.lag(total).over(w)
    diff = F.col(total) - prev
    first_value = F.col(total) if first == "value" else F.lit(0.0)
    return df.withColumn(
        out, F.when(prev.isNull(), first_value.cast("double"))
        .otherwise(F.when(diff < 0, F.lit(0.0)).otherwise(diff.cast("double"))))


def running_max(df: DataFrame, keys: list[str], order: str, value: str, out: str) -> DataFrame:
    """Running maximum with missing values counted as 0; never decreases."""
    w = (Window.partitionBy(*keys).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.max(F.coalesce(F.col(value).cast("double"), F.lit(0.0))).over(w))


def running_sum_masked(df: DataFrame, keys: list[str], order: str, value: str,
                       out: str) -> DataFrame:
    """Running sum of the non-null values, left null on rows whose value is null."""
    w = (Window.partitionBy(*keys).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.when(F.col(value).isNotNull(), F.sum(value).over(w)))


def densify(df: DataFrame, keys: list[str], day: str, after: Column | None = None) -> DataFrame:
    """Add the days missing between the rows of each key, with all other columns null.

    Every row is followed by the days up to the next one, so the table is read
    once.  With ``after``, only rows for which it holds are followed by days.
    Rows without a day are dropped.
    """
    w = Window.partitionBy(*keys).orderBy(day)
    missing = F.coalesce(F.datediff(F.lead(day).over(w), F.col(day)) - 1, F.lit(0))
    if after is not None:
        missing = F.when(after, missing).otherwise(0)
    rows = (df.filter(F.col(day).isNotNull()).withColumn("_missing", F.greatest(missing, F.lit(0)))
            .withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.col("_missing")))))
    return rows.select(*keys, F.date_add(day, F.col("_ahead")).alias(day),
                       *[F.when(F.col("_ahead") == 0, F.col(c)).alias(c)
                         for c in df.columns if c not in (*keys, day)])


def forward_max(df: DataFrame, keys: list[str], day: str, value: str, out: str,
                days: int = 7, divisor: float = 1.0) -> DataFrame:
    """Largest ``value`` dated from this day to ``days - 1`` days later, divided by ``divisor``."""
    w = (Window.partitionBy(*keys).orderBy(day_number(day))
         .rangeBetween(0, days - 1))
    return df.withColumn(out, F.max(value).over(w) / F.lit(divisor))


def share_of(df: DataFrame, group: list[str], value: str, out: str,
             scale: float = 1.0) -> DataFrame:
    """``value`` divided by its group's sum (times ``scale``); null when the sum is 0."""
    total = F.sum(value).over(Window.partitionBy(*group))
    return df.withColumn(out, F.try_divide(F.col(value).cast("double") * F.lit(scale),
                                           total.cast("double")))
