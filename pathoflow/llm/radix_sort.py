"""Ranks of all rows of a table by a distributed radix sort.

The composite key is cut into digits.  From the lowest digit to the highest,
every pass is a stable counting sort: rows are counted by digit and block,
running totals over these counts say where each block's rows of a digit start,
and a row's place among them completes its destination.  A block holds a fixed
number of places, so no value of a digit, however frequent, gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most bits of a digit; a pass holds the totals of all its digit's values in one task.
DIGIT_BITS = 16
#: Places of a block.
BLOCK = 1 << 20


def _digits(rows: DataFrame, keys: list[str]) -> list[tuple[str, int, int]]:
    """(key, shift, mask) of every digit in which rows differ, lowest first."""
    spans = rows.agg(*(F.bit_or(k).bitwiseXOR(F.bit_and(k)).alias(k) for k in keys)).first()
    digits = []
    for key in reversed(keys):
        differ = (spans[key] or 0) & (1 << 64) - 1
        low, bits = (differ & -differ).bit_length() - 1, differ.bit_length()
        passes = -(-(bits - low) // DIGIT_BITS) if differ else 0
        for i in range(passes):
            start, end = (low + (bits - low) * j // passes for j in (i, i + 1))
            digits.append((key, start, (1 << end - start) - 1))
    return digits


def radix_rank(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``rank``, from 1, in ascending order of ``keys``, most significant first.

    Keys are long columns without nulls, compared as unsigned numbers.  Rows
    equal in all keys get different ranks.  Every pass is written to the
    checkpoint folder, from which lost tasks recover.
    """
    columns = rows.columns
    rows = (rows.withColumn("_block", F.spark_partition_id().cast("long"))
            .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    digits = _digits(rows, keys)
    for key, shift, mask in digits or [(keys[0], 0, 0)]:
        digit = F.shiftrightunsigned(key, shift).bitwiseAND(F.lit(mask).cast("long"))
        rows = _counting_pass(rows.withColumn("_digit", digit)).checkpoint()
    return rows.select(*columns, (F.col("_place") + 1).alias("rank"))


def _counting_pass(rows: DataFrame) -> DataFrame:
    """Move every row to its place in the stable order of ``_digit``."""
    counts = rows.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("n"))
    lower = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    digit_starts = (counts.groupBy("_digit").agg(F.sum("n").alias("n"))
                    .select("_digit", F.coalesce(F.sum("n").over(lower), zero).alias("digit_start")))
    starts = (counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), zero))
              .join(digit_starts, "_digit")
              .select("_digit", "_block", (F.col("digit_start") + F.col("before")).alias("start")))
    among = F.row_number().over(Window.partitionBy("_block", "_digit").orderBy("_place"))
    return (rows.withColumn("_among", among).join(starts, ["_block", "_digit"])
            .withColumn("_place", F.col("start") + F.col("_among") - 1)
            .withColumn("_block", F.floor(F.col("_place") / BLOCK))
            .drop("_digit", "_among", "start"))
