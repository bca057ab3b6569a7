"""Word splitting and corpus word counts shared by the text operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct words a counting task holds before it hands them on.
HELD_WORDS = 400_000


def folded_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return text.lower().split()


def text_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def count_words(texts: DataFrame, split: Callable[[bytes], list[bytes]]) -> DataFrame:
    """(word, n) over the first column of ``texts``, which holds UTF-8 bytes.

    Tasks add up their own words first, so a frequent word crosses the
    shuffle once per task and not once per occurrence.
    """
    def count(batches):
        def rows():
            return pa.RecordBatch.from_arrays(
                [pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
                names=["word", "n"])

        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(split(text.as_py()))
                if len(held) > HELD_WORDS:
                    yield rows()
                    held = Counter()
        yield rows()

    return (texts.mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def frequent_words(counts: DataFrame, share: float) -> tuple[dict[bytes, int], int, int]:
    """Words that make up at least ``share`` of all occurrences, with their counts.

    No more than ``1 / share`` words can reach that share, whatever the size
    of the corpus; this bounds what the caller may broadcast.  Also returns
    the number of occurrences and of distinct words.
    """
    counts = counts.persist(StorageLevel.DISK_ONLY)
    try:
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        rows = counts.where(F.col("n") >= max(1.0, total * share)).collect()
    finally:
        counts.unpersist()
    return {bytes(w): n for w, n in sorted(rows, key=lambda r: (-r[1], r[0]))}, total, distinct
