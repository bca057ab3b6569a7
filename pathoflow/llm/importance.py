"""Resampling documents towards a target distribution by importance weights.

Word n-grams are hashed into buckets.  A bucket's gain is the log ratio of its
share in the target texts to its share in all documents; a document's weight
is the sum of gains over its features.  Adding Gumbel noise to the weights and
taking the highest scores draws documents without replacement in proportion
to their importance.  The draw's order comes from a distributed radix sort.
"""

from __future__ import annotations

import math
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathoflow.llm.radix_sort import radix_rank
from pathoflow.llm.words import text_bytes

BUCKETS = 10_000
#: Words of the longest feature.
LONGEST = 3
#: Features hashed before they are counted.
AT_ONCE = 1_000_000

#: Digits, lower-case a-z and everything beyond ASCII stay; other bytes separate words.
_WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text with A-Z lower-cased."""
    return text.lower().translate(_WORD_BYTES).split()


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """Buckets of all runs of 1 to ``LONGEST`` consecutive words, joined by one space."""
    spaced = [b" " + word for word in words]
    hashes = runs = list(map(crc32, words))
    for more in range(1, LONGEST):
        runs = list(map(crc32, islice(spaced, more, None), runs))
        hashes = hashes + runs
    return np.array(hashes, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features in each bucket over the ``text`` column, summed in Spark."""
    def run(batches):
        counts, held, size = np.zeros(BUCKETS, np.int64), [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(feature_buckets(words_of(text.as_py())))
                size += len(held[-1])
                if size > AT_ONCE:
                    counts += np.bincount(np.concatenate(held), minlength=BUCKETS)
                    held, size = [], 0
        if held:
            counts += np.bincount(np.concatenate(held), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    sums = (texts.select(text_bytes()).mapInArrow(run, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(BUCKETS, np.int64)
    counts[sums["bucket"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the smoothed log ratio of target to source share per bucket, rounded down."""
    all_source, all_target = (float(counts.sum() + BUCKETS) for counts in (source, target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every whole text."""
    def run(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = words_of(text.as_py())
                buckets = feature_buckets(words)
                rows.append((len(words), len(buckets), int(gains[buckets].sum())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, np.array(rows, np.int64).reshape(-1, 3).T)],
                names=["doc_id", "n_words", "n_features", "weight"])

    return (docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
            .mapInArrow(run, "doc_id long, n_words long, n_features long, weight long"))


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int, least_words: int = 20) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, as if from ``target``.

    Both tables have a ``text`` column; a null text has no words.  Returns
    (doc_id, n_features, weight, score, rank) of every document.  ``rank``
    counts the drawn ones from 1 by descending score, ties by ascending
    doc_id, and is null for the others.  The noise in a score comes from the
    seed and the doc_id alone, so a repeated draw is the same.  Repeated rows
    take part each; a missing doc_id ranks after others of the same score;
    other columns are ignored; an empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = weigh(docs, gains).withColumn("score", F.col("weight") + noise).checkpoint()

    eligible = scored.where(F.col("n_words") >= least_words)
    n, highest = eligible.agg(F.count(F.lit(1)), F.max("score")).first()
    # Flipping the sign bit makes the order of signed ids that of unsigned numbers.
    id_key = F.coalesce(F.col("doc_id").bitwiseXOR(F.lit(-1 << 63)), F.lit(-1).cast("long"))
    keyed = eligible.withColumns({"score_key": F.lit(highest or 0) - F.col("score"), "id_key": id_key})
    drawn = F.when(F.col("rank") <= n * percent // 100, F.col("rank"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return (radix_rank(keyed, ["score_key", "id_key"]).select(*columns, drawn.alias("rank"))
            .unionByName(scored.where(F.col("n_words") < least_words).select(*columns), allowMissingColumns=True))
