"""Text quality by perplexity under a language model of trusted text.

An interpolated modified Kneser-Ney trigram model is trained on a bounded
sample of trusted documents in each language.  N-gram counts, continuation
counts and discounts are grouped and joined by Spark; the finished tables are
sorted by n-gram and looked up in the scoring tasks.  A document is kept if
its perplexity is usual for trusted text of its language.

A few insults hardly move the perplexity of a long text.  Its words are
therefore also compared one by one with a model of toxic text, and a document
is rejected if one of them is more typical of toxic text than is usual.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathoflow.llm.words import count_words, folded_words, text_bytes

#: Documents of each language that a model learns from; bounds the model's size.
TRAINING_DOCS = 500
#: A word number takes 21 bits of an n-gram's key.
BITS = 21
UNKNOWN, START, END = 0, 1, 2
FIRST_WORD = 3
#: Fewer trusted documents than this do not set a threshold for their language.
LEAST_TRUSTED = 50
#: Labelled documents of a language are ranked in this many parts first.
PARTS = 64


def _numbers(text: bytes, vocabulary: dict[bytes, int]) -> np.ndarray:
    words = folded_words(text)
    inner = np.fromiter(map(vocabulary.get, words, repeat(UNKNOWN)), np.int64, len(words))
    return np.concatenate([[START, START], inner, [END]])


def _trigrams(numbers: np.ndarray) -> np.ndarray:
    return numbers[:-2] << 2 * BITS | numbers[1:-1] << BITS | numbers[2:]


def _discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts for counts of one, two, and three or more."""
    n = dict(counts.where("n <= 4").groupBy("n").count().collect())
    n1, n2, n3, n4 = (max(n.get(i, 0), 1) for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.05), i) for i, d in
            ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]


def _interpolated(counts: DataFrame, context: Column) -> tuple[DataFrame, DataFrame]:
    """(key, p) with the discounted share of each n-gram in its context, and (key, p)
    with the share that each context leaves to shorter n-grams."""
    d1, d2, d3 = _discounts(counts)
    discount = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
    counts = counts.select("key", context.alias("context"), "n", discount.alias("discount"))
    contexts = counts.groupBy("context").agg(F.sum("n").alias("total"), F.sum("discount").alias("left"))
    grams = counts.join(contexts, "context").select("key", ((F.col("n") - F.col("discount")) / F.col("total")).alias("p"))
    return grams, contexts.select(F.col("context").alias("key"), (F.col("left") / F.col("total")).alias("p"))


def _table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and their values, with a last key that no n-gram has."""
    found = rows.toArrow()
    keys, p = found.column("key").to_numpy(), found.column("p").to_numpy()
    order = np.argsort(keys)
    return (np.append(keys[order], np.iinfo(np.int64).max),
            np.append(p[order], 0.0).astype(np.float32))


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, otherwise: float) -> np.ndarray:
    known, p = table
    at = np.searchsorted(known, keys)
    return np.where(known[at] == keys, p[at], np.float32(otherwise))


class TrigramModel:
    """Interpolated probabilities; unknown words share the unknown word's probability."""

    def __init__(self, unseen: int, tables: list):
        self.unseen, self.tables = unseen, tables

    def log10(self, words: np.ndarray) -> np.ndarray:
        """Log10 probability of each token of a numbered text, the end included."""
        grams3, left3, grams2, left2, grams1 = self.tables
        keys = _trigrams(words)
        pairs = keys & ((1 << 2 * BITS) - 1)
        p = grams1[words[2:]]
        p = _look_up(grams2, pairs, 0.0) + _look_up(left2, words[1:-1], 1.0) * p
        p = _look_up(grams3, keys, 0.0) + _look_up(left3, keys >> BITS, 1.0) * p
        return np.log10(p) - np.where(words[2:] == UNKNOWN, np.log10(self.unseen), 0.0)


def number_words(texts: DataFrame) -> tuple[dict[bytes, int], int]:
    """Numbers of the words that occur repeatedly in ``texts``, and how many others there are.

    If there were more than an n-gram's key can tell apart, the rarest would count as unknown.
    """
    counts = count_words(texts, folded_words).collect()
    repeated = sorted((-r["n"], bytes(r["word"])) for r in counts if r["n"] > 1)
    words = sorted(word for _, word in repeated[:(1 << BITS) - FIRST_WORD])
    return {w: i + FIRST_WORD for i, w in enumerate(words)}, max(1, len(counts) - len(words))


def _count_ngrams(texts: DataFrame, vocabulary: dict[bytes, int]) -> tuple[DataFrame, DataFrame]:
    """(key, n) of all trigrams, and of all bigrams with the number of their contexts."""
    known = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        for batch in batches:
            for text in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(_trigrams(_numbers(text.as_py(), known.value)))],
                                                 names=["key"])

    pair = F.col("key").bitwiseAND((1 << 2 * BITS) - 1)
    trigrams = texts.mapInArrow(run, "key long").groupBy("key").agg(F.count("*").alias("n")).checkpoint()
    # In how many contexts an n-gram occurs counts for the shorter orders, not how often.
    return trigrams, trigrams.groupBy(pair.alias("key")).agg(F.count("*").alias("n")).checkpoint()


def _word_probabilities(bigrams: DataFrame, unseen: np.ndarray) -> np.ndarray:
    """Probability of each word by the number of its contexts; ``unseen`` is added to that."""
    last = F.col("key").bitwiseAND((1 << BITS) - 1)
    single = unseen.astype(np.float64)
    for key, n in bigrams.groupBy(last.alias("key")).count().collect():
        single[key] += n
    single[START] = 0
    return single / single.sum()


def train(texts: DataFrame, vocabulary: dict[bytes, int], unseen: int) -> TrigramModel:
    """Fit the model to ``texts`` (text as UTF-8 bytes), a bounded set of trusted documents."""
    trigrams, bigrams = _count_ngrams(texts, vocabulary)
    grams3, left3 = _interpolated(trigrams, F.shiftright("key", BITS))
    grams2, left2 = _interpolated(bigrams, F.shiftright("key", BITS))
    single = _word_probabilities(bigrams, np.full(len(vocabulary) + FIRST_WORD, 0.5))
    return TrigramModel(unseen, [_table(grams3), _table(left3), _table(grams2), _table(left2), single])


def toxic_words(texts: DataFrame, vocabulary: dict[bytes, int], general: TrigramModel) -> np.ndarray:
    """Log10 of how much likelier each word is in ``texts``, a bounded set of toxic documents.

    As in a Kneser-Ney model, contexts count and not occurrences, so that a
    phrase repeated in one document weighs little.  Words that the texts lack
    are as likely as in the ``general`` model.
    """
    _, bigrams = _count_ngrams(texts, vocabulary)
    usual = general.tables[-1]
    single = _word_probabilities(bigrams, usual * len(vocabulary) / 2)
    return np.log10(np.maximum(single, 1e-30) / np.maximum(usual, 1e-30))


def training_sample(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id) of up to ``TRAINING_DOCS`` labelled documents in each language, half at most."""
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    # The first documents of a language are among the first of its parts; only those meet in one task.
    part = F.pmod(F.xxhash64(F.col("doc_id") + 1), F.lit(PARTS))
    first = (docs.select("doc_id", "lang").join(labelled, "doc_id")
             .withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
             .where(F.col("place") < 2 * TRAINING_DOCS))
    return (first.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where((F.col("place") % 2 == 1) & (F.col("place") < 2 * TRAINING_DOCS)).select("doc_id").distinct().checkpoint())


def judge(docs: DataFrame, trusted: DataFrame, toxic: DataFrame | None = None, quantile: float = 0.995) -> DataFrame:
    """(doc_id, lang, n_tokens, perplexity, toxicity, kept) of every whole text.

    ``trusted`` (doc_id) names documents of known good quality.  Up to
    ``TRAINING_DOCS`` of them in each language, half at most, train the model; the
    others' perplexities give each language's threshold at ``quantile``.  Languages
    with too few of them take the threshold of all trusted text, and without
    any trusted text all documents are kept.  ``toxic`` (doc_id) names documents
    that insult; as many of them at most are learned from.  ``toxicity`` is by how many
    powers of ten the text's most toxic word is likelier there than in trusted text,
    with thresholds from the same trusted documents; without toxic documents it
    is zero.  Null languages are a language of their own, null texts are empty,
    repeated rows count each, other columns are ignored, and an empty table
    gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("lang"),
                       text_bytes().alias("text"))
    trusted = trusted.select(F.col("doc_id").cast("long")).distinct()
    chosen = training_sample(docs, trusted)
    good = docs.join(F.broadcast(chosen), "doc_id").select("text")
    insulting = chosen.limit(0) if toxic is None else training_sample(
        docs, toxic.select(F.col("doc_id").cast("long")).distinct())
    bad = docs.join(F.broadcast(insulting), "doc_id").select("text")
    vocabulary, unseen = number_words(good.unionAll(bad))
    general = train(good, vocabulary, unseen)
    toxicity = toxic_words(bad, vocabulary, general) if insulting.count() else np.zeros(len(vocabulary) + FIRST_WORD)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, general, toxicity))

    def run(batches):
        vocabulary, general, toxicity = shared.value
        for batch in batches:
            sizes, perplexities, toxicities = [], [], []
            for text in batch.column(2):
                words = _numbers(text.as_py(), vocabulary)
                p = general.log10(words)
                sizes.append(len(p))
                perplexities.append(10 ** min(-float(p.sum()) / len(p), 300.0))
                toxicities.append(float(toxicity[words[2:]].max()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                 pa.array(perplexities, pa.float64()), pa.array(toxicities, pa.float64())],
                names=["doc_id", "lang", "n_tokens", "perplexity", "toxicity"])

    scored = docs.mapInArrow(run, "doc_id long, lang string, n_tokens long, perplexity double, toxicity double").checkpoint()
    held = scored.join(trusted, "doc_id").join(F.broadcast(chosen), "doc_id", "left_anti")
    scores = ["perplexity", "toxicity"]
    usual = {s: F.percentile_approx(s, quantile, 10_000) for s in scores}
    limits = (held.groupBy("lang").agg(*[usual[s].alias(f"own_{s}") for s in scores], F.count("*").alias("n"))
              .where(F.col("n") >= LEAST_TRUSTED))
    overall = held.agg(*[usual[s].alias(f"overall_{s}") for s in scores])
    below = [F.col(s) <= F.coalesce(f"own_{s}", f"overall_{s}", F.lit(float("inf"))) for s in scores]
    # One row for each language with enough trusted documents; a join by shuffle would gather a language in one task.
    return (scored.join(F.broadcast(overall)).join(F.broadcast(limits), "lang", "left")
            .select("doc_id", "lang", "n_tokens", *scores, (below[0] & below[1]).alias("kept")))
