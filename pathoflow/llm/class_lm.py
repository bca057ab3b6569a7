"""Language-model scores from a class-based bigram model (Brown classes).

Words are assigned to classes by exchange: each word moves to the class that
best explains the classes before and after it, until few words move.  A text's
probability is that of its class transitions times that of each word within
its class.  Counting, joining and scoring run over all documents; only
tables bounded by the frequent vocabulary reach the caller.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathoflow.llm.words import count_words, folded_words, frequent_words, text_bytes

#: The token after every text's last word; no word contains it.
END = b"\n"
#: Words above this share of all tokens are looked up in tasks, the others by a join.
KNOWN_SHARE = 2.0 ** -19
#: Words above this share are assigned to classes by exchange; at most 64,000 can be.
CLUSTERED_SHARE = 1 / 64_000
CLASSES = 32
ROUNDS = 5
#: Classes of the words too rare for exchange, by shape; the end has a class of its own.
SHAPES = 4
ALL_CLASSES = CLASSES + SHAPES + 1
PUNCTUATION = b".,;:!?"
#: Weight of a class's overall frequency among the transitions from each class.
SMOOTHING = 10.0


def tokens_of(text: bytes) -> list[bytes]:
    return folded_words(text) + [END]


def shape(word: bytes) -> int:
    """Whether a word ends in punctuation, and whether it is plain ASCII."""
    return (word[-1:] in PUNCTUATION) + 2 * (not word.isascii())


def _shape_column(word: Column) -> Column:
    last = F.substring(word.cast("string"), -1, 1).isin(*[chr(c) for c in PUNCTUATION])
    return last.cast("int") + 2 * (F.octet_length(word) > F.length(word.cast("string"))).cast("int")


def word_hash(word: bytes) -> int:
    """Spark's xxhash64 of a binary value."""
    import xxhash

    value = xxhash.xxh64_intdigest(word, 42)
    return value - (1 << 64) * (value >> 63)


def _encode(docs: DataFrame, words: dict[bytes, int], clustered: int) -> DataFrame:
    """One row per text: class-relevant token numbers, sums over known words, hashes of others.

    Token numbers below ``clustered`` are words; then follow the shapes and the end.
    """
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast((
        {w: i for i, w in enumerate(words)}, np.log10(np.array(list(words.values())) + 0.5),
        np.array([clustered + (SHAPES if w == END else shape(w)) if i >= clustered or w == END else i
                  for i, w in enumerate(words)], np.int64)))

    def run(batches):
        numbers, logs, symbols = known.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows = []
                for text in part.column(2):
                    tokens = tokens_of(text.as_py())
                    ids = np.fromiter(map(numbers.get, tokens, repeat(-1)), np.int64, len(tokens))
                    rare = [tokens[i] for i in np.flatnonzero(ids < 0)]
                    line = symbols[ids] if len(symbols) else np.zeros(len(ids), np.int64)
                    line[ids < 0] = [clustered + (SHAPES if w == END else shape(w)) for w in rare]
                    found = ids[ids >= 0]
                    tail = found[symbols[found] >= clustered] if len(found) else found
                    rows.append((len(tokens), line.astype(np.uint16).tobytes(), float(logs[found].sum()),
                                 float(logs[tail].sum()), len(found), [word_hash(w) for w in rare]))
                columns = list(zip(*rows))
                kinds = [pa.int64(), pa.binary(), pa.float64(), pa.float64(), pa.int64(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                    names=["doc_id", "train", "n_tokens", "line", "known_log", "tail_log", "n_known", "rare"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("train", F.lit(False)).alias("train"),
                        text_bytes().alias("text"))
            .mapInArrow(run, "doc_id long, train boolean, n_tokens long, line binary, known_log double, "
                             "tail_log double, n_known long, rare array<long>")
            .withColumn("row", F.monotonically_increasing_id()))


def _neighbour_counts(lines: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each symbol follows and precedes each class: (symbols, 2, classes)."""
    shared = lines.sparkSession.sparkContext.broadcast(classes)
    size, block = len(classes), 2048

    def run(batches):
        of = shared.value
        before, after = np.zeros(size * ALL_CLASSES, np.int64), np.zeros(size * ALL_CLASSES, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                # every text ends in the end token, which thus also stands before the next text
                line = np.frombuffer(b"".join(x.as_py() for x in batch.column(0).slice(start, 500)), np.uint16)
                line = np.append(np.uint16(size - 1), line).astype(np.int64)
                kinds = of[line]
                before += np.bincount(line[1:] * ALL_CLASSES + kinds[:-1], minlength=len(before))
                after += np.bincount(line[:-1] * ALL_CLASSES + kinds[1:], minlength=len(after))
        both = np.stack([before.reshape(size, -1), after.reshape(size, -1)], axis=1)
        parts = [both[at:at + block].astype("<i8").tobytes() for at in range(0, size, block)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                         names=["block", "counts"])

    def add(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p, "<i8") for p in parts["counts"])
        return pd.DataFrame({"block": [key[0]], "counts": [total.tobytes()]})

    tasks = lines.sparkSession.sparkContext.defaultParallelism
    rows = (lines.select("line").coalesce(tasks).mapInArrow(run, "block int, counts binary")
            .groupBy("block").applyInPandas(add, "block int, counts binary").collect())
    total = np.zeros((size, 2, ALL_CLASSES), np.int64)
    for r in rows:
        part = np.frombuffer(r["counts"], "<i8").reshape(-1, 2, ALL_CLASSES)
        total[r["block"] * block:r["block"] * block + len(part)] = part
    return total


def _transitions(counts: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability of each class after each class, and the tokens of each class."""
    pairs = np.zeros((ALL_CLASSES, ALL_CLASSES))
    np.add.at(pairs, classes, counts[:, 1])
    sizes = np.bincount(classes, counts[:, 0].sum(axis=1), minlength=ALL_CLASSES)
    overall = (sizes + 0.5) / (sizes + 0.5).sum()
    return np.log10((pairs + SMOOTHING * overall) / (pairs.sum(axis=1, keepdims=True) + SMOOTHING)), sizes


def _likelihood(counts: np.ndarray, classes: np.ndarray) -> float:
    """Log10 likelihood of the training texts' classes, and of their words within them."""
    follows, sizes = _transitions(counts, classes)
    pairs = np.zeros_like(follows)
    np.add.at(pairs, classes, counts[:, 1])
    return float((pairs * follows).sum() - (sizes * np.log10(np.maximum(sizes, 1))).sum())


def exchange(lines: DataFrame, clustered: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of every symbol, and the neighbour counts under these classes.

    The most frequent words start with a class each and all others share the
    last; then words move to their best class, round after round.  Words that
    move at once can get into each other's way.  A round that makes the training
    texts less likely is taken back, and fewer words move at once from then on.
    """
    classes = np.append(np.minimum(np.arange(clustered), CLASSES - 1), CLASSES + np.arange(SHAPES + 1))
    counts = _neighbour_counts(lines, classes)
    best, turns = _likelihood(counts, classes), 1
    for turn in range(ROUNDS):
        follows, sizes = _transitions(counts, classes)
        words = counts[:clustered]
        value = (words[:, 0] @ follows[:, :CLASSES] + words[:, 1] @ follows[:CLASSES].T
                 - words[:, 0].sum(axis=1)[:, None] * np.log10(np.maximum(sizes[:CLASSES], 1)))
        moved = classes.copy()
        movers = np.arange(turn % turns, clustered, turns)
        moved[movers] = value[movers].argmax(axis=1)
        if (moved == classes).all():
            break
        moved_counts = _neighbour_counts(lines, moved)
        likelihood = _likelihood(moved_counts, moved)
        if likelihood > best:
            classes, counts, best = moved, moved_counts, likelihood
        else:
            turns *= 2
    return classes, counts


def score(docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole text under the class model and a unigram model.

    ``docs`` has doc_id, text and train, which marks the rows to learn from.
    Returns (doc_id, train, n_tokens, n_known, train_tokens, base_score,
    score).  A text's tokens are its words, A-Z lower-cased, and one end.
    The unigram model adds half a count to every word and to one unknown word;
    so does the class model within the classes of rare words.  A null text is
    empty; repeated rows count each; a null ``train`` means no; other columns
    are ignored; an empty table gives an empty result.
    """
    training = docs.where("train")
    counts = count_words(training.select(text_bytes()), tokens_of).checkpoint()
    words, total, distinct = frequent_words(counts, KNOWN_SHARE)
    clustered = sum(n >= max(2, total * CLUSTERED_SHARE) for n in words.values())
    lines = _encode(docs, words, clustered).checkpoint()
    classes, neighbours = exchange(lines.where("train"), clustered)
    follows, sizes = _transitions(neighbours, classes)

    # Words in classes by shape: all but the clustered ones, and one unknown word for each shape.
    types = np.zeros(SHAPES + 1)
    for kind, n in counts.where(F.col("word") != F.lit(END)).groupBy(_shape_column(F.col("word"))).count().collect():
        types[kind] = n
    for word in list(words)[:clustered]:
        types[shape(word)] -= word != END
    spread = np.append(np.log10(sizes[CLASSES:CLASSES + SHAPES] + 0.5 * (types[:SHAPES] + 1)), 0.0)
    # A clustered word's probability within its class; the others' counts are added by text.
    own = np.log10(np.maximum(neighbours[:clustered, 0].sum(axis=1), 1)) - np.log10(
        np.maximum(sizes[classes[:clustered]], 1))
    shared = docs.sparkSession.sparkContext.broadcast((classes, follows, np.append(own, -spread)))

    def run(batches):
        classes, follows, within = shared.value
        end = len(classes) - 1
        for batch in batches:
            scores = []
            for line in batch.column(1):
                line = np.append(np.uint16(end), np.frombuffer(line.as_py(), np.uint16))
                kinds = classes[line]
                scores.append(float(follows[kinds[:-1], kinds[1:]].sum() + within[line[1:]].sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["row", "class_log"])

    scored = lines.select("row", "line").mapInArrow(run, "row long, class_log double")
    seen = counts.select(F.xxhash64("word").alias("word"), "n").hint("shuffle_hash")
    n = F.coalesce("n", F.lit(0))
    rare = (lines.select("row", F.explode("rare").alias("word")).join(seen, "word", "left")
            .groupBy("row").agg(F.sum(F.log10(n + 0.5)).alias("rare_log"),
                                F.count(F.when(n > 0, 1)).alias("n_rare")))
    ends = counts.where(F.col("word") == F.lit(END)).agg(F.sum("n")).first()[0] or 0
    out = lines.drop("line", "rare").join(scored, "row").join(rare, "row", "left")
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return out.select(
        "doc_id", "train", "n_tokens", (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("known_log") + rare_log - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1))))
        .alias("base_score"),
        # The end is alone in its class, so its count has no part in the class model.
        (F.col("class_log") + F.col("tail_log") + rare_log - float(np.log10(ends + 0.5))).alias("score"))
