"""Documents that contain benchmark items, verbatim or paraphrased.

Texts are turned once into the numbers of the words that items use.  A latent
semantic space is fitted to the TF-IDF vectors of all corpus passages by a
randomised decomposition: tasks sketch their passages with a random matrix and
only the sums meet.  In that space, every passage is compared with every item by
cosine.  Close pairs are then checked word by word: a long common subsequence is
a copy, a shorter one counts if the item's answer appears too.

All that is sent to tasks is bounded by the items, never by the corpus, and a
large benchmark is searched in groups of bounded size.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathoflow.llm.words import text_bytes

#: Words in a cell; a passage is two neighbouring cells.
CELL = 16
RANK = 96
OVERSAMPLING = 16
#: Words above this share of all tokens are too common to tell passages apart,
#: unless an item would lose more than half of its words with them.
COMMON = 0.002
#: Tokens added to the corpus size, so that a tiny corpus does not make all words common.
PRIOR_TOKENS = 100_000
#: Largest inverse frequency of a word.  An item that many documents copy has words of low
#: inverse frequency; rare words around it must not outweigh them.
MOST_WEIGHT = 5.0
#: How much more an item weighs in the decomposition than a corpus passage.
ITEM_WEIGHT = 30.0
#: Words whose passages are compared together.
CHUNK_WORDS = 200_000
#: Cells whose vectors are summed at once, so that they stay in the processor's cache.
BLOCK = 1024
#: Text bytes of the items that are searched for together.
BENCHMARK_BYTES = 8_000_000
#: Tasks whose sums are added up in one group.
TASKS_A_GROUP = 1000
ANSWER_WORDS = 5

NO_PUNCTUATION = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    text = text.lower() if text.isascii() else text.decode("utf-8", "replace").lower().encode()
    return text.translate(NO_PUNCTUATION).split()


def common_length(a: list, b: list) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    at: dict = {}
    for i, word in enumerate(a):
        at[word] = at.get(word, 0) | 1 << i
    full = left = (1 << len(a)) - 1
    for word in b:
        hit = left & at.get(word, 0)
        left = (left + hit | left - hit) & full
    return len(a) - left.bit_count()


def _encode(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, terms): the term number of every word, or the vocabulary's size where there is none."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        number, none = known.value.get, len(known.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                terms = []
                for text in part.column(1):
                    words = plain_words(text.as_py())
                    terms.append(np.fromiter(map(number, words, repeat(none)), np.int32, len(words)).tobytes())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(terms, pa.binary())], names=["doc_id", "terms"])

    return (docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
            .mapInArrow(run, "doc_id long, terms binary"))


def _chunks(batches):
    """Lists of (doc_id, terms) with about CHUNK_WORDS words each."""
    docs, size = [], 0
    for batch in batches:
        for doc_id, terms in zip(batch.column(0).to_pylist(), batch.column(1)):
            docs.append((doc_id, np.frombuffer(terms.as_py(), np.int32)))
            size += len(docs[-1][1])
            if size > CHUNK_WORDS:
                yield docs
                docs, size = [], 0
    if docs:
        yield docs


def _cells(texts: list[np.ndarray], none: int) -> tuple[np.ndarray, np.ndarray]:
    """Terms in rows of one cell each, and the first row of every text; each has an even number of rows."""
    first = np.cumsum([0] + [2 * -(-len(terms) // (2 * CELL)) for terms in texts])
    cells = np.full(first[-1] * CELL, none, np.int32)
    for start, terms in zip(first * CELL, texts):
        cells[start:start + len(terms)] = terms
    return cells.reshape(-1, CELL), first


def _sum_vectors(cells: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum of the vectors of each row's terms; the last vector is that of no term."""
    sums = np.empty((len(cells), vectors.shape[1]), np.float32)
    for start in range(0, len(cells), BLOCK):
        terms, total = cells[start:start + BLOCK], sums[start:start + BLOCK]
        total[:] = vectors[terms[:, 0]]
        for place in range(1, terms.shape[1]):
            total += vectors[terms[:, place]]
    return sums


def _sketch(passages: np.ndarray, weights: np.ndarray, random: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms and their rows of A'AS, for the unit TF-IDF vectors A of the passages and a random matrix S."""
    norms = np.maximum((weights[passages] ** 2).sum(axis=1), 1e-9)
    sums = _sum_vectors(passages, weights[:, None] * random) / norms[:, None]
    row, place = np.nonzero(weights[passages])
    terms = passages[row, place]
    order = np.argsort(terms, kind="stable")
    terms, row = terms[order], row[order]
    starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[:len(terms)])
    if not len(starts):
        return terms, np.zeros((0, random.shape[1]), np.float32)
    return terms[starts], np.add.reduceat(sums[row], starts, axis=0) * weights[terms[starts], None]


def _words_present(cells: np.ndarray, rows: np.ndarray, items: np.ndarray, none: int) -> np.ndarray:
    """How many words of each row's item occur within two cells of the row's passage."""
    small = np.uint16 if none < 1 << 16 else np.int32  # half the size, half the time
    around, items = np.pad(cells, ((2, 3), (0, 0)), constant_values=none).ravel().astype(small), items.astype(small)
    regions = np.lib.stride_tricks.sliding_window_view(around, 6 * CELL)[::CELL]
    present = np.zeros(len(rows), np.int64)
    for start in range(0, len(rows), BLOCK):
        words, region = items[start:start + BLOCK], regions[rows[start:start + BLOCK]]
        found = (words[:, :, None] == region[:, None, :]).any(axis=2) & (words != none)
        present[start:start + BLOCK] = found.sum(axis=1)
    return present


def _count_terms(encoded: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """How often each term occurs in the corpus, and the number of all words."""
    def run(batches):
        counts = np.zeros(size + 1, np.int64)
        for docs in _chunks(batches):
            counts += np.bincount(np.concatenate([terms for _, terms in docs]), minlength=size + 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["term", "n"])

    counts = np.zeros(size + 1, np.int64)
    for term, n in encoded.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return counts[:-1], int(counts.sum())


def _word_weights(parts: list, counts: np.ndarray, tokens: int) -> np.ndarray:
    """Inverse frequency of each term, zero for common ones and, at the end, for no term.

    The rarer half of every part's words always count: an item that many
    documents copy makes its own words common, and must still be found.
    """
    common = counts > COMMON * tokens
    for part in parts:
        terms = np.unique(part["terms"])
        rarest = terms[np.argsort(counts[terms], kind="stable")]
        common[rarest[:-(-len(rarest) // 2)]] = False
    weights = np.clip(np.log(tokens / (counts + 1)), 0.1, MOST_WEIGHT)
    return np.append(np.where(common, 0, weights), 0).astype(np.float32)


def _add_up(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the float32 vectors in ``part`` for each combination of ``keys``."""
    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(p, np.float32) for p in group["part"]], axis=0, dtype=np.float64)
        return group[keys].head(1).assign(part=[total.astype(np.float32).tobytes()])

    return parts.groupBy(*keys).applyInPandas(add, ", ".join(f"{k} long" for k in keys) + ", part binary")


def _latent_space(encoded: DataFrame, weights: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of all passages' TF-IDF vectors, one row per term and one for no term.

    With A the passages and S a random matrix, tasks add up A'AS.  The leading
    eigenvectors of A'A follow from that one pass (Nystrom's method).  The sums
    of many tasks meet in groups first.
    """
    size = len(weights)
    width = min(size, RANK + OVERSAMPLING)
    sketch = np.linalg.qr(np.random.default_rng(7).standard_normal((size, width)))[0].astype(np.float32)
    block = 512
    shared = encoded.sparkSession.sparkContext.broadcast((weights, sketch))

    def run(batches):
        weight, random = shared.value
        total = np.zeros((size, width), np.float32)
        for docs in _chunks(batches):
            cells, _ = _cells([terms for _, terms in docs], size - 1)
            found, sums = _sketch(cells.reshape(-1, 2 * CELL), weight, random)
            total[found] += sums
        starts = range(0, size, block)
        yield pa.RecordBatch.from_arrays(
            [pa.array(starts, pa.int64()), pa.array([total[at:at + block].tobytes() for at in starts], pa.binary())],
            names=["key", "part"])

    product = np.zeros((size, width))
    found, sums = _sketch(items, weights, sketch)
    product[found] = ITEM_WEIGHT ** 2 * sums
    tasks = (encoded.mapInArrow(run, "key long, part binary")
             .withColumn("tasks", F.floor(F.spark_partition_id() / TASKS_A_GROUP)))
    for at, total in _add_up(_add_up(tasks, ["key", "tasks"]), ["key"]).collect():
        product[at:at + block] += np.frombuffer(total, np.float32).reshape(-1, width)
    shift = 1e-6 * np.linalg.norm(product)
    product += shift * sketch
    core = sketch.T.astype(np.float64) @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    root = product @ (vectors / np.sqrt(np.maximum(values, shift)))
    return np.linalg.svd(root, full_matrices=False)[0][:, :RANK].astype(np.float32)


def _parts(benchmark: DataFrame) -> tuple[list[dict], dict[bytes, int]]:
    """Items cut into passages of equal length, at most two cells long, and the numbers of their words."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    parts: list[dict] = []
    vocabulary: dict[bytes, int] = {}

    def numbers(words: list[bytes]) -> list[int]:
        return [vocabulary.setdefault(w, len(vocabulary)) for w in words]

    for item_id, text, answer in benchmark.select(
            F.col("item_id").cast("long"), text_bytes(), answer.cast("string").cast("binary")).toLocalIterator():
        terms = numbers(plain_words(bytes(text)))
        told = set(numbers(plain_words(bytes(answer))) if answer else terms[-ANSWER_WORDS:])
        pieces = -(-len(terms) // (2 * CELL))
        for i in range(pieces):
            piece = terms[i * len(terms) // pieces:(i + 1) * len(terms) // pieces]
            parts.append({"item_id": item_id, "terms": piece, "answer": told})
    return parts, vocabulary


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.5,
               copied: float = 0.8, paraphrased: float = 0.6) -> DataFrame:
    """(doc_id, item_id, similarity, overlap) of documents that hold benchmark items.

    ``benchmark`` has item_id, text and, if there is one, answer; otherwise
    an item's last words are taken for it.  Items longer than a passage
    are searched in parts of which one suffices.  ``overlap`` is the share of
    the part's words found in the document in the same order: from ``copied``
    on it is a leak, from ``paraphrased`` on if the whole answer occurs too.
    Null and empty texts match nothing, on either side; repeated rows are
    searched each; other columns are ignored; an empty table on either side
    gives an empty result.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // BENCHMARK_BYTES
    group = F.pmod(F.xxhash64("item_id", "text"), F.lit(groups))
    return reduce(DataFrame.union, [_find(docs, benchmark.where(group == g) if groups > 1 else benchmark,
                                          similarity, copied, paraphrased) for g in range(groups)])


def _find(docs: DataFrame, benchmark: DataFrame, similarity: float, copied: float, paraphrased: float) -> DataFrame:
    """``find_leaks`` for items that fit into memory together."""
    schema = "doc_id long, item_id long, similarity double, overlap double"
    parts, vocabulary = _parts(benchmark)
    spark = docs.sparkSession
    if not parts:
        return spark.createDataFrame([], schema)
    none = len(vocabulary)
    encoded = _encode(docs, vocabulary).checkpoint()
    counts, tokens = _count_terms(encoded, none)
    weights = _word_weights(parts, counts, tokens + PRIOR_TOKENS)
    items = _cells([np.array(p["terms"], np.int32) for p in parts], none)[0].reshape(-1, 2 * CELL)
    vectors = weights[:, None] * _latent_space(encoded, weights, items)
    places = _sum_vectors(items, vectors)
    places /= np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-9)
    sizes = np.array([len(p["terms"]) for p in parts])
    shared = spark.sparkContext.broadcast((parts, vectors, places, items, sizes))
    least = min(copied, paraphrased)

    def run(batches):
        parts, vectors, places, items, sizes = shared.value
        for docs in _chunks(batches):
            found: dict[tuple[int, int], tuple[float, float]] = {}
            cells, first = _cells([terms for _, terms in docs], none)
            passages = _sum_vectors(cells, vectors)
            # A passage is a cell and the next one of the same document.
            follows = np.ones(len(cells), bool)
            follows[first[first > 0] - 1] = False
            passages[follows] += passages[np.flatnonzero(follows) + 1]
            passages /= np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-9)
            for start in range(0, len(cells), BLOCK):
                near = passages[start:start + BLOCK] @ places.T
                rows, close = np.nonzero(near >= similarity)
                # A common subsequence is no longer than the number of the item's words that occur at all.
                enough = _words_present(cells, start + rows, items[close], none) >= least * sizes[close]
                for row, part in zip(rows[enough].tolist(), close[enough].tolist()):
                    doc = int(np.searchsorted(first, start + row, "right")) - 1
                    terms, item = docs[doc][1], parts[part]
                    begin = (start + row - int(first[doc])) * CELL
                    size = len(item["terms"])
                    region = terms[max(0, begin - size):begin + 2 * CELL + size].tolist()
                    overlap = common_length(item["terms"], region) / size
                    if overlap >= copied or overlap >= paraphrased and item["answer"] <= set(terms.tolist()):
                        key = (doc, item["item_id"])
                        found[key] = max(found.get(key, (0.0, 0.0)), (overlap, float(near[row, part])))
            yield pa.RecordBatch.from_arrays([
                pa.array([docs[doc][0] for doc, _ in found], pa.int64()),
                pa.array([item for _, item in found], pa.int64()),
                pa.array([s for _, s in found.values()], pa.float64()),
                pa.array([o for o, _ in found.values()], pa.float64())],
                names=["doc_id", "item_id", "similarity", "overlap"])

    return encoded.mapInArrow(run, schema)
