"""Hard negatives for contrastive training: close rows of another label.

An anchor's positives are the rows of its own label with the highest scores.
Its hard negatives for a positive are the best rows of other labels within a
window below that positive's score: close enough to teach something, but not
closer than the positive, where labels are often wrong.

Scores are exact inner products of integer components.  Anchors meet the rows
in blocks: tasks multiply a block of one with a block of the other and hand on
only the best rows of every anchor.
"""

from __future__ import annotations

from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathoflow.llm.residue_products import LARGEST, multiply
from pathoflow.session import checkpoint_root

#: Rows and queries multiplied at once; a task holds a few matrices of this size.
ROWS_AT_ONCE = 4096
QUERIES_AT_ONCE = 1024
#: Blocks of queries whose best rows a task remembers before it hands them on.
REMEMBERED = 64

_QUERY = ["anchor_id", "label", "positive_id", "low", "high"]
_FOUND = "anchor_id long, positive_id long, id long, score long"


def _blocks(rows: DataFrame, numbers: list[str], size: int) -> DataFrame:
    """Rows packed into blocks of int64 matrices, in a table of the checkpoint folder.

    Spark knows the size of a written table, and so whether it can be broadcast.
    """
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                ints = np.column_stack([part.column(i).to_numpy(zero_copy_only=False) for i in range(len(numbers))])
                vectors = [np.asarray(v.values, np.int64) for v in part.column(len(numbers))]
                matrix = np.zeros((len(vectors), max(map(len, vectors))), np.int64)
                for row, vector in zip(matrix, vectors):
                    row[:len(vector)] = vector
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ints.astype(np.int64).tobytes()], pa.binary()), pa.array([matrix.tobytes()], pa.binary()),
                     pa.array([len(matrix)], pa.int64())], names=["numbers", "vectors", "n"])

    spark = rows.sparkSession
    path = f"{checkpoint_root(spark)}/vectors-{uuid4()}"
    rows.select(*(F.col(c).cast("long") for c in numbers), "components").mapInArrow(
        run, "numbers binary, vectors binary, n long").write.parquet(path)
    return spark.read.parquet(path)


def _matrix(cell: pa.Scalar, rows: int) -> np.ndarray:
    return np.frombuffer(cell.as_buffer(), np.int64).reshape(rows, -1)


class _Best:
    """The best ``keep`` rows of every query of a block, so far."""

    def __init__(self, queries: np.ndarray, vectors: np.ndarray, same_label: bool, keep: int):
        self.queries, self.same_label, self.keep = queries, same_label, keep
        _, first, self.anchor = np.unique(queries[:, 0], return_index=True, return_inverse=True)
        self.vectors = vectors[first]
        self.least = queries[:, 3].copy()
        self.found = np.zeros((3, 0), np.int64)  # query, falling score, id; sorted by these

    def meet(self, rows: np.ndarray, vectors: np.ndarray) -> None:
        width = min(self.vectors.shape[1], vectors.shape[1])
        scores = multiply(self.vectors[:, :width], vectors[:, :width])[self.anchor]
        anchor_id, label, high = (self.queries[:, i, None] for i in (0, 1, 4))
        fits = (scores >= self.least[:, None]) & (scores <= high) & ((label == rows[:, 1]) == self.same_label)
        query, row = np.nonzero(fits & (anchor_id != rows[:, 0]))
        found = np.hstack([self.found, [query, -scores[query, row], rows[row, 0]]])
        found = found[:, np.lexsort(found[::-1])]
        found = found[:, np.append(True, (found[:, 1:] != found[:, :-1]).any(axis=0))[:found.shape[1]]]
        starts = np.searchsorted(found[0], np.arange(len(self.queries) + 1))
        place = np.arange(found.shape[1]) - starts[found[0]]
        last = place == self.keep - 1
        self.least[found[0, last]] = -found[1, last]
        self.found = found[:, place < self.keep]

    def rows(self) -> pa.RecordBatch:
        query, score, row = self.found
        return pa.RecordBatch.from_arrays(
            [pa.array(self.queries[query, 0]), pa.array(self.queries[query, 2]), pa.array(row), pa.array(-score)],
            names=["anchor_id", "positive_id", "id", "score"])


def _search(queries: DataFrame, row_blocks: DataFrame, same_label: bool, keep: int) -> DataFrame:
    """The best ``keep`` rows of every query: (anchor_id, positive_id, id, score, rank)."""
    def run(batches):
        best: dict[bytes, _Best] = {}
        for batch in batches:
            for numbers, vectors, n, row_numbers, row_vectors, row_n in zip(*batch.columns):
                key = numbers.as_py()
                if key not in best:
                    if len(best) == REMEMBERED:
                        yield from (b.rows() for b in best.values())
                        best.clear()
                    best[key] = _Best(_matrix(numbers, n.as_py()), _matrix(vectors, n.as_py()), same_label, keep)
                best[key].meet(_matrix(row_numbers, row_n.as_py()), _matrix(row_vectors, row_n.as_py()))
        yield from (b.rows() for b in best.values())

    # Every block of the given queries meets every block of rows; no single rows are paired.
    found = _blocks(queries, _QUERY, QUERIES_AT_ONCE).crossJoin(row_blocks).mapInArrow(run, _FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= keep).distinct()


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, components): every component times ``scale``, rounded down.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("components")))


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
         window: tuple[int, int] = (80, 100)) -> DataFrame:
    """The hardest negatives of every anchor for each of its positives.

    Both tables are (vec_id, label, components), see ``integer_vectors``.  A
    negative's score lies between the two percentages of the positive's.
    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score), best first, ties by smaller id, and fewer rows where
    there are fewer.  Repeated rows count once; of several different anchors
    with one id, the one with the smallest label and components counts.  A
    shorter vector counts as filled up with zeros.
    """
    anchors = (anchors.groupBy("vec_id").agg(F.min(F.struct("label", "components")).alias("row"))
               .select(F.col("vec_id").alias("anchor_id"), "row.label", "row.components"))
    row_blocks = _blocks(rows, ["vec_id", "label"], ROWS_AT_ONCE).toDF("row_numbers", "row_vectors", "row_n")

    open_window = anchors.withColumns({"positive_id": F.lit(0), "low": F.lit(-LARGEST), "high": F.lit(LARGEST)})
    best = (_search(open_window, row_blocks, True, positives)
            .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint())

    score, (low, high) = F.col("positive_score"), window
    queries = anchors.join(best, "anchor_id").withColumns(
        {"low": F.ceil(score * low / 100), "high": F.floor(score * high / 100)})
    return (_search(queries, row_blocks, False, negatives).join(best, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
