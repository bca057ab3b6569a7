"""Packing token sequences into full training rows, best fit decreasing.

Documents longer than a row are cut into full rows and a rest, so no token is
lost.  A task packs its pieces in shards of bounded size: longest piece
first, each into the open row with the least room that still holds it.  A
segment tree over room sizes finds that row in logarithmic time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathoflow.llm import byte_bpe

#: Tokens packed together; more give fuller rows and need more memory.
SHARD_TOKENS = 2_000_000
ROWS_PER_BATCH = 256

SCHEMA = ("doc_ids array<long>, piece_starts array<int>, cu_seqlens array<int>, "
          "input_ids array<int>, position_ids array<int>")


def _tokenizing(spark: SparkSession, ranks_file: str, folder: str | None):
    """Task function from (doc_id, text) to (doc_id, ids)."""
    ranks = spark.sparkContext.broadcast(byte_bpe.read_ranks(ranks_file, folder))

    def run(batches):
        encode = byte_bpe.encoder(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [encode(text.as_py()).tobytes() for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return run


def byte_level_ids(docs: DataFrame, ranks_file: str, folder: str | None = None) -> DataFrame:
    """(doc_id, ids) of every whole text under a byte-level vocabulary of ranks.

    ``folder`` defaults to $TOKENIZER_DIR.  ``ids`` holds unsigned 32-bit
    little-endian ids, as ``pack`` expects; a null text has none.
    """
    return _texts(docs).mapInArrow(_tokenizing(docs.sparkSession, ranks_file, folder), "doc_id long, ids binary")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


class RoomTree:
    """Segment tree over room sizes 0..capacity, holding the open rows of each size."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def add(self, room: int, row: int) -> None:
        self.rows.setdefault(room, []).append(row)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room of at least ``size``."""
        node = size + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Rows as lists of piece positions; every size must fit the capacity."""
    rows: list[list[int]] = []
    tree = RoomTree(capacity)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, row = tree.take(sizes[i]) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if room > sizes[i]:
            tree.add(room - sizes[i], row)
    return rows


def _packing(row_tokens: int, pad_id: int):
    """Task function from (doc_id, ids) to packed rows."""
    if row_tokens < 1:
        raise ValueError("row_tokens must be positive")

    def run(batches):
        def packed(pieces):
            rows = best_fit_decreasing([len(p[2]) for p in pieces], row_tokens)
            for start in range(0, len(rows), ROWS_PER_BATCH):
                part = rows[start:start + ROWS_PER_BATCH]
                ids = np.full((len(part), row_tokens), pad_id, np.int32)
                places = np.zeros((len(part), row_tokens), np.int32)
                ends = []
                for r, row in enumerate(part):
                    at = 0
                    ends.append([0])
                    for i in row:
                        to = at + len(pieces[i][2])
                        ids[r, at:to] = pieces[i][2]
                        places[r, at:to] = np.arange(to - at)
                        ends[-1].append(at := to)
                    places[r, at:] = np.arange(row_tokens - at)
                offsets = pa.array(np.arange(len(part) + 1, dtype=np.int32) * row_tokens)
                yield pa.RecordBatch.from_arrays([
                    pa.array([[pieces[i][0] for i in row] for row in part], pa.list_(pa.int64())),
                    pa.array([[pieces[i][1] for i in row] for row in part], pa.list_(pa.int32())),
                    pa.array(ends, pa.list_(pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(ids.ravel())),
                    pa.ListArray.from_arrays(offsets, pa.array(places.ravel())),
                ], names=["doc_ids", "piece_starts", "cu_seqlens", "input_ids", "position_ids"])

        pieces, held = [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.frombuffer(ids.as_py() or b"", "<u4")
                for start in range(0, len(tokens), row_tokens):
                    piece = tokens[start:start + row_tokens]
                    pieces.append((doc_id, start, piece))
                    held += len(piece)
                    if held >= SHARD_TOKENS:
                        yield from packed(pieces)
                        pieces, held = [], 0
        yield from packed(pieces)

    return run


def pack(encoded: DataFrame, row_tokens: int = 2048, pad_id: int = 0) -> DataFrame:
    """Pack (doc_id, ids) into rows of ``row_tokens`` ids.

    ``ids`` holds unsigned 32-bit little-endian ids.  Each result row has the
    padded ``input_ids``, ``cu_seqlens`` (0 and the end of every piece),
    ``position_ids`` that restart with every piece (padding counts on as a
    piece of its own), and for every piece its document and its first token's
    place in it.  Documents without ids take no room; other columns are
    ignored; repeated rows are packed each.
    """
    return encoded.select("doc_id", "ids").mapInArrow(_packing(row_tokens, pad_id), SCHEMA)


def pack_texts(docs: DataFrame, ranks_file: str, row_tokens: int = 2048, pad_id: int = 0,
               folder: str | None = None) -> DataFrame:
    """``pack(byte_level_ids(docs))`` in one pass through each task."""
    ids, rows = _tokenizing(docs.sparkSession, ranks_file, folder), _packing(row_tokens, pad_id)
    return _texts(docs).mapInArrow(lambda batches: rows(ids(batches)), SCHEMA)
