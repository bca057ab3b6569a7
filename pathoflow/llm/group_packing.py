"""Packing documents into training sequences, first fit decreasing in random groups.

Documents are dealt to groups at random, so that every group has the length
mix of the corpus and can be packed by itself, in bounded memory, however many
documents there are.  Within a group the longest piece goes first, each into
the first open sequence with room.  A tournament tree over the sequences' rooms
finds it in logarithmic time.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathoflow.llm import byte_bpe

#: Text bytes of a group, and so the most tokens it has on average.  A group leaves about one
#: sequence half empty.
GROUP_BYTES = 8_000_000
#: Documents tokenized, or pieces handed on, at once.
AT_ONCE = 500

PIECES = "doc_id long, start long, doc_tokens long, ids binary"
PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Rooms:
    """Tournament tree over the room left in a row of sequences; the root holds the most."""

    def __init__(self, sequences: int, capacity: int):
        self.leaves = 1 << max(sequences - 1, 0).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Take ``size`` from the first sequence that has it; returns the sequence."""
        node = 1
        while node < self.leaves:
            node *= 2
            if self.most[node] < size:
                node += 1
        found = node - self.leaves
        self.most[node] -= size
        while node > 1:
            node //= 2
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])
        return found


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """(sequence, offset) of every piece; every size must fit the capacity."""
    places = [(0, 0)] * len(sizes)
    rooms, used = Rooms(len(sizes), capacity), [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        sequence = rooms.place(sizes[i])
        places[i] = sequence, used[sequence]
        used[sequence] += sizes[i]
    return places


def pack(pieces: DataFrame, groups: int, row_tokens: int = 2048) -> DataFrame:
    """Place every piece (doc_id, start, doc_tokens, ids) in a sequence of one of ``groups`` random groups.

    ``ids`` holds 1 to ``row_tokens`` unsigned 32-bit little-endian ids.  A
    group is held in memory by one task, so ``groups`` should grow with the
    input, see ``groups_for``.  The result adds each piece's ``length``, its ``sequence_id`` and its
    ``offset`` there; a sequence's pieces follow each other without gaps from
    offset 0, and what is left of ``row_tokens`` is padding.  Repeated rows are
    packed each; an empty table gives an empty result.
    """
    def packed(group, pieces):
        places = first_fit_decreasing([len(p[3]) // 4 for p in pieces], row_tokens)
        for at in range(0, len(pieces), AT_ONCE):
            doc_ids, starts, doc_tokens, ids = zip(*pieces[at:at + AT_ONCE])
            rows, offsets = zip(*places[at:at + AT_ONCE])
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                pa.array(doc_tokens, pa.int64()),
                pa.array([(group << 32) + row for row in rows], pa.int64()), pa.array(offsets, pa.int64()),
            ], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def run(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for group, members in groupby(rows, itemgetter(0)):
            yield from packed(group, [row[1:] for row in members])

    # The partition a row comes from spreads rows that repeat one document over many groups.
    place = F.xxhash64("doc_id", "start", F.crc32("ids"), F.spark_partition_id())
    return (pieces.withColumn("group", F.pmod(place, F.lit(groups))).repartition("group")
            .sortWithinPartitions("group", "doc_id", "start")
            .select("group", "doc_id", "start", "doc_tokens", "ids").mapInArrow(run, PACKED))


def groups_for(docs: DataFrame) -> int:
    """Number of groups that keeps each at about ``GROUP_BYTES`` of text."""
    size = docs.agg(F.coalesce(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1), F.lit(0))).first()[0]
    return 1 + size // GROUP_BYTES


def cut_texts(docs: DataFrame, ranks: bytes, end_id: int, special_tokens: dict[str, int] | None = None,
              row_tokens: int = 2048) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut them for ``pack``.

    Only documents longer than ``row_tokens`` are cut.  ``start`` counts the
    document's ids before a piece, ``doc_tokens`` all of them.  A null text
    counts as empty: its only id is ``end_id``.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        encode = byte_bpe.encoder(shared.value, special_tokens)
        end = np.array([end_id], "<u4")
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                part, rows = batch.slice(at, AT_ONCE), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = np.concatenate([encode(text.as_py()), end])
                    rows += [(doc_id, start, len(ids), ids[start:start + row_tokens].tobytes())
                             for start in range(0, len(ids), row_tokens)]
                doc_ids, starts, doc_tokens, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(doc_tokens, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "doc_tokens", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, PIECES)
