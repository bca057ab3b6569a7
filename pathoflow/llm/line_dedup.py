"""Removal of lines that several documents share, reversible per document.

The exact state is the reference table: one row for each document and line
key.  A key's documents can thus be counted again after any insertion or
deletion, and a line comes back when the documents that displaced it go.
Sharded cuckoo filters over the shared keys tell in the scanning task that
most lines cannot be shared, so only the remaining ones are looked up in the
exact table.  Filters follow changes by inserting and deleting single keys.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathoflow.llm.cuckoo import CuckooFilter, as_pairs, build
from pathoflow.llm.words import text_bytes

LEAST_CHARS = 10
#: Keys of one filter.
SHARD_KEYS = 100_000
#: Filters are sent to every task up to this size; beyond it all lines are looked up exactly.
FILTER_BYTES = 64_000_000
KEYS_PER_BATCH = 100_000


def line_key(line: bytes) -> bytes | None:
    """Hash of a line without outer white space and with A-Z lower-cased; None if it is short."""
    import xxhash

    line = line.strip().lower()
    if len(line) < LEAST_CHARS or len(line) < 4 * LEAST_CHARS and len(line.decode("utf-8", "replace")) < LEAST_CHARS:
        return None
    return xxhash.xxh128_digest(line)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))


def _key_rows(batches, passes=None):
    """(key, doc_id) batches, each key once a text; ``passes`` thins them out."""
    def rows(keys, ids):
        if passes is not None and keys:
            hits = np.flatnonzero(passes(as_pairs(keys)))
            keys, ids = [keys[i] for i in hits], [ids[i] for i in hits]
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())],
                                          names=["key", "doc_id"])

    keys, ids = [], []
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = set(map(line_key, text.as_py().split(b"\n"))) - {None}
            keys.extend(found)
            ids.extend([doc_id] * len(found))
            if len(keys) > KEYS_PER_BATCH:
                yield rows(keys, ids)
                keys, ids = [], []
    yield rows(keys, ids)


def line_references(docs: DataFrame) -> DataFrame:
    """The exact reference table (key, doc_id): which document holds which line."""
    return _texts(docs).mapInArrow(_key_rows, "key binary, doc_id long")


def remove_documents(references: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """The reference table without the documents in ``doc_ids`` (doc_id)."""
    return references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti")


def shared_lines(references: DataFrame) -> DataFrame:
    """(key, documents, first) of keys that at least two documents hold.

    ``documents`` counts references and ``first`` is the smallest doc_id.
    """
    return (references.groupBy("key").agg(F.count("doc_id").alias("documents"), F.min("doc_id").alias("first"),
                                          F.max("doc_id").alias("last"))
            .where("first < last").drop("last"))


def _shard(shards: int) -> Column:
    """A key's filter, by its last four bytes."""
    return F.pmod(F.conv(F.hex(F.substring("key", 13, 4)), 16, 10).cast("long"), F.lit(shards)).cast("int")


def _shards_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """``_shard`` of keys given as pairs of 64-bit numbers."""
    return (keys[:, 1] >> np.uint64(32)).astype(np.uint32).byteswap() % np.uint32(shards)


def build_filters(shared: DataFrame, shards: int) -> DataFrame:
    """(shard, filter) of the shared keys."""
    def run(keys: pd.DataFrame) -> pd.DataFrame:
        table = build(as_pairs(list(keys["key"]))).to_bytes()
        return pd.DataFrame({"shard": [int(keys["shard"].iloc[0])], "filter": [table]})

    return (shared.select("key", _shard(shards).alias("shard")).groupBy("shard")
            .applyInPandas(run, "shard int, filter binary"))


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, shards: int) -> DataFrame:
    """Filters after the shared keys changed from ``before`` to ``after``.

    Only shards with changed keys are touched: lost keys are deleted, new ones
    inserted.  A filter too full for its new keys is built from the exact keys.
    """
    changes = (before.select("key", F.lit(1).alias("was")).join(after.select("key", F.lit(1).alias("is")), "key", "full")
               .withColumn("shard", _shard(shards)))

    def run(old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        shard = int((old if len(old) else keys)["shard"].iloc[0])
        pairs = as_pairs(list(keys["key"]))
        was, now = keys["was"].notna().to_numpy(), keys["is"].notna().to_numpy()
        if len(old):
            table = CuckooFilter(table=old["filter"].iloc[0])
            table.delete(pairs[was & ~now])
        if not len(old) or not table.insert(pairs[now & ~was]):
            table = build(pairs[now])
        return pd.DataFrame({"shard": [shard], "filter": [table.to_bytes()]})

    return (filters.groupBy("shard").cogroup(changes.groupBy("shard"))
            .applyInPandas(run, "shard int, filter binary"))


def _passes(filters: DataFrame, shards: int):
    """Test of 16-byte keys, each against its own filter, or None if the filters are too large to send."""
    if (filters.agg(F.sum(F.octet_length("filter"))).first()[0] or 0) > FILTER_BYTES:
        return None
    tables = filters.sparkSession.sparkContext.broadcast(
        {r["shard"]: bytes(r["filter"]) for r in filters.collect()})

    def passes(keys: np.ndarray) -> np.ndarray:
        hit, shard = np.zeros(len(keys), bool), _shards_of(keys, shards)
        order = np.argsort(shard, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            if len(part) and (table := tables.value.get(int(shard[part[0]]))):
                hit[part] = CuckooFilter(table=table).contains(keys[part])
        return hit

    return passes


def displaced_lines(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """(doc_id, keys): the shared lines that each document has to give up."""
    shards = max(1, -(-shared.count() // SHARD_KEYS))
    filters = build_filters(shared, shards).checkpoint()
    passes = _passes(filters, shards)
    candidates = _texts(docs).mapInArrow(lambda batches: _key_rows(batches, passes), "key binary, doc_id long")
    return (candidates.join(shared, "key").where("doc_id > first")
            .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))


def drop_shared_lines(docs: DataFrame, references: DataFrame | None = None) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) of every document.

    A line of at least ten characters that several documents hold stays only
    in the one with the smallest doc_id, there with all its repeats.  Outer
    white space and the case of A-Z do not tell lines apart.  ``references``
    is the table of an index that covers ``docs``; without it, ``docs`` are
    indexed here.  A null or empty text is one empty line; rows without a
    doc_id keep their lines; repeated rows count as one document; other
    columns are ignored; an empty table gives an empty result.
    """
    shared = shared_lines(line_references(docs) if references is None else references).checkpoint()
    displaced = displaced_lines(docs, shared)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts, lines, dropped = [], [], []
                for text, keys in zip(part.column(1), part.column(2).to_pylist()):
                    split = text.as_py().split(b"\n")
                    gone = set(keys or ())
                    kept = [x for x in split if line_key(x) not in gone] if gone else split
                    texts.append(b"\n".join(kept))
                    lines.append(len(split))
                    dropped.append(len(split) - len(kept))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.binary()).cast(pa.string()),
                     pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                    names=["doc_id", "text", "n_lines", "n_dropped"])

    return (_texts(docs).join(displaced.hint("shuffle_hash"), "doc_id", "left")
            .mapInArrow(run, "doc_id long, text string, n_lines long, n_dropped long"))
