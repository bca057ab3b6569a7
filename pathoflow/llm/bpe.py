"""Byte-pair encoding and decoding through a table of distinct words.

The tokenizer never merges across white space, so a text's ids are the ids of
its words in order.  Every word that makes up at least ``TABLE_SHARE`` of the
corpus is encoded once into a word table, which tasks use to put ids back by
position.  The share bounds the table to ``1 / TABLE_SHARE`` rows, so it can
be broadcast at any corpus size.  Rarer words would each cross two shuffles
to save a single encoding; a task encodes them when it first meets them.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathoflow.llm.words import count_words, frequent_words, text_bytes

TABLE_SHARE = 2.0 ** -20
#: Words outside the table that a task remembers before it starts anew.
REMEMBERED = 500_000
#: Text bytes whose words are looked up together.
CHUNK_BYTES = 1_000_000
#: Words given to the tokenizer at once; its own records take far more room than the ids.
WORDS_AT_ONCE = 2_000
DECODED = "doc_id long, ids binary, decoded string"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The tokenizer file's JSON text; ``folder`` defaults to $TOKENIZER_DIR.

    Only the calling process reads the file; tasks receive its text.
    """
    spec = json.loads((Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text("utf-8"))
    return json.dumps(spec | {"truncation": None, "padding": None})


def _encoder(tokenizer: str):
    """Function from a list of words to their ids as unsigned 32-bit little-endian bytes."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)

    def encode(words: list[bytes]) -> list[bytes]:
        ids = []
        for start in range(0, len(words), WORDS_AT_ONCE):
            texts = [w.decode("utf-8", "replace") for w in words[start:start + WORDS_AT_ONCE]]
            ids += [np.array(e.ids, "<u4").tobytes()
                    for e in model.encode_batch_fast(texts, add_special_tokens=False)]
        return ids

    return encode


def word_table(docs: DataFrame, tokenizer: str) -> dict[bytes, bytes]:
    """Ids of every frequent word, each encoded once, in Spark tasks."""
    counts = count_words(docs.select(text_bytes()), bytes.split)
    words, _, _ = frequent_words(counts, TABLE_SHARE)
    if not words:
        return {}
    spark = docs.sparkSession

    def encode(batches):
        ids = _encoder(tokenizer)
        for batch in batches:
            words = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()),
                                              pa.array(ids(words), pa.binary())],
                                             names=["word", "ids"])

    rows = (spark.createDataFrame([(bytearray(w),) for w in words], "word binary")
            .mapInArrow(encode, "word binary, ids binary").collect())
    return {bytes(w): bytes(i) for w, i in rows}


def _encoding(docs: DataFrame, tokenizer: str):
    """Task function from (doc_id, text bytes) to (doc_id, ids)."""
    table = docs.sparkSession.sparkContext.broadcast(word_table(docs, tokenizer))

    def run(batches):
        ids_of, known, rare = _encoder(tokenizer), table.value, {}

        def rows(doc_ids, texts):
            nonlocal rare
            split = [t.split() for t in texts]
            new = [w for w in set().union(*split) if w not in known and w not in rare]
            if len(rare) + len(new) > REMEMBERED:
                rare = {}
                new = [w for w in set().union(*split) if w not in known]
            rare.update(zip(new, ids_of(new)))
            ids = [b"".join([known.get(w) or rare.get(w, b"") for w in words]) for words in split]
            return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()),
                                               pa.array(ids, pa.binary())], names=["doc_id", "ids"])

        for batch in batches:
            doc_ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1])
                if size > CHUNK_BYTES:
                    yield rows(doc_ids, texts)
                    doc_ids, texts, size = [], [], 0
            if doc_ids:
                yield rows(doc_ids, texts)

    return run


def _decoding(spark: SparkSession, tokenizer: str):
    """Task function from (doc_id, ids) to (doc_id, ids, decoded)."""
    spec = json.loads(tokenizer)
    if spec.get("decoder"):
        raise ValueError("only tokenizer files without a decoder section are supported")
    vocab = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    pieces = [""] * (max(vocab.values()) + 1)
    for piece, i in vocab.items():
        pieces[i] = piece
    table = spark.sparkContext.broadcast(pieces)

    def run(batches):
        piece = table.value.__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [" ".join(map(piece, np.frombuffer(ids.as_py() or b"", "<u4").tolist()))
                         for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return run


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) of every whole text.

    ``ids`` holds unsigned 32-bit little-endian token ids.  A null or empty
    text has no ids; repeated rows are encoded each; other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    return _texts(docs).mapInArrow(_encoding(docs, tokenizer), "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, decoded): pieces looked up by id and joined by one space.

    That is the text of a tokenizer file without a decoder section; special
    tokens stay.  No ids give an empty text.
    """
    return (encoded.select("doc_id", "ids")
            .mapInArrow(_decoding(encoded.sparkSession, tokenizer), DECODED))


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``decode(encode(docs))`` in one pass through each task."""
    ids, text = _encoding(docs, tokenizer), _decoding(docs.sparkSession, tokenizer)
    return _texts(docs).mapInArrow(lambda batches: text(ids(batches)), DECODED)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
