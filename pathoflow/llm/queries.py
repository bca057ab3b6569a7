"""The text operators applied to whole landed tables.

Each query is a function of (spark, data folder).  Texts and id lists are
returned as SHA-256 digests where a caller only has to compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathoflow.llm import (bpe, byte_bpe, chat, class_lm, decontamination, group_packing, html_text, importance,
                           line_dedup, ngram_quality, outliers, packing, simhash)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    return encoding_digests(_read(spark, data_dir, "documents"))


def encoding_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document."""
    tokenizer = bpe.read_tokenizer("word_bpe_49k.json")
    return bpe.encode_and_decode(docs, tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids packed into rows of 2,048."""
    return packing.pack_texts(_read(spark, data_dir, "documents"), "byte_bpe_50k.tiktoken",
                              row_tokens=2048, pad_id=50256)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_read(spark, data_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, with the verdict of the quality rules."""
    return outliers.judge(_read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")


def chat_digests(events: DataFrame) -> DataFrame:
    """Render a chat event log, then read turns and loss text back from the result."""
    read = chat.render(chat.fold_events(events)).select(
        "conv_id", "formatted", chat.parse(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the remaining text, as a digest, after line dedup."""
    return line_dedup.drop_shared_lines(_read(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract(_read(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return decontamination.find_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; a fifth of them, chosen by id, is not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("train"))
    return class_lm.score(docs).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_like_trusted_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity, toxicity and verdict of every document, judged by the documents labelled good and toxic."""
    labels = _read(spark, data_dir, "labels")
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0")
    return ngram_quality.judge(_read(spark, data_dir, "documents"), trusted, labels.where("toxic = 1"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the documents' token ids with its place in a training sequence; ids as a checksum."""
    docs = _read(spark, data_dir, "documents")
    pieces = group_packing.cut_texts(docs, byte_bpe.read_ranks("byte_bpe_50k.tiktoken"), end_id=1,
                                     special_tokens={"<|endoftext|>": 50256})
    return group_packing.pack(pieces, group_packing.groups_for(docs)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_drawn_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document for the benchmark's domain, with a draw of five percent."""
    return importance.resample(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"),
                               percent=5, seed=42)
