"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, data folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.

Rows that repeat a doc_id and its text are one document, of which one row is
left after the near duplicates.  Documents without a doc_id get one in the first
stage, so that the later ones can tell them apart.

A null text counts as empty: the quality rules drop it, and the later stages
would keep it as an empty document.  Languages and sources may be null.  Columns
beyond those of the documents table are ignored, whatever their names, and an
empty table gives an empty result in every stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathoflow.llm import bpe, decontamination, line_dedup, outliers, simhash
from pathoflow.session import checkpoint_root

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, each row by its own text.

    A missing doc_id is replaced by a negative number made of the text.
    """
    made = F.lit(-1).cast("long") - F.xxhash64("text").bitwiseAND(F.lit((1 << 63) - 1))
    docs = docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), made))
    row = F.xxhash64("doc_id", "text", "lang", "source")
    kept = (outliers.judge(docs.withColumn("doc_id", row)).where("kept")
            .select(F.col("doc_id").alias("row")).hint("shuffle_hash"))
    return docs.withColumn("row", row).join(kept, "row", "left_semi").select(COLUMNS)


def shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave lines that several documents share in the first of them only."""
    texts = line_dedup.drop_shared_lines(docs).select("doc_id", "text")
    about = docs.select("doc_id", "lang", "source").dropDuplicates(["doc_id"]).hint("shuffle_hash")
    return (texts.join(about, "doc_id", "left")
            .withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, in one row."""
    first = (simhash.near_duplicates(docs, shingle=3, distance=3).where("doc_id = component_id")
             .select("doc_id").hint("shuffle_hash"))
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(COLUMNS)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = decontamination.find_leaks(docs, benchmark).select("doc_id").distinct().hint("shuffle_hash")
    return docs.join(leaks, "doc_id", "left_anti").select(COLUMNS)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    tokenizer = bpe.read_tokenizer("word_bpe_49k.json")
    return bpe.encode_and_decode(docs, tokenizer).withColumn(
        "n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", shared_lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; their tables stay in the checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid4()}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
