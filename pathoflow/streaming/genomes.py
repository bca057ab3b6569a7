"""Streaming genome curation.

Metadata rows and lineage calls arrive as two streams, in any order; a call
may arrive before or after its genome.  Each metadata batch is screened and
stored with a hash of its raw row; each call batch is stored with its sample key.
Both are kept in buckets by sample key, repeated rows included.  The curated table
has the same buckets, and those in which something arrived are curated anew: the
rows of a sample key come together once, where repeats collapse and labs are
attributed, so a late call attaches to an early genome and vice versa.  Recency is anchored at the newest screened collection
date seen, computed when the table is read.  Where a sample key repeats on
either side, its genomes are withheld and the key is reported instead of failing
the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathoflow.functions.columns import clean_zip, epiweek, parse_iso_date, sample_key
from pathoflow.plans.genomes import (COMPANY, CURATED_SEQUENCE_COLUMNS, FAILED_CALLS,
                                     GENOME_COLUMNS, attribute, gathered, row_hash, screen)
from pathoflow.sources.tables import read_table
from pathoflow.streaming.buckets import BucketedTable, hash_bucket
from pathoflow.streaming.common import run_until_caught_up, state_dir, stream_table

GENOME_SCHEMA = ("key STRING, row_hash LONG, id STRING, collection_date DATE, "
                 "zipcode STRING, originating_lab STRING, _company BOOLEAN, state STRING")
CALL_SCHEMA = "key STRING, taxon STRING, lineage STRING"
SERVED_SCHEMA = ("key STRING, side STRING, id STRING, collection_date DATE, zipcode STRING, epiweek DATE, "
                 "sequencer STRING, provider STRING, lineage STRING, state STRING")


def screened_batch(batch: DataFrame, lists: DataFrame) -> DataFrame:
    """Screen and clean one batch of raw metadata rows."""
    hashed = (batch.withColumn("row_hash", row_hash(GENOME_COLUMNS))
              .withColumn("_company", F.coalesce(F.col("authors") == COMPANY, F.lit(False))))
    return (screen(hashed, lists)
            .withColumn("collection_date", parse_iso_date("collection_date"))
            .withColumn("zipcode", clean_zip("zipcode"))
            .withColumn("key", sample_key("id"))
            .select(*[c.split()[0] for c in GENOME_SCHEMA.split(", ")]))


def call_batch(batch: DataFrame) -> DataFrame:
    return batch.select(sample_key("taxon").alias("key"), "taxon", "lineage")


def curated_and_repeated(genomes: DataFrame, calls: DataFrame, lists: DataFrame) -> DataFrame:
    """Curated rows, and for each repeated sample key a row that names the side it repeats on.

    A key repeats if its rows differ; exact repeats of a row count once.
    """
    def one_per_key(rows: DataFrame, repeats: str) -> DataFrame:
        return gathered(rows).groupBy("key").agg(*[F.first(c).alias(c) for c in rows.columns if c != "key"],
                                                 (F.count(F.lit(1)) > 1).alias(repeats))

    attributed = attribute(one_per_key(genomes, "genome_repeats"), lists)
    called = one_per_key(calls, "call_repeats").drop("taxon")
    sides = F.array_compact(F.array(F.when(F.col("genome_repeats"), F.lit("genome")),
                                    F.when(F.col("call_repeats"), F.lit("call"))))
    curated = F.col("id").isNotNull() & (F.col("lineage").isNull() | ~F.col("lineage").isin(*FAILED_CALLS))
    columns = [c.split()[0] for c in SERVED_SCHEMA.split(", ")]
    return (attributed.join(called, "key", "full")
            .withColumn("epiweek", epiweek("collection_date"))
            .withColumn("side", F.explode_outer(sides))
            .filter(F.col("side").isNotNull() | curated)
            .select("key", "side", *[F.when(F.col("side").isNull(), F.col(c)).alias(c) for c in columns[2:]]))


def _tables(spark: SparkSession, root: str) -> tuple[BucketedTable, BucketedTable, BucketedTable]:
    return tuple(BucketedTable(spark, f"{root}/{name}", schema) for name, schema in (
        ("genomes", GENOME_SCHEMA), ("calls", CALL_SCHEMA), ("sequences", SERVED_SCHEMA)))


def upsert_sequences(spark: SparkSession, root: str, lists: DataFrame) -> None:
    """Curate the buckets in which genomes or calls have changed since they were last curated.

    A genome and its call have the same sample key and so the same bucket.
    """
    genomes, calls, sequences = _tables(spark, root)
    genome_places, call_places, served = genomes.places(), calls.places(), sequences.places()
    made_from = {b: f"{genome_places.get(b, [None])[0]} {call_places.get(b, [None])[0]}"
                 for b in genome_places.keys() | call_places.keys()}
    changed = {b: source for b, source in made_from.items() if b not in served or served[b][1] != source}
    if changed:
        rows = curated_and_repeated(genomes.read(list(changed)), calls.read(list(changed)), lists)
        sequences.replace(1 + (sequences.newest_update() or 0), rows, hash_bucket("key"), changed)


def ingest_genome_streams(spark: SparkSession, data_dir: str, state_root: str | None = None,
                          max_files_per_trigger: int | None = None) -> str:
    """Process all arrived metadata rows and calls; returns the state folder."""
    root = state_dir(spark, "genome_curation_stream", data_dir, state_root) + "/rows"
    lists = read_table(spark, data_dir, "sample_lists")
    genomes, calls, _ = _tables(spark, root)

    def handle_genomes(batch: DataFrame, batch_id: int) -> None:
        genomes.merge(batch_id, screened_batch(batch, lists), hash_bucket("key"), lambda rows: rows)

    def handle_calls(batch: DataFrame, batch_id: int) -> None:
        calls.merge(batch_id, call_batch(batch), hash_bucket("key"), lambda rows: rows)

    run_until_caught_up(stream_table(spark, data_dir, "genome_metadata", max_files_per_trigger),
                        f"{root}/checkpoint_genomes", handle_genomes, "genome_stream_metadata")
    run_until_caught_up(stream_table(spark, data_dir, "lineage_calls", max_files_per_trigger),
                        f"{root}/checkpoint_calls", handle_calls, "genome_stream_calls")
    upsert_sequences(spark, root, lists)
    return root


def genome_curation_stream(spark: SparkSession, data_dir: str, state_root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The curated sequences table kept current from the two input streams."""
    root = ingest_genome_streams(spark, data_dir, state_root, max_files_per_trigger)
    genomes, _, sequences = _tables(spark, root)
    newest = genomes.read().agg(F.max("collection_date")).scalar()
    return (sequences.read().filter(F.col("side").isNull())
            .withColumn("days_past", F.datediff(newest, F.col("collection_date")))
            .select(*CURATED_SEQUENCE_COLUMNS))


def repeated_sample_keys(spark: SparkSession, data_dir: str,
                         state_root: str | None = None) -> DataFrame:
    """Sample keys withheld from the streamed table because they repeat."""
    root = ingest_genome_streams(spark, data_dir, state_root)
    return _tables(spark, root)[2].read().filter(F.col("side").isNotNull()).select("key", "side")
