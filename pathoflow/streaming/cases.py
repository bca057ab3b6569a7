"""Streaming upsert of ZIP case reports.

Reports arrive in any order, late corrections included.  Each micro-batch
is reduced to one row per (ziptext, day) holding the non-null total with the
highest ingest_order, that ingest_order, and the highest ingest_order seen.
The reduction is associative and idempotent, so merging a batch into the
current table is the same reduction over both: an older report can never
overwrite a newer non-null total, and replays or exact repeats change nothing.
The table is kept by month, and late reports are mostly recent, so a batch
rewrites a few months only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathoflow.operators.series import utc_day
from pathoflow.streaming.buckets import BucketedTable
from pathoflow.streaming.common import run_until_caught_up, state_dir, stream_table

MERGED_SCHEMA = "ziptext STRING, day DATE, case_count DOUBLE, case_ingest BIGINT, last_ingest BIGINT"


def reduce_reports(rows: DataFrame) -> DataFrame:
    """Merge partial states (ziptext, day, case_count, case_ingest, last_ingest)."""
    return (rows.groupBy("ziptext", "day")
            .agg(F.max_by("case_count", "case_ingest").alias("case_count"),
                 F.max("case_ingest").alias("case_ingest"),
                 F.max("last_ingest").alias("last_ingest")))


def reports_to_state(reports: DataFrame) -> DataFrame:
    """Raw reports as partial states, ready for ``reduce_reports``."""
    has_value = F.col("case_count").isNotNull()
    return reports.select("ziptext", utc_day("updatedate").alias("day"), "case_count",
                          F.when(has_value, F.col("ingest_order")).alias("case_ingest"),
                          F.col("ingest_order").alias("last_ingest"))


def merged_reports(spark: SparkSession, folder: str) -> BucketedTable:
    return BucketedTable(spark, folder, MERGED_SCHEMA)


def write_batch(reports: DataFrame, folder: str, batch_id: int) -> None:
    """Merge one batch's reduced reports into the months they belong to."""
    month = F.coalesce(F.year("day") * 100 + F.month("day"), F.lit(0)).cast("long")
    merged_reports(reports.sparkSession, folder).merge(batch_id, reports, month, reduce_reports)


def case_report_upsert(spark: SparkSession, data_dir: str, state_root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the current-report table up to date with every arrived report."""
    root = state_dir(spark, "case_report_upsert", data_dir, state_root)
    merged = f"{root}/merged"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(reduce_reports(reports_to_state(batch)), merged, batch_id)

    stream = stream_table(spark, data_dir, "zip_case_reports", max_files_per_trigger)
    run_until_caught_up(stream, f"{root}/checkpoint", handle, "case_report_upsert")
    return merged_reports(spark, merged).read().select("ziptext", "day", "case_count", "last_ingest")
