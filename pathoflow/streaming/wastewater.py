"""Streaming smoothing of wastewater loads.

qPCR readings arrive late and out of order.  A new reading changes the
smoothed values of up to ten neighbours on either side, so only these are
computed again.  Loads are kept by site and year.  A batch reads the years of a
site in which readings arrived, and as many years before and after as it takes
to hold two windows of neighbours; all other years stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathoflow.plans.wastewater import SARS2, site_of, smooth_readings, target_of
from pathoflow.streaming.buckets import BucketedTable, hash_bucket
from pathoflow.streaming.common import run_until_caught_up, state_dir, stream_table

LOAD_SCHEMA = "site STRING, sample_date DATE, copies DOUBLE, smoothed DOUBLE"
COUNT_SCHEMA = "site STRING, year INT, readings LONG"
WINDOW, POLYORDER = 11, 2
#: Sites share their buckets with others, so that there are never more than this many a year.
SITE_GROUPS = 64


def _site_group() -> Column:
    return hash_bucket("site", buckets=SITE_GROUPS)


def _site_year(year: Column) -> Column:
    return _site_group() * 10_000 + year


def _loads(batch: DataFrame) -> DataFrame:
    """Distinct SARS-CoV-2 readings of a batch."""
    return (batch.where(target_of("source_file") == SARS2)
            .select(site_of("source_file").alias("site"), "sample_date", "copies").distinct())


def years_to_read(counts: DataFrame, arrived: DataFrame, margin: int) -> DataFrame:
    """(site, year, arrived, part) of the years that readings in the ``arrived`` years can influence.

    ``counts`` has the readings of each site and year.  On both sides of an
    arrived year, years follow until they hold ``margin`` readings.  Years
    without a gap between them form one part of the site's series.
    """
    years = (counts.join(arrived.withColumn("arrived", F.lit(1)), ["site", "year"], "full")
             .fillna(0, ["readings", "arrived"]))

    def near(order: Column) -> Column:
        """Whether fewer than ``margin`` readings lie between a year and the arrived one before it."""
        so_far = Window.partitionBy("site").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        total = F.sum("readings").over(so_far)
        at_arrival = F.max(F.when(F.col("arrived") == 1, total)).over(so_far)
        return F.coalesce(total - F.col("readings") - at_arrival < margin, F.lit(False))

    in_order = Window.partitionBy("site").orderBy("year")
    return (years.withColumn("near", (F.col("arrived") == 1) | near(F.asc("year")) | near(F.desc("year")))
            .withColumn("part", F.sum((~F.col("near")).cast("int")).over(in_order))
            .where("near").select("site", "year", F.col("arrived") == 1, "part")
            .toDF("site", "year", "arrived", "part"))


def smooth_again(loads: DataFrame, years: DataFrame) -> DataFrame:
    """``loads`` with new smoothed values in the arrived ``years`` and for their neighbours."""
    placed = loads.withColumn("year", F.year("sample_date")).join(years, ["site", "year"], "left").withColumnRenamed("smoothed", "old")
    near = placed.where(F.col("part").isNotNull())
    neighbours = (Window.partitionBy("site", "part", F.isnull("copies")).orderBy("sample_date", "copies")
                  .rowsBetween(1 - WINDOW, WINDOW - 1))
    near = (smooth_readings(near, ["site", "part"], WINDOW, POLYORDER)
            .withColumn("new", F.max("arrived").over(neighbours))
            .withColumn("smoothed", F.when(F.col("new"), F.col("smoothed")).otherwise(F.col("old"))))
    columns = ["site", "sample_date", "copies", "smoothed"]
    rest = placed.where(F.col("part").isNull()).withColumnRenamed("old", "smoothed")
    return near.select(*columns).unionByName(rest.select(*columns))


def _update(loads: BucketedTable, counts: BucketedTable, new: DataFrame, batch_id: int) -> None:
    arrived = new.select("site", F.year("sample_date").alias("year")).distinct()
    site_groups = [r[0] for r in arrived.select(_site_group()).distinct().collect()]
    if not site_groups:
        return
    known = counts.read(site_groups, before=batch_id)
    years = years_to_read(known, arrived, 2 * (WINDOW - 1)).persist()
    buckets = [r[0] for r in years.select(_site_year(F.col("year"))).distinct().collect()]
    rows = (loads.read(buckets, before=batch_id).unionByName(new, allowMissingColumns=True)
            .groupBy("site", "sample_date", "copies").agg(F.max("smoothed").alias("smoothed")))
    loads.replace(batch_id, smooth_again(rows, years), _site_year(F.year("sample_date")), dict.fromkeys(buckets))
    # Readings are only ever added, so the highest count is the newest.
    sizes = loads.read(buckets).groupBy("site", F.year("sample_date").alias("year")).agg(
        F.count("copies").alias("readings"))
    counts.merge(batch_id, sizes, _site_group(),
                 lambda rows: rows.groupBy("site", "year").agg(F.max("readings").alias("readings")))
    years.unpersist()


def ww_qpcr_stream_smoothing(spark: SparkSession, data_dir: str, state_root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep smoothed SARS-CoV-2 loads current as readings stream in."""
    root = state_dir(spark, "ww_qpcr_stream_smoothing", data_dir, state_root)
    loads = BucketedTable(spark, f"{root}/loads", LOAD_SCHEMA)
    counts = BucketedTable(spark, f"{root}/counts", COUNT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _loads(batch).persist()
        _update(loads, counts, new, batch_id)
        new.unpersist()

    stream = stream_table(spark, data_dir, "ww_qpcr", max_files_per_trigger)
    run_until_caught_up(stream, f"{root}/checkpoint", handle, "ww_qpcr_stream_smoothing")
    return loads.read()
