"""Mpox: case incidence from cumulative regional totals, wastewater copies,
and the sampling calendar of a site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathoflow.functions.columns import clip_at_zero, epiweek
from pathoflow.functions.savgol import savgol_smooth_series
from pathoflow.operators import series
from pathoflow.plans.wastewater import MPOX, smooth_readings, ww_qpcr_scan
from pathoflow.sources.tables import read_table

BYTE_ORDER_MARK = "\ufeff"


def parse_loose_date(text: str | F.Column) -> F.Column:
    """``yyyy-M-d`` text with unpadded parts (and a stray byte-order mark or
    white space in front) to DATE; null when it is not a valid day."""
    t = F.col(text) if isinstance(text, str) else text
    clean = F.regexp_replace(t, "^[\\s" + BYTE_ORDER_MARK + "]+|\\s+$", "")
    pattern = r"^(\d{1,4})-(\d{1,2})-(\d{1,2})$"
    y, m, d = (F.regexp_extract(clean, pattern, i) for i in (1, 2, 3))
    padded = F.concat_ws("-", F.lpad(y, 4, "0"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(clean.rlike(pattern), F.try_to_date(padded, "yyyy-MM-dd"))


def weekly_incidence_of(totals: DataFrame) -> DataFrame:
    """Per region: first differences of the cumulative totals, summed per
    epiweek on its Sunday, spread over days (largest of the next seven days
    / 7), then smoothed (11, 2) and clipped at zero."""
    t = totals.select("region", parse_loose_date("date_text").alias("date"), "cases")
    t = t.filter(F.col("date").isNotNull())
    w = Window.partitionBy("region").orderBy("date")
    prev = F.lag("cases").over(w)
    diff = (F.col("cases") - prev).cast("double")
    t = t.withColumn("new", F.when(prev.isNull() | F.col("cases").isNull() | (diff < 0), F.lit(0.0))
                     .otherwise(diff))
    weekly = (t.groupBy("region", epiweek("date").alias("date"))
              .agg(F.sum("new").alias("weekly")))
    dense = series.densify(weekly, ["region"], "date").withColumn(
        "weekly", F.coalesce("weekly", F.lit(0.0)))
    spread = series.forward_max(dense, ["region"], "date", "weekly", "cases", days=7,
                                divisor=7.0)
    smoothed = savgol_smooth_series(spread, ["region"], "date", ["date"], "cases", "smoothed",
                                    11, 2)
    return (smoothed.withColumn("smoothed", clip_at_zero(F.col("smoothed")))
            .select("region", "date", "cases", "smoothed"))


def mpox_weekly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mpox incidence per region from cumulative case totals."""
    return weekly_incidence_of(read_table(spark, data_dir, "mpox_case_totals"))


def _busiest_site(readings: DataFrame) -> F.Column:
    """The site with the most non-null readings (ties: first by name), as a scalar."""
    return (readings.filter(F.col("copies").isNotNull()).groupBy("site")
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.min_by("site", F.struct(-F.col("n"), F.col("site")))).scalar())


def mpox_load_smoothed(spark: SparkSession, data_dir: str, main_site: str | None = None) -> DataFrame:
    """Smoothed mpox copies per site: (11, 2) at the main site, (3, 2)
    elsewhere, clipped at 0.  Without ``main_site`` the site with the most
    readings is the main site."""
    rows = (ww_qpcr_scan(spark, data_dir).filter(F.col("target") == MPOX)
            .select("site", "sample_date", "copies"))
    main = F.lit(main_site) if main_site is not None else _busiest_site(rows)
    wide = smooth_readings(rows.filter(F.col("site") == main), ["site"], 11, 2)
    narrow = smooth_readings(rows.filter(~(F.col("site") == main)), ["site"], 3, 2)
    return (wide.unionByName(narrow)
            .withColumn("smoothed", clip_at_zero(F.col("smoothed")))
            .select("site", "sample_date", "copies", "smoothed"))


def mpox_sampling_calendar(spark: SparkSession, data_dir: str, site: str | None = None,
                           region: str | None = None) -> DataFrame:
    """Daily calendar of a site's mpox sampling and below-limit readings.

    Without ``site`` the site with the most mpox readings is used; without
    ``region`` the first region by name.
    """
    rows = (ww_qpcr_scan(spark, data_dir).filter(F.col("target") == MPOX)
            .select("site", "sample_date", "copies"))
    site_c = F.lit(site) if site is not None else _busiest_site(rows)
    totals = read_table(spark, data_dir, "mpox_case_totals")
    region_c = F.lit(region) if region is not None else totals.agg(F.min("region")).scalar()
    inc = weekly_incidence_of(totals.filter(F.col("region") == region_c)).select("date")
    samples = rows.filter(F.col("site") == site_c).select(F.col("sample_date").alias("date"), "copies")
    bounds = (samples.select("date").unionByName(inc)
              .agg(F.min("date").alias("lo"), F.max("date").alias("hi")))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    flags = samples.groupBy("date").agg(
        F.lit(1).alias("sampled"),
        F.max(F.when(F.col("copies") == 0, F.lit(1))).alias("below_limit"))
    return (days.join(flags, "date", "left")
            .select("date", F.col("sampled").cast("int").alias("sampled"),
                    F.col("below_limit").cast("int").alias("below_limit")))
