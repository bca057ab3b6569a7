"""How far wastewater runs ahead of clinics: first detections and load against cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathoflow.plans.cases import DEFAULT_AS_OF, HOME_REGION
from pathoflow.plans.inputs import sequences_input
from pathoflow.plans.wastewater import catchment_incidence, ww_lineage_long, ww_load_smoothed

#: Lags between load and cases, in days, that are compared in either direction.
MOST_LAG = 28


def lineage_first_detection(spark: SparkSession, data_dir: str, curated_root: str | None = None) -> DataFrame:
    """First detection of every lineage among patients and in sewage, and the days between.

    ``lead_days`` is positive if wastewater was first.
    """
    clinical = (sequences_input(spark, data_dir, curated_root)
                .filter((F.col("state") == HOME_REGION) & F.col("lineage").isNotNull())
                .groupBy("lineage").agg(F.min("collection_date").alias("first_clinical"),
                                        F.count(F.lit(1)).alias("sequences")))
    sewage = (ww_lineage_long(spark, data_dir).filter("pct > 0").groupBy("lineage")
              .agg(F.min(F.struct("date", "site")).alias("first"), F.count(F.lit(1)).alias("detections")))
    return clinical.join(sewage, "lineage", "full").select(
        "lineage", "first_clinical", F.coalesce("sequences", F.lit(0)).alias("sequences"),
        F.col("first.date").alias("first_wastewater"), F.col("first.site").alias("first_site"),
        F.coalesce("detections", F.lit(0)).alias("detections"),
        F.datediff("first_clinical", "first.date").alias("lead_days"))


def lead_of(load: DataFrame, incidence: DataFrame) -> DataFrame:
    """Correlation of smoothed loads (site, date, smoothed) with the incidence
    (site, date, rate) of every lag; ``best`` marks each site's highest.

    Both sides meet by period, as long as the range of lags: a load's lags
    reach into two periods at most, so it is sent twice, not once per lag.
    """
    def period(day: Column) -> Column:
        return F.floor(F.unix_date(day) / (2 * MOST_LAG + 1))

    periods = F.array_distinct(F.array(*[period(F.date_add("date", lag)) for lag in (-MOST_LAG, MOST_LAG)]))
    loads = (load.filter(F.col("smoothed").isNotNull())
             .select("site", "date", "smoothed", F.explode(periods).alias("period")))
    rates = (incidence.filter(F.col("rate").isNotNull())
             .select("site", F.col("date").alias("day"), "rate", period(F.col("date")).alias("period")))
    pairs = (loads.join(rates, ["site", "period"]).withColumn("lag", F.datediff("day", "date"))
             .filter(F.abs("lag") <= MOST_LAG))
    varied = (F.min("smoothed") < F.max("smoothed")) & (F.min("rate") < F.max("rate"))
    correlation = F.try_divide(F.covar_pop("smoothed", "rate"), F.stddev_pop("smoothed") * F.stddev_pop("rate"))
    lagged = pairs.groupBy("site", "lag").agg(
        F.count(F.lit(1)).alias("pairs"), F.when(varied, correlation).alias("correlation"))
    order = Window.partitionBy("site").orderBy(F.col("correlation").desc_nulls_last(), "lag")
    return lagged.withColumn("best", (F.row_number().over(order) == 1) & F.col("correlation").isNotNull())


def ww_case_lead(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How well each site's viral load matches its catchment's cases some days later or earlier.

    A positive ``lag`` means that wastewater leads.
    """
    load = ww_load_smoothed(spark, data_dir).withColumnRenamed("sample_date", "date")
    incidence = catchment_incidence(spark, data_dir, as_of).select(
        F.col("catchment").alias("site"), F.col("day").alias("date"), "rate")
    return lead_of(load, incidence)
