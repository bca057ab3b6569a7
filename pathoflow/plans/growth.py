"""Lineage growth: landed reports as the dashboard shows them, and estimates of our own."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathoflow.functions.logistic_growth import fit_growth
from pathoflow.plans.cases import DEFAULT_AS_OF
from pathoflow.plans.inputs import sequences_input
from pathoflow.plans.variants import dictionary_list
from pathoflow.plans.wastewater import site_of, ww_lineage_groups
from pathoflow.sources.tables import read_table

#: Lineages with fewer sequences in all are left out of the report.
LEAST_SEQUENCES = 6
#: Daily growth beyond which a lineage counts as clearly growing or declining.
CLEAR_GROWTH = 0.05
#: Days before the latest date that growth is estimated from.
GROWTH_WINDOW_DAYS = 112
#: Days between the cases of an infection chain; turns a daily rate into an advantage.
SERIAL_INTERVAL_DAYS = 3.1
BOOTSTRAP_DRAWS = 1000
#: An interval as reports state it: 9.1% to 12.8%.
INTERVAL = r"^(-?\d+(?:\.\d+)?)% to (-?\d+(?:\.\d+)?)%$"


def growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of every region's lineages in each report, with ``trend`` up, down or null."""
    rate = F.nanvl("growth_rate", F.lit(None).cast("double"))
    return (read_table(spark, data_dir, "growth_rates")
            .filter(F.col("total_count") >= LEAST_SEQUENCES)
            .withColumn("trend", F.when(rate > CLEAR_GROWTH, "up").when(rate < -CLEAR_GROWTH, "down")))


def forecast_check_of(reports: DataFrame) -> DataFrame:
    """Compare projected prevalences with what the region's next report found for the same day.

    That report's own growth rates take its estimates back to the day the
    projection was made for.  ``naive_error`` is the error had nothing been
    projected, ``inside`` whether the stated interval held.
    """
    none = F.lit(None).cast("double")
    rows = reports.select("region", "lineage", "last_date", "today", "now_proportion_str",
                          *[F.nanvl(c, none).alias(c) for c in ("now_proportion", "est_proportion", "growth_rate")])
    # The first report that ends on or after a day: the least one among all that follow it.
    ends = rows.select("region", F.col("last_date").alias("at"), F.struct("last_date", "today").alias("report"))
    asked = rows.select("region", F.col("today").alias("at"), F.col("today").alias("asked"))
    onwards = (Window.partitionBy("region").orderBy(F.col("at").desc())
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    later = (ends.distinct().unionByName(asked.distinct(), allowMissingColumns=True)
             .withColumn("report", F.min("report").over(onwards)).filter(F.col("asked").isNotNull())
             .select("region", F.col("asked").alias("today"), F.col("report.last_date").alias("checked_on"),
                     F.col("report.today").alias("checked_by")))
    back = F.col("est_proportion") * F.exp(F.col("growth_rate") * F.datediff("l.today", "checked_on"))
    found = (later.alias("l").join(rows.alias("r"), (F.col("l.region") == F.col("r.region"))
                                   & (F.col("checked_on") == F.col("r.last_date"))
                                   & (F.col("checked_by") == F.col("r.today")))
             .select("l.region", "l.today", "lineage", back.alias("value")))
    sums = found.groupBy("region", "today").agg(F.sum("value").alias("all_values"))
    checked = (rows.filter(F.col("now_proportion").isNotNull()).join(later, ["region", "today"])
               .join(sums, ["region", "today"], "left")
               .join(found.withColumn("listed", F.lit(True)), ["region", "today", "lineage"], "left"))
    value = F.when(F.col("listed"), F.col("value")).otherwise(0.0)
    bounds = [F.regexp_extract("now_proportion_str", INTERVAL, i).try_cast("double") / 100 for i in (1, 2)]
    return (checked.withColumn("observed", F.try_divide(value, "all_values"))
            .select("region", "lineage", "today", "now_proportion", "checked_on", "observed",
                    (F.col("now_proportion") - F.col("observed")).alias("error"),
                    (F.col("est_proportion") - F.col("observed")).alias("naive_error"),
                    F.when(bounds[0].isNotNull(), F.col("observed").between(*bounds)).alias("inside")))


def growth_forecast_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each projected prevalence of the landed growth reports was off."""
    return forecast_check_of(read_table(spark, data_dir, "growth_rates"))


def ww_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth advantage of every site's lineages in wastewater, as landed."""
    lineage = F.when(F.col("lineage") == "Recombinants", "Other recombinants").otherwise(F.col("lineage"))
    return read_table(spark, data_dir, "ww_growth_rates").select(
        site_of("source_file").alias("site"), lineage.alias("lineage"),
        F.col("estimated_advantage").alias("growth_advantage"), "bootstrap_interval")


def _fitted(days: Column, hits: Column, trials: Column) -> Column:
    """(level, rate, error) of the growth fit to arrays of days, hits and trials."""
    @F.pandas_udf("level double, rate double, error double")
    def run(days: pd.Series, hits: pd.Series, trials: pd.Series) -> pd.DataFrame:
        fits = [np.ravel(fit_growth(np.asarray(d, float), np.asarray(h, float)[None], np.asarray(n, float)[None]))
                for d, h, n in zip(days, hits, trials)]
        return pd.DataFrame(fits, columns=["level", "rate", "error"])

    return run(days, hits, trials)


def lineage_growth_of(sequences: DataFrame, voc: DataFrame, as_of: str) -> DataFrame:
    """Growth rate and prevalence of every lineage in each region.

    Sequences are counted by week first; the fits see one number per week.
    Lineages with few sequences in the window are left out.  Prevalences are
    rescaled to sum to one over the lineages that have a growth rate.
    """
    weekly = (sequences.filter(F.col("lineage").isNotNull() & F.col("epiweek").isNotNull())
              .groupBy("state", "lineage", "epiweek").agg(F.count(F.lit(1)).alias("n")))
    totals = weekly.groupBy("state", "epiweek").agg(F.sum("n").alias("n"))
    ends = totals.groupBy("state").agg(F.max("epiweek").alias("last_date")).withColumn(
        "first_date", F.date_sub("last_date", GROWTH_WINDOW_DAYS))
    regions = (totals.join(ends, "state").filter(F.col("epiweek") >= F.col("first_date"))
               .groupBy("state", "first_date", "last_date")
               .agg(F.sort_array(F.collect_list(F.struct("epiweek", "n"))).alias("weeks")))
    lineages = weekly.groupBy("state", "lineage").agg(
        F.sum("n").alias("total_count"),
        F.map_from_entries(F.collect_list(F.struct("epiweek", "n"))).alias("own"))
    hits = F.transform("weeks", lambda w: F.coalesce(F.try_element_at("own", w["epiweek"]), F.lit(0)))
    rows = (lineages.join(regions, "state").withColumn("hits", hits)
            .withColumn("recent_counts", F.aggregate("hits", F.lit(0).cast("long"), lambda a, n: a + n))
            .filter(F.col("recent_counts") >= LEAST_SEQUENCES))
    days = F.transform("weeks", lambda w: F.datediff(w["epiweek"], F.col("last_date")))
    rows = rows.withColumn("fit", _fitted(days, F.col("hits"), F.col("weeks.n")))

    def known(column):
        return F.nanvl(column, F.lit(None).cast("double"))

    region = Window.partitionBy("state")
    rate, error = F.col("growth_rate"), 1.96 * known(F.col("fit.error"))
    ahead = F.datediff(F.lit(as_of).cast("date"), "last_date")
    rows = (rows.withColumn("growth_rate", known(F.col("fit.rate")))
            .withColumn("p", 1 / (1 + F.exp(-known(F.col("fit.level")))))
            .withColumn("est_proportion", F.col("p") / F.sum("p").over(region))
            .withColumn("p", F.col("est_proportion") * F.exp(rate * ahead))
            .withColumn("now_proportion", F.col("p") / F.sum("p").over(region)))
    return rows.join(voc, "lineage", "left").select(
        "state", "lineage", "variant", "total_count", "recent_counts", "est_proportion", "now_proportion",
        "growth_rate", (rate - error).alias("growth_lower"), (rate + error).alias("growth_upper"),
        "first_date", "last_date")


def lineage_growth(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                   curated_root: str | None = None) -> DataFrame:
    """Growth of every lineage, estimated from the curated sequences and projected to ``as_of``."""
    return lineage_growth_of(sequences_input(spark, data_dir, curated_root),
                             dictionary_list(spark, data_dir, "voc"), as_of)


def ww_growth_of(groups: DataFrame, seed: int = 0) -> DataFrame:
    """Growth advantage of every lineage group (site, date, group, pct) with a bootstrap interval."""
    latest = F.max("date").over(Window.partitionBy("site"))
    recent = (groups.withColumn("day", F.datediff("date", latest))
              .filter(F.col("day") >= -GROWTH_WINDOW_DAYS))

    def estimate(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["day", "pct"])
        days, share = rows["day"].to_numpy(float), np.clip(rows["pct"].to_numpy(float) / 100, 0, 1)
        random = np.random.default_rng([seed, crc32("/".join(map(str, key)).encode())])
        draws = random.multinomial(len(days), np.full(len(days), 1 / len(days)), BOOTSTRAP_DRAWS)
        weights = np.vstack([np.ones(len(days)), draws])
        rates = fit_growth(days, weights * share, weights)[1]
        drawn = rates[1:][np.isfinite(rates[1:])] * SERIAL_INTERVAL_DAYS
        known = np.isfinite(rates[0]) and len(drawn) > 0
        lower, upper = np.percentile(drawn, [2.5, 97.5]) if known else (None, None)
        rate = float(rates[0]) if np.isfinite(rates[0]) else None
        return pd.DataFrame([(*key, rows["day"].nunique(), rate, rate and rate * SERIAL_INTERVAL_DAYS, lower, upper)],
                            columns=["site", "group", "samples", "growth_rate", "advantage", "lower", "upper"])

    return recent.select("site", "group", "day", "pct").groupBy("site", "group").applyInPandas(
        estimate, "site string, group string, samples long, growth_rate double, advantage double, "
                  "lower double, upper double")


def ww_growth_estimates(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Current growth advantage of every lineage group in the sewage of each site."""
    return ww_growth_of(ww_lineage_groups(spark, data_dir), seed)


GROWTH_REPORT_SQL = """
select *, case when isnan(growth_rate) then null when growth_rate > 0.05 then 'up'
               when growth_rate < -0.05 then 'down' end as trend
from growth_rates where total_count > 5"""

GROWTH_FORECAST_CHECK_SQL = r"""
with clean as (select region, lineage, last_date, today, now_proportion_str,
                      case when not isnan(now_proportion) then now_proportion end as now_p,
                      case when not isnan(est_proportion) then est_proportion end as est_p,
                      case when not isnan(growth_rate) then growth_rate end as rate
               from growth_rates),
later as (select a.region, a.today, min((b.last_date, b.today)) as report
          from (select distinct region, today from clean) a
          join (select distinct region, last_date, today from clean) b
            on a.region = b.region and b.last_date >= a.today group by all),
found as (select l.region, l.today, c.lineage, c.est_p * exp(c.rate * (l.today - c.last_date)) as value
          from later l join clean c on l.region = c.region and l.report = (c.last_date, c.today)),
sums as (select region, today, sum(value) as total from found group by all),
checked as (select c.*, l.report[1] as checked_on,
                   case when f.lineage is null then 0 else f.value end / nullif(s.total, 0) as observed,
                   regexp_extract(now_proportion_str, '^([0-9.]+)% to ([0-9.]+)%$', ['low', 'high']) as bounds
            from clean c left join later l on c.region = l.region and c.today = l.today
            left join sums s on c.region = s.region and c.today = s.today
            left join found f on c.region = f.region and c.today = f.today and c.lineage = f.lineage
            where c.now_p is not null)
select region, lineage, today, now_p, checked_on, observed, now_p - observed, est_p - observed,
       observed between try_cast(bounds.low as double) / 100 and try_cast(bounds.high as double) / 100
from checked"""

WW_GROWTH_REPORT_SQL = r"""
select regexp_extract(source_file, '([^/_]*)[^/]*$', 1) as site,
       case when lineage = 'Recombinants' then 'Other recombinants' else lineage end as lineage,
       estimated_advantage as growth_advantage, bootstrap_interval
from ww_growth_rates"""
