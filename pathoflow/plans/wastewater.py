"""Wastewater signals: qPCR loads, lineage shares in sewage, and their
alignment with reported cases per sewer catchment.

All landed files of one kind arrive as one table with a ``source_file``
column; the site is the file name up to its first underscore, so every
site is processed by the same job.  Smoothing runs per (site, target) with
bounded sliding windows (see ``functions.savgol``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathoflow.functions.columns import clip_at_zero, epiweek
from pathoflow.functions.savgol import savgol_smooth_series
from pathoflow.plans.cases import (DEFAULT_AS_OF, WEEKLY_ERA_AFTER, zip_case_curation, zip_daily_cases,
                                   zip_dimension)
from pathoflow.sources.tables import WW_LINEAGE_COLUMN, read_table, value_columns

SARS2 = "sars2"
MPOX = "mpox"
OTHER_GROUP = "Other"


def site_of(source_file: str | Column) -> Column:
    """Site name: the file name without its folder, up to the first '_'."""
    f = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.substring_index(F.substring_index(f, "/", -1), "_", 1)


def target_of(source_file: str | Column) -> Column:
    """Assay target named in the file name: 'sars2' or 'mpox'."""
    f = F.col(source_file) if isinstance(source_file, str) else source_file
    name = F.substring_index(f, "/", -1)
    return F.nullif(F.regexp_extract(name, r"_(sars2|mpox)_", 1), F.lit(""))


# ---------------------------------------------------------------------- qPCR

def ww_qpcr_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All qPCR readings, distinct, tagged with site and target."""
    q = read_table(spark, data_dir, "ww_qpcr").dropDuplicates()
    return q.select(site_of("source_file").alias("site"), target_of("source_file").alias("target"),
                    "sample_date", "copies")


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last reading per series, with a month-aligned axis range."""
    s = ww_qpcr_scan(spark, data_dir).filter(F.col("copies").isNotNull())
    return (s.groupBy("site", "target")
            .agg(F.min("sample_date").alias("first_date"), F.max("sample_date").alias("last_date"))
            .withColumn("range_start", F.trunc("first_date", "month"))
            .withColumn("range_end", F.add_months(F.trunc("last_date", "month"), 1)))


def smooth_readings(readings: DataFrame, keys: list[str], window: int, polyorder: int,
                    value: str = "copies") -> DataFrame:
    """Savitzky-Golay over the non-null readings of each series, ordered by
    sample date and then value; null readings are kept with a null smoothed
    value."""
    present = readings.filter(F.col(value).isNotNull())
    smoothed = savgol_smooth_series(present, keys, "sample_date", [value], value, "smoothed",
                                    window, polyorder)
    missing = readings.filter(F.col(value).isNull()).withColumn("smoothed", F.lit(None).cast("double"))
    return smoothed.unionByName(missing)


def savgol_smooth(spark: SparkSession, data_dir: str, w: int = 11, p: int = 2) -> DataFrame:
    """Savitzky-Golay smoothing of every qPCR series by row position."""
    s = ww_qpcr_scan(spark, data_dir).filter(F.col("copies").isNotNull())
    return (savgol_smooth_series(s, ["site", "target"], "sample_date", ["copies"], "copies",
                                 "smoothed", w, p)
            .select("site", "target", "sample_date", "copies", "smoothed"))


def load_smoothed_of(scan: DataFrame) -> DataFrame:
    rows = scan.filter(F.col("target") == SARS2).select("site", "sample_date", "copies")
    return smooth_readings(rows, ["site"], 11, 2)


def ww_load_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed SARS-CoV-2 load per site (11, 2); null readings stay null."""
    return load_smoothed_of(ww_qpcr_scan(spark, data_dir)).select(
        "site", "sample_date", "copies", "smoothed")


def below_detection_flag(spark: SparkSession, data_dir: str, site: str | None = None,
                         target: str = SARS2) -> DataFrame:
    """Readings of one site (all sites when ``site`` is None) and target, with
    zero readings flagged below the detection limit."""
    s = ww_qpcr_scan(spark, data_dir).filter(F.col("target") == target)
    if site is not None:
        s = s.filter(F.col("site") == site)
    flag = F.when(F.col("copies").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("copies") == 0)
    return s.select("site", "target", "sample_date", "copies", flag.alias("below_limit"))


# ----------------------------------------------------------------- catchment

def catchment_incidence_of(zcases: DataFrame) -> DataFrame:
    daily = (zcases.groupBy("catchment", F.col("updatedate").alias("day"))
             .agg(F.coalesce(F.sum("new_cases"), F.lit(0.0)).cast("double").alias("reported_cases"),
                  F.coalesce(F.sum("population"), F.lit(0)).cast("bigint").alias("population")))
    sm = savgol_smooth_series(daily, ["catchment"], "day", ["day"], "reported_cases", "smoothed",
                              21, 2)
    rate = F.when((F.col("smoothed") >= 0) & (F.col("population") != 0),
                  F.col("smoothed") / F.col("population"))
    return sm.withColumn("rate", rate).select("catchment", "day", "reported_cases", "population",
                                              "smoothed", "rate")


def catchment_incidence(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily cases and population per sewer catchment, smoothed (21, 2), per person."""
    return catchment_incidence_of(zip_case_curation(spark, data_dir, as_of))


def ww_load_vs_cases(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw and smoothed load of each site next to its catchment's cases per 100,000."""
    scan = ww_qpcr_scan(spark, data_dir)
    load = load_smoothed_of(scan).select("site", F.col("sample_date").alias("date"), "copies",
                                         "smoothed")
    first_sample = scan.filter(F.col("target") == SARS2).agg(F.min("sample_date")).scalar()
    sites = load.select("site").distinct()
    cases = (catchment_incidence(spark, data_dir, as_of)
             .filter((F.col("day") > first_sample) & F.col("rate").isNotNull())
             .select(F.col("catchment").alias("site"), F.col("day").alias("date"),
                     (F.col("rate") * 100000.0).alias("cases_per_100k"))
             .join(sites, "site", "left_semi"))
    return load.join(cases, ["site", "date"], "full").select(
        "site", "date", "copies", "smoothed", "cases_per_100k")


def ascertainment_of(load: DataFrame, daily_cases: DataFrame) -> DataFrame:
    """Reported cases of each site and week against those that its viral load stands for.

    ``load`` holds (site, day, smoothed), ``daily_cases`` (site, day, cases).
    What a unit of load means is learned from the weeks of daily reports.
    """
    weekly = (load.filter(F.col("smoothed").isNotNull()).groupBy("site", epiweek("day").alias("epiweek"))
              .agg(F.avg(clip_at_zero(F.col("smoothed"))).alias("load"))
              .join(daily_cases.groupBy("site", epiweek("day").alias("epiweek"))
                    .agg(F.sum("cases").alias("reported")), ["site", "epiweek"]))
    daily_era = F.col("epiweek") < epiweek(F.lit(WEEKLY_ERA_AFTER).cast("date"))
    site = Window.partitionBy("site")
    base = [F.sum(F.when(daily_era, F.col(c))).over(site) for c in ("reported", "load")]
    return (weekly.withColumn("cases_per_load", F.try_divide(*base))
            .withColumn("expected", F.col("load") * F.col("cases_per_load"))
            .withColumn("ascertainment", F.try_divide("reported", "expected"))
            .select("site", "epiweek", "load", "reported", "cases_per_load", "expected", "ascertainment"))


def ww_case_ascertainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """What part of the cases that wastewater suggests was reported, per site and week."""
    load = ww_load_smoothed(spark, data_dir).select("site", F.col("sample_date").alias("day"), "smoothed")
    plants = zip_dimension(spark, data_dir).select("ziptext", "plant")
    cases = (zip_daily_cases(spark, data_dir).join(plants, "ziptext", "left")
             .select(F.coalesce("plant", F.lit("Other")).alias("site"), "day", "cases"))
    return ascertainment_of(load, cases)


# ------------------------------------------------------- lineages in sewage

def lineage_of_column(name: str) -> str:
    """``lin_v_4_x`` -> ``V.4.X``."""
    return name[len("lin_"):].upper().replace("_", ".")


def column_of_lineage(lineage: Column) -> Column:
    """``V.4.X`` -> ``lin_v_4_x`` (the wide column naming rule)."""
    return F.concat(F.lit("lin_"), F.lower(F.regexp_replace(lineage, r"\.", "_")))


def _shares(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    wide = read_table(spark, data_dir, "ww_lineage_shares")
    return wide, value_columns(wide, WW_LINEAGE_COLUMN)


def ww_lineage_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide sewage lineage percentages as (site, date, lineage, pct) rows."""
    wide, cols = _shares(spark, data_dir)
    names = ", ".join(f"'{lineage_of_column(c)}'" for c in cols)
    values = ", ".join(f"`{c}`" for c in cols)
    cells = F.expr(f"inline(arrays_zip(array({names}), array({values})))")
    return (wide.select(site_of("source_file").alias("site"), "date", cells)
            .toDF("site", "date", "lineage", "pct")
            .filter(F.col("pct").isNotNull()))


def lineage_groups_of(wide: DataFrame, cols: list[str], groups: DataFrame) -> DataFrame:
    """Roll each wide row up into the display groups, all in one pass.

    The group config (a handful of rows) becomes one array value through a
    scalar subquery; each row builds a column-name -> percentage map and sums
    the members of every group with a higher-order function.  'Other' is the
    remainder to 100, floored at 0.
    """
    config = groups.agg(F.collect_list(F.struct(
        F.col("group"), F.col("position"),
        F.transform(F.coalesce(F.col("members"), F.array().cast("array<string>")),
                    column_of_lineage).alias("cols")))).scalar()
    row_map = F.map_from_arrays(F.array(*[F.lit(c) for c in cols]),
                                F.array(*[F.col(f"`{c}`") for c in cols]))
    rows = wide.select(site_of("source_file").alias("site"), "date",
                       row_map.alias("_m"), F.explode(config).alias("_g"))
    member_sum = F.aggregate(F.col("_g.cols"), F.lit(0.0),
                             lambda acc, c: acc + F.coalesce(F.try_element_at(F.col("_m"), c),
                                                             F.lit(0.0)))
    summed = rows.select("site", "date", F.col("_g.group").alias("group"),
                         F.when(F.col("_g.group") == OTHER_GROUP, F.lit(None).cast("double"))
                         .otherwise(member_sum).alias("pct"))
    others = F.sum(F.when(F.col("group") != OTHER_GROUP, F.col("pct"))).over(
        Window.partitionBy("site", "date"))
    return summed.withColumn("pct", F.when(F.col("group") == OTHER_GROUP,
                                           F.greatest(F.lit(100.0) - F.coalesce(others, F.lit(0.0)),
                                                      F.lit(0.0)))
                             .otherwise(F.col("pct")))


def ww_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sewage lineage percentages rolled up into the configured display groups."""
    wide, cols = _shares(spark, data_dir)
    groups = read_table(spark, data_dir, "lineage_groups")
    return lineage_groups_of(wide, cols, groups).select("site", "date", "group", "pct")


def composition_smoothed_of(grouped: DataFrame) -> DataFrame:
    sm = savgol_smooth_series(grouped, ["site", "group"], "date", ["date"], "pct", "_s", 21, 1)
    sm = sm.withColumn("_s", clip_at_zero(F.col("_s")))
    total = F.sum("_s").over(Window.partitionBy("site", "date"))
    return sm.withColumn("pct", F.when(total != 0, F.col("_s") * 100.0 / total)).drop("_s")


def ww_composition_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group percentages smoothed over time (21, 1) and rescaled to 100 per day."""
    return composition_smoothed_of(ww_lineage_groups(spark, data_dir)).select(
        "site", "date", "group", "pct")


def ww_variant_load(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                    norm: str = "viral", smooth: bool = True) -> DataFrame:
    """Group shares scaled to viral copies or estimated cases per site and date."""
    if norm not in ("prevalence", "viral", "cases"):
        raise ValueError("norm must be 'prevalence', 'viral' or 'cases'")
    shares = (ww_composition_smoothed(spark, data_dir) if smooth
              else ww_lineage_groups(spark, data_dir))
    if norm == "prevalence":
        out = shares.withColumn("value", F.col("pct"))
    elif norm == "viral":
        load = (ww_load_smoothed(spark, data_dir)
                .select("site", F.col("sample_date").alias("date"), "smoothed"))
        out = shares.join(load, ["site", "date"], "inner").withColumn(
            "value", F.col("pct") / 100.0 * F.col("smoothed"))
    else:
        inc = (catchment_incidence(spark, data_dir, as_of)
               .select(F.col("catchment").alias("site"), F.col("day").alias("date"), "rate",
                       "population"))
        sampled = (ww_qpcr_scan(spark, data_dir).filter(F.col("target") == SARS2)
                   .select("site", F.col("sample_date").alias("date")).distinct())
        out = (shares.join(inc, ["site", "date"], "inner").join(sampled, ["site", "date"], "left_semi")
               .withColumn("value", F.col("pct") / 100.0 * F.col("rate") * F.col("population")))
    return out.filter(F.col("value").isNotNull()).select("site", "date", "group", "value")


# ------------------------------------------------------- SQL statements
# DuckDB statements over the landed tables stating the results of the
# queries above with their default parameters.

_SCAN_CTE = """
scan as (select split_part(split_part(source_file, '/', -1), '_', 1) as site,
                nullif(regexp_extract(split_part(source_file, '/', -1), '_(sars2|mpox)_', 1), '')
                    as target, sample_date, copies
         from (select distinct * from ww_qpcr))
"""

WW_QPCR_SCAN_SQL = f"with {_SCAN_CTE} select * from scan"

SERIES_EXTENT_SQL = f"""with {_SCAN_CTE}
select site, target, min(sample_date) as first_date, max(sample_date) as last_date,
       date_trunc('month', min(sample_date))::date as range_start,
       (date_trunc('month', max(sample_date)) + interval 1 month)::date as range_end
from scan where copies is not null group by site, target"""

BELOW_DETECTION_FLAG_SQL = f"""with {_SCAN_CTE}
select site, target, sample_date, copies, copies = 0 as below_limit from scan
where target = 'sars2'"""

WW_LINEAGE_LONG_SQL = """
with long as (unpivot (select date, source_file, columns('^lin_[a-z0-9_]+$') from ww_lineage_shares)
              on columns('^lin_[a-z0-9_]+$') into name c value pct)
select split_part(split_part(source_file, '/', -1), '_', 1) as site, date,
       replace(upper(substr(c, 5)), '_', '.') as lineage, pct
from long where pct is not null"""

WW_LINEAGE_GROUPS_SQL = """
with long as (unpivot (select date, source_file, columns('^lin_[a-z0-9_]+$') from ww_lineage_shares)
              on columns('^lin_[a-z0-9_]+$') into name c value pct),
rows_ as (select distinct split_part(split_part(source_file, '/', -1), '_', 1) as site, date
          from ww_lineage_shares),
named_groups as (select "group" from lineage_groups where "group" <> 'Other'),
members as (select "group", 'lin_' || lower(replace(unnest(members), '.', '_')) as c
            from lineage_groups where "group" <> 'Other'),
sums as (select split_part(split_part(l.source_file, '/', -1), '_', 1) as site, l.date,
                m."group", sum(l.pct) as pct
         from long l join members m on l.c = m.c group by 1, 2, 3),
named as (select r.site, r.date, g."group", coalesce(s.pct, 0) as pct
          from rows_ r cross join named_groups g
          left join sums s on s.site = r.site and s.date = r.date and s."group" = g."group")
select site, date, "group", pct from named
union all
select site, date, 'Other', greatest(100 - sum(pct), 0) from named group by site, date"""
