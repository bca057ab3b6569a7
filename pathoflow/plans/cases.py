"""Case-series curation: ZIP snapshots and state files into one daily table.

ZIP reports arrive as cumulative totals, several per day, with late
corrections, dips and a switch from daily to about weekly publication after
2021-06-28.  The state feed lands as wide files, one column per day.  The
jobs below repair both into a long table keyed by (state, ziptext, day) with
cumulative and new cases, population, catchment and recency.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathoflow.functions.columns import strip_ws
from pathoflow.operators import series
from pathoflow.operators.checks import assert_unique
from pathoflow.sources.tables import STATE_DAY_COLUMN, read_table, table_path, value_columns

# Region names: the home county (ZIP-level cases) and the border state.
HOME_REGION = "Harbor County"
BORDER_REGION = "Costa Alta"
BORDER_STATE_NAME = "COSTA ALTA"
# ZIP reports turn about weekly after this day.
WEEKLY_ERA_AFTER = "2021-06-28"
# Days a state file may be older than the run date and still be used.
STATE_LOOKBACK_DAYS = 10
DEFAULT_AS_OF = "2024-06-30"
CURATED_CASE_COLUMNS = ["updatedate", "ziptext", "state", "case_count", "new_cases",
                        "population", "days_past", "catchment"]


def _date(value) -> F.Column:
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(str(value)).cast("date")


# ---------------------------------------------------------------- ZIP reports

def report_dedup_of(reports: DataFrame) -> DataFrame:
    """Collapse the reports of one ZIP and UTC day into one.

    case_count is the non-null value with the highest ingest_order; reports
    counts distinct report rows.  Exact repeats collapse in the first,
    map-side-combined aggregation, so a heavily repeated report never lands
    whole in one task.
    """
    per_report = (reports
                  .select("ziptext", series.utc_day("updatedate").alias("day"),
                          "ingest_order", "case_count")
                  .groupBy("ziptext", "day", "ingest_order")
                  .agg(F.max("case_count").alias("case_count")))
    return (per_report.groupBy("ziptext", "day")
            .agg(F.max_by("case_count",
                          F.when(F.col("case_count").isNotNull(), F.col("ingest_order")))
                 .alias("case_count"),
                 F.count(F.lit(1)).alias("reports")))


def report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ZIP and report day: latest non-null total by arrival."""
    return report_dedup_of(read_table(spark, data_dir, "zip_case_reports"))


def cumulative_to_incident(spark: SparkSession, data_dir: str, first: str = "value") -> DataFrame:
    """Daily new cases per ZIP from its cumulative totals, negatives clipped to 0."""
    d = (report_dedup(spark, data_dir)
         .select("ziptext", "day", F.coalesce("case_count", F.lit(0.0)).alias("case_count")))
    return series.incident(d, ["ziptext"], "day", "case_count", "new_cases", first)


def monotone_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative totals repaired to never fall (missing totals count as 0)."""
    d = report_dedup(spark, data_dir).select("ziptext", "day", "case_count")
    return series.running_max(d, ["ziptext"], "day", "case_count", "repaired")


def zip_daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per ZIP and day, whatever the rhythm of its reports.

    The rise of the repaired total since the previous report day is spread
    evenly over the days after that one, so no case is lost or counted twice.
    The first report of a ZIP gives no days.  ``report_day`` is the day of the
    report that the cases came with.
    """
    w = Window.partitionBy("ziptext").orderBy("day")
    rises = monotone_repair(spark, data_dir).select(
        "ziptext", "day", (F.col("repaired") - F.lag("repaired").over(w)).alias("rise"),
        F.datediff("day", F.lag("day").over(w)).alias("days")).filter(F.col("days").isNotNull())
    return rises.select("ziptext", F.explode(F.sequence(F.date_sub("day", F.col("days") - 1), "day")).alias("day"),
                        (F.col("rise") / F.col("days")).alias("cases"), F.col("day").alias("report_day"))


def daily_densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ZIP and day between its first and last report day."""
    d = (report_dedup(spark, data_dir)
         .select("ziptext", "day", "case_count", F.lit(True).alias("reported")))
    return (series.densify(d, ["ziptext"], "day")
            .select("ziptext", "day", "case_count",
                    F.coalesce("reported", F.lit(False)).alias("reported")))


def weekly_to_daily_of(incidents: DataFrame) -> DataFrame:
    """Spread weekly-era reports over days.

    Each day from a ZIP's first to last weekly-era report gets the largest
    report dated from that day to six days later, divided by 7; null when the
    coming week has no report.
    """
    weekly = incidents.filter(F.col("day") > _date(WEEKLY_ERA_AFTER)).select("ziptext", "day", "new_cases")
    dense = series.densify(weekly, ["ziptext"], "day")
    return (series.forward_max(dense, ["ziptext"], "day", "new_cases", "spread",
                               days=7, divisor=7.0)
            .select("ziptext", "day", F.col("spread").alias("new_cases")))


def weekly_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly-era case reports spread over days (largest coming report / 7)."""
    return weekly_to_daily_of(cumulative_to_incident(spark, data_dir, "value"))


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of daily new cases per ZIP, null on days without a value."""
    d = weekly_to_daily(spark, data_dir)
    return series.running_sum_masked(d, ["ziptext"], "day", "new_cases", "case_count")


def days_before_anchor(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Days from each ZIP report day to the run date."""
    d = report_dedup(spark, data_dir).select("ziptext", "day")
    return d.withColumn("days_past", F.datediff(_date(as_of), F.col("day")))


# ------------------------------------------------------------- ZIP dimension

def parse_population(text: str | F.Column) -> F.Column:
    """Population text with thousands separators to BIGINT; null when not an integer."""
    t = strip_ws(F.regexp_replace(F.col(text) if isinstance(text, str) else text, ",", ""))
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("bigint"))


def catchment_of(plant: str | F.Column) -> F.Column:
    """Site name of a treatment plant: the name with every space removed."""
    p = F.col(plant) if isinstance(plant, str) else plant
    return F.regexp_replace(p, " ", "")


def zip_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP -> population and catchment; fails when a ZIP occurs twice.

    The check aggregates the dimension once and names the repeated ZIPs.
    Joins against it are left to adaptive execution, which broadcasts it
    only once its measured size is small.
    """
    areas = read_table(spark, data_dir, "zip_areas")
    assert_unique(areas, ["zip"], "zip_areas")
    return areas.select(F.col("zip").alias("ziptext"),
                        parse_population("total_population").alias("population"),
                        catchment_of("treatment_plant").alias("plant"))


def population_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population per ZIP-day row of the deduplicated reports."""
    d = report_dedup(spark, data_dir).select("ziptext", "day")
    z = zip_dimension(spark, data_dir).select("ziptext", "population")
    return d.join(z, "ziptext", "left").select("ziptext", "day", "population")


def catchment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wastewater catchment per ZIP-day row, 'Other' when unknown, no fan-out."""
    d = report_dedup(spark, data_dir).select("ziptext", "day")
    z = zip_dimension(spark, data_dir).select("ziptext", "plant")
    return (d.join(z, "ziptext", "left")
            .select("ziptext", "day", F.coalesce("plant", F.lit("Other")).alias("catchment")))


# ------------------------------------------------------------ curated series

def zip_case_curation(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily per-ZIP cumulative and new cases with population, catchment, recency.

    Steps: report_dedup (null totals as 0), first differences clipped at 0,
    weekly-era reports spread over days, running total masked where the
    daily value is unknown, then the ZIP dimension.  Days up to 2021-06-28
    keep report days only; later days are densified per ZIP.
    """
    dim = zip_dimension(spark, data_dir)
    dedup = (report_dedup(spark, data_dir)
             .select("ziptext", "day", F.coalesce("case_count", F.lit(0.0)).alias("case_count")))
    inc = (series.incident(dedup, ["ziptext"], "day", "case_count", "new_cases", "value")
           .select("ziptext", "day", "new_cases"))
    # Both eras stay in one series: it is read once and shuffled once for all windows.
    weekly = F.col("day") > _date(WEEKLY_ERA_AFTER)
    dense = series.densify(inc, ["ziptext"], "day", after=weekly)
    spread = series.forward_max(dense, ["ziptext"], "day", "new_cases", "spread", days=7, divisor=7.0)
    daily = spread.select("ziptext", "day", F.when(weekly, F.col("spread")).otherwise(F.col("new_cases"))
                          .alias("new_cases"))
    totals = series.running_sum_masked(daily, ["ziptext"], "day", "new_cases", "case_count")
    return (totals.join(dim, "ziptext", "left")
            .select(F.col("day").alias("updatedate"), "ziptext",
                    F.lit(HOME_REGION).alias("state"), "case_count", "new_cases",
                    "population",
                    F.datediff(_date(as_of), F.col("day")).alias("days_past"),
                    F.coalesce("plant", F.lit("Other")).alias("catchment")))


# -------------------------------------------------------------- state files

def file_date_of(file_name: str | F.Column) -> F.Column:
    """The yyyyMMdd stamp of a landed file name as a DATE."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.to_date(F.regexp_extract(f, r"(\d{8})\D*$", 1), "yyyyMMdd")


def chosen_state_file(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> str:
    """Name of the newest state file stamped within the ten-day lookback.

    Only the file_name column is scanned; raises when no file qualifies.
    """
    files = (spark.read.schema("file_name STRING")
             .parquet(table_path(data_dir, "state_case_files")).distinct()
             .withColumn("file_date", file_date_of("file_name"))
             .filter((F.col("file_date") <= _date(as_of))
                     & (F.col("file_date") >= F.date_sub(_date(as_of), STATE_LOOKBACK_DAYS - 1))))
    best = files.orderBy(F.col("file_date").desc(), F.col("file_name").desc()).limit(1).collect()
    if not best:
        raise LookupError(f"no state case file stamped within {STATE_LOOKBACK_DAYS} days "
                          f"on or before {as_of}")
    return best[0]["file_name"]


def latest_state_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Identifying columns of the rows of the chosen state file."""
    name = chosen_state_file(spark, data_dir, as_of)
    return (read_table(spark, data_dir, "state_case_files")
            .filter(F.col("file_name") == name)
            .select("file_name", file_date_of("file_name").alias("file_date"),
                    "cve_ent", "nombre", "poblacion"))


def _unpivot_days(wide: DataFrame, ids: list[str]) -> DataFrame:
    """Wide day columns to (day, value) rows, keeping only non-null values.

    Two parallel arrays (day stamps, values) are zipped and exploded by one
    generator.  The expression is handed to Spark as one SQL string: a
    1,500-column unpivot built column by column costs seconds of planning.
    """
    days = value_columns(wide, STATE_DAY_COLUMN)
    stamps = ", ".join(f"'{STATE_DAY_COLUMN.match(c).group(1)}'" for c in days)
    values = ", ".join(f"`{c}`" for c in days)
    cells = F.expr(f"inline(arrays_zip(array({stamps}), array({values})))")
    return (wide.select(*ids, cells)
            .toDF(*ids, "d", "v")
            .filter(F.col("v").isNotNull())
            .select(*ids, F.to_date("d", "yyyyMMdd").alias("day"), F.col("v").alias("value")))


def state_cases_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed state file unpivoted to (file_date, state, day) rows."""
    wide = read_table(spark, data_dir, "state_case_files")
    long = _unpivot_days(wide.withColumn("file_date", file_date_of("file_name")),
                         ["file_date", "nombre"])
    w = F.sum("value").over(Window.partitionBy("file_date", "nombre").orderBy("day")
                            .rowsBetween(Window.unboundedPreceding, 0))
    return long.select("file_date", "nombre", "day", F.col("value").alias("new_cases"),
                       w.alias("case_count"))


def state_case_curation(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily new and cumulative cases per state from the latest landed file."""
    name = chosen_state_file(spark, data_dir, as_of)
    wide = read_table(spark, data_dir, "state_case_files").filter(F.col("file_name") == name)
    long = _unpivot_days(wide, ["nombre", "poblacion"])
    w = Window.partitionBy("nombre").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (long.withColumn("case_count", F.sum("value").over(w).cast("double"))
            .filter(F.col("case_count") > 0)
            .select(F.col("day").alias("updatedate"),
                    F.lit(None).cast("string").alias("ziptext"),
                    F.col("nombre").alias("state"), "case_count",
                    F.col("value").cast("double").alias("new_cases"),
                    F.col("poblacion").alias("population"),
                    F.datediff(_date(as_of), F.col("day")).alias("days_past"),
                    F.lit(None).cast("string").alias("catchment")))


def case_curation(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The curated cases table: ZIP series and state series, unioned by name."""
    z = zip_case_curation(spark, data_dir, as_of)
    s = state_case_curation(spark, data_dir, as_of)
    return z.unionByName(s, allowMissingColumns=True).select(*CURATED_CASE_COLUMNS)


def region_cases(cases: DataFrame, region: str, window: int | None = None) -> DataFrame:
    """Rows of one region, optionally within ``window`` days; both filters apply."""
    if region == HOME_REGION:
        keep = F.col("ziptext").isNotNull()
    elif region == BORDER_REGION:
        keep = F.col("state") == BORDER_STATE_NAME
    else:
        raise ValueError(f"unknown region {region!r}")
    if window is not None:
        keep = keep & (F.col("days_past") <= int(window))
    return cases.filter(keep)


def case_window_filter(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                       region: str = HOME_REGION, window: int | None = None) -> DataFrame:
    """Curated cases of one region, optionally limited to recent days."""
    return region_cases(case_curation(spark, data_dir, as_of), region, window)


def latest_zip_totals_of(zcases: DataFrame) -> DataFrame:
    """Per ZIP, each column's value on the latest day where it is not null."""
    def latest(c):
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.col("updatedate"))).alias(c)
    return zcases.groupBy("ziptext").agg(
        F.max("updatedate").alias("updatedate"), latest("case_count"), latest("new_cases"),
        latest("population"), latest("catchment"))


def latest_zip_totals(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The latest known value of each case column per ZIP."""
    return latest_zip_totals_of(zip_case_curation(spark, data_dir, as_of))


def zip_menu(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sorted ZIP codes that have case data, numbered from 1.

    The numbering window runs over distinct ZIPs only (a dimension), not
    over case rows.
    """
    z = (zip_case_curation(spark, data_dir, as_of).select("ziptext")
         .filter(F.col("ziptext").isNotNull()).distinct())
    return z.withColumn("position", F.row_number().over(Window.orderBy("ziptext")))


# ------------------------------------------------------- SQL statements
# DuckDB statements over the landed tables (registered as views under their
# names) that state the results of the queries above with the default
# parameters; the tests compare each query with its statement.

_DEDUP_CTE = """
dedup_rows as (select distinct ziptext, cast(timezone('UTC', updatedate) as date) as day,
                      ingest_order, case_count
               from zip_case_reports),
dedup as (select ziptext, day,
                 arg_max(case_count, ingest_order) filter (where case_count is not null)
                     as case_count,
                 count(*) as reports
          from dedup_rows group by ziptext, day),
incidents as (select ziptext, day, coalesce(case_count, 0) as case_count,
                     case when lag(coalesce(case_count, 0)) over w is null
                          then coalesce(case_count, 0)
                          else greatest(coalesce(case_count, 0)
                                        - lag(coalesce(case_count, 0)) over w, 0) end
                         as new_cases
              from dedup window w as (partition by ziptext order by day)),
weekly_reports as (select ziptext, day, new_cases from incidents where day > date '2021-06-28'),
weekly_bounds as (select ziptext, min(day) as lo, max(day) as hi from weekly_reports group by 1),
weekly_days as (select ziptext, cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as day
                from weekly_bounds),
weekly_spread as (select wd.ziptext, wd.day,
                         max(wr.new_cases) over (partition by wd.ziptext order by wd.day
                             range between current row and interval 6 days following) / 7.0
                             as new_cases
                  from weekly_days wd left join weekly_reports wr
                    on wd.ziptext = wr.ziptext and wd.day = wr.day)
"""

REPORT_DEDUP_SQL = f"with {_DEDUP_CTE} select ziptext, day, case_count, reports from dedup"

CUMULATIVE_TO_INCIDENT_SQL = f"with {_DEDUP_CTE} select ziptext, day, case_count, new_cases from incidents"

MONOTONE_REPAIR_SQL = f"""with {_DEDUP_CTE}
select ziptext, day, case_count,
       max(coalesce(case_count, 0)) over (partition by ziptext order by day
                                          rows between unbounded preceding and current row)
           as repaired
from dedup"""

ZIP_DAILY_CASES_CTE = f"""{_DEDUP_CTE},
repaired as (select ziptext, day, max(coalesce(case_count, 0)) over (
                 partition by ziptext order by day rows between unbounded preceding and current row) as total
             from dedup),
rises as (select ziptext, day, total - lag(total) over w as rise, cast(day - lag(day) over w as integer) as days
          from repaired window w as (partition by ziptext order by day)),
zip_daily_cases as (select ziptext, cast(unnest(generate_series(day - days + 1, day, interval 1 day)) as date) as day,
                           rise / days as cases, day as report_day
                    from rises where days is not null)
"""

ZIP_DAILY_CASES_SQL = f"with {ZIP_DAILY_CASES_CTE} select ziptext, day, cases, report_day from zip_daily_cases"

DAILY_DENSIFY_SQL = f"""with {_DEDUP_CTE},
bounds as (select ziptext, min(day) as lo, max(day) as hi from dedup group by 1),
days as (select ziptext, cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as day
         from bounds)
select days.ziptext, days.day, dedup.case_count, dedup.reports is not null as reported
from days left join dedup on days.ziptext = dedup.ziptext and days.day = dedup.day"""

WEEKLY_TO_DAILY_SQL = f"with {_DEDUP_CTE} select ziptext, day, new_cases from weekly_spread"

RUNNING_TOTAL_SQL = f"""with {_DEDUP_CTE}
select ziptext, day, new_cases,
       case when new_cases is not null then
            sum(new_cases) over (partition by ziptext order by day
                                 rows between unbounded preceding and current row) end
           as case_count
from weekly_spread"""

DAYS_BEFORE_ANCHOR_SQL = f"""with {_DEDUP_CTE}
select ziptext, day, cast(date '2024-06-30' - day as integer) as days_past from dedup"""

_ZIP_CASES_CTE = f"""{_DEDUP_CTE},
areas as (select zip as ziptext,
                 case when regexp_matches(trim(replace(total_population, ',', '')), '^[+-]?[0-9]+$')
                      then cast(trim(replace(total_population, ',', '')) as bigint) end
                     as population,
                 replace(treatment_plant, ' ', '') as plant
          from zip_areas),
zip_daily as (select ziptext, day, new_cases from incidents where day <= date '2021-06-28'
              union all select ziptext, day, new_cases from weekly_spread),
zip_cases as (select z.day as updatedate, z.ziptext, 'Harbor County' as state,
                     case when z.new_cases is not null then
                          sum(z.new_cases) over (partition by z.ziptext order by z.day
                              rows between unbounded preceding and current row) end as case_count,
                     z.new_cases, a.population,
                     cast(date '2024-06-30' - z.day as integer) as days_past,
                     coalesce(a.plant, 'Other') as catchment
              from zip_daily z left join areas a on z.ziptext = a.ziptext)
"""

ZIP_CASE_CURATION_SQL = f"with {_ZIP_CASES_CTE} select * from zip_cases"

_STATE_CASES_CTE = """
state_files as (select distinct file_name,
                       strptime(regexp_extract(file_name, '([0-9]{8})[^0-9]*$', 1), '%Y%m%d')::date
                           as file_date
                from state_case_files),
chosen as (select file_name from state_files
           where file_date between date '2024-06-30' - 9 and date '2024-06-30'
           order by file_date desc, file_name desc limit 1),
state_long as (unpivot (select * exclude (file_name, cve_ent) from state_case_files
                        where file_name = (select file_name from chosen))
               on columns('^d_[0-9]{8}$') into name d value v),
state_cases as (select updatedate, ziptext, state, case_count, new_cases, population,
                       days_past, catchment
                from (select strptime(substr(d, 3), '%Y%m%d')::date as updatedate,
                             cast(null as varchar) as ziptext, nombre as state,
                             cast(sum(v) over (partition by nombre
                                  order by strptime(substr(d, 3), '%Y%m%d')
                                  rows between unbounded preceding and current row) as double)
                                 as case_count,
                             cast(v as double) as new_cases, poblacion as population,
                             cast(date '2024-06-30' - strptime(substr(d, 3), '%Y%m%d')::date
                                  as integer) as days_past,
                             cast(null as varchar) as catchment
                      from state_long)
                where case_count > 0)
"""

STATE_CASE_CURATION_SQL = f"with {_STATE_CASES_CTE} select * from state_cases"

CASES_CTE = f"""{_ZIP_CASES_CTE}, {_STATE_CASES_CTE},
cases as (select * from zip_cases union all by name select * from state_cases)
"""

CASE_CURATION_SQL = f"with {CASES_CTE} select * from cases"

LATEST_ZIP_TOTALS_SQL = f"""with {_ZIP_CASES_CTE}
select ziptext, max(updatedate) as updatedate,
       arg_max(case_count, updatedate) filter (where case_count is not null) as case_count,
       arg_max(new_cases, updatedate) filter (where new_cases is not null) as new_cases,
       arg_max(population, updatedate) filter (where population is not null) as population,
       arg_max(catchment, updatedate) filter (where catchment is not null) as catchment
from zip_cases group by ziptext"""

ZIP_MENU_SQL = f"""with {_ZIP_CASES_CTE}
select ziptext, cast(row_number() over (order by ziptext) as integer) as position
from (select distinct ziptext from zip_cases where ziptext is not null)"""

STATE_CASES_LONG_SQL = """
with long as (unpivot (select file_name, nombre, columns('^d_[0-9]{8}$') from state_case_files)
              on columns('^d_[0-9]{8}$') into name d value v)
select strptime(regexp_extract(file_name, '([0-9]{8})[^0-9]*$', 1), '%Y%m%d')::date as file_date,
       nombre, strptime(substr(d, 3), '%Y%m%d')::date as day, v as new_cases,
       sum(v) over (partition by file_name, nombre order by d
                    rows between unbounded preceding and current row) as case_count
from long"""

CASE_WINDOW_FILTER_SQL = f"with {CASES_CTE} select * from cases where ziptext is not null"

POPULATION_JOIN_SQL = f"""with {_ZIP_CASES_CTE}
select d.ziptext, d.day, a.population from dedup d left join areas a on d.ziptext = a.ziptext"""

CATCHMENT_JOIN_SQL = f"""with {_ZIP_CASES_CTE}
select d.ziptext, d.day, coalesce(a.plant, 'Other') as catchment
from dedup d left join areas a on d.ziptext = a.ziptext"""

LATEST_STATE_SNAPSHOT_SQL = f"""with {_STATE_CASES_CTE}
select s.file_name, f.file_date, s.cve_ent, s.nombre, s.poblacion
from state_case_files s join state_files f on s.file_name = f.file_name
where s.file_name = (select file_name from chosen)"""
