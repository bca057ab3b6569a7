"""Sequencing coverage: how much of the epidemic was sequenced.

The flagship question is "what fraction of a region's new cases was
sequenced in each epidemiological week?".  Sequences and cases are first
aggregated to (series key, day), which bounds every later window by the
calendar span; the two daily sets are aligned with a full outer join and
repaired with running windows partitioned by the series key, so one job
serves one region or every ZIP at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathoflow.functions.columns import epiweek, guarded_ratio
from pathoflow.plans.cases import CASES_CTE, DEFAULT_AS_OF, HOME_REGION, latest_zip_totals_of, region_cases
from pathoflow.plans.genomes import SEQUENCES_CTE, sequence_window_filter_of
from pathoflow.plans.inputs import cases_input, sequences_input, zip_cases_input


def _zip_list(zips) -> list[str] | None:
    if zips is None:
        return None
    return [zips] if isinstance(zips, str) else list(zips)


def coverage_series(seq_daily: DataFrame, case_daily: DataFrame, keys: list[str]) -> DataFrame:
    """Align daily sequence counts and case totals per series key.

    ``seq_daily``: keys, date, new_sequences.  ``case_daily``: keys, date,
    total (may be null).  Output per key and day of either input: cases =
    running maximum of the total (missing as 0); sequences = running sum of
    new_sequences (missing as 0); new_cases = day-over-day increase of cases,
    0 on the first row.
    """
    both = seq_daily.join(case_daily, [*keys, "date"], "full")
    w = Window.partitionBy(*keys).orderBy("date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = (both
         .withColumn("new_sequences", F.coalesce(F.col("new_sequences").cast("double"), F.lit(0.0)))
         .withColumn("cases", F.max(F.coalesce(F.col("total").cast("double"), F.lit(0.0))).over(upto))
         .withColumn("sequences", F.sum("new_sequences").over(upto)))
    prev = F.lag("cases").over(w)
    return d.withColumn("new_cases", F.when(prev.isNull(), F.lit(0.0))
                        .otherwise(F.greatest(F.col("cases") - prev, F.lit(0.0))))


def weekly_fraction_of(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Epiweek sums of the daily series; weeks without sequences dropped."""
    return (daily.groupBy(*keys, epiweek("date").alias("epiweek"))
            .agg(F.sum("new_sequences").alias("new_sequences"),
                 F.sum("new_cases").alias("new_cases"))
            .filter(F.col("new_sequences") != 0)
            .withColumn("fraction", guarded_ratio(F.col("new_sequences"), F.col("new_cases"))))


def daily_coverage_of(seqs: DataFrame, cases: DataFrame, zips=None) -> DataFrame:
    """One region's daily series from already filtered sequences and cases."""
    zl = _zip_list(zips)
    if zl is not None:
        seqs = seqs.filter(F.col("zipcode").isin(zl))
        cases = cases.filter(F.col("ziptext").isin(zl))
    seq_daily = (seqs.groupBy(F.col("collection_date").alias("date"))
                 .agg(F.count(F.lit(1)).alias("new_sequences"))
                 .filter(F.col("date").isNotNull()))
    case_daily = (cases.groupBy(F.col("updatedate").alias("date"))
                  .agg(F.sum("case_count").alias("total")))
    return coverage_series(seq_daily, case_daily, [])


def daily_sequencing_coverage(spark: SparkSession, data_dir: str, region: str = HOME_REGION,
                              as_of: str = DEFAULT_AS_OF, zips=None, window: int | None = None,
                              provider: str | None = None,
                              sequencer: str | None = None,
                              curated_root: str | None = None) -> DataFrame:
    """Daily cumulative cases and sequences of a region on one calendar."""
    seqs = sequence_window_filter_of(sequences_input(spark, data_dir, curated_root), region, window,
                                     provider, sequencer)
    cases = region_cases(cases_input(spark, data_dir, as_of, curated_root), region, window)
    return daily_coverage_of(seqs, cases, zips).select(
        "date", "cases", "new_sequences", "sequences", "new_cases")


def weekly_sequencing_fraction(spark: SparkSession, data_dir: str, region: str = HOME_REGION,
                               as_of: str = DEFAULT_AS_OF, zips=None,
                               window: int | None = None, provider: str | None = None,
                               sequencer: str | None = None,
                               curated_root: str | None = None) -> DataFrame:
    """Fraction of a region's new cases sequenced in each epidemiological week."""
    daily = daily_sequencing_coverage(spark, data_dir, region, as_of, zips, window,
                                      provider, sequencer, curated_root)
    return weekly_fraction_of(daily, []).select("epiweek", "new_sequences", "new_cases",
                                               "fraction")


def zip_weekly_sequencing_fraction(spark: SparkSession, data_dir: str,
                                   as_of: str = DEFAULT_AS_OF,
                                   curated_root: str | None = None) -> DataFrame:
    """The weekly sequenced fraction for every ZIP at once.

    Equivalent to running the regional query once per ZIP with that ZIP as
    the only list entry, but as one job keyed by ZIP: sequences are counted
    per (ZIP, day) with map-side partial aggregation, so a ZIP holding a
    large share of genomes adds one row per day, not one per genome.
    """
    zcases = zip_cases_input(spark, data_dir, as_of, curated_root)
    zips = zcases.select("ziptext").distinct()
    seqs = sequence_window_filter_of(sequences_input(spark, data_dir, curated_root), HOME_REGION)
    seq_daily = (seqs.filter(F.col("zipcode").isNotNull() & F.col("collection_date").isNotNull())
                 .groupBy(F.col("zipcode").alias("ziptext"), F.col("collection_date").alias("date"))
                 .agg(F.count(F.lit(1)).alias("new_sequences"))
                 .join(zips, "ziptext", "left_semi"))
    case_daily = (zcases.groupBy("ziptext", F.col("updatedate").alias("date"))
                  .agg(F.sum("case_count").alias("total")))
    daily = coverage_series(seq_daily, case_daily, ["ziptext"])
    return weekly_fraction_of(daily, ["ziptext"]).select(
        "ziptext", "epiweek", "new_sequences", "new_cases", "fraction")


def sequence_counts(spark: SparkSession, data_dir: str, by: str = "collection_date", zips=None,
                    region: str = HOME_REGION, window: int | None = None,
                    provider: str | None = None, sequencer: str | None = None,
                    zip: str | None = None, curated_root: str | None = None) -> DataFrame:
    """Sequences per collection day or per ZIP, optionally within a ZIP list."""
    if by not in ("collection_date", "zipcode"):
        raise ValueError("by must be 'collection_date' or 'zipcode'")
    seqs = sequence_window_filter_of(sequences_input(spark, data_dir, curated_root), region, window,
                                     provider, sequencer, zip)
    zl = _zip_list(zips)
    if zl is not None:
        seqs = seqs.filter(F.col("zipcode").isin(zl))
    value = (F.date_format("collection_date", "yyyy-MM-dd") if by == "collection_date"
             else F.col("zipcode"))
    return (seqs.filter(F.col(by).isNotNull())
            .groupBy(value.alias("value")).agg(F.count("id").alias("sequences")))


def zip_sequencing_coverage(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                            window: int | None = None, provider: str | None = None,
                            sequencer: str | None = None,
                            curated_root: str | None = None) -> DataFrame:
    """Sequences per ZIP against the ZIP's latest cumulative cases.

    The window limits sequences only; case totals are all-time.
    """
    totals = latest_zip_totals_of(zip_cases_input(spark, data_dir, as_of, curated_root))
    seqs = sequence_window_filter_of(sequences_input(spark, data_dir, curated_root), HOME_REGION, window,
                                     provider, sequencer)
    per_zip = (seqs.filter(F.col("zipcode").isNotNull())
               .groupBy(F.col("zipcode").alias("ziptext"))
               .agg(F.count(F.lit(1)).alias("sequences")))
    return (totals.select("ziptext", "case_count").join(per_zip, "ziptext", "left")
            .withColumn("sequences", F.coalesce("sequences", F.lit(0)).cast("bigint"))
            .withColumn("fraction", guarded_ratio(F.col("sequences"), F.col("case_count")))
            .select("ziptext", "case_count", "sequences", "fraction"))


def zip_coverage_ranking(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                         window: int | None = None, provider: str | None = None,
                         sequencer: str | None = None, by: str = "sequences",
                         k: int = 66, curated_root: str | None = None) -> DataFrame:
    """Top-k ZIPs by sequences or by fraction sequenced.

    ``row_number() <= k`` over a global order lets Spark keep only k rows
    per partition before the final ranking (window group limit).
    """
    if by not in ("sequences", "fraction"):
        raise ValueError("by must be 'sequences' or 'fraction'")
    cov = zip_sequencing_coverage(spark, data_dir, as_of, window, provider, sequencer,
                                  curated_root)
    w = Window.orderBy(F.col(by).desc_nulls_last(), F.col("ziptext").asc())
    return (cov.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("rank", "ziptext", "case_count", "sequences", "fraction"))


def facet_counts(spark: SparkSession, data_dir: str, region: str = HOME_REGION,
                 window: int | None = None, provider: str | None = None,
                 sequencer: str | None = None, zip: str | None = None,
                 curated_root: str | None = None) -> DataFrame:
    """Provider and sequencer choices with counts; each facet ignores its own filter.

    The curated sequences are read once and reduced to counts per
    (provider, sequencer) pair; both facets are small aggregations of that
    pair table, so the facet filters never split the heavy input into two
    differently filtered branches.
    """
    rows = sequence_window_filter_of(sequences_input(spark, data_dir, curated_root), region,
                                     window, zip=zip)
    pairs = rows.groupBy("provider", "sequencer").agg(F.count(F.lit(1)).alias("n"))

    def facet(name: str, other: str, other_value: str | None) -> DataFrame:
        kept = pairs if other_value is None else pairs.filter(F.col(other) == other_value)
        return (kept.filter(F.col(name).isNotNull())
                .groupBy(F.col(name).alias("value")).agg(F.sum("n").alias("sequences"))
                .withColumn("facet", F.lit(name)))

    both = (facet("provider", "sequencer", sequencer)
            .unionByName(facet("sequencer", "provider", provider)))
    labelled = both.withColumn("label", F.format_string("%s (%d)", F.col("value"), F.col("sequences")))
    return (labelled.withColumn("position", F.row_number().over(
        Window.partitionBy("facet").orderBy("label")))
            .select("facet", "value", "sequences", "label", "position"))


# ------------------------------------------------------- SQL statements
# DuckDB statements over the landed tables stating the results of the
# queries above with their default parameters (home region, no filters).

_DAILY_CTE = f"""{SEQUENCES_CTE}, {CASES_CTE},
seq_daily as (select collection_date as date, count(*) as new_sequences from sequences
              where state = 'Harbor County' and collection_date is not null group by 1),
case_daily as (select updatedate as date, sum(case_count) as total from cases
               where ziptext is not null group by 1),
aligned as (select coalesce(s.date, c.date) as date,
                   cast(coalesce(s.new_sequences, 0) as double) as new_sequences, c.total
            from seq_daily s full join case_daily c on s.date = c.date),
running as (select date, new_sequences,
                   max(coalesce(total, 0)) over (order by date rows between unbounded preceding
                                                 and current row) as cases,
                   sum(new_sequences) over (order by date rows between unbounded preceding
                                            and current row) as sequences
            from aligned),
daily as (select date, cases, new_sequences, sequences,
                 case when lag(cases) over (order by date) is null then 0.0
                      else greatest(cases - lag(cases) over (order by date), 0.0) end as new_cases
          from running)
"""

DAILY_SEQUENCING_COVERAGE_SQL = f"with {_DAILY_CTE} select * from daily"

WEEKLY_SEQUENCING_FRACTION_SQL = f"""with {_DAILY_CTE}
select epiweek, new_sequences, new_cases,
       case when new_sequences = 0 and new_cases = 0 then 0.0
            when new_cases = 0 then null else new_sequences / new_cases end as fraction
from (select date - cast(dayofweek(date) as integer) as epiweek,
             sum(new_sequences) as new_sequences, sum(new_cases) as new_cases
      from daily group by 1)
where new_sequences <> 0"""

_HOME_CTE = f"""{SEQUENCES_CTE}, {CASES_CTE},
home as (select * from sequences where state = 'Harbor County'),
zip_totals as (select ziptext,
                      arg_max(case_count, updatedate) filter (where case_count is not null)
                          as case_count
               from cases where ziptext is not null group by ziptext),
zip_coverage as (select t.ziptext, t.case_count, coalesce(h.n, 0) as sequences,
                        case when coalesce(h.n, 0) = 0 and t.case_count = 0 then 0.0
                             when t.case_count = 0 then null
                             else coalesce(h.n, 0) / t.case_count end as fraction
                 from zip_totals t left join (select zipcode, count(*) as n from home
                                              where zipcode is not null group by 1) h
                   on t.ziptext = h.zipcode)
"""

SEQUENCE_WINDOW_FILTER_SQL = f"with {_HOME_CTE} select * from home"

SEQUENCE_COUNTS_SQL = f"""with {_HOME_CTE}
select strftime(collection_date, '%Y-%m-%d') as value, count(id) as sequences from home
where collection_date is not null group by 1"""

FACET_COUNTS_SQL = f"""with {_HOME_CTE},
f as (select 'provider' as facet, provider as value, count(*) as sequences from home
      where provider is not null group by 2
      union all
      select 'sequencer', sequencer, count(*) from home where sequencer is not null group by 2)
select facet, value, sequences, value || ' (' || sequences || ')' as label,
       cast(row_number() over (partition by facet order by value || ' (' || sequences || ')')
            as integer) as position
from f"""

ZIP_SEQUENCING_COVERAGE_SQL = f"with {_HOME_CTE} select * from zip_coverage"

ZIP_COVERAGE_RANKING_SQL = f"""with {_HOME_CTE}
select * from (select cast(row_number() over (order by sequences desc nulls last, ziptext)
                           as integer) as rank, ziptext, case_count, sequences, fraction
               from zip_coverage) where rank <= 66"""

ZIP_WEEKLY_SEQUENCING_FRACTION_SQL = f"""with {_HOME_CTE},
zips as (select distinct ziptext from cases where ziptext is not null),
seq_daily as (select zipcode as ziptext, collection_date as date, count(*) as n from home
              where zipcode in (select ziptext from zips) and collection_date is not null
              group by 1, 2),
case_daily as (select ziptext, updatedate as date, sum(case_count) as total from cases
               where ziptext is not null group by 1, 2),
aligned as (select coalesce(s.ziptext, c.ziptext) as ziptext, coalesce(s.date, c.date) as date,
                   cast(coalesce(s.n, 0) as double) as new_sequences, c.total
            from seq_daily s full join case_daily c on s.ziptext = c.ziptext and s.date = c.date),
running as (select ziptext, date, new_sequences,
                   max(coalesce(total, 0)) over (partition by ziptext order by date
                       rows between unbounded preceding and current row) as cases
            from aligned),
daily as (select ziptext, date, new_sequences,
                 case when lag(cases) over (partition by ziptext order by date) is null then 0.0
                      else greatest(cases - lag(cases) over (partition by ziptext order by date),
                                    0.0) end as new_cases
          from running)
select ziptext, epiweek, new_sequences, new_cases,
       case when new_sequences = 0 and new_cases = 0 then 0.0
            when new_cases = 0 then null else new_sequences / new_cases end as fraction
from (select ziptext, date - cast(dayofweek(date) as integer) as epiweek,
             sum(new_sequences) as new_sequences, sum(new_cases) as new_cases
      from daily group by 1, 2)
where new_sequences <> 0"""
