"""How common lineages are: weighted by cases, and pooled into groups along their names."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathoflow.functions.columns import epiweek
from pathoflow.plans.cases import HOME_REGION, ZIP_DAILY_CASES_CTE, zip_daily_cases
from pathoflow.plans.genomes import SEQUENCES_CTE
from pathoflow.plans.inputs import sequences_input

OTHER = "Other"
#: Share of a region's genomes that a lineage group must reach.
LEAST_SHARE = 0.02


def weighted_prevalence_of(sequences: DataFrame, daily_cases: DataFrame) -> DataFrame:
    """Weekly lineage shares with every ZIP weighted by its cases, not by how much it is sequenced.

    Genomes are counted by week, ZIP and lineage first; a ZIP that holds a
    large part of all genomes is a handful of rows from there on.
    """
    found = (sequences.filter(F.col("zipcode").isNotNull() & F.col("lineage").isNotNull())
             .groupBy("epiweek", F.col("zipcode").alias("ziptext"), "lineage").agg(F.count(F.lit(1)).alias("n")))
    cases = daily_cases.groupBy(epiweek("day").alias("epiweek"), "ziptext").agg(F.sum("cases").alias("cases"))
    counted = (found.groupBy("epiweek", "ziptext").agg(F.sum("n").alias("genomes"))
               .join(cases.filter(F.col("cases") > 0), ["epiweek", "ziptext"]))
    weeks = (counted.groupBy("epiweek")
             .agg(F.sum("genomes").alias("all_genomes"), F.sum("cases").alias("counted_cases"),
                  F.sum(F.col("cases") * F.col("cases") / F.col("genomes")).alias("spread"))
             .join(cases.groupBy("epiweek").agg(F.sum("cases").alias("all_cases")), "epiweek"))
    lineages = (found.join(counted, ["epiweek", "ziptext"]).groupBy("epiweek", "lineage")
                .agg(F.sum("n").alias("sequences"),
                     F.sum(F.col("cases") * F.col("n") / F.col("genomes")).alias("lineage_cases")))
    return lineages.join(weeks, "epiweek").select(
        "epiweek", "lineage", "sequences", (F.col("sequences") / F.col("all_genomes")).alias("raw_share"),
        (F.col("lineage_cases") / F.col("counted_cases")).alias("weighted_share"),
        (F.col("counted_cases") / F.col("all_cases")).alias("case_coverage"),
        (F.col("counted_cases") * F.col("counted_cases") / F.col("spread")).alias("effective_n"))


def case_weighted_prevalence(spark: SparkSession, data_dir: str, curated_root: str | None = None) -> DataFrame:
    """Each lineage's weekly share of the home county's cases.

    ``case_coverage`` tells how many of the cases lie in ZIPs with genomes,
    ``effective_n`` how many evenly drawn genomes the week is worth.
    """
    home = sequences_input(spark, data_dir, curated_root).filter(F.col("state") == HOME_REGION)
    return weighted_prevalence_of(home, zip_daily_cases(spark, data_dir))


def _pooled(counts: pd.DataFrame, least_share: float) -> list[str | None]:
    """The group of each lineage in ``counts`` (lineage, sequences, all_sequences); None if no ancestor is big enough."""
    totals = Counter(dict(zip(counts["lineage"], counts["sequences"])))
    for name in counts["lineage"]:
        while "." in name:
            name = name.rpartition(".")[0]
            totals[name] += 0
    everything, passed_to = counts["all_sequences"].iloc[0], {}
    for name in sorted(totals, key=lambda n: -n.count(".")):
        if totals[name] / everything < least_share:
            passed_to[name] = name.rpartition(".")[0] if "." in name else None
            if passed_to[name] is not None:
                totals[passed_to[name]] += totals[name]

    def group(name: str | None) -> str | None:
        while name in passed_to:
            name = passed_to[name]
        return name

    return [group(name) for name in counts["lineage"]]


def lineage_groups_of(sequences: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Pool each region's rare lineages into their ancestors until every group is big enough.

    Only counts per lineage reach Python, one group for each region and first
    part of the name, as lineages with different first parts never meet.
    """
    counts = (sequences.filter(F.col("lineage").isNotNull()).groupBy("state", "lineage")
              .agg(F.count(F.lit(1)).alias("sequences"))
              .withColumn("all_sequences", F.sum("sequences").over(Window.partitionBy("state"))))

    def pool(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.assign(group=_pooled(rows, least_share))[["state", "lineage", "group", "sequences"]]

    grouped = (counts.groupBy("state", F.substring_index("lineage", ".", 1).alias("first_part"))
               .applyInPandas(pool, "state string, lineage string, group string, sequences long")
               .withColumn("group", F.coalesce("group", F.lit(OTHER))))
    return grouped.withColumn("group_sequences", F.sum("sequences").over(Window.partitionBy("state", "group")))


def lineage_tree_groups(spark: SparkSession, data_dir: str, min_share: float = LEAST_SHARE,
                        curated_root: str | None = None) -> DataFrame:
    """Display groups found from the data: every lineage with the group that shows it."""
    return lineage_groups_of(sequences_input(spark, data_dir, curated_root), min_share)


CASE_WEIGHTED_PREVALENCE_SQL = f"""with {SEQUENCES_CTE}, {ZIP_DAILY_CASES_CTE},
genomes as (select epiweek, zipcode, lineage from sequences
            where state = 'Harbor County' and zipcode is not null and lineage is not null),
zip_weeks as (select cast(day - cast(dayofweek(day) as integer) as date) as epiweek, ziptext, sum(cases) as cases
              from zip_daily_cases group by all),
counted as (select g.epiweek, g.zipcode, any_value(z.cases) as cases, count(*) as genomes
            from genomes g join zip_weeks z on g.epiweek = z.epiweek and g.zipcode = z.ziptext
            where z.cases > 0 group by all),
weighted as (select *, cases / sum(cases) over (partition by epiweek) as weight from counted),
weeks as (select epiweek, sum(genomes) as genomes, 1 / sum(weight * weight / genomes) as effective_n,
                 sum(cases) / (select sum(cases) from zip_weeks z where z.epiweek = w.epiweek) as case_coverage
          from weighted w group by epiweek)
select g.epiweek, g.lineage, count(*) as sequences, count(*) / any_value(k.genomes) as raw_share,
       sum(w.weight / w.genomes) as weighted_share, any_value(k.case_coverage) as case_coverage,
       any_value(k.effective_n) as effective_n
from genomes g join weighted w on g.epiweek = w.epiweek and g.zipcode = w.zipcode
               join weeks k on g.epiweek = k.epiweek
group by g.epiweek, g.lineage"""
