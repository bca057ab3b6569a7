"""Data-quality report over the landed inputs.

One row per violation, so a clean landing gives an empty table and a
scheduler can gate the refresh on ``count() == 0``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathoflow.functions.columns import strip_ws, zip_is_text
from pathoflow.plans.wastewater import OTHER_GROUP, column_of_lineage
from pathoflow.sources.tables import WW_LINEAGE_COLUMN, read_table, value_columns

REPORT_COLUMNS = ["check", "subject", "detail"]


def dictionary_violations(lines: DataFrame) -> DataFrame:
    """Lines that do not split at their first comma into two non-empty parts."""
    t = strip_ws("line")
    at = F.instr(t, ",")
    ok = (at > 1) & (F.length(t) > at)
    return (lines.filter(~ok).select(F.lit("dictionary_fields").alias("check"),
                                     F.col("list_name").alias("subject"),
                                     F.col("line").alias("detail")))


def zip_text_violations(genomes: DataFrame) -> DataFrame:
    """Distinct ZIP texts that are present but not numbers."""
    z = genomes.select("zipcode").distinct().filter(zip_is_text("zipcode"))
    return z.select(F.lit("zip_text").alias("check"), F.lit("zipcode").alias("subject"),
                    F.col("zipcode").alias("detail"))


def group_config_violations(groups: DataFrame) -> DataFrame:
    """A missing 'Other' group, and groups other than 'Other' without members."""
    no_members = (groups.filter((F.col("group") != OTHER_GROUP)
                                & (F.col("members").isNull() | (F.size("members") == 0)))
                  .select(F.lit("group_config").alias("check"), F.col("group").alias("subject"),
                          F.lit(None).cast("string").alias("detail")))
    has_other = groups.agg(F.count_if(F.col("group") == OTHER_GROUP).alias("n"))
    missing_other = has_other.filter(F.col("n") == 0).select(
        F.lit("group_config").alias("check"), F.lit(OTHER_GROUP).alias("subject"),
        F.lit(None).cast("string").alias("detail"))
    return no_members.unionByName(missing_other)


def member_violations(groups: DataFrame, share_columns: DataFrame) -> DataFrame:
    """Group members that have no column in the wide sewage shares table."""
    members = groups.select("group", F.explode("members").alias("member"))
    return (members.join(share_columns, column_of_lineage(F.col("member")) == F.col("column"),
                         "left_anti")
            .select(F.lit("member_absent").alias("check"), F.col("group").alias("subject"),
                    F.col("member").alias("detail")))


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality violations of the landed inputs (empty when clean)."""
    lines = read_table(spark, data_dir, "variant_list_lines")
    genomes = read_table(spark, data_dir, "genome_metadata")
    groups = read_table(spark, data_dir, "lineage_groups")
    wide = read_table(spark, data_dir, "ww_lineage_shares")
    columns = spark.createDataFrame([(c,) for c in value_columns(wide, WW_LINEAGE_COLUMN)],
                                    "column string")
    report = (dictionary_violations(lines)
              .unionByName(zip_text_violations(genomes))
              .unionByName(group_config_violations(groups))
              .unionByName(member_violations(groups, columns)))
    return report.distinct().select(*REPORT_COLUMNS)


# ------------------------------------------------------- SQL statements
# DuckDB statement over the landed tables stating the report's rows.

INPUT_QUALITY_REPORT_SQL = """
with lines as (select list_name, line, regexp_replace(line, '^\\s+|\\s+$', '', 'g') as t
               from variant_list_lines),
rest as (select distinct zipcode, split_part(split_part(zipcode, '-', 1), ':', 1) as r
         from genome_metadata),
shares as (select column_name from (describe select * from ww_lineage_shares)
           where regexp_matches(column_name, '^lin_[a-z0-9_]+$')),
members as (select "group", unnest(members) as member from lineage_groups)
select distinct * from (
  select 'dictionary_fields' as "check", list_name as subject, line as detail from lines
  where not (strpos(t, ',') > 1 and length(t) > strpos(t, ','))
  union all
  select 'zip_text', 'zipcode', zipcode from rest
  where zipcode is not null and not regexp_matches(r, '^\\s*$')
    and not regexp_matches(regexp_replace(r, '^\\s+|\\s+$', '', 'g'),
                           '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
  union all
  select 'group_config', "group", cast(null as varchar) from lineage_groups
  where "group" <> 'Other' and (members is null or len(members) = 0)
  union all
  select 'group_config', 'Other', cast(null as varchar)
  where not exists (select 1 from lineage_groups where "group" = 'Other')
  union all
  select 'member_absent', "group", member from members
  where 'lin_' || lower(replace(member, '.', '_')) not in (select column_name from shares))"""
