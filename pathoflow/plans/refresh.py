"""Batch jobs that rebuild tables from the landed inputs and publish them.

The tables of one job are replaced together (see ``sources.curated``): if any
part fails, none is replaced and readers keep the previous version.  All jobs
publish under ``output_root``, by default a folder of the warehouse.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathoflow.plans import coverage, mpox, variants, wastewater
from pathoflow.plans.cases import BORDER_REGION, DEFAULT_AS_OF, HOME_REGION, case_curation, zip_case_curation
from pathoflow.plans.genomes import genome_curation
from pathoflow.plans.growth import lineage_growth
from pathoflow.sources.curated import default_output_root, publish, read_published

#: Recency choices of the main dashboard page, in days; None is no limit.
RECENCY_CHOICES = {"All": None, "Last week": 7, "Last month": 30, "Last 6 month": 183, "Last year": 365}


def _publish_one(spark: SparkSession, name: str, table: DataFrame, output_root: str | None) -> DataFrame:
    root = output_root or default_output_root(spark)
    publish(spark, {name: table}, root)
    return read_published(spark, root, name)


def publish_sequences(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Rebuild and publish the curated ``sequences``; returns the published table."""
    return _publish_one(spark, "sequences", genome_curation(spark, data_dir), output_root)


def publish_zip_cases(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                      output_root: str | None = None) -> DataFrame:
    """Rebuild and publish ``zip_cases``, the repaired daily cases per ZIP; returns the published table."""
    return _publish_one(spark, "zip_cases", zip_case_curation(spark, data_dir, as_of), output_root)


def publish_cases(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                  output_root: str | None = None) -> DataFrame:
    """Rebuild and publish the curated ``cases``; returns the published table."""
    return _publish_one(spark, "cases", case_curation(spark, data_dir, as_of), output_root)


def lineage_growth_refresh(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                           output_root: str | None = None) -> DataFrame:
    """Estimate and publish ``lineage_growth``; returns the published table."""
    return _publish_one(spark, "lineage_growth", lineage_growth(spark, data_dir, as_of), output_root)


def surveillance_refresh(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                         output_root: str | None = None) -> DataFrame:
    """Rebuild and publish ``sequences`` and ``cases``; one row per table written."""
    root = output_root or default_output_root(spark)
    tables = {"sequences": genome_curation(spark, data_dir),
              "cases": case_curation(spark, data_dir, as_of)}
    return publish(spark, tables, root)


def wastewater_refresh(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                       main_site: str | None = None, output_root: str | None = None) -> DataFrame:
    """Rebuild and publish the six wastewater and mpox tables that dashboard pages read.

    Returns one row per table: its row count, its number of sites (regions
    for mpox incidence), and its first and last date.
    """
    root = output_root or default_output_root(spark)
    publish(spark, {
        "ww_load_smoothed": wastewater.ww_load_smoothed(spark, data_dir),
        "ww_load_vs_cases": wastewater.ww_load_vs_cases(spark, data_dir, as_of),
        "ww_composition_smoothed": wastewater.ww_composition_smoothed(spark, data_dir),
        "ww_variant_load": wastewater.ww_variant_load(spark, data_dir, as_of),
        "mpox_load_smoothed": mpox.mpox_load_smoothed(spark, data_dir, main_site),
        "mpox_weekly_incidence": mpox.mpox_weekly_incidence(spark, data_dir),
    }, root)

    def summary(name: str, series: str = "site", date: str = "date") -> DataFrame:
        return read_published(spark, root, name).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
            F.count_distinct(series).alias("series"),
            F.min(date).alias("first_date"), F.max(date).alias("last_date"))

    return reduce(DataFrame.unionByName, [
        summary("ww_load_smoothed", date="sample_date"), summary("ww_load_vs_cases"),
        summary("ww_composition_smoothed"), summary("ww_variant_load"),
        summary("mpox_load_smoothed", date="sample_date"),
        summary("mpox_weekly_incidence", series="region")])


def clinical_refresh(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                     output_root: str | None = None, curated_root: str | None = None) -> DataFrame:
    """Rebuild and publish the seven tables behind the main dashboard page.

    Each holds the results for every region and recency choice, told apart by
    the columns ``region`` and ``recency``.  Returns the rows of each table,
    region and choice.  Sequences and cases are curated once for all of them,
    into a folder of this run, or read from ``curated_root`` if given.
    """
    root = output_root or default_output_root(spark)
    if curated_root is None:
        curated_root = f"{root}/_curated/run={uuid4().hex}"
        surveillance_refresh(spark, data_dir, as_of, curated_root)

    def sequences(query, region: str, window: int | None) -> DataFrame:
        return query(spark, data_dir, region=region, window=window, curated_root=curated_root)

    def coverages(query, region: str, window: int | None) -> DataFrame:
        return query(spark, data_dir, region=region, as_of=as_of, window=window, curated_root=curated_root)

    def zips(region: str, window: int | None) -> DataFrame:
        return coverage.zip_sequencing_coverage(spark, data_dir, as_of, window, curated_root=curated_root)

    both = [HOME_REGION, BORDER_REGION]
    views = {
        "daily_sequencing_coverage": (both, lambda *c: coverages(coverage.daily_sequencing_coverage, *c)),
        "weekly_sequencing_fraction": (both, lambda *c: coverages(coverage.weekly_sequencing_fraction, *c)),
        "lineage_ranking": (both, lambda *c: sequences(variants.lineage_ranking, *c)),
        "lineage_weekly_counts": (both, lambda *c: sequences(variants.lineage_weekly_counts, *c)),
        "variant_class_weekly": (both, lambda *c: sequences(variants.variant_class_weekly, *c)),
        "facet_counts": (both, lambda *c: sequences(coverage.facet_counts, *c)),
        "zip_sequencing_coverage": ([HOME_REGION], zips),
    }
    publish(spark, {name: reduce(DataFrame.unionByName, [
        view(region, window).withColumns({"region": F.lit(region), "recency": F.lit(recency)})
        for region in regions for recency, window in RECENCY_CHOICES.items()])
        for name, (regions, view) in views.items()}, root)
    written = reduce(DataFrame.unionByName, [
        read_published(spark, root, name).groupBy(F.lit(name).alias("table_name"), "region", "recency")
        .agg(F.count(F.lit(1)).alias("rows")) for name in views])
    choices = spark.createDataFrame([(name, region, recency) for name, (regions, _) in views.items()
                                     for region in regions for recency in RECENCY_CHOICES],
                                    "table_name string, region string, recency string")
    return choices.join(written, ["table_name", "region", "recency"], "left").fillna(0, "rows")
