"""Where the dashboard queries take their curated inputs from.

By default a query rebuilds the curated sequences and cases from the landed
tables in ``data_dir``.  Given ``curated_root``, it reads the tables that the
last refresh published there instead (see ``plans.refresh``), which is how a
serving deployment avoids recomputing curation on every request.  Recency
is counted from the caller's run date either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathoflow.plans.cases import case_curation, zip_case_curation
from pathoflow.plans.genomes import genome_curation
from pathoflow.sources.curated import read_published


def sequences_input(spark: SparkSession, data_dir: str, curated_root: str | None = None) -> DataFrame:
    if curated_root:
        return read_published(spark, curated_root, "sequences")
    return genome_curation(spark, data_dir)


def _published_cases(spark: SparkSession, curated_root: str, as_of: str) -> DataFrame:
    """Published cases with ``days_past`` counted from ``as_of``."""
    cases = read_published(spark, curated_root, "cases")
    return cases.withColumn("days_past", F.datediff(F.lit(as_of).cast("date"), F.col("updatedate")))


def cases_input(spark: SparkSession, data_dir: str, as_of: str,
                curated_root: str | None = None) -> DataFrame:
    if curated_root:
        return _published_cases(spark, curated_root, as_of)
    return case_curation(spark, data_dir, as_of)


def zip_cases_input(spark: SparkSession, data_dir: str, as_of: str,
                    curated_root: str | None = None) -> DataFrame:
    if curated_root:
        return _published_cases(spark, curated_root, as_of).filter(F.col("ziptext").isNotNull())
    return zip_case_curation(spark, data_dir, as_of)
