"""Declared schemas and readers for the landed surveillance tables.

Every table is read with an explicit ``StructType`` so a drifting upstream
export fails loudly instead of being silently re-inferred.  Each table is one
Parquet dataset ``<data_dir>/<name>.parquet``; readers return lazy DataFrames,
so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, DT, TS, I = (T.StringType(), T.DoubleType(), T.LongType(), T.DateType(),
                      T.TimestampType(), T.IntegerType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "genome_metadata": _schema(
        ("id", S), ("collection_date", S), ("location", S), ("authors", S),
        ("originating_lab", S), ("zipcode", S), ("host", S), ("percent_coverage_cds", D)),
    "lineage_calls": _schema(("taxon", S), ("lineage", S)),
    "sample_lists": _schema(("list_name", S), ("line_no", L), ("entry", S), ("value", S)),
    "zip_case_reports": _schema(
        ("ziptext", S), ("case_count", D), ("updatedate", TS), ("ingest_order", L)),
    "zip_areas": _schema(("zip", S), ("total_population", S), ("treatment_plant", S)),
    "ww_qpcr": _schema(("source_file", S), ("sample_date", DT), ("copies", D)),
    "mpox_case_totals": _schema(("region", S), ("date_text", S), ("cases", L)),
    "sgtf_tests": _schema(
        ("lab", S), ("date", DT), ("sgtf_all", L), ("sgtf_likely", L), ("sgtf_unlikely", L),
        ("no_sgtf", L), ("total_positive", L), ("percent_low", D), ("percent_all", D),
        ("unnamed_9", D)),
    "growth_rates": _schema(
        ("region", S), ("lineage", S), ("variant", S), ("total_count", L), ("recent_counts", L),
        ("est_proportion", D), ("now_proportion", D), ("now_proportion_str", S),
        ("growth_rate", D), ("growth_rate_str", S), ("first_date", DT), ("last_date", DT),
        ("today", DT)),
    "ww_growth_rates": _schema(
        ("source_file", S), ("lineage", S), ("estimated_advantage", S), ("bootstrap_interval", S)),
    "zip_outlines": _schema(("zip", S), ("geometry", S)),
    "variant_list_lines": _schema(("list_name", S), ("line_no", L), ("line", S)),
    "lineage_groups": T.StructType([
        T.StructField("group", S), T.StructField("name", S), T.StructField("position", I),
        T.StructField("members", T.ArrayType(S)), T.StructField("parent", S),
        T.StructField("color", S)]),
}

# Wide tables: fixed leading columns, then one column per day or lineage whose
# names follow a pattern; the pattern and the value type are declared here.
STATE_FIXED = _schema(("file_name", S), ("cve_ent", L), ("poblacion", L), ("nombre", S))
STATE_DAY_COLUMN = re.compile(r"^d_(\d{8})$")
WW_SHARES_FIXED = _schema(("date", DT), ("source_file", S))
WW_LINEAGE_COLUMN = re.compile(r"^lin_[a-z0-9_]+$")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_csv_table(spark: SparkSession, path: str, name: str,
                   null_values: tuple[str, ...] = ("",), header: bool = True) -> DataFrame:
    """Read a landed CSV export of one table with its declared schema.

    Columns are matched by position to the declared names (exports rename
    headers freely), the byte-order mark of a first header is tolerated by
    the CSV reader, and each text in ``null_values`` (``ND`` for
    non-detects, say) reads as null in a column of any type.  Any other text
    that does not fit its column fails the query instead of turning silently
    into null.
    """
    fields = SCHEMAS[name].fields
    texts = T.StructType([T.StructField(f.name, S) for f in fields])
    df = (spark.read.schema(texts).option("header", str(header).lower())
          .option("mode", "FAILFAST").option("enforceSchema", "true").csv(path))
    return df.select(*[
        F.when(~F.col(f.name).isin(*null_values), F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    if name == "state_case_files":
        return read_wide(spark, data_dir, name, STATE_FIXED, STATE_DAY_COLUMN, L)
    if name == "ww_lineage_shares":
        return read_wide(spark, data_dir, name, WW_SHARES_FIXED, WW_LINEAGE_COLUMN, D)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def wide_schema(fixed: T.StructType, columns: list[str], value_type: T.DataType) -> T.StructType:
    return T.StructType(list(fixed.fields) + [T.StructField(c, value_type) for c in columns])


def read_wide(spark: SparkSession, data_dir: str, name: str, fixed: T.StructType,
              pattern: re.Pattern, value_type: T.DataType) -> DataFrame:
    """Read a wide table: fixed columns plus every column matching ``pattern``.

    The set of day or lineage columns grows with each export, so their names
    come from the Parquet footer (metadata only); their type is declared and
    enforced by reading with the resulting schema.  A column of the wrong type
    fails the read instead of being coerced.
    """
    path = table_path(data_dir, name)
    names = [f.name for f in spark.read.parquet(path).schema.fields]
    value_columns = [c for c in names if pattern.match(c)]
    return spark.read.schema(wide_schema(fixed, value_columns, value_type)).parquet(path)


def value_columns(df: DataFrame, pattern: re.Pattern) -> list[str]:
    return [c for c in df.columns if pattern.match(c)]
