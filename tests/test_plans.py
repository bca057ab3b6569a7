"""Physical-plan properties that matter at scale: filters reach the scans,
aggregations combine map-side, and genomes are never sorted whole."""

import pytest

from pathoflow.plans import cases, coverage, early_warning, genomes, wastewater
from pathoflow.sources.tables import read_table
from pathoflow.streaming.genomes import call_batch, curated_and_repeated, screened_batch


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _sent(df, column: str) -> int:
    """How many shuffles carry a column."""
    nodes = _plan(df).split("\n\n")
    return sum(") Exchange\n" in node and f"{column}#" in node for node in nodes)


@pytest.fixture
def large_tables(spark):
    """Joins as Spark plans them for tables too large to send to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, usual)


def test_load_rows_are_not_multiplied_by_lag_before_the_join(spark):
    days = spark.range(9).selectExpr("'S' site", "date_add(date'2024-01-01', int(id)) date", "double(id) value")
    load, rate = (days.withColumnRenamed("value", name) for name in ("smoothed", "rate"))
    assert "[-28,-27" not in _plan(early_warning.lead_of(load, rate))


def test_stream_batches_are_screened_where_they_arrive(spark, sf0001, large_tables):
    batch, lists = (read_table(spark, sf0001, name) for name in ("genome_metadata", "sample_lists"))
    assert _sent(screened_batch(batch, lists), "originating_lab") == 0


def test_lineage_join_sends_no_long_text(spark, sf0001, large_tables):
    assert _sent(genomes.lineage_join_validation(spark, sf0001), "authors") == 0


def test_screened_genomes_are_sent_once(spark, sf0001, large_tables):
    assert _sent(genomes.metadata_screen(spark, sf0001), "authors") == 1


def test_screen_filters_reach_the_genome_scan(spark, sf0001):
    plan = _plan(genomes.metadata_screen(spark, sf0001))
    scan = [line for line in plan.split("\n") if "PushedFilters" in line]
    assert any("StringStartsWith(location" in line for line in scan)
    assert any("Not(StringContains(collection_date,/))" in line for line in scan)


def test_state_file_choice_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(cases.state_case_curation(spark, sf0001))
    assert "EqualTo(file_name,landing/state/daily_confirmed_20240630.csv)" in plan


def test_genome_curation_has_no_window_over_genomes(spark, sf0001):
    plan = _plan(genomes.genome_curation(spark, sf0001))
    assert "Window" not in plan
    assert "partial" in plan


def test_per_zip_sequence_counts_combine_map_side(spark, sf0001):
    plan = _plan(coverage.zip_weekly_sequencing_fraction(spark, sf0001))
    assert "partial_count" in plan


def test_qpcr_scan_reads_only_its_columns(spark, sf0001):
    plan = _plan(wastewater.series_extent(spark, sf0001))
    read = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert read and all("ReadSchema: struct<source_file:string,sample_date:date,copies:double>"
                        in line for line in read)


def test_zip_cases_are_read_once(spark, sf0001):
    scans = [line for line in _plan(cases.zip_case_curation(spark, sf0001)).split("\n")
             if "Location" in line and "zip_case_reports" in line]
    assert len(scans) == 1


def test_genomes_meet_in_as_many_partitions_as_the_session_shuffles_to(spark, sf0001):
    """Merged into a few large partitions, many genomes would not fit in memory where they are sorted."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert genomes.genome_curation(spark, sf0001).rdd.getNumPartitions() == partitions


def test_streamed_genomes_meet_in_as_many_partitions_as_the_session_shuffles_to(spark, sf0001):
    batch, calls, lists = (read_table(spark, sf0001, n) for n in ("genome_metadata", "lineage_calls", "sample_lists"))
    rows = curated_and_repeated(screened_batch(batch, lists), call_batch(calls), lists)
    assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rows_meet_by_sample_key_before_they_are_grouped(spark):
    """Nearly every key has one row: a task that reads a large file could not hold the keys of all its rows."""
    calls = spark.createDataFrame([("GENO-1", "V.1"), ("GENO-2", "V.2")], "taxon string, lineage string")
    assert _sent(genomes.keys_of_rows(calls, "taxon"), "row") == 1
