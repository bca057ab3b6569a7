"""Fail-fast rules, the atomic refresh, and the streaming jobs against their
batch equivalents (landed in pieces, restarted, replayed)."""

import os
import shutil
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same, rows_of_spark
from pathoflow.functions.columns import sample_key
from pathoflow.operators.checks import RepeatedKeyError, assert_unique
from pathoflow.plans import cases, genomes, inputs, refresh, wastewater
from pathoflow.sources.curated import read_published
from pathoflow.sources.tables import read_csv_table, read_table
from pathoflow.streaming import cases as case_streams
from pathoflow.streaming import genomes as genome_streams
from pathoflow.streaming import wastewater as ww_streams


def test_repeated_call_key_fails_curation(spark, odd_dir):
    if odd_dir is None:
        pytest.skip("no odd table set")
    with pytest.raises(RepeatedKeyError) as err:
        genomes.genome_curation(spark, odd_dir)
    assert err.value.keys


def test_repeated_zip_fails_case_curation(spark, odd_dir):
    if odd_dir is None:
        pytest.skip("no odd table set")
    with pytest.raises(RepeatedKeyError):
        cases.zip_case_curation(spark, odd_dir)


def test_no_state_file_in_lookback_fails(spark, sf0001):
    with pytest.raises(LookupError):
        cases.latest_state_snapshot(spark, sf0001, as_of="2024-06-10")
    assert cases.chosen_state_file(spark, sf0001, "2024-06-27").endswith("20240626.csv")


def test_refresh_publishes_both_tables_or_neither(spark, sf0001, odd_dir):
    root = tempfile.mkdtemp(prefix="run-") + "/curated"
    out = {r["table_name"]: r["rows"] for r in
           refresh.surveillance_refresh(spark, sf0001, output_root=root).collect()}
    assert out["sequences"] == genomes.genome_curation(spark, sf0001).count()
    assert out["cases"] == cases.case_curation(spark, sf0001).count()
    if odd_dir is not None:
        with pytest.raises(RepeatedKeyError):
            refresh.surveillance_refresh(spark, odd_dir, output_root=root)
    again = {r["table_name"]: r["rows"] for r in
             refresh.surveillance_refresh(spark, sf0001, output_root=root).collect()}
    assert again == out
    assert read_published(spark, root, "sequences").count() == out["sequences"]
    assert read_published(spark, root, "cases").count() == out["cases"]


def _land(src_dir: str, landing: Path, table: str, parts: int, which: list[int]) -> None:
    """Split a table into ``parts`` files and land the chosen ones."""
    t = pq.read_table(f"{src_dir}/{table}.parquet")
    folder = landing / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    step = -(-t.num_rows // parts)
    for i in which:
        pq.write_table(t.slice(i * step, step), folder / f"part-{i:03d}.parquet")


def _copy_static(src_dir: str, landing: Path, tables: list[str]) -> None:
    for t in tables:
        shutil.copy(f"{src_dir}/{t}.parquet", landing / f"{t}.parquet")


def test_genome_stream_equals_batch_curation(spark, sf0001):
    landing = Path(tempfile.mkdtemp(prefix="run-")) / "landing"
    state = str(landing.parent / "state")
    landing.mkdir()
    _copy_static(sf0001, landing, ["sample_lists"])
    _land(sf0001, landing, "genome_metadata", 4, [0, 1])
    _land(sf0001, landing, "lineage_calls", 4, [2, 3])
    genome_streams.ingest_genome_streams(spark, str(landing), state, max_files_per_trigger=1)
    _land(sf0001, landing, "genome_metadata", 4, [2, 3])
    _land(sf0001, landing, "lineage_calls", 4, [0, 1])
    # A replayed file: the same rows landed again under a new name.
    shutil.copy(landing / "genome_metadata.parquet" / "part-001.parquet",
                landing / "genome_metadata.parquet" / "part-101.parquet")
    streamed = genome_streams.genome_curation_stream(spark, str(landing), state,
                                                     max_files_per_trigger=1)
    batch = genomes.genome_curation(spark, sf0001)
    assert_same(rows_of_spark(streamed), rows_of_spark(batch), "genome stream")


def test_case_upsert_equals_batch_rule(spark, sf0001):
    landing = Path(tempfile.mkdtemp(prefix="run-")) / "landing"
    state = str(landing.parent / "state")
    landing.mkdir()
    _land(sf0001, landing, "zip_case_reports", 5, [4, 2])
    case_streams.case_report_upsert(spark, str(landing), state)
    _land(sf0001, landing, "zip_case_reports", 5, [0, 1, 3])
    shutil.copy(landing / "zip_case_reports.parquet" / "part-002.parquet",
                landing / "zip_case_reports.parquet" / "part-102.parquet")
    got = case_streams.case_report_upsert(spark, str(landing), state, max_files_per_trigger=2)
    batch_rule = (cases.report_dedup_of(spark.read.parquet(f"{sf0001}/zip_case_reports.parquet"))
                  .select("ziptext", "day", "case_count"))
    last = (case_streams.reduce_reports(case_streams.reports_to_state(
        spark.read.parquet(f"{sf0001}/zip_case_reports.parquet")))
        .select("ziptext", "day", "last_ingest"))
    assert_same(rows_of_spark(got),
                rows_of_spark(batch_rule.join(last, ["ziptext", "day"])), "case upsert")


def test_ww_stream_equals_batch_smoothing(spark, sf0001):
    landing = Path(tempfile.mkdtemp(prefix="run-")) / "landing"
    state = str(landing.parent / "state")
    landing.mkdir()
    _land(sf0001, landing, "ww_qpcr", 3, [1])
    ww_streams.ww_qpcr_stream_smoothing(spark, str(landing), state)
    _land(sf0001, landing, "ww_qpcr", 3, [0, 2])
    got = ww_streams.ww_qpcr_stream_smoothing(spark, str(landing), state, max_files_per_trigger=1)
    batch = wastewater.ww_load_smoothed(spark, sf0001)
    assert_same(rows_of_spark(got), rows_of_spark(batch), "ww stream")


@pytest.mark.parametrize("which", ["border region", "failed call"])
def test_repeated_genome_key_fails_every_sequence_query(spark, sf0001, which):
    """No filter hides a repeat, be it in another region or on a failed call."""
    g = read_table(spark, sf0001, "genome_metadata")
    screened = genomes.screen(g, read_table(spark, sf0001, "sample_lists"))
    if which == "border region":
        screened = screened.where("state = 'Costa Alta'")
    else:
        failed = (genomes.distinct_calls(spark, sf0001).where("lineage = 'Unassigned'").select("key"))
        screened = screened.withColumn("key", sample_key("id")).join(failed, "key", "left_semi")
    # Made up for the test: one genome landed again with another coverage value.
    twin = screened.select(*g.columns).limit(1).withColumn("percent_coverage_cds", F.lit(-1.0))
    landed = tempfile.mkdtemp(prefix="run-")
    for name in ("lineage_calls", "sample_lists"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{landed}/{name}.parquet")
    g.unionByName(twin).write.parquet(f"{landed}/genome_metadata.parquet")
    for query in (genomes.genome_curation, genomes.sequence_window_filter):
        with pytest.raises(RepeatedKeyError, match="genome_metadata sample key: 1 repeated"):
            query(spark, landed)


def test_error_lists_all_repeated_keys(spark):
    rows = spark.range(50).union(spark.range(50)).toDF("k")
    with pytest.raises(RepeatedKeyError) as err:
        assert_unique(rows, ["k"], "rows")
    assert err.value.count == 50 and len(err.value.keys) == 20
    assert spark.read.parquet(err.value.path).count() == 50


def test_attribution_has_one_row_per_id(spark, odd_dir):
    if odd_dir is None:
        pytest.skip("no odd table set")
    got = genomes.sequencer_provider_attribution(spark, odd_dir)
    assert got.count() == got.select("id").distinct().count()
    # Made up for the test: an id with two labs, one missing.
    rows = spark.createDataFrame([("a", None, "s", "p"), ("a", "lab", "t", None)],
                                 "id string, lab string, sequencer string, provider string")
    assert [tuple(r) for r in genomes.one_per_id(rows).collect()] == [("a", "lab", "t", None)]


def test_published_cases_count_recency_from_the_callers_date(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-") + "/curated"
    refresh.surveillance_refresh(spark, sf0001, output_root=root)
    published = inputs.cases_input(spark, sf0001, "2024-06-29", root)
    assert_same(rows_of_spark(published.select("days_past", "updatedate")),
                rows_of_spark(published.select(F.datediff(F.lit("2024-06-29").cast("date"), "updatedate"),
                                               "updatedate")), "recency")


def test_csv_null_markers_fit_numeric_columns(spark, tmp_path):
    # Made up for the test.
    (tmp_path / "q.csv").write_text("source_file,sample_date,copies\na,2024-01-02,ND\nb,2024-01-03,NA\nc,2024-01-04,5\n")
    got = read_csv_table(spark, str(tmp_path), "ww_qpcr", null_values=("ND", "NA"))
    assert [r["copies"] for r in got.orderBy("source_file").collect()] == [None, None, 5.0]


def test_dashboard_queries_read_published_tables(spark, sf0001):
    from pathoflow.plans import coverage, variants
    root = tempfile.mkdtemp(prefix="run-") + "/curated"
    refresh.surveillance_refresh(spark, sf0001, output_root=root).collect()
    for fn in (coverage.weekly_sequencing_fraction, coverage.zip_sequencing_coverage,
               variants.variant_class_weekly):
        assert_same(rows_of_spark(fn(spark, sf0001, curated_root=root)),
                    rows_of_spark(fn(spark, sf0001)), fn.__name__)


def test_curation_jobs_publish_and_rerun_to_the_same_table(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-") + "/curated"
    first = rows_of_spark(refresh.publish_sequences(spark, sf0001, output_root=root))
    again = rows_of_spark(refresh.publish_sequences(spark, sf0001, output_root=root))
    assert first == again == rows_of_spark(genomes.genome_curation(spark, sf0001))
    cases_first = rows_of_spark(refresh.publish_cases(spark, sf0001, output_root=root))
    assert cases_first == rows_of_spark(read_published(spark, root, "cases"))
    assert len(rows_of_spark(refresh.publish_zip_cases(spark, sf0001, output_root=root))) > 0
    assert rows_of_spark(read_published(spark, root, "sequences")) == first


def test_case_upsert_recovers_from_a_failed_batch(spark, sf0001, monkeypatch):
    landing = Path(tempfile.mkdtemp(prefix="run-")) / "landing"
    state = str(landing.parent / "state")
    landing.mkdir()
    _land(sf0001, landing, "zip_case_reports", 4, [0, 1, 2, 3])
    real_write = case_streams.write_batch
    calls = {"n": 0}

    def write_then_fail(df, folder, batch_id):
        real_write(df, folder, batch_id)
        calls["n"] += 1
        if batch_id == 2:
            raise RuntimeError("stopped after writing batch 2, before its commit")

    monkeypatch.setattr(case_streams, "write_batch", write_then_fail)
    with pytest.raises(Exception):
        case_streams.case_report_upsert(spark, str(landing), state, max_files_per_trigger=1)
    monkeypatch.setattr(case_streams, "write_batch", real_write)
    got = case_streams.case_report_upsert(spark, str(landing), state, max_files_per_trigger=1)
    reports = spark.read.parquet(f"{sf0001}/zip_case_reports.parquet")
    expect = (cases.report_dedup_of(reports).select("ziptext", "day", "case_count")
              .join(case_streams.reduce_reports(case_streams.reports_to_state(reports))
                    .select("ziptext", "day", "last_ingest"), ["ziptext", "day"]))
    assert calls["n"] == 3
    assert_same(rows_of_spark(got), rows_of_spark(expect), "case upsert after a failure")


def test_facets_with_filters_match_direct_counts(spark, sf0001):
    from pyspark.sql import functions as F
    from pathoflow.plans import coverage
    seqs = genomes.genome_curation(spark, sf0001).filter(F.col("state") == "Harbor County")
    top = seqs.groupBy("provider", "sequencer").count().orderBy(F.desc("count")).first()
    got = {(r["facet"], r["value"]): r["sequences"] for r in coverage.facet_counts(
        spark, sf0001, provider=top["provider"], sequencer=top["sequencer"]).collect()}
    by_provider = (seqs.filter(F.col("sequencer") == top["sequencer"])
                   .groupBy("provider").count().collect())
    by_sequencer = (seqs.filter(F.col("provider") == top["provider"])
                    .groupBy("sequencer").count().collect())
    expect = {("provider", r[0]): r[1] for r in by_provider if r[0] is not None}
    expect.update({("sequencer", r[0]): r[1] for r in by_sequencer if r[0] is not None})
    assert got == expect


def test_weekly_fraction_with_region_and_window_matches_pandas(spark, sf0001):
    import pandas as pd
    from pathoflow.plans import coverage
    window = 365
    seqs = genomes.genome_curation(spark, sf0001).toPandas()
    allcases = cases.case_curation(spark, sf0001).toPandas()
    s = seqs[(seqs.state == "Costa Alta") & (seqs.days_past <= window)]
    c = allcases[(allcases.state == "COSTA ALTA") & (allcases.days_past <= window)]
    new_seq = s.groupby("collection_date").size().rename("new_sequences")
    total = c.groupby("updatedate")["case_count"].sum(min_count=1).rename("total")
    daily = pd.concat([new_seq, total], axis=1).sort_index()
    daily["new_sequences"] = daily["new_sequences"].fillna(0.0)
    daily["cases"] = daily["total"].fillna(0.0).cummax()
    daily["new_cases"] = daily["cases"].diff().clip(lower=0).fillna(0.0)
    week = [d - pd.Timedelta(days=(pd.Timestamp(d).dayofweek + 1) % 7) for d in daily.index]
    weekly = daily.groupby(week)[["new_sequences", "new_cases"]].sum()
    weekly = weekly[weekly.new_sequences != 0]
    expect = {}
    for wk, r in weekly.iterrows():
        frac = 0.0 if r.new_cases == 0 and r.new_sequences == 0 else (
            None if r.new_cases == 0 else r.new_sequences / r.new_cases)
        expect[pd.Timestamp(wk).date()] = (r.new_sequences, r.new_cases, frac)
    got = {r["epiweek"]: (r["new_sequences"], r["new_cases"], r["fraction"]) for r in
           coverage.weekly_sequencing_fraction(spark, sf0001, region="Costa Alta",
                                               window=window).collect()}
    assert got.keys() == expect.keys() and len(got) > 0
    for k, (a, b, f) in got.items():
        ea, eb, ef = expect[k]
        assert a == ea and abs(b - eb) < 1e-9
        assert (f is None and ef is None) or abs(f - ef) < 1e-12


def test_genome_stream_withholds_and_reports_repeated_keys(spark, sf0001):
    import pyarrow as pa
    from pyspark.sql import functions as F
    landing = Path(tempfile.mkdtemp(prefix="run-")) / "landing"
    state = str(landing.parent / "state")
    landing.mkdir()
    _copy_static(sf0001, landing, ["sample_lists"])
    _land(sf0001, landing, "genome_metadata", 2, [0, 1])
    _land(sf0001, landing, "lineage_calls", 2, [0, 1])
    curated = genomes.genome_curation(spark, sf0001)
    victim = curated.filter(F.col("id").startswith("GENO-")).orderBy("id").first()["id"]
    digits = victim.split("-", 1)[1]
    # Made up for the test: a second call for the same sample under another taxon form.
    extra = pa.table({"taxon": [f"hCoV-19/USA/WL-GENO-{digits}/2099"], "lineage": ["XX.9"]})
    pq.write_table(extra, landing / "lineage_calls.parquet" / "part-900.parquet")
    streamed = genome_streams.genome_curation_stream(spark, str(landing), state)
    repeated = {(r["key"], r["side"]) for r in
                genome_streams.repeated_sample_keys(spark, str(landing), state).collect()}
    assert (digits, "call") in repeated
    assert streamed.filter(F.col("id") == victim).count() == 0
    assert streamed.count() == curated.count() - 1


def test_zip_ranking_by_fraction_keeps_top_k_with_nulls_last(spark, sf0001):
    from pathoflow.plans import coverage
    cov = coverage.zip_sequencing_coverage(spark, sf0001).collect()
    order = sorted(cov, key=lambda r: (r["fraction"] is None, -(r["fraction"] or 0.0), r["ziptext"]))
    got = coverage.zip_coverage_ranking(spark, sf0001, by="fraction", k=3).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, min(3, len(order)) + 1))
    assert [r["ziptext"] for r in got] == [r["ziptext"] for r in order[:3]]
