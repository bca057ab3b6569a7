"""Queries on small hand-made tables, with results worked out by hand or by a plain least-squares fit."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pathoflow.functions.logistic_growth import fit_growth
from pathoflow.functions.outlines import simplify
from pathoflow.operators import series
from pathoflow.plans import early_warning, genomes, growth, maps, mpox, refresh, wastewater
from pathoflow.sources.curated import read_published
from pathoflow.sources.tables import SCHEMAS

SHARES = "date date, source_file string, lin_a double, lin_b double"
NORTH, SOUTH = "landing/ww/NorthPlant_", "landing/ww/SouthPlant_"


def day(n: int, start: date = date(2021, 1, 3)) -> date:
    return start + timedelta(days=n)


def fitted(values: list[float], window: int, degree: int) -> list[float]:
    """Savitzky-Golay smoothing by a least-squares fit of every position's window."""
    out = []
    for i in range(len(values)):
        start = min(max(i - (window - 1) // 2, 0), len(values) - window)
        at = np.arange(start, start + window)
        out.append(np.polyval(np.polyfit(at - i, np.array(values)[at], degree), 0))
    return out


@pytest.fixture
def landed(spark, tmp_path):
    """Writes rows as a landed table; returns the folder."""
    def write(name: str, rows: list, schema=None) -> str:
        spark.createDataFrame(rows, schema or SCHEMAS[name]).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def by(df, *keys: str) -> dict:
    rows = df.collect()
    out = {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}
    assert len(out) == len(rows)
    return out


def land_mpox(landed) -> str:
    landed("mpox_case_totals", [
        ("A", "﻿2022-06-5", 10), ("A", "2022-06-6", 13), ("A", "2022-06-7", 12), ("A", "2022-06-8", None),
        ("A", "2022-06-9", 20), ("A", "2022-06-12", 27),
        ("B", "﻿2022-06-5", 0), ("B", "2022-06-12", 0), ("B", "2022-06-19", 7), ("B", "2022-06-26", 77)])
    start = date(2022, 6, 3)
    spike = [0.0] * 5 + [100.0] + [0.0] * 6
    return landed("ww_qpcr", [
        *[(f"{NORTH}mpox_qpcr.csv", day(2 * i, start), v) for i, v in enumerate(spike)],
        (f"{NORTH}mpox_qpcr.csv", day(3, start), None),
        *[(f"{SOUTH}mpox_qpcr.csv", day(i, start), v) for i, v in enumerate([5.0, 1.0, 9.0])],
        *[("landing/ww/EastPlant_mpox_qpcr.csv", day(i, start), 4.0) for i in range(2)],
        (f"{NORTH}sars2_qpcr.csv", start, 3.0)])


def test_mpox_incidence_spreads_weekly_sums(spark, landed):
    got = by(mpox.mpox_weekly_incidence(spark, land_mpox(landed)), "region", "date")
    june = [date(2022, 6, d) for d in range(5, 27)]
    # Of region A only 3 and then 7 new cases count: dips and gaps give none.
    assert [got["A", d]["cases"] for d in june[:8]] == pytest.approx([3 / 7] + [1.0] * 7)
    assert all(got["A", d]["smoothed"] is None for d in june[:8])
    spread = [0.0] * 8 + [1.0] * 7 + [10.0] * 7
    assert [got["B", d]["cases"] for d in june] == pytest.approx(spread)
    smooth = fitted(spread, 11, 2)
    assert min(smooth) < 0
    assert [got["B", d]["smoothed"] for d in june] == pytest.approx([max(s, 0) for s in smooth], abs=1e-9)
    assert len(got) == 8 + 22


def test_mpox_load_is_smoothed_at_the_main_site_only(spark, landed):
    got = by(mpox.mpox_load_smoothed(spark, land_mpox(landed), "NorthPlant"), "site", "sample_date")
    start = date(2022, 6, 3)
    smooth = fitted([0.0] * 5 + [100.0] + [0.0] * 6, 11, 2)
    assert min(smooth) < 0
    assert [got["NorthPlant", day(2 * i, start)]["smoothed"] for i in range(12)] == pytest.approx(
        [max(s, 0) for s in smooth], abs=1e-9)
    assert got["NorthPlant", day(3, start)]["smoothed"] is None
    assert [got["SouthPlant", day(i, start)]["smoothed"] for i in range(3)] == pytest.approx([5, 1, 9])
    assert all(got["EastPlant", day(i, start)]["smoothed"] is None for i in range(2))


def test_mpox_calendar_spans_samples_and_incidence(spark, landed):
    got = by(mpox.mpox_sampling_calendar(spark, land_mpox(landed), "SouthPlant", "A"), "date")
    assert sorted(got) == [date(2022, 6, d) for d in range(3, 13)]
    assert {d.day for d in got if got[d]["sampled"]} == {3, 4, 5}
    assert all(r["below_limit"] is None for r in got.values())


def test_mpox_calendar_marks_readings_below_the_limit(spark, landed):
    got = by(mpox.mpox_sampling_calendar(spark, land_mpox(landed), "NorthPlant", "A"), "date")
    assert got[date(2022, 6, 3)]["below_limit"] == 1
    assert got[date(2022, 6, 6)]["sampled"] == 1 and got[date(2022, 6, 6)]["below_limit"] is None
    assert got[date(2022, 6, 13)]["below_limit"] is None
    assert got[date(2022, 6, 4)]["sampled"] is None


def land_sgtf(landed) -> str:
    def row(lab, when, failed, total):
        return lab, when, failed, failed, 0, 1, total, None, None, None
    return landed("sgtf_tests", [
        *[row("L1", day(i), i, 10) for i in range(8)], row("L1", day(8), 3, 0), row("L1", day(10), None, 10),
        row("L1", None, 5, 10), *[row("L2", day(i), 0, 0) for i in range(3)]])


def land_site(landed) -> str:
    """Two ZIPs with ten new cases a day for 21 days; readings at one plant from the third day on."""
    landed("zip_case_reports", [(z, 10.0 * (i + 1), datetime(2021, 1, 3, 12) + timedelta(days=i), i)
                                for z in ("00001", "00002") for i in range(21)])
    landed("zip_areas", [("00001", "1,000", "North Plant"), ("00002", " ", None)])
    landed("lineage_groups", [("A", "A", 1, ["A"], None, None), ("Other", "Other", 2, None, None, None)])
    landed("ww_lineage_shares", [
        *[(day(i), f"{NORTH}sars2_seqs.csv", 2.0 * i, None) for i in range(21)],
        *[(day(i), f"{SOUTH}sars2_seqs.csv", 100.0 if i == 0 else 0.0, None) for i in range(21)],
        (day(0), "landing/ww/EastPlant_sars2_seqs.csv", 50.0, None)], SHARES)
    return landed("ww_qpcr", [*[(f"{NORTH}sars2_qpcr.csv", day(2 + i), float(i * i)) for i in range(12)],
                              (f"{NORTH}sars2_qpcr.csv", day(30), None)])


def test_catchment_incidence(spark, landed):
    got = by(wastewater.catchment_incidence(spark, land_site(landed)), "catchment", "day")
    assert len(got) == 42
    for i in range(21):
        known, other = got["NorthPlant", day(i)], got["Other", day(i)]
        assert (known["reported_cases"], known["population"]) == (10, 1000)
        assert known["smoothed"] == pytest.approx(10) and known["rate"] == pytest.approx(0.01)
        assert (other["reported_cases"], other["population"], other["rate"]) == (10, 0, None)


def test_load_next_to_cases(spark, landed):
    got = by(wastewater.ww_load_vs_cases(spark, land_site(landed)), "site", "date")
    assert {d for _, d in got} == {day(i) for i in [*range(2, 21), 30]}
    for i in range(12):
        assert got["NorthPlant", day(2 + i)]["smoothed"] == pytest.approx(i * i, abs=1e-9)
    # Cases count from the day after the first sample.
    assert got["NorthPlant", day(2)]["cases_per_100k"] is None
    assert all(got["NorthPlant", day(i)]["cases_per_100k"] == pytest.approx(1000) for i in range(3, 21))
    assert got["NorthPlant", day(20)]["copies"] is None
    assert got["NorthPlant", day(30)]["smoothed"] is None


def test_composition_is_smoothed_and_rescaled(spark, landed):
    got = by(wastewater.ww_composition_smoothed(spark, land_site(landed)), "site", "date", "group")
    falling = fitted([100.0] + [0.0] * 20, 21, 1)
    assert min(falling) < 0
    for i in range(21):
        assert got["NorthPlant", day(i), "A"]["pct"] == pytest.approx(2 * i, abs=1e-9)
        a, other = max(falling[i], 0), 100 - falling[i]
        assert got["SouthPlant", day(i), "A"]["pct"] == pytest.approx(100 * a / (a + other), abs=1e-9)
        assert got["SouthPlant", day(i), "Other"]["pct"] == pytest.approx(100 * other / (a + other))
    assert got["EastPlant", day(0), "A"]["pct"] is None


def test_variant_load_scales_shares(spark, landed):
    folder = land_site(landed)
    viral = by(wastewater.ww_variant_load(spark, folder), "site", "date", "group")
    cases = by(wastewater.ww_variant_load(spark, folder, norm="cases", smooth=False), "site", "date", "group")
    shares = by(wastewater.ww_variant_load(spark, folder, norm="prevalence", smooth=False), "site", "date", "group")
    assert len(viral) == len(cases) == 24 and len(shares) == 86
    for i in range(2, 14):
        assert viral["NorthPlant", day(i), "A"]["value"] == pytest.approx(2 * i / 100 * (i - 2) ** 2, abs=1e-9)
        assert cases["NorthPlant", day(i), "A"]["value"] == pytest.approx(2 * i / 100 * 10)


def test_days_are_added_only_where_asked(spark):
    rows = [("a", day(0), 1), ("a", day(2), 2), ("a", day(4), 3), ("b", day(1), 4), ("b", None, 5)]
    df = spark.createDataFrame(rows, "k string, d date, v int")
    every = {(r.k, r.d): r.v for r in series.densify(df, ["k"], "d").collect()}
    assert every == {("a", day(0)): 1, ("a", day(1)): None, ("a", day(2)): 2, ("a", day(3)): None,
                     ("a", day(4)): 3, ("b", day(1)): 4}
    late = series.densify(df, ["k"], "d", after=F.col("d") >= F.lit(day(2)))
    assert {(r.k, r.d) for r in late.collect()} == set(every) - {("a", day(1))}


def test_growth_rate_of_a_logistic_series(spark):
    days = np.arange(-112.0, 1, 7)
    trials = np.full((3, len(days)), 1e6)
    hits = np.vstack([1e6 / (1 + np.exp(-(-1 + 0.04 * days))), np.zeros(len(days)), np.where(days < -50, 0, 1e6)])
    level, rate, error = fit_growth(days, hits, trials)
    assert (level[0], rate[0]) == pytest.approx((-1, 0.04)) and 0 < error[0] < 1e-3
    assert np.isnan(rate[1:]).all()


def test_lineage_growth_from_sequences(spark):
    # Lineage N doubles its odds over O every week; P is too rare to be reported.
    rows = [("R", lineage, day(7 * week)) for week in range(5)
            for lineage, n in (("N", 2 ** week), ("O", 16), ("P", 1)) for _ in range(n)]
    rows = [r for r in rows if r[1] != "P"] + [("R", "P", day(0))] * 5 + [("R", None, day(28))]
    voc = spark.createDataFrame([("N", "New")], "lineage string, variant string")
    got = by(growth.lineage_growth_of(spark.createDataFrame(rows, "state string, lineage string, epiweek date"),
                                      voc, day(35).isoformat()), "lineage")
    assert set(got) == {"N", "O"} and got["N"]["variant"] == "New" and got["O"]["variant"] is None
    n, o = got["N"], got["O"]
    assert (n["total_count"], n["recent_counts"], n["last_date"]) == (31, 31, day(28))
    assert n["growth_lower"] < n["growth_rate"] < n["growth_upper"] and n["growth_rate"] > 0 > o["growth_rate"]
    assert n["est_proportion"] + o["est_proportion"] == pytest.approx(1)
    assert n["now_proportion"] + o["now_proportion"] == pytest.approx(1)
    assert n["now_proportion"] > n["est_proportion"]


def test_growth_advantage_in_sewage(spark):
    share = [100 / (1 + np.exp(-0.05 * (i - 50))) for i in range(0, 101, 5)]
    rows = [("S", day(5 * i), g, float(p)) for i, s in enumerate(share) for g, p in (("N", s), ("O", 0.0))]
    rows.append(("S", day(-50), "N", 99.0))
    groups = spark.createDataFrame(rows, "site string, date date, group string, pct double")
    got = by(growth.ww_growth_of(groups, seed=3), "group")
    assert got["N"]["growth_rate"] == pytest.approx(0.05) and got["N"]["advantage"] == pytest.approx(0.155)
    assert got["N"]["samples"] == 21 and got["N"]["lower"] <= 0.155 + 1e-6 and got["N"]["upper"] >= 0.155 - 1e-6
    assert got["O"]["growth_rate"] is None and got["O"]["lower"] is None
    assert by(growth.ww_growth_of(groups.orderBy("pct"), seed=3), "group") == got


def test_load_leads_cases_by_five_days(spark):
    random = np.random.default_rng(1).random(60)
    load = spark.createDataFrame([("S", day(i), float(v)) for i, v in enumerate(random)]
                                 + [("T", day(i), 1.0) for i in range(3)], "site string, date date, smoothed double")
    rate = spark.createDataFrame([(s, day(i + 5), float(3 * v)) for s in "ST" for i, v in enumerate(random)],
                                 "site string, date date, rate double")
    got = by(early_warning.lead_of(load, rate), "site", "lag")
    assert [lag for (site, lag), r in got.items() if site == "S" and r["best"]] == [5]
    assert got["S", 5]["correlation"] == pytest.approx(1) and got["S", 5]["pairs"] == 60
    assert got["S", -28]["pairs"] == 27
    assert all(r["correlation"] is None and not r["best"] for (site, _), r in got.items() if site == "T")


def test_first_detections_and_quality_agree_with_the_curated_sequences(spark, sf0001):
    curated = genomes.genome_curation(spark, sf0001).toPandas()
    home = curated[curated.state == "Harbor County"].groupby("lineage").collection_date.agg(["min", "size"])
    sewage = wastewater.ww_lineage_long(spark, sf0001).where("pct > 0").toPandas()
    got = by(early_warning.lineage_first_detection(spark, sf0001), "lineage")
    assert set(got) == set(home.index) | set(sewage.lineage)
    for lineage, row in got.items():
        found = sewage[sewage.lineage == lineage].sort_values(["date", "site"])
        first = (found.date.iloc[0], found.site.iloc[0]) if len(found) else (None, None)
        assert (row["first_wastewater"], row["first_site"], row["detections"]) == (*first, len(found))
        clinical = tuple(home.loc[lineage]) if lineage in home.index else (None, 0)
        assert (row["first_clinical"], row["sequences"]) == clinical
        both = clinical[0] is not None and first[0] is not None
        assert row["lead_days"] == ((clinical[0] - first[0]).days if both else None)
    quality = genomes.sequencing_quality_weekly(spark, sf0001).toPandas()
    assert (quality.genomes - quality.failed_calls).sum() == len(curated)
    assert quality.no_call.sum() == curated.lineage.isna().sum()


def test_outlines_keep_their_corners(spark, landed):
    square = "[[0,0],[0.5,0.001],[1,0],[1,1],[0.5,1.01],[0,1],[0,0]]"
    flat = "[[0,0],[1,0.0001],[2,0],[0,0]]"
    left = "[[0,0],[1,0],[1,1],[0.5,1.01],[0,1],[0,0]]"
    text = '{"type":"Polygon","coordinates":[%s,%s]}'
    assert simplify(text % (square, flat), 0.002) == (text % (left, flat), 10)
    landed("zip_areas", [("1", None, "North Plant"), ("2", None, None), ("2", "7", None)])
    folder = landed("zip_outlines", [("1", text % (square, flat)), ("2", text % (flat, flat)), ("3", None),
                                     ("4", text % (flat, flat))])
    got = by(maps.catchment_areas(spark, folder), "zip")
    assert {z: (r["treatment_plant"], r["points"]) for z, r in got.items()} == {
        "1": ("North Plant", 10), "2": ("Other", 8), "4": ("Other", 8)}


def test_outlines_keep_their_spacing():
    spaced = '{"coordinates": [ [ [0,0], [1, 0] ,[2,0.0001],\n [2,2],  [0,2] ,[0,0] ] ]}'
    assert simplify(spaced, 0.01) == ('{"coordinates": [ [ [0,0] ,[2,0.0001],\n [2,2],  [0,2] ,[0,0] ] ]}', 5)


def test_wastewater_refresh_reports_what_readers_find(spark, sf0001, tmp_path):
    root = str(tmp_path / "curated")
    got = by(refresh.wastewater_refresh(spark, sf0001, output_root=root), "table_name")
    assert len(got) == 6
    for name, key, date_column in (("ww_load_smoothed", "site", "sample_date"), ("mpox_weekly_incidence", "region", "date")):
        table = read_published(spark, root, name).toPandas()
        assert tuple(got[name])[1:] == (len(table), table[key].nunique(), table[date_column].min(), table[date_column].max())
    assert got["ww_load_smoothed"]["rows"] == wastewater.ww_load_smoothed(spark, sf0001).count()
