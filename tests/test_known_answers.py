"""Small hand-built inputs with known answers, odd rows included."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathoflow.functions import columns as C
from pathoflow.functions.jeffreys import jeffreys_bounds
from pathoflow.functions.savgol import centre_weights, savgol_column, smooth_numpy
from pathoflow.operators import series
from pathoflow.plans.cases import weekly_to_daily_of
from pathoflow.plans.mpox import parse_loose_date
from pathoflow.plans.variants import parse_variant_lines

D = dt.date


def test_epiweek_is_the_sunday_on_or_before(spark):
    df = spark.createDataFrame([(D(2024, 1, 6),), (D(2024, 1, 7),), (None,)], "d date")
    got = [r[0] for r in df.select(C.epiweek("d")).collect()]
    assert got == [D(2023, 12, 31), D(2024, 1, 7), None]


def test_incident_first_row_rules_and_monotone_repair(spark):
    rows = [("z", D(2024, 1, i + 1), float(v)) for i, v in enumerate([5, 8, 7, 10])]
    rows.append(("y", D(2024, 1, 1), 3.0))
    df = spark.createDataFrame(rows, "k string, day date, total double")
    value = series.incident(df, ["k"], "day", "total", "new", "value")
    zero = series.incident(df, ["k"], "day", "total", "new", "zero")
    rep = series.running_max(df, ["k"], "day", "total", "rep")
    pick = lambda d: [r["new"] for r in d.filter("k = 'z'").orderBy("day").collect()]
    assert pick(value) == [5, 3, 0, 3]
    assert pick(zero) == [0, 3, 0, 3]
    assert [r["rep"] for r in rep.filter("k = 'z'").orderBy("day").collect()] == [5, 8, 8, 10]
    assert value.filter("k = 'y'").first()["new"] == 3


def test_weekly_reports_spread_over_days(spark):
    base = D(2021, 7, 1)
    rows = [("z", base + dt.timedelta(days=o), float(v)) for o, v in [(0, 70), (7, 14), (16, 21)]]
    df = spark.createDataFrame(rows, "ziptext string, day date, new_cases double")
    got = {r["day"]: r["new_cases"] for r in weekly_to_daily_of(df).collect()}
    expect = {0: 10.0, **{i: 2.0 for i in range(1, 8)}, 8: None, 9: None,
              **{i: 3.0 for i in range(10, 17)}}
    assert len(got) == 17
    for off, v in expect.items():
        g = got[base + dt.timedelta(days=off)]
        assert (g is None and v is None) or math.isclose(g, v)


def test_running_sum_is_masked_on_missing_days(spark):
    rows = [("z", D(2024, 1, 1), 1.0), ("z", D(2024, 1, 2), None), ("z", D(2024, 1, 3), 2.0)]
    df = spark.createDataFrame(rows, "k string, day date, v double")
    got = [r["s"] for r in series.running_sum_masked(df, ["k"], "day", "v", "s")
           .orderBy("day").collect()]
    assert got == [1.0, None, 3.0]


def test_savgol_centre_weights():
    w7 = np.array(centre_weights(7, 2)) * 21
    assert np.allclose(w7, [-2, 3, 6, 7, 6, 3, -2])
    w11 = np.array(centre_weights(11, 2)) * 429
    assert np.allclose(w11, [-36, 9, 44, 69, 84, 89, 84, 69, 44, 9, -36])
    assert np.allclose(smooth_numpy([1.0, 5.0, 2.0], 3, 2), [1.0, 5.0, 2.0])


@pytest.mark.parametrize("w,p", [(7, 2), (11, 2), (21, 1), (3, 2)])
def test_savgol_column_matches_numpy_and_keeps_polynomials(spark, w, p):
    rng = np.random.default_rng(7)
    noisy = rng.normal(size=40).round(3).tolist()
    poly = [0.5 * i * i - 3 * i + 2 if p >= 2 else 4 - 0.25 * i for i in range(25)]
    short = [1.0, 2.0]
    rows = ([("a", i, v) for i, v in enumerate(noisy)] + [("b", i, v) for i, v in enumerate(poly)]
            + [("c", i, v) for i, v in enumerate(short)])
    df = spark.createDataFrame(rows, "k string, i int, y double")
    out = df.withColumn("s", savgol_column("y", ["k"], ["i"], w, p)).orderBy("k", "i").collect()
    got = {k: [r["s"] for r in out if r["k"] == k] for k in "abc"}
    assert np.allclose(got["a"], smooth_numpy(noisy, w, p))
    assert np.allclose(got["b"], poly, atol=1e-8)
    if w > 2:
        assert got["c"] == [None, None]


def test_jeffreys_closed_forms():
    lo, hi = jeffreys_bounds([0, 3, 5, 7, 2], [0, 14, 5, 3, None])
    assert lo[0] == 0.0 and math.isclose(hi[0], math.sin(0.975 * math.pi / 2) ** 2, rel_tol=1e-9)
    assert math.isclose(hi[0], 0.998459, abs_tol=1e-6)
    assert lo[1] < 3 / 14 < hi[1]
    assert hi[2] == 1.0 and 0 < lo[2] < 1
    assert math.isnan(lo[3]) and math.isnan(hi[4])


def test_logistic_check_values(spark):
    df = spark.range(1).select(
        C.logistic(F.lit(1.0), 0.001153557166191706, 0.3843590577680583).alias("l"),
        C.logistic(F.lit(1.0), 0.0, 0.3).alias("undefined"))
    r = df.first()
    assert math.isclose(r["l"], 0.00169328244, rel_tol=1e-8)
    assert r["undefined"] is None


def test_guarded_ratio(spark):
    df = spark.createDataFrame([(0.0, 0.0), (3.0, 0.0), (3.0, 6.0), (None, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(C.guarded_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [0.0, None, 0.5, None]


def test_zip_cleaning_of_odd_text(spark):
    raw = ["92101", "92101-1234", "92101.0", "92101:lab", "", " ", None, "unknown", "N/A",
           "9210l", "92101.5", "92102.5", "+00042"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [(r[0], r[1]) for r in df.select(C.clean_zip("raw"), C.zip_is_text("raw")).collect()]
    assert got == [("92101", False), ("92101", False), ("92101", False), ("92101", False),
                   (None, False), (None, False), (None, False), (None, True), (None, True),
                   (None, True), ("92102", False), ("92102", False), ("42", False)]


def test_sample_key(spark):
    vals = ["GENO-123", "hCoV-19/USA/WL-GENO-123/2021", "CTY-PHL-9", "GENO-x", "geno-5",
            "GENO-x GENO-7"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(C.sample_key("v")).collect()]
    assert got == ["123", "123", "CTY-PHL-9", "GENO-x", "geno-5", "GENO-x GENO-7"]


def test_variant_lines_parse_last_line_wins(spark):
    lines = [("voc", 1, "A.1,Alpha-like"), ("voc", 2, "  B.2,Beta-like "), ("voc", 3, "C.3"),
             ("voc", 4, ""), ("voc", 5, "A.1,Other-like"), ("voc", 6, "D.4,x,recombinant"),
             ("voi", 1, "A.1,Gamma-like")]
    df = spark.createDataFrame(lines, "list_name string, line_no long, line string")
    got = {(r[0], r[1]): r[2] for r in parse_variant_lines(df).collect()}
    assert got == {("voc", "A.1"): "Other-like", ("voc", "B.2"): "Beta-like",
                   ("voc", "D.4"): "x,recombinant", ("voi", "A.1"): "Gamma-like"}


def test_loose_dates_with_byte_order_mark(spark):
    texts = ["﻿2022-06-1", " 2022-6-03", "2022-13-01", "bad", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_loose_date("t")).collect()]
    assert got == [D(2022, 6, 1), D(2022, 6, 3), None, None, None]


def test_utc_day_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("select timestamp'2021-01-01 23:30:00Z' as ts")
        assert df.select(series.utc_day("ts")).first()[0] == D(2021, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_mixture_fit_recovers_a_known_curve():
    from pathoflow.functions.mixture_fit import fit_mixture, mixture
    truth = np.array([0.02, 0.12, 0.004, 0.09, 3e-7, 0.11, 2e-9, 0.08, 1e-11, 0.06])
    start = np.array([0.01, 0.1, 0.003, 0.1, 2e-7, 0.1, 1e-9, 0.1, 1e-11, 0.05])
    t = np.arange(1, 401, dtype=float)
    y = mixture(t, truth)
    theta, sigma, converged, rss = fit_mixture(t, y, start)
    assert rss < 1e-4 * float(y @ y)
    assert np.max(np.abs(mixture(t, theta) - y)) < 0.02
    assert np.all(theta > 0) and sigma.shape == (10,)


def test_mixture_fit_survives_components_without_effect():
    from pathoflow.functions.mixture_fit import fit_mixture
    start = np.array([0.01, 0.1, 0.003, 0.1, 2e-7, 0.1, 1e-9, 0.1, 1e-11, 0.05])
    t = np.arange(1, 61, dtype=float)
    for y in ((t % 10 == 0).astype(float), (t > 30).astype(float)):
        theta, sigma, _, rss = fit_mixture(t, y, start)
        assert np.all(np.isfinite(theta)) and np.isfinite(rss) and not np.any(np.isnan(sigma))


def test_csv_landing_reads_with_declared_schema(spark, tmp_path):
    from pathoflow.sources.tables import read_csv_table
    path = tmp_path / "qpcr.csv"
    # Made up for the test: a qPCR export with a non-detect marker.
    path.write_text("source_file,sample_date,copies\n"
                    "landing/ww/SiteA_sars2_qpcr.csv,2024-01-02,12.5\n"
                    "landing/ww/SiteA_sars2_qpcr.csv,2024-01-03,ND\n")
    df = read_csv_table(spark, str(path), "ww_qpcr", null_values=("ND",))
    rows = df.orderBy("sample_date").collect()
    assert [r["copies"] for r in rows] == [12.5, None]
    assert rows[0]["sample_date"] == D(2024, 1, 2)


@pytest.mark.parametrize("w,p", [(7, 2), (11, 2), (21, 1)])
def test_blocked_savgol_matches_numpy_across_blocks(spark, w, p):
    from pathoflow.functions.savgol import savgol_smooth_series
    rng = np.random.default_rng(5)
    rows = []
    for key, n in (("a", 95), ("b", 30), ("c", w - 1)):
        day = D(2024, 1, 1)
        for i in range(n):
            if rng.random() < 0.6:
                day = day + dt.timedelta(days=int(rng.integers(1, 3)))
            rows.append((key, day, round(float(rng.normal()), 4) + i * 0.001))
    df = spark.createDataFrame(rows, "k string, day date, y double")
    out = savgol_smooth_series(df, ["k"], "day", ["y"], "y", "s", w, p, block=w + 3).collect()
    for key in "abc":
        mine = sorted((r["day"], r["y"], r["s"]) for r in out if r["k"] == key)
        series = sorted((d, y) for k, d, y in rows if k == key)
        expect = smooth_numpy([y for _, y in series], w, p)
        assert len(mine) == len(series)
        if expect[0] is None:
            assert all(m[2] is None for m in mine)
        else:
            assert np.allclose([m[2] for m in mine], expect)
