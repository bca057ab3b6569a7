"""Reproduction numbers, clusters, lineage groups and ascertainment against brute-force versions."""

import itertools
import math
import random
from datetime import date, timedelta

import numpy as np
import pytest

from pathoflow.functions.gamma import gamma_quantile
from pathoflow.functions.scan_statistic import best_clusters
from pathoflow.plans import clusters, growth, prevalence, refresh, transmission, wastewater
from pathoflow.sources.curated import read_published
from pathoflow.sources.tables import SCHEMAS

START = date(2021, 1, 3)


def day(n: int) -> date:
    return START + timedelta(days=n)


@pytest.mark.parametrize("shape", [1, 2, 7, 60, 900])
@pytest.mark.parametrize("p", [0.025, 0.5, 0.975])
def test_gamma_quantile_inverts_the_poisson_sum(shape, p):
    x = gamma_quantile(p, shape)[0]
    below = sum(math.exp(k * math.log(x) - x - math.lgamma(k + 1)) for k in range(shape))
    assert 1 - below == pytest.approx(p, abs=1e-9)


def test_gamma_quantile_of_large_shapes_is_nearly_normal():
    assert (gamma_quantile(0.975, [1e8])[0] - 1e8) / 1e4 == pytest.approx(1.96, abs=1e-3)


def test_reproduction_number_equals_its_definition(spark):
    draw = random.Random(3)
    series = {"A": {i: float(draw.randint(-2, 30)) for i in range(60) if i % 7}, "B": {0: 5.0, 50: 2.0, 70: 0.0},
              "short": {i: 1.0 for i in range(16)}}
    rows = [("state", area, day(i), v) for area, values in series.items() for i, v in values.items()]
    rows += [("state", "A", day(200), None)]
    got = {(r.area, r.day): r for r in transmission.reproduction_number_of(
        spark.createDataFrame(rows, "level string, area string, day date, cases double")).collect()}
    w = [s * math.exp(-s / 2.75) for s in range(1, 29)]
    expected = {}
    for area, values in series.items():
        def cases(t):
            return max(values.get(t, 0.0), 0.0)
        for t in range(min(values) + 7, max(values) - 9):
            week = range(t - 6, t + 1)
            load = sum(w[s - 1] / sum(w) * cases(u - s) for u in week for s in range(1, 29))
            expected[area, day(t)] = (sum(map(cases, week)), load)
    assert got.keys() == expected.keys() and not any(area == "short" for area, _ in got)
    for key, (total, load) in expected.items():
        assert got[key].cases == total
        if load == 0:
            assert (got[key].r, got[key].lower, got[key].upper) == (None, None, None)
        else:
            assert got[key].r == pytest.approx((1 + total) / (0.2 + load))
            assert got[key].lower < got[key].r < got[key].upper
    assert any(r.r is None for r in got.values())


def grouped(counts: dict, least: float) -> dict:
    """Each lineage's group, by recursion over the names below it."""
    everything = sum(counts.values())

    def parent(n):
        return n.rpartition(".")[0] if "." in n else None

    names = set(counts)
    for n in counts:
        while parent(n) is not None:
            n = parent(n)
            names.add(n)

    def total(n):
        return counts.get(n, 0) + sum(total(c) for c in names if parent(c) == n and total(c) / everything < least)

    def group(n):
        while n is not None and total(n) / everything < least:
            n = parent(n)
        return "Other" if n is None else n

    return {n: group(n) for n in counts}


def test_lineage_groups_equal_a_recursion(spark):
    draw = random.Random(5)
    parts = ["A", "B", "1", "2", ""]
    regions = {}
    for region in ("north", "south"):
        names = {".".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(40)} | {"Other", "a", "Z.1.1.1"}
        regions[region] = {n: draw.choice([1, 1, 2, 3, 12]) for n in sorted(names)}
    rows = [(region, n) for region, counts in regions.items() for n, k in counts.items() for _ in range(k)]
    got = prevalence.lineage_groups_of(
        spark.createDataFrame(rows + [("north", None)], "state string, lineage string"), 0.05).collect()
    assert len(got) == sum(map(len, regions.values()))
    for region, counts in regions.items():
        groups = grouped(counts, 0.05)
        mine = {r.lineage: r for r in got if r.state == region}
        assert {n: r.group for n, r in mine.items()} == groups
        for n, r in mine.items():
            assert r.sequences == counts[n]
            assert r.group_sequences == sum(counts[m] for m in counts if groups[m] == groups[n])


def test_best_clusters_equal_an_exhaustive_search():
    rng = np.random.default_rng(1)
    x, y = rng.integers(0, 8, (2, 25)) / 10  # places on a grid: many lie equally far away
    usual, recent = rng.uniform(1, 50, 25), rng.poisson(4, 25).astype(float)
    recent[np.hypot(x - 0.3, y - 0.3) < 0.15] *= 4
    total, sets = recent.sum(), {}
    for i, d in itertools.product(range(25), range(51)):
        inside = frozenset(np.flatnonzero((x - x[i]) ** 2 + (y - y[i]) ** 2 <= d / 100 * 0.5 + 1e-9).tolist())
        c, share = recent[list(inside)].sum(), usual[list(inside)].sum() / usual.sum()
        e = total * share
        if share <= 0.5 and c > e:
            rest = (total - c) * math.log((total - c) / (total - e)) if c < total else 0
            sets[inside] = c * math.log(c / e) + rest
    expected, left = [], dict(sets)
    while left:
        best = max(left, key=left.get)
        expected.append((set(best), left[best]))
        left = {s: v for s, v in left.items() if not s & best}
    got = best_clusters(x, y, usual, recent, 0.5)
    assert [set(members.tolist()) for members, *_ in got] == [s for s, _ in expected]
    assert [c[3] for c in got] == pytest.approx([v for _, v in expected])


def test_cluster_scan_tells_an_outbreak_from_chance(spark):
    places = [(f"{10000 + i}", i % 6 * 0.3, i // 6 * 0.3, 40.0 if i in (7, 8) else 10.0, 130.0) for i in range(36)]
    schema = "ziptext string, x double, y double, recent double, usual double"
    got = clusters.clusters_of(spark.createDataFrame(places, schema), 0.5, 1).orderBy("rank").collect()
    assert {"10007", "10008"} <= set(got[0].zips) and got[0].zips == sorted(got[0].zips)
    assert got[0].p_value < 0.01 and all(r.p_value > 0.5 for r in got[1:])
    even = [(z, x, y, 10.0, 130.0) for z, x, y, *_ in places]
    assert clusters.clusters_of(spark.createDataFrame(even, schema), 0.5, 1).count() == 0
    assert clusters.clusters_of(spark.createDataFrame([], schema), 0.5, 1).count() == 0


def test_recent_and_usual_cases_end_with_the_last_report(spark):
    def reported(zip, last, cases):
        return [(zip, day(i), cases, day(i - i % 7 + 6)) for i in range(last + 1)]
    rows = reported("fresh", 405, 2.0) + reported("stale", 370, 1.0) + reported("none", 405, 0.0)
    got = clusters.recent_and_usual(
        spark.createDataFrame(rows, "ziptext string, day date, cases double, report_day date"), str(day(401))).collect()
    # The report of day 405 is not known yet, so the recent days end on day 398.
    assert [tuple(r) for r in got] == [("fresh", 56.0, 728.0)]


def test_outline_centres(spark):
    square = '{"type":"Polygon","coordinates":[[[-2.5,0],[1e0,0],[1.0,4],[-2.5,4],[-2.5,0]]]}'
    got = clusters.centres(spark.createDataFrame([("1", square), ("2", None), ("3", "{}")], SCHEMAS["zip_outlines"]))
    assert [tuple(r) for r in got.collect()] == [("1", -0.75, 2.0)]


def test_ascertainment_compares_with_the_weeks_of_daily_reports(spark):
    load = [("P", day(0), 10.0), ("P", day(1), -4.0), ("P", day(2), None), ("P", day(7), 15.0), ("P", day(210), 30.0),
            ("late", day(210), 3.0), ("dry", day(0), 0.0), ("alone", day(0), 1.0)]
    cases = [("P", day(0), 30.0), ("P", day(6), 10.0), ("P", day(8), 40.0), ("P", day(211), 60.0),
             ("late", day(210), 5.0), ("dry", day(1), 2.0)]
    got = {(r.site, r.epiweek): tuple(r)[2:] for r in wastewater.ascertainment_of(
        spark.createDataFrame(load, "site string, day date, smoothed double"),
        spark.createDataFrame(cases, "site string, day date, cases double")).collect()}
    assert got == {("P", day(0)): (5.0, 40.0, 4.0, 20.0, 2.0), ("P", day(7)): (15.0, 40.0, 4.0, 60.0, 40 / 60),
                   ("P", day(210)): (30.0, 60.0, 4.0, 120.0, 0.5), ("late", day(210)): (3.0, 5.0, None, None, None),
                   ("dry", day(0)): (0.0, 2.0, None, None, None)}


def test_sequencing_a_zip_more_leaves_weighted_shares_unchanged(spark):
    genomes = [("1", "A")] * 3 + [("1", "B")] + [("2", "B")] * 2 + [("3", "C"), (None, "A"), ("1", None)]
    cases = spark.createDataFrame([("1", day(0), 30.0), ("2", day(3), 10.0), ("3", day(1), 0.0), ("4", day(2), 40.0)],
                                  "ziptext string, day date, cases double")

    def shares(rows):
        sequences = spark.createDataFrame([(day(0), *r) for r in rows], "epiweek date, zipcode string, lineage string")
        return {r.lineage: r for r in prevalence.weighted_prevalence_of(sequences, cases).collect()}

    once, more = shares(genomes), shares(genomes + genomes[:4] * 5)
    assert {n: (r.sequences, r.raw_share, r.weighted_share) for n, r in once.items()} == {
        "A": (3, 0.5, 0.5625), "B": (3, 0.5, 0.4375)}
    assert once["A"].case_coverage == 0.5 and once["A"].effective_n == pytest.approx(1 / (0.75 ** 2 / 4 + 0.25 ** 2 / 2))
    assert {n: r.weighted_share for n, r in more.items()} == pytest.approx({"A": 0.5625, "B": 0.4375})


def test_forecasts_are_checked_by_the_first_report_that_reaches_their_day(spark):
    def row(lineage, last, today, est, now, rate, text="10% to 30%"):
        return ("R", lineage, None, 9, 9, est, now, rate, text, None, day(0), day(last), day(today))
    names = ["region", "lineage", "variant", "total_count", "recent_counts", "est_proportion", "now_proportion",
             "growth_rate", "now_proportion_str", "growth_rate_str", "first_date", "last_date", "today"]
    types = {f.name: f.dataType.simpleString() for f in SCHEMAS["growth_rates"].fields}
    rows = [row("A", 0, 10, 0.5, 0.25, 0.1), row("gone", 0, 10, 0.5, 0.2, 0.1, "0.0% to 30%"),
            row("unknown", 0, 10, 0.5, 0.2, 0.1), row("A", 9, 20, 0.9, float("nan"), 0.1),
            row("A", 12, 30, 0.2, 0.3, 0.0, "about 30%"), row("B", 12, 30, 0.6, 0.7, 0.0),
            row("unknown", 12, 30, None, None, None), row("A", 12, 31, 0.1, 0.1, 0.0)]
    table = spark.createDataFrame(rows, ", ".join(f"{n} {types[n]}" for n in names))
    got = {(r.lineage, r.today): r for r in growth.forecast_check_of(table).collect()}
    assert len(got) == 6
    first = got["A", day(10)]
    assert (first.checked_on, first.inside) == (day(12), True)
    assert (first.observed, first.error, first.naive_error) == pytest.approx((0.25, 0.0, 0.25))
    assert got["gone", day(10)].observed == 0 and got["gone", day(10)].inside
    assert got["unknown", day(10)].checked_on == day(12) and got["unknown", day(10)].observed is None
    assert tuple(got["A", day(30)])[4:] == (None,) * 5


def test_clinical_refresh_publishes_every_choice(spark, sf0001, tmp_path):
    rows = refresh.clinical_refresh(spark, sf0001, output_root=str(tmp_path)).collect()
    counts = {(r.table_name, r.region, r.recency): r.rows for r in rows}
    assert len(rows) == len(counts) == 65
    for table, region in {(t, r) for t, r, _ in counts}:
        sizes = [counts[table, region, c] for c in ("Last week", "Last month", "Last 6 month", "Last year", "All")]
        assert sizes == sorted(sizes) and sizes[-1] > 0
    ranking = read_published(spark, str(tmp_path), "lineage_ranking")
    assert ranking.count() == sum(n for (t, *_), n in counts.items() if t == "lineage_ranking")
