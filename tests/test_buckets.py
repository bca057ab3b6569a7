"""Stream tables kept in buckets: an update leaves the files of all other buckets alone."""

import datetime
import random
from pathlib import Path

from pyspark.sql import functions as F

from pathoflow.plans.wastewater import smooth_readings
from pathoflow.streaming import wastewater
from pathoflow.streaming.buckets import BucketedTable, hash_bucket

SCHEMA = "k LONG, v LONG"


def newest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def files(folder) -> dict[str, int]:
    return {str(f): f.stat().st_mtime_ns for f in Path(folder).rglob("*.parquet")}


def test_merge_rewrites_touched_buckets_only(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), SCHEMA)
    bucket = hash_bucket("k", buckets=8)
    assert table.read().count() == 0
    table.merge(0, spark.range(100).select(F.col("id").alias("k"), F.lit(1).cast("long").alias("v")), bucket, newest)
    before, old_places = files(tmp_path), table.places()
    change = spark.createDataFrame([(5, 9), (5, 3)], SCHEMA)
    for _ in range(2):  # the second time it is a replay
        table.merge(1, change, bucket, newest)
    touched = change.select(bucket).first()[0]
    assert {b for b, place in table.places().items() if place != old_places[b]} == {touched}
    after = files(tmp_path)
    assert before.items() <= after.items()
    assert {f.split("bucket=")[1].split("/")[0] for f in after.keys() - before.keys()} == {str(touched)}
    assert dict(table.read().collect()) == {k: 9 if k == 5 else 1 for k in range(100)}
    assert dict(table.read(before=1).collect()) == dict.fromkeys(range(100), 1)


def test_update_can_empty_a_bucket(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), SCHEMA)
    rows = spark.createDataFrame([(1, 1), (2, 1)], SCHEMA)
    table.replace(0, rows, F.col("k"), {1: "a", 2: "a"})
    table.replace(1, rows.limit(0), F.col("k"), {1: "b"})
    assert [tuple(r) for r in table.read().collect()] == [(2, 1)]
    assert table.places()[1] == (None, "b")


def test_late_readings_change_their_neighbours_only(spark, tmp_path):
    """Made-up readings of two sites over twelve years, some of them sparse, arriving in random batches."""
    rng = random.Random(3)
    day = datetime.date(2010, 1, 1)
    readings = []
    for site in ("a", "b"):
        for year in range(12):
            for _ in range(rng.choice([0, 3, 8, 30, 60])):
                copies = None if rng.random() < 0.1 else float(rng.randint(0, 50))
                readings.append((site, day + datetime.timedelta(days=365 * year + rng.randint(0, 360)), copies))
    rng.shuffle(readings)
    loads = BucketedTable(spark, str(tmp_path / "loads"), wastewater.LOAD_SCHEMA)
    counts = BucketedTable(spark, str(tmp_path / "counts"), wastewater.COUNT_SCHEMA)
    schema = "site STRING, sample_date DATE, copies DOUBLE"
    cuts = [0, len(readings) - 12, len(readings) - 3, len(readings) - 1, len(readings)]
    for batch, (start, end) in enumerate(zip(cuts, cuts[1:])):
        places = loads.places()
        new = spark.createDataFrame(readings[start:end], schema).distinct()
        wastewater._update(loads, counts, new, batch)
    rewritten = [b for b, place in loads.places().items() if place != places.get(b)]
    assert 0 < len(rewritten) < len(places) / 2
    want = smooth_readings(spark.createDataFrame(readings, schema).distinct(), ["site"], 11, 2)
    columns = ["site", "sample_date", "copies", F.round("smoothed", 6)]

    def rows(table):
        return sorted(map(tuple, table.select(*columns).collect()), key=str)

    assert rows(loads.read()) == rows(want)
