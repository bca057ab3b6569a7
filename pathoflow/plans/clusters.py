"""Where cases are rising now: clusters of neighbouring ZIPs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathoflow.functions.scan_statistic import best_clusters, chance_scores
from pathoflow.plans.cases import DEFAULT_AS_OF, zip_daily_cases
from pathoflow.sources.tables import read_table

RECENT_DAYS = 28
USUAL_DAYS = 364
#: Maps drawn by chance for the p-values, and how many of them one task draws at a time.
CHANCE_MAPS = 2000
MAPS_A_TASK = 100
#: A GeoJSON point.
POINT = r"\[\s*([-+.0-9eE]+)\s*,\s*([-+.0-9eE]+)"


def centres(outlines: DataFrame) -> DataFrame:
    """Centre (x, y) of each ZIP outline's bounding box."""
    def middle(axis: int) -> F.Column:
        values = F.regexp_extract_all("geometry", F.lit(POINT), F.lit(axis)).cast("array<double>")
        return (F.array_min(values) + F.array_max(values)) / 2

    return (outlines.select(F.col("zip").alias("ziptext"), middle(1).alias("x"), middle(2).alias("y"))
            .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))


def recent_and_usual(daily_cases: DataFrame, as_of: str) -> DataFrame:
    """Cases of each ZIP in the 28 days up to its last report, and in the 364 days before them.

    ``daily_cases`` holds (ziptext, day, cases, report_day).  ZIPs without a
    report in the 28 days up to ``as_of``, or without usual cases, are left out.
    """
    run_date = F.lit(as_of).cast("date")
    last = F.max("report_day").over(Window.partitionBy("ziptext"))
    age = F.datediff("last", "day")
    return (daily_cases.filter(F.col("report_day") <= run_date).withColumn("last", last)
            .filter(F.col("last") > F.date_sub(run_date, RECENT_DAYS))
            .groupBy("ziptext").agg(
                F.sum(F.when(age < RECENT_DAYS, F.col("cases")).otherwise(0.0)).alias("recent"),
                F.sum(F.when((age >= RECENT_DAYS) & (age < RECENT_DAYS + USUAL_DAYS), F.col("cases"))).alias("usual"))
            .filter(F.col("usual") > 0))


def clusters_of(places: DataFrame, radius: float, seed: int) -> DataFrame:
    """Circles of ``places`` (ziptext, x, y, recent, usual) with more recent cases than usual.

    Reports are down to one row per ZIP here, and five digits name at most
    100,000 ZIPs (4 MB).  Each task gets that map whole and draws its own part
    of the chance maps.
    """
    columns = ["ziptext", "x", "y", "recent", "usual"]
    in_order = places.agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("p"))
    whole_map = in_order.filter(F.size("p") > 0).select(*[F.col(f"p.{c}").alias(c) for c in columns])

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for m in batch.itertuples():
                yield pd.DataFrame({"score": chance_scores(
                    m.x, m.y, m.usual, round(m.recent.sum()), radius, MAPS_A_TASK, [seed, m.part])})

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for m in batch.itertuples():
                found = best_clusters(m.x, m.y, m.usual, m.recent, radius)
                yield pd.DataFrame([(rank, sorted(np.asarray(m.ziptext)[members]), *numbers)
                                    for rank, (members, *numbers) in enumerate(found, 1)],
                                   columns=["rank", "zips", "cases", "expected", "score"])

    parts = CHANCE_MAPS // MAPS_A_TASK
    by_chance = (whole_map.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
                 .repartition(parts, "part").mapInPandas(draw, "score double")
                 .agg(F.collect_list("score").alias("scores")))
    clusters = whole_map.mapInPandas(find, "rank int, zips array<string>, cases double, expected double, score double")
    as_high = F.size(F.filter("scores", lambda s: s >= F.col("score")))
    return (clusters.join(F.broadcast(by_chance))
            .select("rank", "zips", "cases", "expected", "score", ((as_high + 1) / (CHANCE_MAPS + 1)).alias("p_value")))


def case_cluster_scan(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, radius: float = 0.5,
                      seed: int = 0) -> DataFrame:
    """Groups of neighbouring ZIPs with more recent cases than their past year suggests.

    ``p_value`` is the chance that cases falling as usual give any group this
    high a score.
    """
    cases = recent_and_usual(zip_daily_cases(spark, data_dir), as_of)
    return clusters_of(cases.join(centres(read_table(spark, data_dir, "zip_outlines")), "ziptext"), radius, seed)
