"""Is the epidemic growing?  Reproduction numbers from daily cases."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathoflow.functions.gamma import gamma_interval
from pathoflow.operators import series
from pathoflow.plans.cases import DEFAULT_AS_OF, HOME_REGION, state_case_curation, zip_daily_cases, zip_dimension

#: Mean days between a case and the cases it infects, and the longest gap counted.
SERIAL_INTERVAL_DAYS = 5.5
LONGEST_GAP = 28
#: Days pooled for one estimate.
POOLED_DAYS = 7
#: Newest days of a series without an estimate, as their reports are incomplete.
UNSETTLED_DAYS = 10
#: Gamma prior of the reproduction number.
PRIOR_SHAPE, PRIOR_RATE = 1.0, 0.2


def serial_interval() -> list[float]:
    """Share of infections that pass on 1, 2, ... days after a case."""
    weights = [s * math.exp(-2 * s / SERIAL_INTERVAL_DAYS) for s in range(1, LONGEST_GAP + 1)]
    return [w / sum(weights) for w in weights]


def reproduction_number_of(daily: DataFrame) -> DataFrame:
    """Reproduction number of every series (level, area, day, cases) with its 95% interval.

    Cases of the last seven days are compared with those that earlier cases
    led one to expect.  Days without a value, and negative ones, count as 0.
    """
    keys = ["level", "area"]
    totals = (daily.filter(F.col("cases").isNotNull()).groupBy(*keys, "day").agg(F.sum("cases").alias("cases")))
    dense = series.densify(totals, keys, "day").withColumn(
        "cases", F.greatest(F.coalesce("cases", F.lit(0.0)), F.lit(0.0)))
    # A case t days ago bears on each pooled day that it precedes: the weights of all of them add up.
    interval = serial_interval()
    weights = {t: sum(interval[t - back - 1] for back in range(POOLED_DAYS) if 0 < t - back <= LONGEST_GAP)
               for t in range(1, LONGEST_GAP + POOLED_DAYS)}
    by_day = Window.partitionBy(*keys).orderBy("day")
    whole = Window.partitionBy(*keys)
    expected = sum((F.lag("cases", t, 0.0).over(by_day) * w for t, w in weights.items()), F.lit(0.0))
    pooled = dense.select(*keys, "day", F.sum("cases").over(by_day.rowsBetween(1 - POOLED_DAYS, 0)).alias("cases"),
                          expected.alias("expected"), F.min("day").over(whole).alias("first"),
                          F.max("day").over(whole).alias("last"))
    settled = pooled.filter((F.col("day") >= F.date_add("first", POOLED_DAYS))
                            & (F.col("day") <= F.date_sub("last", UNSETTLED_DAYS)))
    shape = F.col("cases") + PRIOR_SHAPE
    rate = F.when(F.col("expected") > 0, F.col("expected") + PRIOR_RATE)
    return (settled.withColumn("interval", gamma_interval(shape))
            .select(*keys, "day", "cases", (shape / rate).alias("r"), (F.col("interval.lower") / rate).alias("lower"),
                    (F.col("interval.upper") / rate).alias("upper")))


def reproduction_number(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily reproduction number of every state, the home county and each sewer catchment."""
    states = state_case_curation(spark, data_dir, as_of).select(
        F.lit("state").alias("level"), F.col("state").alias("area"), F.col("updatedate").alias("day"),
        F.col("new_cases").alias("cases"))
    plants = zip_dimension(spark, data_dir).select("ziptext", "plant")
    # Summed per catchment first: the county is the sum of its catchments.
    catchments = (zip_daily_cases(spark, data_dir).join(plants, "ziptext", "left")
                  .groupBy(F.coalesce("plant", F.lit("Other")).alias("area"), "day").agg(F.sum("cases").alias("cases")))
    levels = F.explode(F.array(F.struct(F.lit("catchment").alias("level"), F.col("area")),
                               F.struct(F.lit("state").alias("level"), F.lit(HOME_REGION).alias("area"))))
    local = catchments.select(levels.alias("of"), "day", "cases").select("of.level", "of.area", "day", "cases")
    return reproduction_number_of(states.unionByName(local))
