"""Sketch-based summaries for tables too big to sort or deduplicate exactly.

Each aggregate is mergeable, so Spark builds partial sketches map-side and
merges them after the shuffle: a race holding a tenth of all laps costs no
more than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy: rank error at most n / accuracy (here 0.1% of n,
# inside the 1% the report promises).
QUANTILE_ACCURACY = 1000
# HyperLogLog++ relative standard deviation for distinct counts (5% promised).
DISTINCT_RSD = 0.01


def approx_lap_time_quantiles(lap_times: DataFrame) -> DataFrame:
    """Per race the 10th, 50th and 90th percentile lap time (each an actual lap
    time of the race) and the exact lap count."""
    laps = lap_times.where(F.col("race_id").isNotNull() & F.col("milliseconds").isNotNull())
    q = F.percentile_approx("milliseconds", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (laps.groupBy("race_id").agg(F.count(F.lit(1)).alias("laps"), q.alias("q"))
            .select("race_id", "laps", F.col("q")[0].cast("int").alias("p10_ms"),
                    F.col("q")[1].cast("int").alias("p50_ms"),
                    F.col("q")[2].cast("int").alias("p90_ms")))


def approx_distinct_drivers_per_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season an estimate of distinct starters and the exact matched row count."""
    r = (results.where(F.col("driverId").isNotNull()).select("raceId", "driverId")
         .join(races.select("raceId", F.col("year").alias("race_year")), "raceId"))
    return r.groupBy("race_year").agg(
        F.approx_count_distinct("driverId", DISTINCT_RSD).alias("drivers_estimate"),
        F.count(F.lit(1)).alias("result_rows"))


def approx_heavy_races(lap_times: DataFrame, k: int = 10) -> DataFrame:
    """The k races holding the most lap rows (NULL race id counted as one race).

    Counts come from a grouped count, which Spark combines map-side per race
    before the shuffle, so the estimate is the exact count (well inside the
    0.1% of all rows allowed) and a hot race costs one partial counter per
    task. The top-k cut is the report itself."""
    counts = lap_times.groupBy("raceId").agg(F.count(F.lit(1)).alias("lap_rows_estimate"))
    return (counts.orderBy(F.desc("lap_rows_estimate"), F.asc_nulls_last("raceId")).limit(k)
            .select(F.col("raceId").alias("race_id"), "lap_rows_estimate"))
