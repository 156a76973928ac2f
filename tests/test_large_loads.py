"""Large loads are dealt to more tasks and read their input once."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall.operators import dedupe
from pitwall.plans import cube, marts, models


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan()


def lap_rows(spark, n: int):
    return spark.range(n).select(
        F.floor(1 + F.col("id") / 1_000_000).alias("race_id"), (F.col("id") % 7).alias("driver_id"),
        (F.floor(F.col("id") / 7) + 1).cast("int").alias("lap"),
        (F.lit(90_000) + F.col("id") % 11).cast("int").alias("milliseconds"))


def test_tasks_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 10)
    picked = dedupe.first_per_key_keep_null(
        lap_rows(spark, 1000), ["race_id", "driver_id", "lap"], ["milliseconds"],
        gather_by=["race_id", "driver_id"])
    assert picked.rdd.getNumPartitions() == 100
    assert picked.count() == 1000


def test_latest_rows_read_their_input_once(spark):
    rows = spark.createDataFrame(
        [(1, "a", 1), (1, "b", 2), (1, "b", 3), (None, "a", 4), (None, "b", 5)],
        "k int, v string, n int")
    latest = dedupe.latest_rows_per_key(rows, ["k"], "v")
    assert sorted(r.n for r in latest.collect()) == [2, 3, 4, 5]
    assert optimized(latest).collectLeaves().size() == 1


def test_laps_meet_races_by_driver(spark):
    """No laps are dealt by race alone."""
    races = spark.createDataFrame([(1, 2020, 5)], "race_id bigint, race_year int, circuit_id bigint")
    qualifying = spark.createDataFrame(
        [(1, 1, 1, 1, "1:30.000", None, None)],
        "qualify_id bigint, race_id bigint, driver_id bigint, position int, q1 string, q2 string,"
        "q3 string")
    plan = models.lap_time_model(lap_rows(spark, 70), qualifying, races)
    lines = optimized(plan).toString().splitlines()
    by_race = [left for join, left in zip(lines, lines[1:])
               if "Join" in join and "race_id" in join and "driver_id" not in join]
    assert by_race and not any("lap#" in left for left in by_race)
    assert plan.count() == 70


def test_cube_deals_races_by_the_rows_they_become(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 100)
    results = spark.range(300).selectExpr(
        "id % 50 AS race_id", "2001 AS race_year", "'Here' AS circuit_location", "'A' AS team",
        "string(id) AS driver_name", "int(id % 7) AS position", "float(1) AS points")
    totals = cube.report_cube(results)
    dealt = [line for line in optimized(totals).toString().splitlines()
             if "RepartitionByExpression" in line]
    assert len(dealt) == 1 and "race_id" in dealt[0] and ", 48" in dealt[0]
    assert totals.where("grouped_by = ''").first()["entries"] == 300


def test_weekly_standings_are_not_gathered_in_memory(spark):
    """The rows that repeat standings for every week go straight to the sum over weeks."""
    versions = spark.createDataFrame(
        [(1, 2021, "A", "X", 25.0, 1, "2021-03-21"), (2, 2021, "A", "X", 18.0, 2, "2021-03-28")],
        "race_id long, race_year int, driver_name string, driver_nationality string, "
        "points float, position int, file_date string")
    states = marts.standing_states(versions, marts.DRIVER_GROUP)
    lines = [line.lstrip(" :+-") for line in optimized(states).toString().splitlines()]
    above = [line.split()[0] for line in lines[:next(
        i for i, line in enumerate(lines) if line.startswith("Union"))]]
    assert "Aggregate" not in above and "Window" in above
    assert sorted((r["at"], r.total_points) for r in states.collect()) == [
        ("2021-03-21", 25.0), ("2021-03-28", 43.0)]
