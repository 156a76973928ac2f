"""How much of a result is due to the driver and how much to the car.

Every start scores on one scale for all eras. A driver effect and a car effect are
fitted to the scores by penalised least squares, so that a driver who changed teams
tells the cars apart and a car with several drivers tells these apart.

The starts are first added up per driver and car. What is left is one equation per
driver, with the cars eliminated, and conjugate gradients solve these: each step is two
joins and grouped sums over the driver-car pairs, and only single numbers reach the
driver program.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import calculated_points
from pitwall.operators import tables
from pitwall.operators.dedupe import has_null

PENALTY = 20.0
CAR = ("constructor_id", "race_year")


def scored_starts(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per race, driver and team: 10 points for a win to 1 for tenth, else 0."""
    keys = ["race_id", "driver_id", *CAR]
    return (results.join(races.select("race_id", "race_year"), "race_id")
            .where(~has_null(keys)).groupBy(*keys).agg(F.min("position").alias("position"))
            .withColumn("y", F.when(F.col("position").between(1, 10),
                                    calculated_points("position")).otherwise(0).cast("double")))


def driver_car_effects(results: DataFrame, races: DataFrame, penalty: float = PENALTY,
                       tolerance: float = 1e-4) -> DataFrame:
    """Starts and expected points of every driver in an average car, and of every car with
    an average driver; none is further than ``tolerance`` from the exact solution.

    No eigenvalue of the drivers' equations is below the penalty, so the length of what
    remains unexplained, divided by the penalty, bounds the error."""
    pairs = tables.cut_lineage(scored_starts(results, races).groupBy("driver_id", *CAR).agg(
        F.count("*").alias("n"), F.sum("y").alias("y")))
    mean = pairs.agg(F.sum("y") / F.sum("n")).first()[0]
    if mean is None:
        return pairs.sparkSession.createDataFrame([], "kind string, id long, race_year int, "
                                                      "starts long, expected_points double")
    pairs = pairs.withColumn("y", F.col("y") - mean * F.col("n"))

    def car_values(value: DataFrame, of_pair) -> DataFrame:
        """Sum of a pair's value over each car, divided by the car's weight."""
        return value.groupBy(*CAR).agg(
            (F.sum(of_pair) / (F.sum("n") + penalty)).alias("car"), F.sum("n").alias("starts"))

    def without_cars(drivers: DataFrame, column: str, own, of_pair) -> DataFrame:
        """drivers with ``column``: their own value less what their cars explain of it."""
        joined = pairs.join(drivers, "driver_id")
        explained = pairs.join(car_values(joined, of_pair), list(CAR)).groupBy("driver_id").agg(
            F.sum(F.col("n") * F.col("car")).alias("explained"))
        return drivers.join(explained, "driver_id").withColumn(
            column, own - F.col("explained")).drop("explained")

    drivers = pairs.groupBy("driver_id").agg(F.sum("n").alias("starts"), F.sum("y").alias("sum_y"))
    start = without_cars(drivers.withColumnRenamed("starts", "own"), "r", F.col("sum_y"),
                         F.col("y"))
    # x: effects so far; r: what they leave unexplained; p: direction of the next step.
    state = tables.cut_lineage(start.select("driver_id", F.col("own"), F.lit(0.0).alias("x"), "r",
                                            F.col("r").alias("p")))
    left = state.agg(F.sum(F.col("r") * F.col("r"))).first()[0]
    while left > (tolerance * penalty) ** 2:
        moved = tables.cut_lineage(without_cars(
            state, "q", F.col("p") * (F.col("own") + penalty), F.col("n") * F.col("p")))
        step = left / moved.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        moved = moved.withColumns({"x": F.col("x") + step * F.col("p"),
                                   "r": F.col("r") - step * F.col("q")})
        before, left = left, moved.agg(F.sum(F.col("r") * F.col("r"))).first()[0]
        state = moved.withColumn("p", F.col("r") + left / before * F.col("p")).drop("q")
    cars = car_values(pairs.join(state.select("driver_id", "x"), "driver_id"),
                      F.col("y") - F.col("n") * F.col("x"))
    return state.select(
        F.lit("driver").alias("kind"), F.col("driver_id").alias("id"),
        F.lit(None).cast("int").alias("race_year"), F.col("own").alias("starts"),
        (F.col("x") + mean).alias("expected_points")).unionByName(cars.select(
            F.lit("car").alias("kind"), F.col("constructor_id").alias("id"), "race_year", "starts",
            (F.col("car") + mean).alias("expected_points")))
