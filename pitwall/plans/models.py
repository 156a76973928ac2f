"""Pre-race prediction models and driver profiles, trained and scored with Spark ML.

Models see only what is known before the start (grid slot, qualifying,
driver, team, circuit, season) plus statistics computed from training
seasons; test seasons' outcomes never enter a feature. Rates from training
rows are smoothed toward the overall rate so a driver with two starts does
not get an extreme value. Everything is DataFrame joins and aggregations;
the fitting is Spark ML's distributed logistic regression and k-means.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import lap_text_to_ms
from pitwall.operators.dedupe import first_per_group, has_null

# Smoothing weight of the overall rate, in pseudo-rows.
PRIOR_ROWS = 20.0
# Grid value standing for a pit-lane start or an unknown slot.
BACK_OF_GRID = 30


def _with_races(results: DataFrame, races: DataFrame) -> DataFrame:
    return results.join(races.select("race_id", "race_year", "circuit_id"), "race_id")


def qualifying_features(qualifying: DataFrame) -> DataFrame:
    """Per race and driver: qualifying position and best time relative to the
    race's best (1.0 for pole)."""
    q = first_per_group(qualifying.where(~has_null(["race_id", "driver_id"])),
                        ["race_id", "driver_id"], ["qualify_id"])
    q = q.select("race_id", "driver_id", F.col("position").alias("q_pos"),
                 F.least(lap_text_to_ms("q1"), lap_text_to_ms("q2"),
                         lap_text_to_ms("q3")).alias("q_ms"))
    best = q.groupBy("race_id").agg(F.min("q_ms").alias("pole_ms"),
                                    F.percentile_approx("q_ms", 0.5).alias("q_median_ms"))
    return q.join(best, "race_id", "left").withColumn("q_gap", F.col("q_ms") / F.col("pole_ms"))


def smoothed_rate(train: DataFrame, key: str, label: str, name: str) -> tuple[DataFrame, float]:
    """Training-row rate of ``label`` per ``key``, pulled toward the overall rate."""
    overall = train.agg(F.avg(label)).first()[0] or 0.0
    return (train.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.sum(label).alias("k"), F.count(F.lit(1)).alias("n"))
            .select(key, ((F.col("k") + F.lit(PRIOR_ROWS * overall))
                          / (F.col("n") + F.lit(PRIOR_ROWS))).alias(name))), overall


def _prerace(results: DataFrame, races: DataFrame, qualifying: DataFrame | None) -> DataFrame:
    r = _with_races(results, races)
    grid = F.when((F.col("grid").isNull()) | (F.col("grid") <= 0), F.lit(BACK_OF_GRID)) \
        .otherwise(F.col("grid"))
    r = r.withColumns({"grid_slot": grid.cast("double"),
                       "pit_lane": (F.coalesce(F.col("grid"), F.lit(0)) == 0).cast("double")})
    if qualifying is not None:
        q = qualifying_features(qualifying).select("race_id", "driver_id", "q_pos", "q_gap")
        r = r.join(q, ["race_id", "driver_id"], "left").withColumns({
            "q_slot": F.coalesce(F.col("q_pos"), F.lit(BACK_OF_GRID)).cast("double"),
            "q_gap_f": F.coalesce(F.col("q_gap"), F.lit(1.1)).cast("double"),
            "q_missing": F.col("q_pos").isNull().cast("double")})
    return r


def _fit_and_score(train: DataFrame, test: DataFrame, features: list[str],
                   label: str) -> DataFrame:
    assembler = VectorAssembler(inputCols=features, outputCol="raw_features",
                                handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(labelCol=label, featuresCol="features", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(test)
    return scored.select("result_id", "race_id",
                         vector_to_array("probability")[1].alias("probability"))


def _encode(train: DataFrame, rows: DataFrame, label: str, keys: list[str]) -> tuple:
    names = []
    for key in keys:
        rate, overall = smoothed_rate(train, key, label, f"{key}_rate")
        rows = rows.join(rate, key, "left").fillna({f"{key}_rate": overall})
        names.append(f"{key}_rate")
    return rows, names


def top_ten_finish_model(results: DataFrame, races: DataFrame, qualifying: DataFrame,
                         last_train_year: int = 2015, first_test_year: int = 2016) -> DataFrame:
    """Probability of a top-ten finish for every result of the test seasons."""
    rows = _prerace(results, races, qualifying).withColumn(
        "top_ten", F.coalesce(F.col("position").between(1, 10), F.lit(False)).cast("double"))
    train = rows.where(F.col("race_year") <= last_train_year)
    rows, rates = _encode(train, rows, "top_ten", ["driver_id", "constructor_id"])
    train = rows.where(F.col("race_year") <= last_train_year)
    test = rows.where((F.col("race_year") >= first_test_year) & F.col("result_id").isNotNull()
                      & F.col("race_id").isNotNull())
    feats = ["grid_slot", "pit_lane", "q_slot", "q_gap_f", "q_missing", *rates]
    return _fit_and_score(train, test, feats, "top_ten")


def retirement_risk_model(results: DataFrame, races: DataFrame, last_train_year: int = 2010,
                          first_test_year: int = 2011) -> DataFrame:
    """Probability of not being classified for every result of the test seasons."""
    rows = _prerace(results, races, None).withColumn(
        "retired", F.col("position").isNull().cast("double"))
    train = rows.where(F.col("race_year") <= last_train_year)
    rows, rates = _encode(train, rows, "retired", ["driver_id", "constructor_id", "circuit_id"])
    rows = rows.withColumn("season", F.col("race_year").cast("double"))
    train = rows.where(F.col("race_year") <= last_train_year)
    test = rows.where((F.col("race_year") >= first_test_year) & F.col("result_id").isNotNull()
                      & F.col("race_id").isNotNull())
    return _fit_and_score(train, test, ["grid_slot", "pit_lane", "season", *rates], "retired")


# A circuit's ratio counts as much as that of its stage once it has this many laps.
STAGE_LAPS = 200


def _lap_stage(lap: F.Column) -> F.Column:
    """Opening lap, early laps and the rest behave differently."""
    return F.when(lap <= 1, 1).when(lap <= 5, 2).otherwise(3)


def lap_time_model(lap_times: DataFrame, qualifying: DataFrame, races: DataFrame,
                   last_train_year: int = 2015, first_test_year: int = 2016) -> DataFrame:
    """Lap time of each test lap: the car's qualifying pace (its own best time,
    else the race's median qualifying time) times the typical ratio of lap
    time to that pace, learned on training seasons per lap stage and circuit
    and pulled toward the stage's own ratio where a circuit has few laps.

    What is known of a race is first joined to its cars. Laps then meet it by race and
    driver, so the laps of a long race never come together in one task."""
    q = qualifying_features(qualifying)
    complete = lap_times.where(~has_null(["race_id", "driver_id", "lap"])).select(
        "race_id", "driver_id", "lap", "milliseconds")
    cars = (complete.select("race_id", "driver_id").distinct()
            .join(races.select("race_id", "race_year", "circuit_id"), "race_id")
            .join(q.select("race_id", "driver_id", "q_ms"), ["race_id", "driver_id"], "left")
            .join(q.select("race_id", "q_median_ms").distinct(), "race_id", "left")
            .withColumn("pace", F.coalesce("q_ms", "q_median_ms")))
    laps = complete.join(cars, ["race_id", "driver_id"]).withColumn(
        "stage", _lap_stage(F.col("lap")))
    train = laps.where((F.col("race_year") <= last_train_year)
                       & F.col("milliseconds").isNotNull() & F.col("pace").isNotNull())
    ratio = F.col("milliseconds") / F.col("pace")
    by_stage = train.groupBy("stage").agg(F.percentile_approx(ratio, 0.5, 10000).alias("r_s"))
    by_circuit = (train.groupBy("stage", "circuit_id")
                  .agg(F.percentile_approx(ratio, 0.5, 10000).alias("r_c"),
                       F.count(F.lit(1)).alias("n_c")))
    test = laps.where((F.col("race_year") >= first_test_year)
                      & F.col("milliseconds").isNotNull())
    # Three rows for each circuit at most, which every task can hold.
    scored = (test.join(F.broadcast(by_stage), "stage", "left")
              .join(F.broadcast(by_circuit), ["stage", "circuit_id"], "left")
              .withColumn("r", F.coalesce(
                  (F.col("r_c") * F.col("n_c") + F.col("r_s") * STAGE_LAPS)
                  / (F.col("n_c") + STAGE_LAPS), "r_s")))
    fallback = F.lit(1.0) * F.col("q_median_ms")
    return scored.select("race_id", "driver_id", "lap",
                         F.coalesce(F.col("pace") * F.col("r"), fallback * F.col("r_s"))
                         .cast("double").alias("predicted_ms"))


STYLE_FEATURES = ["win_rate", "podium_rate", "finish_rate", "mean_grid", "mean_gain",
                  "stops_per_race", "lap_spread"]


def driver_profiles(results: DataFrame, lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Career statistics per driver: results, grid, places gained, pit stops and
    the spread of their lap times (coefficient of variation per race)."""
    r = results.where(F.col("driver_id").isNotNull())
    base = r.groupBy("driver_id").agg(
        F.countDistinct("race_id").alias("starts"),
        F.avg(F.coalesce(F.col("position") == 1, F.lit(False)).cast("double")).alias("win_rate"),
        F.avg(F.coalesce(F.col("position").between(1, 3), F.lit(False)).cast("double"))
        .alias("podium_rate"),
        F.avg(F.col("position").isNotNull().cast("double")).alias("finish_rate"),
        F.avg(F.when(F.col("grid") > 0, F.col("grid"))).alias("mean_grid"),
        F.avg(F.when((F.col("grid") > 0) & F.col("position").isNotNull(),
                     F.col("grid") - F.col("position"))).alias("mean_gain"))
    stops = (pit_stops.where(~has_null(["race_id", "driver_id"]))
             .groupBy("driver_id").agg((F.count(F.lit(1)) / F.countDistinct("race_id"))
                                       .alias("stops_per_race")))
    spread = (lap_times.where(~has_null(["race_id", "driver_id", "milliseconds"]))
              .groupBy("race_id", "driver_id")
              .agg((F.stddev_samp("milliseconds") / F.avg("milliseconds")).alias("cv"))
              .groupBy("driver_id").agg(F.avg("cv").alias("lap_spread")))
    return base.join(stops, "driver_id", "left").join(spread, "driver_id", "left")


def driver_style_clusters(results: DataFrame, lap_times: DataFrame, pit_stops: DataFrame,
                          k: int = 4, seed: int = 7) -> DataFrame:
    """k-means over standardized career statistics: one cluster per driver."""
    prof = driver_profiles(results, lap_times, pit_stops)
    means = prof.agg(*[F.avg(c).alias(c) for c in STYLE_FEATURES]).first().asDict()
    filled = prof.fillna({c: (means[c] or 0.0) for c in STYLE_FEATURES})
    assembler = VectorAssembler(inputCols=STYLE_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, km]).fit(filled)
    return model.transform(filled).select("driver_id", F.col("cluster").cast("int"), "starts",
                                          *STYLE_FEATURES)
