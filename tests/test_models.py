"""Models judged on held-out seasons; the rating against a plain sequential walk."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from pitwall import reports
from pitwall.plans import ratings
from pitwall.plans.warehouse import Replay


def _auc(pred, labels, label):
    df = pred.join(labels, ["result_id", "race_id"])
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=label,
                                         metricName="areaUnderROC").evaluate(df)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_top_ten_model_auc(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    r = Replay.shared(spark, root)
    pred = reports.top_ten_finish_model(spark, root)
    labels = (r.processed("results").select(
        "result_id", "race_id",
        F.coalesce(F.col("position").between(1, 10), F.lit(False)).cast("double").alias("y"))
        .dropDuplicates(["result_id", "race_id"]))
    p = pred.toPandas()
    assert p["probability"].between(0, 1).all()
    assert _auc(pred, labels, "y") >= 0.75


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_retirement_model_auc(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    r = Replay.shared(spark, root)
    pred = reports.retirement_risk_model(spark, root)
    labels = (r.processed("results").select(
        "result_id", "race_id", F.col("position").isNull().cast("double").alias("y"))
        .dropDuplicates(["result_id", "race_id"]))
    assert _auc(pred, labels, "y") >= 0.56


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_lap_time_model_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    r = Replay.shared(spark, root)
    pred = reports.lap_time_model(spark, root)
    truth = r.processed("lap_times").select("race_id", "driver_id", "lap", "milliseconds")
    j = pred.join(truth, ["race_id", "driver_id", "lap"]).toPandas()
    n_test = (truth.join(r.processed("races").select("race_id", "race_year"), "race_id")
              .where("race_year >= 2016 AND milliseconds IS NOT NULL AND driver_id IS NOT NULL"
                     " AND lap IS NOT NULL").count())
    assert len(j) == n_test
    ape = np.abs(j["predicted_ms"] - j["milliseconds"]) / j["milliseconds"]
    assert np.median(ape) <= 0.03


def test_style_clusters_cover_every_driver(spark, sf01):
    out = reports.driver_style_clusters(spark, sf01).toPandas()
    r = Replay.shared(spark, sf01).processed("results")
    drivers = {x.driver_id for x in r.where("driver_id IS NOT NULL").select("driver_id")
               .distinct().collect()}
    assert set(out["driver_id"]) == drivers
    assert out["cluster"].between(0, 3).all()


def test_ratings_match_a_race_by_race_loop(spark, sf001):
    r = Replay.shared(spark, sf001)
    scores = ratings.race_scores(r.processed("results"), r.raw("races")).toPandas()
    hist = ratings.rating_history(r.processed("results"), r.raw("races")).toPandas()
    found = hist.set_index(["race_id", "driver_id"])["post"]
    rating = {}
    for (_, race), field in scores.sort_values("driver_id").groupby(
            ["race_date", "race_id"], dropna=False):
        before = {d: rating.get(d, ratings.BASE_RATING) for d in field["driver_id"]}
        for d, score in zip(field["driver_id"], field["score"], strict=True):
            others = (sum(before.values()) - before[d]) / (len(before) - 1)
            expected = 1 / (1 + 10 ** ((others - before[d]) / 400))
            rating[d] = before[d] + ratings.K_FACTOR * (score - expected)
            assert abs(found[race, d] - rating[d]) < 0.01


def test_one_walk_takes_many_careers():
    starts = pd.DataFrame({
        "driver_id": [1, 2, 1, 2], "race_id": [5, 5, 6, 6], "race_date": [None] * 4,
        "n": [2] * 4, "mean": [1500.0] * 4, "score": [1.0, 0.0, 1.0, 0.0]})
    walked = ratings._walker(1500.0, 32.0)(starts).set_index(["driver_id", "race_id"])
    assert walked["pre"][1, 5] == walked["pre"][2, 5] == 1500.0
    assert walked["post"][1, 5] == walked["pre"][1, 6] == 1516.0
    assert walked["post"][2, 5] == walked["pre"][2, 6] == 1484.0


def test_rating_history_does_not_depend_on_how_careers_are_grouped(spark, sf001, monkeypatch):
    r = Replay.shared(spark, sf001)

    def history():
        return (ratings.rating_history(r.processed("results"), r.raw("races")).toPandas()
                .set_index(["driver_id", "race_id"])["post"].sort_index())

    together = history()
    monkeypatch.setattr(ratings, "STARTS_PER_GROUP", 50)
    pd.testing.assert_series_equal(together, history())


def test_long_careers_settle_in_few_passes(spark, monkeypatch):
    # 300 races of 12 drivers; five start afresh every 60 races, and lower numbers finish ahead.
    results = spark.range(300).selectExpr(
        "id as race_id", "explode(sequence(1, 12)) as place").selectExpr(
        "race_id", "if(place > 7, place + 100 * (race_id div 60), place) as driver_id",
        "int(place) as position_order")
    races = spark.range(300).selectExpr("id as raceId", "date_add(date'2000-01-01', int(id) * 7) as date")
    passes, store = [], ratings.tables.store
    monkeypatch.setattr(ratings.tables, "store", lambda df, name: (
        passes.append(name), store(df, name))[1])
    assert ratings.rating_history(results, races).count() == 3600
    assert passes.count("race_means") <= 15


def test_elo_rating_one_row_per_driver(spark, sf01):
    out = reports.driver_elo_rating(spark, sf01).toPandas()
    assert out["driver_id"].is_unique
    assert (out["rating_rank"] >= 1).all()


def test_rating_history_one_row_per_rated_start(spark, sf01):
    from pitwall.plans.warehouse import Replay
    r = Replay.shared(spark, sf01)
    hist = reports.rating_history(spark, sf01).toPandas()
    scores = ratings.race_scores(r.processed("results"), r.raw("races")).toPandas()
    assert len(hist) == len(scores)
    assert not hist.duplicated(["driver_id", "race_id"]).any()
    assert hist["field_share_beaten"].between(0, 1).all()
