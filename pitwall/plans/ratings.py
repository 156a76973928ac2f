"""A sequential skill rating (Elo family) updated race by race from finishing order.

In every race a driver scores the share of the field it beat, S = (n - rank)
/ (n - 1), and is expected to score E = 1 / (1 + 10^((F - R) / 400)) where R is
its rating before the race and F the mean pre-race rating of the rest of the
field. After the race R moves by K * (S - E).

A driver's ratings form a chain over its own races, and the mean ratings of the
fields couple the drivers. Careers are therefore walked side by side, many to a group, with
each race's mean rating taken from the pass before, starting from everyone at the
base rating. Passes repeat until no mean moves any more. Only the means, one row per race,
pass from one pass to the next; the careers stay where they are.

By itself a pass tells a race only of the few races before it, so a change creeps through the
seasons over dozens of passes. How far a change of one period's means carries into later periods
follows from the number of starts in each career. Between passes the means of every period are
therefore moved by what is still on its way to them, which leaves about ten passes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators import tables
from pitwall.operators.ranking import rank_overall

BASE_RATING = 1500.0
K_FACTOR = 32.0
# Passes end when no race's mean rating moves by more than this; no rating can then move more.
TOLERANCE = 0.001
# Rated starts walked together: enough to outweigh the cost of a group, few enough for memory.
STARTS_PER_GROUP = 50_000
# Stretches of time, with about equally many starts, whose means are moved together.
PERIODS = 128

_PASS_SCHEMA = ("driver_id long, race_id long, race_date date, pre double, post double, "
                "score double, mean double")


def race_scores(results: DataFrame, races_raw: DataFrame) -> DataFrame:
    """Per (race, driver): date and share of the field beaten (finishing order,
    ties sharing a rank). Races with a single entrant are left out."""
    r = (results.where(F.col("driver_id").isNotNull() & F.col("position_order").isNotNull())
         .groupBy("race_id", "driver_id").agg(F.min("position_order").alias("order"))
         .join(races_raw.select(F.col("raceId").alias("race_id"),
                                F.col("date").alias("race_date")), "race_id"))
    w = Window.partitionBy("race_id")
    ranked = r.withColumn("n", F.count(F.lit(1)).over(w)).withColumn(
        "rank", F.rank().over(w.orderBy("order")))
    return (ranked.where(F.col("n") > 1)
            .select("race_id", "driver_id", "race_date", "n",
                    ((F.col("n") - F.col("rank")) / (F.col("n") - 1)).alias("score")))


def _walker(base: float, k: float):
    """The walk as a closure, so it travels to the Python workers by value and they
    need no copy of this package installed."""

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        """Whole careers in date order: rating before and after each race."""
        pdf = pdf.sort_values(["driver_id", "race_date", "race_id"], na_position="last")
        current, rating = None, base
        pre, post = [], []
        for driver, mean, n, score in zip(*(pdf[c].tolist() for c in (
                "driver_id", "mean", "n", "score"))):
            if driver != current:
                current, rating = driver, base
            field = (mean * n - rating) / (n - 1)
            expected = 1.0 / (1.0 + 10.0 ** ((field - rating) / 400.0))
            pre.append(rating)
            rating = rating + k * (score - expected)
            post.append(rating)
        return pdf.assign(pre=pre, post=post)[
            ["driver_id", "race_id", "race_date", "pre", "post", "score", "mean"]]

    return walk


def _carrier(k: float, periods: int):
    """A closure, as the walk is, that adds up over careers how much a change of the means in
    an earlier period moves the ratings at the starts of a later one."""

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        # Near even chances, a race moves a rating by this share of a change of its mean.
        share = k * np.log(10) / 1600
        driver = pd.factorize(pdf["driver_id"])[0]
        starts = np.zeros((driver.max() + 1, periods))
        np.add.at(starts, (driver, pdf["period"].to_numpy()), 1)
        left = (1 - share) ** starts
        moved, total = np.zeros_like(starts), np.zeros((periods, periods))
        for p in np.flatnonzero(starts.any(axis=0)):
            seen = (1 - left[:, p]) / share
            total[p] = seen @ moved
            total[p, p] += (starts[:, p] - seen).sum()
            moved *= left[:, p, None]
            moved[:, p] += 1 - left[:, p]
        later, earlier = total.nonzero()
        return pd.DataFrame({"later": later, "earlier": earlier, "moved": total[later, earlier]})

    return carry


def with_periods(scores: DataFrame) -> DataFrame:
    """Adds ``period``, the number of the stretch of time in which a race lies; races
    without a date come last."""
    day = F.unix_date("race_date").cast("double")
    ends = scores.select(day.alias("day")).approxQuantile(
        "day", [i / PERIODS for i in range(1, PERIODS)], 0.1 / PERIODS)
    ends = F.array(*[F.lit(e) for e in sorted(set(ends))]).cast("array<double>")
    return scores.withColumn("period", F.when(day.isNull(), F.lit(PERIODS - 1)).otherwise(
        F.size(F.filter(ends, lambda end: end < day))))


def rating_history(results: DataFrame, races_raw: DataFrame) -> DataFrame:
    """Every driver's rating before and after each race."""
    scores = tables.materialize(race_scores(results, races_raw))
    groups = scores.count() // STARTS_PER_GROUP + 1
    careers = tables.materialize(
        with_periods(scores).withColumn("careers", F.pmod(F.xxhash64("driver_id"), F.lit(groups)))
        .repartition(groups, "careers"))
    # One row per race, and at most PERIODS squared sums, however many starts there are.
    races = tables.store(careers.groupBy("race_id").agg(
        F.min("period").alias("period"), F.count("*").alias("starts")), "rated_races")
    starts, carried = np.zeros(PERIODS), np.zeros((PERIODS, PERIODS))
    for period, n in races.groupBy("period").agg(F.sum("starts")).collect():
        starts[period] = n
    for later, earlier, moved in careers.groupBy("careers").applyInPandas(
            _carrier(K_FACTOR, PERIODS), "later int, earlier int, moved double").groupBy(
            "later", "earlier").agg(F.sum("moved")).collect():
        carried[later, earlier] = moved / starts[later]
    known, before = careers.withColumn("mean", F.lit(BASE_RATING)), float("inf")
    while True:
        history = known.groupBy("careers").applyInPandas(_walker(BASE_RATING, K_FACTOR),
                                                         _PASS_SCHEMA)
        # Stored as a table its size is known, so that Spark sends it to the careers while it
        # is small instead of shuffling them.
        means = tables.store(history.groupBy("race_id").agg(
            F.avg("pre").alias("mean"), F.first("mean").alias("old")).join(races, "race_id"),
            "race_means")
        change = F.col("mean") - F.col("old")
        by_period = means.groupBy("period").agg(
            F.max(F.abs(change)), F.sum(change * F.col("starts"))).collect()
        moved = max((r[1] for r in by_period), default=0.0)
        if moved <= TOLERANCE:
            return tables.cut_lineage(history.drop("mean"))
        # Plain passes always settle, so they take over should the means move further apart.
        carried = carried if moved < before else np.zeros_like(carried)
        before = moved
        seen = np.zeros(PERIODS)
        for period, _, total in by_period:
            seen[period] = total / starts[period]
        coming = np.linalg.solve(np.eye(PERIODS) - carried, seen) - seen
        ahead = F.get(F.array(*[F.lit(float(c)) for c in coming]), F.col("period"))
        known = careers.join(means.select("race_id", (F.col("mean") + ahead).alias("mean")),
                             "race_id")


def driver_elo_rating(results: DataFrame, races_raw: DataFrame) -> DataFrame:
    """Final and peak rating per driver, races rated and the rank by final rating."""
    h = rating_history(results, races_raw)
    last = h.groupBy("driver_id").agg(
        F.max_by("post", F.struct(F.col("race_date").isNull(), "race_date", "race_id"))
        .alias("rating"),
        F.max("post").alias("peak_rating"), F.count(F.lit(1)).alias("races"))
    return rank_overall(last, "rating", "rating_rank")
