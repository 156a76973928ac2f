"""Title deciders, driver and car effects and stint trends against plain loops."""

from __future__ import annotations

import collections
import datetime as dt
import random

import numpy as np
import pytest

from pitwall.operators import ranking
from pitwall.plans import effects, seasons

RESULTS = "race_id long, driver_id long, constructor_id long, position int, points float"


@pytest.fixture(scope="module")
def season_rows():
    """Made-up seasons with shared drives, absences, unknown ids and a race without date."""
    rng = random.Random(2)
    races, results = [], []
    for year in range(2000, 2030):
        for k in range(rng.choice((1, 2, 6, 9))):
            race = year * 100 + rng.choice((-1, 1)) * k
            races.append((race, year, None if k == 3 else dt.date(year, 1 + rng.randrange(9), 1)))
            cars = rng.sample(range(1, 1 if year == 2005 else 9), 0 if year == 2005 else 5) or [1]
            for place, driver in enumerate(cars, 1):
                points = rng.choice((None, 0.5, *[float(max(9 - 2 * place, 0))] * 8))
                results.append((race, driver, driver % 4 + rng.choice((0, 0, 1)), rng.choice((place, None)), points))
    results += [results[0], (races[0][0], None, 1, 1, 9.0), (None, 1, 1, 1, 9.0), (-5, 1, 1, 1, 9.0)]
    return races, results


def test_title_deciders(spark, season_rows):
    races, results = season_rows
    want = []
    for year in {r[1] for r in races}:
        order = [r[0] for r in sorted((r for r in races if r[1] == year),
                                      key=lambda r: (r[2] is None, r[2] or dt.date.min, r[0]))]
        points = {race: collections.Counter() for race in order}
        for race, driver, _, _, p in results:
            if race in points and driver is not None:
                points[race][driver] += p or 0
        total = sum(points.values(), collections.Counter())
        drivers = {d for c in points.values() for d in c}
        best = max(total[d] for d in drivers)
        champions = [d for d in drivers if total[d] == best]
        if len(champions) > 1:
            continue
        for k, race in enumerate(order):
            so_far = collections.Counter()
            for past in order[:k + 1]:
                so_far.update(points[past])
            left = sum(max(points[later].values()) for later in order[k + 1:])
            if all(so_far[champions[0]] - so_far[d] > left for d in drivers - {champions[0]}):
                want.append((year, champions[0], best, race, len(order) - k - 1))
                break
    races = spark.createDataFrame(races, "raceId long, year int, date date").selectExpr(
        "*", "'' as name", "1 as circuitId")
    got = seasons.title_deciders(spark.createDataFrame(results, RESULTS), races).collect()
    assert len(want) > 10 and any(w[4] for w in want) and sorted(map(tuple, got)) == sorted(want)


def test_driver_and_car_effects_equal_a_dense_solution(spark, season_rows):
    races, results = season_rows
    year = {r[0]: r[1] for r in races}
    starts = collections.defaultdict(list)
    for race, driver, team, position, _ in results:
        if race in year and driver is not None:
            starts[race, driver, (team, year[race])].append(position or 99)
    drivers, cars = sorted({k[1] for k in starts}), sorted({k[2] for k in starts})
    y = np.array([11.0 - min(p) if min(p) <= 10 else 0.0 for p in starts.values()])
    x = np.zeros((len(starts), len(drivers) + len(cars)))
    for row, (_, driver, car) in enumerate(starts):
        x[row, drivers.index(driver)] = x[row, len(drivers) + cars.index(car)] = 1
    effect = np.linalg.solve(x.T @ x + 20 * np.eye(x.shape[1]), x.T @ (y - y.mean())) + y.mean()
    table = spark.createDataFrame([(r[0], r[1]) for r in races], "race_id long, race_year int")
    got = {(r["id"], r["race_year"]): r for r in effects.driver_car_effects(
        spark.createDataFrame(results, RESULTS), table).collect()}
    names = [*((d, None) for d in drivers), *cars]
    assert set(got) == set(names)
    for name, value, n in zip(names, effect, x.sum(axis=0)):
        assert got[name]["expected_points"] == pytest.approx(value, abs=0.001)
        assert got[name]["starts"] == n
    none = effects.driver_car_effects(spark.createDataFrame([], RESULTS), table)
    assert none.isEmpty()


def test_titles_under_other_scales(spark, season_rows):
    races, results = season_rows
    years = {r[0]: r[1] for r in races}
    rows = {(years[r], d, r, p, s) for r, d, _, p, s in results if r in years and d and p}
    votes, finish = collections.defaultdict(collections.Counter), {}
    for r, d, _, p, s in results:
        if r in years and d and p:
            if s is not None:
                votes[years[r], p][s] += 1
            finish[years[r], r, d] = min(p, finish.get((years[r], r, d), p))
    scale = {k: max(c, key=lambda s: (c[s], s)) for k, c in votes.items()}
    want, seasons_seen = {}, {r[0] for r in rows}
    for scale_year in seasons_seen:
        for year in seasons_seen:
            total, wins = collections.Counter(), collections.Counter()
            for (y, _, d), p in finish.items():
                if y == year:
                    total[d] += scale.get((scale_year, p), 0)
                    wins[d] += p == 1
            best = max((total[d], wins[d]) for d in total)
            if best[0] > 0:
                want[scale_year, year] = {d: best for d in total if (total[d], wins[d]) == best}
    want = [(s, y, d, *best, d in want.get((y, y), ())) for (s, y), c in want.items()
            for d, best in c.items()]
    table = spark.createDataFrame(races, "raceId long, year int, date date").selectExpr(
        "*", "'' as name", "1 as circuitId")
    got = seasons.titles_under_other_scales(spark.createDataFrame(results, RESULTS), table)
    assert len(want) > 500 and sorted(map(tuple, got.collect())) == sorted(want)


def test_overall_rank_shares_ties(spark):
    values = [None, None, *[float(i % 37) for i in range(500)]]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(7)
    got = ranking.rank_overall(df, "v").collect()
    numbers = [v for v in values if v is not None]
    for r in got:
        ahead = len(numbers) if r["v"] is None else sum(v > r["v"] for v in numbers)
        assert r["rank"] == ahead + 1
    assert ranking.rank_overall(df.limit(0), "v").isEmpty()
