"""Sketch reports within their stated error; graph reports against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pitwall import reports
from tests.oracle import duck

LAPS_P = """
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap
                 ORDER BY file_date DESC, position NULLS LAST, time NULLS LAST,
                 milliseconds NULLS LAST) AS k
                 FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL
                   AND lap IS NOT NULL) WHERE k = 1
  UNION ALL SELECT *, 1 FROM lap_times WHERE raceId IS NULL OR driverId IS NULL OR lap IS NULL)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = reports.approx_lap_time_quantiles(spark, root).toPandas().set_index("race_id")
    laps = duck(root, LAPS_P + """SELECT raceId AS race_id, milliseconds FROM lp
        WHERE raceId IS NOT NULL AND milliseconds IS NOT NULL""")
    for race, grp in laps.groupby("race_id"):
        v = np.sort(grp["milliseconds"].to_numpy())
        n = len(v)
        row = got.loc[race]
        assert row["laps"] == n
        for q, col in ((0.1, "p10_ms"), (0.5, "p50_ms"), (0.9, "p90_ms")):
            x = row[col]
            assert x in v
            lo, hi = np.searchsorted(v, x, "left") + 1, np.searchsorted(v, x, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_drivers_within_five_percent(spark, sf01):
    got = reports.approx_distinct_drivers_per_season(spark, sf01).toPandas().set_index(
        "race_year")
    want = duck(sf01, """SELECT ra.year AS race_year, count(DISTINCT r.driverId) AS d,
        count(*) AS n FROM results r JOIN races ra ON r.raceId = ra.raceId
        WHERE r.driverId IS NOT NULL GROUP BY ra.year""").set_index("race_year")
    assert set(got.index) == set(want.index)
    for y, row in want.iterrows():
        assert got.loc[y, "result_rows"] == row["n"]
        assert abs(got.loc[y, "drivers_estimate"] - row["d"]) <= 0.05 * row["d"] + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_races(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = reports.approx_heavy_races(spark, root).toPandas()
    exact = duck(root, "SELECT raceId, count(*) AS c FROM lap_times GROUP BY raceId")
    total = exact["c"].sum()
    counts = {(None if pd.isna(r.raceId) else int(r.raceId)): r.c for r in exact.itertuples()}
    assert len(got) <= 10
    assert got["race_id"].iloc[0] == 777
    for r in got.itertuples():
        key = None if pd.isna(r.race_id) else int(r.race_id)
        assert counts[key] - 0.001 * total <= r.lap_rows_estimate <= counts[key]
    must = {k for k, c in counts.items() if c >= total / 10}
    assert must <= {None if pd.isna(x) else int(x) for x in got["race_id"]}


def test_beat_rank_matches_linear_solve(spark, sf01):
    from pitwall.plans.warehouse import Replay
    r = Replay.shared(spark, sf01)
    res = r.processed("results").join(r.processed("races").select("race_id"), "race_id")
    pdf = (res.where("driver_id IS NOT NULL AND position IS NOT NULL")
           .groupBy("race_id", "driver_id").agg({"position": "min"}).toPandas())
    pdf.columns = ["race_id", "driver_id", "position"]
    drivers = sorted(pdf["driver_id"].unique())
    idx = {d: i for i, d in enumerate(drivers)}
    n = len(drivers)
    w = np.zeros((n, n))
    for _, g in pdf.groupby("race_id"):
        positions = sorted(g["position"].unique())
        for u in g.itertuples():
            k = positions.index(u.position)
            if k == 0:
                continue
            for v in g[g["position"] == positions[k - 1]].itertuples():
                w[idx[u.driver_id], idx[v.driver_id]] += 1
    out = w.sum(axis=1)
    p = np.zeros((n, n))
    for i in range(n):
        p[i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    s = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    got = reports.driver_beat_rank(spark, sf01).toPandas().set_index("driver_id")
    assert abs(got["score"].sum() - 1) < 1e-9
    for d in drivers:
        assert abs(got.loc[d, "score"] - s[idx[d]]) < 1e-9


def test_teammate_components_match_union_find(spark, sf01):
    got = reports.teammate_components(spark, sf01).toPandas().set_index("driver_id")
    from pitwall.plans.warehouse import Replay
    res = Replay.shared(spark, sf01).processed("results").where(
        "race_id IS NOT NULL AND driver_id IS NOT NULL AND constructor_id IS NOT NULL").select(
        "race_id", "constructor_id", "driver_id").distinct().toPandas()
    parent = {d: d for d in res["driver_id"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for _, g in res.groupby(["race_id", "constructor_id"]):
        ds = list(g["driver_id"])
        for d in ds[1:]:
            a, b = find(ds[0]), find(d)
            parent[max(a, b)] = min(a, b)
    comps = {}
    for d in parent:
        comps.setdefault(find(d), []).append(d)
    assert len(got) == len(parent)
    for members in comps.values():
        for d in members:
            assert got.loc[d, "component_id"] == min(members)
            assert got.loc[d, "component_size"] == len(members)
