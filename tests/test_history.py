"""Result versions, standings per delivery and the fate of delivered rows."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from pitwall import datasets as ds
from pitwall.plans import history, ingest, marts
from pitwall.plans.warehouse import Replay
from tests.oracle import rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def warehouse(spark, data_dir, request) -> Replay:
    return Replay(spark, os.path.join(data_dir, request.param))


def labels_of(warehouse: Replay) -> list[str]:
    return sorted(r[0] for r in warehouse.raw("results").select("file_date").distinct().collect())


def test_history_holds_every_earlier_state(warehouse):
    versions = history.results_history(warehouse.result_versions()).cache()
    labels = labels_of(warehouse)
    for label in [labels[0], labels[len(labels) // 2], labels[-1]]:
        then = ingest.replay_fact(warehouse.raw("results").where(F.col("file_date") <= label),
                                  ds.RESULTS)
        columns = [c for c in versions.columns if not c.startswith("valid")]
        got, want = history.results_at(versions, label), then.select(*columns)
        assert rows_of(got.toPandas(), columns) == rows_of(want.toPandas(), columns)
    assert versions.where("valid_to is null").count() == warehouse.processed("results").count()


def test_movement_leads_from_each_state_to_the_next(warehouse):
    key = ["race_year", "driver_name", "driver_nationality"]
    rows = marts.standings_movement(warehouse.race_result_versions()).collect()
    moves = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r["file_date"]):
        moves[tuple(r[k] for k in key)].append(r)
    values = ("points", "wins", "rank")
    for steps in moves.values():
        assert all(steps[0][f"old_{v}"] is None for v in values)
        assert all(a[f"new_{v}"] == b[f"old_{v}"] for a, b in zip(steps, steps[1:]) for v in values)
        assert all(any(r[f"old_{v}"] != r[f"new_{v}"] for v in values) for r in steps)
    labels = labels_of(warehouse)
    for label in [labels[0], labels[len(labels) // 2], labels[-1]]:
        so_far = warehouse.race_result_versions().where(F.col("file_date") <= label)
        final = marts.replay_standings(so_far, "driver").where("driver_name is not null").collect()
        want = {tuple(r[k] for k in key): (r["total_points"], r["wins"], r["rank"]) for r in final}
        got = {}
        for k, steps in moves.items():
            past = [r for r in steps if r["file_date"] <= label]
            if past and past[-1]["new_rank"] is not None:
                got[k] = tuple(past[-1][f"new_{v}"] for v in values)
        assert got == want


def test_standing_whose_results_went_to_a_namesake_is_gone(spark):
    # Anna Berg is made up; her result is corrected to a namesake of another nation.
    rows = [(1, 2021, "Anna Berg", "X", 25.0, 1, "2021-03-21"), (1, 2021, "Bo Dahl", "X", 18.0, 2, "2021-03-21"),
            (1, 2021, "Anna Berg", "Y", 15.0, 3, "2021-03-28")]
    versions = spark.createDataFrame(rows, "race_id long, race_year int, driver_name string, "
                                           "driver_nationality string, points float, position int, "
                                           "file_date string")
    moved = marts.standings_movement(versions).where("file_date = '2021-03-28'").collect()
    assert sorted(tuple(r)[2:] for r in moved) == [
        ("Anna Berg", "X", 25.0, None, 1, None, 1, None), ("Anna Berg", "Y", None, 15.0, None, 0, None, 2),
        ("Bo Dahl", "X", 18.0, 18.0, 0, 0, 2, 1)]


def test_reconciliation_balances_until_a_row_is_lost(warehouse):
    raw = {d.name: warehouse.raw(d.name) for d in ds.FACTS}
    stored = {d.name: warehouse.processed(d.name) for d in ds.FACTS}
    rows = history.load_reconciliation(raw, stored).collect()
    assert len(rows) == sum(t.select("file_date").distinct().count() for t in raw.values())
    assert all(r["balanced"] for r in rows) and any(r["rows_replaced"] for r in rows)
    assert sum(r["rows_delivered"] for r in rows) == sum(t.count() for t in raw.values())
    for name in ("results", "lap_times"):
        lost = stored[name].orderBy(*stored[name].columns).offset(1)
        broken = history.load_reconciliation(raw, stored | {name: lost}).where("not balanced")
        assert [r["table_name"] for r in broken.collect()] == [name]
