"""Hand-built deliveries with the awkward rows the warehouse must handle.

All names, ids and values here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall import datasets as ds
from pitwall import reports
from pitwall.functions.columns import lap_text_to_ms, race_timestamp
from pitwall.plans import analytics, ingest
from pitwall.plans.warehouse import Replay
from pitwall.sources.landing import landing_schema

D = dt.date


def _result(rid, race, drv, team, pos, pts, fd, grid=1):
    return (rid, race, drv, team, 1, grid, pos, str(pos) if pos else "R", pos or 20, pts, 50,
            None, None, None, None, None, None, 1, fd)


def _write(spark, root, name, rows):
    spark.createDataFrame(rows, landing_schema(ds.BY_NAME[name])).write.parquet(
        os.path.join(root, f"{name}.parquet"))


@pytest.fixture(scope="module")
def landing(spark, scratch):
    root = tempfile.mkdtemp(prefix="edge-", dir=scratch)
    _write(spark, root, "circuits", [(1, "c1", "Circuit One", "Town ", "Land", 1.0, 2.0, None,
                                      None)])
    _write(spark, root, "constructors", [(10, "t10", "Team Ten", "X", None),
                                         (11, "t11", "Team Ten", "X", None)])
    _write(spark, root, "drivers", [
        (1, "a", None, None, ("Ann", "Alpha"), D(1990, 5, 1), "N1", None),
        (2, "b", None, None, ("Bo", None), D(1991, 1, 1), "N2", None),
        (3, "c", None, None, ("Cy", "Gamma "), None, "N1", None)])
    _write(spark, root, "races", [
        (100, 2020, 1, 1, "First GP", D(2020, 3, 1), "\\N", None),
        (101, 2020, 2, 99, "Lost GP", D(2020, 4, 1), "14:00:00", None),
        (102, 2021, 1, 1, " Second GP", D(2021, 3, 21), "21:59:59", None),
        (103, 2021, 2, 1, "Third GP", D(2021, 3, 21), "22:00:00", None),
        (104, 2021, 3, 1, "Fourth GP", D(2021, 5, 2), "25:00:00", None),
        (105, 2020, 3, 1, "Late GP", D(2020, 9, 1), "12:00:00", None)])
    _write(spark, root, "results", [
        # Two result ids for one race and driver in one delivery: 7 survives.
        _result(9, 100, 1, 10, 1, 25.0, "2021-03-21"),
        _result(7, 100, 1, 10, 1, 25.0, "2021-03-21"),
        _result(8, 100, 2, 11, 10, 4.5, "2021-03-21"),
        _result(6, 100, 3, 10, 11, 0.0, "2021-03-21"),
        _result(5, 100, 99, 10, 2, 18.0, "2021-03-21"),      # unknown driver
        _result(4, 101, 3, 10, 5, 10.0, "2021-03-21"),       # race at an unknown circuit
        _result(12, 102, 3, 10, 5, 10.0, "2021-03-28"),
        # Fifth place corrected to eleventh in a later delivery.
        _result(12, 102, 3, 10, 11, 0.0, "2021-04-11"),
        # A late result for the 2020 season.
        _result(13, 105, 1, 11, 1, 25.0, "2021-04-11"),
        (None,) * 18 + ("2021-04-11",),                       # a broken line
    ])
    for name in ("qualifying", "pit_stops", "lap_times"):
        _write(spark, root, name, [])
    return root


def test_race_timestamp_is_null_when_time_is_not_a_time(spark, landing):
    got = {r.race_id: r.race_timestamp for r in reports.ingest_races(spark, landing).collect()}
    assert got[100] is None and got[104] is None
    assert got[102] == dt.datetime(2021, 3, 21, 21, 59, 59)


def test_full_name_null_with_null_part(spark, landing):
    got = {r.driver_id: r.name for r in reports.ingest_drivers(spark, landing).collect()}
    assert got == {1: "Ann Alpha", 2: None, 3: "Cy Gamma "}


def test_lowest_result_id_survives_and_correction_replaces(spark, landing):
    rows = reports.ingest_results(spark, landing).collect()
    ids = sorted(r.result_id for r in rows if r.result_id is not None)
    assert 7 in ids and 9 not in ids
    r12 = [r for r in rows if r.result_id == 12]
    assert len(r12) == 1 and r12[0].position == 11 and r12[0].file_date == "2021-04-11"
    assert sum(1 for r in rows if r.result_id is None) == 1


def test_race_results_drop_unknown_driver_and_circuit(spark, landing):
    rr = reports.race_results(spark, landing).collect()
    assert not [r for r in rr if r.race_id == 101]          # unknown circuit
    assert len([r for r in rr if r.race_id == 100]) == 3    # unknown driver left out
    corrected = [r for r in rr if r.race_id == 102]
    assert corrected[0].position == 11


def test_calculated_points_scale_truncation_and_kept_rows(spark, landing):
    calc = {(r.driver_id, r.race_id): r
            for r in reports.calculated_race_results(spark, landing).collect()}
    assert calc[(1, 100)].calculated_points == 10
    assert calc[(2, 100)].calculated_points == 1 and calc[(2, 100)].points == 4
    assert (3, 100) not in calc                           # eleventh
    assert (3, 101) in calc                               # unknown circuit does not matter
    # Corrected to eleventh later: the old top-ten row stays.
    assert calc[(3, 102)].position == 5


def test_standings_keep_fractions_and_rerank_late_season(spark, landing):
    st = {(r.race_year, r.driver_name): r for r in
          reports.driver_standings(spark, landing).collect()}
    assert st[(2020, None)].total_points == 4.5
    assert st[(2020, "Ann Alpha")].total_points == 50.0       # late win counted
    assert st[(2020, "Ann Alpha")].wins == 2


def test_rank_ties_leave_gaps(spark):
    rows = [(2020, "a", "x", 50.0, 2), (2020, "b", "x", 50.0, 1), (2020, "c", "x", 50.0, 1),
            (2020, "d", "x", 40.0, 0)]
    from pitwall.operators.ranking import rank_within
    df = spark.createDataFrame(rows, "race_year int, n string, x string, total_points double, "
                                     "wins bigint")
    got = {r.n: r.rank for r in rank_within(df, ["race_year"], [F.desc("total_points"),
                                                                F.desc("wins")]).collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": 4}


def _calc(spark, rows):
    return spark.createDataFrame(rows, "race_year int, team_name string, driver_name string, "
                                       "calculated_points int")


def test_threshold_era_and_ties_at_the_boundary(spark):
    rows = [(2005, "T", "forty-nine", 1)] * 49 + [(2005, "T", "fifty", 1)] * 50
    names = {r.driver_name for r in analytics.dominant_drivers(_calc(spark, rows)).collect()}
    assert names == {"fifty"}
    era = [(y, "T", "d", 1) for y in (2000, 2001, 2020, 2021)]
    got = analytics.dominant_drivers(_calc(spark, era), min_races=1, years=(2001, 2020)).first()
    assert got.total_races == 2
    # d9 and d10 share rank 10, so eleven drivers are members.
    tied = ([(2010, "T", f"d{i}", 10 - i) for i in range(9)]
            + [(2010, "T", "d9", 1), (2010, "T", "d10", 1), (2010, "T", "d11", 0)])
    members = {r.driver_name for r in analytics.driver_trend(_calc(spark, tied), top=10,
                                                            min_races=1).collect()}
    assert len(members) == 11


def test_weekly_windows_cut_at_sunday_22_utc(spark, landing):
    got = {r.race_id: r.batch_label for r in reports.weekly_batch_assignment(
        spark, landing).collect()}
    assert got[102] == "2021-03-21" and got[103] == "2021-03-28"
    assert got[104] == "2021-05-02"                      # unparsable time counts as midnight


@pytest.mark.parametrize("text,ms", [("1:02.345", 62345), ("58.1", None), ("58.100", 58100),
                                     (" 1:30.000 ", 90000), ("DNF", None), ("", None),
                                     ("\\N", None), (None, None), ("1:2:3.4", None)])
def test_lap_text_to_ms(spark, text, ms):
    got = spark.createDataFrame([(text,)], "t string").select(lap_text_to_ms("t")).first()[0]
    assert got == ms


@pytest.mark.parametrize("time_text,ok", [("00:00:00", True), ("23:59:59", True),
                                          ("24:00:00", False), ("9:10:00", False),
                                          ("TBC", False), ("14:10", False), ("", False)])
def test_race_time_validity(spark, time_text, ok):
    got = spark.createDataFrame([(D(2021, 1, 1), time_text)], "d date, t string").select(
        race_timestamp("d", "t")).first()[0]
    assert (got is not None) == ok


def test_replay_shares_one_warehouse_per_root(spark, landing):
    assert Replay.shared(spark, landing) is Replay.shared(spark, landing)


def test_forget_drops_shared_warehouse(spark, landing):
    first = Replay.shared(spark, landing)
    Replay.forget(spark)
    assert Replay.shared(spark, landing) is not first


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_laps_are_shuffled_once_before_repeats_are_compared(spark, landing):
    plan = _plan(ingest.replay_fact(Replay.shared(spark, landing).raw("lap_times"), ds.LAP_TIMES))
    assert plan.count("Exchange") == 1
    assert plan.rindex("Aggregate") < plan.index("Exchange")
