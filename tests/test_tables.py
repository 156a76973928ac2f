"""Upsert, partition overwrite and selective merge on Parquet tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall import reports
from pitwall.layout import Layout
from pitwall.operators import tables
from pitwall.plans import overwrite
from pitwall.plans.warehouse import Replay
from tests.oracle import assert_matches, rows_of

SCHEMA = "k bigint, v string, p int"


def _path(scratch):
    return os.path.join(tempfile.mkdtemp(dir=scratch), "t")


def _rows(spark, path):
    return sorted((r.k, r.v, r.p) for r in tables.read_table(spark, path).collect())


def test_upsert_updates_inserts_and_keeps(spark, scratch):
    path = _path(scratch)
    tables.upsert(spark, spark.createDataFrame([(1, "a", 0), (2, "b", 0), (9, "z", 1)], SCHEMA),
                  path, ["k"], ["p"])
    tables.upsert(spark, spark.createDataFrame([(2, "B", 0), (3, "c", 0)], SCHEMA), path, ["k"],
                  ["p"])
    assert _rows(spark, path) == [(1, "a", 0), (2, "B", 0), (3, "c", 0), (9, "z", 1)]


def test_partition_overwrite_replaces_only_touched(spark, scratch):
    path = _path(scratch)
    tables.replace_table(spark.createDataFrame([(1, "a", 0), (2, "b", 0), (9, "z", 1)], SCHEMA),
                         path, ["p"])
    before = sorted(os.listdir(os.path.join(path, "p=1")))
    tables.replace_partitions(spark.createDataFrame([(2, "B", 0), (3, "c", 0)], SCHEMA), path,
                              ["p"])
    assert _rows(spark, path) == [(2, "B", 0), (3, "c", 0), (9, "z", 1)]
    assert sorted(os.listdir(os.path.join(path, "p=1"))) == before


def test_duplicate_source_key_fails_and_keeps_target(spark, scratch):
    path = _path(scratch)
    tables.upsert(spark, spark.createDataFrame([(1, "a", 0)], SCHEMA), path, ["k"], ["p"])
    with pytest.raises(tables.DuplicateSourceKeyError):
        tables.upsert(spark, spark.createDataFrame([(1, "x", 0), (1, "y", 0)], SCHEMA), path,
                      ["k"], ["p"])
    assert _rows(spark, path) == [(1, "a", 0)]


def test_null_key_never_matches(spark, scratch):
    path = _path(scratch)
    src = spark.createDataFrame([(None, "n", 0)], SCHEMA)
    tables.upsert(spark, src, path, ["k"], ["p"])
    tables.upsert(spark, src, path, ["k"], ["p"])
    assert len(_rows(spark, path)) == 2


def test_selective_merge_updates_listed_columns(spark, scratch):
    path = _path(scratch)
    schema = "k bigint, v string, w string, created timestamp, updated timestamp"
    tables.merge(spark, spark.createDataFrame([(1, "a", "keep"), (2, "b", "keep")],
                                              "k bigint, v string, w string"),
                 path, ["k"], ["v"], spark.createDataFrame([], schema).schema,
                 created_column="created", updated_column="updated")
    tables.merge(spark, spark.createDataFrame([(2, "B", "new"), (3, "c", "new")],
                                              "k bigint, v string, w string"),
                 path, ["k"], ["v"], spark.createDataFrame([], schema).schema,
                 created_column="created", updated_column="updated")
    got = {r.k: (r.v, r.w, r.created is not None, r.updated is not None)
           for r in tables.read_table(spark, path).collect()}
    assert got == {1: ("a", "keep", True, False), 2: ("B", "keep", True, True),
                   3: ("c", "new", True, False)}


def test_merge_driver_snapshots(spark, sf01):
    out = {r.driverId: r for r in reports.merge_driver_snapshots(spark, sf01).collect()}
    assert sorted(out) == list(range(1, 16))
    for i, r in out.items():
        assert r.createdDate is not None
        assert (r.updateDate is not None) == (6 <= i <= 10)
        if i >= 6 and r.forename is not None:
            assert r.forename == r.forename.upper()


def test_race_partition_overwrite_matches_replay(spark, sf001, scratch):
    layout = Layout.under(tempfile.mkdtemp(dir=scratch), races_per_bucket=300)
    raw = Replay(spark, sf001).raw("results")
    labels = sorted(r.file_date for r in raw.select("file_date").distinct().collect())
    for label in labels:
        overwrite.overwrite_race_partitions(spark, layout, raw.where(F.col("file_date") == label))
    got = overwrite.read_overwritten(spark, layout).drop("ingestion_date")
    want = overwrite.replay_race_partitions(raw).drop("ingestion_date")
    assert rows_of(got.toPandas(), got.columns) == rows_of(want.toPandas(), want.columns)


def test_race_partition_overwrite_sql(spark, sf01):
    assert_matches(reports.results_partition_overwrite(spark, sf01).drop("ingestion_date"),
                   sf01, overwrite.RESULTS_PARTITION_OVERWRITE_SQL)


def test_drop_and_append_matches_partition_overwrite(spark, sf001, scratch):
    from pitwall.operators.tables import reset_layer
    db = "pitwall_w5_test"
    reset_layer(spark, db, os.path.join(tempfile.mkdtemp(dir=scratch), "db"))
    raw = Replay(spark, sf001).raw("results")
    labels = sorted(r.file_date for r in raw.select("file_date").distinct().collect())
    for label in labels:
        overwrite.drop_and_append(spark, f"{db}.results", raw.where(F.col("file_date") == label))
    got = spark.table(f"{db}.results").drop("ingestion_date")
    want = overwrite.replay_race_partitions(raw).drop("ingestion_date")
    cols = sorted(want.columns)
    assert rows_of(got.select(*cols).toPandas(), cols) == rows_of(want.select(*cols).toPandas(),
                                                                  cols)


def test_views_and_column_order(spark):
    df = spark.createDataFrame([(1, 0, "a")], "k bigint, p int, v string")
    assert tables.move_last(df, "p").columns == ["k", "v", "p"]
    tables.register_view(df, "pitwall_view_test")
    assert spark.sql("SELECT count(*) FROM pitwall_view_test").first()[0] == 1


def test_in_ranges_and_third_snapshot(spark, sf01):
    from pitwall.plans import marts
    drivers = Replay(spark, sf01).raw("drivers")
    ids = sorted(r.driverId for r in
                 marts.driver_snapshot_ranges(drivers, [(1, 5), (16, 20)], True).collect())
    assert ids == [1, 2, 3, 4, 5, 16, 17, 18, 19, 20]


def test_an_upsert_lists_only_the_partitions_it_touches(spark, scratch):
    path = f"{scratch}/many_parts"
    rows = spark.range(40).selectExpr("int(id) as k", "string(id) as v", "int(if(id = 7, null, id)) as p")
    tables.replace_table(rows, path, ["p"])
    spark.sparkContext.setJobGroup("one partition", "")
    try:
        assert tables.table_exists(spark, path)
        tables.upsert(spark, spark.createDataFrame([(3, "new", 3), (7, "new", None)], rows.schema),
                      path, ["k"], ["p"])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("one partition")
              for s in tracker.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) < 40
    got = {r["k"]: (r["v"], r["p"]) for r in tables.read_table(spark, path, rows.schema).collect()}
    assert got == {k: (str(k), k) for k in range(40)} | {3: ("new", 3), 7: ("new", None)}
