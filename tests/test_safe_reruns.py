"""Repeated loads, refreshes and iterative reports on small hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from pitwall import reports
from pitwall.functions.columns import lap_text_to_ms
from pitwall.operators import tables
from pitwall.plans import graph, models


def test_replayed_delivery_adds_nothing(spark, scratch):
    path = f"{scratch}/replayed"
    rows = [(1, 5, "2021-03-21"), (None, 6, "2021-03-21")]
    first = spark.createDataFrame(rows, "id int, points int, file_date string")
    for _ in range(3):
        tables.upsert(spark, first, path, ["id"], ["file_date"], replayed_by="file_date")
    later = spark.createDataFrame([(None, 7, "2021-03-28")], first.schema)
    tables.upsert(spark, later, path, ["id"], ["file_date"], replayed_by="file_date")
    got = sorted(map(tuple, spark.read.schema(first.schema).parquet(path).collect()), key=str)
    assert got == [(1, 5, "2021-03-21"), (None, 6, "2021-03-21"), (None, 7, "2021-03-28")]


def test_refresh_leaves_no_old_partition(spark, scratch):
    path, mode = f"{scratch}/refreshed", "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        for part in (1, 2):
            tables.replace_table(spark.createDataFrame([(9, part)], "v int, p int"), path, ["p"])
        assert [r["p"] for r in spark.read.parquet(path).collect()] == [2]
    finally:
        spark.conf.set(mode, before)


def test_many_touched_partitions_make_one_filter(spark):
    target = spark.range(6000).withColumnRenamed("id", "p")
    touched = tables.in_touched_partitions(target, target.where("p < 5000"), ["p"])
    assert touched.count() == 5000


def test_long_chain_of_team_mates_is_one_family(spark):
    # Driver i shares race i with driver i + 1.
    results = spark.range(300).selectExpr("id as race_id", "1L as constructor_id",
                                          "explode(array(id, id + 1)) as driver_id")
    families = graph.teammate_components(results)
    assert families.select("component_id", "component_size").distinct().collect() == [(0, 301)]


def test_beat_rank_without_results(spark):
    results = spark.createDataFrame([], "race_id long, driver_id long, position int")
    assert graph.driver_beat_rank(results, results.select("race_id")).isEmpty()


def test_lap_texts(spark):
    texts = ["1:02.345", "59.001", " 1:02.345 ", "1:2.5", "1:75.000", "99999999:00.000", "DNF", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(lap_text_to_ms("t"))
    assert [r[0] for r in df.collect()] == [62345, 59001, 62345, *[None] * 5]


def test_retirements_are_not_wins(spark):
    results = spark.createDataFrame([(1, 7, 1, 1), (2, 7, None, 1), (3, 7, None, 1)],
                                    "race_id long, driver_id long, position int, grid int")
    laps = spark.createDataFrame([], "race_id long, driver_id long, milliseconds int")
    row = models.driver_profiles(results, laps, laps.drop("milliseconds")).first()
    assert abs(row["win_rate"] - 1 / 3) < 1e-9


def test_new_delivery_shows_in_the_next_report(spark, sf001, scratch):
    root = f"{scratch}/landing"
    for name in ("circuits", "constructors", "drivers", "races", "results"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    before = reports.ingest_results(spark, root).count()
    new = (spark.read.parquet(f"{sf001}/results.parquet").where("raceId is not null").limit(1)
           .withColumn("resultId", F.lit(10**12)).withColumn("file_date", F.lit("2021-12-12"))
           .withColumn("driverId", F.lit(1).cast("long")))
    new.write.mode("append").parquet(f"{root}/results.parquet")
    after = reports.ingest_results(spark, root).count()
    assert after == before + 1


def test_few_laps_at_a_circuit_move_its_ratio_a_little(spark):
    # Circuit 1 has one training lap at twice the qualifying pace, circuit 2 has 999 at 1.0.
    races = spark.createDataFrame([(1, 2015, 1), (2, 2015, 2), (3, 2016, 1)],
                                  "race_id long, race_year int, circuit_id long")
    laps = spark.range(10, 1009).selectExpr("2L as race_id", "7L as driver_id",
                                            "int(id) as lap", "90000 as milliseconds")
    laps = laps.union(spark.createDataFrame([(1, 7, 9, 180000), (3, 7, 9, 90000)], laps.schema))
    qualifying = spark.createDataFrame(
        [(i, 7, 1, "1:30.000") for i in (1, 2, 3)],
        "race_id long, driver_id long, position int, q1 string").selectExpr(
        "race_id as qualify_id", "*", "string(null) as q2", "string(null) as q3")
    predicted = models.lap_time_model(laps, qualifying, races).first()["predicted_ms"]
    assert abs(predicted - 90000 * (2 + 200) / 201) < 1
