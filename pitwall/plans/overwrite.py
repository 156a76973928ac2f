"""Partition-overwrite loading of results, the alternative to the keyed upsert.

Each delivery replaces, for every race it contains, all stored rows of that
race with its own rows, without deduplication; other races are untouched.
Stored partitions are coarse buckets of ``race_id`` (one directory per race
would not survive millions of races), so a delivery rewrites the buckets it
touches and keeps, inside them, the rows of races it does not carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import datasets as ds
from pitwall.layout import Layout
from pitwall.operators import tables
from pitwall.plans import ingest

TABLE = "results_by_race"


def overwrite_race_partitions(spark: SparkSession, layout: Layout, delivery: DataFrame,
                              data_source: str = "", now=None) -> None:
    """Replace the stored rows of every race in ``delivery`` (raw results rows
    with ``file_date``) by the delivery's rows; a NULL race id counts as one race."""
    rows = (ingest.to_processed(delivery, ds.RESULTS, data_source, None, now)
            .withColumn(ingest.BUCKET, ingest.race_bucket("race_id", layout.races_per_bucket)))
    path = layout.processed_table(TABLE)
    schema = ingest.stored_schema("results")
    if not tables.table_exists(spark, path):
        tables.replace_table(rows, path, [ingest.BUCKET], spread_by=["race_id"])
        return
    stored = tables.read_table(spark, path, schema)
    touched = tables.in_touched_partitions(stored, rows, [ingest.BUCKET])
    races = rows.select("race_id").distinct()
    kept = touched.join(races, touched["race_id"].eqNullSafe(races["race_id"]), "left_anti")
    tables.replace_partitions(kept.unionByName(tables.conform(rows, schema)), path,
                              [ingest.BUCKET], spread_by=["race_id"])


def replay_race_partitions(raw_all: DataFrame, data_source: str = "", now=None) -> DataFrame:
    """Final table after overwriting race partitions delivery by delivery, in one
    pass: for each race id (NULL as one value) every row of the latest delivery
    containing it."""
    latest = raw_all.groupBy(F.col("raceId").alias("__race")).agg(F.max("file_date").alias("__l"))
    kept = raw_all.join(latest, F.col("raceId").eqNullSafe(F.col("__race"))
                        & (F.col("file_date") == F.col("__l")), "left_semi")
    return ingest.to_processed(kept, ds.RESULTS, data_source, None, now)


def read_overwritten(spark: SparkSession, layout: Layout) -> DataFrame:
    return (tables.read_table(spark, layout.processed_table(TABLE),
                              ingest.stored_schema("results"))
            .select(*ingest.PROCESSED_SCHEMAS["results"].fieldNames()))


RESULTS_PARTITION_OVERWRITE_SQL = """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number, grid, position, positionText AS position_text,
       positionOrder AS position_order, points, laps, time, milliseconds,
       fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, '' AS data_source, file_date
FROM (SELECT *, max(file_date) OVER (PARTITION BY raceId) AS latest FROM results)
WHERE file_date = latest"""


def drop_and_append(spark: SparkSession, table: str, delivery: DataFrame,
                    data_source: str = "", now=None) -> None:
    """The same load on a catalog table partitioned by ``race_id`` itself: drop
    the partitions of the races the delivery holds in one statement, then
    append the delivery. The partition values listed are those
    of one delivery, a bounded set. A managed table is used so that dropping a
    partition also removes its files. One directory per race suits a catalog
    of modest size; ``overwrite_race_partitions`` is the layout for millions
    of races."""
    rows = ingest.to_processed(delivery, ds.RESULTS, data_source, None, now)
    if not spark.catalog.tableExists(table):
        rows.write.partitionBy("race_id").format("parquet").saveAsTable(table)
        return
    races = [r[0] for r in rows.select("race_id").distinct().collect()]
    tables.drop_partitions(spark, table, "race_id", races)
    columns = [c for c in spark.table(table).columns]
    rows.select(*columns).write.insertInto(table)
