"""Ingestion: raw deliveries into the processed layer.

Dimensions (circuits, races, constructors, drivers) are full snapshots and
replace their processed table. Facts (results, pit stops, lap times,
qualifying) are keyed: a delivery is collapsed on its repeat key, then upserted
so only the race partitions it touches are rewritten.

Two ways to run a fact load give the same table:

* ``ingest_fact`` applies one delivery read from its dated folder. This is the
  weekly job.
* ``replay_fact`` applies any number of deliveries in label order in a single
  pass: the latest delivery's row per key, first by the repeat order within
  that delivery. Where the repeat key is the merge key this is one grouped
  aggregate; results (repeat key race and driver, merge key result and race)
  take one aggregate per delivery and a window per key. It is the backfill
  (or audit) path: no join and rewrite per delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import datasets as ds
from pitwall.functions.columns import audit_time, full_name, race_timestamp
from pitwall.layout import Layout
from pitwall.operators import tables
from pitwall.operators.dedupe import first_per_group, first_per_key_keep_null, latest_rows_per_key
from pitwall.sources.files import read_dataset, read_delivery

BUCKET = "race_bucket"

LINEAGE = [("data_source", T.StringType()), ("file_date", T.StringType()),
           ("ingestion_date", T.TimestampType())]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Processed table schemas, in stored column order.
PROCESSED_SCHEMAS = {
    "circuits": _struct([("circuit_id", ds.LONG), ("circuit_ref", ds.STR), ("name", ds.STR),
                         ("location", ds.STR), ("country", ds.STR), ("latitude", ds.DBL),
                         ("longitude", ds.DBL), ("altitude", ds.INT), *LINEAGE]),
    "races": _struct([("race_id", ds.LONG), ("race_year", ds.INT), ("round", ds.INT),
                      ("circuit_id", ds.LONG), ("name", ds.STR),
                      ("race_timestamp", T.TimestampType()), ("data_source", ds.STR),
                      ("ingestion_date", T.TimestampType()), ("file_date", ds.STR)]),
    "constructors": _struct([("constructor_id", ds.LONG), ("constructor_ref", ds.STR),
                             ("name", ds.STR), ("nationality", ds.STR), *LINEAGE]),
    "drivers": _struct([("driver_id", ds.LONG), ("driver_ref", ds.STR), ("number", ds.INT),
                        ("code", ds.STR), ("name", ds.STR), ("dob", ds.DATE),
                        ("nationality", ds.STR), *LINEAGE]),
    "results": _struct([("result_id", ds.LONG), ("race_id", ds.LONG), ("driver_id", ds.LONG),
                        ("constructor_id", ds.LONG), ("number", ds.INT), ("grid", ds.INT),
                        ("position", ds.INT), ("position_text", ds.STR),
                        ("position_order", ds.INT), ("points", ds.FLT), ("laps", ds.INT),
                        ("time", ds.STR), ("milliseconds", ds.INT), ("fastest_lap", ds.INT),
                        ("rank", ds.INT), ("fastest_lap_time", ds.STR),
                        ("fastest_lap_speed", ds.STR), *LINEAGE]),
    "pit_stops": _struct([("race_id", ds.LONG), ("driver_id", ds.LONG), ("stop", ds.STR),
                          ("lap", ds.INT), ("time", ds.STR), ("duration", ds.STR),
                          ("milliseconds", ds.INT), *LINEAGE]),
    "lap_times": _struct([("race_id", ds.LONG), ("driver_id", ds.LONG), ("lap", ds.INT),
                          ("position", ds.INT), ("time", ds.STR), ("milliseconds", ds.INT),
                          *LINEAGE]),
    "qualifying": _struct([("qualify_id", ds.LONG), ("race_id", ds.LONG),
                           ("driver_id", ds.LONG), ("constructor_id", ds.LONG),
                           ("number", ds.INT), ("position", ds.INT), ("q1", ds.STR),
                           ("q2", ds.STR), ("q3", ds.STR), *LINEAGE]),
}


def stored_schema(name: str, layout_buckets: bool = True) -> T.StructType:
    """Schema as stored: facts carry the race bucket partition column last."""
    s = PROCESSED_SCHEMAS[name]
    if layout_buckets and ds.BY_NAME[name].is_fact:
        s = T.StructType(s.fields + [T.StructField(BUCKET, T.IntegerType(), True)])
    return s


def race_bucket(race_id_col: str, races_per_bucket: int):
    """Partition of a race: races with neighbouring ids share one, so that a weekly
    delivery touches few partitions however many races there are."""
    return F.floor(F.col(race_id_col) / races_per_bucket).cast("int")


# ---------------------------------------------------------------- transforms

def to_processed(raw: DataFrame, dataset: ds.Dataset, data_source: str = "",
                 file_date: str | None = None, now=None) -> DataFrame:
    """Rename raw columns to snake_case, derive the dataset's computed columns,
    drop what the processed layer does not keep and add lineage.
    ``file_date`` comes from the argument or, for multi-delivery input, from
    the rows' own ``file_date`` column."""
    name = dataset.name
    df = raw
    extra = {}
    if name == "races":
        extra["race_timestamp"] = race_timestamp("date", "time")
    if name == "drivers":
        extra["name"] = full_name(F.col("name.forename"), F.col("name.surname"))
    if extra:
        df = df.withColumns(extra)
    df = df.withColumnsRenamed(dataset.renames)
    df = df.withColumn("data_source", F.lit(data_source).cast("string"))
    if file_date is not None:
        df = df.withColumn("file_date", F.lit(file_date).cast("string"))
    df = df.withColumn("ingestion_date", audit_time(now))
    return tables.conform(df, PROCESSED_SCHEMAS[name])


def collapse_delivery(raw: DataFrame, dataset: ds.Dataset) -> DataFrame:
    """Collapse repeats within each delivery (rows carry ``file_date``).

    results: one row per (file_date, raceId, driverId), NULL equal to NULL,
    lowest resultId first. Other facts: one row per complete repeat key, rows
    with a NULL key part all kept.
    """
    keys = ["file_date", *dataset.dedupe_keys]
    if dataset.name == "results":
        return first_per_group(raw, keys, dataset.dedupe_order)
    return first_per_key_keep_null(raw, keys, dataset.dedupe_order,
                                   gather_by=dataset.dedupe_keys[:2])


def first_of_latest_delivery(rows: DataFrame, keys: Sequence[str],
                             order: Sequence[str]) -> DataFrame:
    """Per complete key the first row by ``order`` of the latest delivery that holds it, and
    every row with a NULL key part, in one grouped minimum."""
    # With the label inverted digit by digit, later ones sort first (labels are fixed-width
    # yyyy-MM-dd). Inverting it again gives the label back.
    inverted = F.translate(F.col("file_date"), "0123456789", "9876543210")
    picked = first_per_key_keep_null(rows.withColumn("file_date", inverted), list(keys),
                                     ["file_date", *order], gather_by=keys[:2])
    return picked.withColumn("file_date", inverted)


def replay_fact(raw_all: DataFrame, dataset: ds.Dataset, data_source: str = "",
                now=None) -> DataFrame:
    """Final processed table after applying every delivery in ``raw_all`` in
    ascending label order, computed in one pass: per key the rows of the latest
    delivery holding it (a delivery may hold a key twice, for results whose
    repeat key differs from the merge key: both rows are inserted); NULL keys
    never match, so every such row stays."""
    if dataset.name != "results":
        # The repeat key is the merge key.
        return to_processed(first_of_latest_delivery(raw_all, dataset.dedupe_keys,
                                                     dataset.dedupe_order),
                            dataset, data_source, None, now)
    versions = to_processed(collapse_delivery(raw_all, dataset), dataset, data_source, None, now)
    return latest_rows_per_key(versions, dataset.keys, "file_date")


def delivery_versions(raw_all: DataFrame, dataset: ds.Dataset, data_source: str = "",
                      now=None) -> DataFrame:
    """Each delivery's collapsed rows in processed form: what each delivery
    upserts. Downstream replays read this to know which rows carried each label."""
    return to_processed(collapse_delivery(raw_all, dataset), dataset, data_source, None, now)


# ---------------------------------------------------------------- jobs

def ingest_dimension(spark: SparkSession, layout: Layout, dataset: ds.Dataset, file_date: str,
                     data_source: str = "", now=None) -> bool:
    """Replace a processed dimension with one delivery's snapshot.
    Returns False (and writes nothing) when the delivery has no such file."""
    raw = read_delivery(spark, layout, dataset, file_date)
    if raw is None:
        return False
    out = to_processed(raw.drop("file_date"), dataset, data_source, file_date, now)
    tables.replace_table(out, layout.processed_table(dataset.name))
    return True


def upsert_fact_delivery(spark: SparkSession, layout: Layout, dataset: ds.Dataset,
                         delivery: DataFrame, data_source: str = "", now=None
                         ) -> DataFrame | None:
    """Upsert one delivery's rows (raw columns plus ``file_date``) into the
    processed fact table, rewriting only the race buckets it touches. Returns
    the rows written, in processed columns, for the jobs that follow, or None for a
    delivery without rows, which changes nothing."""
    collapsed = collapse_delivery(delivery, dataset)
    # Stored by columns, a delivery takes a fraction of the room that its rows would.
    out = tables.store(to_processed(collapsed, dataset, data_source, None, now)
                       .withColumn(BUCKET, race_bucket("race_id", layout.races_per_bucket)),
                       f"{dataset.name}_delivery")
    touched = tables.touched_values(out, [BUCKET])
    if not touched:
        return None
    # All source rows of a key replace all stored rows of it: a results delivery
    # can carry one (result, race) key for two drivers, and both are kept.
    tables.upsert(spark, out, layout.processed_table(dataset.name), dataset.keys, [BUCKET],
                  schema=stored_schema(dataset.name), unique_source=False,
                  spread_by=list(dataset.keys), source_is_materialized=True,
                  replayed_by="file_date", touched=touched)
    return out.drop(BUCKET)


def ingest_fact(spark: SparkSession, layout: Layout, dataset: ds.Dataset, file_date: str,
                data_source: str = "", now=None) -> bool:
    """Upsert one dated delivery of a fact. A missing delivery folder
    changes nothing and returns False."""
    raw = read_delivery(spark, layout, dataset, file_date)
    if raw is None:
        return False
    upsert_fact_delivery(spark, layout, dataset, raw, data_source, now)
    return True


def read_processed(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """A processed table in its published columns (the bucket column dropped)."""
    df = tables.read_table(spark, layout.processed_table(name), stored_schema(name))
    return df.select(*PROCESSED_SCHEMAS[name].fieldNames())


def ingest_all_dimensions(spark: SparkSession, layout: Layout, file_date: str,
                          data_source: str = "", now=None) -> None:
    for d in ds.DIMENSIONS:
        ingest_dimension(spark, layout, d, file_date, data_source, now)


def load_snapshot(spark: SparkSession, path: str, dataset: ds.Dataset) -> DataFrame:
    """Read a dataset's files at any path under its declared schema."""
    return read_dataset(spark, path, dataset)
