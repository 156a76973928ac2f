"""Data-quality checks on the raw deliveries.

These reports explain what the loads will do with dirty input: repeated and
broken rows per delivery, rows that will be quarantined, references pointing
nowhere, races and drivers that collapse in name-keyed tables, late or
corrected rows, and lap series with holes. All read the raw tables with their
camelCase names and ``file_date`` labels.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import datasets as ds
from pitwall.functions.columns import full_name, valid_time_of_day
from pitwall.operators import tables
from pitwall.operators.dedupe import first_per_group, has_null
from pitwall.plans import calendar

# Raw merge key of each fact table.
FACT_KEYS = {
    "results": ("resultId", "raceId"),
    "pit_stops": ("raceId", "driverId", "stop"),
    "lap_times": ("raceId", "driverId", "lap"),
    "qualifying": ("raceId", "qualifyId"),
}


def delivery_validation(facts: dict[str, DataFrame]) -> DataFrame:
    """Per fact table and delivery: rows, rows with a NULL key part, exact
    repeats (rows minus distinct rows, NULL equal to NULL) and extra rows
    repeating a complete key.

    Two aggregations on shrinking data per table: distinct rows with their
    multiplicity (combined map-side, so floods of copies shrink early), then
    distinct keys from those, then one row per delivery."""
    out = None
    for name, df in facts.items():
        keys = FACT_KEYS[name]
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_key = rows.groupBy("file_date", *keys).agg(
            F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("variants"))
        complete = ~has_null(keys)
        t = per_key.groupBy("file_date").agg(
            F.sum("copies").alias("rows"),
            F.sum(F.when(~complete, F.col("copies")).otherwise(0)).alias("null_key_rows"),
            F.sum("variants").alias("distinct_rows"),
            F.sum(F.when(complete, F.col("copies")).otherwise(0)).alias("complete_rows"),
            F.count(F.when(complete, True)).alias("distinct_keys"))
        t = t.select(F.lit(name).alias("table_name"), "file_date",
                     F.col("rows").cast("bigint").alias("rows"),
                     F.col("null_key_rows").cast("bigint").alias("null_key_rows"),
                     (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeat_rows"),
                     (F.col("complete_rows") - F.col("distinct_keys")).cast("bigint")
                     .alias("key_repeat_rows"))
        out = t if out is None else out.unionByName(t)
    return out


def _flag(df: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct keys of a reference table with a presence flag, for a left join
    that cannot multiply rows."""
    return df.select(F.col(key).alias(f"__{name}")).where(F.col(f"__{name}").isNotNull()) \
        .distinct().withColumn(f"__has_{name}", F.lit(True))


def classify_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                     constructors: DataFrame) -> DataFrame:
    """Every results row with ``reason``: the first failing check (broken,
    unknown_race, unknown_driver, unknown_constructor) or NULL when it passes."""
    j = (results
         .join(_flag(races, "raceId", "race"), F.col("raceId") == F.col("__race"), "left")
         .join(_flag(drivers, "driverId", "driver"), F.col("driverId") == F.col("__driver"),
               "left")
         .join(_flag(constructors, "constructorId", "team"),
               F.col("constructorId") == F.col("__team"), "left"))
    reason = (F.when(has_null(["resultId", "raceId", "driverId"]), "broken")
              .when(F.col("__has_race").isNull(), "unknown_race")
              .when(F.col("__has_driver").isNull(), "unknown_driver")
              .when(F.col("__has_team").isNull(), "unknown_constructor"))
    return j.select(*results.columns, reason.alias("reason"))


def quarantine_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                       constructors: DataFrame) -> DataFrame:
    """Rows failing a check, with the first reason; repeats kept."""
    return classify_results(results, races, drivers, constructors).where(
        F.col("reason").isNotNull())


def quarantine_job(results: DataFrame, races: DataFrame, drivers: DataFrame,
                   constructors: DataFrame, quarantine_path: str,
                   load: Callable[[DataFrame], object]) -> DataFrame:
    """Write the quarantined rows to their own table, hand the accepted ones to ``load`` in
    their raw columns, and return the quarantine. The checks run once: both sides read the
    stored classification."""
    classified = tables.store(classify_results(results, races, drivers, constructors),
                              "classified_results")
    failed = classified.where(F.col("reason").isNotNull())
    tables.append(failed, quarantine_path, partition_by=["file_date"])
    load(classified.where(F.col("reason").isNull()).drop("reason"))
    return tables.read_table(results.sparkSession, quarantine_path,
                             failed.schema).select(*failed.columns)


# (table, column, referenced table, referenced key)
REFERENCES = (
    ("results", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("races", "circuitId", "circuits", "circuitId"),
)


def orphan_references(t: dict[str, DataFrame]) -> DataFrame:
    """Per checked reference: rows pointing at no referenced row, and NULL
    references. One pass per referencing table, every reference of that table
    checked by a left join to distinct referenced keys."""
    out = None
    for table in dict.fromkeys(r[0] for r in REFERENCES):
        refs = [r for r in REFERENCES if r[0] == table]
        df = t[table]
        aggs = []
        for i, (_, col, target, key) in enumerate(refs):
            df = df.join(_flag(t[target], key, f"r{i}"), F.col(col) == F.col(f"__r{i}"), "left")
            aggs += [F.count(F.when(F.col(col).isNotNull() & F.col(f"__has_r{i}").isNull(), True))
                     .alias(f"o{i}"),
                     F.count(F.when(F.col(col).isNull(), True)).alias(f"n{i}")]
        counts = df.agg(*aggs)
        for i, (_, col, _, _) in enumerate(refs):
            part = counts.select(F.lit(table).alias("table_name"), F.lit(col).alias("ref_column"),
                                 F.col(f"o{i}").alias("orphan_rows"),
                                 F.col(f"n{i}").alias("null_rows"))
            out = part if out is None else out.unionByName(part)
    return out


def duplicate_result_pairs(results: DataFrame) -> DataFrame:
    """Race and driver pairs under several result ids within one delivery, and
    the id the load keeps (the smallest)."""
    r = results.where(~has_null(["resultId", "raceId", "driverId"]))
    return (r.groupBy("file_date", F.col("raceId").alias("race_id"),
                      F.col("driverId").alias("driver_id"))
            .agg(F.sort_array(F.collect_set("resultId")).alias("result_ids"),
                 F.min("resultId").alias("kept_result_id"))
            .where(F.size("result_ids") >= 2))


def due_labels(spark: SparkSession, races: DataFrame, landed: DataFrame,
               first: str = calendar.FIRST_LABEL, last: str = calendar.LAST_LABEL) -> DataFrame:
    """Per race the first landed label at or after its weekly window label;
    races before the calendar are due at its first label. The week-to-due map
    has one row per calendar week, so it is broadcast; it comes from one
    ordered pass over the calendar and landed labels together (a week sorts
    before a landing of the same label, and takes the first landing from there
    on)."""
    weeks = calendar.expected_labels(spark, first, last).select(
        "file_date", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("landed"))
    landings = landed.select("file_date", F.lit(1).alias("kind"),
                             F.col("file_date").alias("landed"))
    ahead = (Window.orderBy("file_date", "kind")
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    week_due = (weeks.unionByName(landings).withColumn("due", F.min("landed").over(ahead))
                .where(F.col("kind") == 0).select("file_date", "due"))
    assigned = calendar.weekly_batch_assignment(races).select("race_id", "batch_label")
    mapped = assigned.join(F.broadcast(week_due), F.col("batch_label") == F.col("file_date"),
                           "left")
    due = F.when(F.col("batch_label") < F.lit(first), F.lit(first)).otherwise(F.col("due"))
    return (mapped.select("race_id", due.alias("due"))
            .join(races.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year")),
                  "race_id"))


def late_arrivals(spark: SparkSession, facts: dict[str, DataFrame], races: DataFrame,
                  first: str = calendar.FIRST_LABEL, last: str = calendar.LAST_LABEL) -> DataFrame:
    """Fact rows delivered after their race's due label, per table and delivery."""
    landed = calendar.landed_batches(spark, list(facts.values()), first, last)
    due = due_labels(spark, races, landed, first, last).where(F.col("due").isNotNull())
    out = None
    for name, df in facts.items():
        late = (df.select(F.col("raceId").alias("race_id"), "file_date")
                .join(due, "race_id").where(F.col("file_date") > F.col("due"))
                .groupBy("file_date").agg(F.count(F.lit(1)).alias("late_rows"),
                                          F.min("race_year").alias("oldest_season"))
                .select(F.lit(name).alias("table_name"), "file_date", "late_rows",
                        "oldest_season"))
        out = late if out is None else out.unionByName(late)
    return out


def result_corrections(results: DataFrame) -> DataFrame:
    """Results re-sent under the same (resultId, raceId) whose position or points
    changed from the previous delivery holding that key."""
    order = [c for c in ds.RESULTS_SCHEMA.fieldNames() if c not in ("resultId", "raceId")]
    r = first_per_group(results.where(~has_null(["resultId", "raceId"])),
                        ["file_date", "resultId", "raceId"], order)
    w = Window.partitionBy("resultId", "raceId").orderBy("file_date")
    p = r.select("resultId", "raceId", "file_date", "position", "points",
                 F.lag("file_date").over(w).alias("old_file_date"),
                 F.lag("position").over(w).alias("old_position"),
                 F.lag("points").over(w).alias("old_points"))
    changed = (~F.col("position").eqNullSafe(F.col("old_position"))) | (
        ~F.col("points").eqNullSafe(F.col("old_points")))
    return (p.where(F.col("old_file_date").isNotNull() & changed)
            .select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                    "old_file_date", F.col("file_date").alias("new_file_date"),
                    "old_position", F.col("position").alias("new_position"),
                    "old_points", F.col("points").alias("new_points")))


def race_time_parse_failures(races: DataFrame) -> DataFrame:
    """Races whose time text is present, not ``\\N``, and not a valid HH:mm:ss."""
    t = F.col("time")
    bad = t.isNotNull() & (t != F.lit("\\N")) & ~valid_time_of_day(t)
    return races.where(bad).select(F.col("raceId").alias("race_id"),
                                   F.col("year").alias("race_year"), "time")


def namesake_drivers(drivers: DataFrame) -> DataFrame:
    """Full names held by several driver ids (they merge in name-keyed tables)."""
    named = drivers.select("driverId", full_name("name.forename", "name.surname").alias("n"))
    return (named.where(F.col("n").isNotNull()).groupBy(F.col("n").alias("driver_name"))
            .agg(F.sort_array(F.collect_set("driverId")).alias("driver_ids"))
            .withColumn("n", F.size("driver_ids").cast("bigint"))
            .where(F.col("n") >= 2))


def lap_series_gaps(lap_times: DataFrame) -> DataFrame:
    """Race and driver lap series missing lap numbers below the last recorded lap."""
    r = lap_times.where(~has_null(["raceId", "driverId", "lap"]))
    s = (r.select("raceId", "driverId", "lap").distinct()
         .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
         .agg(F.count(F.lit(1)).alias("laps_recorded"), F.max("lap").alias("max_lap")))
    return (s.where(F.col("laps_recorded") < F.col("max_lap"))
            .withColumn("missing_laps", (F.col("max_lap") - F.col("laps_recorded")).cast("bigint")))


# ---------------------------------------------------------------- reference SQL

def _validation_sql() -> str:
    parts = []
    for name, keys in FACT_KEYS.items():
        nul = " OR ".join(f"{k} IS NULL" for k in keys)
        comp = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        kcols = ", ".join(keys)
        parts.append(f"""
SELECT '{name}' AS table_name, b.file_date, b.rows, b.null_key_rows,
       b.rows - d.distinct_rows AS repeat_rows,
       b.complete_rows - coalesce(k.distinct_keys, 0) AS key_repeat_rows
FROM (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE {nul}) AS null_key_rows,
             count(*) FILTER (WHERE {comp}) AS complete_rows FROM {name} GROUP BY file_date) b
JOIN (SELECT file_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {name})
      GROUP BY file_date) d ON b.file_date = d.file_date
LEFT JOIN (SELECT file_date, count(*) AS distinct_keys FROM
           (SELECT DISTINCT file_date, {kcols} FROM {name} WHERE {comp}) GROUP BY file_date) k
  ON b.file_date = k.file_date""")
    return "\nUNION ALL\n".join(parts)


DELIVERY_VALIDATION_SQL = _validation_sql()

QUARANTINE_RESULTS_SQL = """
SELECT r.*, CASE
  WHEN r.resultId IS NULL OR r.raceId IS NULL OR r.driverId IS NULL THEN 'broken'
  WHEN r.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) THEN 'unknown_race'
  WHEN r.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
    THEN 'unknown_driver'
  WHEN r.constructorId IS NULL OR r.constructorId NOT IN
    (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
    THEN 'unknown_constructor'
END AS reason
FROM results r
WHERE r.resultId IS NULL OR r.raceId IS NULL OR r.driverId IS NULL
   OR r.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
   OR r.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
   OR r.constructorId IS NULL
   OR r.constructorId NOT IN (SELECT constructorId FROM constructors
                              WHERE constructorId IS NOT NULL)"""


def _orphans_sql() -> str:
    parts = []
    for table, col, target, key in REFERENCES:
        parts.append(f"""SELECT '{table}' AS table_name, '{col}' AS ref_column,
  count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN
    (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)) AS orphan_rows,
  count(*) FILTER (WHERE {col} IS NULL) AS null_rows FROM {table}""")
    return "\nUNION ALL\n".join(parts)


ORPHAN_REFERENCES_SQL = _orphans_sql()

DUPLICATE_RESULT_PAIRS_SQL = """
SELECT file_date, raceId AS race_id, driverId AS driver_id,
       list_sort(list(DISTINCT resultId)) AS result_ids, min(resultId) AS kept_result_id
FROM results WHERE resultId IS NOT NULL AND raceId IS NOT NULL AND driverId IS NOT NULL
GROUP BY file_date, raceId, driverId HAVING count(DISTINCT resultId) >= 2"""

RESULT_CORRECTIONS_SQL = """
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_date, resultId, raceId ORDER BY
      driverId NULLS LAST, constructorId NULLS LAST, number NULLS LAST, grid NULLS LAST,
      position NULLS LAST, positionText NULLS LAST, positionOrder NULLS LAST,
      points NULLS LAST, laps NULLS LAST, time NULLS LAST, milliseconds NULLS LAST,
      fastestLap NULLS LAST, rank NULLS LAST, fastestLapTime NULLS LAST,
      fastestLapSpeed NULLS LAST, statusId NULLS LAST) AS k
    FROM results WHERE resultId IS NOT NULL AND raceId IS NOT NULL) WHERE k = 1
),
paired AS (
  SELECT resultId, raceId, file_date, position, points,
         lag(file_date) OVER w AS old_file_date, lag(position) OVER w AS old_position,
         lag(points) OVER w AS old_points
  FROM firsts WINDOW w AS (PARTITION BY resultId, raceId ORDER BY file_date)
)
SELECT resultId AS result_id, raceId AS race_id, old_file_date, file_date AS new_file_date,
       old_position, position AS new_position, old_points, points AS new_points
FROM paired WHERE old_file_date IS NOT NULL
  AND (position IS DISTINCT FROM old_position OR points IS DISTINCT FROM old_points)"""

RACE_TIME_PARSE_FAILURES_SQL = r"""
SELECT raceId AS race_id, year AS race_year, time FROM races
WHERE time IS NOT NULL AND time <> '\N'
  AND NOT regexp_matches(time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')"""

NAMESAKE_DRIVERS_SQL = """
SELECT n AS driver_name, list_sort(list(DISTINCT driverId)) AS driver_ids,
       count(DISTINCT driverId) AS n
FROM (SELECT driverId, name.forename || ' ' || name.surname AS n FROM drivers)
WHERE n IS NOT NULL GROUP BY n HAVING count(DISTINCT driverId) >= 2"""

LAP_SERIES_GAPS_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT lap) AS laps_recorded,
       max(lap) AS max_lap, max(lap) - count(DISTINCT lap) AS missing_laps
FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
GROUP BY raceId, driverId HAVING count(DISTINCT lap) < max(lap)"""

