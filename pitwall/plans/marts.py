"""Presentation tables: race results, driver and team standings, calculated points.

The weekly jobs take one delivery label: they filter processed results to the
rows that delivery wrote, enrich them, and upsert or merge into the
presentation layer; standings recompute only the seasons the delivery touched.

``replay_*`` compute the same final tables for a whole ordered series of
deliveries in one pass. Each delivery's rows are versions of their key; a
version is valid from its delivery until the next delivery holding the key.
A standings recompute at delivery d of season s sees exactly the versions of s
valid at d, so all recomputes follow from adding a version where it becomes valid
and taking it off where it ends (see ``standing_states``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.columns import audit_time, calculated_points
from pitwall.layout import Layout
from pitwall.operators import tables
from pitwall.operators.dedupe import latest_rows_per_key, with_successor
from pitwall.operators.ranking import rank_within
from pitwall.plans.ingest import read_processed

RACE_RESULT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in [
    ("race_id", T.LongType()), ("race_year", T.IntegerType()), ("race_name", T.StringType()),
    ("race_date", T.TimestampType()), ("circuit_location", T.StringType()),
    ("driver_name", T.StringType()), ("driver_number", T.IntegerType()),
    ("driver_nationality", T.StringType()), ("team", T.StringType()),
    ("grid", T.IntegerType()), ("fastest_lap", T.IntegerType()),
    ("race_time", T.StringType()), ("points", T.FloatType()), ("position", T.IntegerType()),
    ("file_date", T.StringType()), ("created_date", T.TimestampType())]])

DRIVER_STANDING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in [
    ("race_year", T.IntegerType()), ("driver_name", T.StringType()),
    ("driver_nationality", T.StringType()), ("total_points", T.DoubleType()),
    ("wins", T.LongType()), ("rank", T.IntegerType())]])

CONSTRUCTOR_STANDING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in [
    ("race_year", T.IntegerType()), ("team", T.StringType()),
    ("total_points", T.DoubleType()), ("wins", T.LongType()), ("rank", T.IntegerType())]])

CALCULATED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in [
    ("race_year", T.IntegerType()), ("team_name", T.StringType()),
    ("driver_id", T.LongType()), ("driver_name", T.StringType()),
    ("race_id", T.LongType()), ("position", T.IntegerType()), ("points", T.IntegerType()),
    ("calculated_points", T.IntegerType()), ("created_date", T.TimestampType()),
    ("updated_date", T.TimestampType())]])

CALCULATED_REBUILD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in [
    ("race_year", T.IntegerType()), ("team_name", T.StringType()),
    ("driver_name", T.StringType()), ("position", T.IntegerType()),
    ("points", T.FloatType()), ("calculated_points", T.IntegerType())]])

DRIVER_KEYS = ("race_year", "driver_name")
DRIVER_GROUP = ("race_year", "driver_name", "driver_nationality")
TEAM_KEYS = ("race_year", "team")
TEAM_GROUP = ("race_year", "team")


# ---------------------------------------------------------------- transforms

def enrich_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                   drivers: DataFrame, constructors: DataFrame, now=None) -> DataFrame:
    """Wide race_result rows: four inner joins, so a result missing its
    race, circuit, driver or team is dropped. Dimensions are small and bounded
    (one row per race, circuit, driver, team), the fact is streamed through."""
    rc = (races.select("race_id", "race_year", F.col("name").alias("race_name"),
                       F.col("race_timestamp").alias("race_date"), "circuit_id")
          .join(circuits.select("circuit_id", F.col("location").alias("circuit_location")),
                "circuit_id", "inner"))
    d = drivers.select("driver_id", F.col("name").alias("driver_name"),
                       F.col("number").alias("driver_number"),
                       F.col("nationality").alias("driver_nationality"))
    c = constructors.select("constructor_id", F.col("name").alias("team"))
    out = (results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                          F.col("time").alias("race_time"), "points", "position", "file_date")
           .join(rc, "race_id", "inner").join(d, "driver_id", "inner")
           .join(c, "constructor_id", "inner")
           .withColumn("created_date", audit_time(now)))
    return tables.conform(out, RACE_RESULT_SCHEMA)


def standings(race_result: DataFrame, group: tuple[str, ...], name_col: str) -> DataFrame:
    """Points, wins and rank per season and competitor.

    total_points sums points as double (fractions kept), wins counts rows at
    position 1 (0 when none), rank orders a season by points then wins, both
    descending, ties sharing a rank and leaving a gap. Partial aggregation runs
    before the shuffle; the rank window sees one row per competitor."""
    agg = (race_result.groupBy(*group)
           .agg(F.sum(F.col("points").cast("double")).alias("total_points"),
                F.count(F.when(F.col("position") == 1, True)).alias("wins")))
    ranked = rank_within(agg, ["race_year"], [F.desc("total_points"), F.desc("wins")], "rank")
    schema = DRIVER_STANDING_SCHEMA if name_col == "driver_name" else CONSTRUCTOR_STANDING_SCHEMA
    return tables.conform(ranked, schema)


def calculated_rows(results: DataFrame, races: DataFrame, drivers: DataFrame,
                    constructors: DataFrame) -> DataFrame:
    """Top-ten finishes scored on one scale for all eras: inner
    joins to driver, team and race; points truncated to int as stored."""
    r = races.select("race_id", "race_year")
    d = drivers.select("driver_id", F.col("name").alias("driver_name"))
    c = constructors.select("constructor_id", F.col("name").alias("team_name"))
    top = results.where(F.col("position") <= 10)
    out = (top.join(d, "driver_id").join(c, "constructor_id").join(r, "race_id")
           .select("race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
                   F.col("points").cast("int").alias("points"),
                   calculated_points("position").alias("calculated_points"), "file_date"))
    return out


# ---------------------------------------------------------------- weekly jobs

def _batch(df: DataFrame, file_date: str) -> DataFrame:
    return df.where(F.col("file_date") == F.lit(file_date))


def _delivery_results(spark: SparkSession, layout: Layout, file_date: str,
                      results_batch: DataFrame | None) -> DataFrame:
    """The processed results this delivery wrote: handed over by the ingestion
    when it ran in the same batch, else filtered from the processed table."""
    if results_batch is not None:
        return results_batch
    return _batch(read_processed(spark, layout, "results"), file_date)


def race_results_job(spark: SparkSession, layout: Layout, file_date: str, now=None,
                     results_batch: DataFrame | None = None) -> DataFrame:
    """Race results for one delivery: upsert its enriched results on (race_id, driver_name).

    race_result is partitioned by season (a function of the race, so of the
    key): the upsert rewrites only the delivery's seasons, and the standings
    read just those seasons back. Returns the upserted rows."""
    res = _delivery_results(spark, layout, file_date, results_batch)
    rows = tables.materialize(enrich_results(
        res, read_processed(spark, layout, "races"), read_processed(spark, layout, "circuits"),
        read_processed(spark, layout, "drivers"), read_processed(spark, layout, "constructors"),
        now))
    tables.upsert(spark, rows, layout.presentation_table("race_result"),
                  ["race_id", "driver_name"], ["race_year"], schema=RACE_RESULT_SCHEMA,
                  unique_source=False, source_is_materialized=True, replayed_by="file_date")
    return rows


def read_race_result(spark: SparkSession, layout: Layout) -> DataFrame:
    return (tables.read_table(spark, layout.presentation_table("race_result"),
                              RACE_RESULT_SCHEMA).select(*RACE_RESULT_SCHEMA.fieldNames()))


def touched_seasons_of(race_result: DataFrame, file_date: str) -> DataFrame:
    """Seasons holding rows of this delivery, as a DataFrame."""
    return _batch(race_result, file_date).select("race_year").distinct()


def standings_job(spark: SparkSession, layout: Layout, file_date: str, kind: str,
                  delivered: DataFrame | None = None) -> None:
    """Driver (``kind='driver'``) or team (``'team'``) standings for one delivery: recompute
    the touched seasons from all their race_result rows and upsert by season.

    The touched seasons (at most the season span) are listed and pushed into
    the race_result scan as a partition filter."""
    source = delivered if delivered is not None else _batch(read_race_result(spark, layout),
                                                            file_date)
    seasons = [y for y, in tables.touched_values(source, ["race_year"]) if y is not None]
    if not seasons:
        return
    season_rows = tables.read_partitions(spark, layout.presentation_table("race_result"),
                                         "race_year", seasons, RACE_RESULT_SCHEMA)
    if kind == "driver":
        out, keys, table = standings(season_rows, DRIVER_GROUP, "driver_name"), DRIVER_KEYS, \
            "driver_standing"
    else:
        out, keys, table = standings(season_rows, TEAM_GROUP, "team"), TEAM_KEYS, \
            "constructor_standing"
    # The stored label, which readers don't see, lets a repeated run replace its own rows
    # without a name.
    tables.upsert(spark, out.withColumn("file_date", F.lit(file_date)),
                  layout.presentation_table(table), list(keys), ["race_year"],
                  unique_source=False, replayed_by="file_date", touched=[(y,) for y in seasons])


def read_standings(spark: SparkSession, layout: Layout, kind: str) -> DataFrame:
    schema = DRIVER_STANDING_SCHEMA if kind == "driver" else CONSTRUCTOR_STANDING_SCHEMA
    table = "driver_standing" if kind == "driver" else "constructor_standing"
    return (tables.read_table(spark, layout.presentation_table(table), schema)
            .select(*schema.fieldNames()))


def calculated_results_job(spark: SparkSession, layout: Layout, file_date: str,
                           now=None, results_batch: DataFrame | None = None) -> None:
    """Calculated points for one delivery: merge its top-ten finishes on (driver_id, race_id),
    updating only position, points, calculated_points and the update stamp.
    Partitioned by season, a function of the race."""
    res = _delivery_results(spark, layout, file_date, results_batch)
    src = calculated_rows(res, read_processed(spark, layout, "races"),
                          read_processed(spark, layout, "drivers"),
                          read_processed(spark, layout, "constructors")).drop("file_date")
    tables.merge(spark, src, layout.presentation_table("calculated_race_results"),
                 ["driver_id", "race_id"], ["position", "points", "calculated_points"],
                 CALCULATED_SCHEMA, partition_by=["race_year"], created_column="created_date",
                 updated_column="updated_date", now=now)


def read_calculated(spark: SparkSession, layout: Layout) -> DataFrame:
    return (tables.read_table(spark, layout.presentation_table("calculated_race_results"),
                              CALCULATED_SCHEMA).select(*CALCULATED_SCHEMA.fieldNames()))


# ---------------------------------------------------------------- one-pass replays

def replay_race_results(result_versions: DataFrame, races: DataFrame, circuits: DataFrame,
                        drivers: DataFrame, constructors: DataFrame, now=None) -> DataFrame:
    """Final race_result after every delivery's race-result upsert, in one pass.

    ``result_versions`` holds each delivery's collapsed processed rows (what
    each delivery wrote, with its ``file_date``). Per (race_id, driver_name) the
    rows of the latest delivery holding the key survive; rows with a NULL name
    never match and all stay."""
    versions = enrich_results(result_versions, races, circuits, drivers, constructors, now)
    return latest_rows_per_key(versions, ["race_id", "driver_name"], "file_date")


def standing_states(race_result_versions: DataFrame, group: tuple[str, ...]) -> DataFrame:
    """Every standing of a season after each delivery that touched the season: ``at`` (the
    delivery), the group, total_points, wins, rank, and ``rows``, 0 once all of its
    results have gone to others.

    A result counts from its delivery on and is taken off where the next one holding its
    key replaces it. These signed changes are added up per standing and delivery before
    anything is repeated, so a season's deliveries multiply its standings, not its
    results. Points are added as decimals: the order of adding never breaks a tie."""
    season = group[0]
    versions = with_successor(race_result_versions.where(F.col(season).isNotNull()), ["race_id", "driver_name"],
                              "file_date", "gone")
    changes = versions.select(
        *group, F.col("points").cast("double").cast("decimal(24,8)").alias("points"),
        (F.coalesce("position", F.lit(0)) == 1).cast("long").alias("wins"),
        F.inline(F.array(F.struct(F.col("file_date").alias("at"), F.lit(1).alias("sign")),
                         F.struct(F.col("gone").alias("at"), F.lit(-1).alias("sign"))))
    ).where("at is not null")
    changed = changes.groupBy(*group, "at").agg(
        F.sum(F.coalesce("points", F.lit(0)) * F.col("sign")).alias("points"),
        F.sum(F.col("wins") * F.col("sign")).alias("wins"), F.sum("sign").alias("rows"),
        F.sum(F.when(F.col("points").isNotNull(), F.col("sign"))).alias("scored"))
    touched = changed.select(season, "at").distinct()
    since = changed.groupBy(*group).agg(F.min("at").alias("since"))
    # One row per standing and touched week from its first result on. It carries no changes but
    # the sums up to that week, so adding the two up first would save nothing and hold every
    # row of a task in memory.
    sums = ("points", "wins", "rows", "scored")
    weeks = since.join(touched, season).where("at >= since").select(
        *group, "at", *[F.lit(0).alias(c) for c in sums], F.lit(True).alias("is_week"))
    so_far = Window.partitionBy(*group).orderBy("at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    states = changed.withColumn("is_week", F.lit(False)).unionByName(weeks).select(
        *group, "at", "is_week", *[F.sum(c).over(so_far).alias(c) for c in sums]).where("is_week")
    states = states.select(
        "at", *group, F.when(F.col("scored") > 0, F.col("points")).cast("double")
        .alias("total_points"), "wins", "rows")
    return rank_within(states, ["at", season], [F.desc(F.col("rows") > 0), F.desc("total_points"),
                                                F.desc("wins")], "rank")


def replay_standings(race_result_versions: DataFrame, kind: str,
                     with_label: bool = False) -> DataFrame:
    """Final standings table after every delivery's standings run, in one pass.

    Each delivery recomputes the seasons it touches and upserts them in order: per key
    the latest recompute's rows win, NULL names accumulate one row per recompute.
    ``with_label`` adds the label of that delivery, as the stored tables have it."""
    if kind == "driver":
        group, keys, schema = DRIVER_GROUP, DRIVER_KEYS, DRIVER_STANDING_SCHEMA
    else:
        group, keys, schema = TEAM_GROUP, TEAM_KEYS, CONSTRUCTOR_STANDING_SCHEMA
    states = standing_states(race_result_versions, group).where("rows > 0")
    final = latest_rows_per_key(states, list(keys), "at").withColumnRenamed("at", "file_date")
    if with_label:
        schema = T.StructType([*schema.fields, T.StructField("file_date", T.StringType())])
    return tables.conform(final, schema)


def standings_movement(race_result_versions: DataFrame) -> DataFrame:
    """Which drivers' season points, wins or rank every delivery changed, with the values
    before and after; NULL where a standing did not exist."""
    values = ["total_points", "wins", "rank"]
    states = standing_states(race_result_versions, DRIVER_GROUP).where("driver_name is not null")
    states = states.select("at", *DRIVER_GROUP,
                           *[F.when(F.col("rows") > 0, F.col(c)).alias(c) for c in values])
    before = Window.partitionBy(*DRIVER_GROUP).orderBy("at")
    moved = states.select(F.col("at").alias("file_date"), *DRIVER_GROUP, *[
        column for c in values for column in (
            F.lag(c).over(before).alias(f"old_{c}"), F.col(c).alias(f"new_{c}"))])
    same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in values]
    return moved.where(~(same[0] & same[1] & same[2])).withColumnsRenamed(
        {"old_total_points": "old_points", "new_total_points": "new_points"})


def replay_calculated(result_versions: DataFrame, races: DataFrame, drivers: DataFrame,
                      constructors: DataFrame, now=None) -> DataFrame:
    """Final calculated_race_results after every delivery's calculated-points merge, in one pass.

    Per (driver_id, race_id): the first delivery's top-ten row supplies the
    inserted columns; the latest one supplies position, points and
    calculated_points; updated_date is set once a second delivery matched.
    A finisher later corrected out of the top ten keeps its last top-ten row."""
    rows = calculated_rows(result_versions, races, drivers, constructors)
    ins = F.struct("file_date", "race_year", "team_name", "driver_name")
    upd = F.struct("file_date", "position", "points", "calculated_points")
    agg = (rows.groupBy("driver_id", "race_id")
           .agg(F.min(ins).alias("i"), F.max(upd).alias("u"),
                F.count("*").alias("n")))
    stamp = audit_time(now)
    out = agg.select(
        F.col("i.race_year").alias("race_year"), F.col("i.team_name").alias("team_name"),
        "driver_id", F.col("i.driver_name").alias("driver_name"), "race_id",
        F.col("u.position").alias("position"), F.col("u.points").alias("points"),
        F.col("u.calculated_points").alias("calculated_points"),
        stamp.alias("created_date"),
        F.when(F.col("n") > 1, stamp).alias("updated_date"))
    return tables.conform(out, CALCULATED_SCHEMA)


def rebuild_calculated(results: DataFrame, races: DataFrame, drivers: DataFrame,
                       constructors: DataFrame) -> DataFrame:
    """Calculated points over all processed history at once: every
    top-ten results row with a known race, driver and team, fractions kept, no
    deduplication."""
    r = races.select("race_id", "race_year")
    d = drivers.select("driver_id", F.col("name").alias("driver_name"))
    c = constructors.select("constructor_id", F.col("name").alias("team_name"))
    out = (results.where(F.col("position") <= 10)
           .join(d, "driver_id").join(c, "constructor_id").join(r, "race_id")
           .withColumn("calculated_points", calculated_points("position")))
    return tables.conform(out, CALCULATED_REBUILD_SCHEMA)


def rebuild_calculated_job(spark: SparkSession, layout: Layout) -> None:
    """Replace the rebuilt calculated table from the processed layer."""
    out = rebuild_calculated(read_processed(spark, layout, "results"),
                             read_processed(spark, layout, "races"),
                             read_processed(spark, layout, "drivers"),
                             read_processed(spark, layout, "constructors"))
    tables.replace_table(out, layout.presentation_table("calculated_race_results_rebuild"))


def rebuild_driver_standings_job(spark: SparkSession, layout: Layout) -> None:
    """Replace the driver standings with a recompute of every season."""
    out = standings(read_race_result(spark, layout), DRIVER_GROUP, "driver_name")
    tables.replace_table(out, layout.presentation_table("driver_standing"),
                         partition_by=["race_year"])


# ---------------------------------------------------------------- demo merge

DRIVERS_MERGE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in [
    ("driverId", T.LongType()), ("dob", T.DateType()), ("forename", T.StringType()),
    ("surname", T.StringType()), ("createdDate", T.DateType()), ("updateDate", T.DateType())]])


def driver_snapshot(drivers_raw: DataFrame, lo: int, hi: int, upper: bool) -> DataFrame:
    """Ids ``lo``..``hi`` of a raw drivers snapshot with forename and surname,
    optionally upper-cased (Unicode aware)."""
    fn, sn = F.col("name.forename"), F.col("name.surname")
    if upper:
        fn, sn = F.upper(fn), F.upper(sn)
    return (drivers_raw.where(F.col("driverId").between(lo, hi))
            .select("driverId", "dob", fn.alias("forename"), sn.alias("surname")))


def driver_snapshot_ranges(drivers_raw: DataFrame, ranges, upper: bool) -> DataFrame:
    """A snapshot of the drivers whose ids fall in any of ``ranges`` (for
    example ids 1-5 and 16-20), names optionally upper-cased."""
    from pitwall.functions.columns import in_ranges
    fn, sn = F.col("name.forename"), F.col("name.surname")
    if upper:
        fn, sn = F.upper(fn), F.upper(sn)
    return (drivers_raw.where(in_ranges("driverId", ranges))
            .select("driverId", "dob", fn.alias("forename"), sn.alias("surname")))


def merge_driver_snapshot(spark: SparkSession, snapshot: DataFrame, path: str, now=None) -> None:
    """Merge one snapshot on driverId: a match updates dob, names and the
    update date; a new id is inserted with the creation date."""
    today = F.current_date() if now is None else F.lit(now).cast("date")
    src = snapshot.withColumns({"createdDate": today, "updateDate": F.lit(None).cast("date")})
    tables.merge(spark, tables.conform(src, DRIVERS_MERGE_SCHEMA), path, ["driverId"],
                 ["dob", "forename", "surname"], DRIVERS_MERGE_SCHEMA,
                 updated_column="updateDate", now=today if now is None else
                 F.lit(now).cast("date"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered under their dataset names)
# that state the final tables independently of the Spark plans above; the
# tests compare both. Load-time stamps are left out.

RESULT_VERSIONS_SQL = """
result_versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY file_date, raceId, driverId
      ORDER BY resultId NULLS LAST, constructorId NULLS LAST, number NULLS LAST,
               grid NULLS LAST, position NULLS LAST, positionText NULLS LAST,
               positionOrder NULLS LAST, points NULLS LAST, laps NULLS LAST,
               time NULLS LAST, milliseconds NULLS LAST, fastestLap NULLS LAST,
               rank NULLS LAST, fastestLapTime NULLS LAST, fastestLapSpeed NULLS LAST,
               statusId NULLS LAST) AS rn
    FROM results) WHERE rn = 1
)"""

RACE_RESULT_VERSIONS_SQL = RESULT_VERSIONS_SQL + """,
race_result_versions AS (
  SELECT v.raceId AS race_id, ra.year AS race_year, ra.name AS race_name,
         CASE WHEN regexp_matches(ra.time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
              THEN CAST(ra.date AS TIMESTAMP) + CAST(ra.time AS INTERVAL) END AS race_date,
         ci.location AS circuit_location,
         d.name.forename || ' ' || d.name.surname AS driver_name,
         d.number AS driver_number, d.nationality AS driver_nationality, co.name AS team,
         v.grid, v.fastestLap AS fastest_lap, v.time AS race_time, v.points, v.position,
         v.file_date
  FROM result_versions v
  JOIN races ra ON v.raceId = ra.raceId
  JOIN circuits ci ON ra.circuitId = ci.circuitId
  JOIN drivers d ON v.driverId = d.driverId
  JOIN constructors co ON v.constructorId = co.constructorId
),
race_result AS (
  SELECT * EXCLUDE (latest) FROM (
    SELECT *, max(file_date) OVER (PARTITION BY race_id, driver_name) AS latest
    FROM race_result_versions)
  WHERE driver_name IS NULL OR file_date = latest
)"""

RACE_RESULT_SQL = "WITH " + RACE_RESULT_VERSIONS_SQL + "\nSELECT * FROM race_result"


def _standings_sql(name: str, group: str, key: str, extra_cols: str) -> str:
    return "WITH " + RACE_RESULT_VERSIONS_SQL + f""",
final_groups AS (
  SELECT {group}, sum(CAST(points AS DOUBLE)) AS total_points,
         count(CASE WHEN position = 1 THEN 1 END) AS wins
  FROM race_result WHERE race_year IS NOT NULL GROUP BY ALL
),
final_ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC)
                 AS INTEGER) AS rank
  FROM final_groups
),
key_versions AS (
  SELECT DISTINCT race_id, driver_name, file_date FROM race_result_versions
  WHERE driver_name IS NOT NULL
),
valid AS (
  SELECT v.*, (SELECT min(k.file_date) FROM key_versions k
               WHERE k.race_id = v.race_id AND k.driver_name = v.driver_name
                 AND k.file_date > v.file_date) AS valid_until
  FROM race_result_versions v
),
touched AS (SELECT DISTINCT file_date AS at_d, race_year AS season FROM race_result_versions),
visible AS (
  SELECT t.at_d, v.* FROM valid v JOIN touched t
    ON v.race_year = t.season AND v.file_date <= t.at_d
   AND (v.valid_until IS NULL OR t.at_d < v.valid_until)
),
recomputes AS (
  SELECT at_d, {group}, sum(CAST(points AS DOUBLE)) AS total_points,
         count(CASE WHEN position = 1 THEN 1 END) AS wins
  FROM visible GROUP BY ALL
),
recomputes_ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY at_d, race_year ORDER BY total_points DESC, wins DESC)
                 AS INTEGER) AS rank
  FROM recomputes
),
last_touch AS (SELECT season, max(at_d) AS last_at FROM touched GROUP BY season),
stale_null AS (
  SELECT r.* FROM recomputes_ranked r JOIN last_touch l ON r.race_year = l.season
  WHERE r.{key} IS NULL AND r.at_d < l.last_at
)
SELECT race_year, {extra_cols}, total_points, wins, rank FROM final_ranked
UNION ALL
SELECT race_year, {extra_cols}, total_points, wins, rank FROM stale_null
"""


DRIVER_STANDINGS_SQL = _standings_sql("driver", "race_year, driver_name, driver_nationality",
                                      "driver_name", "driver_name, driver_nationality")
CONSTRUCTOR_STANDINGS_SQL = _standings_sql("team", "race_year, team", "team", "team")

DRIVER_STANDINGS_REBUILD_SQL = "WITH " + RACE_RESULT_VERSIONS_SQL + """
SELECT race_year, driver_name, driver_nationality, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC)
            AS INTEGER) AS rank
FROM (SELECT race_year, driver_name, driver_nationality,
             sum(CAST(points AS DOUBLE)) AS total_points,
             count(CASE WHEN position = 1 THEN 1 END) AS wins
      FROM race_result GROUP BY ALL)
"""

CALCULATED_CTE_SQL = RESULT_VERSIONS_SQL + """,
calculated_versions AS (
  SELECT ra.year AS race_year, co.name AS team_name, v.driverId AS driver_id,
         d.name.forename || ' ' || d.name.surname AS driver_name, v.raceId AS race_id,
         v.position, CAST(trunc(v.points) AS INTEGER) AS points,
         11 - v.position AS calculated_points, v.file_date
  FROM result_versions v
  JOIN drivers d ON v.driverId = d.driverId
  JOIN constructors co ON v.constructorId = co.constructorId
  JOIN races ra ON v.raceId = ra.raceId
  WHERE v.position <= 10
),
calculated AS (
  SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id,
         l.position, l.points, l.calculated_points, f.n > 1 AS updated
  FROM (SELECT *, row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) AS k,
               count(*) OVER (PARTITION BY driver_id, race_id) AS n
        FROM calculated_versions) f
  JOIN (SELECT *, row_number() OVER (PARTITION BY driver_id, race_id
                                     ORDER BY file_date DESC) AS k
        FROM calculated_versions) l
    ON f.driver_id = l.driver_id AND f.race_id = l.race_id AND f.k = 1 AND l.k = 1
)"""

CALCULATED_RESULTS_SQL = "WITH " + CALCULATED_CTE_SQL + """
SELECT race_year, team_name, driver_id, driver_name, race_id, position, points,
       calculated_points FROM calculated"""

PROCESSED_RESULTS_CTE_SQL = RESULT_VERSIONS_SQL + """,
processed_results AS (
  SELECT * EXCLUDE (latest) FROM (
    SELECT *, max(file_date) OVER (PARTITION BY resultId, raceId) AS latest
    FROM result_versions)
  WHERE resultId IS NULL OR raceId IS NULL OR file_date = latest
)"""

CALCULATED_REBUILD_SQL = "WITH " + PROCESSED_RESULTS_CTE_SQL + """
SELECT ra.year AS race_year, co.name AS team_name,
       d.name.forename || ' ' || d.name.surname AS driver_name, p.position, p.points,
       CAST(11 - p.position AS INTEGER) AS calculated_points
FROM processed_results p
JOIN drivers d ON p.driverId = d.driverId
JOIN constructors co ON p.constructorId = co.constructorId
JOIN races ra ON p.raceId = ra.raceId
WHERE p.position <= 10"""
