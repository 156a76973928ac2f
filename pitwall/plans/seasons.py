"""Season and career reports over the processed results.

Inputs are the final processed tables (snake_case). ``races`` here is the
raw races snapshot, because the race date orders a season and the processed
table keeps only the start timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.dedupe import has_null
from pitwall.plans.laps import QUALIFYING_P


def _races(races_raw: DataFrame) -> DataFrame:
    return races_raw.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
                            F.col("name").alias("race_name"), F.col("date").alias("race_date"),
                            F.col("circuitId").alias("circuit_id"))


def season_champions(driver_standing: DataFrame, constructor_standing: DataFrame) -> DataFrame:
    """Rank-1 rows of both standings; ties for first give several rows."""
    d = driver_standing.where((F.col("rank") == 1) & F.col("driver_name").isNotNull()).select(
        "race_year", F.lit("driver").alias("kind"), F.col("driver_name").alias("name"),
        "total_points", "wins")
    t = constructor_standing.where((F.col("rank") == 1) & F.col("team").isNotNull()).select(
        "race_year", F.lit("team").alias("kind"), F.col("team").alias("name"),
        "total_points", "wins")
    return d.unionByName(t)


def race_winners(results: DataFrame, races_raw: DataFrame, drivers: DataFrame,
                 constructors: DataFrame) -> DataFrame:
    """Every results row at position 1 with a known race, driver and team."""
    return (results.where(F.col("position") == 1)
            .select("race_id", "driver_id", "constructor_id")
            .join(_races(races_raw).select("race_id", "race_year", "race_name"), "race_id")
            .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
            .join(constructors.select("constructor_id", F.col("name").alias("team")),
                  "constructor_id")
            .select("race_id", "race_year", "race_name", "driver_id", "driver_name", "team"))


def _with_season(results: DataFrame, races_raw: DataFrame) -> DataFrame:
    return results.join(_races(races_raw).select("race_id", "race_year", "race_date"), "race_id")


def driver_career_summary(results: DataFrame, races_raw: DataFrame) -> DataFrame:
    """Starts, wins and podiums (distinct races), points and season span per driver."""
    r = _with_season(results, races_raw).where(F.col("driver_id").isNotNull())
    return r.groupBy("driver_id").agg(
        F.countDistinct("race_id").alias("starts"),
        F.countDistinct(F.when(F.col("position") == 1, F.col("race_id"))).alias("wins"),
        F.countDistinct(F.when(F.col("position").between(1, 3), F.col("race_id")))
        .alias("podiums"),
        F.sum(F.col("points").cast("double")).alias("points"),
        F.min("race_year").alias("first_season"), F.max("race_year").alias("last_season"))


def constructor_career_summary(results: DataFrame, races_raw: DataFrame) -> DataFrame:
    """Cars entered, wins, points and seasons per team entry (id, not name)."""
    r = _with_season(results, races_raw).where(F.col("constructor_id").isNotNull())
    return r.groupBy("constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"),
        F.sum(F.col("points").cast("double")).alias("points"),
        F.countDistinct("race_year").alias("seasons"),
        F.min("race_year").alias("first_season"), F.max("race_year").alias("last_season"))


def grid_to_finish_gain(results: DataFrame, races_raw: DataFrame) -> DataFrame:
    """Places gained from grid to finish per driver and season (classified,
    non pit-lane starts only)."""
    r = (_with_season(results, races_raw)
         .where(F.col("position").isNotNull() & (F.col("grid") > 0)
                & F.col("driver_id").isNotNull())
         .withColumn("gain", F.col("grid") - F.col("position")))
    return r.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("classified"), F.avg("gain").alias("mean_gain"),
        F.max("gain").cast("int").alias("best_gain"))


def standings_progression(results: DataFrame, races_raw: DataFrame) -> DataFrame:
    """Cumulative season points per driver, race by race (date, then id)."""
    per_race = (_with_season(results, races_raw).where(F.col("driver_id").isNotNull())
                .groupBy("race_id", "driver_id", "race_year", "race_date")
                .agg(F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0)))
                     .alias("points_in_race")))
    w = (Window.partitionBy("race_year", "driver_id")
         .orderBy(F.asc_nulls_last("race_date"), "race_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_race.select("race_id", "driver_id", "race_year", "race_date", "points_in_race",
                           F.sum("points_in_race").over(w).alias("cumulative_points"),
                           F.count(F.lit(1)).over(w).alias("races_so_far"))


def title_deciders(results: DataFrame, races_raw: DataFrame) -> DataFrame:
    """The race after which no rival could catch each season's champion any more.

    What a rival could still gain is the sum, over the later races, of the most points
    that anyone scored in each. Seasons with a shared highest total have no row. Points
    are never negative, so the best rival so far is the running maximum over all rivals,
    and the season's windows hold one row per race however many cars entered."""
    starts = _with_season(results, races_raw).where(~has_null(["driver_id", "race_year"]))
    scored = starts.groupBy("race_year", "race_id", "race_date", "driver_id").agg(
        F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0)).cast("decimal(24,8)"))
        .alias("points"))
    in_order = [F.col("race_date").asc_nulls_last(), "race_id"]
    totals = scored.groupBy("race_year", "driver_id").agg(F.sum("points").alias("total"))
    champions = totals.groupBy("race_year").agg(
        F.max(F.struct("total", "driver_id")).alias("first"), F.count("*").alias("drivers"))
    shared = totals.join(champions, "race_year").where("total = first.total").groupBy(
        "race_year").agg(F.count("*").alias("equal"))
    champions = champions.join(shared.where("equal = 1"), "race_year").select(
        "race_year", F.col("first.driver_id").alias("champion"), "first.total", "drivers")
    so_far = scored.withColumn("so_far", F.sum("points").over(
        Window.partitionBy("race_year", "driver_id").orderBy(*in_order))).join(
        champions, "race_year")
    own = F.col("driver_id") == F.col("champion")
    by_race = so_far.groupBy("race_year", "race_id", "race_date", "champion", "total",
                             "drivers").agg(
        F.max("points").alias("most"), F.max(F.when(own, F.col("so_far"))).alias("champion_has"),
        F.max(F.when(~own, F.col("so_far"))).alias("rival_has"))
    season = Window.partitionBy("race_year").orderBy(*in_order)
    later = season.rowsBetween(1, Window.unboundedFollowing)
    lead = (F.coalesce(F.max("champion_has").over(season), F.lit(0))
            - F.coalesce(F.max("rival_has").over(season), F.lit(0)))
    races = by_race.select(
        "*", lead.alias("lead"), F.coalesce(F.sum("most").over(later), F.lit(0)).alias("open"),
        F.count("*").over(later).alias("races_left"))
    return (races.where("drivers = 1 or lead > open").groupBy("race_year", "champion", "total")
            .agg(F.max_by("race_id", "races_left").alias("deciding_race_id"),
                 F.max("races_left").alias("races_left"))
            .select("race_year", F.col("champion").alias("driver_id"),
                    F.col("total").cast("double").alias("total_points"), "deciding_race_id",
                    "races_left"))


def titles_under_other_scales(results: DataFrame, races_raw: DataFrame) -> DataFrame:
    """Who would have won each season under the points scale of every season.

    A season's scale gives a position the points it most often got. Finishes are counted
    per driver and position before they meet the scales, so a season's races are not
    repeated for each of them. Drivers equal in points and wins share the title."""
    rows = _with_season(results, races_raw).where(
        ~has_null(["driver_id", "race_year", "position"]))
    points = F.col("points").cast("double").cast("decimal(20,6)")
    scales = (rows.where("points is not null")
              .groupBy(F.col("race_year").alias("scale_year"), "position", points.alias("points"))
              .count().groupBy("scale_year", "position")
              .agg(F.max_by("points", F.struct("count", "points")).alias("points")))
    finishes = (rows.groupBy("race_year", "race_id", "driver_id")
                .agg(F.min("position").alias("position"))
                .groupBy("race_year", "driver_id", "position").agg(F.count("*").alias("n")))
    wins = finishes.where("position = 1").select("race_year", "driver_id", F.col("n").alias("wins"))
    scored = (finishes.join(scales, "position").groupBy("scale_year", "race_year", "driver_id")
              .agg(F.sum(F.col("points") * F.col("n")).alias("total"))
              .join(wins, ["race_year", "driver_id"], "left")
              .withColumn("wins", F.coalesce("wins", F.lit(0).cast("long"))))
    best = scored.groupBy("scale_year", "race_year").agg(
        F.max(F.struct("total", "wins")).alias("best")).where("best.total > 0")
    champions = scored.join(best, ["scale_year", "race_year"]).where(
        "total = best.total and wins = best.wins")
    own = champions.where("scale_year = race_year").select("race_year", "driver_id",
                                                           F.lit(True).alias("own"))
    return champions.join(own, ["race_year", "driver_id"], "left").select(
        "scale_year", "race_year", "driver_id", F.col("total").cast("double").alias("total_points"),
        "wins", F.coalesce("own", F.lit(False)).alias("keeps_title"))


def win_streaks(results: DataFrame, races_raw: DataFrame) -> DataFrame:
    """Each winner's longest run of consecutive winning starts (gaps and islands:
    the start index minus the win index is constant along a run of wins)."""
    starts = (_with_season(results, races_raw).where(F.col("driver_id").isNotNull())
              .groupBy("driver_id", "race_id", "race_date")
              .agg(F.max(F.when(F.col("position") == 1, 1).otherwise(0)).alias("win")))
    w = Window.partitionBy("driver_id").orderBy(F.asc_nulls_last("race_date"), "race_id")
    s = starts.withColumn("i", F.row_number().over(w))
    wins = s.where(F.col("win") == 1).withColumn(
        "run", F.col("i") - F.row_number().over(w))
    runs = wins.groupBy("driver_id", "run").agg(
        F.count(F.lit(1)).alias("length"),
        F.min_by("race_id", "i").alias("first_race"),
        F.max_by("race_id", "i").alias("last_race"),
        F.min("i").alias("first_i"))
    best = runs.groupBy("driver_id").agg(
        F.max(F.struct("length", (-F.col("first_i")).alias("neg_i"), "first_race",
                       "last_race")).alias("b"))
    return best.select("driver_id", F.col("b.length").alias("longest_streak"),
                       F.col("b.first_race").alias("streak_start_race_id"),
                       F.col("b.last_race").alias("streak_end_race_id"))


def hat_tricks(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Race and driver pairs with qualifying first place, the win and fastest lap rank 1."""
    q = qualifying.where(F.col("position") == 1).select("race_id", "driver_id").distinct()
    r = (results.where((F.col("position") == 1) & (F.col("rank") == 1))
         .select("race_id", "driver_id").distinct())
    return q.join(r, ["race_id", "driver_id"])


def retirement_rate_by_season(results: DataFrame, races_raw: DataFrame) -> DataFrame:
    """Share of starters not classified at the finish, per season."""
    r = _with_season(results, races_raw)
    return (r.groupBy("race_year").agg(
        F.count(F.lit(1)).alias("starters"),
        F.count(F.when(F.col("position").isNull(), True)).alias("not_classified"))
        .withColumn("rate", F.col("not_classified") / F.col("starters")))


def season_calendar(races_raw: DataFrame, circuits_raw: DataFrame) -> DataFrame:
    """Races, distinct circuits and countries, first and last date per season."""
    r = (races_raw.where(F.col("year").isNotNull())
         .join(circuits_raw.select("circuitId", "country"), "circuitId"))
    return r.groupBy(F.col("year").alias("race_year")).agg(
        F.count(F.lit(1)).alias("races"), F.countDistinct("circuitId").alias("circuits"),
        F.countDistinct("country").alias("countries"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def points_by_nationality(results: DataFrame, races_raw: DataFrame,
                          drivers: DataFrame) -> DataFrame:
    """Points, wins and distinct drivers per season and driver nationality."""
    r = (_with_season(results, races_raw)
         .join(drivers.select("driver_id", "nationality"), "driver_id"))
    return r.groupBy("race_year", "nationality").agg(
        F.countDistinct("driver_id").alias("drivers"),
        F.sum(F.col("points").cast("double")).alias("points"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"))


def driver_age_at_first_win(results: DataFrame, races_raw: DataFrame,
                            drivers: DataFrame) -> DataFrame:
    """Date of each winner's first win and the completed years of age on it."""
    wins = (_with_season(results.where(F.col("position") == 1), races_raw)
            .join(drivers.select("driver_id", "dob"), "driver_id"))
    first = wins.groupBy("driver_id").agg(
        F.min(F.struct(F.col("race_date").isNull().alias("undated"), "race_date", "race_id",
                       "dob")).alias("f"))
    d, dob = F.col("f.race_date"), F.col("f.dob")
    years = (F.year(d) - F.year(dob)
             - F.when((F.month(d) < F.month(dob))
                      | ((F.month(d) == F.month(dob)) & (F.dayofmonth(d) < F.dayofmonth(dob))),
                      1).otherwise(0))
    return first.select("driver_id", F.col("f.race_id").alias("first_win_race_id"),
                        d.alias("first_win_date"), years.cast("int").alias("age_years"))


def constructor_lineups(results: DataFrame, races_raw: DataFrame) -> DataFrame:
    """Drivers each team entered per season with their starts for that team."""
    r = (_with_season(results, races_raw)
         .where(~has_null(["driver_id", "constructor_id"])))
    return r.groupBy("race_year", "constructor_id", "driver_id").agg(
        F.countDistinct("race_id").alias("starts"))


# ---------------------------------------------------------------- reference SQL

def _with_results(body: str, ctes: str = "") -> str:
    from pitwall.plans.marts import PROCESSED_RESULTS_CTE_SQL
    return "WITH " + PROCESSED_RESULTS_CTE_SQL + """,
pr AS (SELECT p.*, ra.year AS race_year, ra.date AS race_date, ra.name AS race_name
       FROM processed_results p JOIN races ra ON p.raceId = ra.raceId)
""" + ("," + ctes if ctes else "") + body

RACE_WINNERS_SQL = _with_results("""
SELECT pr.raceId AS race_id, pr.race_year, pr.race_name, pr.driverId AS driver_id,
       d.name.forename || ' ' || d.name.surname AS driver_name, c.name AS team
FROM pr JOIN drivers d ON pr.driverId = d.driverId
JOIN constructors c ON pr.constructorId = c.constructorId WHERE pr.position = 1""")

DRIVER_CAREER_SUMMARY_SQL = _with_results("""
SELECT driverId AS driver_id, count(DISTINCT raceId) AS starts,
       count(DISTINCT CASE WHEN position = 1 THEN raceId END) AS wins,
       count(DISTINCT CASE WHEN position BETWEEN 1 AND 3 THEN raceId END) AS podiums,
       sum(CAST(points AS DOUBLE)) AS points, min(race_year) AS first_season,
       max(race_year) AS last_season
FROM pr WHERE driverId IS NOT NULL GROUP BY driverId""")

CONSTRUCTOR_CAREER_SUMMARY_SQL = _with_results("""
SELECT constructorId AS constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE position = 1) AS wins, sum(CAST(points AS DOUBLE)) AS points,
       count(DISTINCT race_year) AS seasons, min(race_year) AS first_season,
       max(race_year) AS last_season
FROM pr WHERE constructorId IS NOT NULL GROUP BY constructorId""")

GRID_TO_FINISH_GAIN_SQL = _with_results("""
SELECT race_year, driverId AS driver_id, count(*) AS classified,
       avg(grid - position) AS mean_gain, CAST(max(grid - position) AS INTEGER) AS best_gain
FROM pr WHERE position IS NOT NULL AND grid > 0 AND driverId IS NOT NULL
GROUP BY race_year, driverId""")

STANDINGS_PROGRESSION_SQL = _with_results(ctes="""
g AS (SELECT raceId AS race_id, driverId AS driver_id, race_year, race_date,
              sum(coalesce(CAST(points AS DOUBLE), 0)) AS points_in_race
       FROM pr WHERE driverId IS NOT NULL GROUP BY ALL)
""", body="""
SELECT race_id, driver_id, race_year, race_date, points_in_race,
       sum(points_in_race) OVER w AS cumulative_points, count(*) OVER w AS races_so_far
FROM g WINDOW w AS (PARTITION BY race_year, driver_id ORDER BY race_date, race_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")

RETIREMENT_RATE_BY_SEASON_SQL = _with_results("""
SELECT race_year, count(*) AS starters, count(*) FILTER (WHERE position IS NULL)
         AS not_classified,
       CAST(count(*) FILTER (WHERE position IS NULL) AS DOUBLE) / count(*) AS rate
FROM pr GROUP BY race_year""")

SEASON_CALENDAR_SQL = """
SELECT r.year AS race_year, count(*) AS races, count(DISTINCT r.circuitId) AS circuits,
       count(DISTINCT c.country) AS countries, min(r.date) AS first_date,
       max(r.date) AS last_date
FROM races r JOIN circuits c ON r.circuitId = c.circuitId
WHERE r.year IS NOT NULL GROUP BY r.year"""

POINTS_BY_NATIONALITY_SQL = _with_results("""
SELECT pr.race_year, d.nationality, count(DISTINCT pr.driverId) AS drivers,
       sum(CAST(pr.points AS DOUBLE)) AS points, count(*) FILTER (WHERE pr.position = 1) AS wins
FROM pr JOIN drivers d ON pr.driverId = d.driverId GROUP BY pr.race_year, d.nationality""")

DRIVER_AGE_AT_FIRST_WIN_SQL = _with_results(ctes="""
w AS (SELECT pr.driverId AS driver_id, pr.raceId AS race_id, pr.race_date, d.dob,
              row_number() OVER (PARTITION BY pr.driverId ORDER BY pr.race_date, pr.raceId) AS k
       FROM pr JOIN drivers d ON pr.driverId = d.driverId WHERE pr.position = 1)
""", body="""
SELECT driver_id, race_id AS first_win_race_id, race_date AS first_win_date,
       CAST(date_sub('year', dob, race_date) AS INTEGER) AS age_years
FROM w WHERE k = 1""")

CONSTRUCTOR_LINEUPS_SQL = _with_results("""
SELECT race_year, constructorId AS constructor_id, driverId AS driver_id,
       count(DISTINCT raceId) AS starts
FROM pr WHERE driverId IS NOT NULL AND constructorId IS NOT NULL GROUP BY ALL""")

WIN_STREAKS_SQL = _with_results(ctes="""
s AS (SELECT driverId AS driver_id, raceId AS race_id, race_date,
              max(CASE WHEN position = 1 THEN 1 ELSE 0 END) AS win
       FROM pr WHERE driverId IS NOT NULL GROUP BY ALL),
i AS (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY race_date, race_id) AS i
      FROM s),
r AS (SELECT *, i - row_number() OVER (PARTITION BY driver_id ORDER BY race_date, race_id)
               AS run FROM i WHERE win = 1),
runs AS (SELECT driver_id, run, count(*) AS length, min(i) AS first_i,
                arg_min(race_id, i) AS first_race, arg_max(race_id, i) AS last_race
         FROM r GROUP BY driver_id, run)
""", body="""
SELECT driver_id, length AS longest_streak, first_race AS streak_start_race_id,
       last_race AS streak_end_race_id
FROM (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY length DESC, first_i) AS k
      FROM runs) WHERE k = 1""")

HAT_TRICKS_SQL = _with_results(ctes=QUALIFYING_P, body="""
SELECT DISTINCT q.race_id, q.driver_id FROM qualifying_p q
JOIN pr ON pr.raceId = q.race_id AND pr.driverId = q.driver_id
WHERE q.position = 1 AND pr.position = 1 AND pr.rank = 1""")


def _champions_sql() -> str:
    from pitwall.plans.marts import CONSTRUCTOR_STANDINGS_SQL, DRIVER_STANDINGS_SQL
    return f"""
SELECT race_year, 'driver' AS kind, driver_name AS name, total_points, wins
FROM ({DRIVER_STANDINGS_SQL}) WHERE rank = 1 AND driver_name IS NOT NULL
UNION ALL
SELECT race_year, 'team' AS kind, team AS name, total_points, wins
FROM ({CONSTRUCTOR_STANDINGS_SQL}) WHERE rank = 1 AND team IS NOT NULL"""


SEASON_CHAMPIONS_SQL = _champions_sql()
