"""Dominance analytics over the calculated points table, and report lookups.

Every query here reads ``calculated_race_results`` (one row per top-ten
finish scored 10 for a win down to 1 for tenth) and summarises it per driver
or team: ``total_races`` counts top-ten finishes, not starts, and a team counts
once per car. The all-time lists order by total points; the charting lists
rank by mean points among the competitors that pass the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.ranking import rank_within, top_ranked


def score_summary(calc: DataFrame, keys: list[str]) -> DataFrame:
    """Count, sum and mean of calculated points per group."""
    return calc.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"))


def _era(calc: DataFrame, years: tuple[int, int] | None) -> DataFrame:
    if years is None:
        return calc
    return calc.where(F.col("race_year").between(years[0], years[1]))


def dominant(calc: DataFrame, entity: str, min_races: int,
             years: tuple[int, int] | None = None) -> DataFrame:
    """Competitors with at least ``min_races`` top-ten finishes (in the era when
    given), by total points descending. ``entity`` is ``driver_name``
    or ``team_name``, grouped exactly as stored."""
    s = score_summary(_era(calc, years), [entity])
    return s.where(F.col("total_races") >= min_races).orderBy(F.desc("total_points"))


def dominant_drivers(calc: DataFrame, min_races: int = 50,
                     years: tuple[int, int] | None = None) -> DataFrame:
    return dominant(calc, "driver_name", min_races, years)


def dominant_teams(calc: DataFrame, min_races: int = 100,
                   years: tuple[int, int] | None = None) -> DataFrame:
    return dominant(calc, "team_name", min_races, years)


def ranked(calc: DataFrame, entity: str, min_races: int, rank_name: str) -> DataFrame:
    """The all-time rows plus a rank by mean points among them, ordered by
    mean descending. The rank window has one row per qualifying competitor."""
    s = score_summary(calc, [entity]).where(F.col("total_races") >= min_races)
    r = rank_within(s, [], [F.desc("avg_points")], rank_name)
    return r.orderBy(F.desc("avg_points"))


def ranked_drivers(calc: DataFrame, min_races: int = 50) -> DataFrame:
    return ranked(calc, "driver_name", min_races, "driver_rank")


def ranked_teams(calc: DataFrame, min_races: int = 100) -> DataFrame:
    return ranked(calc, "team_name", min_races, "team_rank")


def trend(calc: DataFrame, entity: str, min_races: int, rank_name: str, top: int) -> DataFrame:
    """Per-season summary of the competitors ranked ``top`` or better by mean;
    ties at the boundary add members, a NULL name never is one. The
    member list is a semi join, so it stays on the executors."""
    members = (top_ranked(ranked(calc, entity, min_races, rank_name), rank_name, top)
               .where(F.col(entity).isNotNull()).select(entity))
    rows = calc.join(members, entity, "left_semi")
    return (score_summary(rows, ["race_year", entity])
            .orderBy(F.asc("race_year"), F.desc("avg_points")))


def driver_trend(calc: DataFrame, top: int = 10, min_races: int = 50) -> DataFrame:
    return trend(calc, "driver_name", min_races, "driver_rank", top)


def team_trend(calc: DataFrame, top: int = 5, min_races: int = 100) -> DataFrame:
    return trend(calc, "team_name", min_races, "team_rank", top)


def race_classification(race_result: DataFrame, year: int, race_name: str) -> DataFrame:
    """One race's presentation rows by points descending, NULL points last.
    The name matches exactly; several races of a season may share it."""
    return (race_result.where((F.col("race_year") == year) & (F.col("race_name") == race_name))
            .orderBy(F.desc_nulls_last("points")))


def season_table(driver_standing: DataFrame, year: int) -> DataFrame:
    """One season's driver standings by total points descending."""
    return driver_standing.where(F.col("race_year") == year).orderBy(F.desc("total_points"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what each report returns; the
# tests compare them with the Spark plans.

def _summary_sql(entity: str, min_races: int, years: tuple[int, int] | None) -> str:
    from pitwall.plans.marts import CALCULATED_CTE_SQL
    era = (f"WHERE race_year BETWEEN {years[0]} AND {years[1]}" if years else "")
    return "WITH " + CALCULATED_CTE_SQL + f"""
SELECT {entity}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calculated {era} GROUP BY {entity} HAVING count(*) >= {min_races}
ORDER BY total_points DESC"""


def _ranked_sql(entity: str, min_races: int, rank_name: str) -> str:
    return f"""SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS {rank_name}
FROM ({_summary_sql(entity, min_races, None)}) ORDER BY avg_points DESC"""


def _trend_sql(entity: str, min_races: int, rank_name: str, top: int) -> str:
    from pitwall.plans.marts import CALCULATED_CTE_SQL
    return "WITH " + CALCULATED_CTE_SQL + f""",
summary AS (
  SELECT {entity}, count(*) AS total_races, avg(calculated_points) AS avg_points
  FROM calculated GROUP BY {entity} HAVING count(*) >= {min_races}
),
members AS (
  SELECT {entity} FROM (SELECT {entity}, rank() OVER (ORDER BY avg_points DESC) AS r
                        FROM summary) WHERE r <= {top} AND {entity} IS NOT NULL
)
SELECT race_year, {entity}, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM calculated WHERE {entity} IN (SELECT {entity} FROM members)
GROUP BY race_year, {entity} ORDER BY race_year, avg_points DESC"""


DOMINANT_DRIVERS_SQL = _summary_sql("driver_name", 50, None)
DOMINANT_DRIVERS_ERA_SQL = _summary_sql("driver_name", 50, (2001, 2020))
DOMINANT_TEAMS_SQL = _summary_sql("team_name", 100, None)
DOMINANT_TEAMS_ERA_SQL = _summary_sql("team_name", 100, (2011, 2020))
RANKED_DRIVERS_SQL = _ranked_sql("driver_name", 50, "driver_rank")
RANKED_TEAMS_SQL = _ranked_sql("team_name", 100, "team_rank")
DRIVER_TREND_SQL = _trend_sql("driver_name", 50, "driver_rank", 10)
TEAM_TREND_SQL = _trend_sql("team_name", 100, "team_rank", 5)


def _season_table_sql(year: int) -> str:
    from pitwall.plans.marts import DRIVER_STANDINGS_SQL
    return f"SELECT * FROM ({DRIVER_STANDINGS_SQL}) WHERE race_year = {year} " \
           "ORDER BY total_points DESC"


SEASON_TABLE_SQL = _season_table_sql(2020)
