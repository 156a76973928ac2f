"""Every total and subtotal of race results, stored once for reports that drill down."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators import tables
from pitwall.operators.dedupe import gathered
from pitwall.plans.marts import RACE_RESULT_VERSIONS_SQL

DIMENSIONS = ("race_year", "circuit_location", "team", "driver_name")
TOTALS = ("entries", "wins", "podiums", "points")


def report_cube(race_result: DataFrame) -> DataFrame:
    """Races, entries, wins, podiums and points for every subset of DIMENSIONS.

    ``grouped_by`` names the dimensions of a row's subset; the others are NULL. A NULL
    value of a dimension in the subset is a group of its own. No rows give no totals.

    Results are added up per race and subset first, and races are counted from groups that
    hold each race once. So the grand total, which covers all rows, reaches its task as one
    partial sum from every other task. Races are dealt to tasks by the number of rows that
    the subsets make of them, as a task holds the groups of its races in memory."""
    rows = tables.materialize(race_result.select(*DIMENSIONS, "race_id", "position", "points"))
    place = F.col("position")
    subsets = [(*s, "race_id") for n in range(len(DIMENSIONS) + 1)
               for s in combinations(DIMENSIONS, n)]
    names = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])
    dealt = gathered(rows, "race_id", rows=rows.count() * len(subsets))
    in_race = dealt.groupingSets([[F.col(c) for c in s] for s in subsets],
                                 *DIMENSIONS, "race_id").agg(
        names.alias("grouped_by"), F.count("*").alias("entries"),
        F.count_if(place == 1).alias("wins"), F.count_if(place.between(1, 3)).alias("podiums"),
        F.sum(F.col("points").cast("double")).alias("points"))
    return in_race.groupBy("grouped_by", *DIMENSIONS).agg(
        F.count("race_id").alias("races"), *[F.sum(t).alias(t) for t in TOTALS])


# Reference statement over the raw tables.
REPORT_CUBE_SQL = "WITH " + RACE_RESULT_VERSIONS_SQL + """
SELECT concat_ws(',', CASE WHEN grouping(race_year) = 0 THEN 'race_year' END,
                 CASE WHEN grouping(circuit_location) = 0 THEN 'circuit_location' END,
                 CASE WHEN grouping(team) = 0 THEN 'team' END,
                 CASE WHEN grouping(driver_name) = 0 THEN 'driver_name' END) AS grouped_by,
       race_year, circuit_location, team, driver_name, count(DISTINCT race_id) AS races,
       count(*) AS entries, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       sum(CAST(points AS DOUBLE)) AS points
FROM race_result GROUP BY CUBE (race_year, circuit_location, team, driver_name)
HAVING count(*) > 0"""
