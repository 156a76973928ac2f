"""Final presentation tables and dominance reports against reference SQL."""

from __future__ import annotations

import pytest

from pitwall import reports
from pitwall.plans import analytics, marts
from tests.oracle import assert_matches

STAMPS = ("created_date", "updated_date", "ingestion_date")


@pytest.mark.parametrize("name,sql", [
    ("race_results", marts.RACE_RESULT_SQL),
    ("driver_standings", marts.DRIVER_STANDINGS_SQL),
    ("constructor_standings", marts.CONSTRUCTOR_STANDINGS_SQL),
    ("calculated_race_results", marts.CALCULATED_RESULTS_SQL),
    ("calculated_race_results_rebuild", marts.CALCULATED_REBUILD_SQL),
    ("driver_standings_rebuild", marts.DRIVER_STANDINGS_REBUILD_SQL),
    ("dominant_drivers", analytics.DOMINANT_DRIVERS_SQL),
    ("dominant_drivers_era", analytics.DOMINANT_DRIVERS_ERA_SQL),
    ("dominant_teams", analytics.DOMINANT_TEAMS_SQL),
    ("dominant_teams_era", analytics.DOMINANT_TEAMS_ERA_SQL),
    ("ranked_drivers", analytics.RANKED_DRIVERS_SQL),
    ("ranked_teams", analytics.RANKED_TEAMS_SQL),
    ("driver_trend", analytics.DRIVER_TREND_SQL),
    ("team_trend", analytics.TEAM_TREND_SQL),
    ("season_table", analytics.SEASON_TABLE_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    df = getattr(reports, name)(spark, root)
    assert_matches(df, root, sql, ignore=STAMPS)
