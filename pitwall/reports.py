"""Ready-to-run reports over a landing folder.

Each function takes a Spark session and the landing root (one Parquet
dataset per raw table, facts labelled with ``file_date``) and returns a lazy
DataFrame; nothing runs until the caller acts on it. The pipeline tables are
the final state after every landed delivery, computed by ``Replay``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall import datasets as ds
from pitwall.layout import Layout, run_root
from pitwall.operators import tables
from pitwall.plans import (analytics, approx, calendar, cube, effects, graph, history, ingest, laps,
                           marts, models, overwrite, quality, ratings, rebuild, seasons, withdraw)
from pitwall.plans.incremental import LandingTables, Pipeline
from pitwall.plans.warehouse import Replay

# Season and era defaults of the analysis notebooks.
DRIVER_ERA = (2001, 2020)
TEAM_ERA = (2011, 2020)
SHOWCASE_YEAR = 2020


# ------------------------------------------------------------ processed layer

def ingest_circuits(spark: SparkSession, root: str) -> DataFrame:
    return Replay.shared(spark, root).processed("circuits")


def ingest_races(spark: SparkSession, root: str) -> DataFrame:
    return Replay.shared(spark, root).processed("races")


def ingest_constructors(spark: SparkSession, root: str) -> DataFrame:
    return Replay.shared(spark, root).processed("constructors")


def ingest_drivers(spark: SparkSession, root: str) -> DataFrame:
    return Replay.shared(spark, root).processed("drivers")


def ingest_results(spark: SparkSession, root: str) -> DataFrame:
    return Replay.shared(spark, root).processed("results")


def ingest_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    return Replay.shared(spark, root).processed("pit_stops")


def ingest_lap_times(spark: SparkSession, root: str) -> DataFrame:
    return Replay.shared(spark, root).processed("lap_times")


def ingest_qualifying(spark: SparkSession, root: str) -> DataFrame:
    return Replay.shared(spark, root).processed("qualifying")


# ------------------------------------------------------------ presentation layer

def race_results(spark: SparkSession, root: str) -> DataFrame:
    return Replay.shared(spark, root).race_result()


def driver_standings(spark: SparkSession, root: str) -> DataFrame:
    return Replay.shared(spark, root).driver_standing()


def constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    return Replay.shared(spark, root).constructor_standing()


def calculated_race_results(spark: SparkSession, root: str) -> DataFrame:
    return Replay.shared(spark, root).calculated()


def _stored(spark: SparkSession, name: str, df: DataFrame,
            partition_by: tuple = ()) -> DataFrame:
    """Write a report as a table in a fresh run folder and read it back."""
    path = run_root(spark, name) + "/" + name
    tables.replace_table(df, path, list(partition_by))
    return tables.read_table(spark, path, df.schema).select(*df.columns)


def calculated_race_results_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The calculated table created from a query over all history."""
    r = Replay.shared(spark, root)
    return _stored(spark, "calculated_race_results_rebuild", marts.rebuild_calculated(
        r.processed("results"), r.processed("races"), r.processed("drivers"),
        r.processed("constructors")))


def driver_standings_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Driver standings of every season recomputed and stored as a whole."""
    rr = Replay.shared(spark, root).race_result()
    return _stored(spark, "driver_standing",
                   marts.standings(rr, marts.DRIVER_GROUP, "driver_name"), ("race_year",))


def results_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each race result with its validity, written as a table."""
    return _stored(spark, "results_history", history.results_history(
        Replay.shared(spark, root).result_versions()))


def standings_movement(spark: SparkSession, root: str) -> DataFrame:
    return marts.standings_movement(Replay.shared(spark, root).race_result_versions())


def report_cube(spark: SparkSession, root: str) -> DataFrame:
    """Totals and subtotals of race results, written as a table for interactive reports."""
    return _stored(spark, "report_cube", cube.report_cube(Replay.shared(spark, root).race_result()))


# ------------------------------------------------------------ dominance analytics

def dominant_drivers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.dominant_drivers(Replay.shared(spark, root).calculated())


def dominant_drivers_era(spark: SparkSession, root: str) -> DataFrame:
    return analytics.dominant_drivers(Replay.shared(spark, root).calculated(), years=DRIVER_ERA)


def dominant_teams(spark: SparkSession, root: str) -> DataFrame:
    return analytics.dominant_teams(Replay.shared(spark, root).calculated())


def dominant_teams_era(spark: SparkSession, root: str) -> DataFrame:
    return analytics.dominant_teams(Replay.shared(spark, root).calculated(), years=TEAM_ERA)


def ranked_drivers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ranked_drivers(Replay.shared(spark, root).calculated())


def ranked_teams(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ranked_teams(Replay.shared(spark, root).calculated())


def driver_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.driver_trend(Replay.shared(spark, root).calculated())


def team_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.team_trend(Replay.shared(spark, root).calculated())


def race_classification(spark: SparkSession, root: str, year: int = SHOWCASE_YEAR,
                        race_name: str | None = None) -> DataFrame:
    """One race's rows; without a name, the season's last race by date (then id)."""
    rr = Replay.shared(spark, root).race_result()
    if race_name is not None:
        return analytics.race_classification(rr, year, race_name)
    races = Replay.shared(spark, root).raw("races")
    last = (races.where(F.col("year") == year)
            .withColumn("k", F.row_number().over(
                Window.orderBy(F.desc_nulls_last("date"), F.desc("raceId"))))
            .where(F.col("k") == 1).select(F.col("name").alias("race_name")))
    return (rr.where(F.col("race_year") == year).join(last, "race_name", "left_semi")
            .select(*rr.columns).orderBy(F.desc_nulls_last("points")))


def season_table(spark: SparkSession, root: str, year: int = SHOWCASE_YEAR) -> DataFrame:
    return analytics.season_table(Replay.shared(spark, root).driver_standing(), year)


# ------------------------------------------------------------ delivery calendar

def _facts(r: Replay) -> dict[str, DataFrame]:
    return {d.name: r.raw(d.name) for d in ds.FACTS}


def weekly_batch_assignment(spark: SparkSession, root: str) -> DataFrame:
    return calendar.weekly_batch_assignment(Replay.shared(spark, root).raw("races"))


def landed_batches(spark: SparkSession, root: str) -> DataFrame:
    return calendar.landed_batches(spark, list(_facts(Replay.shared(spark, root)).values()))


def touched_seasons(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return calendar.touched_seasons(r.raw("results"), r.raw("races"))


# ------------------------------------------------------------ data quality

def delivery_validation(spark: SparkSession, root: str) -> DataFrame:
    """The validation report per delivery, written as a table."""
    return _stored(spark, "delivery_validation",
                   quality.delivery_validation(_facts(Replay.shared(spark, root))))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Where every delivered fact row went, counted against the stored tables."""
    r = Replay.shared(spark, root)
    return history.load_reconciliation(_facts(r), {
        d.name: _stored(spark, d.name, r.processed(d.name)) for d in ds.FACTS})


def quarantine_results(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined results, written to their own table. The accepted rows are loaded into a
    processed results table beside it."""
    r = Replay.shared(spark, root)
    folder = run_root(spark, "quarantine")
    return quality.quarantine_job(
        r.raw("results"), r.raw("races"), r.raw("drivers"), r.raw("constructors"),
        f"{folder}/results_quarantine", lambda accepted: tables.replace_table(
            ingest.replay_fact(accepted, ds.RESULTS), f"{folder}/results"))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return quality.orphan_references({d.name: r.raw(d.name) for d in ds.ALL})


def duplicate_result_pairs(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_result_pairs(Replay.shared(spark, root).raw("results"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return quality.late_arrivals(spark, _facts(r), r.raw("races"))


def result_corrections(spark: SparkSession, root: str) -> DataFrame:
    return quality.result_corrections(Replay.shared(spark, root).raw("results"))


def race_time_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    return quality.race_time_parse_failures(Replay.shared(spark, root).raw("races"))


def namesake_drivers(spark: SparkSession, root: str) -> DataFrame:
    return quality.namesake_drivers(Replay.shared(spark, root).raw("drivers"))


def lap_series_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.lap_series_gaps(Replay.shared(spark, root).raw("lap_times"))


# ------------------------------------------------------------ laps, stops, qualifying

def fastest_lap_per_race(spark: SparkSession, root: str) -> DataFrame:
    return laps.fastest_lap_per_race(Replay.shared(spark, root).processed("lap_times"))


def driver_race_lap_stats(spark: SparkSession, root: str) -> DataFrame:
    return laps.driver_race_lap_stats(Replay.shared(spark, root).processed("lap_times"))


def lap_position_changes(spark: SparkSession, root: str) -> DataFrame:
    return laps.lap_position_changes(Replay.shared(spark, root).processed("lap_times"))


def gap_to_leader_by_lap(spark: SparkSession, root: str) -> DataFrame:
    return laps.gap_to_leader_by_lap(Replay.shared(spark, root).processed("lap_times"))


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    return laps.pit_stop_summary(Replay.shared(spark, root).processed("pit_stops"))


def fastest_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return laps.fastest_pit_stops(r.processed("pit_stops"), r.processed("races"))


def qualifying_best_times(spark: SparkSession, root: str) -> DataFrame:
    return laps.qualifying_best_times(Replay.shared(spark, root).processed("qualifying"))


def qualifying_to_grid(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return laps.qualifying_to_grid(r.processed("qualifying"), r.processed("results"))


def stint_lengths(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return laps.stint_lengths(r.processed("pit_stops"), r.processed("lap_times"))


def stint_pace_trend(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return laps.stint_pace_trend(r.processed("pit_stops"), r.processed("lap_times"))


def pit_stop_undercuts(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return laps.pit_stop_undercuts(r.processed("pit_stops"), r.processed("lap_times"))


def circuit_lap_records(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return laps.circuit_lap_records(r.processed("lap_times"), r.processed("races"))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return laps.column_profile(Replay.shared(spark, root).raw("lap_times"))


# ------------------------------------------------------------ seasons and careers

def season_champions(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return seasons.season_champions(r.driver_standing(), r.constructor_standing())


def title_deciders(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return seasons.title_deciders(r.processed("results"), r.raw("races"))


def titles_under_other_scales(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return seasons.titles_under_other_scales(r.processed("results"), r.raw("races"))


def race_winners(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return seasons.race_winners(r.processed("results"), r.raw("races"), r.processed("drivers"),
                                r.processed("constructors"))


def driver_career_summary(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return seasons.driver_career_summary(r.processed("results"), r.raw("races"))


def constructor_career_summary(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return seasons.constructor_career_summary(r.processed("results"), r.raw("races"))


def grid_to_finish_gain(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return seasons.grid_to_finish_gain(r.processed("results"), r.raw("races"))


def standings_progression(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return seasons.standings_progression(r.processed("results"), r.raw("races"))


def win_streaks(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return seasons.win_streaks(r.processed("results"), r.raw("races"))


def hat_tricks(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return seasons.hat_tricks(r.processed("results"), r.processed("qualifying"))


def retirement_rate_by_season(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return seasons.retirement_rate_by_season(r.processed("results"), r.raw("races"))


def season_calendar(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return seasons.season_calendar(r.raw("races"), r.raw("circuits"))


def points_by_nationality(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return seasons.points_by_nationality(r.processed("results"), r.raw("races"),
                                         r.processed("drivers"))


def driver_age_at_first_win(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return seasons.driver_age_at_first_win(r.processed("results"), r.raw("races"),
                                           r.processed("drivers"))


def constructor_lineups(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return seasons.constructor_lineups(r.processed("results"), r.raw("races"))


# ------------------------------------------------------------ sketches and graphs

def approx_lap_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_lap_time_quantiles(Replay.shared(spark, root).processed("lap_times"))


def approx_distinct_drivers_per_season(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return approx.approx_distinct_drivers_per_season(r.raw("results"), r.raw("races"))


def approx_heavy_races(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return approx.approx_heavy_races(Replay.shared(spark, root).raw("lap_times"), k)


def driver_beat_rank(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return graph.driver_beat_rank(r.processed("results"), r.processed("races"))


def teammate_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.teammate_components(Replay.shared(spark, root).processed("results"))


# ------------------------------------------------------------ ratings and models

def driver_car_effects(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return effects.driver_car_effects(r.processed("results"), r.processed("races"))


def driver_elo_rating(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return ratings.driver_elo_rating(r.processed("results"), r.raw("races"))


def rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's rating before and after every rated race, for charts."""
    r = Replay.shared(spark, root)
    return ratings.rating_history(r.processed("results"), r.raw("races")).select(
        "driver_id", "race_id", "race_date", F.col("pre").alias("rating_before"),
        F.col("post").alias("rating_after"), F.col("score").alias("field_share_beaten"))


def top_ten_finish_model(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return models.top_ten_finish_model(r.processed("results"), r.processed("races"),
                                       r.processed("qualifying"))


def retirement_risk_model(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return models.retirement_risk_model(r.processed("results"), r.processed("races"))


def lap_time_model(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return models.lap_time_model(r.processed("lap_times"), r.processed("qualifying"),
                                 r.processed("races"))


def driver_style_clusters(spark: SparkSession, root: str) -> DataFrame:
    r = Replay.shared(spark, root)
    return models.driver_style_clusters(r.processed("results"), r.processed("lap_times"),
                                        r.processed("pit_stops"))


# ------------------------------------------------------------ stored pipeline runs
# These write tables: each run takes a fresh folder under the cluster's shared
# checkpoint folder (see ``layout.run_root``).

def process_batch(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Apply one delivery end to end to fresh tables (the first landed label by
    default) and report the row count of every table written."""
    pipe = Pipeline(spark, LandingTables(spark, root), Layout.under(run_root(spark, "batch")))
    if file_date is None:
        labels = pipe.landed_labels()
        if not labels:
            return spark.createDataFrame([], "table_name string, row_count bigint")
        file_date = labels[0]
    return pipe.process_batch(file_date)


def process_all_batches(spark: SparkSession, root: str) -> DataFrame:
    """Apply every landed delivery in label order to fresh tables."""
    pipe = Pipeline(spark, LandingTables(spark, root), Layout.under(run_root(spark, "all")))
    return pipe.process_all_batches()


def withdraw_delivery(spark: SparkSession, root: str, file_date: str = "2021-06-13") -> DataFrame:
    """Rows that every table of a full warehouse loses and regains without one delivery."""
    pipe = Pipeline(spark, LandingTables(spark, root), Layout.under(run_root(spark, "withdraw")))
    withdraw.load_all_deliveries(pipe)
    return withdraw.withdraw_delivery(pipe, file_date)


def rebuild_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Both databases rebuilt from all deliveries; the row count of every table by name."""
    return rebuild.rebuild_warehouse(spark, LandingTables(spark, root),
                                     Layout.under(run_root(spark, "warehouse")))


def results_partition_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Final results table of the race-partition overwrite load."""
    return overwrite.replay_race_partitions(Replay.shared(spark, root).raw("results"))


def merge_driver_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Target after merging driver snapshot one (ids 1-10) then two (ids 6-15,
    names upper-cased)."""
    drivers = Replay.shared(spark, root).raw("drivers")
    path = run_root(spark, "drivers-merge") + "/drivers_merge"
    tables.ensure_table(spark, path, marts.DRIVERS_MERGE_SCHEMA)
    marts.merge_driver_snapshot(spark, marts.driver_snapshot(drivers, 1, 10, False), path)
    marts.merge_driver_snapshot(spark, marts.driver_snapshot(drivers, 6, 15, True), path)
    return tables.read_table(spark, path, marts.DRIVERS_MERGE_SCHEMA)
