"""Runnable jobs: each takes a session and the folder of landed tables
(``<folder>/<table>.parquet``, every drop of a dataset in one table with its
``file_date``) and returns a DataFrame.

The parameters the jobs are run with are stated here as defaults: the last drop
is the one the reports are built through, and the fixed eras, thresholds and
seasons are those of the standard reports.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import audit, snapshots
from paddock.plans import clean_loads, corrections, laps, marts, pipeline, races, reports
from paddock.session import work_folder
from paddock.sources import tables
from paddock.sources.datasets import DROP_DATES
from paddock.sources.landed import TABLES, landed

FIRST_DROP, SECOND_DROP, LAST_DROP = DROP_DATES
log = logging.getLogger(__name__)


# ---------------------------------------------------------------- derived tables


def race_results(spark: SparkSession, folder: str) -> DataFrame:
    """race_results after one upsert run per drop, through the last drop."""
    return marts.race_results(landed(spark, folder), LAST_DROP)


def _stored(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    return pipeline.store_derived(spark, landed(spark, folder), work_folder(spark, "derived"), DROP_DATES, *names)


def stored_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """The stored race_results table, after a load and an upsert for each drop."""
    return _stored(spark, folder, "race_results")


def stored_driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    """The stored driver standings, after each drop replaced the seasons that it touched."""
    return _stored(spark, folder, "race_results", "driver_standings")


def stored_constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    """The stored team standings, after each drop replaced the seasons that it touched."""
    return _stored(spark, folder, "race_results", "constructor_standings")


def stored_calculated_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table of scored finishes, after a merge for each drop."""
    return _stored(spark, folder, "calculated_race_results")


def rebuilt_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """The race_results table, overwritten from all stored results and the dimensions loaded last."""
    warehouse = work_folder(spark, "derived")
    for day in DROP_DATES:
        pipeline.load_landed(spark, landed(spark, folder), warehouse, day, f"{day}T00:00:00+00:00")
    pipeline.rebuild_race_results(spark, warehouse, f"{LAST_DROP}T00:00:00+00:00")
    return pipeline.read_presentation(spark, warehouse, "race_results", pipeline.RACE_RESULTS_SCHEMA)


def driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Season driver standings (points, wins, rank) as stored after the runs through the last drop."""
    return marts.driver_standings(landed(spark, folder), LAST_DROP)


def constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Season team standings (points, wins, rank) as stored after the runs through the last drop."""
    return marts.constructor_standings(landed(spark, folder), LAST_DROP)


def calculated_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """Top-ten finishes scored 11 minus position, merged drop by drop with created and updated stamps."""
    return marts.calculated_race_results(landed(spark, folder), LAST_DROP)


def rebuild_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """race_results rebuilt from every stored result with the dimensions of the last drop."""
    return marts.rebuild_race_results(landed(spark, folder), LAST_DROP)


def affected_seasons(spark: SparkSession, folder: str, file_date: str = SECOND_DROP) -> DataFrame:
    """race_results, as built through the drop, of every season that it touched."""
    return marts.affected_seasons(marts.race_results(landed(spark, folder), file_date), file_date)


# ---------------------------------------------------------------- reports


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return marts.calculated_race_results(landed(spark, folder), LAST_DROP)


def dominant_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers of all time by mean score per scored finish, at least 50 scored finishes."""
    return reports.dominant_drivers(_scored(spark, folder), 50)


def dominant_drivers_by_era(spark: SparkSession, folder: str) -> DataFrame:
    """The dominant-driver measures within 2011-2020 and 2001-2010, the threshold applied per era."""
    return reports.dominant_drivers_by_era(_scored(spark, folder))


def dominant_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Teams of all time by mean score per scored car finish, at least 100 scored finishes."""
    return reports.dominant_teams(_scored(spark, folder), 100)


def dominant_teams_by_era(spark: SparkSession, folder: str) -> DataFrame:
    """The dominant-team measures within 2011-2020 and 2001-2011, the threshold applied per era."""
    return reports.dominant_teams_by_era(_scored(spark, folder))


def driver_dominance_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Dominant drivers with their rank by mean score (ties share a rank)."""
    return reports.driver_dominance_rank(_scored(spark, folder), 50)


def team_dominance_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Dominant teams with their rank by mean score (ties share a rank)."""
    return reports.team_dominance_rank(_scored(spark, folder), 100)


def top_driver_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Season-by-season scores of the ten best-ranked drivers, for a trend chart."""
    return reports.top_driver_trend(_scored(spark, folder), k=10)


def top_team_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Season-by-season scores of the five best-ranked teams, for a trend chart."""
    return reports.top_team_trend(_scored(spark, folder), k=5)


def race_classification(spark: SparkSession, folder: str, year: int | None = None,
                        race_name: str | None = None) -> DataFrame:
    """One race's classification; by default the latest season's first-round race."""
    rr = stored_race_results(spark, folder)
    if year is None or race_name is None:
        year, race_name = _latest_first_round(rr)
    return reports.race_classification(rr, year, race_name)


def _latest_first_round(rr: DataFrame) -> tuple[int, str]:
    """The season and name of the first race of the latest season that has results."""
    row = (
        rr.where(F.col("race_name").isNotNull())
        .groupBy("race_year", "race_name").agg(F.min("race_id").alias("rid"))
        .orderBy(F.desc("race_year"), "rid").select("race_year", "race_name").first()
    )
    return (int(row.race_year), row.race_name) if row else (0, "")


def season_table(spark: SparkSession, folder: str, year: int = 2020) -> DataFrame:
    """One season's driver standings, by rank."""
    return reports.season_table(stored_driver_standings(spark, folder), year)


def season_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Every standings row ranked first in its season, drivers and teams, ties included."""
    rr = marts.race_results(landed(spark, folder), LAST_DROP)
    return reports.season_leaders(marts.driver_standings_from(rr), marts.constructor_standings_from(rr))


def driver_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Career starts, wins, podiums, points, best finish and seasons per driver name."""
    return reports.driver_career_summary(marts.race_results(landed(spark, folder), LAST_DROP))


def grid_to_finish(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and best places gained from grid to finish per driver name."""
    return reports.grid_to_finish(marts.race_results(landed(spark, folder), LAST_DROP))


def team_changes_in_season(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers who drove for two or more teams in a season, with the teams and race count."""
    return reports.team_changes_in_season(marts.race_results(landed(spark, folder), LAST_DROP))


def orphan_results(spark: SparkSession, folder: str, file_date: str = LAST_DROP) -> DataFrame:
    """Results of drop ``file_date`` that the race_results joins would drop, and why."""
    lt = landed(spark, folder)
    res = marts.processed_results(lt, file_date).where(F.col("file_date") == file_date)
    return reports.orphan_results(
        res,
        marts.dimension(lt, "races", only=file_date),
        marts.dimension(lt, "circuits", only=file_date),
        marts.dimension(lt, "drivers", only=file_date),
        marts.dimension(lt, "constructors", only=file_date),
    )


# ---------------------------------------------------------------- corrections and feeds

def _raw(spark: SparkSession, folder: str, name: str, file_date: str | None = None) -> DataFrame:
    df = landed(spark, folder).table(name)
    return df if file_date is None else df.where(F.col("file_date") == file_date)


def upsert_lap_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The first drop's laps corrected by the last drop's laps."""
    return corrections.upsert_lap_corrections(_raw(spark, folder, "lap_times", FIRST_DROP),
                                              _raw(spark, folder, "lap_times", LAST_DROP))


def insert_missing_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The first drivers snapshot plus the last snapshot's drivers whose id it lacks."""
    return corrections.insert_missing_drivers(_raw(spark, folder, "drivers", FIRST_DROP),
                                              _raw(spark, folder, "drivers", LAST_DROP))


def update_points_where(spark: SparkSession, folder: str) -> DataFrame:
    """The first drop's results with top-ten points rewritten as 11 minus position."""
    return corrections.rescore_top_ten(_raw(spark, folder, "results", FIRST_DROP), base=11)


def delete_results_where(spark: SparkSession, folder: str) -> DataFrame:
    """The first drop's results without finishes outside the top ten or without points."""
    return corrections.delete_unscored(_raw(spark, folder, "results", FIRST_DROP))


def replace_race_partitions(spark: SparkSession, folder: str, file_date: str = LAST_DROP) -> DataFrame:
    """Results of earlier drops stored by race; the drop's races replaced whole."""
    res = _raw(spark, folder, "results")
    work = work_folder(spark, "results-by-race")
    return corrections.replace_race_partitions(
        spark, res.where(F.col("file_date") < file_date), res.where(F.col("file_date") == file_date), f"{work}/table", work)


def _update_days(spark: SparkSession, folder: str) -> list[str]:
    """The days that driver updates arrived on, in order; one value per day."""
    days = _raw(spark, folder, "driver_updates").select("file_date").distinct().orderBy("file_date")
    return [r.file_date for r in days.collect()]


def append_driver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every daily driver update appended, by position, to a declared empty table."""
    return corrections.append_driver_rows(spark, _raw(spark, folder, "driver_updates"),
                                          work_folder(spark, "driver-rows"), _update_days(spark, folder))


def merge_driver_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The daily driver updates merged by id into a stored table, in date order."""
    work = work_folder(spark, "merged-drivers")
    return corrections.merge_driver_updates(spark, _raw(spark, folder, "driver_updates"), f"{work}/table",
                                            work, _update_days(spark, folder))


def dedupe_results(spark: SparkSession, folder: str, file_date: str = LAST_DROP) -> DataFrame:
    """One whole row per (raceId, driverId) of one drop, the lowest resultId kept."""
    return audit.dedupe_by_key(_raw(spark, folder, "results", file_date), ["raceId", "driverId"], "resultId")


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Race-driver pairs sent more than once across all results drops, with counts."""
    return audit.duplicate_key_audit(_raw(spark, folder, "results"), ["raceId", "driverId"])


def quarantine_bad_results(spark: SparkSession, folder: str, file_date: str = LAST_DROP) -> DataFrame:
    """A drop's unloadable result rows with their first failing check, stored in a side table."""
    bad = audit.quarantine_results(
        _raw(spark, folder, "results", file_date), _raw(spark, folder, "races", file_date),
        _raw(spark, folder, "drivers", file_date), _raw(spark, folder, "constructors", file_date))
    path = work_folder(spark, "quarantine-results")
    bad.write.mode("error").parquet(path)
    stored = tables.read_table(spark, path, bad.schema)
    log.info("quarantined results of %s by reason: %s", file_date, audit.reason_counts(stored))
    return stored


def partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lap rows per race, highest race id first."""
    return audit.partition_profile(_raw(spark, folder, "lap_times"), "race_id")


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per table and drop, for load monitoring."""
    lt = landed(spark, folder)
    return audit.row_counts_by_drop({name: lt.table(name) for name in TABLES})


def late_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows that arrived after the first drop due for their race, per table and drop."""
    lt = landed(spark, folder)
    facts = {"results": lt.results, "lap_times": lt.lap_times, "pit_stops": lt.pit_stops, "qualifying": lt.qualifying}
    keys = {"results": "raceId", "lap_times": "race_id", "pit_stops": "raceId", "qualifying": "raceId"}
    return audit.late_rows(facts, lt.races, DROP_DATES, keys)


def upper_case_driver_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers of the first drop ranked 1st-5th and 16th-20th by id, names upper-cased."""
    drivers = _raw(spark, folder, "drivers", FIRST_DROP)
    lo1, hi1, lo2, hi2 = corrections.nth_smallest_ids(drivers, [1, 5, 16, 20])
    ranges = [(lo, hi) for lo, hi in ((lo1, hi1), (lo2, hi2)) if lo is not None]
    # A drop with fewer drivers than a range's upper rank ends that range at its largest id.
    ranges = [(lo, hi if hi is not None else 2**63 - 1) for lo, hi in ranges]
    return corrections.upper_case_names(drivers, ranges or [(1, 0)])


def preview_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any ten rows of the lap table, for a quick look."""
    return _raw(spark, folder, "lap_times").limit(n)


def write_results_to_path(spark: SparkSession, folder: str, file_date: str = LAST_DROP,
                          mode: str = "error") -> DataFrame:
    """A drop's results written as Parquet to a new folder with no catalog entry, then read back."""
    rows = _raw(spark, folder, "results", file_date)
    path = work_folder(spark, "results-files")
    tables.write_path(rows, path, mode)
    return tables.read_table(spark, path, rows.schema)


def publish_external_table(spark: SparkSession, folder: str) -> DataFrame:
    """race_results published as a catalog table over a chosen location."""
    rr = marts.race_results(landed(spark, folder), LAST_DROP)
    name = tables.unique_name("race_results_published")
    return tables.write_external_table(spark, rr, name, work_folder(spark, "published-race-results"))


def season_snapshot_table(spark: SparkSession, folder: str, year: int = 2020) -> DataFrame:
    """One season of race_results materialised as its own managed table."""
    rr = marts.race_results(landed(spark, folder), LAST_DROP)
    return tables.create_table_as_select(spark, tables.unique_name(f"race_results_{year}"),
                                         rr.where(F.col("race_year") == year))


# ---------------------------------------------------------------- row history of the driver merges

def _driver_history(spark: SparkSession, folder: str):
    return corrections.record_driver_history(spark, _raw(spark, folder, "driver_updates"),
                                             work_folder(spark, "driver-history"), _update_days(spark, folder))


def start_history(spark: SparkSession, folder: str) -> DataFrame:
    """The first drivers snapshot as version 0 of a row history."""
    h = corrections.start_history(spark, _raw(spark, folder, "drivers", FIRST_DROP),
                                  work_folder(spark, "drivers-history"))
    return h.history()


def record_driver_history(spark: SparkSession, folder: str) -> DataFrame:
    """The row history of the daily driver merges (versions 0 to 3)."""
    return _driver_history(spark, folder).history()


def table_as_of_version(spark: SparkSession, folder: str, version: int = 2) -> DataFrame:
    """The merged driver table as it stood at a version (2 by default)."""
    return _driver_history(spark, folder).as_of_version(version)


def table_as_of_time(spark: SparkSession, folder: str, version: int = 2) -> DataFrame:
    """The merged table at the commit time of ``version``."""
    h = _driver_history(spark, folder)
    moment = h.log().where(F.col("version") == version).first().changed_at
    return h.as_of_timestamp(moment)


def change_history(spark: SparkSession, folder: str) -> DataFrame:
    """The versions of the merged driver table with commit time, operation and row counts."""
    return _driver_history(spark, folder).changes()


def restore_deleted_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Version 4 deletes the smallest driver id; version 5 restores from version 3."""
    h = _driver_history(spark, folder)
    smallest = h.current().agg(F.min("driverId")).first()[0]
    h.delete(F.col("driverId") == F.lit(smallest))
    h.restore(3, ["driverId"])
    return h.current()


def expire_history(spark: SparkSession, folder: str, retain_hours: float = 0) -> DataFrame:
    """The driver history after purging states closed before the retention horizon."""
    h = _driver_history(spark, folder)
    h.expire(retain_hours)
    return h.history()


# ---------------------------------------------------------------- lap, pit stop and qualifying analytics


def lap_time_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Laps, best lap, mean and total lap time per race and driver."""
    return laps.lap_time_summary(_raw(spark, folder, "lap_times"))


def fastest_laps(spark: SparkSession, folder: str) -> DataFrame:
    """The fastest lap of every race and of every circuit, ties included."""
    return laps.fastest_laps(_raw(spark, folder, "lap_times"), _raw(spark, folder, "races", LAST_DROP))


def pit_stop_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stops, total and longest stop time and first stop lap per race and driver."""
    return laps.pit_stop_summary(_raw(spark, folder, "pit_stops"))


def qualifying_pace_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Each qualifying entry's best session time and its gap to pole."""
    return laps.qualifying_pace_gap(_raw(spark, folder, "qualifying"))


def approx_distinct_drivers_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct drivers with lap times per season (HyperLogLog)."""
    return laps.approx_distinct_drivers_by_season(_raw(spark, folder, "lap_times"), _raw(spark, folder, "races"))


def approx_lap_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Lap count and approximate median and 90th percentile lap time per circuit."""
    return laps.approx_lap_time_quantiles(_raw(spark, folder, "lap_times"), _raw(spark, folder, "races"))


def lap_time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Laps flagged as abnormal for their driver, race and circuit, with a reason."""
    return laps.lap_time_anomalies(_raw(spark, folder, "lap_times"), _raw(spark, folder, "races"))


# ---------------------------------------------------------------- ratings


def head_to_head_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Link-analysis score over who finished ahead of whom, over race_results through the last drop."""
    from paddock.plans import ratings

    return ratings.head_to_head_rank(marts.race_results(landed(spark, folder), LAST_DROP))


def joint_driver_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """One rating per driver of all eras, fitted to who finished ahead of whom in all races at once."""
    from paddock.plans import ratings

    return ratings.joint_driver_ratings(landed(spark, folder).results)


def predict_points_finish(spark: SparkSession, folder: str) -> DataFrame:
    """Points-finish probabilities for 2016-2020 from a model trained on seasons up to 2015."""
    from paddock.plans import prediction

    scored, _auc = prediction.predict_points_finish(marts.race_results(landed(spark, folder), LAST_DROP))
    return scored


def teammate_battles(spark: SparkSession, folder: str) -> DataFrame:
    """Per season, team and driver: races shared with a teammate and races ahead of all of them."""
    return reports.teammate_battles(marts.race_results(landed(spark, folder), LAST_DROP))


def team_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Per season and team: cars started, cars classified and the share classified."""
    return reports.team_reliability(marts.race_results(landed(spark, folder), LAST_DROP))


def driver_lap_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Per race and driver: median lap time against the race's median lap time."""
    return laps.driver_lap_pace(_raw(spark, folder, "lap_times"))


def pit_stop_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Time lost to each pit stop against the driver's median lap in that race."""
    return laps.pit_stop_delta(_raw(spark, folder, "pit_stops"), _raw(spark, folder, "lap_times"))


# ---------------------------------------------------------------- races, snapshots and clean loads


def points_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Every driver's points so far after each race of a season, beside the best total by then."""
    tables = landed(spark, folder)
    return races.points_progression(tables.results, tables.drop("races", LAST_DROP))


def stint_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Laps, median time and drift of each stint between pit stops."""
    tables = landed(spark, folder)
    return races.stint_pace(tables.lap_times, tables.pit_stops)


def reconcile_race_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers whose lap records in a race don't match their result."""
    tables = landed(spark, folder)
    return races.reconcile_race_laps(tables.results, tables.lap_times)


def race_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every race run on one row, from results, qualifying, laps and pit stops."""
    tables = landed(spark, folder)
    return races.race_reports(tables.results, tables.qualifying, tables.lap_times, tables.pit_stops, tables.races)


def longest_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every driver's longest streaks of wins, podiums, points and finishes."""
    tables = landed(spark, folder)
    return races.longest_streaks(tables.results, tables.drop("races", LAST_DROP))


def dimension_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each drop adds to, removes from and corrects in circuits, teams, races and drivers."""
    keys = {"circuits": "circuitId", "constructors": "constructorId", "races": "raceId", "drivers": "driverId"}
    found = [snapshots.snapshot_changes(landed(spark, folder).table(name), key).select(F.lit(name).alias("table_name"), "*")
             for name, key in keys.items()]
    return reduce(DataFrame.unionByName, found)


def load_clean_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Loads every drop without rows that can't be keyed or joined; the last drop's rows by outcome."""
    warehouse = work_folder(spark, "clean")
    for day in DROP_DATES:
        counts = clean_loads.load_clean_drop(spark, landed(spark, folder), warehouse, day)
    return counts
