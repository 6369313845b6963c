"""On the odd tables (NULLs, repeated rows and keys) every job runs, or fails exactly where
its upsert or merge must: two source rows for one stored key, or two different rows for one id."""

import pytest

from paddock import jobs
from paddock.operators.changes import MergeConflictError
from tests.conftest import data_dir

RUNS = ["race_results", "driver_standings", "constructor_standings", "calculated_race_results",
        "rebuild_race_results", "orphan_results", "dominant_drivers_by_era", "top_team_trend", "season_leaders",
        "driver_career_summary", "team_changes_in_season", "insert_missing_drivers", "update_points_where",
        "delete_results_where", "replace_race_partitions", "append_driver_rows", "dedupe_results",
        "duplicate_key_audit", "quarantine_bad_results", "late_delivery_audit", "upper_case_driver_ranges",
        "lap_time_summary", "fastest_laps", "pit_stop_summary", "qualifying_pace_gap", "lap_time_anomalies",
        "teammate_battles", "team_reliability", "driver_lap_pace", "pit_stop_delta"]
CONFLICTS = ["upsert_lap_corrections", "merge_driver_updates", "record_driver_history"]


@pytest.mark.parametrize("name", RUNS)
def test_job_runs_on_odd_tables(spark, name):
    assert getattr(jobs, name)(spark, data_dir("odd")).count() >= 0


@pytest.mark.parametrize("name", CONFLICTS)
def test_job_rejects_conflicting_source_rows(spark, name):
    with pytest.raises(MergeConflictError):
        getattr(jobs, name)(spark, data_dir("odd")).count()


def test_dedupe_keeps_one_whole_input_row_per_pair(spark):
    folder = data_dir("odd")
    out = jobs.dedupe_results(spark, folder)
    assert out.count() == out.select("raceId", "driverId").distinct().count()
    raw = spark.read.parquet(f"{folder}/results.parquet")
    assert out.subtract(raw).count() == 0
