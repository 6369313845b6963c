"""Physical plans: pushed filters, pruned scans, broadcast lookups, no Python evaluation, few shuffles."""

import re

import pytest

from paddock import jobs
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    """The text ``explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", ["race_results", "calculated_race_results", "driver_standings", "dominant_drivers",
                                  "lap_time_summary", "fastest_laps", "approx_lap_time_quantiles"])
def test_no_python_evaluation_in_hot_paths(spark, name):
    p = plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_drop_filter_reaches_the_scan_and_columns_are_pruned(spark):
    text = formatted(jobs.race_results(spark, data_dir("sf0.01")))
    assert "LessThanOrEqual(file_date,2021-04-18)" in text
    circuits_schema = re.findall(r"ReadSchema: (struct<circuitId[^\n]*)", text)
    assert circuits_schema and all("url" not in s for s in circuits_schema)


def test_fixed_size_lookups_are_broadcast(spark):
    p = plan(jobs.race_results(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in p


def test_lap_summary_shuffles_once(spark):
    p = formatted(jobs.lap_time_summary(spark, data_dir("sf0.01")))
    assert len(re.findall(r"^\(\d+\) Exchange", p, re.M)) == 1


@pytest.mark.parametrize("name", ["lap_time_anomalies", "stint_pace"])
def test_laps_are_only_shuffled_by_race(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    df.collect()
    p = plan(df)
    assert re.search(r"hashpartitioning\(race_id#\w+, \d+\)", p) and not re.search(r"hashpartitioning\(race_id#\w+, driver_id", p)


def test_per_circuit_measures_use_partial_aggregation(spark):
    p = plan(jobs.approx_lap_time_quantiles(spark, data_dir("sf0.01")))
    assert "Window" not in p.split("percentile_approx")[0] or "ObjectHashAggregate" in p
    assert "partial_percentile_approx" in p
