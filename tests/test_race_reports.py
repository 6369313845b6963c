"""Reports on single races, ordered operators and snapshot changes, on small rows made up here."""

import random
from paddock.operators.snapshots import snapshot_changes
from paddock.plans import races


def test_snapshot_changes(spark):
    rows = [(1, "a", None, None, "d1"), (2, "b", 1.5, ("x", None), "d1"), (3, "c", 2.0, (None, None), "d1"), (3, "c", 2.0, (None, None), "d1"),
            (1, "A", None, None, "d2"), (3, "c", 2.0, None, "d2"), (4, "n", None, None, "d2"),
            (1, "A", 1.0, ("x", "y"), "d3"), (2, "b", 1.5, ("x", None), "d3"), (3, "c", 2.0, None, "d3"), (4, "n", None, None, "d3")]
    df = spark.createDataFrame(rows, "key long, text string, number double, name struct<first: string, last: string>, file_date string")
    assert sorted(tuple(r) for r in snapshot_changes(df, "key").collect()) == [
        (1, "d2", "changed", ["text"]), (1, "d3", "changed", ["name", "number"]), (2, "d2", "removed", []), (2, "d3", "added", []), (4, "d2", "added", [])]


def test_stints_between_stops(spark):
    laps = [(1, 1, lap, 1000 + 10 * lap, "d1") for lap in range(1, 8)] + [(1, 1, 3, 9999, "d0"), (1, 2, 1, None, "d1")]
    stops = [(1, 1, "1", 3, "d1"), (1, 1, "2", 6, "d1"), (1, 1, "2", 5, "d2")]  # the second stop is resent
    got = races.stint_pace(spark.createDataFrame(laps, "race_id long, driver_id long, lap int, milliseconds int, file_date string"),
                           spark.createDataFrame(stops, "raceId long, driverId long, stop string, lap int, file_date string"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 1, 1, 1, 3, 3, 1, 1020.0, None), (1, 1, 2, 4, 5, 2, 0, None, None), (1, 1, 3, 6, 7, 2, 1, 1070.0, None), (1, 2, 1, 1, 1, 1, 0, None, None)]


def test_longest_streaks(spark):
    places = {1: [1, 1, None, 1, 2, 3, 4], 2: [2, None, 1, None, 1, None, 1]}  # by driver, one for each race in order of date
    rows = [(race * 10 + driver, race, driver, place, 8.0 if place == 2 else 0.0, "d1") for driver, them in places.items() for race, place in zip((5, 3, 4, 1, 2, 8, 9), them)]
    rows += [(51, 5, 1, None, 0.0, "d0"), rows[0], (None, 4, 2, None, None, "d1"), (None, None, 2, 1, 1.0, "d1"), (7, 77, 2, 1, 1.0, "d1"), (8, 5, 3, None, None, "d1")]
    results = spark.createDataFrame(rows, "resultId long, raceId long, driverId long, position int, points double, file_date string")
    calendar = spark.createDataFrame([(race, f"2000-01-0{day}") for day, race in enumerate((5, 3, 4, 1, 2, 8, 9), 1)] + [(5, "2000-01-01")], "raceId long, date string")
    assert sorted(tuple(r) for r in races.longest_streaks(results, calendar).collect()) == [
        (1, "finish", 4, 1, 9), (1, "podium", 3, 1, 8), (1, "points", 1, 2, 2), (1, "win", 2, 5, 3),
        (2, "finish", 1, 5, 5), (2, "podium", 1, 5, 5), (2, "points", 1, 5, 5), (2, "win", 1, 4, 4)]
