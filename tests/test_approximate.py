"""Approximate aggregates stay within their stated error against exact answers."""

import math

from paddock import jobs
from tests.compare import duck
from tests.conftest import data_dir


def test_distinct_drivers_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.race_year: r.approx_drivers for r in jobs.approx_distinct_drivers_by_season(spark, folder).collect()}
    exact = dict(duck(folder).sql(
        "SELECT r.year, count(DISTINCT l.driver_id) FROM lap_times l "
        "JOIN (SELECT DISTINCT raceId, year FROM races) r ON r.raceId = l.race_id GROUP BY r.year").fetchall())
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def test_lap_time_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    laps = con.sql("""
        WITH l AS (
          SELECT race_id, driver_id, lap,
                 arg_max(struct_pack(milliseconds), (file_date, milliseconds IS NOT NULL,
                         coalesce(milliseconds, 0), position IS NOT NULL, coalesce(position, 0),
                         time IS NOT NULL, coalesce(time, ''))).milliseconds AS ms
          FROM lap_times GROUP BY ALL)
        SELECT c.circuitId, list(l.ms ORDER BY l.ms) FROM l
        JOIN (SELECT DISTINCT raceId, circuitId FROM races) c ON c.raceId = l.race_id
        WHERE l.ms IS NOT NULL GROUP BY c.circuitId""").fetchall()
    sorted_laps = dict(laps)
    for r in jobs.approx_lap_time_quantiles(spark, folder).collect():
        values = sorted_laps[r.circuitId]
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50_ms), (0.9, r.p90_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
