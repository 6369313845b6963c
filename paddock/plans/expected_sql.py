"""Reference SQL (DuckDB dialect) for the derived tables and reports.

Each constant states, over the landed tables registered as views under their
own names (circuits, races, constructors, drivers, results, ...), what a job
returns. The tests run them in DuckDB and compare with the Spark jobs; they are
an independent statement of the semantics, not the way the jobs compute.

Differences between the engines handled here: FLOAT to INT truncates in Spark
(``trunc`` here), DuckDB's ``concat`` skips NULLs (``||`` here), and DuckDB's
``rank()`` and ``sum(int)`` are wider types (cast here). Run stamps are each
drop's date at midnight UTC.
"""

# Each drop's results as its load stores them: one row per (drop, race, driver),
# the lowest resultId (then the smallest whole row) surviving.
RESULT_BATCHES_SQL = """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       number, grid, position, positionText AS position_text, positionOrder AS position_order, points,
       laps, time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, file_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY file_date, raceId, driverId
      ORDER BY resultId NULLS FIRST, constructorId NULLS FIRST, number NULLS FIRST, grid NULLS FIRST,
               position NULLS FIRST, positionText NULLS FIRST, positionOrder NULLS FIRST, points NULLS FIRST,
               laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST, fastestLap NULLS FIRST,
               rank NULLS FIRST, fastestLapTime NULLS FIRST, fastestLapSpeed NULLS FIRST, statusId NULLS FIRST) AS rn
  FROM results
) WHERE rn = 1
"""

# The processed results table after every drop: per non-NULL (result_id, race_id),
# the rows of the latest drop; rows with a NULL key part all stay.
PROCESSED_RESULTS_SQL = f"""
SELECT * EXCLUDE (latest) FROM (
  SELECT *, max(file_date) OVER (PARTITION BY result_id, race_id) AS latest FROM ({RESULT_BATCHES_SQL})
) WHERE result_id IS NULL OR race_id IS NULL OR file_date = latest
"""

_RACE_TS = (
    "try_strptime(strftime(ra.date, '%Y-%m-%d') || ' ' || ra.time, '%Y-%m-%d %H:%M:%S')"
)

RACE_RESULT_BATCHES_SQL = f"""
SELECT DISTINCT r.file_date, ra.year AS race_year, ra.name AS race_name, {_RACE_TS} AS date_transform,
       c.location AS circuit_location, d.name.forename || ' ' || d.name.surname AS driver_name,
       d.number AS driver_number, d.nationality AS driver_nationality, co.name AS team, r.grid,
       r.fastest_lap, r.time AS race_time, r.points, r.position,
       CAST(r.file_date AS TIMESTAMP) AS created_date, r.race_id
FROM ({RESULT_BATCHES_SQL}) r
JOIN races ra ON ra.raceId = r.race_id AND ra.file_date = r.file_date
JOIN circuits c ON c.circuitId = ra.circuitId AND c.file_date = r.file_date
JOIN drivers d ON d.driverId = r.driver_id AND d.file_date = r.file_date
JOIN constructors co ON co.constructorId = r.constructor_id AND co.file_date = r.file_date
"""

RACE_RESULTS_SQL = f"""
SELECT file_date, race_year, race_name, date_transform, circuit_location, driver_name, driver_number,
       driver_nationality, team, grid, fastest_lap, race_time, points, position, created_date, race_id
FROM (
  SELECT *, max(file_date) OVER (PARTITION BY driver_name, race_id) AS latest FROM ({RACE_RESULT_BATCHES_SQL})
) WHERE driver_name IS NULL OR file_date = latest
"""

SCORED_BATCHES_SQL = f"""
SELECT DISTINCT r.file_date, ra.year AS race_year, co.name AS team_name, r.driver_id,
       d.name.forename || ' ' || d.name.surname AS driver_name, r.race_id, r.position,
       CAST(trunc(r.points) AS INTEGER) AS points, 11 - r.position AS calculated_points
FROM ({RESULT_BATCHES_SQL}) r
JOIN drivers d ON d.driverId = r.driver_id AND d.file_date = r.file_date
JOIN constructors co ON co.constructorId = r.constructor_id AND co.file_date = r.file_date
JOIN races ra ON ra.raceId = r.race_id AND ra.file_date = r.file_date
WHERE r.position <= 10
"""

CALCULATED_RACE_RESULTS_SQL = f"""
SELECT f.race_year, f.team_name, driver_id, f.driver_name, race_id, l.position, l.points, l.calculated_points,
       created_date, updated_date
FROM (
  SELECT driver_id, race_id,
         arg_min(struct_pack(race_year, team_name, driver_name), file_date) AS f,
         arg_max(struct_pack(position, points, calculated_points), file_date) AS l,
         CAST(min(file_date) AS TIMESTAMP) AS created_date,
         CASE WHEN count(*) > 1 THEN CAST(max(file_date) AS TIMESTAMP) END AS updated_date
  FROM ({SCORED_BATCHES_SQL})
  GROUP BY driver_id, race_id
)
"""

DRIVER_STANDINGS_SQL = f"""
SELECT race_year, driver_name, driver_nationality, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM (
  SELECT race_year, driver_name, driver_nationality, team, CAST(sum(points) AS DOUBLE) AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM ({RACE_RESULTS_SQL}) GROUP BY ALL
)
"""

CONSTRUCTOR_STANDINGS_SQL = f"""
SELECT race_year, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM (
  SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points, count(*) FILTER (WHERE position = 1) AS wins
  FROM ({RACE_RESULTS_SQL}) GROUP BY ALL
)
"""


def _dominance(name: str, min_races: int, where: str = "TRUE") -> str:
    return f"""
SELECT {name}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM ({CALCULATED_RACE_RESULTS_SQL}) WHERE {where}
GROUP BY {name} HAVING count(*) >= {min_races}
"""


DOMINANT_DRIVERS_SQL = _dominance("driver_name", 50) + " ORDER BY avg_points DESC"
DOMINANT_TEAMS_SQL = _dominance("team_name", 100) + " ORDER BY avg_points DESC"

DOMINANT_DRIVERS_BY_ERA_SQL = f"""
SELECT 2011 AS era_start, 2020 AS era_end, * FROM ({_dominance('driver_name', 50, 'race_year BETWEEN 2011 AND 2020')})
UNION ALL
SELECT 2001, 2010, * FROM ({_dominance('driver_name', 50, 'race_year BETWEEN 2001 AND 2010')})
"""

DOMINANT_TEAMS_BY_ERA_SQL = f"""
SELECT 2011 AS era_start, 2020 AS era_end, * FROM ({_dominance('team_name', 100, 'race_year BETWEEN 2011 AND 2020')})
UNION ALL
SELECT 2001, 2011, * FROM ({_dominance('team_name', 100, 'race_year BETWEEN 2001 AND 2011')})
"""

DRIVER_DOMINANCE_RANK_SQL = f"""
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS driver_rank
FROM ({_dominance('driver_name', 50)}) ORDER BY avg_points DESC
"""

TEAM_DOMINANCE_RANK_SQL = f"""
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS team_rank
FROM ({_dominance('team_name', 100)}) ORDER BY avg_points DESC
"""

TOP_DRIVER_TREND_SQL = f"""
SELECT race_year, driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM ({CALCULATED_RACE_RESULTS_SQL})
WHERE driver_name IN (SELECT driver_name FROM ({DRIVER_DOMINANCE_RANK_SQL}) WHERE driver_rank <= 10)
GROUP BY race_year, driver_name ORDER BY race_year, avg_points DESC
"""

TOP_TEAM_TREND_SQL = f"""
SELECT race_year, team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM ({CALCULATED_RACE_RESULTS_SQL})
WHERE team_name IN (SELECT team_name FROM ({TEAM_DOMINANCE_RANK_SQL}) WHERE team_rank <= 5)
GROUP BY race_year, team_name ORDER BY race_year, avg_points DESC
"""

SEASON_LEADERS_SQL = f"""
SELECT 'driver' AS kind, race_year, driver_name AS name, team, total_points, wins
FROM ({DRIVER_STANDINGS_SQL}) WHERE rank = 1
UNION ALL
SELECT 'team', race_year, team, team, total_points, wins FROM ({CONSTRUCTOR_STANDINGS_SQL}) WHERE rank = 1
"""

DRIVER_CAREER_SUMMARY_SQL = f"""
SELECT driver_name, count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums, CAST(sum(points) AS DOUBLE) AS total_points,
       min(position) AS best_position, count(DISTINCT race_year) AS seasons
FROM ({RACE_RESULTS_SQL}) GROUP BY driver_name
"""

GRID_TO_FINISH_SQL = f"""
SELECT driver_name, count(*) AS finishes, avg(grid - position) AS mean_gain, max(grid - position) AS best_gain
FROM ({RACE_RESULTS_SQL}) WHERE position IS NOT NULL AND grid >= 1 GROUP BY driver_name
"""

TEAM_CHANGES_IN_SEASON_SQL = f"""
SELECT race_year, driver_name, list_sort(list_distinct(list(team))) AS teams, count(*) AS races
FROM ({RACE_RESULTS_SQL}) WHERE driver_name IS NOT NULL
GROUP BY race_year, driver_name HAVING count(DISTINCT team) >= 2
"""

AFFECTED_SEASONS_SQL = f"""
WITH results AS (SELECT * FROM main.results WHERE file_date <= '2021-03-28')
SELECT * FROM ({RACE_RESULTS_SQL}) rr
WHERE race_year IN (SELECT race_year FROM ({RACE_RESULTS_SQL}) WHERE file_date = '2021-03-28')
"""

REBUILD_RACE_RESULTS_SQL = f"""
SELECT DISTINCT r.file_date, ra.year AS race_year, ra.name AS race_name, {_RACE_TS} AS date_transform,
       c.location AS circuit_location, d.name.forename || ' ' || d.name.surname AS driver_name,
       d.number AS driver_number, d.nationality AS driver_nationality, co.name AS team, r.grid,
       r.fastest_lap, r.time AS race_time, r.points, r.position,
       TIMESTAMP '2021-04-18 00:00:00' AS created_date, r.race_id
FROM ({PROCESSED_RESULTS_SQL}) r
JOIN (SELECT * FROM races WHERE file_date = '2021-04-18') ra ON ra.raceId = r.race_id
JOIN (SELECT * FROM circuits WHERE file_date = '2021-04-18') c ON c.circuitId = ra.circuitId
JOIN (SELECT * FROM drivers WHERE file_date = '2021-04-18') d ON d.driverId = r.driver_id
JOIN (SELECT * FROM constructors WHERE file_date = '2021-04-18') co ON co.constructorId = r.constructor_id
"""

# ---------------------------------------------------------------- corrections and feeds

_LAP_COLS = "race_id, driver_id, lap, position, time, milliseconds, file_date"

UPSERT_LAP_CORRECTIONS_SQL = f"""
SELECT {_LAP_COLS} FROM lap_times t
WHERE file_date = '2021-03-21' AND NOT EXISTS (
  SELECT 1 FROM lap_times s WHERE s.file_date = '2021-04-18'
    AND s.race_id = t.race_id AND s.driver_id = t.driver_id AND s.lap = t.lap)
UNION ALL
SELECT {_LAP_COLS} FROM lap_times WHERE file_date = '2021-04-18'
"""

INSERT_MISSING_DRIVERS_SQL = """
SELECT * FROM drivers WHERE file_date = '2021-03-21'
UNION ALL
SELECT * FROM drivers s WHERE file_date = '2021-04-18'
  AND driverId NOT IN (SELECT driverId FROM drivers WHERE file_date = '2021-03-21')
"""

UPDATE_POINTS_WHERE_SQL = """
SELECT resultId, raceId, driverId, position,
       CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points
FROM results WHERE file_date = '2021-03-21'
"""

DELETE_RESULTS_WHERE_SQL = """
SELECT resultId, raceId, driverId, position, points FROM results
WHERE file_date = '2021-03-21' AND NOT coalesce(position > 10, FALSE) AND NOT coalesce(points = 0, FALSE)
"""

REPLACE_RACE_PARTITIONS_SQL = """
SELECT * FROM results t WHERE file_date < '2021-04-18' AND NOT EXISTS (
  SELECT 1 FROM results s WHERE s.file_date = '2021-04-18' AND s.raceId IS NOT DISTINCT FROM t.raceId)
UNION ALL
SELECT * FROM results WHERE file_date = '2021-04-18'
"""

APPEND_DRIVER_ROWS_SQL = """
SELECT driverId, dob, name.forename AS forename, name.surname AS surname, file_date FROM driver_updates
"""


def _merged_drivers(through: str) -> str:
    return f"""
WITH days AS (
  SELECT DISTINCT driverId, dob, name.forename AS forename, name.surname AS surname, file_date
  FROM driver_updates WHERE file_date <= '{through}'
)
SELECT driverId, l.dob, l.forename, l.surname, createdDate, updatedDate FROM (
  SELECT driverId, arg_max(struct_pack(dob, forename, surname), file_date) AS l,
         CAST(min(file_date) AS DATE) AS createdDate,
         CASE WHEN count(*) > 1 THEN CAST(max(file_date) AS DATE) END AS updatedDate
  FROM days WHERE driverId IS NOT NULL GROUP BY driverId
)
UNION ALL
SELECT driverId, dob, forename, surname, CAST(file_date AS DATE), NULL FROM days WHERE driverId IS NULL
"""


MERGE_DRIVER_UPDATES_SQL = _merged_drivers("2021-04-18")
TABLE_AS_OF_VERSION_SQL = _merged_drivers("2021-03-28")
TABLE_AS_OF_TIME_SQL = TABLE_AS_OF_VERSION_SQL
RESTORE_DELETED_DRIVERS_SQL = MERGE_DRIVER_UPDATES_SQL

DEDUPE_RESULTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY raceId, driverId
      ORDER BY resultId NULLS FIRST, raceId NULLS FIRST, driverId NULLS FIRST, constructorId NULLS FIRST,
               number NULLS FIRST, grid NULLS FIRST, position NULLS FIRST, positionText NULLS FIRST,
               positionOrder NULLS FIRST, points NULLS FIRST, laps NULLS FIRST, time NULLS FIRST,
               milliseconds NULLS FIRST, fastestLap NULLS FIRST, rank NULLS FIRST, fastestLapTime NULLS FIRST,
               fastestLapSpeed NULLS FIRST, statusId NULLS FIRST, file_date NULLS FIRST) AS rn
  FROM results WHERE file_date = '2021-04-18'
) WHERE rn = 1
"""

DUPLICATE_KEY_AUDIT_SQL = """
SELECT raceId, driverId, count(*) AS row_count, count(DISTINCT file_date) AS drops
FROM results GROUP BY raceId, driverId HAVING count(*) > 1
"""

QUARANTINE_BAD_RESULTS_SQL = """
SELECT resultId, raceId, driverId, constructorId, file_date, reason FROM (
  SELECT r.*, CASE
      WHEN r.resultId IS NULL OR r.raceId IS NULL OR r.driverId IS NULL THEN 'null_key'
      WHEN r.raceId NOT IN (SELECT raceId FROM races WHERE file_date = '2021-04-18') THEN 'unknown_race'
      WHEN r.driverId NOT IN (SELECT driverId FROM drivers WHERE file_date = '2021-04-18') THEN 'unknown_driver'
      WHEN r.constructorId IS NULL
        OR r.constructorId NOT IN (SELECT constructorId FROM constructors WHERE file_date = '2021-04-18')
        THEN 'unknown_team'
    END AS reason
  FROM results r WHERE r.file_date = '2021-04-18'
) WHERE reason IS NOT NULL
"""

PARTITION_PROFILE_SQL = """
SELECT race_id, count(*) AS row_count FROM lap_times GROUP BY race_id ORDER BY race_id DESC
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, file_date, count(*) AS row_count FROM {t} GROUP BY file_date"
    for t in ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times",
              "qualifying", "driver_updates")
)

_DUE = """
WITH due AS (
  SELECT raceId, CASE WHEN min(date) <= DATE '2021-03-21' THEN '2021-03-21'
                      WHEN min(date) <= DATE '2021-03-28' THEN '2021-03-28'
                      WHEN min(date) <= DATE '2021-04-18' THEN '2021-04-18' END AS due
  FROM races GROUP BY raceId
)
"""

LATE_DELIVERY_AUDIT_SQL = _DUE + " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, f.file_date, count(*) AS late_rows
        FROM {t} f JOIN due d ON d.raceId = f.{k}
        WHERE d.due IS NOT NULL AND f.file_date > d.due GROUP BY f.file_date"""
    for t, k in (("results", "raceId"), ("lap_times", "race_id"), ("pit_stops", "raceId"), ("qualifying", "raceId"))
)

WRITE_RESULTS_TO_PATH_SQL = "SELECT * FROM results WHERE file_date = '2021-04-18'"
PUBLISH_EXTERNAL_TABLE_SQL = RACE_RESULTS_SQL
SEASON_SNAPSHOT_TABLE_SQL = f"SELECT * FROM ({RACE_RESULTS_SQL}) WHERE race_year = 2020"
SEASON_TABLE_SQL = f"SELECT * FROM ({DRIVER_STANDINGS_SQL}) WHERE race_year = 2020 ORDER BY rank"

ORPHAN_RESULTS_SQL = f"""
WITH r AS (SELECT * FROM ({PROCESSED_RESULTS_SQL}) WHERE file_date = '2021-04-18'),
ra AS (SELECT DISTINCT raceId, circuitId FROM races WHERE file_date = '2021-04-18'),
c AS (SELECT DISTINCT circuitId FROM circuits WHERE file_date = '2021-04-18'),
flags AS (
  SELECT r.result_id, r.race_id, r.driver_id, r.constructor_id,
         r.race_id NOT IN (SELECT raceId FROM ra) OR r.race_id IS NULL AS no_race,
         coalesce((SELECT bool_or(ra.circuitId IN (SELECT circuitId FROM c)) FROM ra WHERE ra.raceId = r.race_id),
                  FALSE) = FALSE AS no_circuit,
         r.driver_id IS NULL OR r.driver_id NOT IN (
             SELECT driverId FROM drivers WHERE file_date = '2021-04-18') AS no_driver,
         r.constructor_id IS NULL OR r.constructor_id NOT IN (
             SELECT constructorId FROM constructors WHERE file_date = '2021-04-18') AS no_team
  FROM r
)
SELECT result_id, race_id, driver_id, constructor_id,
       list_filter([CASE WHEN no_race THEN 'race' END, CASE WHEN no_circuit THEN 'circuit' END,
                    CASE WHEN no_driver THEN 'driver' END, CASE WHEN no_team THEN 'constructor' END],
                   lambda x: x IS NOT NULL) AS missing
FROM flags WHERE no_race OR no_circuit OR no_driver OR no_team
"""

# ---------------------------------------------------------------- lap, pit stop and qualifying analytics

# The latest drop's row per lap key; among differing rows of that drop the largest,
# with NULL ordered below any value as in the job.
_LAP_ORDER = ("(file_date, milliseconds IS NOT NULL, coalesce(milliseconds, 0), position IS NOT NULL, "
              "coalesce(position, 0), time IS NOT NULL, coalesce(time, ''))")
LATEST_LAPS_SQL = f"""
SELECT race_id, driver_id, lap, r.position, r.time, r.milliseconds FROM (
  SELECT race_id, driver_id, lap, arg_max(struct_pack(position, time, milliseconds), {_LAP_ORDER}) AS r
  FROM lap_times GROUP BY race_id, driver_id, lap
)
"""

LAP_TIME_SUMMARY_SQL = f"""
SELECT race_id, driver_id, count(*) AS laps, min(milliseconds) AS best_ms,
       min(lap) FILTER (WHERE milliseconds = best) AS best_lap, avg(milliseconds) AS mean_ms,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM (SELECT *, min(milliseconds) OVER (PARTITION BY race_id, driver_id) AS best FROM ({LATEST_LAPS_SQL}))
GROUP BY race_id, driver_id
"""

FASTEST_LAPS_SQL = f"""
WITH l AS (SELECT race_id, driver_id, lap, milliseconds FROM ({LATEST_LAPS_SQL}) WHERE milliseconds IS NOT NULL),
rc AS (SELECT DISTINCT raceId, circuitId FROM races WHERE file_date = '2021-04-18'),
lc AS (SELECT l.*, rc.circuitId FROM l JOIN rc ON rc.raceId = l.race_id)
SELECT 'race' AS scope, race_id AS scope_id, race_id, driver_id, lap, milliseconds FROM l
WHERE milliseconds = (SELECT min(milliseconds) FROM l l2 WHERE l2.race_id = l.race_id)
UNION ALL
SELECT 'circuit', circuitId, race_id, driver_id, lap, milliseconds FROM lc
WHERE milliseconds = (SELECT min(milliseconds) FROM lc c2 WHERE c2.circuitId = lc.circuitId)
"""

PIT_STOP_SUMMARY_SQL = """
SELECT raceId, driverId, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       max(milliseconds) AS longest_ms,
       min(lap) AS first_lap
FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY raceId, driverId
"""


def _session_ms(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]+:[0-9]{{2}}\\.[0-9]{{3}}') THEN "
            f"CAST(split_part({c}, ':', 1) AS BIGINT) * 60000 "
            f"+ CAST(split_part(split_part({c}, ':', 2), '.', 1) AS BIGINT) * 1000 "
            f"+ CAST(split_part({c}, '.', 2) AS BIGINT) END")


QUALIFYING_PACE_GAP_SQL = f"""
WITH q AS (
  SELECT qualifyId, raceId, driverId,
         CAST(least({_session_ms('q1')}, {_session_ms('q2')}, {_session_ms('q3')}) AS INTEGER) AS best_ms
  FROM (SELECT DISTINCT * FROM qualifying)
)
SELECT qualifyId, raceId, driverId, best_ms,
       CAST(best_ms - min(best_ms) OVER (PARTITION BY raceId) AS INTEGER) AS gap_ms
FROM q WHERE best_ms IS NOT NULL
"""

# ---------------------------------------------------------------- added team reports

TEAM_RELIABILITY_SQL = f"""
SELECT race_year, team, count(*) AS starts, count(position) AS classified,
       count(position) / count(*) AS finish_rate
FROM ({RACE_RESULTS_SQL}) GROUP BY race_year, team
"""

TEAMMATE_BATTLES_SQL = f"""
WITH rr AS (
  SELECT *, coalesce(position, 1073741824) AS p FROM ({RACE_RESULTS_SQL})
  WHERE driver_name IS NOT NULL AND team IS NOT NULL
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY race_id, team) AS cars,
         rank() OVER (PARTITION BY race_id, team ORDER BY p) AS rk,
         count(*) OVER (PARTITION BY race_id, team, p) AS ties
  FROM rr
)
SELECT race_year, team, driver_name, count(*) AS shared_races,
       count(*) FILTER (WHERE rk = 1 AND ties = 1 AND position IS NOT NULL) AS ahead_of_teammates
FROM ranked WHERE cars >= 2 GROUP BY race_year, team, driver_name
"""

# ---------------------------------------------------------------- added lap analyses

_TIMED_LAPS = f"SELECT * FROM ({LATEST_LAPS_SQL}) WHERE milliseconds IS NOT NULL"

DRIVER_LAP_PACE_SQL = f"""
WITH l AS ({_TIMED_LAPS}),
d AS (SELECT race_id, driver_id, count(*) AS laps, median(milliseconds)::DOUBLE AS median_ms FROM l GROUP BY ALL),
r AS (SELECT race_id, median(milliseconds)::DOUBLE AS race_median_ms FROM l GROUP BY ALL)
SELECT d.race_id, d.driver_id, laps, median_ms, race_median_ms, median_ms / race_median_ms AS pace_ratio
FROM d JOIN r USING (race_id)
"""

PIT_STOP_DELTA_SQL = f"""
WITH l AS ({_TIMED_LAPS}),
m AS (SELECT race_id, driver_id, median(milliseconds)::DOUBLE AS median_ms FROM l GROUP BY ALL),
s AS (SELECT DISTINCT raceId AS race_id, driverId AS driver_id, stop, lap FROM pit_stops
      QUALIFY rank() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1)
SELECT s.race_id, s.driver_id, s.stop, s.lap, l.milliseconds AS pit_lap_ms, m.median_ms,
       l.milliseconds - m.median_ms AS time_lost_ms
FROM s JOIN l USING (race_id, driver_id, lap) JOIN m USING (race_id, driver_id)
"""

POINTS_PROGRESSION_SQL = """
WITH latest AS (
  SELECT *, MAX(CASE WHEN resultId IS NOT NULL AND raceId IS NOT NULL THEN file_date END) OVER (PARTITION BY resultId, raceId) AS last
  FROM results),
scored AS (
  SELECT raceId, driverId, COALESCE(MAX(CAST(points AS DOUBLE)), 0) AS points FROM latest
  WHERE (last IS NULL OR file_date = last) AND raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY ALL),
calendar AS (SELECT DISTINCT raceId, year, date FROM races WHERE file_date = '2021-04-18'),
totals AS (
  SELECT year, date, raceId, driverId, points, SUM(points) OVER (PARTITION BY year, driverId ORDER BY date, raceId) AS total
  FROM scored JOIN calendar USING (raceId))
SELECT year AS race_year, raceId AS race_id, driverId AS driver_id, points, total AS total_points,
       MAX(total) OVER (PARTITION BY year ORDER BY date, raceId) AS best_total
FROM totals
"""

STINT_PACE_SQL = """
WITH per_drop AS (SELECT race_id, driver_id, lap, file_date, MIN(milliseconds) AS ms FROM lap_times GROUP BY ALL),
laps AS (SELECT * FROM per_drop QUALIFY file_date = MAX(file_date) OVER (PARTITION BY race_id, driver_id, lap)),
stops AS (
  SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap FROM (
    SELECT *, MAX(CASE WHEN raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL THEN file_date END)
      OVER (PARTITION BY raceId, driverId, stop) AS last FROM pit_stops)
  WHERE last IS NULL OR file_date = last),
numbered AS (
  SELECT l.*, 1 + (SELECT COUNT(*) FROM stops s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap < l.lap) AS stint,
         EXISTS (SELECT 1 FROM stops s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap = l.lap) AS pit
  FROM laps l),
marked AS (
  SELECT *, CASE WHEN NOT pit AND lap > MIN(lap) OVER (PARTITION BY race_id, driver_id, stint) THEN CAST(ms AS DOUBLE) END AS clean FROM numbered)
SELECT race_id, driver_id, CAST(stint AS INTEGER) AS stint, MIN(lap) AS first_lap, MAX(lap) AS last_lap, COUNT(*) AS laps,
       COUNT(clean) AS clean_laps, MEDIAN(clean) AS median_ms,
       CASE WHEN COUNT(clean) > 1 THEN REGR_SLOPE(clean, CASE WHEN clean IS NOT NULL THEN lap END) END AS drift_ms
FROM marked GROUP BY race_id, driver_id, stint
"""

RECONCILE_RACE_LAPS_SQL = """
WITH latest AS (
  SELECT *, MAX(CASE WHEN resultId IS NOT NULL AND raceId IS NOT NULL THEN file_date END) OVER (PARTITION BY resultId, raceId) AS last
  FROM results),
completed AS (
  SELECT raceId AS race_id, driverId AS driver_id, MAX(laps) AS result_laps FROM latest
  WHERE (last IS NULL OR file_date = last) AND raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY ALL),
timed AS (SELECT race_id, driver_id, COUNT(DISTINCT lap) AS timed_laps, MAX(lap) AS last_lap FROM lap_times GROUP BY ALL)
SELECT race_id, driver_id, result_laps, COALESCE(timed_laps, 0) AS timed_laps, last_lap
FROM completed FULL JOIN timed USING (race_id, driver_id)
WHERE COALESCE(timed_laps, 0) <> COALESCE(result_laps, 0) OR COALESCE(timed_laps, 0) <> COALESCE(last_lap, 0)
"""

_LATEST_RESULTS = """
SELECT * EXCLUDE (last) FROM (
  SELECT *, MAX(CASE WHEN resultId IS NOT NULL AND raceId IS NOT NULL THEN file_date END) OVER (PARTITION BY resultId, raceId) AS last
  FROM results) WHERE last IS NULL OR file_date = last
"""

RACE_REPORTS_SQL = f"""
WITH r AS ({_LATEST_RESULTS}),
q AS (SELECT * FROM qualifying a WHERE NOT EXISTS (
  SELECT 1 FROM qualifying b WHERE a.qualifyId = b.qualifyId AND a.raceId = b.raceId AND b.file_date > a.file_date)),
p AS (SELECT * FROM pit_stops a WHERE NOT EXISTS (
  SELECT 1 FROM pit_stops b WHERE a.raceId = b.raceId AND a.driverId = b.driverId AND a.stop = b.stop AND b.file_date > a.file_date)),
l AS (SELECT * FROM lap_times QUALIFY file_date = MAX(file_date) OVER (PARTITION BY race_id, driver_id, lap)),
run AS (
  SELECT raceId, COUNT(DISTINCT driverId) AS starters, COUNT(DISTINCT driverId) FILTER (position IS NOT NULL) AS finishers,
         COALESCE(LIST(DISTINCT driverId ORDER BY driverId) FILTER (position = 1 AND driverId IS NOT NULL), []) AS winners
  FROM r WHERE raceId IS NOT NULL GROUP BY raceId),
poles AS (SELECT raceId, LIST(DISTINCT driverId ORDER BY driverId) AS poles FROM q WHERE position = 1 AND driverId IS NOT NULL GROUP BY raceId),
fastest AS (SELECT race_id AS raceId, MIN(milliseconds) AS fastest_lap_ms FROM l GROUP BY race_id),
stops AS (SELECT raceId, COUNT(*) AS pit_stops FROM (SELECT DISTINCT raceId, driverId, lap FROM p) GROUP BY raceId),
calendar AS (SELECT DISTINCT raceId, year, name FROM races QUALIFY file_date = MAX(file_date) OVER (PARTITION BY raceId))
SELECT raceId AS race_id, year AS race_year, name AS race_name, starters, finishers, winners, COALESCE(poles, []) AS poles, fastest_lap_ms,
       COALESCE(pit_stops, 0) AS pit_stops
FROM run LEFT JOIN calendar USING (raceId) LEFT JOIN poles USING (raceId) LEFT JOIN fastest USING (raceId) LEFT JOIN stops USING (raceId)
"""

LONGEST_STREAKS_SQL = f"""
WITH r AS ({_LATEST_RESULTS}),
entered AS (
  SELECT raceId, driverId, MIN(position) AS best, MAX(points) AS points FROM r
  WHERE raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY ALL),
kinds AS (
  SELECT driverId, raceId, date, UNNEST([
    {{'kind': 'win', 'counts': COALESCE(best = 1, FALSE)}}, {{'kind': 'podium', 'counts': COALESCE(best <= 3, FALSE)}},
    {{'kind': 'points', 'counts': COALESCE(points > 0, FALSE)}}, {{'kind': 'finish', 'counts': best IS NOT NULL}}], recursive := TRUE)
  FROM entered JOIN (SELECT DISTINCT raceId, date FROM races WHERE file_date = '2021-04-18') USING (raceId)),
runs AS (
  SELECT *, COUNT(*) FILTER (NOT counts) OVER (PARTITION BY driverId, kind ORDER BY date, raceId) AS breaks FROM kinds),
streaks AS (
  SELECT driverId, kind, COUNT(*) AS length, MIN(date) AS since, ARG_MIN(raceId, (date, raceId)) AS first, ARG_MAX(raceId, (date, raceId)) AS last
  FROM runs WHERE counts GROUP BY driverId, kind, breaks)
SELECT driverId AS driver_id, kind, length, first AS first_race_id, last AS last_race_id FROM streaks
QUALIFY ROW_NUMBER() OVER (PARTITION BY driverId, kind ORDER BY length DESC, since, first) = 1
"""
