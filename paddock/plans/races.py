"""Reports that follow single races: summaries, the title race, streaks, stints between pit stops, and missing lap records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.ordered import with_rank, with_running_max
from paddock.plans.laps import LAP_KEY, lap_partitions
from paddock.plans.marts import latest_per_key


def points_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's points so far in a season after each race, beside the most that anyone has by then.

    Resent results replace earlier ones. A driver with several rows in a race scores the best of them.
    """
    scored = latest_per_key(results, ["resultId", "raceId"]).where("raceId IS NOT NULL AND driverId IS NOT NULL") \
        .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")) \
        .agg(F.coalesce(F.max("points").cast("double"), F.lit(0.0)).alias("points"))
    calendar = races.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "date").distinct()
    so_far = Window.partitionBy("race_year", "driver_id").orderBy("date", "race_id")
    totals = scored.join(calendar, "race_id").withColumn("total_points", F.sum("points").over(so_far))
    return with_running_max(totals, "best_total", "total_points", [F.col("date"), F.col("race_id")], ["race_year"]).select(
        "race_year", "race_id", "driver_id", "points", "total_points", "best_total")


def _newness() -> Column:
    """The largest of one lap's rows has the smallest time of its latest drop, negated."""
    return F.struct("file_date", F.when(F.col("file_date").isNotNull(), -F.col("milliseconds").cast("long")).alias("minus_ms"))


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Laps, median time and drift of the times for each stint of a driver in a race.

    A pit lap ends its stint. Pace counts neither pit laps nor a stint's first lap. The drift is
    the slope of a straight line through the times, in milliseconds a lap.

    Laps and stops are partitioned by race together, and a lap meets its stop by grouping, so each row is moved once.
    """
    stint_key = ["race_id", "driver_id", "stint"]
    laps = lap_times.select(*LAP_KEY, _newness().alias("latest"), F.lit(True).alias("timed"))
    stops = latest_per_key(pit_stops, ["raceId", "driverId", "stop"]).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", F.lit(1).alias("pit"))
    # Without a whole key, a lap and a stop don't belong together.
    whole = F.col("race_id").isNotNull() & F.col("driver_id").isNotNull() & F.col("lap").isNotNull()
    events = laps.unionByName(stops, allowMissingColumns=True).withColumn("alone", F.when(~whole, F.col("timed").isNotNull())) \
        .repartition(lap_partitions(lap_times), "race_id").groupBy(*LAP_KEY, "alone") \
        .agg((-F.max("latest")["minus_ms"]).cast("int").alias("ms"), F.max("timed").alias("timed"), F.max("pit").alias("pit"))
    before = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("stint", (1 + F.coalesce(F.sum("pit").over(before), F.lit(0))).cast("int")).where("timed")
    events = events.withColumn("first", F.min("lap").over(Window.partitionBy(*stint_key)))
    clean = F.col("ms").isNotNull() & F.col("pit").isNull() & (F.col("lap") > F.col("first"))
    ms = F.when(clean, F.col("ms").cast("double"))
    return events.groupBy(*stint_key).agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count(F.lit(1)).alias("laps"), F.count(ms).alias("clean_laps"),
        F.median(ms).alias("median_ms"), F.regr_slope(ms, F.when(clean, F.col("lap").cast("double"))).alias("drift_ms"))


def reconcile_race_laps(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Drivers whose lap records in a race don't match the laps that their result says they completed.

    Either side may lack the driver. A gap in the lap numbers is a mismatch too.
    """
    completed = latest_per_key(results, ["resultId", "raceId"]).where("raceId IS NOT NULL AND driverId IS NOT NULL") \
        .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(F.max("laps").alias("result_laps"))
    timed = lap_times.select("race_id", "driver_id", "lap").distinct().groupBy("race_id", "driver_id").agg(
        F.count("lap").alias("timed_laps"), F.max("lap").alias("last_lap"))
    both = completed.join(timed, ["race_id", "driver_id"], "full").withColumn("timed_laps", F.coalesce("timed_laps", F.lit(0)))
    differs = (F.coalesce("result_laps", F.lit(0)) != F.col("timed_laps")) | (F.coalesce("last_lap", F.lit(0)) != F.col("timed_laps"))
    return both.where(differs).select("race_id", "driver_id", "result_laps", "timed_laps", "last_lap")


def race_reports(results: DataFrame, qualifying: DataFrame, lap_times: DataFrame, pit_stops: DataFrame, races: DataFrame) -> DataFrame:
    """One row per race with results: winners, poles, starters, finishers, fastest lap and number of pit stops.

    Resent rows replace earlier ones. Name and season are those of the latest calendar that has the race.
    Each table is reduced to a row per race before it is joined.
    """
    race_id, driver = F.col("raceId").alias("race_id"), F.col("driverId")
    first = F.array_sort(F.collect_set(F.when(F.col("position") == 1, driver)))
    run = latest_per_key(results, ["resultId", "raceId"]).where("raceId IS NOT NULL").groupBy(race_id).agg(
        F.count_distinct(driver).alias("starters"), F.count_distinct(F.when(F.col("position").isNotNull(), driver)).alias("finishers"), first.alias("winners"))
    poles = latest_per_key(qualifying, ["qualifyId", "raceId"]).groupBy(race_id).agg(first.alias("poles"))
    latest = lap_times.repartition(lap_partitions(lap_times), "race_id").groupBy(*LAP_KEY).agg(F.max(_newness())["minus_ms"].alias("minus_ms"))
    fastest = latest.groupBy("race_id").agg((-F.max("minus_ms")).cast("int").alias("fastest_lap_ms"))
    stops = latest_per_key(pit_stops, ["raceId", "driverId", "stop"]).groupBy(race_id).agg(F.count_distinct("driverId", "lap").alias("pit_stops"))
    calendar = races.groupBy(race_id).agg(F.max_by(F.struct("year", "name"), "file_date").alias("race"))
    for part in (calendar, poles, fastest, stops):
        run = run.join(part, "race_id", "left")
    return run.select("race_id", F.col("race.year").alias("race_year"), F.col("race.name").alias("race_name"), "starters", "finishers", "winners",
                      F.coalesce("poles", F.array().cast("array<long>")).alias("poles"), "fastest_lap_ms", F.coalesce("pit_stops", F.lit(0)).alias("pit_stops"))


STREAKS = {"win": "position = 1", "podium": "position BETWEEN 1 AND 3", "points": "points > 0", "finish": "position IS NOT NULL"}


def longest_streaks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's longest run of own races with a win, a podium, points or a finish; the earliest of equal ones.

    Races that the driver didn't enter don't end a streak. With several rows in a race, the best one counts.
    A career is numbered and searched for breaks in ranges, so a driver with very many races takes several tasks.
    """
    entered = latest_per_key(results, ["resultId", "raceId"]).where("raceId IS NOT NULL AND driverId IS NOT NULL") \
        .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")) \
        .agg(*(F.coalesce(F.bool_or(F.expr(counts)), F.lit(False)).alias(kind) for kind, counts in STREAKS.items()))
    dated = entered.join(races.select(F.col("raceId").alias("race_id"), "date").distinct(), "race_id")
    career = with_rank(dated, "number", [F.col("date"), F.col("race_id")], ["driver_id"])
    kinds = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("counts")) for kind in STREAKS)))
    each = career.select("driver_id", "race_id", "number", kinds.alias("k")).select("driver_id", "race_id", "number", "k.*") \
        .withColumn("break", F.when(~F.col("counts"), F.col("number")))
    since = with_running_max(each, "last_break", "break", [F.col("number")], ["driver_id", "kind"])
    streaks = since.where("counts").groupBy("driver_id", "kind", "last_break").agg(
        F.count(F.lit(1)).alias("length"), (-F.min("number")).alias("earlier"),
        F.min_by("race_id", "number").alias("first_race_id"), F.max_by("race_id", "number").alias("last_race_id"))
    longest = F.max(F.struct("length", "earlier", "first_race_id", "last_race_id")).alias("s")
    return streaks.groupBy("driver_id", "kind").agg(longest).select("driver_id", "kind", "s.length", "s.first_race_id", "s.last_race_id")
