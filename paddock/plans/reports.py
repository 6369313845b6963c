"""Reports over the derived tables: dominance, ranks, trends and season views.

Dominance measures are computed over scored finishes (calculated_race_results):
``total_races`` counts scored top-ten finishes (for teams, each car's finish),
``total_points`` sums the era-neutral scores and ``avg_points`` is their mean.
Groups are names compared exactly, so namesakes merge and a renamed driver splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.ordered import with_rank

DRIVER_ERAS = ((2011, 2020), (2001, 2010))
# The earlier team era ends in 2011 and overlaps the next one; both keep 2011.
TEAM_ERAS = ((2011, 2020), (2001, 2011))


def dominance(scored: DataFrame, name_col: str, min_races: int) -> DataFrame:
    """Count, sum and mean of calculated points per name, keeping groups of at least ``min_races`` rows."""
    return (
        scored.groupBy(name_col)
        .agg(
            F.count(F.lit(1)).alias("total_races"),
            F.sum("calculated_points").cast("long").alias("total_points"),
            F.avg("calculated_points").alias("avg_points"),
        )
        .where(F.col("total_races") >= min_races)
    )


def dominant_drivers(scored: DataFrame, min_races: int = 50) -> DataFrame:
    """All-time measures per driver_name, best mean first."""
    return dominance(scored, "driver_name", min_races).orderBy(F.desc("avg_points"))


def dominant_teams(scored: DataFrame, min_races: int = 100) -> DataFrame:
    """All-time measures per team_name, best mean first."""
    return dominance(scored, "team_name", min_races).orderBy(F.desc("avg_points"))


def dominance_by_era(scored: DataFrame, name_col: str, eras, min_races: int) -> DataFrame:
    """Dominance within each era (both ends included); the threshold applies inside the era.

    The eras are a fixed, tiny list: each row is tagged with the eras it falls in
    (a season in two overlapping eras counts in both) and one aggregate covers all.
    """
    tags = F.array(*[
        F.when(F.col("race_year").between(lo, hi), F.struct(F.lit(lo).alias("era_start"), F.lit(hi).alias("era_end")))
        for lo, hi in eras
    ])
    tagged = scored.withColumn("_era", F.explode(F.filter(tags, lambda x: x.isNotNull())))
    out = (
        tagged.groupBy(F.col("_era.era_start").alias("era_start"), F.col("_era.era_end").alias("era_end"), name_col)
        .agg(
            F.count(F.lit(1)).alias("total_races"),
            F.sum("calculated_points").cast("long").alias("total_points"),
            F.avg("calculated_points").alias("avg_points"),
        )
        .where(F.col("total_races") >= min_races)
    )
    return out.orderBy(F.desc("era_start"), F.desc("avg_points"))


def dominant_drivers_by_era(scored: DataFrame, eras=DRIVER_ERAS, min_races: int = 50) -> DataFrame:
    return dominance_by_era(scored, "driver_name", eras, min_races)


def dominant_teams_by_era(scored: DataFrame, eras=TEAM_ERAS, min_races: int = 100) -> DataFrame:
    return dominance_by_era(scored, "team_name", eras, min_races)


def dominance_rank(scored: DataFrame, name_col: str, min_races: int, rank_col: str) -> DataFrame:
    """Dominance plus the rank of the unrounded mean among the kept groups (ties share, gaps follow)."""
    d = dominance(scored, name_col, min_races)
    return with_rank(d, rank_col, [F.desc("avg_points")]).orderBy(F.desc("avg_points"))


def driver_dominance_rank(scored: DataFrame, min_races: int = 50) -> DataFrame:
    return dominance_rank(scored, "driver_name", min_races, "driver_rank")


def team_dominance_rank(scored: DataFrame, min_races: int = 100) -> DataFrame:
    return dominance_rank(scored, "team_name", min_races, "team_rank")


def trend(scored: DataFrame, name_col: str, ranked: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Yearly measures for names ranked at most ``k`` (ties may choose more), no yearly threshold."""
    chosen = ranked.where((F.col(rank_col) <= k) & F.col(name_col).isNotNull()).select(name_col)
    return (
        scored.join(chosen, name_col, "left_semi")
        .groupBy("race_year", name_col)
        .agg(
            F.count(F.lit(1)).alias("total_races"),
            F.sum("calculated_points").cast("long").alias("total_points"),
            F.avg("calculated_points").alias("avg_points"),
        )
        .orderBy("race_year", F.desc("avg_points"))
    )


def top_driver_trend(scored: DataFrame, k: int = 10, min_races: int = 50) -> DataFrame:
    ranked = dominance_rank(scored, "driver_name", min_races, "driver_rank")
    return trend(scored, "driver_name", ranked, "driver_rank", k)


def top_team_trend(scored: DataFrame, k: int = 5, min_races: int = 100) -> DataFrame:
    ranked = dominance_rank(scored, "team_name", min_races, "team_rank")
    return trend(scored, "team_name", ranked, "team_rank", k)


def race_classification(race_results_df: DataFrame, year: int, race_name: str) -> DataFrame:
    """One race's classification, most points first (NULL points last)."""
    return (
        race_results_df.where((F.col("race_year") == year) & (F.col("race_name") == race_name))
        .select("race_name", "driver_name", "driver_nationality", "team", "grid", "position", "points",
                "race_time", "race_id")
        .orderBy(F.desc_nulls_last("points"))
    )


def season_table(driver_standings_df: DataFrame, year: int) -> DataFrame:
    """One season's driver standings by rank; a filter on the partition column when stored."""
    return driver_standings_df.where(F.col("race_year") == year).orderBy("rank")


def season_leaders(driver_standings_df: DataFrame, constructor_standings_df: DataFrame) -> DataFrame:
    """Every standings row ranked first, of both kinds, ties included."""
    d = driver_standings_df.where(F.col("rank") == 1).select(
        F.lit("driver").alias("kind"), "race_year", F.col("driver_name").alias("name"), "team",
        "total_points", "wins")
    t = constructor_standings_df.where(F.col("rank") == 1).select(
        F.lit("team").alias("kind"), "race_year", F.col("team").alias("name"), "team",
        "total_points", "wins")
    return d.unionByName(t)


def driver_career_summary(race_results_df: DataFrame) -> DataFrame:
    """Career totals per driver name: starts, wins, podiums, points, best finish, seasons."""
    return race_results_df.groupBy("driver_name").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.sum("points").cast("double").alias("total_points"),
        F.min("position").alias("best_position"),
        F.count_distinct("race_year").alias("seasons"),
    )


def grid_to_finish(race_results_df: DataFrame) -> DataFrame:
    """Mean and best places gained from grid to finish per driver; pit-lane starts (grid 0) excluded."""
    used = race_results_df.where(F.col("position").isNotNull() & (F.col("grid") >= 1))
    gain = F.col("grid") - F.col("position")
    return used.groupBy("driver_name").agg(
        F.count(F.lit(1)).alias("finishes"),
        F.avg(gain).cast("double").alias("mean_gain"),
        F.max(gain).alias("best_gain"),
    )


def team_changes_in_season(race_results_df: DataFrame) -> DataFrame:
    """Drivers with two or more distinct teams in a season, the teams sorted, and their race count."""
    rr = race_results_df.where(F.col("driver_name").isNotNull())
    agg = rr.groupBy("race_year", "driver_name").agg(
        F.array_sort(F.collect_set("team")).alias("teams"),
        F.count(F.lit(1)).alias("races"),
    )
    return agg.where(F.size("teams") >= 2).select("race_year", "driver_name", "teams", "races")


def orphan_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                   constructors: DataFrame) -> DataFrame:
    """Results that the race_results joins drop, with which of race, circuit, driver, team is missing.

    Left joins against the distinct dimension keys; a NULL id never matches and
    a missing race makes its circuit missing too. Repeated result rows repeat.
    """
    rk = races.select("race_id", "circuit_id").distinct()
    ck = circuits.select(F.col("circuit_id").alias("_cid")).distinct().withColumn("_has_c", F.lit(True))
    dk = drivers.select(F.col("driver_id").alias("_did")).distinct().withColumn("_has_d", F.lit(True))
    tk = constructors.select(F.col("constructor_id").alias("_tid")).distinct().withColumn("_has_t", F.lit(True))
    race_c = rk.join(F.broadcast(ck), rk.circuit_id == ck._cid, "left") \
        .select(F.col("race_id").alias("_rid"), F.coalesce("_has_c", F.lit(False)).alias("_has_c"))
    race_c = race_c.groupBy("_rid").agg(F.bool_or("_has_c").alias("_has_c")).withColumn("_has_r", F.lit(True))
    r = results.select("result_id", "race_id", "driver_id", "constructor_id")
    j = (
        r.join(race_c, r.race_id == race_c._rid, "left")
        .join(dk, r.driver_id == dk._did, "left")
        .join(F.broadcast(tk), r.constructor_id == tk._tid, "left")
    )
    missing = F.filter(F.array(
        F.when(F.col("_has_r").isNull(), F.lit("race")),
        F.when(~F.coalesce(F.col("_has_c"), F.lit(False)), F.lit("circuit")),
        F.when(F.col("_has_d").isNull(), F.lit("driver")),
        F.when(F.col("_has_t").isNull(), F.lit("constructor")),
    ), lambda x: x.isNotNull())
    return j.select("result_id", "race_id", "driver_id", "constructor_id", missing.alias("missing")) \
        .where(F.size("missing") > 0)


def teammate_battles(race_results_df: DataFrame) -> DataFrame:
    """Per season, team and driver: races shared with a teammate and races finished ahead of all of them.

    The comparison is a rank within (race, team) - a handful of cars - so no
    pairs are formed; a non-finisher counts as behind any classified teammate.
    """
    rr = race_results_df.where(F.col("driver_name").isNotNull() & F.col("team").isNotNull())
    car = Window.partitionBy("race_id", "team")
    j = rr.withColumn("_cars", F.count(F.lit(1)).over(car)) \
        .withColumn("_pos", F.coalesce(F.col("position"), F.lit(1 << 30))) \
        .withColumn("_rank", F.rank().over(car.orderBy("_pos"))) \
        .withColumn("_ties", F.count(F.lit(1)).over(car.orderBy("_pos").rangeBetween(0, 0)))
    shared = j.where(F.col("_cars") >= 2)
    return shared.groupBy("race_year", "team", "driver_name").agg(
        F.count(F.lit(1)).alias("shared_races"),
        F.count_if((F.col("_rank") == 1) & (F.col("_ties") == 1) & F.col("position").isNotNull())
        .alias("ahead_of_teammates"),
    )


def team_reliability(race_results_df: DataFrame) -> DataFrame:
    """Per season and team: cars started, cars classified and the share classified."""
    return race_results_df.groupBy("race_year", "team").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count("position").alias("classified"),
    ).withColumn("finish_rate", F.col("classified") / F.col("starts"))
