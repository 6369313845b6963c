"""Driver ratings from who finished ahead of whom.

Head-to-head rank is a link-analysis (PageRank-style) score over the graph in
which every race adds an edge from each worse-placed driver name to each
better-placed one. The edges are never materialised: within a race, the mass a
name receives is a sum over the names finishing behind it, i.e. a suffix sum
over the race's finishing order, and a name's out-weight is the number of names
ahead of it. Each iteration is therefore one window over races (groups the size
of a race) and one aggregate by name - linear in the number of results rather
than quadratic in the field size.

Joint ratings fit one number per driver to every duel at once: Newton's method, whose steps are
solved by conjugate gradients. Duels are summed up to one row per pair of drivers who met. Each pass
over them is two joins with the drivers' current values and one aggregate by driver; only totals over
all drivers reach the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.marts import latest_per_key
from paddock.session import saved


def finishing_orders(race_results_df: DataFrame) -> DataFrame:
    """One row per (race, name) with the name's best position in that race.

    Rows with a NULL position or name are left out. A name entered twice in a
    race is one node there; an edge counts races, not car pairs.
    """
    rr = race_results_df.where(F.col("position").isNotNull() & F.col("driver_name").isNotNull())
    return rr.groupBy("race_id", "driver_name").agg(F.min("position").alias("position"))


def head_to_head_rank(race_results_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
                      max_iterations: int = 1000) -> DataFrame:
    """Stationary link-analysis score per driver name and its rank (ties share, gaps follow).

    ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v) / W(u) + sum_{W(u)=0} r(u) / N)``,
    iterated from the uniform vector until the L1 change is below ``tolerance``.
    The finishing orders are hash-partitioned by race once and checkpointed, so
    each iteration's window runs without a shuffle when the rank vector (one row
    per name) is small enough for the planner to broadcast. The rank vector is
    checkpointed every iteration: the lineage stays one step long and a lost
    executor recomputes one step. Scores that don't settle are an error.
    """
    spark = race_results_df.sparkSession
    by_race = Window.partitionBy("race_id").orderBy("position")
    ahead = F.count(F.lit(1)).over(by_race.rangeBetween(Window.unboundedPreceding, -1))
    orders = finishing_orders(race_results_df).repartition("race_id").withColumn("ahead", ahead).checkpoint()
    rank_df = orders.groupBy("driver_name").agg(F.sum("ahead").cast("double").alias("W")).checkpoint()
    n = rank_df.count()
    if n == 0:
        return spark.createDataFrame([], "driver_name string, score double, rank int")
    rank_df = rank_df.withColumn("r", F.lit(1.0 / n)).checkpoint()
    dangling = rank_df.where(F.col("W") == 0).agg(F.coalesce(F.sum("r"), F.lit(0.0))).first()[0]
    behind = by_race.rangeBetween(1, Window.unboundedFollowing)
    for _ in range(max_iterations):
        share = rank_df.select("driver_name", F.when(F.col("W") > 0, F.col("r") / F.col("W")).alias("x"))
        received = (
            orders.join(share, "driver_name")
            .withColumn("inflow", F.coalesce(F.sum("x").over(behind), F.lit(0.0)))
            .groupBy("driver_name").agg(F.sum("inflow").alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = (
            rank_df.join(received, "driver_name", "left")
            .select("driver_name", "W", F.col("r").alias("old"),
                    (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("r"))
            .checkpoint()
        )
        change, dangling = new.agg(
            F.sum(F.abs(F.col("r") - F.col("old"))),
            F.coalesce(F.sum(F.when(F.col("W") == 0, F.col("r"))), F.lit(0.0)),
        ).first()
        rank_df = new.select("driver_name", "W", "r")
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"scores still change by {change} after {max_iterations} iterations")
    w = Window.orderBy(F.desc("score"))
    return rank_df.select("driver_name", F.col("r").alias("score")).withColumn("rank", F.rank().over(w))


MEAN_RATING = 1500.0
# Rating points for each unit of log-odds: 400 points make a driver ten times as likely to win a duel.
POINTS = 400 / math.log(10)


def duels(finishes: DataFrame) -> DataFrame:
    """(winner, loser, n): how often one driver finished ahead of another; ``finishes`` has one row per race and driver.

    Pairs are made within a race only, whose field has a few dozen cars at most, and added up before they are shuffled.
    """
    ahead = finishes.select("race_id", F.col("driver_id").alias("winner"), F.col("position").alias("_ahead"))
    behind = finishes.select("race_id", F.col("driver_id").alias("loser"), F.col("position").alias("_behind"))
    met = ahead.join(behind, "race_id").where("_ahead < _behind")
    return met.groupBy("winner", "loser").agg(F.count(F.lit(1)).cast("double").alias("n"))


def _with_duels(state: DataFrame, met: DataFrame) -> DataFrame:
    """Adds what each driver's duels add up to at the skills ``x``.

    ``surplus``: duels won less those expected; ``curvature``: how fast that falls as the driver's skill
    rises; ``response``: how much it falls if all skills move along ``p``.
    """
    side = lambda name: state.select(F.col("driver_id").alias(name), F.col("x").alias(f"{name}_x"), F.col("p").alias(f"{name}_p"))
    upset = 1 / (1 + F.exp(F.col("winner_x") - F.col("loser_x")))
    both = met.join(side("winner"), "winner").join(side("loser"), "loser").withColumn("upset", upset) \
        .withColumn("c", F.col("n") * F.col("upset") * (1 - F.col("upset"))) \
        .withColumn("s", F.col("n") * F.col("upset")).withColumn("h", F.col("c") * (F.col("winner_p") - F.col("loser_p")))
    seen = F.explode(F.array(F.struct(F.col("winner").alias("driver_id"), "s", "c", "h"),
                             F.struct(F.col("loser").alias("driver_id"), (-F.col("s")).alias("s"), "c", (-F.col("h")).alias("h"))))
    sums = both.select(seen.alias("d")).groupBy("d.driver_id").agg(
        F.sum("d.s").alias("surplus"), F.sum("d.c").alias("curvature"), F.sum("d.h").alias("response"))
    return state.join(sums, "driver_id", "left").na.fill(0.0, ["surplus", "curvature", "response"])


def _newton_step(state: DataFrame, met: DataFrame, size: float, accuracy: float = 0.03) -> DataFrame:
    """Adds ``u``, the change of all skills that would bring every ``g`` to zero if duels responded linearly.

    ``size`` is the sum of g * g / d. The system is solved until that sum has shrunk by ``accuracy`` squared.
    """
    state = state.select("driver_id", "x", "g", "d", F.lit(0.0).alias("u"), F.col("g").alias("r"), (F.col("g") / F.col("d")).alias("p"))
    left, enough = size, size * accuracy**2
    while left > enough:
        state = _with_duels(state, met).withColumn("h", F.col("p") + F.col("response")).drop("surplus", "curvature", "response")
        state = saved(state, "ratings")
        ph, rh, hh = state.agg(F.sum(F.col("p") * F.col("h")), F.sum(F.col("r") * F.col("h") / F.col("d")), F.sum(F.col("h") ** 2 / F.col("d"))).first()
        along = left / ph
        before, left = left, max(left - 2 * along * rh + along**2 * hh, 0.0)
        rest = F.col("r") - along * F.col("h")
        state = state.select("driver_id", "x", "g", "d", (F.col("u") + along * F.col("p")).alias("u"), rest.alias("r"),
                             (rest / F.col("d") + left / before * F.col("p")).alias("p"))
    return state


def joint_driver_ratings(results: DataFrame, tolerance: float = 0.1, max_steps: int = 50) -> DataFrame:
    """One rating per driver from all duels of all races together, whatever their order.

    A driver rated 400 points above another is expected to win ten of eleven duels. Ratings are those at
    which each driver's won duels exceed the expected ones by the driver's distance from 1500, in units of
    log-odds; this pull towards the mean gives even unbeaten drivers a finite rating, and makes the solution unique.
    Resent results replace earlier ones; equal positions are no duel; drivers without a position have no rating.

    Every rating is within ``tolerance`` points of the exact one: no driver's skill is further from the
    solution than the largest imbalance ``g`` of any driver, because each one's own pull outweighs
    what it passes on to others by exactly one. Ratings that don't get there are an error.
    """
    placed = latest_per_key(results, ["resultId", "raceId"]).where("raceId IS NOT NULL AND driverId IS NOT NULL AND position IS NOT NULL")
    finishes = saved(placed.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.min("position").alias("position")), "finishes")
    met = saved(duels(finishes), "duels")
    drivers = finishes.groupBy("driver_id").agg(F.count(F.lit(1)).alias("races"))
    state, origin, step, best = drivers.select("driver_id", F.lit(0.0).alias("x"), F.lit(0.0).alias("p")), None, 1.0, math.inf
    for _ in range(max_steps):
        state = _with_duels(state, met).select("driver_id", "x", (F.col("surplus") - F.col("x")).alias("g"), (1 + F.col("curvature")).alias("d"))
        state = saved(state, "ratings")
        worst, total, size = state.agg(F.max(F.abs("g")), F.sum(F.col("g") ** 2), F.sum(F.col("g") ** 2 / F.col("d"))).first()
        if worst is None or worst * POINTS <= tolerance:
            return state.join(drivers, "driver_id").select("driver_id", (MEAN_RATING + POINTS * F.col("x")).alias("rating"), "races")
        if total < best:
            origin, step, best = _newton_step(state, met, size).select("driver_id", "x", "u"), 1.0, total
        else:  # too far: go half the way from where the step began
            step /= 2
        state = origin.select("driver_id", (F.col("x") + step * F.col("u")).alias("x"), F.lit(0.0).alias("p"))
    raise RuntimeError(f"ratings are still up to {worst * POINTS} points off after {max_steps} steps")
