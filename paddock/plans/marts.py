"""Derived (presentation) tables: race results, season standings and scored finishes.

Each table is defined by a *batch* function - the rows one drop contributes,
computed from that drop's processed results and the dimensions loaded from the
same drop - and by the upsert rule the incremental job applies when storing a
batch. Because every row keeps its ``file_date``, one plan can build the batches
of many drops at once (each result row joins the dimension rows of its own drop
on ``(id, file_date)``), and the upsert rule becomes a per-key choice of the
latest drop. That gives the *replay* functions here: the table as it stands
after a series of incremental runs, computed in one pass with no writes.
The incremental jobs in :mod:`paddock.plans.pipeline` store the same batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.ordered import with_rank
from paddock.plans.shaping import dedupe_by_race_driver, drop_run_time, shape
from paddock.sources.landed import Landed

RACE_RESULTS_COLUMNS = (
    "file_date", "race_year", "race_name", "date_transform", "circuit_location", "driver_name",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points",
    "position", "created_date", "race_id",
)
DRIVER_STANDINGS_COLUMNS = ("race_year", "driver_name", "driver_nationality", "team", "total_points", "wins", "rank")
CONSTRUCTOR_STANDINGS_COLUMNS = ("race_year", "team", "total_points", "wins", "rank")
CALCULATED_COLUMNS = (
    "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
    "calculated_points", "created_date", "updated_date",
)


def _through(df: DataFrame, through: str | None, only: str | None = None) -> DataFrame:
    if only is not None:
        return df.where(F.col("file_date") == only)
    if through is not None:
        return df.where(F.col("file_date") <= through)
    return df


# ---------------------------------------------------------------- processed inputs


def processed_results_batches(landed: Landed, through: str | None = None, only: str | None = None) -> DataFrame:
    """Each drop's results as its load stores them: one row per (race, driver) of the drop."""
    raw = _through(landed.results, through, only)
    return shape("results", dedupe_by_race_driver(raw))


def processed_results(landed: Landed, through: str | None = None) -> DataFrame:
    """The processed results table after loading every drop up to ``through`` in order.

    Upsert on (result_id, race_id): a key with both parts non-NULL holds the rows
    of the latest drop that sent it; rows with a NULL part never match and stay.
    """
    b = processed_results_batches(landed, through)
    keyed = F.col("result_id").isNotNull() & F.col("race_id").isNotNull()
    latest = F.max("file_date").over(Window.partitionBy("result_id", "race_id"))
    return (
        b.withColumn("_latest", F.when(keyed, latest))
        .where(~keyed | (F.col("file_date") == F.col("_latest")))
        .drop("_latest")
    )


def dimension(landed: Landed, name: str, through: str | None = None, only: str | None = None) -> DataFrame:
    """Processed dimension rows of the selected drops, each keeping its file_date."""
    return shape(name, _through(landed.table(name), through, only))


# ---------------------------------------------------------------- race_results


def widen_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                  constructors: DataFrame, at=None, same_drop: bool = True, distinct: bool = True) -> DataFrame:
    """Joins results to race, circuit, driver and team into the 16 race_results columns.

    Inner joins: orphan and NULL keys drop out, non-finishers stay. With
    ``same_drop`` every join also matches ``file_date``, so each result meets the
    dimensions of its own drop; otherwise the dimensions must hold one drop.
    Identical joined rows count once (``distinct=False`` leaves that to a caller
    that shuffles anyway). Circuits and teams are fixed-size lookup tables and
    are broadcast; races and drivers grow with the data and are left to the
    planner's size checks.
    """
    r = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                       F.col("time").alias("race_time"), "points", "position", "file_date")
    ra = races.select("race_id", "race_year", F.col("name").alias("race_name"), "date_transform",
                      "circuit_id", F.col("file_date").alias("_fd_ra"))
    ci = circuits.select("circuit_id", F.col("location").alias("circuit_location"),
                         F.col("file_date").alias("_fd_ci"))
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"),
                        F.col("number").alias("driver_number"),
                        F.col("nationality").alias("driver_nationality"), F.col("file_date").alias("_fd_dr"))
    co = constructors.select("constructor_id", F.col("name").alias("team"), F.col("file_date").alias("_fd_co"))

    race_circuit = ra.join(F.broadcast(ci), (ra.circuit_id == ci.circuit_id) & (ra._fd_ra == ci._fd_ci), "inner") \
        .drop(ci.circuit_id, "_fd_ci")
    cond_ra = r.race_id == race_circuit.race_id
    if same_drop:
        cond_ra = cond_ra & (r.file_date == race_circuit._fd_ra)
    j = r.join(race_circuit, cond_ra, "inner").drop(race_circuit.race_id)
    cond_dr = j.driver_id == dr.driver_id
    if same_drop:
        cond_dr = cond_dr & (j.file_date == dr._fd_dr)
    j = j.join(dr, cond_dr, "inner").drop(dr.driver_id)
    cond_co = j.constructor_id == co.constructor_id
    if same_drop:
        cond_co = cond_co & (j.file_date == co._fd_co)
    j = j.join(F.broadcast(co), cond_co, "inner").drop(co.constructor_id)
    out = j.select(
        "file_date", "race_year", "race_name", "date_transform", "circuit_location", "driver_name",
        "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points",
        "position", drop_run_time(at).alias("created_date"), "race_id",
    )
    return out.distinct() if distinct else out


def race_results_batches(landed: Landed, through: str | None = None, only: str | None = None, at=None,
                         distinct: bool = True) -> DataFrame:
    """The rows each drop's race_results run upserts, for the selected drops."""
    return widen_results(
        processed_results_batches(landed, through, only),
        dimension(landed, "races", through, only),
        dimension(landed, "circuits", through, only),
        dimension(landed, "drivers", through, only),
        dimension(landed, "constructors", through, only),
        at=at,
        distinct=distinct,
    )


def latest_per_key(df: DataFrame, keys: list[str], order_col: str = "file_date",
                   fail_on_duplicates: str | None = None, distinct: bool = False) -> DataFrame:
    """Rows of the latest ``order_col`` per key; rows with a NULL key part all stay.

    This is the state an upsert-all leaves after applying batches in order.
    With ``fail_on_duplicates`` (a table name for the message), two distinct rows
    for one non-NULL key in the same batch make the query fail, as the upsert
    would; the check rides in the same window (same partitioning, no extra pass).
    With ``distinct``, identical rows count once: the rows are hash-partitioned
    by the key once and both the de-duplication and the window reuse it.
    """
    if distinct:
        df = df.repartition(*keys).distinct()
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    part = Window.partitionBy(*keys)
    out = df.withColumn("_latest", F.when(keyed, F.max(order_col).over(part)))
    if fail_on_duplicates:
        same_batch = F.count(F.lit(1)).over(part.orderBy(order_col).rangeBetween(0, 0))
        message = F.lit(f"{fail_on_duplicates}: several distinct source rows for one key in one batch")
        out = out.withColumn("_same", same_batch) \
            .where(F.when(keyed & (F.col("_same") > 1), F.raise_error(message)).isNull()).drop("_same")
    return out.where(~keyed | (F.col(order_col) == F.col("_latest"))).drop("_latest")


def race_results(landed: Landed, through: str | None = None, at=None, check: bool = True) -> DataFrame:
    """race_results after one run per drop up to ``through``, upserted by (driver_name, race_id)."""
    b = race_results_batches(landed, through, at=at, distinct=False)
    checked = "race_results" if check else None
    return latest_per_key(b, ["driver_name", "race_id"], fail_on_duplicates=checked, distinct=True) \
        .select(*RACE_RESULTS_COLUMNS)


def rebuild_race_results(landed: Landed, through: str, at=None) -> DataFrame:
    """race_results rebuilt from every stored result, with the dimensions of drop ``through``.

    Identical joined rows count once; distinct rows of one driver and race all stay.
    """
    res = processed_results(landed, through)
    return widen_results(
        res,
        dimension(landed, "races", only=through),
        dimension(landed, "circuits", only=through),
        dimension(landed, "drivers", only=through),
        dimension(landed, "constructors", only=through),
        at=at if at is not None else _fixed_drop_time(through),
        same_drop=False,
    ).select(*RACE_RESULTS_COLUMNS)


def _fixed_drop_time(file_date: str) -> str:
    return f"{file_date}T00:00:00+00:00"


def affected_seasons(race_results_df: DataFrame, file_date: str) -> DataFrame:
    """Every race_results row, from any drop, of each season that drop ``file_date`` touched.

    A left-semi join to the drop's distinct seasons: the season list is never
    collected to the driver, and the planner can broadcast it (it holds at most
    one row per season) or prune partitions when the table is partitioned by year.
    """
    seasons = race_results_df.where(F.col("file_date") == file_date).select("race_year").distinct()
    return race_results_df.join(seasons, "race_year", "left_semi").select(*race_results_df.columns)


# ---------------------------------------------------------------- standings


def driver_standings_from(race_results_df: DataFrame) -> DataFrame:
    """Season standings per (race_year, driver_name, driver_nationality, team)."""
    agg = race_results_df.groupBy("race_year", "driver_name", "driver_nationality", "team").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return with_rank(agg, "rank", [F.desc_nulls_last("total_points"), F.desc("wins")], ["race_year"]).select(*DRIVER_STANDINGS_COLUMNS)


def constructor_standings_from(race_results_df: DataFrame) -> DataFrame:
    """Season standings per (race_year, team)."""
    agg = race_results_df.groupBy("race_year", "team").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return with_rank(agg, "rank", [F.desc_nulls_last("total_points"), F.desc("wins")], ["race_year"]).select(*CONSTRUCTOR_STANDINGS_COLUMNS)


def driver_standings(landed: Landed, through: str | None = None) -> DataFrame:
    """Driver standings as stored after the runs up to ``through``.

    Each run recomputes whole every season its drop touched, so the stored
    table equals the standings over race_results as built through that drop.
    """
    return driver_standings_from(race_results(landed, through))


def constructor_standings(landed: Landed, through: str | None = None) -> DataFrame:
    return constructor_standings_from(race_results(landed, through))


# ---------------------------------------------------------------- scored finishes


def scored_finishes(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame,
                    base: int = 11, distinct: bool = True) -> DataFrame:
    """Top-ten finishes scored ``base - position``, joined within each drop.

    ``points`` is truncated toward zero to an integer, as the table declares it.
    Identical rows count once.
    """
    r = results.where(F.col("position") <= 10).select(
        "race_id", "driver_id", "constructor_id", "position", "points", "file_date")
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"), F.col("file_date").alias("_fd_dr"))
    co = constructors.select("constructor_id", F.col("name").alias("team_name"), F.col("file_date").alias("_fd_co"))
    ra = races.select("race_id", "race_year", F.col("file_date").alias("_fd_ra"))
    j = r.join(dr, (r.driver_id == dr.driver_id) & (r.file_date == dr._fd_dr), "inner").drop(dr.driver_id)
    j = j.join(F.broadcast(co), (j.constructor_id == co.constructor_id) & (j.file_date == co._fd_co), "inner") \
        .drop(co.constructor_id)
    j = j.join(ra, (j.race_id == ra.race_id) & (j.file_date == ra._fd_ra), "inner").drop(ra.race_id)
    out = j.select(
        "file_date", "race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
        F.col("points").cast("int").alias("points"),
        (F.lit(base) - F.col("position")).alias("calculated_points"),
    )
    return out.distinct() if distinct else out


def scored_finish_batches(landed: Landed, through: str | None = None, only: str | None = None,
                          distinct: bool = True) -> DataFrame:
    return scored_finishes(
        processed_results_batches(landed, through, only),
        dimension(landed, "races", through, only),
        dimension(landed, "drivers", through, only),
        dimension(landed, "constructors", through, only),
        distinct=distinct,
    )


def calculated_race_results(landed: Landed, through: str | None = None, at=None, check: bool = True) -> DataFrame:
    """calculated_race_results after one merge per drop up to ``through``.

    Per (driver_id, race_id): the first drop that scored the finish supplies
    race_year, names and created_date; the latest supplies position, points and
    calculated_points, and stamps updated_date when it is not the first.
    One aggregate with ``min_by``/``max_by`` (partial aggregation before the
    shuffle) replaces the chain of merges.
    """
    # One hash partitioning by the merge key serves the de-duplication and the aggregate.
    b = scored_finish_batches(landed, through, distinct=False).repartition("driver_id", "race_id").distinct() \
        .withColumn("_run", drop_run_time(at))
    first = F.struct("race_year", "team_name", "driver_name", "_run")
    last = F.struct("position", "points", "calculated_points", "_run")
    agg = b.groupBy("driver_id", "race_id").agg(
        F.min_by(first, "file_date").alias("f"),
        F.max_by(last, "file_date").alias("l"),
        F.count(F.lit(1)).alias("n"),
        F.size(F.collect_set("file_date")).alias("_drops"),
    )
    if check:
        # Batch rows are distinct, so more rows than drops means two different rows in one drop.
        message = F.lit("calculated_race_results: several distinct source rows for one key in one batch")
        agg = agg.where(F.when(F.col("n") != F.col("_drops"), F.raise_error(message)).isNull())
    return agg.select(
        F.col("f.race_year").alias("race_year"), F.col("f.team_name").alias("team_name"), "driver_id",
        F.col("f.driver_name").alias("driver_name"), "race_id",
        F.col("l.position").alias("position"), F.col("l.points").alias("points"),
        F.col("l.calculated_points").alias("calculated_points"),
        F.col("f._run").alias("created_date"),
        F.when(F.col("n") > 1, F.col("l._run")).alias("updated_date"),
    )
