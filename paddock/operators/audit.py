"""Data-quality and load-monitoring operators: duplicates, quarantine, late rows, counts.

All are single aggregates or joins against small key sets; none brings rows to
the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, keys, order_first: str | None = None) -> DataFrame:
    """One whole row per key (NULLs equal), keeping the smallest row by ``order_first`` then the rest.

    A grouped ``min`` over a struct of the row: the choice is deterministic and
    the aggregate combines map-side before the shuffle.
    """
    keys = list(keys)
    cols = df.columns
    first = [order_first] if order_first else []
    ordered = first + [c for c in cols if c not in first]
    out = df.groupBy(*keys).agg(F.min(F.struct(*ordered)).alias("_row"))
    return out.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def duplicate_key_audit(df: DataFrame, keys, drop_col: str = "file_date") -> DataFrame:
    """Keys occurring in more than one row, with the row count and how many drops sent them."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(drop_col).alias("drops"))
        .where(F.col("row_count") > 1)
    )


def partition_profile(df: DataFrame, col: str) -> DataFrame:
    """Rows per partition value, highest value first."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("row_count")).orderBy(F.desc(col))


def row_counts_by_drop(tables: dict[str, DataFrame], drop_col: str = "file_date") -> DataFrame:
    """Rows per (table, drop) for load monitoring; a table without rows in a drop has no row for it."""
    parts = [
        df.groupBy(F.col(drop_col).alias("file_date")).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name.lower()).alias("table_name"), "file_date", "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


QUARANTINE_REASONS = ("null_key", "unknown_race", "unknown_driver", "unknown_team")


def quarantine_results(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Result rows that cannot be loaded or joined, each with the first check it fails.

    Checks in order: a NULL resultId, raceId or driverId; a raceId with no race;
    a driverId with no driver; a NULL or unknown constructorId. The dimension
    sides are distinct key lists (teams are a fixed-size table and broadcast).
    """
    rk = races.select(F.col("raceId").alias("_rk")).distinct().withColumn("_race", F.lit(True))
    dk = drivers.select(F.col("driverId").alias("_dk")).distinct().withColumn("_driver", F.lit(True))
    ck = constructors.select(F.col("constructorId").alias("_ck")).distinct().withColumn("_team", F.lit(True))
    j = (
        results.join(rk, results.raceId == rk._rk, "left")
        .join(dk, results.driverId == dk._dk, "left")
        .join(F.broadcast(ck), results.constructorId == ck._ck, "left")
    )
    reason = (
        F.when(F.col("resultId").isNull() | F.col("raceId").isNull() | F.col("driverId").isNull(), "null_key")
        .when(F.col("_race").isNull(), "unknown_race")
        .when(F.col("_driver").isNull(), "unknown_driver")
        .when(F.col("_team").isNull(), "unknown_team")
    )
    return j.select("resultId", "raceId", "driverId", "constructorId", "file_date", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def clean_results(results: DataFrame, quarantined: DataFrame) -> DataFrame:
    """The result rows that pass every quarantine check: the ones a load may take.

    Quarantined rows carry their identifying columns, so the clean rows are an
    anti join on the whole identity; NULL-keyed rows never pass the checks.
    """
    keys = ["resultId", "raceId", "driverId", "constructorId", "file_date"]
    bad = quarantined.select(*keys).distinct()
    cond = [results[k].eqNullSafe(bad[k]) for k in keys]
    joined = cond[0]
    for c in cond[1:]:
        joined = joined & c
    return results.join(bad, joined, "left_anti")


def reason_counts(quarantined: DataFrame) -> dict[str, int]:
    """Quarantined rows per reason (one small row per reason)."""
    return {r.reason: r["count"] for r in quarantined.groupBy("reason").count().collect()}


def late_rows(facts: dict[str, DataFrame], races: DataFrame, drops, race_key: dict[str, str]) -> DataFrame:
    """Fact rows that arrived in a later drop than the first drop on or after their race's date.

    ``drops`` is the ordered list of drop dates (a handful of values), so each
    race's due drop is a CASE expression; the race table is reduced to one row
    per race before the join.
    """
    due = None
    for d in sorted(drops):
        cond = F.col("date") <= F.to_date(F.lit(d))
        due = F.when(cond, F.lit(d)) if due is None else due.when(cond, F.lit(d))
    race_due = races.groupBy(F.col("raceId").alias("_rid")).agg(F.min("date").alias("date")) \
        .select("_rid", due.alias("_due"))
    parts = []
    for name, df in facts.items():
        k = race_key[name]
        j = df.select(F.col(k).alias("_k"), "file_date").join(race_due, F.col("_k") == F.col("_rid"), "inner")
        parts.append(
            j.where(F.col("_due").isNotNull() & (F.col("file_date") > F.col("_due")))
            .groupBy("file_date").agg(F.count(F.lit(1)).alias("late_rows"))
            .select(F.lit(name).alias("table_name"), "file_date", "late_rows")
        )
    return reduce(DataFrame.unionByName, parts)
