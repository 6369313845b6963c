"""Row-level changes as pure functions from an old table to a new one.

Parquet tables cannot be changed in place, so each operator returns the new
contents and the caller stores them (see :mod:`paddock.operators.store`).
Keys compare with ``=``: a NULL key part never matches, so such rows are never
updated and are inserted again whenever they are sent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions import all_of


class MergeConflictError(RuntimeError):
    """Several source rows would change the same target row."""


def check_one_source_row_per_target(target: DataFrame, source: DataFrame, keys, what: str = "upsert") -> None:
    """Fails when two source rows share a key that exists in the target.

    One aggregate over the source keys and a semi join to the target keys; only
    the first offending key (if any) comes back to the driver.
    """
    repeated = (
        source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        .join(target.select(*keys).distinct(), list(keys), "left_semi")
    )
    hit = repeated.limit(1).collect()
    if hit:
        raise MergeConflictError(f"{what}: several source rows match one target row, key {hit[0].asDict()}")


def check_distinct_rows_per_key(source: DataFrame, keys, what: str = "merge") -> None:
    """Fails when a non-NULL key holds two different rows (identical copies are fine).

    Whole rows are only compared for keys that repeat.
    """
    keyed = source.where(all_of([F.col(k).isNotNull() for k in keys]))
    repeated = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*keys)
    if repeated.isEmpty():
        return
    d = keyed.join(repeated, list(keys), "left_semi").distinct()
    hit = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").limit(1).collect()
    if hit:
        raise MergeConflictError(f"{what}: different source rows for one key {hit[0].asDict()}")


def upsert_all(target: DataFrame, source: DataFrame, keys, check: bool = True) -> DataFrame:
    """Replaces matched target rows whole, inserts the rest of the source, keeps other target rows.

    ``target LEFT ANTI source UNION ALL source``: every source row is kept,
    repeats included. Two source rows matching one target row is an error.
    """
    keys = list(keys)
    if check:
        check_one_source_row_per_target(target, source, keys)
    kept = target.join(source.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert_columns(target: DataFrame, source: DataFrame, keys, on_match: Mapping[str, Column],
                   on_insert: Mapping[str, Column], check: bool = True) -> DataFrame:
    """A merge that updates listed columns of matched rows and inserts the unmatched source rows.

    ``on_match`` maps target columns to expressions over ``src.*`` and ``tgt.*``
    columns; unlisted columns keep the target value. ``on_insert`` maps target
    columns to expressions over ``src.*``; unlisted ones are NULL. Identical
    source rows count once; two different source rows for one key fail.
    """
    keys = list(keys)
    src = source.distinct()
    if check:
        check_distinct_rows_per_key(src, keys)
    t = target.select(*[F.col(c).alias(f"tgt.{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    s = src.select(*[F.col(c).alias(f"src.{c}") for c in src.columns], F.lit(True).alias("_in_s"))
    cond = all_of([t[f"`tgt.{k}`"] == s[f"`src.{k}`"] for k in keys])
    j = t.join(s, cond, "full_outer")
    matched = F.col("_in_t").isNotNull() & F.col("_in_s").isNotNull()
    only_src = F.col("_in_t").isNull()
    out = []
    for c in target.columns:
        tgt = F.col(f"`tgt.{c}`")
        upd = on_match.get(c, tgt)
        ins = on_insert.get(c, F.lit(None))
        out.append(F.when(only_src, ins).when(matched, upd).otherwise(tgt).cast(target.schema[c].dataType).alias(c))
    return j.select(*out)


def src(c: str) -> Column:
    """A source column inside :func:`upsert_columns` expressions."""
    return F.col(f"`src.{c}`")


def tgt(c: str) -> Column:
    """A target column inside :func:`upsert_columns` expressions."""
    return F.col(f"`tgt.{c}`")


def insert_missing(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Adds only the source rows whose key occurs nowhere in the target; target rows stay as they are."""
    keys = list(keys)
    new = source.join(target.select(*keys).distinct(), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Sets columns from expressions on the old row where ``predicate`` is true; other rows unchanged."""
    p = F.coalesce(predicate, F.lit(False))
    return df.withColumns({
        c: F.when(p, e.cast(df.schema[c].dataType)).otherwise(F.col(c)) for c, e in assignments.items()
    })


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Removes rows where ``predicate`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def replace_partition_rows(target: DataFrame, source: DataFrame, partition_col: str) -> DataFrame:
    """Target rows of partitions the source does not mention, plus every source row.

    A NULL partition value is one partition like any other (null-safe match).
    The source's partition values are at most one per partition, so the anti
    join's build side stays small.
    """
    parts = source.select(partition_col).distinct()
    kept = target.join(parts, target[partition_col].eqNullSafe(parts[partition_col]), "left_anti")
    return kept.unionByName(source.select(*target.columns))
