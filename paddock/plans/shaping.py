"""Pure shaping of raw drop rows into processed-table rows, shared by the load
jobs (which write them) and by the declarative replays (which never write).

Every function takes raw rows that still carry their ``file_date`` and keeps it,
so one plan can shape many drops at once and joins can match each row with the
dimensions of its own drop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions import combine_date_time, concat_strings, load_time
from paddock.sources.datasets import BY_NAME, Dataset


def drop_run_time(at: dt.datetime | str | None = None) -> Column:
    """The run time stamped on rows: a fixed time, or each drop's own date (midnight UTC).

    Stamping a replay with the drop date makes it deterministic: the same drops
    give the same table, which is what a logical batch date is for.
    """
    if at is not None:
        return load_time(at)
    return F.try_to_timestamp(F.concat(F.col("file_date"), F.lit(" 00:00:00 +0000")),
                              F.lit("yyyy-MM-dd HH:mm:ss Z"))


def shape(ds: Dataset | str, raw: DataFrame, data_source: str | Column = "", at=None) -> DataFrame:
    """Raw rows of a dataset (with ``file_date``) to processed rows with lineage columns.

    Renames ids to snake case, derives columns (race timestamp, driver full name),
    drops ``url`` and other unused fields, and appends ``ingestion_date``,
    ``data_source`` and ``file_date``.
    """
    ds = BY_NAME[ds] if isinstance(ds, str) else ds
    df = raw
    if ds.name == "races":
        df = df.withColumn("date_transform", combine_date_time("date", "time"))
    if ds.name == "drivers":
        df = df.withColumn("name", concat_strings(F.col("name.forename"), F.col("name.surname")))
    df = df.withColumnsRenamed(ds.renames)
    source = data_source if isinstance(data_source, Column) else F.lit(data_source)
    return df.select(
        *ds.output,
        load_time(at).alias("ingestion_date"),
        source.cast("string").alias("data_source"),
        F.col("file_date").cast("string").alias("file_date"),
    )


def dedupe_by_race_driver(raw_results: DataFrame, keys=("raceId", "driverId"), order_first: str = "resultId") -> DataFrame:
    """One whole row per (drop, race, driver), NULL keys grouping together.

    Keeps the row with the lowest ``resultId`` (then the smallest whole row), so
    the choice is deterministic. Runs as a hash-partitioned aggregate with a
    map-side partial step, so repeated rows shrink before the shuffle.
    """
    cols = [c for c in raw_results.columns]
    rest = [c for c in cols if c not in (order_first,)]
    picked = F.min(F.struct(F.col(order_first), *[F.col(c) for c in rest])).alias("_row")
    group = ["file_date", *keys] if "file_date" in cols else list(keys)
    out = raw_results.groupBy(*[F.col(k) for k in group]).agg(picked)
    return out.select(*[F.col(f"_row.{c}").alias(c) for c in cols])
