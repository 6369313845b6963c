"""The landed raw data: every drop of every dataset as one Parquet table with a
``file_date`` column naming the drop a row arrived in.

This is the form the raw zone takes once its files are landed in columnar
storage; jobs that replay the drops declaratively read it, and the load jobs
read the dated CSV/JSON drops themselves (see :mod:`paddock.sources.raw`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "circuits", "races", "constructors", "drivers", "results",
    "pit_stops", "lap_times", "qualifying", "driver_updates",
)


@dataclass
class Landed:
    """Lazily read landed tables below one folder (``<folder>/<name>.parquet``)."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def drop(self, name: str, file_date: str) -> DataFrame:
        """One drop of one dataset, without the ``file_date`` column."""
        df = self.table(name)
        return df.where(df.file_date == file_date).drop("file_date")

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)


def landed(spark: SparkSession, folder: str) -> Landed:
    return Landed(spark, folder)
