"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.session import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder that all executors share, and read back.

    Later steps start from the files: a lost executor costs no recomputation, nothing upstream runs
    twice, and the planner knows the table's real size when it chooses between join strategies.
    """
    spark = df.sparkSession
    folder = work_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
