"""Reading and writing stored tables: Parquet folders, optionally registered in the catalog.

Paths are the source of truth; catalog entries are conveniences over them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written table (a commit marker or any data file)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads a stored Parquet table by location; a schema pins partition column types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_overwrite(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replaces a table whole; with a partition column, one folder per value."""
    w = df
    if partition_by:
        # One task per partition value keeps one file per folder.
        w = df.repartition(partition_by)
    writer = w.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_path(df: DataFrame, path: str, mode: str = "error") -> None:
    """Writes files with no catalog entry: ``overwrite`` replaces, ``error`` refuses an existing path."""
    if mode not in ("overwrite", "error", "errorifexists"):
        raise ValueError(f"unsupported mode {mode!r}")
    df.write.mode(mode).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replaces only the partitions present in ``df``; other partition folders keep their files.

    Uses a by-path write in dynamic partition-overwrite mode. A NULL partition
    value is stored in Spark's default-partition folder and replaced like any other.
    """
    (
        df.repartition(partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by).parquet(path)
    )


def staging_path(base: str, table: str) -> str:
    """A fresh hidden staging folder for one write of ``table`` below ``base``."""
    return f"{base.rstrip('/')}/_staging/{table}/{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder this run created itself (staging), never a caller's path."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def move_own_folder(spark: SparkSession, stage: str, path: str) -> None:
    """Makes a table that this run staged the new table at ``path``, without writing its rows again."""
    jvm = spark._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(stage), jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{stage} can't become {path}")


def write_external_table(spark: SparkSession, df: DataFrame, name: str, path: str) -> DataFrame:
    """Writes to a chosen location and registers it; the files outlive ``DROP TABLE``."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return spark.table(name)


def table_over_location(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> DataFrame:
    """Declares a table over already written Parquet files, schema taken from the files.

    Partition folders written before the declaration are discovered.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def create_table_as_select(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Materialises a query as a managed table, decoupled from its sources."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return spark.table(name)


def declare_table(spark: SparkSession, name: str, schema: T.StructType, path: str,
                  partition_by: str | None = None) -> None:
    """Declares an empty typed Parquet table at ``path`` if it does not exist yet."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts} LOCATION '{path}'")


def insert_select(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Appends rows by position to a declared table, duplicates kept."""
    df.write.insertInto(name, overwrite=False)


def unique_name(prefix: str) -> str:
    """A catalog-safe unique table name."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
