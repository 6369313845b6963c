"""Storing changes in partitioned Parquet tables.

An upsert touches only the partitions that hold the incoming keys: it stages the
incoming rows in a hidden folder, finds those partitions with a join that prunes the
scan while it runs, and overwrites just those partitions by path in dynamic
partition-overwrite mode. That mode writes all new files before it moves the first one
into place, so the rows it replaces can be read while it writes, and each stored row is
written once. No list of partitions passes through the driver. Other partitions keep
their files. The staging folder belongs to the run and is removed at its end.

Re-running an interrupted load is safe: rows the earlier attempt already wrote
carry the same drop date and key, so they are replaced rather than doubled, and
they are not counted as conflicting matches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import all_of
from paddock.operators.changes import MergeConflictError, upsert_all
from paddock.sources.tables import (
    read_table,
    remove_own_folder,
    replace_partitions,
    staging_path,
    table_exists,
    write_overwrite,
)


DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_values(source: DataFrame, partition_by: str) -> list:
    """The distinct partition values a batch has rows for: one per touched partition, never rows."""
    return [r[0] for r in source.select(partition_by).distinct().collect()]


def partition_folder(path: str, partition_by: str, value) -> str:
    """Where a table keeps the rows of one partition value."""
    return f"{path.rstrip('/')}/{partition_by}={DEFAULT_PARTITION if value is None else value}"


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, partition_by: str, values) -> DataFrame:
    """Reads only the given partition folders of a table (the partition column kept).

    Listing a path-based table discovers every partition folder, which grows
    with the table; reading the touched folders directly keeps the cost of an
    upsert proportional to its batch. Folders that do not exist yet are skipped.
    """
    folders = [f for f in (partition_folder(path, partition_by, v) for v in values) if table_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def read_touched(spark: SparkSession, path: str, schema: T.StructType, partition_by: str, touched: DataFrame) -> DataFrame:
    """The rows of a table that lie in the partitions of ``touched`` (partition), NULL included.

    ``touched`` should be a stored table, so that its size is known: while it is small enough to be
    broadcast, its values prune the scan's partitions at run time.
    """
    target = read_table(spark, path, schema)
    at = F.col(partition_by)
    # Spark prunes at run time only for a side that has a filter; this one keeps every number.
    wanted = touched.where(F.col("partition") >= F.lit(-(2**63))).select(F.col("partition").alias("_partition")).distinct()
    found = target.join(wanted, at == F.col("_partition"), "left_semi")
    nulls = touched.where("partition IS NULL").select(F.lit(0).alias("_none")).distinct()
    none = target.where(at.isNull()).withColumn("_none", F.lit(0)).join(nulls, "_none", "left_semi").drop("_none")
    return found.unionByName(none)


_CONFLICT = "upsert: several source rows match one stored row"


def _with_conflict_check(new_rows: DataFrame, earlier: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Appends a branch that fails the write if two source rows share a key already stored.

    Stored rows are only read for it when the source repeats a key.
    """
    complete = all_of([F.col(k).isNotNull() for k in keys])
    repeated = source.where(complete).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*keys)
    if repeated.isEmpty():
        return new_rows
    conflicts = repeated.join(earlier.select(*keys).distinct(), list(keys), "left_semi")
    fail = F.raise_error(F.concat(F.lit(_CONFLICT + ", key "), F.to_json(F.struct(*keys))))
    marker = conflicts.select(*[
        (fail if i == 0 else F.lit(None)).cast(f.dataType).alias(f.name)
        for i, f in enumerate(new_rows.schema.fields)
    ])
    return new_rows.unionByName(marker)


def upsert_table(spark: SparkSession, source: DataFrame, path: str, keys, partition_by: str,
                 schema: T.StructType, work_root: str, current_drop: str | None = None,
                 check: bool = True) -> "UpsertReport":
    """Upserts ``source`` into the partitioned table at ``path`` (created on first use).

    Matched rows are replaced whole, unmatched source rows are added (repeats
    included) and untouched partitions are neither read nor rewritten.
    ``current_drop`` names the drop being loaded: stored rows already carrying it
    come from an earlier, interrupted attempt of the same load and are simply
    replaced. Two source rows matching one stored row fail the load before
    anything is replaced. The report says how many rows each touched partition
    has afterwards.
    """
    keys = list(keys)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    report = UpsertReport(spark, staging_path(work_root, f"{name}-counts"))
    if not table_exists(spark, path):
        write_overwrite(source, path, partition_by)
        report.write(read_table(spark, path, schema), partition_by)
        return report
    stage, incoming = staging_path(work_root, name), staging_path(work_root, f"{name}-partitions")
    try:
        source.write.mode("error").parquet(stage)
        source = read_table(spark, stage, source.schema)
        source.select(F.col(partition_by).cast("long").alias("partition")).distinct().write.mode("error").parquet(incoming)
        sent = spark.read.schema("partition long").parquet(incoming)
        touched = read_touched(spark, path, schema, partition_by, sent)
        if current_drop is not None:
            # Rows of this drop written by an interrupted attempt are superseded by the source.
            touched = touched.where(F.col("file_date") != current_drop)
        new_rows = upsert_all(touched, source, keys, check=False)
        if check:
            new_rows = _with_conflict_check(new_rows, touched, source, keys)
        replace_partitions(new_rows, path, partition_by)
        report.write(read_touched(spark, path, schema, partition_by, sent), partition_by)
    except Exception as e:
        if _CONFLICT in str(e):
            raise MergeConflictError(_first_line(str(e), _CONFLICT)) from None
        raise
    finally:
        remove_own_folder(spark, stage)
        remove_own_folder(spark, incoming)
    return report


@dataclass
class UpsertReport:
    """Row counts of the partitions that an upsert touched, in a small table of its own."""

    spark: SparkSession
    folder: str

    def write(self, rows: DataFrame, partition_by: str) -> None:
        partition_counts(rows, partition_by).write.mode("error").parquet(self.folder)

    @property
    def counts(self) -> DataFrame:
        """(partition, rows), one row per touched partition."""
        return self.spark.read.schema("partition long, rows long").parquet(self.folder)

    def remove(self) -> None:
        remove_own_folder(self.spark, self.folder)


def partition_counts(rows: DataFrame, partition_by: str) -> DataFrame:
    """Rows per partition value, as (partition, rows)."""
    return rows.groupBy(F.col(partition_by).cast("long").alias("partition")).agg(
        F.count(F.lit(1)).alias("rows"))


def _first_line(text: str, marker: str) -> str:
    for line in text.splitlines():
        if marker in line:
            return line[line.index(marker):].strip()
    return marker


def replace_table_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_by: str,
                             work_root: str, touched=()) -> None:
    """Overwrites the partitions present in ``rows`` through a staging folder; others keep their files.

    ``touched`` names partition values that ``rows`` is the whole new contents
    of: those it has no row for are overwritten with an empty file, because a
    dynamic overwrite leaves a partition without new rows as it was.
    """
    stage = staging_path(work_root, path.rstrip("/").rsplit("/", 1)[-1])
    rows.write.mode("error").parquet(stage)
    staged = read_table(spark, stage, rows.schema)
    left_empty = set(touched) - set(partition_values(staged, partition_by)) if touched else ()
    replace_partitions(staged, path, partition_by)
    nothing = spark.createDataFrame([], T.StructType([f for f in rows.schema.fields if f.name != partition_by]))
    for folder in (partition_folder(path, partition_by, v) for v in left_empty):
        if table_exists(spark, folder):
            nothing.write.mode("overwrite").parquet(folder)
    remove_own_folder(spark, stage)


def rewrite_table(spark: SparkSession, rows: DataFrame, path: str, work_root: str,
                  partition_by: str | None = None) -> None:
    """Replaces a table whose new contents are computed from itself, through a staging folder.

    If the table can't be replaced, the staged rows stay, and the error names their folder.
    """
    stage = staging_path(work_root, path.rstrip("/").rsplit("/", 1)[-1])
    rows.write.mode("error").parquet(stage)
    try:
        write_overwrite(read_table(spark, stage, rows.schema), path, partition_by)
    except Exception as e:
        raise RuntimeError(f"{path} was not replaced; all its new rows are in {stage}") from e
    remove_own_folder(spark, stage)
