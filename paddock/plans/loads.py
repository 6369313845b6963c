"""Load jobs: one dated drop of a raw dataset into its processed table.

Dimensions (circuits, races, constructors, drivers) are full snapshots and
replace their table whole; races are stored one folder per season. Facts
(results, pit_stops, lap_times, qualifying) are increments and are upserted by
key into tables partitioned by race, touching only the races a drop mentions.
Results drop repeated race-driver rows within the drop before the upsert.

A warehouse is a root folder with one sub-folder per processed table
(``<warehouse>/processed/<dataset>``) and per derived table
(``<warehouse>/presentation/<table>``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.store import read_touched, upsert_table
from paddock.plans.shaping import dedupe_by_race_driver, shape
from paddock.sources.datasets import BY_NAME, LOAD_ORDER, Dataset
from paddock.sources.raw import read_drop
from paddock.sources.tables import read_table, table_exists, write_overwrite

LINEAGE = [
    T.StructField("ingestion_date", T.TimestampType()),
    T.StructField("data_source", T.StringType()),
    T.StructField("file_date", T.StringType()),
]


def processed_path(warehouse: str, dataset: str) -> str:
    return f"{warehouse.rstrip('/')}/processed/{dataset}"


def presentation_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/presentation/{table}"


def manifest_path(warehouse: str, dataset: str, file_date: str) -> str:
    """Where a fact load records the partitions its drop touched."""
    return f"{warehouse.rstrip('/')}/_manifests/{dataset}/{file_date}"


def write_manifest(warehouse: str, name: str, file_date: str, counts: DataFrame, stored_by: str) -> None:
    """Records the storage partitions that one drop's run wrote, by value of the column ``stored_by``."""
    counts.select("partition", F.lit(stored_by).alias("stored_by")).coalesce(1).write.mode("overwrite").parquet(manifest_path(warehouse, name, file_date))


def read_manifest(spark: SparkSession, warehouse: str, name: str, file_date: str) -> DataFrame:
    """(partition, stored_by) for each storage partition that one drop's run wrote."""
    return spark.read.schema("partition long, stored_by string").parquet(manifest_path(warehouse, name, file_date))


def read_drop_rows(spark: SparkSession, warehouse: str, dataset: str | Dataset, file_date: str) -> DataFrame:
    """The processed rows that carry one drop's date, read from that drop's partitions only.

    Facts are partitioned by race, not by drop, so without the load's manifest
    the whole table would be scanned for the drop date.
    """
    ds = BY_NAME[dataset] if isinstance(dataset, str) else dataset
    if ds.write != "upsert" or not table_exists(spark, manifest_path(warehouse, ds.name, file_date)):
        return read_processed(spark, warehouse, ds).where(F.col("file_date") == file_date)
    manifest = read_manifest(spark, warehouse, ds.name, file_date)
    first = manifest.first()
    stored_by = first.stored_by if first else ds.partition_by
    schema = processed_schema(ds)
    if stored_by not in schema.fieldNames():
        schema = T.StructType([*schema.fields, T.StructField(stored_by, T.LongType())])
    stored = read_touched(spark, processed_path(warehouse, ds.name), schema, stored_by, manifest)
    return stored.where(F.col("file_date") == file_date).select(*processed_schema(ds).fieldNames())


def storage_schema(ds: Dataset) -> T.StructType:
    """The stored schema: the processed schema plus a bucket column when facts are bucketed."""
    schema = processed_schema(ds)
    if ds.storage_partition != ds.partition_by:
        schema = T.StructType(list(schema.fields) + [T.StructField(ds.storage_partition, T.LongType())])
    return schema


def with_storage_partition(ds: Dataset, df: DataFrame) -> DataFrame:
    """Adds the bucket column a bucketed dataset is stored by."""
    if ds.storage_partition == ds.partition_by:
        return df
    return df.withColumn(ds.storage_partition, F.floor(F.col(ds.partition_by) / F.lit(ds.bucket_width)).cast("long"))


def processed_schema(ds: Dataset) -> T.StructType:
    """The processed table's schema, derived from the raw declaration and the shaping."""
    raw = {f.name: f.dataType for f in ds.schema.fields}
    inverse = {v: k for k, v in ds.renames.items()}
    fields = []
    for c in ds.output:
        if c == "date_transform":
            fields.append(T.StructField(c, T.TimestampType()))
        elif ds.name == "drivers" and c == "name":
            fields.append(T.StructField(c, T.StringType()))
        else:
            fields.append(T.StructField(c, raw[inverse.get(c, c)]))
    return T.StructType(fields + LINEAGE)


def read_processed(spark: SparkSession, warehouse: str, dataset: str | Dataset) -> DataFrame:
    """A processed table with its declared column types (partition columns included, buckets dropped)."""
    ds = BY_NAME[dataset] if isinstance(dataset, str) else dataset
    df = read_table(spark, processed_path(warehouse, ds.name), storage_schema(ds))
    return df.select(*processed_schema(ds).fieldNames())


@dataclass
class LoadReport:
    dataset: str
    drop_rows: int
    stored_rows: int


def load_dataset(spark: SparkSession, raw_root: str, warehouse: str, dataset: str | Dataset,
                 file_date: str, data_source: str, at: dt.datetime | str | None = None,
                 count: bool = True) -> LoadReport | None:
    """Loads one drop of one dataset into its processed table.

    Reads the drop with the declared schema, shapes it (renames, derived columns,
    lineage), then overwrites (dimensions) or upserts (facts). With ``count``,
    returns the raw rows of the drop and the stored rows afterwards.
    """
    ds = BY_NAME[dataset] if isinstance(dataset, str) else dataset
    raw = read_drop(spark, raw_root, ds, file_date)
    load_rows(spark, raw, warehouse, ds, file_date, data_source, at)
    if not count:
        return None
    return LoadReport(ds.name, raw.count(), stored_rows(spark, warehouse, ds))


def load_rows(spark: SparkSession, raw: DataFrame, warehouse: str, ds: Dataset, file_date: str, data_source: str,
              at: dt.datetime | str | None = None) -> None:
    """Shapes the raw rows of one drop and stores them in the processed table."""
    rows = raw.withColumn("file_date", F.lit(file_date))
    if ds.dedupe_key:
        rows = dedupe_by_race_driver(rows, ds.dedupe_key)
    shaped = with_storage_partition(ds, shape(ds, rows, data_source, at))
    path = processed_path(warehouse, ds.name)
    if ds.write == "overwrite":
        write_overwrite(shaped, path, ds.storage_partition)
    else:
        report = upsert_table(spark, shaped, path, ds.merge_key, ds.storage_partition, storage_schema(ds),
                              warehouse, current_drop=file_date)
        write_manifest(warehouse, ds.name, file_date, report.counts, ds.storage_partition)
        update_partition_counts(warehouse, ds, report.counts)
        report.remove()


def _count_path(warehouse: str, dataset: str) -> str:
    return f"{warehouse.rstrip('/')}/_counts/{dataset}"


COUNT_SCHEMA = T.StructType([T.StructField("partition", T.LongType()), T.StructField("rows", T.LongType()),
                             T.StructField("counted_at", T.TimestampType())])


def update_partition_counts(warehouse: str, ds: Dataset, counts: DataFrame) -> None:
    """Adds the row counts of the partitions an upsert rewrote; a partition's latest count holds.

    A load interrupted between its data and its counts leaves stale counts only
    for the partitions it touched; running the load again recounts exactly those.
    """
    counted = counts.select("partition", "rows", F.lit(dt.datetime.now(dt.timezone.utc)).alias("counted_at"))
    counted.coalesce(1).write.mode("append").parquet(_count_path(warehouse, ds.name))


def stored_rows(spark: SparkSession, warehouse: str, dataset: str | Dataset) -> int:
    """A processed table's row count: the kept count for facts, a metadata count otherwise.

    Facts keep a row count per partition, refreshed for the partitions every
    upsert rewrites, so reporting the total never lists the table.
    """
    ds = BY_NAME[dataset] if isinstance(dataset, str) else dataset
    if not table_exists(spark, processed_path(warehouse, ds.name)):
        return 0
    kept = _count_path(warehouse, ds.name)
    if ds.write == "upsert" and table_exists(spark, kept):
        # Counts stored without a time are older than all others.
        at = F.coalesce("counted_at", F.timestamp_seconds(F.lit(0)))
        latest = read_table(spark, kept, COUNT_SCHEMA).groupBy("partition").agg(F.max_by("rows", at).alias("rows"))
        return int(latest.agg(F.sum("rows")).first()[0] or 0)
    return read_processed(spark, warehouse, ds).count()


def load_batch(spark: SparkSession, raw_root: str, warehouse: str, file_date: str, data_source: str,
               at: dt.datetime | str | None = None, bucket_width: int = 1) -> list[LoadReport]:
    """Runs the eight loads of one drop in a fixed order; a failure stops the rest.

    ``bucket_width`` above 1 stores the facts by race bucket rather than by race.
    """
    return [
        load_dataset(spark, raw_root, warehouse, ds.with_bucket_width(bucket_width) if ds.write == "upsert" else ds,
                     file_date, data_source, at)
        for ds in LOAD_ORDER
    ]


def load_report_frame(spark: SparkSession, reports: list[LoadReport]) -> DataFrame:
    """The per-dataset counts of a batch as a DataFrame (one small row per dataset)."""
    schema = "dataset string, drop_rows bigint, stored_rows bigint"
    return spark.createDataFrame([(r.dataset, r.drop_rows, r.stored_rows) for r in reports], schema)
