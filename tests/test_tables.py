"""Stored-table operations: quarantine side tables, external tables, path writes."""

import os

import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.operators import audit
from paddock.sources import tables
from tests.conftest import data_dir


def test_quarantine_and_clean_rows_partition_the_drop(spark):
    folder = data_dir("odd")
    results = spark.read.parquet(f"{folder}/results.parquet").where(F.col("file_date") == "2021-04-18")
    bad = jobs.quarantine_bad_results(spark, folder)
    clean = audit.clean_results(results, bad)
    assert bad.count() + clean.count() == results.count()
    assert set(audit.reason_counts(bad)) <= set(audit.QUARANTINE_REASONS)
    assert clean.where(F.col("resultId").isNull() | F.col("raceId").isNull()).count() == 0


def test_external_table_files_outlive_the_table(spark, scratch):
    df = spark.createDataFrame([(1, "a", 2.5), (2, None, None)], "id bigint, name string, pts float")
    location = os.path.join(scratch, "published")
    name = tables.unique_name("published")
    assert sorted(tuple(r) for r in tables.write_external_table(spark, df, name, location).collect()) == \
        sorted(tuple(r) for r in df.collect())
    spark.sql(f"DROP TABLE {name}")
    again = tables.table_over_location(spark, tables.unique_name("again"), location)
    assert again.dtypes == df.dtypes
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in df.collect())


def test_path_write_refuses_an_existing_folder_in_error_mode(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    path = os.path.join(scratch, "files")
    tables.write_path(df, path, "error")
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        tables.write_path(spark.createDataFrame([(2,)], "x int"), path, "error")
    assert sorted(os.listdir(path)) == before
    tables.write_path(spark.createDataFrame([(3,)], "x int"), path, "overwrite")
    assert [r.x for r in spark.read.parquet(path).collect()] == [3]
