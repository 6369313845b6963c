"""Upserts stored in partitioned Parquet: touched partitions only, and safe reruns."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.operators import store
from paddock.operators.changes import MergeConflictError
from paddock.operators.store import read_touched, upsert_table
from paddock.sources.tables import read_table

@pytest.mark.parametrize("values", [[3], [3, None], [None], [99], []])
def test_touched_partitions_are_found_by_a_pruned_join(spark, scratch, values):
    rows = spark.range(200).selectExpr("id AS x", "IF(id < 3, NULL, id % 10) AS part")
    rows.write.partitionBy("part").parquet(f"{scratch}/t")
    spark.createDataFrame([(v,) for v in values], "partition long").write.parquet(f"{scratch}/touched")
    found = read_touched(spark, f"{scratch}/t", rows.schema, "part", spark.read.schema("partition long").parquet(f"{scratch}/touched"))
    assert sorted(r.x for r in found.collect()) == sorted(r.x for r in rows.collect() if r.part in values)
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()


SCHEMA = "race_id bigint, driver_id bigint, lap int, ms int, file_date string"


def files_of(path, part):
    d = os.path.join(path, f"race_id={part}")
    return sorted(os.listdir(d)) if os.path.isdir(d) else []


def test_upsert_touches_only_partitions_of_the_batch(spark, scratch):
    path = os.path.join(scratch, "laps")
    first = spark.createDataFrame([(1, 1, 1, 90, "d1"), (1, 1, 2, 91, "d1"), (2, 1, 1, 80, "d1")], SCHEMA)
    upsert_table(spark, first, path, ["race_id", "driver_id", "lap"], "race_id", first.schema, scratch)
    untouched = files_of(path, 2)
    second = spark.createDataFrame([(1, 1, 2, 95, "d2"), (1, 1, 3, 92, "d2"), (1, 1, 3, 92, "d2")], SCHEMA)
    upsert_table(spark, second, path, ["race_id", "driver_id", "lap"], "race_id", first.schema, scratch,
                 current_drop="d2")
    got = sorted(tuple(r) for r in read_table(spark, path, first.schema).select(*first.columns).collect())
    assert got == [(1, 1, 1, 90, "d1"), (1, 1, 2, 95, "d2"), (1, 1, 3, 92, "d2"), (1, 1, 3, 92, "d2"),
                   (2, 1, 1, 80, "d1")]
    assert files_of(path, 2) == untouched


def test_rerun_after_partial_write_does_not_double_rows(spark, scratch):
    path = os.path.join(scratch, "laps")
    base = spark.createDataFrame([(1, 1, 1, 90, "d1"), (2, 1, 1, 80, "d1")], SCHEMA)
    upsert_table(spark, base, path, ["race_id", "driver_id", "lap"], "race_id", base.schema, scratch)
    drop = spark.createDataFrame([(1, 1, 1, 99, "d2"), (2, 1, 2, 81, "d2"), (2, 1, 2, 81, "d2")], SCHEMA)
    # An interrupted attempt committed race 2 only.
    upsert_table(spark, drop.where(F.col("race_id") == 2), path, ["race_id", "driver_id", "lap"], "race_id",
                 base.schema, scratch, current_drop="d2")
    for _ in range(2):
        upsert_table(spark, drop, path, ["race_id", "driver_id", "lap"], "race_id", base.schema, scratch,
                     current_drop="d2")
    got = sorted(tuple(r) for r in read_table(spark, path, base.schema).select(*base.columns).collect())
    assert got == [(1, 1, 1, 99, "d2"), (2, 1, 1, 80, "d1"), (2, 1, 2, 81, "d2"), (2, 1, 2, 81, "d2")]


def test_two_drop_rows_for_one_stored_row_fail(spark, scratch):
    path = os.path.join(scratch, "laps")
    base = spark.createDataFrame([(1, 1, 1, 90, "d1")], SCHEMA)
    upsert_table(spark, base, path, ["race_id", "driver_id", "lap"], "race_id", base.schema, scratch)
    drop = spark.createDataFrame([(1, 1, 1, 91, "d2"), (1, 1, 1, 92, "d2")], SCHEMA)
    with pytest.raises(MergeConflictError):
        upsert_table(spark, drop, path, ["race_id", "driver_id", "lap"], "race_id", base.schema, scratch,
                     current_drop="d2")


def test_upsert_writes_stored_rows_once(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "laps")
    base = spark.range(100).selectExpr("1L AS race_id", "id AS driver_id", "1 AS lap", "90 AS ms", "'d1' AS file_date")
    upsert_table(spark, base, path, ["race_id", "driver_id", "lap"], "race_id", base.schema, scratch)
    staged, replace = [], store.replace_partitions

    def counted(rows, *args):
        staged.append(spark.read.parquet(f"{scratch}/_staging/laps/*").count())
        replace(rows, *args)

    monkeypatch.setattr(store, "replace_partitions", counted)
    drop = spark.createDataFrame([(1, 5, 1, 80, "d2")], SCHEMA)
    upsert_table(spark, drop, path, ["race_id", "driver_id", "lap"], "race_id", base.schema, scratch, current_drop="d2")
    assert staged == [1]
    got = {r.driver_id: r.ms for r in read_table(spark, path, base.schema).collect()}
    assert got == {i: 80 if i == 5 else 90 for i in range(100)}
