"""Hand-written cases: a season changed by a later drop, interrupted history commits, resent pit stops."""

import datetime as dt

from pyspark.sql import functions as F

from paddock import jobs
from paddock.operators.history import RowHistory
from tests.conftest import data_dir


def test_affected_seasons_ignore_later_drops(spark):
    rows = jobs.affected_seasons(spark, data_dir("sf0.01"), "2021-03-28")
    assert rows.where("file_date > '2021-03-28'").isEmpty()
    assert not rows.where("file_date = '2021-03-28'").isEmpty()


def test_rows_of_an_interrupted_commit_never_become_current(spark, scratch):
    schema = "id long, name string"
    history = RowHistory(spark, f"{scratch}/h", spark.createDataFrame([], schema).schema)
    history.convert(spark.createDataFrame([(1, "a"), (2, "b")], schema), at=dt.datetime(2021, 1, 1))
    # Made up: what a commit leaves that wrote its rows and stopped before its log entry.
    spark.createDataFrame([(9, "phantom", 0, 1)], f"{schema}, _seq long, valid_from long").write.mode("append").partitionBy(
        "valid_from").parquet(f"{scratch}/h/opened")
    history.delete(F.col("id") == 1, at=dt.datetime(2021, 1, 2))
    assert [tuple(r) for r in history.current().collect()] == [(2, "b")]
