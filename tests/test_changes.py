"""Row-level change operators on small tables built here, with NULL keys and repeats."""

import pytest
from pyspark.sql import functions as F

from paddock.operators.changes import (
    MergeConflictError,
    delete_where,
    insert_missing,
    replace_partition_rows,
    src,
    update_where,
    upsert_all,
    upsert_columns,
)

SCHEMA = "k int, v string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_upsert_all_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], SCHEMA)
    source = spark.createDataFrame([(2, "B"), (3, "c"), (3, "c"), (None, "m")], SCHEMA)
    out = upsert_all(target, source, ["k"])
    # NULL keys never match; unmatched repeats are all inserted.
    assert sorted(rows(out), key=str) == sorted([(1, "a"), (2, "B"), (3, "c"), (3, "c"), (None, "n"), (None, "m")],
                                                key=str)


def test_upsert_all_fails_when_two_source_rows_match_one_target_row(spark):
    target = spark.createDataFrame([(1, "a")], SCHEMA)
    source = spark.createDataFrame([(1, "x"), (1, "y")], SCHEMA)
    with pytest.raises(MergeConflictError):
        upsert_all(target, source, ["k"])


def test_upsert_columns_updates_listed_columns_and_stamps(spark):
    target = spark.createDataFrame([(1, "a", "d0", None), (2, "b", "d0", None)], "k int, v string, c string, u string")
    source = spark.createDataFrame([(2, "B"), (2, "B"), (3, "c"), (None, "z")], SCHEMA)
    out = upsert_columns(
        target, source, ["k"],
        on_match={"v": src("v"), "u": F.lit("d1")},
        on_insert={"k": src("k"), "v": src("v"), "c": F.lit("d1")},
    )
    got = sorted(rows(out), key=str)
    assert got == sorted([(1, "a", "d0", None), (2, "B", "d0", "d1"), (3, "c", "d1", None), (None, "z", "d1", None)],
                         key=str)


def test_upsert_columns_rejects_two_different_rows_for_one_key(spark):
    target = spark.createDataFrame([], "k int, v string")
    source = spark.createDataFrame([(5, "x"), (5, "y")], SCHEMA)
    with pytest.raises(MergeConflictError):
        upsert_columns(target, source, ["k"], {"v": src("v")}, {"k": src("k"), "v": src("v")})


def test_insert_missing_ignores_known_ids(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    source = spark.createDataFrame([(2, "changed"), (3, "c")], SCHEMA)
    assert rows(insert_missing(target, source, ["k"])) == [(1, "a"), (2, "b"), (3, "c")]


def test_update_where_leaves_unknown_conditions_alone(spark):
    df = spark.createDataFrame([(1, 5.0), (12, 0.0), (None, 2.0)], "position int, points float")
    out = update_where(df, F.col("position") <= 10, {"points": F.lit(11) - F.col("position")})
    assert sorted(rows(out), key=str) == sorted([(1, 10.0), (12, 0.0), (None, 2.0)], key=str)


def test_delete_where_keeps_rows_whose_condition_is_null(spark):
    df = spark.createDataFrame([(1, 25.0), (11, 0.0), (None, 0.0), (5, None), (8, 0.0)], "position int, points float")
    out = delete_where(delete_where(df, F.col("position") > 10), F.col("points") == 0)
    assert sorted(rows(out), key=str) == sorted([(1, 25.0), (5, None)], key=str)


def test_replace_partition_rows_treats_null_as_a_partition(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n")], "p int, v string")
    source = spark.createDataFrame([(1, "x"), (None, "m")], "p int, v string")
    got = sorted(rows(replace_partition_rows(target, source, "p")), key=str)
    assert got == sorted([(1, "x"), (2, "c"), (None, "m")], key=str)
