"""Load jobs on small raw drops written here: upsert semantics and bucketed storage."""

import os

import pytest

from paddock.operators.changes import MergeConflictError
from paddock.plans import loads
from paddock.sources.datasets import LAP_TIMES


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


DROPS = {
    # race, driver, lap, position, time, ms - made-up laps for the test
    "2021-03-21": "1,7,1,3,1:31.988,91988\n1,7,2,3,1:31.000,91000\n1,7,2,3,1:31.000,91000\n2,8,1,1,\\N,\n",
    "2021-03-28": "1,7,2,2,1:30.500,90500\n3,9,1,1,1:29.000,89000\n",
}


def stage(root):
    for day, text in DROPS.items():
        write(os.path.join(root, day, "lap_times", "part-0.csv"), text)


def loaded(spark, root, wh, width):
    ds = LAP_TIMES.with_bucket_width(width)
    for day in DROPS:
        loads.load_dataset(spark, root, wh, ds, day, "test", count=False)
    return sorted(tuple(r) for r in loads.read_processed(spark, wh, ds)
                  .drop("ingestion_date", "data_source").collect())


def test_lap_upsert_keeps_latest_drop_per_key(spark, scratch):
    stage(os.path.join(scratch, "raw"))
    got = loaded(spark, os.path.join(scratch, "raw"), os.path.join(scratch, "wh"), 1)
    assert got == [
        (7, 1, 3, "1:31.988", 91988, 1, "2021-03-21"),
        (7, 2, 2, "1:30.500", 90500, 1, "2021-03-28"),
        (8, 1, 1, "\\N", None, 2, "2021-03-21"),
        (9, 1, 1, "1:29.000", 89000, 3, "2021-03-28"),
    ]


def test_bucketed_storage_gives_the_same_table(spark, scratch):
    stage(os.path.join(scratch, "raw"))
    plain = loaded(spark, os.path.join(scratch, "raw"), os.path.join(scratch, "wh1"), 1)
    bucketed = loaded(spark, os.path.join(scratch, "raw"), os.path.join(scratch, "wh4"), 4)
    assert plain == bucketed
    folders = os.listdir(os.path.join(scratch, "wh4", "processed", "lap_times"))
    assert sorted(f for f in folders if f.startswith("race_id_bucket=")) == ["race_id_bucket=0"]


def test_a_repeated_lap_matching_a_stored_lap_fails_the_load(spark, scratch):
    root = os.path.join(scratch, "raw")
    write(os.path.join(root, "2021-03-21", "lap_times", "a.csv"), "1,7,1,3,1:31.988,91988\n")
    write(os.path.join(root, "2021-03-28", "lap_times", "a.csv"), "1,7,1,3,1:31.000,91000\n1,7,1,3,1:31.000,91000\n")
    wh = os.path.join(scratch, "wh")
    loads.load_dataset(spark, root, wh, "lap_times", "2021-03-21", "test", count=False)
    with pytest.raises(MergeConflictError):
        loads.load_dataset(spark, root, wh, "lap_times", "2021-03-28", "test", count=False)
    # Nothing was replaced by the failed load.
    assert loads.read_processed(spark, wh, "lap_times").count() == 1


def test_a_partition_is_counted_once_however_often_it_is_loaded(spark, scratch):
    wh = os.path.join(scratch, "wh")
    ds = LAP_TIMES.with_bucket_width(4)
    counts = lambda *rows: spark.createDataFrame(rows, "partition long, rows long")
    os.makedirs(loads.processed_path(wh, "lap_times"))
    files = set()
    for rows in ([(0, 5), (1, 7), (None, 1)], [(1, 9)], [(None, 3), (2, 4)]):
        loads.update_partition_counts(wh, ds, counts(*rows))
        kept = {f for f in os.listdir(f"{wh}/_counts/lap_times") if f.endswith(".parquet")}
        assert files < kept
        files = kept
    assert loads.stored_rows(spark, wh, ds) == 5 + 9 + 3 + 4
