"""Row history: versions, as-of reads, restore and expiry on a small table built here."""

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from paddock.operators.changes import src
from paddock.operators.history import HistoryError, RowHistory

SCHEMA = "id bigint, name string, created date, updated date"
T0 = dt.datetime(2021, 3, 21, 6, 0)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def table(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def merge(h, spark, rows, day, when):
    source = spark.createDataFrame(rows, "id bigint, name string")
    run = F.lit(day)
    h.merge(source, ["id"], {"name": src("name"), "updated": run},
            {"id": src("id"), "name": src("name"), "created": run, "updated": F.lit(None)}, at=when)


@pytest.fixture()
def history(spark, scratch):
    h = RowHistory(spark, os.path.join(scratch, "h"), spark.createDataFrame([], SCHEMA).schema)
    h.create(at=at(0))
    d1, d2, d3 = dt.date(2021, 3, 21), dt.date(2021, 3, 28), dt.date(2021, 4, 18)
    merge(h, spark, [(1, "ann"), (2, "bob"), (None, "nobody")], d1, at(1))
    merge(h, spark, [(2, "BOB"), (3, "cy"), (3, "cy")], d2, at(2))
    merge(h, spark, [(1, "ANN"), (None, "nobody")], d3, at(3))
    return h


def test_versions_read_back(history):
    d1, d2, d3 = dt.date(2021, 3, 21), dt.date(2021, 3, 28), dt.date(2021, 4, 18)
    assert table(history.as_of_version(0)) == []
    assert table(history.as_of_version(1)) == table_of([(1, "ann", d1, None), (2, "bob", d1, None),
                                                        (None, "nobody", d1, None)])
    v3 = [(1, "ANN", d1, d3), (2, "BOB", d1, d2), (3, "cy", d2, None), (None, "nobody", d1, None),
          (None, "nobody", d3, None)]
    assert table(history.current()) == table_of(v3)
    assert table(history.as_of_version(3)) == table_of(v3)


def table_of(rows):
    return sorted(rows, key=str)


def test_history_rows_and_log(history):
    rows = history.history().collect()
    # Updated rows are closed at their version and reopened there.
    closed = sorted((r.id, r.valid_from, r.valid_to) for r in rows if r.valid_to is not None)
    assert closed == [(1, 1, 3), (2, 1, 2)]
    log = [(r.version, r.operation, r.rows_opened, r.rows_closed) for r in history.changes().collect()]
    assert log == [(0, "CREATE", 0, 0), (1, "MERGE", 3, 0), (2, "MERGE", 2, 1), (3, "MERGE", 2, 1)]


def test_as_of_timestamp_picks_latest_commit_at_or_before(history):
    assert table(history.as_of_timestamp(at(2))) == table(history.as_of_version(2))
    assert table(history.as_of_timestamp(at(2.5))) == table(history.as_of_version(2))
    with pytest.raises(HistoryError):
        history.as_of_timestamp(at(-1))


def test_unknown_versions_are_errors(history):
    for v in (-1, 4):
        with pytest.raises(HistoryError):
            history.as_of_version(v)


def test_restore_brings_back_deleted_rows_only(history):
    before = table(history.current())
    history.delete(F.col("id") == 2, at=at(4))
    assert 2 not in [r[0] for r in table(history.current())]
    history.restore(3, ["id"], at=at(5))
    assert table(history.current()) == before
    assert [r.operation for r in history.changes().collect()][-2:] == ["DELETE", "RESTORE"]


def test_expire_keeps_current_rows_and_blocks_old_versions(history):
    current = table(history.current())
    history.expire(retain_hours=0)
    assert table(history.history().drop("valid_from", "valid_to")) == current
    assert table(history.as_of_version(3)) == current
    with pytest.raises(HistoryError):
        history.as_of_version(2)
    assert [r.version for r in history.changes().collect()] == [0, 1, 2, 3]


def test_expire_can_stop_at_any_write(history, spark, monkeypatch):
    current, write = table(history.current()), DataFrameWriter.parquet
    reopened = lambda: RowHistory(spark, history.folder, history.schema)
    for allowed in range(20):
        left = [allowed]

        def parquet(self, path, *args, **kwargs):
            if not left[0]:
                raise OSError("stopped on purpose")
            left[0] -= 1
            return write(self, path, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
        try:
            reopened().expire(retain_hours=0)
        except OSError:
            assert table(reopened().current()) == current
        else:
            break
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    assert allowed > 3 and table(reopened().history().drop("valid_from", "valid_to")) == current
    kept = [spark.read.parquet(os.path.join(history.folder, f)) for f in os.listdir(history.folder) if f.startswith("opened")]
    assert sum(t.count() for t in kept) == len(current)


def test_merges_after_expiry(history, spark):
    for hours in (4, 5):
        history.expire(retain_hours=0)
        merge(history, spark, [(1, f"ann {hours}"), (hours, "new")], dt.date(2021, 4, 18), at(hours))
    history.expire(retain_hours=0)
    assert sorted(r.name for r in history.current().where("id IS NOT NULL").collect()) == ["BOB", "ann 5", "cy", "new", "new"]
    assert history.history().where("valid_to IS NOT NULL").isEmpty()
