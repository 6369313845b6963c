"""Row history: every version of a table kept as row states with validity ranges.

A change never rewrites earlier states. Each version appends the row states it
opens (partition ``valid_from = v``) and the identities of the states it closes
(partition ``valid_to = v``), and a version log records its commit time,
operation and counts. A state is current until a later version closes it, so

* the table at version ``v`` is the states with ``valid_from <= v`` not closed by ``v``;
* a reading at a moment ``t`` uses the latest version committed at or before ``t``;
* expiring drops states closed at or before a horizon; versions committed before
  the horizon can no longer be read, while the log keeps all its rows.

Each version's files are written with a dynamic partition overwrite of its own
partition, so a version whose write was interrupted is simply written again;
readers only see versions that reached the log.

Expiring never rewrites a folder that readers use. What stays of the versions that
lose states is written to a new ``opened-<n>/`` first; one row appended to ``expiry/``
then moves these versions there, and only after that are the old files emptied.
A stop at any step leaves all current rows readable.

Layout below the history folder: ``opened/``, ``opened-<n>/``, ``closed/``, ``log/``, ``expiry/``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import all_of
from paddock.operators.changes import check_distinct_rows_per_key
from paddock.operators.store import partition_folder
from paddock.sources.tables import (
    read_table,
    remove_own_folder,
    staging_path,
    table_exists,
)

ID_COLS = ("valid_from", "_seq")
LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("operation", T.StringType()),
    T.StructField("rows_opened", T.LongType()), T.StructField("rows_closed", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
])
EXPIRY_SCHEMA = T.StructType([T.StructField("horizon", T.TimestampType()),
                              T.StructField("expired_at_version", T.LongType()),
                              T.StructField("moved_to", T.LongType()),
                              T.StructField("moved", T.ArrayType(T.LongType()))])
CLOSED_SCHEMA = T.StructType([T.StructField("valid_from", T.LongType()), T.StructField("_seq", T.LongType()),
                              T.StructField("valid_to", T.LongType())])


class HistoryError(RuntimeError):
    """A version that does not exist or can no longer be read."""


class RowHistory:
    """The row history of one table, stored below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.columns = schema.fieldNames()
        self._log_cache: list | None = None

    # ------------------------------------------------------------ storage

    def _path(self, part: str) -> str:
        return f"{self.folder}/{part}"

    def _opened_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField("_seq", T.LongType()),
                                                        T.StructField("valid_from", T.LongType())])

    def log(self) -> DataFrame:
        """The version log: version, operation, rows opened and closed, commit time."""
        if not table_exists(self.spark, self._path("log")):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return read_table(self.spark, self._path("log"), LOG_SCHEMA)

    def _log_rows(self) -> list:
        # The log holds one small row per version; it is read once and kept in step with
        # this object's own commits (one writer per history, as for the tables).
        if self._log_cache is None:
            self._log_cache = self.log().orderBy("version").collect()
        return self._log_cache

    def latest_version(self) -> int:
        rows = self._log_rows()
        return rows[-1].version if rows else -1

    def horizon(self):
        if not table_exists(self.spark, self._path("expiry")):
            return None
        row = read_table(self.spark, self._path("expiry"), EXPIRY_SCHEMA).agg(F.max("horizon")).first()
        return row[0]

    def _moves(self) -> list[tuple[int, list[int]]]:
        """(number of the folder, versions moved there) for each expiry that moved any, in order."""
        if not table_exists(self.spark, self._path("expiry")):
            return []
        rows = read_table(self.spark, self._path("expiry"), EXPIRY_SCHEMA).where("moved_to IS NOT NULL")
        return [(r.moved_to, r.moved) for r in rows.orderBy("moved_to").collect()]

    def _opened_path(self, number: int) -> str:
        return self._path(f"opened-{number}" if number else "opened")

    def _opened(self) -> DataFrame:
        latest = self.latest_version()
        if not table_exists(self.spark, self._path("opened")):
            return self.spark.createDataFrame([], self._opened_schema())
        place = {version: number for number, moved in self._moves() for version in moved}
        states = read_table(self.spark, self._path("opened"), self._opened_schema()).where(~F.col("valid_from").isin(list(place)))
        for number in sorted(set(place.values())):
            there = [version for version, n in place.items() if n == number]
            states = states.unionByName(read_table(self.spark, self._opened_path(number), self._opened_schema()).where(F.col("valid_from").isin(there)))
        return states.where((F.col("valid_from") <= latest) & ~self._without("rows_opened", "valid_from"))

    def _closed(self) -> DataFrame:
        latest = self.latest_version()
        if not table_exists(self.spark, self._path("closed")):
            return self.spark.createDataFrame([], CLOSED_SCHEMA)
        return read_table(self.spark, self._path("closed"), CLOSED_SCHEMA) \
            .where((F.col("valid_to") <= latest) & ~self._without("rows_closed", "valid_to"))

    def _without(self, count: str, version: str) -> Column:
        """Rows of versions that have none by the log: an interrupted commit left them behind."""
        return F.col(version).isin([r.version for r in self._log_rows() if not r[count]])

    # ------------------------------------------------------------ reads

    def history(self) -> DataFrame:
        """Every stored row state with ``valid_from`` and ``valid_to`` (NULL while current)."""
        o = self._opened()
        c = self._closed()
        return o.join(c, list(ID_COLS), "left").select(*self.columns, "valid_from", "valid_to")

    def _current_with_ids(self) -> DataFrame:
        return self._opened().join(self._closed(), list(ID_COLS), "left_anti")

    def current(self) -> DataFrame:
        return self._current_with_ids().select(*self.columns)

    def as_of_version(self, version: int) -> DataFrame:
        """The table as it stood at ``version``; an unknown or expired version is an error."""
        log = {r.version: r for r in self._log_rows()}
        if version not in log:
            raise HistoryError(f"version {version} does not exist (latest {max(log) if log else None})")
        hz = self.horizon()
        if hz is not None and _naive(log[version].changed_at) < _naive(hz):
            raise HistoryError(f"version {version} was committed before the expiry horizon {hz}")
        o = self._opened().where(F.col("valid_from") <= version)
        c = self._closed().where(F.col("valid_to") <= version)
        return o.join(c, list(ID_COLS), "left_anti").select(*self.columns)

    def version_at(self, moment: dt.datetime) -> int:
        """The latest version committed at or before ``moment``."""
        rows = [r for r in self._log_rows() if _naive(r.changed_at) <= _naive(moment)]
        if not rows:
            raise HistoryError(f"no version was committed at or before {moment}")
        return rows[-1].version

    def as_of_timestamp(self, moment: dt.datetime) -> DataFrame:
        return self.as_of_version(self.version_at(moment))

    def changes(self) -> DataFrame:
        """One row per version: version, operation, rows opened, rows closed, commit time."""
        return self.log().select("version", "operation", "rows_opened", "rows_closed", "changed_at") \
            .orderBy("version")

    # ------------------------------------------------------------ writes

    def _commit(self, opened: DataFrame, closed_ids: DataFrame, operation: str, at=None) -> int:
        version = self.latest_version() + 1
        prior = self._log_rows()
        now = _naive(at) if at is not None else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        if prior and now <= _naive(prior[-1].changed_at):
            now = _naive(prior[-1].changed_at) + dt.timedelta(milliseconds=1)
        rows = opened.select(*self.columns).withColumn("_seq", F.monotonically_increasing_id()) \
            .withColumn("valid_from", F.lit(version).cast("long"))
        stage = staging_path(self.folder, "opened")
        rows.write.mode("error").parquet(stage)
        staged = read_table(self.spark, stage, self._opened_schema())
        _overwrite_partition(staged, self._path("opened"), "valid_from")
        closes = closed_ids.select(*ID_COLS).withColumn("valid_to", F.lit(version).cast("long"))
        cstage = staging_path(self.folder, "closed")
        closes.write.mode("error").parquet(cstage)
        cstaged = read_table(self.spark, cstage, CLOSED_SCHEMA)
        _overwrite_partition(cstaged, self._path("closed"), "valid_to")
        n_open, n_closed = staged.count(), cstaged.count()
        entry = self.spark.createDataFrame([(version, operation, n_open, n_closed, now)], LOG_SCHEMA)
        entry.write.mode("append").parquet(self._path("log"))
        self._log_cache = None
        remove_own_folder(self.spark, stage)
        remove_own_folder(self.spark, cstage)
        return version

    def create(self, at=None) -> int:
        """Version 0 of an empty table."""
        empty = self.spark.createDataFrame([], self.schema)
        return self._commit(empty, self.spark.createDataFrame([], CLOSED_SCHEMA), "CREATE", at)

    def convert(self, df: DataFrame, at=None) -> int:
        """Version 0 holding the rows of an existing table."""
        return self._commit(df.select(*self.columns), self.spark.createDataFrame([], CLOSED_SCHEMA), "CONVERT", at)

    def merge(self, source: DataFrame, keys, on_match: dict[str, Column], on_insert: dict[str, Column],
              at=None) -> int:
        """A merge as one version: matched rows are closed and reopened updated; others are inserted.

        Identical source rows count once and two different source rows for one
        key fail. A NULL key never matches. Expressions use ``src.<col>`` and
        ``tgt.<col>`` as in :func:`paddock.operators.changes.upsert_columns`.
        """
        keys = list(keys)
        src = source.distinct()
        check_distinct_rows_per_key(src, keys)
        cur = self._current_with_ids()
        t = cur.select(*[F.col(c).alias(f"tgt.{c}") for c in self.columns], *ID_COLS)
        s = src.select(*[F.col(c).alias(f"src.{c}") for c in src.columns])
        cond = all_of([t[f"`tgt.{k}`"] == s[f"`src.{k}`"] for k in keys])
        matched = t.join(s, cond, "inner")
        updated = matched.select(*[
            on_match.get(c, F.col(f"`tgt.{c}`")).cast(self.schema[c].dataType).alias(c) for c in self.columns
        ])
        cur_keys = cur.select(*keys).distinct()
        inserted_src = src.join(cur_keys, keys, "left_anti")
        ins = inserted_src.select(*[F.col(c).alias(f"src.{c}") for c in src.columns]).select(*[
            on_insert.get(c, F.lit(None)).cast(self.schema[c].dataType).alias(c) for c in self.columns
        ])
        return self._commit(updated.unionByName(ins), matched.select(*ID_COLS), "MERGE", at)

    def delete(self, predicate: Column, at=None) -> int:
        """Closes the current rows where ``predicate`` is true (NULL keeps the row)."""
        cur = self._current_with_ids()
        gone = cur.where(F.coalesce(predicate, F.lit(False)))
        return self._commit(self.spark.createDataFrame([], self.schema), gone.select(*ID_COLS), "DELETE", at)

    def restore(self, version: int, keys, at=None) -> int:
        """Reopens rows of ``version`` whose non-NULL key is absent now; present rows are left alone."""
        keys = list(keys)
        old = self.as_of_version(version)
        for k in keys:
            old = old.where(F.col(k).isNotNull())
        missing = old.join(self.current().select(*keys).distinct(), keys, "left_anti")
        return self._commit(missing, self.spark.createDataFrame([], CLOSED_SCHEMA), "RESTORE", at)

    def expire(self, retain_hours: float = 168) -> dt.datetime:
        """Drops states closed by versions committed at or before the horizon.

        The horizon is the latest commit time minus ``retain_hours``. Current
        rows stay, the log keeps its rows, and reads of versions committed
        before the horizon fail from now on.
        """
        log = self._log_rows()
        if not log:
            raise HistoryError("nothing to expire")
        horizon = _naive(log[-1].changed_at) - dt.timedelta(hours=retain_hours)
        expired_versions = [r.version for r in log if _naive(r.changed_at) <= horizon]
        # First of all, expired versions become unreadable: a stop while purging leaves none half there.
        self._mark_expiry(horizon, log[-1].version)
        if expired_versions:
            gone = self._closed().where(F.col("valid_to") <= max(expired_versions)).select(*ID_COLS)
            opened = self._opened()
            losing = [r.valid_from for r in opened.join(gone, list(ID_COLS), "left_semi").select("valid_from").distinct().collect()]
            if losing:
                number = max([n for n, _ in self._moves()], default=0) + 1
                keep = opened.where(F.col("valid_from").isin(losing)).join(gone, list(ID_COLS), "left_anti")
                keep.select(*self._opened_schema().fieldNames()).write.mode("overwrite").partitionBy("valid_from").parquet(self._opened_path(number))
                self._mark_expiry(horizon, log[-1].version, number, losing)
            self._empty_old_files(expired_versions)
        return horizon

    def _mark_expiry(self, horizon: dt.datetime, version: int, moved_to: int | None = None, moved: list[int] | None = None) -> None:
        self.spark.createDataFrame([(horizon, version, moved_to, moved)], EXPIRY_SCHEMA).coalesce(1).write.mode("append").parquet(self._path("expiry"))

    def _empty_old_files(self, expired: list[int]) -> None:
        """Empties the files that readers no longer use, also those that a stopped purge left."""
        place, old = {}, [(self._path("closed"), "valid_to", version) for version in expired]
        for number, moved in self._moves():
            old += [(self._opened_path(place.get(version, 0)), "valid_from", version) for version in moved]
            place |= dict.fromkeys(moved, number)
        for path, column, version in old:
            folder = partition_folder(path, column, version)
            if table_exists(self.spark, folder):
                schema = CLOSED_SCHEMA if column == "valid_to" else self._opened_schema()
                schema = T.StructType([f for f in schema if f.name != column])
                if not self.spark.read.schema(schema).parquet(folder).isEmpty():
                    self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)


def _naive(t):
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t)
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def _overwrite_partition(df: DataFrame, path: str, col: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(col).parquet(path))
