"""Column expressions shared by the jobs. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The pattern a race's date and start time are read with.
RACE_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"


def concat_strings(a: str | Column, b: str | Column) -> Column:
    """``a``, one space, ``b``; NULL when either side is NULL (unlike concat_ws)."""
    return F.concat(_col(a), F.lit(" "), _col(b))


def upper_case(c: str | Column) -> Column:
    """Upper-case with full Unicode case mapping (so 'ß' becomes 'SS'); NULL stays NULL."""
    return F.upper(_col(c))


def combine_date_time(date: str | Column, time: str | Column) -> Column:
    """A UTC timestamp from a DATE and an ``HH:mm:ss`` text.

    NULL when the time is NULL, empty, a placeholder such as ``\\N`` or ``TBC``,
    or does not fit the pattern (``25:00:00``, ``14:00``). An explicit ``+0000``
    offset pins the instant to UTC whatever the session time zone is.
    """
    text = F.concat(F.date_format(_col(date), "yyyy-MM-dd"), F.lit(" "), _col(time), F.lit(" +0000"))
    return F.try_to_timestamp(text, F.lit(RACE_TIMESTAMP_PATTERN + " Z"))


def load_time(at: dt.datetime | str | None = None) -> Column:
    """The audit time of a run: the query's current time, or a fixed time the caller gives."""
    if at is None:
        return F.current_timestamp()
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return F.lit(at).cast("timestamp")


def stamp_lineage(df: DataFrame, data_source: str, file_date: str, at: dt.datetime | str | None = None) -> DataFrame:
    """Adds ``ingestion_date``, ``data_source`` and ``file_date`` as the last columns."""
    return df.withColumns({
        "ingestion_date": load_time(at),
        "data_source": F.lit(data_source).cast("string"),
        "file_date": F.lit(file_date).cast("string"),
    })


def position_score(position: str | Column, base: int = 11) -> Column:
    """The era-neutral score of a finish: ``base - position``."""
    return F.lit(base) - _col(position)


def lap_time_ms(text: str | Column) -> Column:
    """Milliseconds of an ``m:ss.fff`` lap or session time; NULL for anything else.

    One or more minute digits, exactly two second digits and three fraction digits.
    Times beyond the range of an int (about 35,791 minutes) are NULL too.
    """
    t = _col(text)
    pattern = r"^(\d+):(\d{2})\.(\d{3})$"
    ok = t.rlike(pattern)
    minutes = F.when(ok, F.regexp_extract(t, pattern, 1)).try_cast("decimal(38,0)")
    seconds = F.regexp_extract(t, pattern, 2).try_cast("long")
    millis = F.regexp_extract(t, pattern, 3).try_cast("long")
    value = minutes * 60000 + seconds * 1000 + millis
    return value.try_cast("int")


def all_of(cs: list[Column]) -> Column:
    """AND of the given conditions."""
    return _and(cs)


def _and(cs: list[Column]) -> Column:
    out = cs[0]
    for c in cs[1:]:
        out = out & c
    return out


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
