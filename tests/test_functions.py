"""Column expressions on small rows, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from paddock.functions import combine_date_time, concat_strings, lap_time_ms, position_score, upper_case


def test_combine_date_time_reads_only_full_times(spark):
    rows = [
        (dt.date(2021, 3, 28), "15:00:00"),
        (dt.date(2021, 3, 28), "\\N"),
        (dt.date(2021, 3, 28), ""),
        (dt.date(2021, 3, 28), None),
        (dt.date(2021, 3, 28), "25:00:00"),
        (dt.date(2021, 3, 28), "14:00"),
        (dt.date(2021, 3, 28), "TBC"),
    ]
    df = spark.createDataFrame(rows, "d date, t string")
    got = [r[0] for r in df.select(combine_date_time("d", "t")).collect()]
    assert got[0] == dt.datetime(2021, 3, 28, 15, 0)
    assert got[1:] == [None] * 6


def test_combine_date_time_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(dt.date(2021, 3, 28), "15:00:00")], "d date, t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        epoch = df.select(F.unix_timestamp(combine_date_time("d", "t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert epoch == int(dt.datetime(2021, 3, 28, 15, tzinfo=dt.timezone.utc).timestamp())


def test_concat_strings_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ann ", "Lee"), (None, "Lee"), ("Ann", None)], "a string, b string")
    assert [r[0] for r in df.select(concat_strings("a", "b")).collect()] == ["Ann  Lee", None, None]


def test_upper_case_uses_full_case_mapping(spark):
    df = spark.createDataFrame([("straße",), ("émile",), (None,)], "s string")
    assert [r[0] for r in df.select(upper_case("s")).collect()] == ["STRASSE", "ÉMILE", None]


def test_lap_time_ms_accepts_only_minutes_seconds_millis(spark):
    texts = ["1:31.988", "12:03.004", "0:59.999", "\\N", "", None, "1:5.123", "91.988", "1:31.98", "x:31.988",
             "99999:00.000", "9" * 40 + ":00.000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lap_time_ms("t")).collect()]
    assert got == [91988, 723004, 59999, None, None, None, None, None, None, None, None, None]


def test_position_score(spark):
    df = spark.createDataFrame([(1,), (10,), (None,)], "p int")
    assert [r[0] for r in df.select(position_score("p", 11)).collect()] == [10, 1, None]
