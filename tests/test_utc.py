import datetime as dt

from pyspark.sql import functions as F

from orderlens.functions import utc

UTC = dt.timezone.utc
INSTANTS = [
    dt.datetime(2024, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=UTC),
    dt.datetime(2025, 3, 3, 2, 30, tzinfo=UTC),
    dt.datetime(1969, 12, 31, 23, 0, tzinfo=UTC),
    dt.datetime(2026, 6, 30, 12, 0, 0, 1, tzinfo=UTC),
]


def test_calendar_fields_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(t,) for t in INSTANTS], "t timestamp")
        rows = df.select(
            utc.utc_date("t").alias("d"),
            utc.utc_year("t").alias("y"),
            utc.utc_month("t").alias("m"),
            utc.utc_hour("t").alias("h"),
            utc.utc_weekday("t").alias("w"),
            utc.utc_month_start("t").alias("ms"),
            utc.micros(utc.utc_hour_start("t")).alias("hs"),
            utc.in_utc_year("t", 2025).alias("in2025"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for t, r in zip(INSTANTS, rows):
        assert r.d == t.date() and r.y == t.year and r.m == t.month and r.h == t.hour
        assert r.w == (t.isoweekday() % 7) + 1
        assert r.ms == t.date().replace(day=1)
        hour_start = t.replace(minute=0, second=0, microsecond=0)
        assert r.hs == int((hour_start - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds() * 1_000_000)
        assert r.in2025 == (t.year == 2025)


def test_seconds_between_keeps_microseconds(spark):
    a = dt.datetime(2025, 1, 1, 0, 0, 1, 500, tzinfo=UTC)
    b = dt.datetime(2025, 1, 1, 0, 0, 0, 0, tzinfo=UTC)
    r = spark.createDataFrame([(a, b)], "a timestamp, b timestamp").select(utc.seconds_between(F.col("a"), F.col("b"))).first()[0]
    assert r == 1.0005
