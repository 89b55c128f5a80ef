"""Column expressions: local time across clock changes, distances, EWKT."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from transitlake.functions.geo import ewkt_point, haversine_m, initial_bearing, parse_ewkt_point
from transitlake.functions.localtime import fix_instant, local_date

UTC = dt.timezone.utc


@pytest.mark.parametrize("ts,seconds,expected", [
    ("2026-03-02 08:00:00", 10 * 3600, "2026-03-02 08:00:00"),        # 10:00 local, UTC+2
    ("2026-03-02 08:00:00", 10 * 3600 + 30, "2026-03-01 08:00:30"),   # 30 s ahead: the day before
    ("2026-03-02 00:30:00", 23 * 3600, "2026-03-01 21:00:00"),        # across local midnight
    ("2026-03-29 02:00:00", 4 * 3600 + 59 * 60, "2026-03-29 01:59:00"),  # after the spring change, UTC+3
    ("2026-03-29 02:00:00", 2 * 3600 + 30 * 60, "2026-03-29 00:30:00"),  # before it, UTC+2
    ("2026-03-29 02:00:00", 3 * 3600 + 30 * 60, None),  # 03:30 did not exist today; the day before is over 24 h back
    ("2026-03-29 01:10:00", 3 * 3600 + 30 * 60, "2026-03-28 01:30:00"),  # 04:10 local: the day before is 23h40m back
    ("2026-10-25 02:00:00", 3 * 3600 + 30 * 60, "2026-10-25 01:30:00"),  # repeated hour: the later one
    ("2026-03-29 01:10:00", 3 * 3600 + 10 * 60, "2026-03-28 01:10:00"),  # skipped today: exactly 24 h back, in UTC+2
    ("2026-10-25 02:00:00", 5 * 3600, "2026-10-24 02:00:00"),  # an hour ahead after the change: exactly 24 h back, in UTC+3
    ("2026-03-02 08:00:00", 86400, None),
    ("2026-03-02 08:00:00", -1, None),
    ("2026-03-02 08:00:00", None, None),
])
def test_fix_instant(spark, ts, seconds, expected):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(ts).replace(tzinfo=UTC), seconds)], "ts timestamp, m bigint")
    got = df.select(fix_instant(F.col("ts"), F.col("m")).alias("f")).first().f
    assert (got.isoformat(sep=" ") if got else None) == expected


def test_local_date(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 28, 22, 30, tzinfo=UTC),),
                                (dt.datetime(2026, 7, 1, 20, 59, tzinfo=UTC),),
                                (dt.datetime(2026, 7, 1, 21, 0, tzinfo=UTC),)], "ts timestamp")
    assert [r.d.isoformat() for r in df.select(local_date(F.col("ts")).alias("d")).collect()] == [
        "2026-03-29", "2026-07-01", "2026-07-02"]


def test_distance_and_bearing(spark):
    df = spark.createDataFrame([(54.6872, 25.2797, 54.6872, 25.2897), (54.0, 25.0, None, 25.0)], "a double, b double, c double, d double")
    rows = df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m"),
                     initial_bearing(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("br")).collect()
    phi = math.radians(54.6872)
    want = 2 * 6371008.8 * math.asin(math.cos(phi) * math.sin(math.radians(0.01) / 2))
    assert rows[0].m == pytest.approx(want, rel=1e-12) and rows[0].br == pytest.approx(90.0, abs=0.01)
    assert rows[1].m is None


def test_ewkt_round_trip(spark):
    df = spark.createDataFrame([(25.2797, 54.6872), (0.0, 0.0), (-0.0000005, 1.0), (None, 1.0)], "x float, y float")
    texts = [r.t for r in df.select(ewkt_point(F.col("x"), F.col("y")).alias("t")).collect()]
    assert texts[:2] == ["SRID=4326;POINT(25.279699 54.687199)", "SRID=4326;POINT(0.000000 0.000000)"]
    assert texts[3] is None
    parsed = spark.createDataFrame([("SRID=4326;POINT(25.2797 54.6872)",), ("POINT(1 2)",)], "g string").select(
        parse_ewkt_point(F.col("g")).alias("p")).collect()
    assert tuple(parsed[0].p) == (25.2797, 54.6872, 4326) and parsed[1].p is None
