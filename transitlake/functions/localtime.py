"""The city's local time, computed from UTC instants without a session zone.

The city keeps UTC+2 and, in summer, UTC+3; clocks change at 01:00 UTC on the
last Sundays of March and October.  All expressions work on epoch seconds,
so their results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STANDARD_OFFSET_S = 2 * 3600
SUMMER_OFFSET_S = 3 * 3600
DAY_S = 86400


def is_summer_time(epoch_s: Column) -> Column:
    """Whether the city keeps summer time at an instant given as epoch seconds.

    With days counted from 01:00 to 01:00 UTC the clocks change between two days.
    The next Sunday after a day falls in April to October exactly from the last
    Sunday of March until the day before the last Sunday of October.
    """
    day = F.date_from_unix_date(F.floor((epoch_s - 3600) / DAY_S).cast("int"))
    return F.abs(F.month(F.next_day(day, "Sun")) - 7) <= 3


def utc_offset_s(epoch_s: Column) -> Column:
    """The city's UTC offset in seconds at an instant given as epoch seconds."""
    return F.when(is_summer_time(epoch_s), F.lit(SUMMER_OFFSET_S)).otherwise(F.lit(STANDARD_OFFSET_S))


def local_date(ts: Column) -> Column:
    """The city's calendar date of a timestamp."""
    s = F.unix_seconds(ts)
    return F.date_from_unix_date(F.floor((s + utc_offset_s(s)) / DAY_S).cast("int"))


def local_hour(ts: Column) -> Column:
    """The city's hour of day (0-23) of a timestamp."""
    s = F.unix_seconds(ts)
    return F.floor(F.pmod(s + utc_offset_s(s), F.lit(DAY_S)) / 3600).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY_S).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def fix_instant(ts: Column, seconds_of_day: Column) -> Column:
    """The latest whole-second instant at or before ``ts``, at most a day earlier,
    whose local wall clock reads ``seconds_of_day``; null if there is none.

    For each of the two offsets, the latest instant with that reading is tried and,
    in case that is ``ts`` itself, the one a day earlier; it counts only if the city
    really kept that offset then.  The expression stays short, since the JVM never
    compiles a generated method of over 8,000 bytes and interprets it for each row.
    """
    t = F.unix_seconds(ts)
    m = seconds_of_day
    candidates = []
    for offset in (STANDARD_OFFSET_S, SUMMER_OFFSET_S):
        for latest in (t, t - 1):
            c = latest - F.pmod(latest + offset - m, F.lit(DAY_S))
            kept = is_summer_time(c) if offset == SUMMER_OFFSET_S else ~is_summer_time(c)
            candidates.append(F.when(kept, c))
    in_range = m.isNotNull() & (m >= 0) & (m < DAY_S)
    return F.when(in_range, F.timestamp_seconds(F.greatest(*candidates)))
