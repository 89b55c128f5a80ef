"""Day-stitched sequences against a plain pandas computation over whole histories.

Timestamps here are made up so that sessions and dwells cross midnight.
"""

import datetime as dt
import random

import pandas as pd

from transitlake.operators.sequences import feed_gaps, stop_dwell_sessions, vehicle_activity_sessions

SCHEMA = "vehicle_number int, timestamp timestamp, speed int, longitude float, latitude float"


def _rows(seed=7, n=600):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 30, 20, 0, tzinfo=dt.timezone.utc)
    rows = []
    for _ in range(n):
        v = rnd.choice([1, 2, 3, None])
        t = base + dt.timedelta(minutes=rnd.choice(range(0, 3 * 24 * 60, 7)))
        speed = rnd.choice([0, 0, 0, 5, None])
        rows.append((v, t, speed, 25.0 + rnd.random() / 100, 54.0 + rnd.random() / 100))
        if rnd.random() < 0.1:
            rows.append(rows[-1])
    return rows


def _sessions_by_hand(pdf, gap):
    out = []
    for v, g in pdf.dropna(subset=["vehicle_number"]).groupby("vehicle_number"):
        counts = g.groupby("timestamp").size().sort_index()
        start, prev, snaps, obs = None, None, 0, 0
        for t, n in counts.items():
            if prev is not None and (t - prev).total_seconds() > gap:
                out.append((int(v), start, prev, snaps, obs))
                start, snaps, obs = None, 0, 0
            start = start or t
            prev, snaps, obs = t, snaps + 1, obs + n
        out.append((int(v), start, prev, snaps, obs))
    return sorted(out)


def test_activity_sessions(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(
        (r.vehicle_number, pd.Timestamp(r.session_start), pd.Timestamp(r.session_end), r.snapshots, r.observations)
        for r in vehicle_activity_sessions(df, gap_s=1800).collect()
    )
    pdf = pd.DataFrame(rows, columns=["vehicle_number", "timestamp", "speed", "longitude", "latitude"])
    pdf["timestamp"] = pd.to_datetime(pdf["timestamp"]).dt.tz_localize(None)
    assert got == _sessions_by_hand(pdf, 1800)


def test_dwell_sessions(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.vehicle_number, pd.Timestamp(r.dwell_start), pd.Timestamp(r.dwell_end), r.snapshots)
                 for r in stop_dwell_sessions(df).collect())
    pdf = pd.DataFrame(rows, columns=["vehicle_number", "timestamp", "speed", "longitude", "latitude"])
    pdf["timestamp"] = pd.to_datetime(pdf["timestamp"]).dt.tz_localize(None)
    want = []
    for v, g in pdf.dropna(subset=["vehicle_number"]).groupby("vehicle_number"):
        per = g.groupby("timestamp")["speed"].agg(lambda s: (s == 0).any() and not ((s != 0) & s.notna()).any())
        run = None
        for t, standing in per.sort_index().items():
            if standing:
                run = run or [t, t, 0]
                run[1], run[2] = t, run[2] + 1
            elif run:
                want.append((int(v), *run))
                run = None
        if run:
            want.append((int(v), *run))
    assert got == sorted(want)


def test_feed_gaps(spark):
    times = [dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
             for s in [0, 10, 86390, 86410, 90000, 200000, 200001]]
    df = spark.createDataFrame([(None, t, None, None, None) for t in times + times[:2]], SCHEMA)
    got = [(r.rank, r.gap_seconds) for r in feed_gaps(df, n=3).collect()]
    assert got == [(1, 110000), (2, 86380), (3, 3590)]
