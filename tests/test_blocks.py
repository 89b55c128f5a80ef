"""Block-stitched running maxima against plain Python, with blocks far smaller than the data."""

import datetime as dt
import json
import random
from transitlake.operators.versions import running_max_before, table_history

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _value(minute):
    # A made-up snapshot: a header, one line and a trailer with the given minute.
    stamp = (T0 + dt.timedelta(minutes=minute)).strftime("%a, %d %b %Y %H:%M:%S GMT")
    return json.dumps(f"H,\nA,\nTimestamp,{stamp}\n").encode()


def test_running_max_before_across_blocks(spark):
    rnd = random.Random(9)
    vals = [(i, rnd.randint(0, 100)) for i in range(0, 60, 2)]
    df = spark.createDataFrame(vals, "k long, v long")
    got = {r.k: r.m for r in running_max_before(df, "k", "v", "m", block=5).collect()}
    best = None
    for k, v in vals:
        assert got[k] == best
        best = v if best is None else max(best, v)


def test_table_history_across_blocks(spark):
    batches = [3, 4, 9, 10, 11, 25, 26, 40]
    df = spark.createDataFrame([(b, T0) for b in batches for _ in range(2)], "batch_id long, committed_at timestamp")
    got = {r.batch_id: r.parent_id for r in table_history(df, block=4).collect()}
    assert got == dict(zip(batches, [None] + batches[:-1]))


def test_polar_position_leaves_stops_elsewhere_unchanged(spark):
    from transitlake.operators.clusters import stop_clusters

    near = [(25.28 + i * 0.0002, 54.68, 0, i % 3) for i in range(30)]
    schema = "longitude double, latitude double, speed int, vehicle_number int"
    far = [(10.0, 89.99, 0, 1), (10.0, 90.0, 0, 1), (5.0, -90.0, 0, 1)]
    got = stop_clusters(spark.createDataFrame([*near, *far], schema)).collect()
    assert [(r.anchor_lon, r.anchor_lat, r.points, r.vehicles) for r in got] == [(25.28, 54.68, 30, 3)]
    assert stop_clusters(spark.createDataFrame([], schema)).count() == 0
