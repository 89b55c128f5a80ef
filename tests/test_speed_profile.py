"""The speed profile's path and counts, checked on all traces."""

import numpy as np
import pandas as pd

from transitlake.functions.geo import EARTH_RADIUS_M
from transitlake.operators import speed_profile


def _sphere(df):
    return speed_profile._on_sphere(df["longitude"], df["latitude"]) * EARTH_RADIUS_M


def test_profile_follows_the_routes(spark, sf001, monkeypatch):
    monkeypatch.setattr(speed_profile, "PLACES", 1_000)
    traces = spark.read.parquet(f"{sf001}/vehicle_traces.parquet")
    profile = speed_profile.route_speed_profile(traces).toPandas()
    rows = traces.where("speed IS NOT NULL AND transport IS NOT NULL AND route IS NOT NULL AND longitude <> 0 AND latitude <> 0").toPandas()
    assert profile.observations.sum() == len(rows)
    assert np.isclose((profile.observations * profile.mean_speed).sum(), rows.speed.sum())
    for key, own in rows.groupby(["transport", "route"]):
        path = profile[(profile.transport == key[0]) & (profile.route == key[1])].drop_duplicates("vertex_no").sort_values("vertex_no")
        points, places = _sphere(path), _sphere(own)
        apart = np.sqrt(((points[:, None] - points) ** 2).sum(2)) + 1e9 * np.eye(len(points))
        assert apart.min() >= 25
        distance = np.sqrt(((places[:, None] - points) ** 2).sum(2))
        assert (distance.min(1) <= 100).mean() >= 0.95
        counts = pd.Series(path.vertex_no.to_numpy()[distance.argmin(1)]).value_counts().sort_index()
        assert (counts == profile[(profile.transport == key[0]) & (profile.route == key[1])].groupby("vertex_no").observations.sum()).all()
        steps = own.assign(at=path.vertex_no.to_numpy()[distance.argmin(1)]).sort_values("timestamp")
        moves = steps.groupby(["vehicle_number", "trip_start_minutes", "direction_type"])["at"].diff()
        ahead = {d: (moves[(steps.direction_type == d) & (moves != 0) & moves.notna()] > 0).mean() for d in ("A>B", "B>A")}
        assert max(ahead.values()) >= 0.75 and min(ahead.values()) <= 0.25, (key, ahead)


def test_more_of_the_same_rows_change_no_path(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/vehicle_traces.parquet").where("speed IS NOT NULL AND longitude <> 0")
    once, thrice = ({tuple(r)[:3] for r in speed_profile.route_paths(x).collect()} for x in (rows, rows.unionByName(rows).unionByName(rows)))
    assert once and once == thrice
