"""Mean speed along a route, by place on its path and hour of day.

A route's path is found from where its vehicles were: cells of the ground with
enough observations give points, points too close to others are left out, and
the shortest tree that joins the rest is walked from one end of its longest way
to the other.  More observations of the same vehicles change neither the
points' spacing nor their order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.geo import EARTH_RADIUS_M, has_fix, lat_reach_deg, lon_cell_deg
from transitlake.functions.localtime import local_hour

SPACING_M = 50.0
#: Cells with less than this share of the observations of the route's typical cell are stray fixes.
MIN_SHARE = 0.1
#: Places that one task compares with a route's points.
PLACES = 200_000

ROUTE = ["transport", "route"]
VERTICES = "transport string, route string, vertex_no int, longitude double, latitude double"


def _on_sphere(longitude: pd.Series, latitude: pd.Series) -> np.ndarray:
    """Points of the unit sphere: the nearer two are along the ground, the nearer they are in space."""
    lon, lat = np.radians(longitude.to_numpy(float)), np.radians(latitude.to_numpy(float))
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)


def _apart(places: np.ndarray, least: float) -> np.ndarray:
    """Places, in the given order of preference, of which no two are closer than ``least``."""
    kept: list[int] = []
    for i in range(len(places)):
        if not kept or ((places[kept] - places[i]) ** 2).sum(1).min() >= least**2:
            kept.append(i)
    return np.array(kept)


def _tree(places: np.ndarray) -> list[tuple[int, int, float]]:
    """(place, parent, length) of each place but the first in the shortest tree that joins all."""
    best, parent = ((places - places[0]) ** 2).sum(1), np.zeros(len(places), int)
    left, joined = np.arange(1, len(places)), []
    while len(left):
        new = left[best[left].argmin()]
        joined.append((new, parent[new], np.sqrt(best[new])))
        left = left[left != new]
        step = ((places[left] - places[new]) ** 2).sum(1)
        parent[left] = np.where(step < best[left], new, parent[left])
        best[left] = np.minimum(step, best[left])
    return joined


def _along(places: np.ndarray) -> np.ndarray:
    """Places in the order of their way from one end of the tree."""

    def ways(start: int) -> np.ndarray:
        out, queue = np.full(len(places), -1.0), [start]
        out[start] = 0
        while queue:
            here = queue.pop()
            for other, length in near[here]:
                if out[other] < 0:
                    out[other] = out[here] + length
                    queue.append(other)
        return out

    near: list[list[tuple[int, float]]] = [[] for _ in places]
    for a, b, length in _tree(places):
        near[a].append((b, length))
        near[b].append((a, length))
    return np.argsort(ways(int(ways(0).argmax())), kind="stable")


def _path(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values(["support", "longitude", "latitude"], ascending=[False, True, True], ignore_index=True)
    places = _on_sphere(cells["longitude"], cells["latitude"])
    kept = _apart(places, SPACING_M / EARTH_RADIUS_M)
    order = kept[_along(places[kept])]
    if cells["longitude"][order[0]] > cells["longitude"][order[-1]]:
        order = order[::-1]
    out = cells.loc[order, [*ROUTE, "longitude", "latitude"]]
    out.insert(2, "vertex_no", range(1, len(out) + 1))
    return out


def route_paths(rows: DataFrame) -> DataFrame:
    """(transport, route, vertex_no, longitude, latitude): the path of each route's vehicles, one for both directions.

    A route has no more points than the ground it covers has cells.
    """
    height = lat_reach_deg(SPACING_M)
    row = F.floor(F.col("latitude") / height)
    cells = rows.groupBy(*ROUTE, row.alias("cy"), F.floor(F.col("longitude") / lon_cell_deg(SPACING_M, row, height)).alias("cx")).agg(
        F.count("*").alias("support"), F.avg("longitude").alias("longitude"), F.avg("latitude").alias("latitude")
    )
    typical = cells.groupBy(*ROUTE).agg(F.percentile_approx("support", 0.5, 10_000).alias("typical"))
    return cells.join(typical, ROUTE).where(F.col("support") >= MIN_SHARE * F.col("typical")).drop("typical", "cx", "cy").groupBy(*ROUTE).applyInPandas(_path, VERTICES)


def _nearest(places: pd.DataFrame, path: pd.DataFrame) -> pd.DataFrame:
    points, at = _on_sphere(path["longitude"], path["latitude"]), []
    for start in range(0, len(places), 10_000):
        piece = places.iloc[start : start + 10_000]
        at.append((_on_sphere(piece["longitude"], piece["latitude"]) @ points.T).argmax(1))
    found = path.iloc[np.concatenate(at) if at else []].reset_index(drop=True)
    out = found[[*ROUTE, "vertex_no", "longitude", "latitude"]]
    return out.assign(hour=places["hour"].to_numpy(), observations=places["observations"].to_numpy(), speeds=places["speeds"].to_numpy())


def route_speed_profile(traces: DataFrame) -> DataFrame:
    """Observations and mean speed at each point of each route's path, by local hour of day.

    An observation counts at its route's nearest point.  Rows without a speed, a
    route or a fix are left out.
    """
    located = traces.where(has_fix(F.col("longitude"), F.col("latitude")) & F.col("speed").isNotNull() & F.col("transport").isNotNull() & F.col("route").isNotNull())
    rows = located.select(*ROUTE, F.col("longitude").cast("double").alias("longitude"), F.col("latitude").cast("double").alias("latitude"), "speed", local_hour(F.col("timestamp")).alias("hour"))
    places = rows.groupBy(*ROUTE, "longitude", "latitude", "hour").agg(F.count("*").alias("observations"), F.sum("speed").alias("speeds"))
    parts = places.groupBy(*ROUTE).agg(F.ceil(F.count("*") / PLACES).cast("int").alias("parts"))
    dealt = places.join(parts, ROUTE).withColumn("part", F.pmod(F.hash("longitude", "latitude", "hour"), "parts")).drop("parts")
    copies = parts.select(*ROUTE, F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
    paths = route_paths(rows).join(copies, ROUTE)
    found = dealt.groupBy(*ROUTE, "part").cogroup(paths.groupBy(*ROUTE, "part")).applyInPandas(_nearest, VERTICES + ", hour int, observations long, speeds long")
    return found.groupBy(*ROUTE, "vertex_no", "longitude", "latitude", "hour").agg(
        F.sum("observations").alias("observations"), (F.sum("speeds") / F.sum("observations")).alias("mean_speed")
    )
