"""The ground that each route serves: the smallest convex shape around its positions."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.geo import has_fix

#: A square degree in the city.
SQUARE_DEGREE_KM2 = 7147.0
#: Width of the strips of longitude whose corners are found before a route's.
STRIP_DEG = 0.01

ROUTE = ["transport", "route"]
CORNERS = "transport string, route string, corner int, longitude float, latitude float"


def _side(points: list[tuple[Fraction, Fraction]]) -> list[int]:
    """Corners of the side to the right of the way through points from west to east, the last left out."""
    kept: list[int] = []
    for i, (x, y) in enumerate(points):
        while len(kept) > 1:
            (ax, ay), (bx, by) = points[kept[-2]], points[kept[-1]]
            if (bx - ax) * (y - ay) > (by - ay) * (x - ax):
                break
            kept.pop()
        kept.append(i)
    return kept[:-1]


def _corners(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates(["longitude", "latitude"]).sort_values(["longitude", "latitude"], ignore_index=True)
    points = [(Fraction(float(x)), Fraction(float(y))) for x, y in zip(rows["longitude"], rows["latitude"])]
    order = _side(points) + [len(points) - 1 - i for i in _side(points[::-1])] or [0]
    return rows.loc[order, [*ROUTE, "longitude", "latitude"]].assign(corner=range(len(order)))[[*ROUTE, "corner", "longitude", "latitude"]]


def route_service_area(silver: DataFrame) -> DataFrame:
    """(transport, route, hull, area_km2) for each route with a position.

    ``hull`` lists the corners counter-clockwise from the westernmost one.  Only
    the outermost positions of a longitude can be corners, so all others fall
    away before the shuffle; strips of a route are then reduced to their own
    corners before these meet.
    """
    located = silver.where(has_fix(F.col("longitude"), F.col("latitude")) & F.col("transport").isNotNull() & F.col("route").isNotNull())
    outer = located.groupBy(*ROUTE, "longitude").agg(F.array(F.min("latitude"), F.max("latitude")).alias("ends"))
    outer = outer.select(*ROUTE, "longitude", F.explode("ends").alias("latitude"))
    strips = outer.groupBy(*ROUTE, F.floor(F.col("longitude") / STRIP_DEG)).applyInPandas(_corners, CORNERS)
    corners = strips.groupBy(*ROUTE).applyInPandas(_corners, CORNERS)
    point = F.struct("corner", "longitude", "latitude")
    hulls = corners.groupBy(*ROUTE).agg(F.transform(F.sort_array(F.collect_list(point)), lambda p: F.struct(p["longitude"].alias("longitude"), p["latitude"].alias("latitude"))).alias("hull"))
    x, y = (lambda i, c=c: F.get("hull", F.pmod(i, F.size("hull")))[c].cast("double") - F.get("hull", F.lit(0))[c].cast("double") for c in ("longitude", "latitude"))
    twice = F.transform(F.sequence(F.lit(0), F.size("hull") - 1), lambda i: x(i) * y(i + 1) - x(i + 1) * y(i))
    return hulls.withColumn("area_km2", F.when(F.size("hull") < 3, 0.0).otherwise(F.aggregate(twice, F.lit(0.0), lambda a, b: a + b) / 2 * SQUARE_DEGREE_KM2))
