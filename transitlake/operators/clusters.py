"""Stop locations as connected components of standing positions within 25 m.

Exact single-linkage clustering without emitting all pairs of points:

1. Points are cut into grid cells small enough that any two points of a cell
   are within the link distance, so every cell is connected inside.
2. Only pairs of nearby cells can link.  Each point is sent to the (bounded)
   set of cell pairs it belongs to, and each pair of cells is linked if its
   smallest distance is short enough.  A cell holds a bounded number of
   distinct FLOAT positions, so a group is bounded too.
3. Connected components of the cell graph come from min-label propagation
   with pointer jumping, as Spark joins; each round is checkpointed to the
   shared checkpoint folder so lineage stays short.
"""

from __future__ import annotations

import sys
import math
import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.geo import EARTH_RADIUS_M, has_fix
from transitlake.session import shared_dir

# The grouped functions below run in executors' Python workers; pickling this
# module's functions by value lets them run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINK_DISTANCE_M = 25.0
MIN_POINTS = 20
# Shrinks the cell so rounding can never put two points of a cell beyond the link distance.
_CELL_MARGIN = 1.0 - 1e-6
_SHIFT = 1 << 30
# Side of the square blocks of cells handled by one Python call.
BLOCK = 8


def lat_side(distance_m: float) -> float:
    """Height in degrees of a cell whose points are all within ``distance_m``.

    From the haversine formula: with sin(dlat/2) and cos(lat) sin(dlon/2) each
    at most sin(d/2R)/sqrt(2), sin^2(dist/2R) <= sin^2(d/2R).
    """
    return math.degrees(2 * math.asin(_side_sine(distance_m)))


def _side_sine(distance_m: float) -> float:
    return math.sin(distance_m * _CELL_MARGIN / (2 * EARTH_RADIUS_M)) / math.sqrt(2)


def _lon_span(sine: float, abs_lat: F.Column) -> F.Column:
    """Degrees of longitude that ``sine`` of half the angle spans at a latitude, 180 at most."""
    c = F.cos(F.radians(F.least(abs_lat, F.lit(89.9999))))
    return F.degrees(2 * F.asin(F.least(F.lit(1.0), F.lit(sine) / c)))


def _lon_side(distance_m: float, cy: F.Column) -> F.Column:
    """Width in degrees of the cells of latitude row ``cy``, from the row's own latitudes."""
    nearest_equator = F.least(F.abs(cy), F.abs(cy + 1)) * F.lit(lat_side(distance_m))
    return _lon_span(_side_sine(distance_m), nearest_equator)


def _cell_id(cx: F.Column, cy: F.Column) -> F.Column:
    return (cx + F.lit(_SHIFT)) * F.lit(1 << 32) + (cy + F.lit(_SHIFT))


def _haversine_np(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1.0, np.sqrt(a)))


def _cell_links(own: pd.DataFrame, other: pd.DataFrame, distance_m: float, block: int) -> np.ndarray:
    """Cells of ``other`` holding a point within ``distance_m`` of a point of ``own``.

    Distances are taken in chunks of at most ``block`` pairs, keeping each
    neighbouring point's minimum.
    """
    alat, alon = own["lat"].to_numpy(), own["lon"].to_numpy()
    blat, blon = other["lat"].to_numpy(), other["lon"].to_numpy()
    nearest = np.full(len(blat), np.inf)
    step = max(1, block // len(blat))
    for i in range(0, len(alat), step):
        d = _haversine_np(alat[i:i + step, None], alon[i:i + step, None], blat[None, :], blon[None, :])
        nearest = np.minimum(nearest, d.min(axis=0))
    return np.unique(other["cell"].to_numpy()[nearest <= distance_m])


def _linked(distance_m: float, block: int = 2_000_000):
    """Per block of cells: for each cell, its forward neighbour cells within ``distance_m``."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        found_a, found_b = [], []
        for cell, rows in pdf.groupby("group_cell", sort=False):
            side = rows["side"].to_numpy()
            own, other = rows[side == 0], rows[side == 1]
            if own.empty or other.empty:
                continue
            linked = _cell_links(own, other, distance_m, block)
            found_a.extend([int(cell)] * len(linked))
            found_b.extend(int(c) for c in linked)
        return pd.DataFrame({"cell_a": found_a, "cell_b": found_b}, dtype="int64")

    return run


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, label``: the smallest node id of each node's component.

    ``nodes`` has ``node``; ``edges`` has ``src, dst``.  Each round sends every
    node's label across its edges, keeps the minimum, then jumps each label to
    its own label (pointer jumping); rounds end when no label changes.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        sent = both.join(labels, both.src == labels.node).select(F.col("dst").alias("node"), "label")
        best = labels.unionByName(sent).groupBy("node").agg(F.min("label").alias("label"))
        jump = best.alias("n").join(best.alias("l"), F.col("n.label") == F.col("l.node"), "left").select(
            F.col("n.node").alias("node"), F.least(F.col("n.label"), F.coalesce(F.col("l.label"), F.col("n.label"))).alias("label")
        ).checkpoint()
        changed = jump.alias("a").join(labels.alias("b"), "node").where(F.col("a.label") != F.col("b.label")).limit(1).count()
        labels = jump
        if changed == 0:
            return labels


def _seen(silver: DataFrame) -> DataFrame:
    """Standing observations per position and vehicle, folded map-side in one pass over the rows."""
    standing = silver.where((F.col("speed") == 0) & has_fix(F.col("longitude"), F.col("latitude"))).select(
        F.col("longitude").cast("double").alias("lon"), F.col("latitude").cast("double").alias("lat"), "vehicle_number"
    )
    return standing.groupBy("lon", "lat", "vehicle_number").agg(F.count(F.lit(1)).alias("n")).checkpoint()


def _labelled(seen: DataFrame, distance_m: float) -> DataFrame:
    """``lon, lat, observations, label``: every standing position with its component's label."""
    points = seen.groupBy("lon", "lat").agg(F.sum("n").alias("observations"))
    dlat = lat_side(distance_m)
    cy = F.floor(F.col("lat") / dlat).cast("bigint")
    cells = points.withColumn("cy", cy).withColumn(
        "cx", F.floor(F.col("lon") / _lon_side(distance_m, F.col("cy"))).cast("bigint")
    ).withColumn("cell", _cell_id(F.col("cx"), F.col("cy"))).checkpoint()

    own = cells.select(F.col("cell").alias("group_cell"), F.col("cx").alias("gx"), F.col("cy").alias("gy"),
                       F.lit(0).alias("side"), "cell", "lon", "lat")
    # Each point also joins the groups of the cells before its own, in row order, that its links can
    # reach; so each unordered pair of cells is tested once.
    reach_lat = math.degrees(distance_m / EARTH_RADIUS_M)
    reach_lon = _lon_span(math.sin(distance_m / (2 * EARTH_RADIUS_M)), F.abs("lat") + reach_lat)
    rows = F.sequence(F.col("cy") - (int(reach_lat / dlat) + 1), F.col("cy"))
    near = cells.select("cell", "lon", "lat", "cx", "cy", reach_lon.alias("reach"), F.explode(rows).alias("gy"))
    near = near.withColumn("width", _lon_side(distance_m, F.col("gy")))
    edge = lambda lon: F.floor(lon / F.col("width")).cast("bigint")
    as_neighbour = near.select(
        "cell", "lon", "lat", "cx", "cy", "gy",
        F.explode(F.sequence(edge(F.col("lon") - F.col("reach")), edge(F.col("lon") + F.col("reach")))).alias("gx"),
    ).where((F.col("gy") < F.col("cy")) | (F.col("gx") < F.col("cx"))).select(
        _cell_id(F.col("gx"), F.col("gy")).alias("group_cell"), "gx", "gy", F.lit(1).alias("side"), "cell", "lon", "lat"
    )
    occupied = cells.select(F.col("cell").alias("group_cell")).distinct()
    candidates = own.unionByName(as_neighbour.join(occupied, "group_cell", "left_semi"))
    # Cells are handled in blocks of BLOCK x BLOCK, one Python call per block.
    blocked = candidates.withColumn(
        "block", F.struct(F.floor(F.col("gx") / BLOCK).alias("bx"), F.floor(F.col("gy") / BLOCK).alias("by"))
    ).drop("gx", "gy")
    links = blocked.groupBy("block").applyInPandas(_linked(distance_m), "cell_a long, cell_b long")
    nodes = cells.select(F.col("cell").alias("node")).distinct()
    labels = connected_components(nodes, links.select(F.col("cell_a").alias("src"), F.col("cell_b").alias("dst")))
    return cells.join(labels.withColumnRenamed("node", "cell"), "cell").select("lon", "lat", "observations", "label")


def clustered_points(silver: DataFrame, distance_m: float = LINK_DISTANCE_M, min_points: int = MIN_POINTS) -> DataFrame:
    """``lon, lat, anchor_lon, anchor_lat``: each point of a stop cluster with the cluster's smallest point."""
    shared_dir(silver.sparkSession)
    labelled = _labelled(_seen(silver), distance_m).checkpoint()
    anchors = labelled.groupBy("label").agg(
        F.min(F.struct("lon", "lat")).alias("anchor"), F.count(F.lit(1)).alias("points")
    ).where(F.col("points") >= min_points)
    return labelled.join(anchors, "label").select(
        "lon", "lat", F.col("anchor.lon").alias("anchor_lon"), F.col("anchor.lat").alias("anchor_lat")
    )


def stop_clusters(silver: DataFrame, distance_m: float = LINK_DISTANCE_M, min_points: int = MIN_POINTS) -> DataFrame:
    """Clusters of standing positions linked within ``distance_m``, with at least ``min_points`` points."""
    shared_dir(silver.sparkSession)
    seen = _seen(silver)
    labelled = _labelled(seen, distance_m)
    per_cluster = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("observations").alias("observations"),
        F.min(F.struct("lon", "lat")).alias("anchor"),
        F.avg("lon").alias("center_lon"),
        F.avg("lat").alias("center_lat"),
    ).where(F.col("points") >= min_points)
    point_label = labelled.select("lon", "lat", "label")
    # One row per (position, vehicle), so a position repeated in many rows joins once per vehicle.
    vehicles = seen.join(point_label, ["lon", "lat"]).groupBy("label").agg(
        F.count_distinct("vehicle_number").alias("vehicles")
    )
    out = per_cluster.join(vehicles, "label", "left").select(
        F.col("anchor.lon").alias("anchor_lon"), F.col("anchor.lat").alias("anchor_lat"),
        "points", "observations", F.coalesce("vehicles", F.lit(0)).alias("vehicles"), "center_lon", "center_lat",
    )
    return out
