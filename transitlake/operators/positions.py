"""The map's point table: building, checking, reading and laying it out by place.

The map database keeps one point per stored observation with a SRID 4326
geometry.  Here geometry is a ``STRUCT<x, y, srid>``; EWKT text is the
exchange format with a spatial database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.geo import (
    GRID_CELL_DEG,
    MAP_VIEWPORT,
    ewkt_point,
    grid_cell,
    in_box,
    make_point,
    parse_ewkt_point,
)

ROUTE_NUMBER = r"^[0-9]+\z"


def build_positions(silver: DataFrame) -> DataFrame:
    """Shape silver observations into the point table, keyed ``message_id-line_no``.

    ``route_id`` is the route label as an integer when it is all digits and
    fits an INT (``4G`` gives null); geometry is null without both coordinates.
    """
    route_id = F.when(F.col("route").rlike(ROUTE_NUMBER), F.col("route").try_cast("int"))
    return silver.select(
        F.concat_ws("-", F.col("message_id"), F.col("line_no").cast("string")).alias("id"),
        F.col("vehicle_number").alias("vehicle_id"),
        "timestamp",
        "speed",
        route_id.alias("route_id"),
        "azimuth",
        make_point(F.col("longitude"), F.col("latitude")).alias("geometry"),
    )


def check_constraints(positions: DataFrame, not_null: list[str], key: str) -> DataFrame:
    """Rows breaking NOT NULL or primary-key rules, one row per key and violation.

    ``occurrences`` counts the key's rows showing the violation; for
    ``duplicate_<key>`` it counts all rows holding the key.  One aggregation
    pass computes every rule.
    """
    per_key = positions.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null],
    )
    checks = [F.struct(F.lit(f"null_{c}").alias("violation"), F.col(f"null_{c}").alias("occurrences")) for c in not_null]
    checks.append(
        F.struct(F.lit(f"duplicate_{key}").alias("violation"),
                 F.when(F.col("_rows") > 1, F.col("_rows")).otherwise(F.lit(0)).alias("occurrences"))
    )
    exploded = per_key.select(key, F.inline(F.array(*checks)))
    return exploded.where(F.col("occurrences") > 0).select(key, "violation", "occurrences")


def check_position_constraints(positions: DataFrame) -> DataFrame:
    """NOT NULL on vehicle_id, timestamp and geometry; ``id`` as primary key."""
    return check_constraints(positions, ["vehicle_id", "timestamp", "geometry"], "id")


def points_as_ewkt(silver: DataFrame) -> DataFrame:
    """Each observation's position as ``SRID=4326;POINT(x y)`` with six decimals."""
    return silver.select("message_id", "line_no", ewkt_point(F.col("longitude"), F.col("latitude")).alias("ewkt"))


def map_points(positions: DataFrame) -> DataFrame:
    """Stored points with parsed geometry and plain x/y columns, all history."""
    geom = parse_ewkt_point(F.col("geometry"))
    return positions.select("id", "vehicle_id", "timestamp", geom.alias("geometry")).select(
        "id", "vehicle_id", "timestamp", "geometry", F.col("geometry.x").alias("x"), F.col("geometry.y").alias("y")
    )


def points_in_viewport(points: DataFrame, box: tuple[float, float, float, float] = MAP_VIEWPORT) -> DataFrame:
    """Map points inside a west, south, east, north box, bounds inclusive."""
    return points.where(in_box(F.col("x"), F.col("y"), box))


def latest_position_per_vehicle(points: DataFrame) -> DataFrame:
    """Each vehicle's most recent point, ties broken by the greatest id.

    ``max_by`` keeps one running candidate per vehicle in the partial
    aggregate, so a busy vehicle costs no more than a quiet one.
    """
    latest = points.groupBy("vehicle_id").agg(
        F.max_by(F.struct("id", "timestamp", "x", "y"), F.struct("timestamp", "id")).alias("_p")
    )
    return latest.select("vehicle_id", "_p.id", "_p.timestamp", "_p.x", "_p.y")


def positions_dedup(positions: DataFrame) -> DataFrame:
    """Of points stored more than once, keep only the first insert (smallest id)."""
    same = ["vehicle_id", "timestamp", "speed", "route_id", "azimuth", "geometry"]
    first = positions.groupBy(*same).agg(F.min("id").alias("id"))
    return first.select("id", "vehicle_id", "timestamp", "speed", "route_id", "azimuth", "geometry")


def vehicles_missing_from_map(silver: DataFrame, positions: DataFrame) -> DataFrame:
    """Vehicle numbers seen on only one side: refined feed or map table."""
    feed = silver.where(F.col("vehicle_number").isNotNull()).select(F.col("vehicle_number").alias("vehicle")).distinct()
    stored = positions.where(F.col("vehicle_id").isNotNull()).select(F.col("vehicle_id").alias("vehicle")).distinct()
    both = feed.withColumn("_f", F.lit(True)).join(stored.withColumn("_m", F.lit(True)), "vehicle", "full_outer")
    side = F.when(F.col("_m").isNull(), F.lit("silver_only")).when(F.col("_f").isNull(), F.lit("map_only"))
    return both.select("vehicle", side.alias("side")).where(F.col("side").isNotNull())


def with_grid_cells(points: DataFrame, cell_deg: float = GRID_CELL_DEG) -> DataFrame:
    """Add ``cell_x``, ``cell_y``: the grid cell of each point (null without x or y)."""
    return points.withColumn("cell_x", grid_cell(F.col("x"), cell_deg)).withColumn(
        "cell_y", grid_cell(F.col("y"), cell_deg)
    )


ROWS_PER_FILE = 1_000_000


def write_spatially_clustered(points: DataFrame, path: str, cell_deg: float = GRID_CELL_DEG,
                              rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write points grouped and sorted by grid cell.

    ``repartitionByRange`` on (cell_x, cell_y) gives each file a compact range
    of cells and the sort inside files keeps Parquet row-group min/max
    statistics tight, so a read with a box filter on x/y skips most files and
    row groups, as the spatial index did.  Files hold about ``rows_per_file``
    rows each, so their number follows the data, not the cluster.
    """
    cells = with_grid_cells(points, cell_deg)
    n = max(1, -(-points.count() // rows_per_file))
    # x and y after the cell let a crowded cell spread over several files.
    laid_out = cells.repartitionByRange(n, "cell_x", "cell_y", "x", "y").sortWithinPartitions("cell_x", "cell_y", "x", "y")
    laid_out.write.mode("errorifexists").parquet(path)

