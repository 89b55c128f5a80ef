"""Points stored in order of place, with new ones joining the order.

Points are ordered along a Z-order curve, first by grid cell and then within
it.  Each file holds a stretch of the curve.  An append rewrites only the files
whose stretch gets new points, and splits those that grow beyond the limit into
even parts, so every file but a table's first stays at least half full.  A
point's cell therefore lies in few files, however many appends there were.

``<root>/files`` has one folder per file, ``<root>/index`` one list per version
with the stretch, size and bounds of that version's files.  A version counts
once its empty marker in ``<root>/versions`` exists, which is made in one step:
readers see the table before or after an append, and one that failed leaves
nothing to see.  Files that an append replaced stay for those who still read them.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.geo import GRID_CELL_DEG, grid_cell
from transitlake.session import run_id
from transitlake.sources.files import file_system, get_text, names, put_text
from transitlake.sources.locks import sole_writer

ROWS_PER_FILE = 1_000_000
_CELL_BITS, _INNER_BITS = 16, 15


def _spread(bits: np.ndarray) -> np.ndarray:
    """The low 31 bits of each number, with a zero before each bit."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        bits = (bits | bits << shift) & mask
    return bits


def place_keys(x: np.ndarray, y: np.ndarray, cell_deg: float = GRID_CELL_DEG) -> np.ndarray:
    """Where points stand on the curve; the points of a grid cell stand together.

    Points without x or y (NaN) come first.  Points outside of the numbered
    cells come last, by a hash of their cell.
    """
    half, inner = 1 << (_CELL_BITS - 1), 1 << _INNER_BITS
    missing = np.isnan(x) | np.isnan(y)
    x, y = np.where(missing, 0.0, x) / cell_deg, np.where(missing, 0.0, y) / cell_deg
    cells = np.floor(x), np.floor(y)
    outside = (np.abs(cells[0] + 0.5) > half) | (np.abs(cells[1] + 0.5) > half)
    along = [_spread(np.where(outside, 0, (cell + half) * inner + np.minimum((c - cell) * inner, inner - 1)).astype(np.int64)) for c, cell in zip((x, y), cells)]
    hashed = pd.util.hash_pandas_object(pd.DataFrame({"x": cells[0], "y": cells[1]}), index=False).to_numpy()
    keys = np.where(outside, (hashed >> np.uint64(2)).astype(np.int64) | 1 << 62, along[0] << 1 | along[1])
    return np.where(missing, -1, keys)


def _versions(spark: SparkSession, root: str) -> list[tuple[int, str, str]]:
    """(number, run, append) of each version, oldest first."""
    found = (n.split("~", 2) for n in names(spark, f"{root}/versions") if n.count("~") >= 2)
    return sorted((int(number), run, append) for number, run, append in found)


def _index(spark: SparkSession, root: str, versions: list[tuple[int, str, str]]) -> list[dict]:
    """The files of the last version, in order of place."""
    return [json.loads(line) for line in get_text(spark, f"{root}/index", versions[-1][1]).splitlines()] if versions else []


def _read(spark: SparkSession, root: str, files: list[dict]) -> DataFrame:
    """The rows of some files, with ``run`` and ``piece``, which name the file."""
    return spark.read.option("basePath", f"{root}/files").parquet(*[f"{root}/files/run={f['run']}/piece={f['piece']}" for f in files])


def read_layout(spark: SparkSession, root: str, box: tuple[float, float, float, float] | None = None) -> DataFrame:
    """The stored points, each with ``run`` and ``piece`` of its file.

    With ``box`` (west, south, east, north) only the points inside it, from the
    files that may hold any.  The table must have had an append.
    """
    root = root.rstrip("/")
    every = _index(spark, root, _versions(spark, root))
    if not every:
        raise ValueError(f"nothing was appended to {root} yet")
    if box is None:
        return _read(spark, root, every).drop("place")
    west, south, east, north = box
    near = [f for f in every if f["west"] is not None and f["west"] <= east and f["east"] >= west and f["south"] <= north and f["north"] >= south]
    points = _read(spark, root, near or every[:1]).drop("place")
    return points.where(F.col("x").between(west, east) & F.col("y").between(south, north))


def _split(rows: DataFrame, folder: str, total: int, rows_per_file: int) -> DataFrame:
    """``rows`` with the ``piece`` of their stretch (``target``): even pieces of at most ``rows_per_file`` rows.

    The rows are ordered once and stored in ``folder``, so that each one's
    position in its stretch can be counted.
    """
    # The row number lets any number of points in one place spread over tasks.
    order = ["target", "place", "row"]
    ordered = rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(-(-total // (4 * rows_per_file)), *order).sortWithinPartitions(*order)
    ordered.drop("row").withColumn("at", F.monotonically_increasing_id()).write.parquet(folder)
    ordered = rows.sparkSession.read.parquet(folder).withColumn("task", F.shiftright("at", 33))
    sizes = ordered.groupBy("target", "task").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first_at"))
    sizes = sizes.selectExpr("target", "task", "first_at", "sum(n) over (partition by target order by task) - n as before", "sum(n) over (partition by target) as whole")
    part = F.expr(f"(before + at - first_at) * ceil(whole / {rows_per_file}) div whole")
    # No stretch has more pieces than this, which keeps the numbers of its pieces apart from others'.
    most = F.lit(-(-total // rows_per_file)).cast("long")
    return ordered.join(sizes, ["target", "task"]).withColumn("piece", F.col("target") * most + part)


def append_points(spark: SparkSession, root: str, points: DataFrame, append: str, rows_per_file: int = ROWS_PER_FILE, cell_deg: float = GRID_CELL_DEG) -> bool:
    """Let ``points`` (x, y and any other columns but place, run and piece) join the table in ``root``.

    ``append`` names this delivery, a date for example, without slashes.  A name that the table
    already has is skipped, so a delivery can be repeated after a failure
    without doubling points.  Returns whether anything was stored.
    """
    root = root.rstrip("/")
    with sole_writer(spark, f"{root}/writer"):
        versions = _versions(spark, root)
        if append in {name for _, _, name in versions}:
            return False
        files = _index(spark, root, versions)
        starts = np.array([f["first"] for f in files[1:]], np.int64)

        @F.pandas_udf("place long, target int")
        def stand(x: pd.Series, y: pd.Series) -> pd.DataFrame:
            keys = place_keys(x.to_numpy(), y.to_numpy(), cell_deg)
            return pd.DataFrame({"place": keys, "target": np.searchsorted(starts, keys, "right").astype(np.int32)})

        run = f"r{run_id()}"
        placed = points.withColumn("stand", stand("x", "y")).select(*points.columns, "stand.place", "stand.target")
        placed.write.parquet(f"{root}/arrived/{run}")
        rows = spark.read.schema(placed.schema).parquet(f"{root}/arrived/{run}")
        grown = {r["target"]: r["n"] for r in rows.groupBy("target").agg(F.count(F.lit(1)).alias("n")).collect()}
        if not grown:
            return False
        if files:
            numbers = spark.createDataFrame(pa.Table.from_pylist([{"run": files[t]["run"], "piece": files[t]["piece"], "target": t} for t in grown]))
            numbers = numbers.withColumn("target", F.col("target").cast("int"))
            rows = rows.unionByName(_read(spark, root, [files[t] for t in grown]).join(numbers, ["run", "piece"]).drop("run", "piece"))
        sizes = {t: n + (files[t]["rows"] if files else 0) for t, n in grown.items()}
        total = sum(sizes.values())
        if max(sizes.values()) > rows_per_file:
            rows = _split(rows, f"{root}/ordered/{run}", total, rows_per_file)
        else:
            rows = rows.withColumn("piece", F.col("target").cast("long"))
        pieces = rows.select(*points.columns, "place", "piece").repartition("piece").sortWithinPartitions("piece", "place")
        pieces.write.partitionBy("piece").parquet(f"{root}/files/run={run}")

        bounds = [F.min("x").alias("west"), F.min("y").alias("south"), F.max("x").alias("east"), F.max("y").alias("north")]
        written = spark.read.schema(pieces.schema).parquet(f"{root}/files/run={run}")
        new = written.groupBy("piece").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"), *bounds)
        new = [{"run": run, **f.asDict()} for f in new.collect()]
        if sum(f["rows"] for f in new) != total:
            raise RuntimeError(f"files of {run} in {root} hold other points than were given; the table is as it was")
        kept = [f for t, f in enumerate(files) if t not in grown]
        index = sorted([*kept, *new], key=lambda f: (f["first"], f["rows"]))
        put_text(spark, f"{root}/index", run, "\n".join(map(json.dumps, index)))
        path_of, fs = file_system(spark, root)
        for passing in ("arrived", "ordered"):
            fs.delete(path_of(f"{passing}/{run}"), True)
        put_text(spark, f"{root}/versions", f"{versions[-1][0] + 1 if versions else 0}~{run}~{append}", "")
    return True


def files_by_cell(stored: DataFrame, cell_deg: float = GRID_CELL_DEG) -> DataFrame:
    """(cell_x, cell_y, points, files) of each grid cell; points without x or y share one row."""
    cell = F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), F.struct(grid_cell(F.col("x"), cell_deg).alias("x"), grid_cell(F.col("y"), cell_deg).alias("y")))
    by_file = stored.groupBy(cell.alias("cell"), "run", "piece").agg(F.count(F.lit(1)).alias("n"))
    return by_file.groupBy("cell").agg(F.sum("n").alias("points"), F.count(F.lit(1)).alias("files")).select(
        F.col("cell.x").alias("cell_x"), F.col("cell.y").alias("cell_y"), "points", "files"
    )
