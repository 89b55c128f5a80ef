"""Points kept in order of place: nothing lost or doubled, few files a cell, few files a lookup."""

import random

import pytest
from pyspark.sql import functions as F

from transitlake.session import new_run_dir
from transitlake.sources import layout

SCHEMA = "id long, x double, y double"


def _points(n, seed):
    """Made-up points: a third in one place, some without coordinates, some off the map."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        kind = draw.random()
        if kind < 0.33:
            rows.append((i, 25.2797, 54.6872))
        elif kind < 0.4:
            rows.append((i, None, 54.0) if kind < 0.37 else (i, None, None))
        elif kind < 0.42:
            rows.append((i, draw.choice([-1e6, 1e9]), 0.0))
        else:
            rows.append((i, draw.uniform(25.1, 25.4), draw.uniform(54.6, 54.8)))
    return rows


def _stored(df):
    return sorted(map(str, df.select("id", "x", "y").collect()))


def test_appends_keep_every_point_in_few_files(spark):
    root, limit, given = new_run_dir(spark, "layout"), 100, []
    for day, n in enumerate([30, 400, 1, 250, 90]):
        rows = _points(n, day)
        given += rows
        assert layout.append_points(spark, root, spark.createDataFrame(rows, SCHEMA), f"day {day}", limit)
    stored = layout.read_layout(spark, root)
    assert _stored(stored) == _stored(spark.createDataFrame(given, SCHEMA))
    sizes = [r["count"] for r in stored.groupBy("run", "piece").count().collect()]
    assert limit // 2 <= min(sizes) and max(sizes) <= limit
    assert len(stored.inputFiles()) == len(sizes)
    cells = layout.files_by_cell(stored).collect()
    assert sum(c["points"] for c in cells) == len(given)
    assert all(1 <= c["files"] <= 2 + c["points"] / (limit // 2) for c in cells)
    assert sum(c["cell_x"] is None and c["cell_y"] is None for c in cells) == 1

    box = (25.12, 54.61, 25.14, 54.63)
    inside = layout.read_layout(spark, root, box)
    assert _stored(inside) == _stored(stored.where("x between 25.12 and 25.14 and y between 54.61 and 54.63"))
    assert len(inside.inputFiles()) < len(sizes) / 2
    assert layout.read_layout(spark, root, (0.0, 0.0, 1.0, 1.0)).count() == 0


def test_failed_append_leaves_the_table_and_can_be_repeated(spark):
    root = new_run_dir(spark, "layout")
    first, second = (spark.createDataFrame(_points(60, seed), SCHEMA) for seed in (1, 2))
    layout.append_points(spark, root, first, "a", 50)
    with pytest.raises(Exception, match="made to fail"):
        layout.append_points(spark, root, second.withColumn("id", F.when(F.col("id") < 59, F.col("id")).otherwise(F.raise_error(F.lit("made to fail")))), "b", 50)
    assert _stored(layout.read_layout(spark, root)) == _stored(first)
    assert layout.append_points(spark, root, second, "b", 50)
    assert not layout.append_points(spark, root, second, "b", 50)
    assert _stored(layout.read_layout(spark, root)) == _stored(first.union(second))


def test_no_points_store_nothing(spark):
    root = new_run_dir(spark, "layout")
    assert not layout.append_points(spark, root, spark.createDataFrame([], SCHEMA), "a")
    with pytest.raises(ValueError):
        layout.read_layout(spark, root)
