"""Physical plans: no Python or shuffle in the parse, filters reaching the scans."""

import re

import pytest
from pyspark.sql import functions as F

from transitlake.operators.drift import map_drift
from transitlake.operators.positions import points_in_viewport, write_spatially_clustered
from transitlake.plans import positions, spatial, tables
from transitlake.session import new_run_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_as_of_read_pushes_the_version_filter(spark, sf001):
    plan = _plan(tables.read_as_of(spark, sf001))
    assert "PushedFilters: [IsNotNull(batch_id), LessThanOrEqual(batch_id,1440)]" in plan


def test_both_sides_of_close_pairs_share_one_scan(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # reused exchanges then show before the run
    try:
        plan = _plan(spatial.bunching_pairs(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("FileScan") == 1
    assert plan.count("ReusedExchange") == 1


def test_map_drift_copies_only_observations_near_the_end_of_a_stretch(spark):
    observations = spark.range(0, 86400, 60).select(
        F.lit(1).alias("vehicle_number"), F.timestamp_seconds("id").alias("timestamp"), F.lit(25.2).alias("longitude"), F.lit(54.7).alias("latitude")
    )
    points = spark.sql("select 1L as id, 1 as vehicle_id, timestamp_seconds(90) as timestamp, 25.2D as x, 54.7D as y")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then has its counts after the run
    try:
        result = map_drift(points, observations)
        assert [r.drift_m for r in result.collect()] == [0]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    nodes, dealt = [result._jdf.queryExecution().executedPlan()], []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Generate":
            dealt.append(node.metrics().apply("numOutputRows").value())
    # 1,440 observations, and the last ten of each of 24 hours once more.
    assert dealt == [1440 + 240]


def test_viewport_filter_reaches_the_clustered_scan(spark, sf001):
    plan = _plan(positions.points_in_viewport(spark, sf001))
    assert "PushedFilters: [IsNotNull(x), IsNotNull(y), GreaterThanOrEqual(x,25.19), LessThanOrEqual(x,25.37)" in plan



def test_clustered_layout_lets_a_box_skip_files(spark, sf001):
    from transitlake.operators.positions import points_in_viewport, write_spatially_clustered
    from transitlake.session import new_run_dir

    path = new_run_dir(spark, "t_layout")
    write_spatially_clustered(positions.map_points(spark, sf001), path, rows_per_file=500)
    inside = points_in_viewport(spark.read.parquet(path))
    touched = inside.select(F.input_file_name()).distinct().count()
    assert touched < len(spark.read.parquet(path).inputFiles())


def test_partitioned_silver_prunes_dates(spark, sf001):
    written = tables.write_silver_partitioned(spark, sf001)
    one_day = written.where(F.col("service_date") == "2026-03-05")
    plan = _plan(one_day)
    assert "PartitionFilters: [isnotnull(service_date" in plan
    assert one_day.count() == written.where(F.to_date("timestamp") == "2026-03-05").count()
