"""Streams against batch answers, across restarts, replays and several micro-batches."""

import datetime as dt
import json
import time

from pyspark.sql import functions as F
from transitlake.schema import MESSAGE_SCHEMA
from transitlake.sources.files import names
from transitlake.sources.tables import read_table, table_path
from transitlake.streaming import windows
from transitlake.streaming.lake import new_lake
from transitlake.streaming.replay import read_versions, stage_versions
from transitlake.operators.versions import version_summary, version_watermarks

CAUGHT_UP = {"availableNow": True}


def _records(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _window_rows(spark):
    base = dt.datetime(2024, 1, 1, 8, 0, tzinfo=dt.timezone.utc)

    def row(batch, minute):
        return ("Autobusai", "4G", 30, base + dt.timedelta(minutes=minute), batch, 25.28, 54.68)

    return spark.createDataFrame(
        [row(0, 0), row(1, 30), row(2, 1), row(2, 25), row(3, 22), row(3, 2), row(4, 31)],
        "transport string, route string, speed int, timestamp timestamp, batch_id bigint, "
        "longitude float, latitude float",
    )


def _run_windows(spark, rows, rows_per_file, job):
    lake = new_lake(spark, f"t_{job}_{rows_per_file}")
    stage_versions(rows, lake.path("versions"), rows_per_file)
    stream = read_versions(spark, lake.path("versions"), rows.schema)
    marks = version_watermarks(version_summary(rows), windows.LATENESS_S)
    counts = getattr(windows, job)(stream, marks)
    keys = ["window_start", "transport", "route"] if job == "route_window_counts" else ["window_start", "cell_x", "cell_y"]
    windows.run_update_query(counts, lake.path("log"), lake.checkpoint("w"), CAUGHT_UP).awaitTermination()
    return {(r.window_start.strftime("%H:%M"), r.observations) for r in windows.current_values(
        spark, lake.path("log"), keys).collect()}


def test_window_stream_drops_rows_behind_the_watermark(spark):
    got = _run_windows(spark, _window_rows(spark), 1, "route_window_counts")
    # After version 1 the watermark is 08:20: the row at 08:01 (window 08:00-08:05) is too late,
    # 08:22 and 08:25 fall in open windows; 08:02 in version 3 is too late again.
    assert got == {("08:00", 1), ("08:30", 2), ("08:25", 1), ("08:20", 1)}


def test_windows_do_not_depend_on_versions_per_micro_batch(spark):
    rows = _window_rows(spark)
    for job in ("route_window_counts", "grid_sliding_counts"):
        assert _run_windows(spark, rows, 1, job) == _run_windows(spark, rows, 100, job)


def test_drop_table_removes_data_and_is_repeatable(spark, sf001):
    from transitlake.sources.tables import drop_table

    lake = new_lake(spark, "t_drop")
    table = lake.table("map_positions")
    read_table(spark, sf001, "map_positions").write.saveAsTable(table)
    assert drop_table(spark, table) is True
    assert drop_table(spark, table) is False
    try:
        spark.table(table).count()
    except Exception:
        pass
    else:
        raise AssertionError("a dropped table must not be readable")
    read_table(spark, sf001, "map_positions").limit(0).write.saveAsTable(table)
    assert spark.table(table).count() == 0


def test_map_refresh_restart_adds_nothing(spark, sf001):
    from transitlake.schema import BRONZE_SCHEMA
    from transitlake.sources.files import stream_parquet
    from transitlake.streaming.maps import refresh_map_points

    lake = new_lake(spark, "t_map")
    for _ in range(2):
        bronze = stream_parquet(spark, table_path(sf001, "bronze_gps"), BRONZE_SCHEMA)
        refresh_map_points(bronze, lake.path("points"), lake.checkpoint("points"), CAUGHT_UP).awaitTermination()
    points = spark.read.parquet(lake.path("points"))
    assert points.count() == points.select("message_id", "line_no").distinct().count() > 0


def test_vehicle_state_replay_changes_nothing(spark, sf001):
    from transitlake.streaming.state import StateMerger, current_state

    lake = new_lake(spark, "t_state")
    rows = read_table(spark, sf001, "silver_gps")
    top = rows.agg(F.max("batch_id")).first()[0]
    early, late = rows.where(F.col("batch_id") < top // 2), rows.where(F.col("batch_id") >= top // 2)
    merge = StateMerger(lake.path("state"))
    merge(early, 0)
    merge(late, 1)
    once = sorted(map(tuple, current_state(spark, lake.path("state")).collect()))
    merge(late, 1)
    assert sorted(map(tuple, current_state(spark, lake.path("state")).collect())) == once
    # Late rows arriving after newer ones change nothing either.
    merge(early, 2)
    assert sorted(map(tuple, current_state(spark, lake.path("state")).collect())) == once


def _assert_each_message_once(spark, lake, n):
    ids = {t: sorted(r.message_id for r in spark.table(lake.table(t)).select("message_id").collect()) for t in ("silver", "rejects")}
    assert ids["silver"] == sorted(f"gps_feed-0-{i}" for i in range(n) if i % 5)
    assert ids["rejects"] == sorted(f"gps_feed-0-{i}" for i in range(0, n, 5))


def test_long_histories_replay_in_few_micro_batches(spark):
    from transitlake.streaming.replay import replay

    lake = new_lake(spark, "t_replay_long")
    rows = spark.range(400).selectExpr("id AS batch_id")
    stream, partitions = replay(rows, lake.path("versions"), 10)
    seen = []
    (stream.writeStream.foreachBatch(lambda batch, _: seen.append(sorted(r.batch_id for r in batch.collect())))
     .option("checkpointLocation", lake.checkpoint("r")).trigger(**CAUGHT_UP).start().awaitTermination())
    assert len(seen) <= 8 and sum(seen, []) == list(range(400))
    assert partitions == max(5, spark.sparkContext.defaultParallelism)


def test_vehicle_state_reads_only_the_version_before(spark, sf001):
    from transitlake.streaming.state import StateMerger

    lake = new_lake(spark, "t_state_read")
    merge = StateMerger(lake.path("state"))
    for epoch in range(3):
        merge(read_table(spark, sf001, "silver_gps"), epoch)
    files = merge.previous(spark, 2).inputFiles()
    assert files and all("_epoch=1/" in f for f in files)
