"""Aggregates over silver observations: fleet, routes, delays, speeds, quality.

All of these are hash aggregates with map-side partial aggregation, so the
shuffle carries one partial row per group and task, not the observations.
Ranked outputs take their top rows with ``orderBy().limit()``, which Spark
runs as a per-task top-k merged at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.localtime import local_date, utc_date, utc_hour
from transitlake.schema import SILVER_COLUMNS

ON_TIME_EARLY_S = -60
ON_TIME_LATE_S = 300
SPEED_LIMIT_KMH = 50
SPEED_BIN_KMH = 5


def _distinct_vehicles():
    return F.count_distinct("vehicle_number").alias("vehicles")


def fleet_size_per_snapshot(silver: DataFrame) -> DataFrame:
    """Vehicles in service (distinct fleet numbers) and lines per snapshot and mode."""
    return silver.groupBy("timestamp", "transport").agg(
        _distinct_vehicles(), F.count(F.lit(1)).alias("lines")
    )


def route_hourly_stats(silver: DataFrame) -> DataFrame:
    """Observations, vehicles, mean speed and mean delay per route and UTC hour."""
    return silver.groupBy("transport", "route", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("observations"),
        _distinct_vehicles(),
        F.avg("speed").alias("mean_speed"),
        F.avg("delay_seconds").alias("mean_delay"),
    )


def on_time_performance(silver: DataFrame) -> DataFrame:
    """Share of rated observations between 60 s early and 300 s late, per route and local day."""
    rated = silver.where(F.col("delay_seconds").isNotNull())
    out = rated.groupBy("transport", "route", local_date(F.col("timestamp")).alias("service_date")).agg(
        F.count(F.lit(1)).alias("rated"),
        F.count_if(F.col("delay_seconds").between(ON_TIME_EARLY_S, ON_TIME_LATE_S)).alias("on_time"),
    )
    return out.withColumn("share", F.col("on_time") / F.col("rated"))


def top_delayed_routes(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` routes with the highest mean delay, ties by transport then route."""
    rated = silver.where(
        F.col("delay_seconds").isNotNull() & F.col("transport").isNotNull() & F.col("route").isNotNull()
    )
    per_route = rated.groupBy("transport", "route").agg(
        F.avg("delay_seconds").alias("mean_delay"), F.count(F.lit(1)).alias("observations")
    )
    order = [F.col("mean_delay").desc(), F.col("transport").asc(), F.col("route").asc()]
    top = per_route.orderBy(*order).limit(n)
    # The window sees at most n rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "transport", "route", "mean_delay", "observations")


def speed_histogram(silver: DataFrame, bin_kmh: int = SPEED_BIN_KMH) -> DataFrame:
    """Observations per transport mode and speed bin of ``bin_kmh``."""
    bin_start = (F.floor(F.col("speed") / bin_kmh) * bin_kmh).cast("int")
    return (
        silver.where(F.col("speed").isNotNull())
        .groupBy("transport", bin_start.alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("observations"))
    )


def speeding_events(silver: DataFrame, limit_kmh: int = SPEED_LIMIT_KMH) -> DataFrame:
    """Observations reporting a speed above ``limit_kmh``."""
    return silver.where(F.col("speed") > limit_kmh).select(
        "message_id", "line_no", "vehicle_number", "transport", "route", "timestamp", "speed"
    )


def headway_stats(silver: DataFrame) -> DataFrame:
    """Count, mean, min, max and sample deviation of the reported gap to the vehicle ahead."""
    gaps = silver.where(F.col("interval_before").isNotNull())
    gap = F.col("interval_before")
    return gaps.groupBy("transport", "route").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.avg(gap).alias("mean_gap"),
        F.min(gap).alias("min_gap"),
        F.max(gap).alias("max_gap"),
        F.stddev_samp(gap).alias("stddev_gap"),
    )


def transport_route_rollup(silver: DataFrame) -> DataFrame:
    """Counts per route, subtotals per transport mode and a grand total.

    ``level`` is 0 for routes, 1 for transport subtotals and 2 for the total;
    real null keys stay apart from subtotal rows through the level.
    """
    out = silver.rollup("transport", "route").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("observations"),
        _distinct_vehicles(),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return out.select(level.alias("level"), "transport", "route", "observations", "vehicles")


def destination_names(silver: DataFrame) -> DataFrame:
    """Observations per route direction and destination text, compared exactly."""
    return silver.groupBy("transport", "route", "direction_type", "direction_name").agg(
        F.count(F.lit(1)).alias("observations")
    )


def route_service_span(silver: DataFrame) -> DataFrame:
    """First and last observation and vehicles per route and local service day."""
    return silver.groupBy("transport", "route", local_date(F.col("timestamp")).alias("service_date")).agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        _distinct_vehicles(),
    )


def global_speed_sum(silver: DataFrame) -> DataFrame:
    """Sum of all non-null speeds, with row counts: a distributed-aggregate check."""
    return silver.agg(
        F.sum(F.col("speed").cast("bigint")).alias("total_speed"),
        F.count(F.lit(1)).alias("rows"),
        F.count("speed").alias("speed_rows"),
    )


def preview(silver: DataFrame, n: int = 10) -> DataFrame:
    """``n`` rows of the 18 feed columns in a repeatable order."""
    order = [F.col("gtfs_trip_id").asc_nulls_last(), F.col("message_id").asc(), F.col("line_no").asc()]
    return silver.orderBy(*order).limit(n).select(*SILVER_COLUMNS)


def dedup_observations(silver: DataFrame) -> DataFrame:
    """One row per distinct combination of the 18 feed columns, lineage ignored."""
    return silver.select(*SILVER_COLUMNS).dropDuplicates()


def snapshot_quality(silver: DataFrame) -> DataFrame:
    """Per refined message: rows, missing and suspicious values, repeated lines.

    Rows are first counted per distinct feed-column combination within the
    message; the message totals are sums over those, so the distinct count
    comes out of the same two aggregation steps.
    """
    c = F.col
    distinct_rows = silver.groupBy("message_id", *SILVER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))

    def count_where(cond):
        return F.sum(F.when(cond, c("n")).otherwise(0))

    return distinct_rows.groupBy("message_id").agg(
        F.min("timestamp").alias("timestamp"),
        F.sum("n").alias("lines"),
        count_where(c("vehicle_number").isNull()).alias("null_vehicle"),
        count_where(c("speed").isNull()).alias("null_speed"),
        count_where(c("delay_seconds").isNull()).alias("null_delay"),
        count_where((c("longitude") == 0) & (c("latitude") == 0)).alias("zero_position"),
        count_where(c("direction_name") == "").alias("empty_name"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_lines"),
    )


def ingest_latency(silver: DataFrame) -> DataFrame:
    """Rows and commit latency (committed_at - timestamp, seconds) per silver version."""
    latency = (F.unix_micros(F.col("committed_at")) - F.unix_micros(F.col("timestamp"))) / 1e6
    return silver.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(latency).alias("min_latency"),
        F.max(latency).alias("max_latency"),
        F.avg(latency).alias("mean_latency"),
    )


def service_dates(silver: DataFrame) -> DataFrame:
    """The silver rows with their UTC ``service_date``."""
    return silver.withColumn("service_date", utc_date(F.col("timestamp")))
