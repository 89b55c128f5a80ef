"""Ordered sequences per vehicle without holding a vehicle's whole history in one task.

Rows are first reduced to one row per vehicle and snapshot time, with
map-side partial aggregation, so repeated copies never crowd one task.  Each
UTC day is then cut into fragments (pieces of sessions, runs of standing
snapshots) with windows that never span more than one vehicle-day.  Only the
fragments, a few rows per vehicle and day, are ordered per vehicle to join
pieces across midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_S = 86400
_DAY = "_day"


def _day_of(ts: str) -> Column:
    return F.floor(F.unix_seconds(F.col(ts)) / DAY_S)


def _running(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def vehicle_activity_sessions(silver: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Per vehicle, sessions of observations split where ``gap_s`` passes without one.

    Rows from the last ``gap_s`` seconds of a day are also copied into the next
    day's bucket as context, so every session start is found inside a bucket:
    a first row without context in reach starts a session, since its gap is
    longer than ``gap_s``.
    """
    rows = silver.where(F.col("vehicle_number").isNotNull()).select(
        "vehicle_number", "timestamp", _day_of("timestamp").alias(_DAY), F.lit(False).alias("_ctx")
    )
    context = rows.where(F.unix_seconds("timestamp") >= (F.col(_DAY) + 1) * DAY_S - gap_s).select(
        "vehicle_number", "timestamp", (F.col(_DAY) + 1).alias(_DAY), F.lit(True).alias("_ctx")
    )
    # Aggregating before any shuffle folds repeated rows map-side, so a vehicle-day
    # with a huge share of copies still reaches the window as distinct times only.
    per_time = rows.unionByName(context).groupBy("vehicle_number", _DAY, "timestamp").agg(
        F.count_if(~F.col("_ctx")).alias("n"), F.min("_ctx").alias("_ctx")
    )
    w = Window.partitionBy("vehicle_number", _DAY).orderBy("timestamp")
    gap = F.unix_seconds("timestamp") - F.unix_seconds(F.lag("timestamp").over(w))
    starts = per_time.withColumn("_start", ~F.col("_ctx") & F.coalesce(gap > gap_s, F.lit(True)))
    framed = starts.withColumn("_frag", F.sum(F.col("_start").cast("int")).over(_running(w)))
    fragments = framed.where(~F.col("_ctx")).groupBy("vehicle_number", _DAY, "_frag").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("snapshots"), F.sum("n").alias("observations"),
    )
    # Fragment 0 of a day continues the session open at the end of the day before.
    order = Window.partitionBy("vehicle_number").orderBy(_DAY, "_frag")
    marker = F.when(F.col("_frag") > 0, F.col("first"))
    chained = fragments.withColumn("session_start", F.last(marker, ignorenulls=True).over(_running(order)))
    return chained.groupBy("vehicle_number", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("snapshots").alias("snapshots"),
        F.sum("observations").alias("observations"),
    )


def stop_dwell_sessions(silver: DataFrame) -> DataFrame:
    """Runs of consecutive snapshots in which a vehicle stood still.

    An observation (a vehicle's distinct timestamp) is standing when one of
    its rows reports speed 0 and none reports another speed.  Runs are cut
    per day into fragments; a fragment that opens its day continues the
    previous fragment when that one closed its own day and no day between
    them had observations.
    """
    speed = F.col("speed")
    obs = (
        silver.where(F.col("vehicle_number").isNotNull())
        .withColumn(_DAY, _day_of("timestamp"))
        .groupBy("vehicle_number", _DAY, "timestamp")
        .agg(
            ((F.count_if(speed == 0) > 0) & (F.count_if(speed.isNotNull() & (speed != 0)) == 0)).alias("standing"),
            F.min("longitude").alias("longitude"),
            F.min("latitude").alias("latitude"),
        )
    )
    w = Window.partitionBy("vehicle_number", _DAY).orderBy("timestamp")
    prev_standing = F.lag("standing").over(w)
    framed = obs.select(
        "*",
        (F.col("standing") & ~F.coalesce(prev_standing, F.lit(False))).alias("_start"),
        F.lag("timestamp").over(w).isNull().alias("_head"),
        F.lead("timestamp").over(w).isNull().alias("_tail"),
    ).withColumn("_frag", F.sum(F.col("_start").cast("int")).over(_running(w)))
    runs = framed.where(F.col("standing")).groupBy("vehicle_number", _DAY, "_frag").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by(F.struct("longitude", "latitude"), F.col("timestamp")).alias("first_pos"),
        F.max("_head").alias("head"), F.max("_tail").alias("tail"), F.lit(True).alias("standing"),
    )
    # A day without any standing snapshot breaks every run across it.
    breaks = framed.groupBy("vehicle_number", _DAY).agg(F.max("standing").alias("_any")).where(~F.col("_any")).select(
        "vehicle_number", _DAY, F.lit(0).cast("bigint").alias("_frag"), F.lit(None).cast("timestamp").alias("first"),
        F.lit(None).cast("timestamp").alias("last"), F.lit(0).cast("bigint").alias("snapshots"),
        F.lit(None).cast(runs.schema["first_pos"].dataType).alias("first_pos"),
        F.lit(True).alias("head"), F.lit(True).alias("tail"), F.lit(False).alias("standing"),
    )
    order = Window.partitionBy("vehicle_number").orderBy(_DAY, "_frag")
    pieces = runs.unionByName(breaks)
    continues = F.col("standing") & F.col("head") & F.coalesce(
        F.lag("standing").over(order) & F.lag("tail").over(order), F.lit(False)
    )
    marked = pieces.withColumn("_mark", F.when(F.col("standing") & ~continues, F.col("first")))
    chained = marked.withColumn("dwell_start", F.last("_mark", ignorenulls=True).over(_running(order)))
    dwells = chained.where(F.col("standing")).groupBy("vehicle_number", "dwell_start").agg(
        F.max("last").alias("dwell_end"),
        F.sum("snapshots").alias("snapshots"),
        F.min_by(F.col("first_pos"), F.col("first")).alias("_pos"),
    )
    return dwells.select(
        "vehicle_number", "dwell_start", "dwell_end", "snapshots",
        F.col("_pos.longitude").alias("longitude"), F.col("_pos.latitude").alias("latitude"),
    )


def feed_gaps(silver: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` longest gaps between consecutive distinct snapshot times.

    Gaps inside a day come from a window per day, keeping each day's ``n``
    longest; gaps across midnight come from a summary of one row per day.
    """
    times = (
        silver.select("timestamp").where(F.col("timestamp").isNotNull())
        .withColumn(_DAY, _day_of("timestamp"))
        .dropDuplicates([_DAY, "timestamp"])
    )
    w = Window.partitionBy(_DAY).orderBy("timestamp")
    inside = times.select(
        _DAY, F.lag("timestamp").over(w).alias("gap_start"), F.col("timestamp").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    seconds = F.unix_seconds("gap_end") - F.unix_seconds("gap_start")
    top_inside = inside.withColumn("gap_seconds", seconds).withColumn(
        "_r", F.row_number().over(Window.partitionBy(_DAY).orderBy(F.col("gap_seconds").desc(), "gap_start"))
    ).where(F.col("_r") <= n).select("gap_start", "gap_end", "gap_seconds")
    days = times.groupBy(_DAY).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    # One row per day with observations: small, ordered in one task.
    across = days.select(
        F.lag("last").over(Window.orderBy(_DAY)).alias("gap_start"), F.col("first").alias("gap_end")
    ).where(F.col("gap_start").isNotNull()).withColumn("gap_seconds", seconds)
    order = [F.col("gap_seconds").desc(), F.col("gap_start").asc()]
    top = top_inside.unionByName(across).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "gap_start", "gap_end", "gap_seconds")
