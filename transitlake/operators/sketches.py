"""Approximate answers that stay cheap at fleet scale: distinct counts, quantiles,
heavy hitters and repeatable samples.

Each is a mergeable aggregate (HyperLogLog++, Greenwald-Khanna quantile
summaries, partial counts) computed in one scan with map-side partial
aggregation; a sample is a Bernoulli draw for each copy of each distinct row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.localtime import utc_date

DISTINCT_RSD = 0.01
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000
HEAVY_SHARE = 0.05


def approx_distinct_vehicles(silver: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct vehicles per UTC day and transport mode (HyperLogLog++).

    With ``rsd`` 0.01 the relative standard error is 1%; small counts are
    exact in the sketch's sparse mode, and a group without vehicles gives 0.
    """
    return silver.groupBy(utc_date(F.col("timestamp")).alias("service_date"), "transport").agg(
        F.approx_count_distinct("vehicle_number", rsd).alias("vehicles")
    )


def approx_delay_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile delay per route from quantile summaries.

    ``percentile_approx`` returns a value of the group whose rank is within
    ``1/accuracy`` of the requested one.
    """
    rated = silver.where(F.col("delay_seconds").isNotNull())
    q = F.percentile_approx("delay_seconds", list(QUANTILES), accuracy)
    out = rated.groupBy("transport", "route").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select(
        "transport", "route", "rows",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def heavy_hitter_routes(silver: DataFrame, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Routes carrying at least ``min_share`` of all observations, with their counts.

    One scan counts rows per route with partial aggregation; the total is the
    sum over the per-route counts, a table of one row per route.
    """
    per_route = silver.groupBy("transport", "route").agg(F.count(F.lit(1)).alias("observations"))
    total = F.sum("observations").over(Window.partitionBy(F.lit(1)))
    with_share = per_route.withColumn("share", F.col("observations") / total)
    return with_share.where(F.col("share") >= min_share).select("transport", "route", "observations", "share")


# Copies of one row that are drawn at a time.
_COPIES = 4096


def sample_observations(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample: each row kept with probability ``fraction``.

    The draw is a hash of the seed, the row and the number of the copy among
    equal rows, so the same rows give the same sample however they are split.
    Equal rows are counted before the shuffle, and each copy has its own draw.
    """
    def drawn(copy: Column) -> Column:
        return F.xxhash64("_row", copy) / 2.0**64 + 0.5 < fraction

    counted = silver.groupBy(*silver.columns).agg(F.count(F.lit(1)).alias("_copies"))
    counted = counted.withColumn("_row", F.xxhash64(F.lit(seed), *silver.columns))
    runs = counted.withColumn("_first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(_COPIES).cast("long"))))
    copies = F.sequence(F.col("_first"), F.least(F.col("_first") + _COPIES, F.col("_copies")) - 1)
    return runs.withColumn("_copy", F.explode(F.filter(copies, drawn))).select(silver.columns)
