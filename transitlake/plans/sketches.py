"""Jobs giving approximate answers and samples over the silver observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.operators import sketches as K
from transitlake.plans.observations import silver
from transitlake.schema import LINEAGE_COLUMNS, SILVER_COLUMNS


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicles per UTC day and transport mode."""
    return K.approx_distinct_vehicles(silver(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile delay per route."""
    return K.approx_delay_quantiles(silver(spark, data_dir))


def heavy_hitter_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes carrying at least 5% of all observations, with their counts."""
    return K.heavy_hitter_routes(silver(spark, data_dir))


def sample_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 1% Bernoulli sample of silver observations (seed 42)."""
    sampled = K.sample_observations(silver(spark, data_dir), fraction=0.01, seed=42)
    return sampled.select(*SILVER_COLUMNS, *LINEAGE_COLUMNS[:2])
