"""Spark-native processing of a city's public-transport GPS feed.

Raw fleet snapshots land in a bronze table, are refined into typed vehicle
observations in a silver table, and are served through SQL, table history,
as-of reads, analytics and map-ready point queries.  Every transform is a
``Column -> Column`` or ``DataFrame -> DataFrame`` function, so the same code
runs in batch jobs and in Structured Streaming queries.
"""

__version__ = "0.1.0"
