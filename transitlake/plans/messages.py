"""Jobs over the message topic and the landed bronze table: times, repeats, headers, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import messages as Msg
from transitlake.operators import refine as R
from transitlake.session import use_utc
from transitlake.sources.tables import read_table, table_path
from transitlake.sources.topic import read_messages_batch


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's records, as a batch."""
    use_utc(spark)
    return read_messages_batch(spark, table_path(data_dir, "feed_messages"))


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed bronze messages, as a batch."""
    use_utc(spark)
    return read_table(spark, data_dir, "bronze_gps")


def snapshot_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's snapshot time from its trailer and how long it took to reach the topic."""
    return Msg.snapshot_times(feed_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose snapshot is older than one delivered earlier in the same partition."""
    return Msg.late_messages(feed_messages(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots published more than once: byte-identical values within a partition."""
    return Msg.duplicate_messages(feed_messages(spark, data_dir))


DUPLICATE_MESSAGES_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, count(*) AS copies,
       list_sort(list("offset")) AS offsets
FROM feed_messages WHERE value IS NOT NULL
GROUP BY topic, "partition", value HAVING count(*) > 1
"""


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose header line is not the feed's expected header, such as renamed columns or error pages."""
    return Msg.header_drift(feed_messages(spark, data_dir))


def refined_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole bronze table refined in one batch, without writing anything."""
    return R.refine_silver(bronze(spark, data_dir))


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle line or message of bronze that refinement cannot use, with the reason."""
    return R.silver_rejects(bronze(spark, data_dir))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines and affected messages per reason, to watch feed health."""
    rejects = R.silver_rejects(bronze(spark, data_dir))
    return rejects.groupBy("reason").agg(
        F.count_distinct("message_id").alias("messages"), F.count(F.lit(1)).alias("lines")
    )
