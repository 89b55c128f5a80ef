"""Published snapshots that never reached the topic, from both streams side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.messages import message_id

WITHIN = "10 minutes"
#: Streams may run backwards by so much.
SLACK = "1 minute"


def unlanded_snapshots(published: DataFrame, topic: DataFrame) -> DataFrame:
    """(message_id, published_at) of published records without an equal value on the topic within ten minutes.

    An outer join of two streams: a snapshot waits until both are past its ten
    minutes and is then reported once.  Values meet by their SHA-256.
    """
    keyed = lambda rows: rows.where("value IS NOT NULL").withColumn("digest", F.sha2("value", 256)).withWatermark("timestamp", SLACK)
    sent = keyed(published).select(message_id().alias("message_id"), F.col("timestamp").alias("published_at"), "topic", "partition", "digest")
    came = keyed(topic).select(F.col("timestamp").alias("arrived_at"), F.col("topic").alias("its_topic"), F.col("partition").alias("its_partition"), F.col("digest").alias("its_digest"))
    same = F.expr(f"""topic = its_topic AND partition = its_partition AND digest = its_digest
        AND arrived_at >= published_at - INTERVAL {WITHIN} AND arrived_at <= published_at + INTERVAL {WITHIN}""")
    return sent.join(came, same, "left_outer").where("its_digest IS NULL").select("message_id", "published_at")
