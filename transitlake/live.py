"""Start the live ingest: topic to bronze, bronze to silver and rejects.

    python -m transitlake.live kafka://broker:9092 /data/lake

Both streams go on until one fails or the process is stopped.  Started again
with the same lake, they continue where they were.  Backfills, inserts, column
changes and compaction (``transitlake.sources.silver_table``) may run meanwhile.
The session needs a catalog that outlives it, such as a Hive metastore.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from transitlake.schema import DEFAULT_TOPIC
from transitlake.session import use_utc
from transitlake.sources.topic import read_messages
from transitlake.streaming.ingest import run_ingest
from transitlake.streaming.lake import open_lake


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="transitlake.live", description=__doc__.split("\n")[0])
    parser.add_argument("source", help="kafka://host:port, or a Parquet folder of records")
    parser.add_argument("lake", help="folder for tables and checkpoints, which all executors reach")
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument("--database", default="gps", help="catalog database of the tables")
    parser.add_argument("--landed", help="an earlier bronze table to take over")
    parser.add_argument("--table-format", default="parquet", help="parquet, or a versioned format whose connector the session has")
    parser.add_argument("--every", default="3 seconds", help="time between micro-batches")
    parser.add_argument("--once", action="store_true", help="stop when caught up")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("transitlake ingest").getOrCreate()
    use_utc(spark)
    lake = open_lake(spark, args.lake, args.database, args.table_format)
    records = read_messages(spark, args.source, args.topic, start="earliest")
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    streams = run_ingest(spark, records, lake, trigger, landed=args.landed)
    if not args.once:
        try:
            spark.streams.awaitAnyTermination()
        finally:
            for stream in streams:
                stream.stop()


if __name__ == "__main__":
    main()
