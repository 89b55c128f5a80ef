"""Feed description and table schemas.

One description of the feed drives the positional parse, the renames, the
casts and the table DDL, so the four can never disagree.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The feed's own column names in wire order, each with our column name and
# Spark type.  Index 13 is the free-text destination that may hold commas.
FEED_COLUMNS: list[tuple[str, str, T.DataType]] = [
    ("Transportas", "transport", T.StringType()),
    ("Marsrutas", "route", T.StringType()),
    ("ReisoID", "trip_id", T.LongType()),
    ("MasinosNumeris", "vehicle_number", T.IntegerType()),
    ("Ilguma", "longitude", T.FloatType()),
    ("Platuma", "latitude", T.FloatType()),
    ("Greitis", "speed", T.IntegerType()),
    ("Azimutas", "azimuth", T.IntegerType()),
    ("ReisoPradziaMinutemis", "trip_start_minutes", T.IntegerType()),
    ("NuokrypisSekundemis", "delay_seconds", T.IntegerType()),
    ("MatavimoLaikas", "measurement_time", T.LongType()),
    ("MasinosTipas", "vehicle_type", T.StringType()),
    ("KryptiesTipas", "direction_type", T.StringType()),
    ("KryptiesPavadinimas", "direction_name", T.StringType()),
    ("ReisoIdGTFS", "gtfs_trip_id", T.StringType()),
    ("IntervalasPries", "interval_before", T.IntegerType()),
    ("IntervalasPaskui", "interval_after", T.IntegerType()),
]

FREE_TEXT_INDEX = 13
COORDINATE_COLUMNS = ("longitude", "latitude")
# A vehicle line carries the 17 values and an empty filler after the trailing comma.
LINE_FIELDS = len(FEED_COLUMNS) + 1

# The header line the feed is expected to send, trailing comma included.
EXPECTED_HEADER = ",".join(name for name, _, _ in FEED_COLUMNS) + ","

TRAILER_PREFIX = "Timestamp,"
DEFAULT_TOPIC = "gps_feed"

FEED_FIELDS = [column for _, column, _ in FEED_COLUMNS]
# The 18 columns every reader of silver sees.
SILVER_COLUMNS = FEED_FIELDS + ["timestamp"]
LINEAGE_COLUMNS = ["message_id", "line_no", "batch_id", "committed_at"]

SILVER_SCHEMA = T.StructType(
    [T.StructField(column, dtype) for _, column, dtype in FEED_COLUMNS]
    + [T.StructField("timestamp", T.TimestampType())]
)

STORED_SILVER_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields
    + [
        T.StructField("message_id", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

BRONZE_SCHEMA = T.StructType(
    [T.StructField("message_id", T.StringType()), T.StructField("raw_message", T.StringType())]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("raw_line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

STORED_REJECT_SCHEMA = T.StructType(
    REJECT_SCHEMA.fields
    + [T.StructField("committed_at", T.TimestampType()), T.StructField("batch_id", T.LongType())]
)

POINT_TYPE = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("srid", T.IntegerType()),
    ]
)

POSITIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("vehicle_id", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("route_id", T.IntegerType()),
        T.StructField("azimuth", T.IntegerType()),
        T.StructField("geometry", POINT_TYPE),
    ]
)

# Reasons a line or message is rejected, in the order they are tested.
REJECT_REASONS = ("bad_payload", "bad_timestamp", "too_few_fields", "too_many_fields")

WGS84_SRID = 4326
