"""Spark schemas of the records the jobs read and write.

Times are Unix epoch milliseconds held as ``bigint`` unless a column is a
Spark ``timestamp``.  Avro field order is the wire order of the framed logs.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRADE_COLUMNS = ["symbol", "price", "volume", "timestamp"]

TRADE_ARCHIVE = StructType(
    [
        StructField("symbol", StringType()),
        StructField("price", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("timestamp", LongType()),
        StructField("arrival_time", LongType()),
        StructField("topic_partition", IntegerType()),
        StructField("topic_offset", LongType()),
    ]
)
TRADE_ARCHIVE_COLUMNS = [f.name for f in TRADE_ARCHIVE.fields]

# Layout of a topic source (the columns Spark's Kafka source produces).
TOPIC_RECORDS = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

FEED_FRAMES = StructType(
    [
        StructField("frame_id", LongType()),
        StructField("session_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

BAR_COLUMNS = [
    "symbol",
    "windowStart",
    "windowEnd",
    "avgPrice",
    "minPrice",
    "maxPrice",
    "totalVolume",
    "tradeCount",
]

BAR_ARCHIVE = StructType(
    [
        StructField("symbol", StringType()),
        StructField("windowStart", LongType()),
        StructField("windowEnd", LongType()),
        StructField("avgPrice", DoubleType()),
        StructField("minPrice", DoubleType()),
        StructField("maxPrice", DoubleType()),
        StructField("totalVolume", DoubleType()),
        StructField("tradeCount", LongType()),
        StructField("day", DateType()),
    ]
)
BAR_ARCHIVE_COLUMNS = [f.name for f in BAR_ARCHIVE.fields]

# Order of a symbol's bars when no aligned bucket start is known: the bar
# columns themselves, so that equal keys mean equal bars.
BAR_ORDER = [
    "windowStart",
    "windowEnd",
    "avgPrice",
    "minPrice",
    "maxPrice",
    "totalVolume",
    "tradeCount",
]

ALERT_COLUMNS = ["symbol", "windowStart", "prevAvgPrice", "currAvgPrice", "changePercent"]

SCHEMA_REGISTRY = StructType(
    [
        StructField("schema_id", IntegerType()),
        StructField("subject", StringType()),
        StructField("version", IntegerType()),
        StructField("schema_json", StringType()),
        StructField("registered_at", TimestampType()),
    ]
)

WATCH_BASKETS = StructType(
    [
        StructField("basket", StringType()),
        StructField("symbol", StringType()),
        StructField("added_at", TimestampType()),
    ]
)

REPORT_COLUMNS = [
    "day",
    "symbol",
    "volatility",
    "minPrice",
    "maxPrice",
    "avgPrice",
    "openPrice",
    "closePrice",
    "movePercent",
    "rank",
]

REPORT = StructType(
    [
        StructField("day", DateType()),
        StructField("symbol", StringType()),
        StructField("volatility", DoubleType()),
        StructField("minPrice", DoubleType()),
        StructField("maxPrice", DoubleType()),
        StructField("avgPrice", DoubleType()),
        StructField("openPrice", DoubleType()),
        StructField("closePrice", DoubleType()),
        StructField("movePercent", DoubleType()),
        StructField("rank", IntegerType()),
    ]
)
