"""Framed trade logs: decoding, quarantine, encoding and log diagnostics.

Values are decoded under the writer schema named in their header and
projected onto one reader schema (fields the writer lacks take the reader's
default), all in one scan.  Keys hold the symbol as a framed Avro string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions import avro
from tickbars.functions.numeric import is_finite
from tickbars.functions.timecols import ts_millis, ts_utc_date, utc_date

RECORD_KEY = ["topic", "partition", "offset"]

# Trade fields of the trades-value reader schema: version 2, with the venue.
TRADE_READER = [("symbol", "string", None), ("price", "double", None), ("volume", "double", None),
                ("timestamp", "long", None), ("venue", "string", "")]

# Decode quarantine reasons, in the order they are checked.
DECODE_REASONS = ["null_value", "bad_magic", "unknown_schema", "bad_body", "non_finite"]

BAR_FIELDS = [("symbol", "string"), ("windowStart", "long"), ("windowEnd", "long"), ("avgPrice", "double"),
              ("minPrice", "double"), ("maxPrice", "double"), ("totalVolume", "double"), ("tradeCount", "long")]
ALERT_FIELDS = [("symbol", "string"), ("windowStart", "long"), ("prevAvgPrice", "double"),
                ("currAvgPrice", "double"), ("changePercent", "double")]
TRADE_FIELDS = [("symbol", "string"), ("price", "double"), ("volume", "double"), ("timestamp", "long")]


def dedup_records(records: DataFrame) -> DataFrame:
    """Each ``(topic, partition, offset)`` once: a log position names one record."""
    return records.dropDuplicates(RECORD_KEY)


def writer_schemas(schemas: dict[int, tuple[int, str]]) -> dict[int, list[tuple[str, str, object]]]:
    """Field lists of registered writer schemas, ``{schema_id: [(name, type, default)]}``."""
    return {sid: avro.record_fields(text) for sid, (_, text) in schemas.items()}


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition on ``keys`` into the session's shuffle partition count.

    Used before CPU-heavy per-record work (decoding, encoding, JSON parsing):
    the byte size of such input says little about its cost, so the
    partition count is fixed rather than coalesced by size.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def decode_values(
    records: DataFrame,
    writers: dict[int, list[tuple[str, str, object]]],
    reader: list[tuple[str, str, object]] = TRADE_READER,
    finite_fields: tuple[str, ...] = ("price", "volume"),
) -> DataFrame:
    """Decode framed values under their writer schemas into the reader's fields.

    Adds ``schema_id`` (header id, null when the header is bad), ``body_ok``
    (the body is exactly one record of a known writer schema), one column per
    reader field (null unless ``body_ok``) and ``reason``, the first failed check
    (null when valid); ``finite_fields`` must be finite numbers.
    """
    d = records.withColumn("_dec", avro.decoded("value", writers, reader)).withColumn("_sid", avro.header_schema_id("value"))
    d = d.withColumns({name: F.col(f"_dec.{name}") for name in ("body_ok", *(r[0] for r in reader))})
    known = F.col("_sid").isin(list(writers))
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.col("_sid").isNull(), "bad_magic")
        .when(~known, "unknown_schema")
        .when(~F.col("body_ok"), "bad_body")
    )
    for name in finite_fields:
        reason = reason.when(~is_finite(name), "non_finite")
    d = d.withColumn("schema_id", F.col("_sid").try_cast("int")).withColumn("reason", reason).drop("_dec", "_sid")
    return avro.barrier(d, "decoded_records")


def decoded_trades(records: DataFrame, writers) -> DataFrame:
    """Distinct records decoded, with ``reason`` (null for valid trades)."""
    return decode_values(dedup_records(spread(with_record_time(records), RECORD_KEY)), writers)


def decoded_bars(records: DataFrame, writers) -> DataFrame:
    """Distinct records of a bars log decoded, with ``reason`` (null for valid bars)."""
    reader = [(name, kind, None) for name, kind in BAR_FIELDS]
    return decode_values(dedup_records(spread(with_record_time(records), RECORD_KEY)), writers, reader, finite_fields=())


def landed_trades(decoded: DataFrame) -> DataFrame:
    """Valid trades in the landed table's columns."""
    return decoded.where(F.col("reason").isNull()).select(
        "partition",
        "offset",
        "symbol",
        "price",
        "volume",
        "timestamp",
        "venue",
        "schema_id",
        ts_millis("timestamp_record").alias("arrival_time"),
        utc_date("timestamp").alias("day"),
    )


def decode_rejects(decoded: DataFrame) -> DataFrame:
    """Records that cannot become valid trades, with the first failed check."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "partition",
        "offset",
        "reason",
        F.when(F.col("reason").isin("null_value", "bad_magic"), F.lit(None).cast("int"))
        .otherwise(F.col("schema_id"))
        .alias("schema_id"),
        F.col("timestamp_record").alias("timestamp"),
    )


def with_record_time(records: DataFrame) -> DataFrame:
    """Rename the log's ``timestamp`` so the trade body can use that name."""
    return records.withColumnRenamed("timestamp", "timestamp_record")


def decode_versions(records: DataFrame, writers) -> DataFrame:
    """Records whose body parses under its writer schema, projected onto the reader schema."""
    d = decode_values(dedup_records(spread(with_record_time(records), RECORD_KEY)), writers)
    return d.where("body_ok").select(
        "partition",
        "offset",
        F.col("schema_id").alias("writer_id"),
        "symbol",
        "price",
        "volume",
        "timestamp",
        "venue",
    )


# ---------------------------------------------------------------------------
# Encoding
# ---------------------------------------------------------------------------


def encode_trades(trades: DataFrame, key_id: int, value_id: int) -> DataFrame:
    """Trades with ``key`` (the framed symbol) and ``value`` (the framed trade)."""
    return trades.withColumn("key", avro.framed_string(key_id, "symbol")).withColumn(
        "value", avro.framed(value_id, TRADE_FIELDS)
    )


def encode_bars(bars: DataFrame, value_id: int) -> DataFrame:
    """Bars with their framed ``value``; bars are published unkeyed."""
    return bars.withColumn("value", avro.framed(value_id, BAR_FIELDS))


def encode_alerts(alerts: DataFrame, value_id: int) -> DataFrame:
    """Alerts with their framed ``value``; alerts are published unkeyed."""
    return alerts.withColumn("value", avro.framed(value_id, ALERT_FIELDS))


# ---------------------------------------------------------------------------
# Log diagnostics
# ---------------------------------------------------------------------------


def schema_version_mix(records: DataFrame) -> DataFrame:
    """Distinct records per UTC day of the record time and writer schema id (null when unreadable)."""
    d = dedup_records(records)
    sid = avro.header_schema_id("value").try_cast("int")
    return d.groupBy(ts_utc_date("timestamp").alias("day"), sid.alias("schema_id")).agg(
        F.count(F.lit(1)).alias("records")
    )


def partition_load(records: DataFrame) -> DataFrame:
    """Records, distinct key symbols, null keys and the dominant symbol of each log partition."""
    d = avro.decode_string_key(dedup_records(records), "key", "_symbol")
    per_key = d.groupBy("partition", "_symbol").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("key").isNull()).alias("_null_keys")
    )
    top_order = F.when(F.col("_symbol").isNotNull(), F.struct(-F.col("_n"), F.col("_symbol")))
    return (
        per_key.groupBy("partition")
        .agg(
            F.sum("_n").cast("bigint").alias("records"),
            F.count("_symbol").alias("keys"),
            F.sum("_null_keys").cast("bigint").alias("null_keys"),
            F.min_by("_symbol", top_order).alias("top_symbol"),
            F.min_by("_n", top_order).alias("top_records"),
        )
        .withColumn("share", F.col("top_records") / F.col("records"))
    )


def retry_duplicates(records: DataFrame) -> DataFrame:
    """Records repeating an earlier record's key and value bytes in the same log partition.

    The earliest copy of each ``(partition, key, value)`` is found with a
    partially aggregated group (a hot group of copies is combined map-side),
    then joined back; Spark's adaptive execution splits a skewed join side.
    """
    d = dedup_records(records).where(F.col("value").isNotNull())
    group = ["partition", "_k", "value"]
    d = d.withColumn("_k", F.coalesce(F.concat(F.lit(b"\x01"), F.col("key")), F.lit(b"\x00")))
    first = d.groupBy(*group).agg(
        F.min_by(F.struct("offset", "timestamp"), F.col("offset")).alias("_orig"),
        F.count(F.lit(1)).alias("_copies"),
    ).where(F.col("_copies") > 1)
    joined = d.join(first, group).where(F.col("offset") > F.col("_orig.offset"))
    micros = F.unix_micros("timestamp") - F.unix_micros(F.col("_orig.timestamp"))
    delay = (micros - micros % 1000) / 1000
    return joined.select(
        "partition",
        "offset",
        F.col("_orig.offset").alias("original_offset"),
        delay.cast("bigint").alias("delay_ms"),
    )
