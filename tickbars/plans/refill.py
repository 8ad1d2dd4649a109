"""Holes of the trade archive filled from an exchange's own export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tickbars.functions.numeric import is_finite
from tickbars.functions.timecols import utc_date
from tickbars.operators.trades import TRADE_TYPES, as_trades, dedup_trades, missing_trades
from tickbars.plans.jobs import on_days
from tickbars.schemas import TRADE_ARCHIVE, TRADE_ARCHIVE_COLUMNS
from tickbars.session import run_dir

EXPORT_COLUMNS = ["instrument", "px", "qty", "executed_at"]

# Log partition of trades that came from an export and so have no place in the log.
IMPORTED = -1


def read_export(rows: DataFrame) -> DataFrame:
    """An export's text columns with the typed trade beside them; ``reason`` names the first column that does not convert.

    Times must be ISO 8601 in UTC, as ``2026-05-04T12:00:00.250Z``; prices and
    quantities must be finite decimal numbers.
    """
    time = F.when(F.col("executed_at").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z$"), F.col("executed_at"))
    # a cast to double would also take a closing d or f
    numbers = {f"_{c}": F.when(F.col(c).rlike(r"[\d.]\s*$"), F.col(c)) for c in ("px", "qty")}
    ready = rows.select(*EXPORT_COLUMNS).withColumns(numbers | {"_ms": F.unix_millis(time.try_cast("timestamp"))})
    trades = as_trades(ready, {"symbol": "instrument", "price": "_px", "volume": "_qty", "timestamp": "_ms"}, EXPORT_COLUMNS)
    reason = F.when(F.col("symbol").isNull(), "instrument")
    for name, column in (("price", "px"), ("volume", "qty")):
        reason = reason.when(~F.coalesce(is_finite(name), F.lit(False)), column)
    return trades.withColumn("reason", reason.when(F.col("timestamp").isNull(), "executed_at"))


def refill_archive(spark: SparkSession, export: DataFrame, archive: str, rejects_out: str | None = None) -> DataFrame:
    """Add the trades of an export that the archive lacks; return them with how often each was ``added``.

    ``archive`` is a trade archive stored by ``day``, of which only the export's
    days are read.  A trade that the export holds n times and the archive m times
    is added n - m times, so importing an export again adds nothing.  Added trades
    lie in log partition -1 at offsets of their own, and count as arrived when they were made.
    """
    work = run_dir(spark, "archive_refill")
    read_export(export).withColumn("day", utc_date("timestamp")).write.parquet(f"{work}/export")
    rows = spark.read.parquet(f"{work}/export")
    rows.where("reason IS NOT NULL").select(*EXPORT_COLUMNS, "reason").write.parquet(rejects_out or f"{work}/rejects")
    offered = rows.where("reason IS NULL")
    stored = spark.read.schema(StructType([*TRADE_ARCHIVE.fields, StructField("day", DateType())])).parquet(archive)
    missing_trades(offered, dedup_trades(on_days(stored, offered))).write.parquet(f"{work}/added")
    added = spark.read.parquet(f"{work}/added")
    last = stored.where(F.col("topic_partition") == IMPORTED).agg(F.max("topic_offset")).first()[0]
    copies = added.select(*TRADE_TYPES, F.explode(F.sequence(F.lit(1).cast("bigint"), "added")))
    (
        copies.withColumn("arrival_time", F.col("timestamp"))
        .withColumn("topic_partition", F.lit(IMPORTED))
        .withColumn("topic_offset", F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1))
        .select(*TRADE_ARCHIVE_COLUMNS, utc_date("timestamp").alias("day"))
        .write.mode("append").partitionBy("day").parquet(archive)
    )
    return added
