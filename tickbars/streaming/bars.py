"""Streaming bars: each bar emitted once, when its window closes.

Windows are cut on a clock column (epoch milliseconds): the arrival time for
bars as the live job cuts them, or the exchange timestamp with a lateness
allowance.  The watermark is the greatest clock value seen in earlier
micro-batches minus the delay; a window is emitted once its end is at or
below it, and a trade at or below it when its batch starts is dropped.
State (open windows, the watermark, copies seen) lives in the checkpoint, so
a stopped query resumes without losing or repeating a bar.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.operators.bars import BAR_OUT, bar_measures
from tickbars.operators.trades import TRADE_KEY, usable
from tickbars.schemas import TRADE_ARCHIVE

BARS = (
    "symbol string, bucketStart bigint, windowStart bigint, windowEnd bigint, avgPrice double, "
    "minPrice double, maxPrice double, totalVolume double, tradeCount bigint"
)


def read_trades_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed trades landing as Parquet files under ``path`` (or one archived file), as a stream."""
    from tickbars.sources.tables import stream_parquet

    reader = spark.readStream.schema(TRADE_ARCHIVE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream_parquet(spark, reader, path)


def stream_bars(
    trades: DataFrame,
    window_seconds: int = 30,
    clock: str = "arrival_time",
    delay: str = "0 seconds",
) -> DataFrame:
    """Bars of a trade stream, windowed on ``clock`` with a watermark ``delay``.

    Copies of a trade (same log position, hence same clock value) are
    removed with state bounded by the watermark.  That step also drops every
    trade whose clock is at or below the watermark when its batch starts,
    even when its window is still open, so a late trade never changes a bar
    in part; the query progress counts them in ``numRowsDroppedByWatermark``.

    The arrival clock is the log's own, so every trade moves it, also one that
    no bar may use.  The exchange clock is part of the trade, and only trades
    that bars may use are trusted to move it.
    """
    if clock != "arrival_time":
        trades = usable(trades)
    t = usable(
        trades.withColumn("_clock", F.timestamp_millis(F.col(clock)))
        .withWatermark("_clock", delay)
        .dropDuplicatesWithinWatermark(TRADE_KEY)
    )
    length = f"{int(window_seconds)} seconds"
    return (
        t.groupBy("symbol", F.window("_clock", length).alias("_w"))
        .agg(*bar_measures())
        .withColumn("bucketStart", F.unix_millis(F.col("_w.start")))
        .select(*BAR_OUT)
    )


def start_bars(
    spark: SparkSession,
    source: str,
    bars_out: str,
    checkpoint: str,
    window_seconds: int = 30,
    clock: str = "arrival_time",
    delay: str = "0 seconds",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the bars query: trade files under ``source`` to a Parquet bars table.

    ``max_files_per_trigger`` limits a micro-batch, so that a backlog is read in parts.

    With ``available_now`` it processes everything new and stops (a
    scheduled run); otherwise it keeps running.
    """
    bars = stream_bars(read_trades_stream(spark, source, max_files_per_trigger), window_seconds, clock, delay)
    writer = (
        bars.writeStream.format("parquet")
        .outputMode("append")
        .option("path", bars_out)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def dropped_rows(progress) -> int:
    """Trades the watermark dropped in one micro-batch, from its progress report."""
    if progress is None:
        return 0
    ops = progress.get("stateOperators", []) if isinstance(progress, dict) else []
    return sum(int(op.get("numRowsDroppedByWatermark", 0)) for op in ops)


def run_to_end(query: StreamingQuery) -> int:
    """Wait for an available-now query; return the trades its watermark dropped."""
    dropped, ended = {}, False
    while not ended:
        # Spark keeps only the newest reports, so they are gathered while the query runs
        ended = query.awaitTermination(1)
        for report in query.recentProgress:
            dropped[report["batchId"]] = max(dropped.get(report["batchId"], 0), dropped_rows(report))
    return sum(dropped.values())


def read_bars_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BARS).parquet(path)


# ---------------------------------------------------------------------------
# Late trades as a side output
# ---------------------------------------------------------------------------

LATE_DROPS = (
    "topic_partition int, topic_offset bigint, symbol string, timestamp bigint, arrival_time bigint, "
    "watermark bigint"
)


def start_late_drops(
    spark: SparkSession,
    source: str,
    drops_out: str,
    checkpoint: str,
    delay_ms: int = 10_000,
    clock: str = "timestamp",
) -> StreamingQuery:
    """Record the trades an event-time bars query drops as late.

    Runs beside :func:`start_bars` on the same source.  Each micro-batch
    compares its distinct usable trades with the watermark at the batch
    start (greatest clock value of earlier batches minus the delay), kept as
    one value per committed batch under ``drops_out/_marks``; a replayed
    batch rewrites its own rows, so nothing is recorded twice.
    """
    marks = f"{drops_out}/_marks"
    rows = f"{drops_out}/rows"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        trades = usable(batch).dropDuplicates(TRADE_KEY)
        try:
            earlier = s.read.parquet(marks).where(F.col("batch") < F.lit(batch_id))
            high = earlier.agg(F.max("max_clock")).first()[0]
        except AnalysisException:
            high = None
        if high is not None:
            late = trades.where(F.col(clock) <= F.lit(high - delay_ms)).select(
                "topic_partition", "topic_offset", "symbol", "timestamp", "arrival_time",
                F.lit(high - delay_ms).cast("bigint").alias("watermark"),
            )
            late.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("batch").parquet(rows)
        seen = [v for v in (trades.agg(F.max(clock)).first()[0], high) if v is not None]
        if seen:
            top = max(seen)
            s.createDataFrame([(batch_id, int(top))], "batch bigint, max_clock bigint").write.mode(
                "overwrite"
            ).option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(marks)

    return (
        read_trades_stream(spark, source)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_late_drops(spark: SparkSession, drops_out: str) -> DataFrame:
    try:
        return spark.read.schema(LATE_DROPS + ", batch bigint").parquet(f"{drops_out}/rows").drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], LATE_DROPS)
