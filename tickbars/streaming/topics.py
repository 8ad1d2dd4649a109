"""Streaming jobs over the framed trades log and the raw feed.

Every sink keeps a micro-batch's rows under the batch's number, so a batch
repeated after a failure adds nothing.  Records that may be delivered again in a
later batch are compared with what is stored of the same days only.  Offsets
(files read) are checkpointed, so a restarted query resumes where it stopped.

``read`` and ``publish`` are further arguments of ``read_topic_stream`` and
``write_topic``: ``{"fmt": "kafka", "options": {...}}`` for a broker, the size of
micro-batches, where to start, or the number of log partitions.  A broker may
get a batch again that failed after it was sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.functions.timecols import utc_date
from tickbars.operators.feed import classify, elements
from tickbars.operators.topics import encode_alerts, encode_bars, encode_trades
from tickbars.plans.jobs import LANDED_TRADES, land_batch, on_days
from tickbars.schemas import FEED_FRAMES
from tickbars.sources.tables import exists, stored_bytes, stream_parquet, write_batch
from tickbars.sources.topics import after_latest, read_topic_stream, write_topic
from tickbars.streaming.alerts import KEYED_ALERTS, start_spike_alerts
from tickbars.streaming.bars import BARS, stream_bars
from tickbars.streaming.clock import LiveJob, LogClock

RAW_RECORDS = "value binary, topic string, partition int, offset bigint, timestamp timestamp"


def _available_now(writer, available_now: bool, seconds: int = 10):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{seconds} seconds")


def start_raw_records(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    start_offsets: dict[int, int] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Pass log records through unchanged (keys dropped) into a Parquet table."""
    records = read_topic_stream(spark, source, start_offsets).select("value", "topic", "partition", "offset", "timestamp")
    writer = records.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _available_now(writer, available_now).start()


def start_landing(
    spark: SparkSession,
    source: str,
    writers,
    trades_out: str,
    rejects_out: str,
    checkpoint: str,
    available_now: bool = True,
    read: dict | None = None,
) -> StreamingQuery:
    """Continuously decode log records into the landed trade table and the quarantine."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, writers, trades_out, rejects_out)

    writer = read_topic_stream(spark, source, **(read or {})).writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", checkpoint
    )
    return _available_now(writer, available_now).start()


def start_feed_ingest(
    spark: SparkSession,
    source: str,
    key_id: int,
    value_id: int,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    publish: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Continuously ingest feed messages: trades to the log and a table, rejects to quarantine.

    A ``frame_id`` is ingested once, also when its copy arrives in a later
    micro-batch: frames that other batches recorded under ``out/frames`` are
    skipped.  Copies have the same receive time, so only its days are read.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        frames = batch.withColumn("day", utc_date(F.unix_millis("received_at"))).dropDuplicates(["frame_id"])
        if exists(s, f"{out}/frames"):
            others = s.read.parquet(f"{out}/frames").where(F.col("batch") != batch_id)
            frames = frames.join(on_days(others, frames).select("frame_id"), "frame_id", "left_anti")
        c = classify(frames).persist(StorageLevel.DISK_ONLY)
        try:
            el = elements(c)
            accepted = el.where(F.size("reasons") == 0).select("frame_id", "position", "symbol", "price", "volume", "timestamp")
            write_batch(accepted, f"{out}/trades", batch_id)
            whole = c.where(F.col("message_reason").isNotNull()).select(
                "frame_id", F.lit(None).cast("int").alias("position"), F.array("message_reason").alias("reasons")
            )
            bad = el.where(F.size("reasons") > 0).select("frame_id", "position", "reasons")
            write_batch(whole.unionByName(bad), f"{out}/rejects", batch_id)
        finally:
            c.unpersist()
        stored = s.read.schema(accepted.schema).parquet(f"{out}/trades/batch={batch_id}")
        write_topic(encode_trades(stored, key_id, value_id).select("key", "value"), f"{out}/trades_log", "trades", batch=batch_id, **(publish or {}))
        write_batch(frames.select("frame_id", "day"), f"{out}/frames", batch_id, "day")

    reader = spark.readStream.schema(FEED_FRAMES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = stream_parquet(spark, reader, source).writeStream.foreachBatch(per_batch)
    return _available_now(writer.option("checkpointLocation", checkpoint), available_now).start()


# ---------------------------------------------------------------------------
# The whole live job: log -> bars -> alerts
# ---------------------------------------------------------------------------

# about 100,000 records of a log folder
PARTITION_BYTES = 4 << 20


def job_partitions(spark: SparkSession, source: str, read: dict) -> int:
    """Shuffle partitions that suit the log: one for each 4 MB, but at least one per core.

    Each micro-batch stores the state of every partition, however little it holds, so
    spare ones cost time.  ``spark.sql.shuffle.partitions`` is the most, and counts for a broker.
    """
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if read.get("fmt") == "kafka":
        return most
    return min(most, max(spark.sparkContext.defaultParallelism, -(-stored_bytes(spark, source) // PARTITION_BYTES)))


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Streaming queries started within keep ``count`` shuffle partitions; the session gets its own number back."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, count)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def start_trade_stream(
    spark: SparkSession,
    source: str,
    writers,
    bars_id: int,
    alerts_id: int,
    out: str,
    window_seconds: int = 30,
    threshold_pct: float = 2.0,
    delay: str = "0 seconds",
    available_now: bool = True,
    read: dict | None = None,
    publish: dict | None = None,
    from_latest: bool = False,
    trigger_seconds: int = 10,
    partitions: int | None = None,
) -> LiveJob:
    """Start the live job; returns its queries.

    1. log records -> decoded once: valid trades into ``out/trades``
       (partitioned by day), undecodable records into ``out/rejects``;
    2. ``out/trades`` as a stream -> bars on the arrival clock (the record
       time), stored in ``out/bars`` and published unkeyed to
       ``out/price_aggregates``;
    3. ``out/bars`` as a stream -> spike alerts with each symbol's last bar
       kept, stored in ``out/alerts`` and published unkeyed to ``out/alerts_log``.

    Stored tables link the stages, so each record is decoded once and each bar
    built once.  With ``available_now`` each stage runs to completion before the
    next starts.  Otherwise the job keeps running, with a micro-batch every
    ``trigger_seconds``, and a fourth query is its clock: it closes the last
    windows when the log falls silent (see :mod:`tickbars.streaming.clock`).

    With ``from_latest`` a job that starts for the first time skips the records
    that the log holds by then.  Started again, it goes on where it stopped.

    ``partitions`` is the number of shuffle partitions and of parts of the state; without
    it, :func:`job_partitions` takes one that suits the log.  The checkpoint keeps it.
    """
    cp, publish = f"{out}/_checkpoints", publish or {}
    partitions = partitions or job_partitions(spark, source, read or {})

    def land(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, writers, f"{out}/trades", f"{out}/rejects")

    def bars_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/bars", batch_id)
        stored = batch.sparkSession.read.schema(BARS).parquet(f"{out}/bars/batch={batch_id}")
        write_topic(encode_bars(stored, bars_id).select("value"), f"{out}/price_aggregates", "price_aggregates", batch=batch_id, **publish)

    def publish_alerts(alerts: DataFrame, batch_id: int) -> None:
        write_topic(encode_alerts(alerts, alerts_id).select("value"), f"{out}/alerts_log", "alerts", batch=batch_id, **publish)

    def ensure(path: str, ddl: str, folder: str) -> None:
        """A stream's folder must exist, in the layout of its later files."""
        if not exists(spark, path):
            spark.createDataFrame([], ddl).write.parquet(f"{path}{folder}")

    if from_latest:
        read = after_latest(spark, source, f"{cp}/first_offsets", read or {})
    landing = read_topic_stream(spark, source, **(read or {})).writeStream.foreachBatch(land)
    with shuffle_partitions(spark, partitions):
        q1 = _available_now(landing.option("checkpointLocation", f"{cp}/land"), available_now, trigger_seconds).start()
    if available_now:
        q1.awaitTermination()
    ensure(f"{out}/trades", LANDED_TRADES.replace(", day date", ""), "/day=1970-01-01")
    ensure(f"{out}/clock", "arrival_time bigint", "")
    trades = (
        spark.readStream.schema(LANDED_TRADES)
        .parquet(f"{out}/trades")
        .withColumnRenamed("partition", "topic_partition")
        .withColumnRenamed("offset", "topic_offset")
    )
    marks = spark.readStream.schema("arrival_time bigint").parquet(f"{out}/clock")
    bars = stream_bars(trades.unionByName(marks, allowMissingColumns=True), window_seconds, "arrival_time", delay)
    building = bars.writeStream.outputMode("append").foreachBatch(bars_batch)
    with shuffle_partitions(spark, partitions):
        q2 = _available_now(building.option("checkpointLocation", f"{cp}/bars"), available_now, trigger_seconds).start()
    if available_now:
        q2.awaitTermination()
    ensure(f"{out}/bars", BARS, "/batch=-1")
    with shuffle_partitions(spark, partitions):
        q3 = start_spike_alerts(
            spark, f"{out}/bars", f"{out}/alerts", f"{cp}/alerts", BARS, threshold_pct, ["bucketStart"], KEYED_ALERTS,
            available_now, publish_alerts, trigger_seconds=trigger_seconds,
        )
    job = LiveJob([q1, q2, q3])
    if not available_now:
        # a record may wait for one trigger of the landing query and be written until the next
        job.clock = LogClock(spark, out, q1, q2, 2000 * trigger_seconds, 1000 * window_seconds, delay)
        job.append(job.clock.start(spark, f"{cp}/clock", trigger_seconds))
    return job
