"""Append-only logs ("topics") in the column layout of Spark's Kafka source.

A log is ``key, value, topic, partition, offset, timestamp, timestampType``.
On a cluster with the Kafka connector the same frames go to a broker
(``format="kafka"``); otherwise a log is a Parquet folder partitioned by log
partition, which is also how archived logs are kept.  Reading a log as a
stream uses the file source, whose checkpoint records the files read, so a
restarted query resumes after the last file it committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.schemas import TOPIC_RECORDS
from tickbars.sources.tables import exists, stream_parquet

DEFAULT_PARTITIONS = 4
TOPIC_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def assign_partitions(records: DataFrame, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Log partition of each record: a stable hash of the key, so a key's records share one.

    Unkeyed records are spread by a hash of their value.
    """
    h = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(F.xxhash64("value"))
    return records.withColumn("partition", F.pmod(h, F.lit(partitions)).cast("int"))


def topic_frame(records: DataFrame, topic: str, partitions: int = DEFAULT_PARTITIONS, first_offset: int = 0) -> DataFrame:
    """Records with ``key`` and ``value`` put into log layout for ``topic``.

    Offsets are unique and increase from ``first_offset`` on, with gaps: every
    task numbers its own records.  The timestamp is the records'
    ``record_time`` if they have one, else the publish time.
    """
    if "key" not in records.columns:
        records = records.withColumn("key", F.lit(None).cast("binary"))
    time = F.col("record_time") if "record_time" in records.columns else F.current_timestamp()
    d = assign_partitions(records, partitions)
    return d.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        (F.lit(first_offset) + F.monotonically_increasing_id()).cast("bigint").alias("offset"),
        time.alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def _batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the batches that a log folder holds; lists names, reads no file."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(int(n.split("=")[1]) for n in names if n.startswith("batch="))


def write_topic(
    records: DataFrame,
    path: str | None,
    topic: str,
    partitions: int = DEFAULT_PARTITIONS,
    fmt: str = "parquet",
    options: dict | None = None,
    batch: int | None = None,
) -> None:
    """Publish framed records: to a broker with ``fmt="kafka"``, else to a log folder.

    A log folder keeps each call's records as one batch, after those of
    earlier batches.  A caller that may repeat a batch, such as a streaming
    query, names it: the repetition replaces what the first try wrote.
    """
    if fmt == "kafka":
        (
            records.select("key", "value")
            .withColumn("topic", F.lit(topic))
            .write.format("kafka")
            .options(**(options or {}))
            .save()
        )
        return
    spark = records.sparkSession
    known = _batches(spark, path)
    batch = batch if batch is not None else max(known, default=-1) + 1
    # only the batch before this one is read
    first = 0
    for earlier in reversed([b for b in known if b < batch]):
        last = spark.read.schema(TOPIC_RECORDS).parquet(f"{path}/batch={earlier}").agg(F.max("offset")).first()[0]
        if last is not None:
            first = last + 1
            break
    topic_frame(records, topic, partitions, first).write.mode("overwrite").partitionBy("partition").parquet(
        f"{path}/batch={batch}"
    )


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A log folder (or archived log file) as a batch table."""
    return spark.read.schema(TOPIC_RECORDS).parquet(path).select(*TOPIC_COLUMNS)


def read_topic_stream(
    spark: SparkSession,
    path: str,
    start_offsets: dict[int, int] | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A log as a stream, from the earliest record.

    ``start_offsets`` maps a log partition to its first offset to read;
    records below it are skipped.  With ``fmt="kafka"`` the broker source is
    used with the given options.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").options(**(options or {}))
        stream = reader.load()
    else:
        reader = spark.readStream.schema(TOPIC_RECORDS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = stream_parquet(spark, reader, path).select(*TOPIC_COLUMNS)
    if start_offsets:
        cond = F.lit(True)
        for part, first in start_offsets.items():
            cond = cond & ~((F.col("partition") == F.lit(int(part))) & (F.col("offset") < F.lit(int(first))))
        stream = stream.where(cond)
    return stream


def after_latest(spark: SparkSession, path: str, remember: str, read: dict) -> dict:
    """Arguments of :func:`read_topic_stream` that skip what the log at ``path`` holds when first asked.

    A broker finds its end by itself.  For a log folder, which holds one topic,
    the first offsets to read are stored in the folder ``remember``, one row per
    log partition, so that a restart skips nothing that came later.
    """
    if read.get("fmt") == "kafka":
        return read | {"options": (read.get("options") or {}) | {"startingOffsets": "latest"}}
    if not exists(spark, f"{remember}/_SUCCESS"):
        ends = read_topic(spark, path).groupBy("partition").agg((F.max("offset") + 1).alias("first"))
        ends.write.mode("overwrite").parquet(remember)
    firsts = {r["partition"]: r["first"] for r in spark.read.schema("partition int, first bigint").parquet(remember).collect()}
    return read | {"start_offsets": firsts | (read.get("start_offsets") or {})}
