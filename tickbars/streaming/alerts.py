"""Streaming spike detection that keeps each symbol's last bar between micro-batches.

A micro-batch's bars are compared with the same day-split scan as in batch
jobs, after the last bar of every symbol known so far, so no task holds a
symbol's whole history.  Exact copies and bars at or before a symbol's last one
are skipped: every bar is the baseline of the next exactly once.

The last bars are stored in two folders that batches use in turn.  A batch that
is repeated after a failure still finds what the batch before it left.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.operators.changes import finite_bars, is_alert, with_changes
from tickbars.schemas import BAR_ORDER
from tickbars.sources.tables import stream_parquet, write_batch

ALERTS = "symbol string, windowStart bigint, prevAvgPrice double, currAvgPrice double, changePercent double"
KEYED_ALERTS = (
    "symbol string, bucketStart bigint, windowStart bigint, prevAvgPrice double, currAvgPrice double, "
    "changePercent double"
)


def _after_last(bars: DataFrame, last: DataFrame | None, order: Sequence[str]) -> DataFrame:
    """New bars (``_new``) and, before them, the last bar of each symbol."""
    if last is None:
        return bars.withColumn("_new", F.lit(True))
    reached = last.select("symbol", F.struct(*order).alias("_reached"))
    new = bars.join(reached, "symbol", "left").where(F.col("_reached").isNull() | (F.struct(*order) > F.col("_reached")))
    return new.drop("_reached").withColumn("_new", F.lit(True)).unionByName(last.withColumn("_new", F.lit(False)))


def start_spike_alerts(
    spark: SparkSession,
    bars_source: str,
    alerts_out: str,
    checkpoint: str,
    bars_schema: str,
    threshold_pct: float = 2.0,
    order: Sequence[str] = tuple(BAR_ORDER),
    out_schema: str = ALERTS,
    available_now: bool = True,
    publish: Callable[[DataFrame, int], None] | None = None,
    max_files_per_trigger: int | None = None,
    trigger_seconds: int = 10,
) -> StreamingQuery:
    """Stream a bars table (Parquet files) into an alerts table, read with :func:`read_alerts`.

    ``publish`` gets each batch's stored alerts and the batch's number.  Bars must
    arrive in order: with ``max_files_per_trigger``, each file's bars must follow
    those of earlier files, since a bar before its symbol's last one is skipped.
    """
    names = [c.split()[0] for c in out_schema.split(",")]
    kept = list(dict.fromkeys(["symbol", *order, "avgPrice", "windowStart"]))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        s, bars = batch.sparkSession, finite_bars(batch).select(*kept).dropDuplicates()
        states = [f"{checkpoint}/last_bars/{(batch_id + k) % 2}" for k in (0, 1)]
        last = s.read.schema(bars.schema).parquet(states[1]) if batch_id else None
        rows = _after_last(bars, last, order).persist(StorageLevel.DISK_ONLY)
        try:
            alerts = with_changes(rows, order).where(F.col("_new") & is_alert(threshold_pct))
            write_batch(alerts.withColumn("currAvgPrice", F.col("avgPrice")).select(*names), alerts_out, batch_id)
            newest = rows.groupBy("symbol").agg(F.max_by(F.struct(*kept), F.struct(*order)).alias("bar"))
            newest.select("bar.*").write.mode("overwrite").parquet(states[0])
        finally:
            rows.unpersist()
        if publish:
            publish(s.read.schema(out_schema).parquet(f"{alerts_out}/batch={batch_id}"), batch_id)

    reader = spark.readStream.schema(bars_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = stream_parquet(spark, reader, bars_source).writeStream.foreachBatch(per_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_alerts(spark: SparkSession, path: str, schema: str = ALERTS) -> DataFrame:
    return spark.read.schema(schema).parquet(path).drop("batch")
