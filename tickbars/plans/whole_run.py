"""From raw feed messages to the daily report in one job that can be stopped and started again."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickbars.functions.timecols import utc_date
from tickbars.operators.bars import aggregate_bars
from tickbars.operators.changes import alerts_from_changes, is_alert, with_changes
from tickbars.operators.report import report_from_bars
from tickbars.operators.topics import decode_rejects, decoded_trades, encode_alerts, encode_bars, landed_trades, writer_schemas
from tickbars.plans.jobs import ingest_feed
from tickbars.schemas import REPORT, REPORT_COLUMNS
from tickbars.session import run_dir
from tickbars.sources.reports import print_report, read_report, write_report
from tickbars.sources.tables import exists, schema_id, schema_ids
from tickbars.sources.topics import read_topic, write_topic

COUNTS = ["bars", "trades", "alerts"]
REPORT_WITH_COUNTS = StructType([*REPORT.fields, *[StructField(c, LongType()) for c in COUNTS]])


def finished_step(spark: SparkSession, out: str, step: str, make: Callable[[str], None]) -> str:
    """The folder that ``make`` filled for ``step``; a job started again takes the one that was completed.

    Every try gets a new folder and is noted only when it is complete, so what a
    stopped try left behind is never read.
    """
    note = f"{out}/steps/{step}"
    if not exists(spark, f"{note}/_SUCCESS"):
        folder = f"{out}/{step}/{uuid.uuid4().hex}"
        make(folder)
        spark.createDataFrame([(folder,)], "folder string").write.mode("overwrite").parquet(note)
    return spark.read.schema("folder string").parquet(note).first()["folder"]


def feed_to_report(
    spark: SparkSession, frames: DataFrame, registry: DataFrame, out: str | None = None, window_seconds: int = 30, threshold_pct: float = 2.0
) -> DataFrame:
    """Log the trades of feed messages, build bars and alerts from that log, publish both and report by day.

    Windows are cut on the time at which a message was received, and all of them
    are closed.  The daily report also counts each symbol's bars, trades and
    alerts; it is printed and written as CSV.
    """
    out = out or run_dir(spark, "feed_to_report")
    log = finished_step(spark, out, "feed", lambda folder: ingest_feed(spark, frames, registry, folder)) + "/trades_log"

    def make_bars(folder: str) -> None:
        decoded_trades(read_topic(spark, log), writer_schemas(schema_ids(registry, "trades-value"))).write.parquet(f"{folder}/decoded")
        decoded = spark.read.parquet(f"{folder}/decoded")
        decode_rejects(decoded).write.parquet(f"{folder}/rejects")
        bars = aggregate_bars(landed_trades(decoded), window_seconds, "arrival_time")
        with_changes(bars, ["bucketStart"]).write.parquet(f"{folder}/bars")

    bars = spark.read.parquet(finished_step(spark, out, "bars", make_bars) + "/bars")

    def publish(folder: str) -> None:
        ids = [schema_id(registry, f"{topic}-value") for topic in ("price_aggregates", "alerts")]
        write_topic(encode_bars(bars, ids[0]).select("value"), f"{folder}/price_aggregates", "price_aggregates")
        write_topic(encode_alerts(alerts_from_changes(bars, threshold_pct), ids[1]).select("value"), f"{folder}/alerts", "alerts")

    finished_step(spark, out, "published", publish)

    def make_report(folder: str) -> None:
        daily = bars.withColumn("day", utc_date("windowStart"))
        counts = daily.groupBy("day", "symbol").agg(
            F.count(F.lit(1)).alias("bars"), F.sum("tradeCount").alias("trades"), F.count_if(is_alert(threshold_pct)).alias("alerts")
        )
        report = report_from_bars(daily).join(counts, ["day", "symbol"]).select(*REPORT_COLUMNS, *COUNTS)
        write_report(report, folder, schema=REPORT_WITH_COUNTS)

    report = read_report(spark, finished_step(spark, out, "report", make_report), REPORT_WITH_COUNTS)
    print_report(report)
    return report
