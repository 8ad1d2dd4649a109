"""Spike alerts sent to the owners of watch baskets, each symbol at most once in a quiet time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.schemas import BAR_ORDER
from tickbars.sources.tables import write_batch
from tickbars.streaming.alerts import ALERTS, start_spike_alerts

# Alerts with all columns that put a symbol's bars in order.
ORDERED_ALERTS = (
    f"{ALERTS}, windowEnd bigint, avgPrice double, minPrice double, maxPrice double, totalVolume double, tradeCount bigint"
)
# Sent alerts, and per symbol one row (`state`) with its last sent one and the alerts held back since.
DECISIONS = f"{ALERTS}, heldBack bigint, state boolean"
NOTIFICATIONS = (
    "basket string, symbol string, windowStart bigint, prevAvgPrice double, currAvgPrice double, changePercent double, heldBack bigint"
)


def _decide(quiet_ms: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Sent alerts and new states of rows sorted by symbol, the old state first."""
    names = [c.split()[0] for c in DECISIONS.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbol = last = None
        held = 0
        for batch in batches:
            out = []
            for row in batch[names].itertuples(index=False):
                if row.symbol != symbol:
                    if symbol is not None:
                        out.append((symbol, last, None, None, None, held, True))
                    symbol, last, held = row.symbol, None, 0
                if row.state:
                    last, held = row.windowStart, row.heldBack
                elif last is None or row.windowStart >= last + quiet_ms:
                    out.append((*row[:5], held, False))
                    last, held = row.windowStart, 0
                else:
                    held += 1
            yield pd.DataFrame(out, columns=names)
        if symbol is not None:
            yield pd.DataFrame([(symbol, last, None, None, None, held, True)], columns=names)

    return run


def notify_batch(alerts: DataFrame, batch_id: int, baskets: DataFrame, out: str, quiet_minutes: int = 15) -> None:
    """Decide which alerts of a micro-batch to send, and store one notification for each basket that lists the symbol.

    A symbol's alerts are read in order, a piece at a time, so a task keeps two
    numbers per symbol however many alerts there are.  What a batch decides is
    stored under its number with the state after it, where the next batch finds it.
    """
    spark = alerts.sparkSession
    rows = alerts.withColumns({"heldBack": F.lit(0).cast("bigint"), "state": F.lit(False)})
    if batch_id:
        before = spark.read.schema(DECISIONS).parquet(f"{out}/decisions/batch={batch_id - 1}").where("state")
        rows = rows.unionByName(before, allowMissingColumns=True)
    ordered = rows.repartition("symbol").sortWithinPartitions("symbol", F.desc("state"), *BAR_ORDER)
    write_batch(ordered.mapInPandas(_decide(quiet_minutes * 60_000), DECISIONS), f"{out}/decisions", batch_id)
    sent = spark.read.schema(DECISIONS).parquet(f"{out}/decisions/batch={batch_id}").where("NOT state")
    members = baskets.select("basket", "symbol").distinct()
    names = [c.split()[0] for c in NOTIFICATIONS.split(", ")]
    write_batch(sent.join(members, "symbol").select(*names), f"{out}/notifications", batch_id)


def start_notifications(
    spark: SparkSession, bars_source: str, baskets: DataFrame, out: str, bars_schema: str, quiet_minutes: int = 15, **options
) -> StreamingQuery:
    """Stream a bars table into notifications under ``out``, read with :func:`read_notifications`.

    A symbol's first alert is sent.  A later one is sent if it starts
    ``quiet_minutes`` or more after the last sent one; others are held back and
    counted in the next that is sent.  ``options`` are those of
    :func:`tickbars.streaming.alerts.start_spike_alerts`.
    """

    def publish(alerts: DataFrame, batch_id: int) -> None:
        notify_batch(alerts, batch_id, baskets, out, quiet_minutes)

    return start_spike_alerts(
        spark, bars_source, f"{out}/alerts", f"{out}/checkpoint", bars_schema, out_schema=ORDERED_ALERTS, publish=publish, **options
    )


def read_notifications(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(NOTIFICATIONS).parquet(f"{out}/notifications").drop("batch")
