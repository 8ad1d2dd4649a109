"""Streaming jobs: several available-now runs on one checkpoint equal one batch run."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from tickbars.schemas import TRADE_ARCHIVE
from tickbars.streaming import bars as sbars


def _land(spark, folder, rows):
    """Write trade rows (symbol, price, volume, timestamp, arrival_time, partition, offset) as a new file."""
    spark.createDataFrame(rows, TRADE_ARCHIVE).coalesce(1).write.mode("append").parquet(folder)


def test_event_clock_bars_late_data_and_restart(spark, scratch):
    src, out, cp = f"{scratch}/src", f"{scratch}/bars", f"{scratch}/cp"
    runs = [
        [(1000, 100.0), (35000, 102.0)],
        [(20000, 100.0), (45000, 102.0)],
        [(5000, 999.0), (75000, 103.0)],
    ]
    emitted, dropped, offset = [], [], 0
    for run in runs:
        rows = []
        for ts, price in run:
            rows.append(("A", price, 1.0, ts, ts, 0, offset))
            offset += 1
        _land(spark, src, rows)
        q = sbars.start_bars(spark, src, out, cp, 30, "timestamp", "10 seconds")
        dropped.append(sbars.run_to_end(q))
        emitted.append(sbars.read_bars_table(spark, out).count() if os.path.exists(out) else 0)
    bars = sorted(sbars.read_bars_table(spark, out).collect(), key=lambda r: r.bucketStart)
    # run 2 starts at watermark 35000 - 10000: the trade at 20000 is dropped even
    # though its window is still open; run 3 drops the trade at 5000
    assert emitted == [0, 1, 2]
    assert dropped == [0, 1, 1]
    assert [tuple(b) for b in bars] == [
        ("A", 0, 1000, 1000, 100.0, 100.0, 100.0, 1.0, 1),
        ("A", 30000, 35000, 45000, 102.0, 102.0, 102.0, 2.0, 2),
    ]


def test_arrival_clock_bars_match_batch_closed_windows(spark, scratch):
    from tickbars.operators.bars import window_bars

    src, out, cp = f"{scratch}/src", f"{scratch}/bars", f"{scratch}/cp"
    # made-up trades: two symbols, copies, a NaN price, late arrivals
    base = [
        ("X", 10.0, 1.0, 1_000, 2_000, 0, 0),
        ("X", 11.0, 1.0, 1_500, 2_000, 0, 1),
        ("X", 11.0, 1.0, 1_500, 2_000, 0, 1),
        ("x", 12.0, 2.0, 40_000, 41_000, 1, 0),
        ("X", float("nan"), 1.0, 41_000, 42_000, 0, 2),
        ("X", 13.0, 1.0, 3_000, 61_000, 0, 3),
    ]
    more = [("X", 14.0, 1.0, 90_000, 95_000, 0, 4), ("x", 15.0, 1.0, 100_000, 130_000, 1, 1)]
    _land(spark, src, base)
    sbars.run_to_end(sbars.start_bars(spark, src, out, cp))
    _land(spark, src, more)
    sbars.run_to_end(sbars.start_bars(spark, src, out, cp))
    got = sorted(tuple(r) for r in sbars.read_bars_table(spark, out).collect())
    everything = spark.createDataFrame(base + more, TRADE_ARCHIVE)
    top = max(r[4] for r in base + more)
    want = sorted(
        tuple(r)
        for r in window_bars(everything, 30, "arrival_time").where(F.col("bucketStart") + 30000 <= top).collect()
    )
    assert got == want


def test_late_drops_side_output(spark, scratch):
    src, out, cp = f"{scratch}/src", f"{scratch}/drops", f"{scratch}/cp"
    _land(spark, src, [("A", 1.0, 1.0, 50_000, 50_000, 0, 0)])
    sbars.run_to_end(sbars.start_late_drops(spark, src, out, cp))
    _land(spark, src, [("A", 1.0, 1.0, 40_000, 60_000, 0, 1), ("A", 1.0, 1.0, 39_999, 60_000, 0, 2), ("A", 1.0, 1.0, 45_000, 60_000, 0, 3)])
    sbars.run_to_end(sbars.start_late_drops(spark, src, out, cp))
    got = sorted((r.topic_offset, r.watermark) for r in sbars.read_late_drops(spark, out).collect())
    assert got == [(1, 40_000), (2, 40_000)]


def test_whole_table_streams_equal_batch_jobs(spark, sf_small):
    from tickbars.plans import queries as q

    def rows(df, cols):
        return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())

    cols = ["partition", "offset", "symbol", "timestamp", "venue", "schema_id", "arrival_time", "day"]
    assert rows(q.stream_decode_topic(spark, sf_small), cols) == rows(q.trade_landing_job(spark, sf_small), cols)
    cols = ["frame_id", "position", "symbol", "price", "volume", "timestamp"]
    assert rows(q.stream_feed_ingest(spark, sf_small), cols) == rows(q.feed_ingest_job(spark, sf_small), cols)
    cols = ["symbol", "windowStart", "prevAvgPrice", "currAvgPrice", "changePercent"]
    assert rows(q.stream_spike_alerts(spark, sf_small), cols) == rows(q.spike_alerts(spark, sf_small), cols)
    raw = q.trades_stream_source(spark, sf_small)
    assert raw.count() == spark.read.parquet(f"{sf_small}/topic_records.parquet").count()


def test_trade_stream_job_alerts_match_batch(spark, sf_small):
    from pyspark.sql import functions as F

    from tickbars.operators.changes import is_alert, with_changes
    from tickbars.operators.topics import dedup_records, decode_values, with_record_time
    from tickbars.operators.bars import aggregate_bars
    from tickbars.functions.numeric import is_finite
    from tickbars.functions.timecols import ts_millis
    from tickbars.plans import queries as q

    got = sorted(tuple(r) for r in q.trade_stream_job(spark, sf_small).collect())
    recs = spark.read.parquet(f"{sf_small}/topic_records.parquet")
    d = decode_values(dedup_records(with_record_time(recs)), q._trade_writers(spark, sf_small))
    d = d.where(F.col("body_ok") & is_finite("price") & is_finite("volume")).withColumn("clock", ts_millis("timestamp_record"))
    top = d.agg(F.max("clock")).first()[0]
    bars = aggregate_bars(d, 30, "clock").where(F.col("bucketStart") + 30000 <= top)
    alerts = with_changes(bars, ["bucketStart"]).where(is_alert(2.0)).select(
        "symbol", "bucketStart", "windowStart", "prevAvgPrice", F.col("avgPrice").alias("currAvgPrice"), "changePercent"
    )
    want = sorted(tuple(r) for r in alerts.collect())
    assert got == want and len(want) > 0


def test_raw_log_stream_resumes_and_honours_start_offsets(spark, sf_small, scratch):
    from tickbars.streaming.topics import RAW_RECORDS, start_raw_records

    recs = spark.read.parquet(f"{sf_small}/topic_records.parquet")
    src, out, cp = f"{scratch}/log", f"{scratch}/out", f"{scratch}/cp"
    first, second = recs.where("offset % 2 = 0"), recs.where("offset % 2 = 1")
    first.write.parquet(src)
    start_raw_records(spark, src, out, cp).awaitTermination()
    second.write.mode("append").parquet(src)
    start_raw_records(spark, src, out, cp).awaitTermination()
    got = spark.read.schema(RAW_RECORDS).parquet(out)
    assert got.count() == recs.count()
    assert got.exceptAll(recs.select(*got.columns)).count() == 0
    # a start offset per partition skips the records below it
    starts = {int(r.partition): int(r.m) for r in recs.groupBy("partition").agg(F.expr("percentile_disc(0.5) within group (order by offset)").alias("m")).collect()}
    start_raw_records(spark, src, f"{scratch}/out2", f"{scratch}/cp2", starts).awaitTermination()
    kept = spark.read.schema(RAW_RECORDS).parquet(f"{scratch}/out2")
    want = sum(1 for r in recs.collect() if r.offset >= starts[r.partition])
    assert kept.count() == want and kept.where(F.col("offset") < 0).count() == 0


def test_live_job_closes_windows_of_a_quiet_feed_and_restarts(spark, sf_small):
    from tickbars.operators.bars import window_bars
    from tickbars.operators.changes import is_alert, with_changes
    from tickbars.plans import queries as q

    got = q.live_trade_job(spark, sf_small)
    landed = q.trade_landing_job(spark, sf_small).withColumnRenamed("partition", "topic_partition").withColumnRenamed("offset", "topic_offset")
    bars = window_bars(landed, 30, "arrival_time")
    changes = with_changes(bars, ["bucketStart"]).withColumn("changePercent", F.when(is_alert(2.0), F.col("changePercent")))
    cols = ["symbol", "bucketStart", "windowStart", "windowEnd", "minPrice", "maxPrice", "tradeCount"]

    def rows(df):
        return sorted(tuple(r) for r in df.select(*cols, F.round("avgPrice", 6), F.round("changePercent", 6)).collect())

    assert rows(got) == rows(changes)
    assert got.agg(F.sum("tradeCount")).first()[0] == landed.count()


def test_a_repeated_batch_adds_nothing(spark, scratch):
    from tickbars.sources.tables import write_batch

    for _ in range(2):
        write_batch(spark.range(3), f"{scratch}/t", 0)
    write_batch(spark.range(2), f"{scratch}/t", 1)
    assert spark.read.parquet(f"{scratch}/t").count() == 5


def test_landing_reads_only_the_days_of_new_records(spark, scratch):
    from tickbars.plans.jobs import append_new, on_days

    old = spark.sql("SELECT 1 AS k, DATE'2026-05-01' AS day UNION ALL SELECT 2, DATE'2026-05-02'")
    new = spark.sql("SELECT 2 AS k, DATE'2026-05-02' AS day UNION ALL SELECT 3, DATE'2026-05-02'")
    for _ in range(2):
        append_new(old, f"{scratch}/t", ["k"])
        append_new(new, f"{scratch}/t", ["k"])
    held = spark.read.parquet(f"{scratch}/t")
    assert sorted(r.k for r in held.collect()) == [1, 2, 3]
    assert all("day=2026-05-02" in f for f in on_days(held, new).select(F.input_file_name()).distinct().toPandas().iloc[:, 0])


def test_every_usable_trade_is_in_a_bar_or_late(spark, scratch):
    # made-up trades: one without a price lies an hour ahead
    src = f"{scratch}/src"
    runs = [
        [("A", 1.0, 1.0, 1_000, 1_000, 0, 0), ("A", float("nan"), 1.0, 3_600_000, 1_500, 0, 1)],
        [("A", 2.0, 1.0, 31_000, 31_000, 0, 2), ("A", 3.0, 1.0, 95_000, 95_000, 0, 3)],
        [("A", 4.0, 1.0, 32_000, 96_000, 0, 4), ("A", 5.0, 1.0, 200_000, 200_000, 0, 5)],
    ]
    for run in runs:
        _land(spark, src, run)
        sbars.run_to_end(sbars.start_bars(spark, src, f"{scratch}/bars", f"{scratch}/cp", 30, "timestamp", "10 seconds"))
        sbars.run_to_end(sbars.start_late_drops(spark, src, f"{scratch}/late", f"{scratch}/cp2", 10_000, "timestamp"))
    bars = {r.bucketStart: r.tradeCount for r in sbars.read_bars_table(spark, f"{scratch}/bars").collect()}
    late = [r.topic_offset for r in sbars.read_late_drops(spark, f"{scratch}/late").collect()]
    # the window of the last trade is still open
    assert bars == {0: 1, 30_000: 1, 90_000: 1} and late == [4]


def test_a_job_that_starts_at_the_latest_record(spark, sf_small, scratch):
    from tickbars.plans import queries as q
    from tickbars.streaming.topics import start_trade_stream

    def run():
        job = start_trade_stream(spark, f"{scratch}/log", q._trade_writers(spark, sf_small), 1, 2, f"{scratch}/out", from_latest=True)
        for query in job:
            query.awaitTermination()
        return {(r.partition, r.offset) for r in spark.read.schema("partition int, offset bigint").parquet(f"{scratch}/out/trades").collect()}

    records = spark.read.parquet(f"{sf_small}/topic_records.parquet")
    middle = {r.partition: r.m for r in records.groupBy("partition").agg(F.median("offset").cast("bigint").alias("m")).collect()}
    old = F.col("offset") <= F.create_map(*[F.lit(x) for pair in middle.items() for x in pair])[F.col("partition")]
    records.where(old).coalesce(1).write.parquet(f"{scratch}/log")
    assert run() == set()
    landed = {(r.partition, r.offset) for r in q.trade_landing_job(spark, sf_small).collect()}
    later = {x for x in landed if x[1] > middle[x[0]]}
    # what comes while the job is stopped is not skipped
    records.where(~old).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    assert run() == later and later


def _report(seconds_ago, watermark, **more):
    """A made-up progress report of a streaming query whose micro-batch began then."""
    began = dt.datetime.fromtimestamp(time.time() - seconds_ago, dt.UTC).isoformat()
    return {
        "batchId": 0, "timestamp": began, "numInputRows": 5, "durationMs": {"latestOffset": 0}, "sources": [{"numInputRows": 5}],
        "eventTime": {"watermark": watermark} | more, "stateOperators": [{"operatorName": "stateStoreSave", "numRowsTotal": 1}],
    }


START, NEWEST, WINDOW_END = "1970-01-01T00:00:00+00:00", "2026-05-08T02:29:42.002+00:00", 1_778_207_400_000


def test_the_live_job_keeps_as_many_partitions_as_its_log_needs(spark, sf_small, scratch):
    from tickbars.plans import queries as q
    from tickbars.streaming.topics import PARTITION_BYTES, job_partitions, start_trade_stream

    name, log, cores = "spark.sql.shuffle.partitions", f"{sf_small}/topic_records.parquet", spark.sparkContext.defaultParallelism
    os.makedirs(f"{scratch}/large")
    with open(f"{scratch}/large/part-0", "wb") as file:
        file.truncate(PARTITION_BYTES * (cores + 1))
    before = spark.conf.get(name)
    spark.conf.set(name, 3 * cores)
    try:
        assert job_partitions(spark, log, {}) == cores
        assert job_partitions(spark, f"{scratch}/large", {}) == cores + 1
        assert job_partitions(spark, log, {"fmt": "kafka"}) == 3 * cores
        job = start_trade_stream(spark, log, q._trade_writers(spark, sf_small), 1, 2, f"{scratch}/out")
        for query in job:
            query.awaitTermination()
        assert spark.conf.get(name) == str(3 * cores)
        spark.conf.set(name, 1)
        assert job_partitions(spark, f"{scratch}/large", {}) == 1
    finally:
        spark.conf.set(name, before)
    assert {s["numShufflePartitions"] for p in job[1].recentProgress for s in p["stateOperators"]} == {cores}
