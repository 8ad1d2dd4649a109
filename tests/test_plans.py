"""Physical plans: JVM-only batch jobs, one exchange per bar build, day pruning."""

from tickbars.operators.bars import window_bars
from tickbars.operators.changes import alert_episodes, alerts_from_changes, spike_alerts, with_changes
from tickbars.operators.sketches import heavy_hitter_symbols
from tickbars.sources.tables import read_bars


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bar_build_is_one_exchange_without_python(spark, sf_small):
    trades = spark.read.parquet(f"{sf_small}/trade_archive.parquet")
    plan = _plan(window_bars(trades))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_alerts_stay_on_the_jvm(spark, sf_small):
    plan = _plan(spike_alerts(spark.read.parquet(f"{sf_small}/bar_archive.parquet")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_input_is_read_once(spark, sf_small):
    bars = spark.read.parquet(f"{sf_small}/bar_archive.parquet")
    trades = spark.read.parquet(f"{sf_small}/trade_archive.parquet")
    fresh = with_changes(window_bars(trades), ["bucketStart", "windowStart"])
    for found in (spike_alerts(bars), alert_episodes(bars), alerts_from_changes(fresh), heavy_hitter_symbols(trades)):
        found.collect()
        final = _plan(found).split("== Initial Plan ==")[0]
        assert final.count("FileScan") == 1


def test_scan_reads_only_needed_columns(spark, sf_small):
    trades = spark.read.parquet(f"{sf_small}/trade_archive.parquet")
    plan = _plan(window_bars(trades).select("symbol", "tradeCount"))
    # arrival_time sits between timestamp and topic_partition in the file; it is not read
    assert "ReadSchema: struct<symbol:string,price:double,volume:double,timestamp:bigint,topic_partition:int" in plan


def test_day_range_prunes_partitions(spark, sf_small, scratch):
    bars = spark.read.parquet(f"{sf_small}/bar_archive.parquet")
    bars.write.partitionBy("day").parquet(f"{scratch}/bars")
    days = sorted(r.day for r in bars.select("day").distinct().collect())
    subset = read_bars(spark, f"{scratch}/bars", days[1], days[2])
    plan = _plan(subset)
    assert "PartitionFilters: [isnotnull(day" in plan
    assert subset.select("day").distinct().count() == 2
