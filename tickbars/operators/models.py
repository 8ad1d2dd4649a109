"""Learned views of bar behaviour, trained and applied with Spark.

* :func:`price_anomaly_scores` learns each symbol's normal bar-to-bar log
  return (median and median absolute deviation, from mergeable quantile
  summaries) on all but the last day and scores every bar by its robust
  z-score.
* :func:`spike_forecast` trains a logistic regression (Spark MLlib) that
  predicts from a bar and its recent predecessors whether the next bar will
  alert, holding out the last day to measure it.
* :func:`return_clusters` groups symbols whose hourly returns move together:
  each symbol's normalized return series becomes a vector and bisecting
  k-means (Spark MLlib) clusters the vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.timecols import MS_PER_HOUR, day_number
from tickbars.operators.bars import rollup_bars
from tickbars.operators.changes import DEFAULT_THRESHOLD, finite_bars, is_alert, with_changes
from tickbars.schemas import BAR_ORDER

MAD_SCALE = 1.4826  # median absolute deviation to standard deviation, for normal data


def bar_returns(bars: DataFrame) -> DataFrame:
    """Distinct finite bars with their previous average, change and log return."""
    d = with_changes(finite_bars(bars), distinct=True)
    ok = (F.col("avgPrice") > 0) & (F.col("prevAvgPrice") > 0)
    return d.withColumn("logReturn", F.when(ok, F.log(F.col("avgPrice") / F.col("prevAvgPrice")))).withColumn(
        "dayNumber", day_number("windowStart")
    )


def _last_day(df: DataFrame) -> int | None:
    return df.agg(F.max("dayNumber")).first()[0]


def price_anomaly_scores(
    bars: DataFrame, threshold: float = 6.0, accuracy: int = 10_000, least_scale: float = 0.001
) -> DataFrame:
    """Robust z-score of every bar's log return against its symbol's training days.

    Training uses every day but the last; a symbol that is new on that day has
    no score.  A bar is flagged when its score reaches ``threshold``.  No
    symbol's deviation counts as less than ``least_scale``, so the first
    ordinary step of a price that never moved is not flagged.  A fall to zero
    or below scores infinity.  ``spike`` shows the fixed percent rule beside it.
    """
    r = bar_returns(bars)
    last = _last_day(r)
    train = r.where(F.col("logReturn").isNotNull() & (F.col("dayNumber") < F.lit(last)))
    med = train.groupBy("symbol").agg(F.percentile_approx("logReturn", 0.5, accuracy).alias("_med"))
    mad = (
        train.join(med, "symbol")
        .groupBy("symbol")
        .agg(
            F.first("_med").alias("_med"),
            F.percentile_approx(F.abs(F.col("logReturn") - F.col("_med")), 0.5, accuracy).alias("_mad"),
            F.count(F.lit(1)).alias("trainReturns"),
        )
    )
    scale = F.greatest(F.col("_mad") * F.lit(MAD_SCALE), F.lit(least_scale))
    gone = (F.col("prevAvgPrice") > 0) & (F.col("avgPrice") <= 0)
    scored = r.join(mad, "symbol", "left").withColumn(
        "score", F.when(gone, F.lit(float("inf"))).otherwise(F.abs(F.col("logReturn") - F.col("_med")) / scale)
    )
    return scored.select(
        "symbol",
        "windowStart",
        "windowEnd",
        "avgPrice",
        "prevAvgPrice",
        "changePercent",
        "logReturn",
        "trainReturns",
        "score",
        F.coalesce(F.col("score") >= F.lit(threshold), F.lit(False)).alias("anomaly"),
        is_alert(DEFAULT_THRESHOLD).alias("spike"),
    )


FORECAST_FEATURES = ["chg0", "chg1", "chg2", "absRet", "logCount", "relRange", "alertsBefore"]


def spike_features(bars: DataFrame, threshold_pct: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per bar: features of it and its two predecessors of the day, and whether the next bar alerts.

    Features look only within a symbol-day, so the scan is partitioned by
    ``(symbol, day)``.  The label of a day's last bar comes from the symbol's
    next day with bars; a symbol's newest bar has none.
    """
    d = with_changes(finite_bars(bars), distinct=True).withColumn("dayNumber", day_number("windowStart"))
    d = d.withColumn("_alert", is_alert(threshold_pct).cast("double"))
    w = Window.partitionBy("symbol", "dayNumber").orderBy(*BAR_ORDER)
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    # one row per symbol and day
    opening = d.groupBy("symbol", "dayNumber").agg(F.min_by("_alert", F.struct(*BAR_ORDER)).alias("_opening"))
    following = opening.select(
        "symbol",
        "dayNumber",
        F.lead("_opening").over(Window.partitionBy("symbol").orderBy("dayNumber")).alias("_following"),
    )
    chg = F.coalesce(F.col("changePercent"), F.lit(0.0))
    return (
        d.withColumn("chg0", chg)
        .withColumn("chg1", F.coalesce(F.lag(chg, 1).over(w), F.lit(0.0)))
        .withColumn("chg2", F.coalesce(F.lag(chg, 2).over(w), F.lit(0.0)))
        .withColumn("absRet", F.coalesce(F.abs(F.log(F.try_divide("avgPrice", "prevAvgPrice"))), F.lit(0.0)))
        .withColumn("logCount", F.log1p(F.col("tradeCount").cast("double")))
        .withColumn(
            "relRange",
            F.coalesce(F.try_divide(F.col("maxPrice") - F.col("minPrice"), F.abs(F.col("avgPrice"))), F.lit(0.0)),
        )
        .withColumn("alertsBefore", F.coalesce(F.avg("_alert").over(prior), F.lit(0.0)))
        .withColumn("_next", F.lead("_alert", 1).over(w))
        .join(following, ["symbol", "dayNumber"])
        .withColumn("label", F.coalesce("_next", "_following"))
        .drop("_next", "_following")
    )


def spike_forecast(bars: DataFrame, threshold_pct: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Train on all days but the last, predict every bar of the last; returns its predictions and the held-out AUC.

    ``label`` is null for bars that no other follows yet; these have a
    forecast too.  Two made-up bars join the training rows, a calm one before
    a calm bar and one before an alert, so that both outcomes are always known.
    The AUC is null when the last day shows one outcome only.
    """
    from pyspark import StorageLevel
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = spike_features(bars, threshold_pct)
    for c in FORECAST_FEATURES:
        feats = feats.withColumn(c, F.when(F.isnan(c) | (F.abs(c) == float("inf")), 0.0).otherwise(F.col(c)))
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        last = _last_day(feats)
        columns = [*FORECAST_FEATURES, "label"]
        made_up = feats.sparkSession.createDataFrame(
            [(0.0,) * len(FORECAST_FEATURES) + (float(k),) for k in (0, 1)], ", ".join(f"{c} double" for c in columns)
        )
        train = feats.where((F.col("dayNumber") < F.lit(last)) & F.col("label").isNotNull()).select(*columns)
        pipeline = Pipeline(
            stages=[
                VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="_raw"),
                StandardScaler(inputCol="_raw", outputCol="features"),
                LogisticRegression(labelCol="label", maxIter=100, regParam=0.01),
            ]
        )
        pred = pipeline.fit(train.union(made_up)).transform(feats.where(F.col("dayNumber") == F.lit(last)))
        known = pred.where(F.col("label").isNotNull())
        auc = None
        if known.select("label").distinct().count() == 2:
            auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(known)
        out = pred.select(
            "symbol",
            "windowStart",
            F.col("label").cast("int").alias("label"),
            vector_to_array("probability")[1].alias("probability"),
            F.col("prediction").cast("int").alias("prediction"),
            F.lit(auc).cast("double").alias("heldout_auc"),
        )
        from tickbars.session import shared_dir

        shared_dir(out.sparkSession)
        return out.checkpoint(eager=True)
    finally:
        feats.unpersist()


def return_clusters(bars: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """At most ``k`` clusters of symbols by the co-movement of their hourly log returns.

    Bars roll up to hourly bars; each symbol's hourly log returns are
    normalized to zero mean and unit variance and laid out on the common
    hour grid (missing hours count as zero) as one vector per symbol.  A
    symbol without a return has a series of zeros.  Clusters are split in two
    until there are ``k``; equal series stay together, so fewer distinct ones
    give fewer clusters.
    """
    from pyspark.ml.clustering import BisectingKMeans
    from pyspark.ml.functions import array_to_vector

    hourly = rollup_bars(finite_bars(bars).dropDuplicates(), 3600)
    positive = (F.col("avgPrice") > 0) & (F.col("prevAvgPrice") > 0)
    r = with_changes(hourly, ["bucketStart"]).withColumn(
        "_r", F.when(positive, F.log(F.col("avgPrice") / F.col("prevAvgPrice")))
    )
    span = r.agg(F.min("bucketStart"), F.max("bucketStart")).first()
    if span[0] is None:
        return r.sparkSession.createDataFrame([], "symbol string, cluster int, returns bigint")
    first = span[0]
    grid = int((span[1] - first) // MS_PER_HOUR) + 1
    stats = r.groupBy("symbol").agg(
        F.avg("_r").alias("_mu"), F.stddev_pop("_r").alias("_sd"), F.count("_r").alias("returns")
    )
    z = r.join(stats, "symbol").withColumn(
        "_z",
        F.coalesce(F.when(F.col("_sd") > 0, (F.col("_r") - F.col("_mu")) / F.col("_sd")), F.lit(0.0)),
    )
    z = z.withColumn("_h", ((F.col("bucketStart") - F.lit(first)) / F.lit(MS_PER_HOUR)).cast("int"))
    series = z.groupBy("symbol", "returns").agg(F.map_from_entries(F.collect_list(F.struct("_h", "_z"))).alias("_m"))
    dense = series.withColumn(
        "_series",
        F.transform(F.sequence(F.lit(0), F.lit(grid - 1)), lambda i: F.coalesce(F.element_at("_m", i), F.lit(0.0))),
    ).drop("_m")
    vectors = dense.withColumn("features", array_to_vector("_series"))
    model = BisectingKMeans(k=k, seed=seed, maxIter=50).fit(vectors)
    return model.transform(vectors).select("symbol", F.col("prediction").cast("int").alias("cluster"), "returns")
