"""Parquet tables of a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _as_date(day):
    if day is None or isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def read_bars(spark: SparkSession, path: str, start_day=None, end_day=None) -> DataFrame:
    """Accumulated bars of ``[start_day, end_day]`` (inclusive UTC dates, ``None`` = open).

    The range is a filter on the ``day`` column, so a bars table partitioned
    by day is pruned to the requested partitions, and a flat file is pruned
    by row-group statistics.
    """
    bars = spark.read.parquet(path)
    start, end = _as_date(start_day), _as_date(end_day)
    if start is not None:
        bars = bars.where(F.col("day") >= F.lit(start))
    if end is not None:
        bars = bars.where(F.col("day") <= F.lit(end))
    return bars


def schema_ids(registry: DataFrame, subject: str) -> dict[int, tuple[int, str]]:
    """``{schema_id: (version, schema_json)}`` of one registry subject.

    The registry holds a handful of rows (one per registered schema), so it is
    read once on the driver and the ids become literals in the plans.
    """
    rows = registry.where(F.col("subject") == F.lit(subject)).select("schema_id", "version", "schema_json").collect()
    return {int(r.schema_id): (int(r.version), r.schema_json) for r in rows}


def schema_id(registry: DataFrame, subject: str, version: int = 1) -> int:
    """Id of ``subject`` at ``version``."""
    for sid, (ver, _) in schema_ids(registry, subject).items():
        if ver == version:
            return sid
    raise KeyError(f"{subject} version {version} is not registered")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there (on any Hadoop-compatible file system)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file (on any Hadoop-compatible file system)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.isFile(jpath)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path`` (on any Hadoop-compatible file system); reads none of them."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(jpath).getLength()


def stream_parquet(spark: SparkSession, reader, path: str) -> DataFrame:
    """``reader.parquet(path)`` for a stream, also when ``path`` is one archived file.

    The file source watches folders; a single file is read by watching its
    folder with a file-name filter.
    """
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch: int, partition_by: str | None = None) -> None:
    """Write a micro-batch's rows to its own part of a table, ``batch=<number>``.

    A batch that was written completely is left as it is, so repeating it after
    a failure adds nothing, and no earlier batch is read.
    """
    folder = f"{path}/batch={batch}"
    if exists(df.sparkSession, f"{folder}/_SUCCESS"):
        return
    writer = df.write.mode("overwrite")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(folder)
