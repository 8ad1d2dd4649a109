"""Ordered scans per key that do not put a whole key into one task.

A window partitioned by symbol alone sends every row of a symbol to one task;
a symbol holding a third of the data would stall the job.  These helpers
partition by ``(key, split)`` instead, where ``split`` is a coarse value that
never decreases along the order (the day of a bar, the block of an offset).
The work per split runs in parallel; only one summary row per split crosses
split boundaries, through a small window over those summaries and a join
back on ``(key, split)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPLIT = "_seq_split"
_FIRST = "_seq_first"
_CARRY = "_seq_carry"
_LAST = "_seq_last"


def _cols(names):
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _per_split(d: DataFrame, keys: Sequence[str], last: Column) -> DataFrame:
    """One row per key and split with ``last``.

    The keys come out of the aggregate as values, not as grouping columns.  So
    the join's null check on them stays above the aggregate, and Spark can reuse
    the exchange below it instead of reading the input a second time.
    """
    grouped = d.groupBy(*[F.col(k).alias(f"_by_{k}") for k in keys], _SPLIT)
    return grouped.agg(*[F.first(k).alias(k) for k in keys], last.alias(_LAST)).select(*keys, _SPLIT, _LAST)


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    value,
    split: Column,
    out: str,
    distinct: bool = False,
) -> DataFrame:
    """Add ``out``: ``value`` of the preceding row of the same key in ``order``.

    The first row of a key gets null, however far back or on whichever split
    its predecessor lies.  ``split`` must be non-decreasing along ``order``
    within a key.  ``value`` must not be null.  With ``distinct``, exact
    duplicate rows are removed first, inside the same partitioning (no
    extra shuffle).
    """
    val = F.col(value) if isinstance(value, str) else value
    order_cols = _cols(order)
    w = Window.partitionBy(*keys, _SPLIT).orderBy(*order_cols)
    base = df.withColumn(_SPLIT, split)
    if distinct:
        base = base.repartition(*keys, _SPLIT).dropDuplicates()
    d = (
        base.withColumn(out, F.lag(val).over(w))
        .withColumn(_FIRST, F.row_number().over(w) == 1)
    )
    last = _per_split(d, keys, F.max_by(val, F.struct(*order_cols)))
    bridge = last.select(
        *keys, _SPLIT, F.lag(_LAST).over(Window.partitionBy(*keys).orderBy(_SPLIT)).alias(_CARRY)
    )
    return (
        d.join(bridge, on=[*keys, _SPLIT], how="left")
        .withColumn(out, F.when(F.col(_FIRST), F.col(_CARRY)).otherwise(F.col(out)))
        .drop(_SPLIT, _FIRST, _CARRY)
    )


def last_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    value,
    split: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row of its key."""
    val = F.col(value) if isinstance(value, str) else value
    order_cols = _cols(order)
    w = Window.partitionBy(*keys, _SPLIT).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    d = df.withColumn(_SPLIT, split).withColumn(out, F.last(val, ignorenulls=True).over(w))
    last = _per_split(d, keys, F.max_by(val, F.when(val.isNotNull(), F.struct(*order_cols))))
    wb = Window.partitionBy(*keys).orderBy(_SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    bridge = last.select(*keys, _SPLIT, F.last(_LAST, ignorenulls=True).over(wb).alias(_CARRY))
    return (
        d.join(bridge, on=[*keys, _SPLIT], how="left")
        .withColumn(out, F.coalesce(F.col(out), F.col(_CARRY)))
        .drop(_SPLIT, _CARRY)
    )
