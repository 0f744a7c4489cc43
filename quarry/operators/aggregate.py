"""Keyed and global folds.

Spark's partial aggregation (a map-side ``HashAggregate`` before the ``Exchange``) combines
each partition before anything is shuffled.  A key that holds a third of all rows therefore costs one pre-aggregated row per
map task, not a third of the data in one reducer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Fold(NamedTuple):
    """One output of a fold whose steps the caller chooses.

    ``step`` is an aggregate over the rows of one partition, ``merge`` makes the aggregate that joins
    such parts from their column, and ``start`` is the value where a partition or group has none.
    """

    start: Column
    step: Column
    merge: Callable[[Column], Column]


def fold_by_key(df: DataFrame, key: str | Sequence[str], folds: dict[str, Fold]) -> DataFrame:
    """Fold each partition's rows per key by ``step``, then join the parts of each key by ``merge``.

    Both aggregations combine rows in the map tasks, so a key costs one row per partition, however many it has.
    """
    keys = [key] if isinstance(key, str) else list(key)
    parts = df.groupBy(*keys, F.spark_partition_id().alias("_part")).agg(*_steps(folds))
    return parts.groupBy(*keys).agg(*_merges(folds))


def tree_fold(df: DataFrame, folds: dict[str, Fold], depth: int = 2, fanout: int = 64) -> DataFrame:
    """Fold all rows into one: each partition by ``step``, then the parts by ``merge`` in ``depth`` levels.

    Every level but the last joins the parts in ``fanout`` groups, so that the final task gets at most
    that many rows. An empty input gives the start values.
    """
    parts = df.groupBy(F.spark_partition_id().alias("_part")).agg(*_steps(folds))
    for _ in range(depth - 1):
        parts = parts.groupBy(F.pmod("_part", F.lit(fanout)).alias("_part")).agg(*_merges(folds))
    return parts.agg(*_merges(folds))


def _steps(folds: dict[str, Fold]) -> list[Column]:
    return [F.coalesce(fold.step, fold.start).alias(name) for name, fold in folds.items()]


def _merges(folds: dict[str, Fold]) -> list[Column]:
    return [F.coalesce(fold.merge(F.col(name)), fold.start).alias(name) for name, fold in folds.items()]


def sum_by_key(df: DataFrame, key: str | Sequence[str], value: str, out: str = "total") -> DataFrame:
    """64-bit sum of the non-null ``value`` per key; a group of only nulls sums to 0.

    Null keys form one group of their own.  The result does not depend on partitioning,
    since integer addition is associative and the zero value is neutral.
    """
    keys = [key] if isinstance(key, str) else list(key)
    total = F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0).cast("bigint"))
    return df.groupBy(*keys).agg(total.alias(out))


def tree_sum(df: DataFrame, value: str, depth: int = 2, fanout: int = 64, out: str = "total") -> DataFrame:
    """One global 64-bit sum of ``value``, merged in a tree of ``depth`` levels; 0 on empty input.

    See ``tree_fold`` for ``depth`` and ``fanout``.
    """
    return tree_fold(df, {out: Fold(F.lit(0).cast("bigint"), F.sum(F.col(value).cast("bigint")), F.sum)}, depth, fanout)


def fold_stats_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Row count, non-null count, 64-bit sum (0 if none), extremes and mean of ``value`` per key."""
    v = F.col(value)
    total = F.coalesce(F.sum(v.cast("bigint")), F.lit(0).cast("bigint"))
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(v).alias("value_count"),
            total.alias("total"),
            F.min(v).alias("min_value"),
            F.max(v).alias("max_value"),
        )
        .withColumn("mean", F.when(F.col("value_count") > 0, F.col("total") / F.col("value_count")))
    )


def dedupe_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are whole copies.

    Select only the columns you need before calling this: the shuffle then carries those
    columns, not whole raw rows.
    """
    return df.distinct()
