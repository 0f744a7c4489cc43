"""Total ordering over range partitions, and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpointed


def sort_by_key(df: DataFrame, key: str, partitions: int = 4, position: str | None = "position") -> DataFrame:
    """All rows in ascending ``key`` order (binary string order, nulls first) over ``partitions`` range partitions.

    Partition ``i`` holds only keys not greater than those of partition ``i + 1``, and each
    partition is sorted.  Rows with equal keys are ordered by a hash of the whole row, so
    the range boundaries can fall inside a block of equal keys: a key holding a third of
    the rows is spread over several partitions instead of filling one.  When ``position``
    is given, each row also gets its 1-based place in the total order.  Positions are computed without funnelling rows through one task:
    the range-partitioned data is written to the checkpoint folder, its per-partition row counts (one number per
    partition) give each partition's starting offset, and each row adds its index inside
    its partition (the low bits of ``monotonically_increasing_id``).
    """
    order = [F.col(key).asc_nulls_first(), F.xxhash64(*[F.col(c) for c in df.columns]).asc()]
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    if position is None:
        return ranged
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = checkpointed(tagged)
    counts = (
        tagged.groupBy((F.col("_mid") / F.lit(1 << 33)).cast("long").alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .collect()
    )
    offsets: dict[int, int] = {}
    running = 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets[row["_part"]] = running
        running += row["_n"]
    part = (F.col("_mid") / F.lit(1 << 33)).cast("long")
    if offsets:
        start = F.create_map(*[F.lit(x) for kv in offsets.items() for x in kv])[part]
    else:
        start = F.lit(0).cast("long")
    within = F.col("_mid") - part * F.lit(1 << 33)
    cols = [c for c in df.columns]
    return tagged.select((start + within + 1).cast("bigint").alias(position), *cols)


def running_totals(df: DataFrame, group: str, order: str, values: Sequence[str], suffix: str = "_upto") -> DataFrame:
    """``df`` with the sums of the ``values`` columns up to each row of its ``group``, in ``order``.

    (``group``, ``order``) must be unique.  Rows are dealt out by range; a running total within each range adds
    to the totals of the ranges before it, so a group may be larger than a task can sort.
    """
    dealt = checkpointed(df.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()))
    # a row per range and group
    ranges = dealt.groupBy(group, "_range").agg(*[F.sum(v).alias(v) for v in values])
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = [F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_{v}") for v in values]
    within = Window.partitionBy(group, "_range").orderBy(order)
    joined = dealt.join(ranges.select(group, "_range", *earlier), [group, "_range"])
    totals = {v + suffix: F.col(f"_{v}") + F.sum(v).over(within) for v in values}
    return joined.withColumns(totals).select(*df.columns, *totals)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1 to ``k`` in column ``rank``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition (TakeOrderedAndProject), so nothing but ``k`` rows per task moves.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), *df.columns)
