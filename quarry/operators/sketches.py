"""Frequent values from a bounded-memory summary."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Values of ``column`` holding at least ``support`` of the non-null values, with estimated counts.

    Guarantees, with N non-null values: every value with at least ``support * N``
    occurrences is reported, none with fewer than ``(support - error) * N`` is, and each
    estimate is within ``error * N`` of the true count.

    ``approx_top_k`` summarises each map task's rows and merges the summaries. Its counts are never too
    low, and too high by at most 3.5 N / (summary size), where the size is a power of two.
    """
    tracked = 2 ** math.ceil(math.log2(3.5 / error))
    most = math.ceil(1 / (support - error))
    found = df.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    return (
        found.select("n", F.inline("top"))
        .where(F.col("count") >= support * F.col("n"))
        .select(F.col("item").alias(column), F.col("count").cast("double").alias("count"))
    )
