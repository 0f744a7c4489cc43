"""Joins that stay fast when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def look_up(df: DataFrame, table: DataFrame, key: str | Column, table_key: str, how: str = "left") -> DataFrame:
    """``df`` with the columns of ``table``, which has one row per ``table_key``, wherever ``key`` equals it.

    A ``table`` that was just grouped by its key would be joined where it lies, and Spark could not
    split a key that very many rows of ``df`` have.  The key is therefore computed anew: both sides are
    shuffled for the join alone, and adaptive execution cuts large partitions of ``df`` up.  Small
    tables are broadcast as usual.  Keys are strings or integers; nulls match nothing.
    """
    fresh = F.col(table_key)
    if isinstance(table.schema[table_key].dataType, T.StringType):
        fresh = F.concat(fresh, F.lit(""))
    else:
        fresh = fresh.bitwiseXOR(F.lit(0))
    renewed = table.withColumn("_key", fresh).drop(table_key)
    return df.join(renewed, (F.col(key) if isinstance(key, str) else key) == F.col("_key"), how).drop("_key")
