"""Keyed-pair jobs over ``keyed_pairs`` (``pair_id``, ``key``, ``value``) and the ingest check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import aggregate, ordering
from quarry.sources.tables import read_table


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "keyed_pairs")


def sum_by_key(spark: SparkSession, root: str) -> DataFrame:
    """64-bit sum of values per exact key (null keys grouped), 0 for all-null groups."""
    return aggregate.sum_by_key(_pairs(spark, root), "key", "value")


def tree_sum(spark: SparkSession, root: str, depth: int = 2) -> DataFrame:
    """Global 64-bit sum of all values merged in a tree of ``depth`` levels; 0 on empty input."""
    return aggregate.tree_sum(_pairs(spark, root), "value", depth=depth)


def sort_by_key(spark: SparkSession, root: str, partitions: int = 4) -> DataFrame:
    """Every pair in ascending binary key order (nulls first) over four range partitions, with positions."""
    df = _pairs(spark, root).select("pair_id", "key", "value")
    return ordering.sort_by_key(df, "key", partitions)


def standardize(df: DataFrame, key: str, value: str) -> DataFrame:
    """``df`` with the mean and sample standard deviation of the integer ``value`` per ``key``, and each row's ``zscore``.

    The fold keeps exact sums (count, sum and sum of squares), so neither partitioning nor large
    values change the result. With q the mean rounded to an integer and r = sum - n q, the squared
    deviations add up to (squares - 2 q sum + n q^2) - r^2 / n, whose bracket is exact too.
    """
    exact = F.col(value).cast("decimal(28,0)")
    zero = F.lit(0).cast("decimal(38,0)")
    sums = aggregate.fold_by_key(
        df,
        key,
        {
            "n": aggregate.Fold(F.lit(0).cast("bigint"), F.count(value), F.sum),
            "sum": aggregate.Fold(zero, F.sum(exact), _exact_sum),
            "squares": aggregate.Fold(zero, F.sum((exact * exact).cast("decimal(28,0)")), _exact_sum),
        },
    )
    sums = sums.withColumn("q", F.expr("CAST(round(try_divide(sum, n)) AS DECIMAL(12,0))"))
    sums = sums.withColumns(
        {
            "bracket": F.expr("CAST(squares - 2 * q * sum + n * q * q AS DOUBLE)"),
            "r": F.expr("CAST(sum - n * q AS DOUBLE)"),
        }
    )
    stats = sums.select(
        F.col(key).alias("_key"),
        F.when(F.col("n") > 0, F.col("q").cast("double") + F.col("r") / F.col("n")).alias("mean"),
        F.when(F.col("n") > 1, F.sqrt((F.col("bracket") - F.col("r") * F.col("r") / F.col("n")) / (F.col("n") - 1))).alias("stddev"),
    )
    zscore = F.when(F.col("stddev") > 0, (F.col(value) - F.col("mean")) / F.col("stddev"))
    return df.join(stats, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key").withColumn("zscore", zscore)


def _exact_sum(part: Column) -> Column:
    return F.sum(part).cast("decimal(38,0)")


def standardize_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Every pair with the mean and standard deviation of its key, and its distance from the mean in deviations."""
    return standardize(_pairs(spark, root).select("pair_id", "key", "value"), "key", "value")


def fold_stats_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Rows, non-null values, sum, extremes and mean of values per key."""
    return aggregate.fold_stats_by_key(_pairs(spark, root), "key", "value")


# Tables checked at ingest, with the column that identifies their rows.
INGEST_TABLES = [
    ("access_lines", "line_id"),
    ("corpus_lines", "doc_id"),
    ("passenger_train", "PassengerId"),
    ("passenger_test", "PassengerId"),
    ("sparse_train", "line_id"),
    ("sparse_score", "line_id"),
    ("dense_points", "point_id"),
    ("text_train", "id"),
    ("text_score", "id"),
    ("keyed_pairs", "pair_id"),
    ("regression_points", "point_id"),
]


def row_counts(df: DataFrame, name: str, id_column: str) -> DataFrame:
    """Rows, distinct first-column values and repeated whole rows of one table, as one row.

    One aggregation by id and SHA-256 digest of the row counts the copies of each distinct row
    (pre-aggregated per map task), so the rows themselves are not shuffled; a second, global one
    derives all three figures from those groups.
    """
    # adding zero turns -0.0 into 0.0, which Spark takes for the same value
    values = [(F.col(f"`{f.name}`") + F.lit(0.0)).cast(f.dataType).alias(f.name) if f.dataType.typeName() in ("float", "double") else F.col(f"`{f.name}`") for f in df.schema]
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    exact = {"ignoreNullFields": "false", "timestampFormat": micros + "XXX", "timestampNTZFormat": micros}
    digest = F.sha2(F.to_json(F.struct(*values), exact), 256)
    groups = df.select(F.col(id_column).alias("_id"), digest.alias("_digest")).groupBy("_id", "_digest")
    return groups.agg(F.count(F.lit(1)).alias("_copies")).agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count_distinct("_id").alias("distinct_ids"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows"),
        "distinct_ids",
        (F.coalesce(F.col("rows"), F.lit(0).cast("bigint")) - F.col("_distinct_rows")).alias("repeated_rows"),
    )


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ingest check: row count, distinct ids and repeated rows of every input table."""
    parts = [row_counts(read_table(spark, root, name), name, col) for name, col in INGEST_TABLES]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------------------
# SQL restatements (DuckDB) over the tables as views; the tests compare each job with its
# statement.
# ---------------------------------------------------------------------------------------

SUM_BY_KEY_SQL = """
SELECT key, CAST(coalesce(sum(value), 0) AS BIGINT) AS total FROM keyed_pairs GROUP BY key
"""

TREE_SUM_SQL = """
SELECT CAST(coalesce(sum(value), 0) AS BIGINT) AS total FROM keyed_pairs
"""

FOLD_STATS_BY_KEY_SQL = """
SELECT key, count(*) AS "rows", count(value) AS value_count, CAST(coalesce(sum(value), 0) AS BIGINT) AS total,
       min(value) AS min_value, max(value) AS max_value,
       CASE WHEN count(value) > 0 THEN CAST(coalesce(sum(value), 0) AS DOUBLE) / count(value) END AS mean
FROM keyed_pairs GROUP BY key
"""

STANDARDIZE_BY_KEY_SQL = """
SELECT pair_id, key, value, mean, stddev, CASE WHEN stddev > 0 THEN (value - mean) / stddev END AS zscore
FROM (SELECT pair_id, key, value, avg(value) OVER (PARTITION BY key) AS mean, stddev_samp(value) OVER (PARTITION BY key) AS stddev
      FROM keyed_pairs)
"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS "rows",
       (SELECT count(DISTINCT {col}) FROM {name}) AS distinct_ids,
       (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows"""
    for name, col in INGEST_TABLES
)
