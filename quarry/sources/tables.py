"""Readers for the raw inputs the jobs consume.

Every reader returns a lazy DataFrame; nothing is collected.  Parquet reads go through
``spark.read.parquet`` so that column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import run_dir, table_path
from quarry.sources.sinks import write_table

# Declared schema of the passenger training file; the scoring file has the same columns
# without Survived.  PassengerId is 64-bit because ids exceed the 32-bit range.
PASSENGER_TRAIN_SCHEMA = T.StructType(
    [
        T.StructField("PassengerId", T.LongType(), True),
        T.StructField("Survived", T.IntegerType(), True),
        T.StructField("Pclass", T.IntegerType(), True),
        T.StructField("Name", T.StringType(), True),
        T.StructField("Sex", T.StringType(), True),
        T.StructField("Age", T.FloatType(), True),
        T.StructField("SibSp", T.IntegerType(), True),
        T.StructField("Parch", T.IntegerType(), True),
        T.StructField("Ticket", T.StringType(), True),
        T.StructField("Fare", T.FloatType(), True),
        T.StructField("Cabin", T.StringType(), True),
        T.StructField("Embarked", T.StringType(), True),
    ]
)
PASSENGER_TEST_SCHEMA = T.StructType([f for f in PASSENGER_TRAIN_SCHEMA.fields if f.name != "Survived"])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def values_table(spark: SparkSession, rows: Iterable[tuple], ddl: str, partitions: int | None = None) -> DataFrame:
    """A small table from in-memory rows with a DDL schema, optionally in ``partitions`` parts."""
    df = spark.createDataFrame(list(rows), ddl)
    return df.repartition(partitions) if partitions else df


def integer_range(spark: SparkSession, lo: int, hi: int, partitions: int | None = None) -> DataFrame:
    """Integers ``lo`` to ``hi`` inclusive in column ``value``."""
    return spark.range(lo, hi + 1, numPartitions=partitions).withColumnRenamed("id", "value")


def read_csv(spark: SparkSession, path: str, schema: T.StructType, quarantine: str, multi_line: bool = True) -> DataFrame:
    """Well-formed rows of headered CSV files; the others go to the new table ``quarantine``.

    A row is malformed if its number of fields differs from the schema's or a value doesn't fit its column's
    type.  The quarantine holds its raw text (``raw``) and, as JSON, what could be read of it (``fields``).
    Values are taken as written: outer spaces stay, quotes are doubled inside quotes, and an empty field is
    null while ``""`` is the empty string.  With ``multi_line``, quoted values can hold line breaks and a
    file is read by one task; without, large files are split.
    """
    raw = "_malformed"
    rows = (
        spark.read.schema(T.StructType([*schema.fields, T.StructField(raw, T.StringType())]))
        .options(header=True, multiLine=multi_line, mode="PERMISSIVE", columnNameOfCorruptRecord=raw, escape='"')
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1)
        # Spark's reader puts the null value where a field is empty; only a value of its own keeps "" apart
        .options(nullValue="\0", emptyValue="")
        .csv(path)
    )
    # Null for good rows.  Spark checks only the columns that are asked for, so the condition asks for all.
    fault = F.concat(raw, F.hash(*schema.names).cast("string"))
    bad = rows.where(fault.isNotNull())
    write_table(bad.select(F.col(raw).alias("raw"), F.to_json(F.struct(*schema.names)).alias("fields")), quarantine)
    return rows.where(fault.isNull()).drop(raw)


def read_passengers(
    spark: SparkSession, train_path: str, test_path: str, fmt: str = "parquet", quarantine: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Passenger training and scoring tables with their declared schemas.

    Malformed rows of CSV files go to ``train`` and ``test`` under the folder ``quarantine``; without it, a new
    folder in the session's shared one.
    """
    files = {"train": (train_path, PASSENGER_TRAIN_SCHEMA), "test": (test_path, PASSENGER_TEST_SCHEMA)}
    if fmt != "csv":
        train, test = (spark.read.schema(schema).format(fmt).load(path) for path, schema in files.values())
        return train, test
    folder = quarantine or run_dir(spark, "passenger_quarantine")
    train, test = (read_csv(spark, path, schema, f"{folder}/{name}") for name, (path, schema) in files.items())
    return train, test
