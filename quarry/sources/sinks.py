"""Sinks: tables, a single headered CSV file, and quarantine outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table; by default an existing ``path`` is an error, never replaced."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one headered CSV part file into the new folder ``path``.

    ``repartition(1)`` rather than ``coalesce(1)``: the upstream work keeps its own
    parallelism and only the final rows are funnelled into the single writer task.
    """
    df.repartition(1).write.mode("errorifexists").option("header", True).csv(path)

