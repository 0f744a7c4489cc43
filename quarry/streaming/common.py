"""Shared pieces of the streaming jobs: sources, sinks, running to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream in file order.

    ``path`` may be a folder of part files or a single Parquet file; a single file is read
    through its folder with a file-name filter, since stream sources take folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, name = path.rpartition("/")
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}"):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed incrementally).

    Only applies when no provider was chosen for the session; it must be in place before a
    query's first run, since the checkpoint records the provider.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def changes_writer(output: str, keys: list[str], merge_every: int = 50) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that keeps a keyed table current from an update-mode stream.

    Each micro-batch appends only the keys that it changed; every ``merge_every`` micro-batches, the
    current rows are also written together, so that readers never merge more than that.
    Nothing is replaced or deleted: readers (``read_current``) follow the last commit row, which is
    written after the data, and a replayed micro-batch adds rows equal to those of its first run.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("append").parquet(f"{output}/changes/epoch={epoch}")
        last = _last_commit(spark, output)
        merged = last["merged"] if last else -1
        if epoch - merged >= merge_every:
            _current(spark, output, keys, merged, epoch).write.mode("append").parquet(f"{output}/merged/epoch={epoch}")
            merged = epoch
        spark.createDataFrame([(epoch, merged)], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{output}/commits")

    return write


COMMIT_SCHEMA = "epoch bigint, merged bigint"


def _last_commit(spark: SparkSession, output: str) -> Row | None:
    """The last committed epoch, and the last one whose rows were written together (-1: none)."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{output}/commits").orderBy(F.desc("epoch")).first()
    except AnalysisException:
        return None


def _current(spark: SparkSession, output: str, keys: list[str], merged: int, epoch: int) -> DataFrame:
    """The newest row of each key up to ``epoch``, given that those up to ``merged`` were written together."""
    rows = spark.read.parquet(f"{output}/changes").where(F.col("epoch").between(merged + 1, epoch))
    if merged >= 0:
        rows = rows.unionByName(spark.read.parquet(f"{output}/merged").where(F.col("epoch") == merged))
    values = [c for c in rows.columns if c not in (*keys, "epoch")]
    return rows.groupBy(*keys).agg(*[F.max_by(c, "epoch").alias(c) for c in values])


def read_current(spark: SparkSession, output: str, keys: list[str], schema: str | StructType) -> DataFrame:
    """The table kept by ``changes_writer`` as of its last commit (empty if there is none yet)."""
    last = _last_commit(spark, output)
    if last is None:
        return spark.createDataFrame([], schema)
    return _current(spark, output, keys, last["merged"], last["epoch"])


def epoch_writer(output: str, split: Callable[[DataFrame], dict[str, DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink appending each micro-batch to one or more tables, idempotently.

    ``split`` maps a micro-batch to named outputs; output ``name`` of epoch ``e`` is written
    to ``<output>/<name>/epoch=<e>`` with overwrite, so a replayed epoch replaces its own
    files instead of adding duplicates.  Reading ``<output>/<name>`` gives every epoch.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            for name, df in split(batch).items():
                df.write.mode("overwrite").parquet(f"{output}/{name}/epoch={epoch}")
        finally:
            batch.unpersist()

    return write


def read_epochs(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """All epochs written by ``epoch_writer`` under ``path``, without the epoch column."""
    try:
        return spark.read.parquet(path).drop("epoch")
    except AnalysisException:
        return spark.createDataFrame([], schema)
