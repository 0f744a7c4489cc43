"""Structured Streaming jobs: continuous roll-ups, hourly windows, word counts and scoring.

Every job takes an input path, an output path and a checkpoint folder.  State (seen line
ids, running aggregates, window contents) lives in the checkpoint, so a job stopped at any
point and started again with the same checkpoint resumes without losing or repeating
input.  Sinks are exactly-once: Spark's file sink (with its commit log) for appended
rows, and epoch-keyed overwrites in ``foreachBatch`` for complete results.

The ``(spark, root)`` functions at the end run each job once over a table with the
``availableNow`` trigger (every available micro-batch, then stop) and return its output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import GaussianMixtureModel, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.vectors import dense_columns
from quarry.operators import cluster
from quarry.plans import access_logs, dense, text, text_classifier
from quarry.session import run_dir, table_path
from quarry.streaming.common import (
    changes_writer,
    epoch_writer,
    read_epochs,
    read_current,
    read_stream,
    run_to_end,
    use_rocksdb_state,
)

ROLLUP_KEYS = ["ip", "user", "request"]
ROLLUP_SCHEMA = "ip string, user string, request string, requests bigint, bytes bigint"
WORDS_SCHEMA = "word string, total bigint"
HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, requests bigint, bytes bigint"
MARKER_SCHEMA = "line_id bigint, event_time timestamp, b bigint, marker boolean"

# Event time of the end-of-input marker: far enough ahead to close every real window.
END_OF_INPUT = dt.datetime(2999, 1, 1, tzinfo=dt.timezone.utc)


def _start(df: DataFrame, checkpoint: str, once: bool, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    mode = sink.pop("mode", "append")
    writer = writer.outputMode(mode)
    batch_fn = sink.pop("foreach_batch", None)
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format("parquet").option("path", sink.pop("path")).start()


def start_rollup(
    spark: SparkSession, source: str, output: str, checkpoint: str, once: bool = True, dedup_horizon: str | None = None, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep the access-log roll-up current while lines stream in, counting each line id once.

    Redelivered line ids are dropped by streaming deduplication (state: the ids seen so
    far, kept in RocksDB).  With ``dedup_horizon`` (such as ``"7 days"``), ids are only
    remembered that long past their arrival time, bounding the state; copies arriving later
    than that would then be counted again, so it is off by default.  Lines are parsed first, so
    that deduplication shuffles their keys only.  Each micro-batch stores the keys that it
    changed under ``output``.
    """
    use_rocksdb_state(spark)
    schema = spark.read.parquet(source).schema
    lines = read_stream(spark, source, schema, files_per_batch)
    if dedup_horizon:
        keyed = access_logs.rollup_keys(lines.withWatermark("received_at", dedup_horizon), keep=["line_id", "received_at"])
        keyed = keyed.dropDuplicatesWithinWatermark(["line_id"])
    else:
        keyed = access_logs.rollup_keys(lines, keep=["line_id"]).dropDuplicates(["line_id"])
    return _start(
        access_logs.sum_requests(keyed), checkpoint, once, mode="update", foreach_batch=changes_writer(output, ROLLUP_KEYS)
    )


def start_hourly(
    spark: SparkSession, source: str, control: str, output: str, checkpoint: str, once: bool = True, lateness: str = "49 hours",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Requests and bytes per UTC hour of event time, appending each window once it is final.

    Lines are parsed, unparsed lines and lines without event time are skipped, and a
    repeated line id counts once.  The watermark trails the latest event time by
    ``lateness``; older lines are dropped as late, and a window is appended to ``output``
    when the watermark passes its end.  ``control`` is a folder of marker rows whose event
    times only move the watermark.  A stream that ``finish_hourly`` has closed is refused, since every
    further line would be dropped as late.
    """
    if _closed(spark, control):
        raise ValueError(f"the hourly stream controlled by {control} is closed; start a new one for further lines")
    return _hourly(spark, source, control, output, checkpoint, once, lateness, files_per_batch)


def finish_hourly(
    spark: SparkSession, source: str, control: str, output: str, checkpoint: str, once: bool = True, lateness: str = "49 hours",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Close the stream for good: read what is left of the input, then append every open window.

    If it stops halfway, call it again.
    """
    if not _closed(spark, control):
        spark.createDataFrame([(None, END_OF_INPUT, 0, True)], MARKER_SCHEMA).coalesce(1).write.mode("append").json(control)
    return _hourly(spark, source, control, output, checkpoint, once, lateness, files_per_batch)


def _closed(spark: SparkSession, control: str) -> bool:
    return not spark.read.schema(MARKER_SCHEMA).json(control).where("marker").isEmpty()


def _hourly(
    spark: SparkSession, source: str, control: str, output: str, checkpoint: str, once: bool, lateness: str, files_per_batch: int | None
) -> StreamingQuery:
    use_rocksdb_state(spark)
    schema = spark.read.parquet(source).schema
    parsed = access_logs.parse_lines(read_stream(spark, source, schema, files_per_batch))
    lines = parsed.where(F.col("parsed") & F.col("event_time").isNotNull()).select(
        "line_id", "event_time", F.coalesce(F.col("bytes"), F.lit(0).cast("bigint")).alias("b"), F.lit(False).alias("marker")
    )
    markers = spark.readStream.schema(MARKER_SCHEMA).json(control)
    events = lines.unionByName(markers).withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["line_id"])
    hourly = (
        events.where(~F.col("marker"))
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("b").cast("bigint").alias("bytes"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "requests", "bytes")
    )
    return _start(hourly, checkpoint, once, mode="append", path=output)


def start_word_count(
    spark: SparkSession, source: str, output: str, checkpoint: str, once: bool = True, weight: int = 2, files_per_batch: int | None = None
) -> StreamingQuery:
    """Weighted word counts of streamed text lines; every micro-batch stores the counts that it changed."""
    use_rocksdb_state(spark)
    schema = spark.read.parquet(source).schema
    counts = text.word_count(read_stream(spark, source, schema, files_per_batch), "line", weight)
    return _start(counts, checkpoint, once, mode="update", foreach_batch=changes_writer(output, ["word"]))


def start_kmeans_assign(
    spark: SparkSession, source: str, model_path: str, output: str, checkpoint: str, once: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Assign streamed dense vectors to the clusters of a saved k-means model.

    Clusters are numbered by ascending first coordinate of their centre, as in the batch
    job.  Valid points go to ``<output>/assignments``, malformed lines to
    ``<output>/quarantine``.
    """
    centres = cluster.ordered_centres(KMeansModel.load(model_path))
    schema = spark.read.parquet(source).schema
    raw = read_stream(spark, source, schema, files_per_batch)

    cols = dense_columns(F.col("line"), dense.WIDTH)
    tagged = raw.select("point_id", "line", cols["valid"].alias("valid"), cols["vector"].alias("vector"))

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        good = batch.where("valid").select("point_id", "vector")
        assigned = dense.kmeans_assign(good, centres).select("point_id", "cluster", "distance")
        return {"assignments": assigned, "quarantine": batch.where(~F.col("valid")).select("point_id", "line")}

    return _start(tagged, checkpoint, once, foreach_batch=epoch_writer(output, split))


def start_mixture_outliers(
    spark: SparkSession, source: str, model_path: str, output: str, checkpoint: str, once: bool = True, limit: float = 4.74,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Flag streamed vectors whose distance from the nearer component of a saved Gaussian mixture exceeds ``limit``.

    Distances are measured in units of the component's covariance (Mahalanobis); in six dimensions one in
    1000 normally distributed points lies beyond 4.74. Valid points go to ``<output>/points``, malformed
    lines to ``<output>/quarantine``.
    """
    comps = cluster.mixture_components(GaussianMixtureModel.load(model_path))
    schema = spark.read.parquet(source).schema
    cols = dense_columns(F.col("line"), dense.WIDTH)
    raw = read_stream(spark, source, schema, files_per_batch)
    tagged = raw.select("point_id", "line", cols["valid"].alias("valid"), cols["vector"].alias("vector"))

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        squares = F.array(*[cluster.squared_mahalanobis(F.col("vector"), c) for c in comps])
        points = batch.where("valid").select("point_id", squares.alias("squares")).select(
            "point_id",
            (F.array_position("squares", F.array_min("squares")) - 1).cast("int").alias("component"),
            F.sqrt(F.array_min("squares")).alias("distance"),
        )
        points = points.withColumn("outlier", F.col("distance") > limit)
        return {"points": points, "quarantine": batch.where(~F.col("valid")).select("point_id", "line")}

    return _start(tagged, checkpoint, once, foreach_batch=epoch_writer(output, split))


def start_text_scoring(
    spark: SparkSession, source: str, model_path: str, output: str, checkpoint: str, once: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Score streamed texts with a saved text-classifier pipeline, appending to ``output``."""
    model = PipelineModel.load(model_path)
    schema = spark.read.parquet(source).schema
    scored = model.transform(read_stream(spark, source, schema, files_per_batch)).select(
        "id", vector_to_array("probability").alias("probability"), F.col("prediction").cast("double").alias("prediction")
    )
    return _start(scored, checkpoint, once, mode="append", path=output)


# ---------------------------------------------------------------------------------------
# Jobs over (spark, root): run once over the whole table and return the output.
# ---------------------------------------------------------------------------------------


def access_log_stream_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The access-log roll-up maintained by a stream over the table, one count per line id."""
    work = run_dir(spark, "access_log_stream_rollup")
    run_to_end(start_rollup(spark, table_path(root, "access_lines"), f"{work}/out", f"{work}/checkpoint"))
    return read_current(spark, f"{work}/out", ROLLUP_KEYS, ROLLUP_SCHEMA)


def access_log_stream_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly windows of a stream over the table, flushed by an end-of-input marker."""
    work = run_dir(spark, "access_log_stream_hourly")
    control = f"{work}/control"
    spark.createDataFrame([], MARKER_SCHEMA).write.mode("append").json(control)
    args = (spark, table_path(root, "access_lines"), control, f"{work}/out", f"{work}/checkpoint")
    run_to_end(start_hourly(*args))
    run_to_end(finish_hourly(*args))
    return spark.read.schema(HOURLY_SCHEMA).parquet(f"{work}/out")


def word_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Weighted word counts maintained by a stream over the corpus lines."""
    work = run_dir(spark, "word_count_stream")
    run_to_end(start_word_count(spark, table_path(root, "corpus_lines"), f"{work}/out", f"{work}/checkpoint"))
    return read_current(spark, f"{work}/out", ["word"], WORDS_SCHEMA)


def kmeans_stream_assign(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Stream the dense points through the saved k = 4 model (fitted and saved first if absent)."""
    work = run_dir(spark, "kmeans_stream_assign")
    if model_path is None:
        model_path = f"{work}/model"
        points = dense.valid_points(spark.read.parquet(table_path(root, "dense_points")))
        dense.fit_kmeans_model(points, 4, 30, 42).write().save(model_path)
    run_to_end(start_kmeans_assign(spark, table_path(root, "dense_points"), model_path, f"{work}/out", f"{work}/checkpoint"))
    return read_epochs(spark, f"{work}/out/assignments", "point_id bigint, cluster int, distance double")


def gaussian_mixture_stream_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save a two-component mixture, then stream the dense points past it to flag unusual ones."""
    work = run_dir(spark, "gaussian_mixture_stream_outliers")
    points = dense.valid_points(spark.read.parquet(table_path(root, "dense_points")))
    cluster.fit_gaussian_mixture(cluster.as_vectors(points, "vector"), 2).write().save(f"{work}/model")
    args = (table_path(root, "dense_points"), f"{work}/model", f"{work}/out", f"{work}/checkpoint")
    run_to_end(start_mixture_outliers(spark, *args))
    return read_epochs(spark, f"{work}/out/points", "point_id bigint, component int, distance double, outlier boolean")


def text_stream_scoring(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Stream the unlabelled texts through the saved tuned classifier (tuned and saved first if absent)."""
    work = run_dir(spark, "text_stream_scoring")
    model_path = model_path or f"{work}/model"
    text_classifier.saved_classifier(spark, root, model_path)
    run_to_end(start_text_scoring(spark, table_path(root, "text_score"), model_path, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.schema("id bigint, probability array<double>, prediction double").parquet(f"{work}/out")
