"""Incremental, restartable merges of access-log batches into persistent tables.

Batches are the UTC days of ``received_at``.  Both jobs keep a batch log next to the
target: a batch found in the log is skipped, so rerunning a batch or the whole job
changes nothing, and a job stopped between (or inside) batches resumes where it left off.
Every write a batch makes goes to a location named by that batch and is an overwrite, so
a batch interrupted halfway is simply redone.

Line ids are kept in bucketed tables.  A batch is joined with all earlier ids where these lie, so each
merge shuffles and writes only its own day; of the history it reads the ids.  Where a transactional
table format with MERGE is available, the same steps map onto its ``MERGE INTO``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.operators.aggregate import dedupe_by_key
from quarry.plans.access_logs import read_lines, rollup_keys, sum_requests
from quarry.session import checkpointed, run_dir

LINE_COLUMNS = ["line_id", "source_host", "received_at", "line"]
ROLLUP_KEYS = ["ip", "user", "request"]
# Choose more for a larger history: a bucket of it is one task of each merge.
BUCKETS = 16


def batch_day(received_at: str = "received_at") -> F.Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    s = F.unix_seconds(F.col(received_at))
    return F.date_from_unix_date(((s - F.pmod(s, F.lit(86400))) / F.lit(86400)).cast("int"))


def batch_days(lines: DataFrame) -> list[dt.date]:
    """The distinct batch days present, in order (one small aggregate)."""
    return [r[0] for r in lines.select(batch_day().alias("d")).distinct().orderBy("d").collect()]


def arrived_on(day: dt.date) -> F.Column:
    """True for rows received on the UTC ``day``.

    A plain range of instants, so that a Parquet scan skips the row groups of other days.
    """
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    return (F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(start + dt.timedelta(days=1)))


def _read_log(spark: SparkSession, log: str) -> dict[str, int]:
    """Merged batches and the sequence number each was committed with."""
    try:
        return {r["batch"]: int(r["seq"]) for r in spark.read.schema("batch string, seq bigint").json(log).collect()}
    except AnalysisException:
        return {}


def _record(spark: SparkSession, log: str, batch: str, seq: int) -> None:
    spark.createDataFrame([(batch, seq)], "batch string, seq bigint").coalesce(1).write.mode("append").json(log)


def bucketed_table(spark: SparkSession, path: str, columns: str, keys: str, buckets: int, days: Iterable[str] = ()) -> str:
    """Name of the table kept at ``path``, made on first use: a partition per merged day, dealt to ``buckets`` by ``keys``.

    The files outlive the session; a new one finds those of ``days`` by their path.  ``buckets`` must stay the same.
    """
    name = f"merged_{hashlib.md5(path.encode()).hexdigest()}"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}, merged_day STRING) USING parquet PARTITIONED BY (merged_day) "
        f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    if days:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(f"PARTITION (merged_day = '{day}')" for day in days))
    return name


def replace_day(rows: DataFrame, table: str, day: str, keys: str, buckets: int) -> None:
    """Write ``rows`` as the partition of ``day``, in place of what an interrupted merge may have left there."""
    dealt = rows.repartition(buckets, *keys.split(", "))  # as the table is, so each bucket gets one file
    dealt.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (merged_day = '{day}') SELECT * FROM {{rows}}", rows=dealt)


def unseen(batch: DataFrame, table: str, day: str) -> DataFrame:
    """Rows of ``batch`` whose line id no other day of ``table`` holds."""
    known = batch.sparkSession.table(table).where(F.col("merged_day") != day).select("line_id")
    return batch.join(known.hint("merge"), "line_id", "left_anti")


def unseen_copy(batch: DataFrame, table: str, day: str) -> DataFrame:
    """The same rows in the shared folder, since Spark doesn't overwrite part of a table that it still reads."""
    return checkpointed(unseen(batch, table, day))


def dedup_merge(spark: SparkSession, lines: DataFrame, target: str, days: list | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Upsert ``lines`` day by day into ``target`` keyed by ``line_id``; returns the target.

    Known ids keep their row.  ``days`` limits the run to some batches (in the given order); by default every
    day present is merged in order.
    """
    log = f"{target}/_batches"
    done = _read_log(spark, log)
    columns = "line_id BIGINT, source_host STRING, received_at TIMESTAMP, line STRING"
    table = bucketed_table(spark, f"{target}/lines", columns, "line_id", buckets, done)
    for day in days if days is not None else batch_days(lines):
        key = str(day)
        if key in done:
            continue
        batch = dedupe_by_key(lines.where(arrived_on(day)).select(*LINE_COLUMNS), "line_id")
        replace_day(unseen_copy(batch, table, key), table, key, "line_id", buckets)
        done[key] = len(done) + 1
        _record(spark, log, key, done[key])
    return spark.table(table).where(F.col("merged_day").isin(*done)).select(*LINE_COLUMNS)


def rollup_merge(spark: SparkSession, lines: DataFrame, target: str, days: list | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Merge each day's new lines into a persistent roll-up table; returns the current roll-up.

    Per batch: the day's lines are parsed to their roll-up keys and reduced to one row per ``line_id``, ids
    counted on an earlier day are left out, and the rest is rolled up.  The day's ids and sums are added to
    their tables, then the log entry.  The current roll-up adds the sums of all merged days up; they lie
    bucketed by their keys, so that needs no shuffle.
    """
    log = f"{target}/_batches"
    done = _read_log(spark, log)
    ids = bucketed_table(spark, f"{target}/ids", "line_id BIGINT", "line_id", buckets, done)
    columns = "ip STRING, user STRING, request STRING, requests BIGINT, bytes BIGINT"
    sums = bucketed_table(spark, f"{target}/rollup", columns, ", ".join(ROLLUP_KEYS), buckets, done)
    for day in days if days is not None else batch_days(lines):
        key = str(day)
        if key in done:
            continue
        batch = dedupe_by_key(rollup_keys(lines.where(arrived_on(day)), keep=["line_id"]), "line_id")
        batch = unseen_copy(batch, ids, key)
        replace_day(sum_requests(batch), sums, key, ", ".join(ROLLUP_KEYS), buckets)
        replace_day(batch.select("line_id"), ids, key, "line_id", buckets)
        done[key] = len(done) + 1
        _record(spark, log, key, done[key])
    merged = spark.table(sums).where(F.col("merged_day").isin(*done))
    return merged.groupBy(*ROLLUP_KEYS).agg(F.sum("requests").cast("bigint").alias("requests"), F.sum("bytes").cast("bigint").alias("bytes"))


# ---------------------------------------------------------------------------------------
# Jobs over (spark, root).
# ---------------------------------------------------------------------------------------


def access_log_dedup_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge every day of access lines into a target table keyed by line id."""
    target = target or f"{run_dir(spark, 'access_log_dedup_merge')}/target"
    return dedup_merge(spark, read_lines(spark, root), target)


def access_log_rollup_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge every day of access lines into a persistent roll-up table."""
    target = target or f"{run_dir(spark, 'access_log_rollup_merge')}/target"
    return rollup_merge(spark, read_lines(spark, root), target)
