"""Access-log jobs: roll-up, parsing, quarantine, traffic reports and sketches.

Input is the raw ``access_lines`` table (``line_id``, ``source_host``, ``received_at``,
``line``), where a redelivered line repeats its whole row.  Jobs that count lines rather
than deliveries first reduce to one row per ``line_id``.  They do so *after* parsing and
projecting to the few columns they need, so the deduplication shuffle carries ids and
small fields rather than raw lines thousands of characters long.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import logs
from quarry.operators.aggregate import dedupe_by_key
from quarry.operators.ordering import top_k
from quarry.operators.sketches import heavy_hitters
from quarry.session import run_dir
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table, values_table

# Two made-up lines in the combined format, used when the roll-up is run without a log path.
SAMPLE_LINES = [
    '192.0.2.10 - "ALICE" [02/Mar/2026:10:15:32 +0100] "GET /reports/q1.pdf HTTP/1.1" 200 5120 '
    '"https://portal.example/home" "Mozilla/5.0 (X11; Linux x86_64)"',
    '192.0.2.10 - "ALICE" [02/Mar/2026:10:17:05 +0100] "GET /reports/q1.pdf HTTP/1.1" 200 4096 '
    '"https://portal.example/home" "Mozilla/5.0 (X11; Linux x86_64)"',
]

def parse_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``parsed``, the nine log fields, typed ``status``/``bytes`` and ``event_time`` to every row.

    The regex rewrite is computed in its own projection so that it is evaluated once per
    row; Catalyst keeps a non-trivial expression that several columns reference in a
    separate projection instead of inlining it into each.
    """
    staged = df.withColumn("_rw", logs.rewrite(F.col(line)))
    staged = staged.withColumns(
        {"_ok": logs.parsed_flag(F.col(line), F.col("_rw")), "_parts": logs.split_parts(F.col("_rw"))}
    )
    fields = logs.parse_columns(F.col(line), F.col("_rw"), F.col("_parts"), F.col("_ok"))
    staged = staged.withColumns({f"_p_{k}": v for k, v in fields.items()})
    out = staged.withColumns(
        {
            "parsed": F.col("_p_parsed"),
            "ip": F.col("_p_ip"),
            "ident": F.col("_p_ident"),
            "user": F.col("_p_user"),
            "time_text": F.col("_p_time_text"),
            "request": F.col("_p_request"),
            "status": F.col("_p_status").cast("int"),
            "bytes": logs.bytes_value(F.col("_p_bytes")),
            "referer": F.col("_p_referer"),
            "agent": F.col("_p_agent"),
        }
    ).drop("_rw", "_ok", "_parts", *[f"_p_{k}" for k in fields])
    return out.withColumn("event_time", logs.event_time(F.col("time_text")))


def rollup_keys(
    df: DataFrame, line: str = "line", anonymous: str = logs.ANONYMOUS_USER, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Each row's roll-up key (ip, user, request) and its byte contribution ``b``, beside the ``keep`` columns.

    Unparsed lines and lines whose user is ``anonymous`` get the all-null key.  Bytes of
    ``-`` (or too large for 64 bits) count 0, and unparsed lines add 0.
    """
    p = parse_lines(df, line)
    parsed = F.col("parsed")
    user = F.col("user")
    return p.select(
        *keep,
        logs.rollup_key(parsed, F.col("ip"), user, anonymous).alias("ip"),
        logs.rollup_key(parsed, user, user, anonymous).alias("user"),
        logs.rollup_key(parsed, F.col("request"), user, anonymous).alias("request"),
        F.when(parsed, F.coalesce(F.col("bytes"), F.lit(0).cast("bigint"))).otherwise(F.lit(0).cast("bigint")).alias("b"),
    )


def rollup(df: DataFrame, line: str = "line", anonymous: str = logs.ANONYMOUS_USER) -> DataFrame:
    """Request count and 64-bit byte total per (ip, user, request); every row counts.

    The hot all-null key (anonymous and unparsed lines) is pre-aggregated in every map
    task before the shuffle, so it costs one row per task.
    """
    return sum_requests(rollup_keys(df.select(line), line, anonymous))


def sum_requests(keyed: DataFrame, *by: str) -> DataFrame:
    """Request count and byte total per roll-up key (and the ``by`` columns) of ``rollup_keys`` rows."""
    return keyed.groupBy(*by, "ip", "user", "request").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("b").cast("bigint").alias("bytes")
    )


def daily_rollup(raw: DataFrame) -> DataFrame:
    """The roll-up of distinct lines per UTC day of arrival: what each day's merge adds to the roll-up table."""
    keyed = rollup_keys(raw, keep=["line_id", _utc_day("received_at").alias("day")])
    return sum_requests(dedupe_by_key(keyed, "line_id"), "day")


def distinct_parsed(raw: DataFrame, columns: list[str], where: Column | None = None) -> DataFrame:
    """One row per ``line_id`` with the requested parsed/raw columns (copies share every column).

    ``where`` (over those columns) picks rows while they are parsed: they come out of a generator over an
    array that is null for the others.  Spark pushes plain filters below the copies' removal and on through
    the parsing, which would run the log pattern once per field that they read.
    """
    p = parse_lines(raw)
    if where is not None:
        row = F.struct(*[F.col(c) for c in columns])
        p = p.select("line_id", F.inline(F.when(where, F.array(row))))
    return dedupe_by_key(p.select("line_id", *columns), "line_id")


def _b0(c: str = "bytes") -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("bigint"))


def _utc_day(ts: str) -> Column:
    """UTC calendar day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def _hour_start(ts: Column) -> Column:
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))


# ---------------------------------------------------------------------------------------
# Jobs over (spark, root): root holds the tables as <name>.parquet.
# ---------------------------------------------------------------------------------------


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw ``access_lines`` table."""
    return read_table(spark, root, "access_lines")


def access_log_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Roll-up of every delivered access-log line by (ip, user, request)."""
    return rollup(read_lines(spark, root))


def rollup_from_path(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Roll-up of a plain-text log file, or of built-in sample lines when no path is given."""
    if path is None:
        lines = values_table(spark, [(s,) for s in SAMPLE_LINES], "line string")
    else:
        lines = spark.read.text(path).withColumnRenamed("value", "line")
    return rollup(lines)


def parse_table(raw: DataFrame) -> DataFrame:
    """One row per distinct ``line_id``: delivery columns, parse flag, fields and UTC event time."""
    cols = ["received_at", "parsed", "ip", "ident", "user", "time_text", "request", "status", "bytes", "referer", "agent", "event_time"]
    return distinct_parsed(raw, cols).select("line_id", *cols)


def access_log_parse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse each distinct line and write the parsed table; returns the written table."""
    out = out or f"{run_dir(spark, 'access_log_parse')}/parsed"
    write_table(parse_table(read_lines(spark, root)), out)
    return spark.read.parquet(out)


def quarantine_table(raw: DataFrame) -> DataFrame:
    """Distinct lines that do not fit the grammar, with their delivery columns unchanged.

    Only the rejected rows (a small share) reach the deduplication shuffle.
    """
    p = raw.withColumn("_ok", logs.parse_columns(F.col("line"))["parsed"])
    rejected = p.where(~F.col("_ok")).select("line_id", "source_host", "received_at", "line")
    return dedupe_by_key(rejected, "line_id")


def access_log_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write rejected lines to a quarantine table; returns the written table."""
    out = out or f"{run_dir(spark, 'access_log_quarantine')}/quarantine"
    write_table(quarantine_table(read_lines(spark, root)), out)
    return spark.read.parquet(out)


def status_summary(raw: DataFrame) -> DataFrame:
    """Requests, bytes and share of parsed lines per status code (shares sum to 1)."""
    lines = distinct_parsed(raw, ["parsed", "status", "bytes"], F.col("parsed"))
    per = lines.groupBy("status").agg(F.count(F.lit(1)).alias("requests"), F.sum(_b0()).cast("bigint").alias("bytes"))
    # At most 1000 status codes, so the grand total over the aggregated rows is cheap.
    total = F.sum("requests").over(Window.partitionBy())
    return per.select("status", "requests", "bytes", (F.col("requests") / total).alias("share"))


def hourly_traffic(raw: DataFrame) -> DataFrame:
    """Requests, bytes and distinct client addresses per UTC hour of event time."""
    lines = distinct_parsed(raw, ["parsed", "event_time", "bytes", "ip"], F.col("parsed") & F.col("event_time").isNotNull())
    return lines.groupBy(_hour_start(F.col("event_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(_b0()).cast("bigint").alias("bytes"),
        F.count_distinct("ip").alias("distinct_ips"),
    )


def top_requests(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` request strings that moved the most bytes (ties by request), ranked 1..k."""
    lines = distinct_parsed(raw, ["parsed", "request", "bytes"], F.col("parsed"))
    per = lines.groupBy("request").agg(F.count(F.lit(1)).alias("requests"), F.sum(_b0()).cast("bigint").alias("bytes"))
    ranked = top_k(per, k, [F.col("bytes").desc(), F.col("request").asc()])
    return ranked.select("rank", "request", "requests", "bytes")


def distinct_ips_per_request(raw: DataFrame) -> DataFrame:
    """Number of distinct client addresses per request string.

    Reported exactly: Spark plans a single distinct count as a two-level aggregation over
    (request, ip), which needs no per-group sketch state, and an exact count is within any
    error bound.  A per-group HyperLogLog small enough to be cheaper cannot promise 5% on
    every group.
    """
    lines = distinct_parsed(raw, ["parsed", "request", "ip"], F.col("parsed"))
    return lines.groupBy("request").agg(F.count_distinct("ip").cast("double").alias("distinct_ips"))


def bytes_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bytes per status (rank error 1/accuracy)."""
    lines = distinct_parsed(raw, ["parsed", "status", "bytes"], F.col("parsed") & F.col("bytes").isNotNull())
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy("status").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "status", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_hitter_ips(raw: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Client addresses sending at least ``support`` of parsed lines, with estimated counts."""
    lines = distinct_parsed(raw, ["parsed", "ip"], F.col("parsed"))
    return heavy_hitters(lines, "ip", support, error).withColumnRenamed("count", "requests")


def user_activity(raw: DataFrame, anonymous: str = logs.ANONYMOUS_USER) -> DataFrame:
    """Per named user: requests, bytes, distinct requests, first and last event time."""
    lines = distinct_parsed(raw, ["parsed", "user", "request", "bytes", "event_time"], F.col("parsed") & (F.col("user") != F.lit(anonymous)))
    return lines.groupBy("user").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(_b0()).cast("bigint").alias("bytes"),
        F.count_distinct("request").alias("distinct_requests"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def visits(raw: DataFrame, silence_minutes: int = 30) -> DataFrame:
    """Each client's requests grouped into visits separated by more than ``silence_minutes`` of silence.

    Two lines in the same clock slot of that length always belong to one visit, so lines are
    first summed per (ip, slot), which map tasks do before the shuffle. Only those sums are put in
    order per client: at most one row per slot, however busy the client is.
    """
    lines = distinct_parsed(
        raw, ["parsed", "ip", "event_time", "request", "bytes"], F.col("parsed") & F.col("event_time").isNotNull()
    )
    silence = silence_minutes * 60
    place = F.struct("event_time", "line_id")
    slots = lines.groupBy("ip", F.floor(F.unix_seconds("event_time") / silence).alias("slot")).agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.count(F.lit(1)).alias("requests"),
        F.sum(_b0()).alias("bytes"),
        F.min_by("request", place).alias("entry"),
        F.max_by("request", place).alias("exit"),
    )
    in_order = Window.partitionBy("ip").orderBy("slot")
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(in_order))
    starts = F.when(pause <= silence, 0).otherwise(1)
    numbered = slots.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(in_order))
    return (
        numbered.groupBy("ip", "visit")
        .agg(
            F.min("first").alias("visit_start"),
            F.max("last").alias("visit_end"),
            F.sum("requests").alias("requests"),
            F.sum("bytes").alias("bytes"),
            F.min_by("entry", "slot").alias("entry_request"),
            F.max_by("exit", "slot").alias("exit_request"),
        )
        .drop("visit")
    )


def user_retention(raw: DataFrame, anonymous: str = logs.ANONYMOUS_USER) -> DataFrame:
    """Per UTC day of first use: how many of its users, and what share, are active each later day.

    Copies of a line don't change which days a user is active, so lines need no deduplication.
    """
    lines = parse_lines(raw).select("parsed", "user", _utc_day("event_time").alias("day"))
    wanted = F.col("parsed") & F.col("day").isNotNull() & (F.col("user") != anonymous)
    active = lines.select(F.inline(F.when(wanted, F.array(F.struct("user", "day"))))).distinct()
    per_user = active.groupBy("user").agg(F.min("day").alias("first_day"), F.collect_set("day").alias("days"))
    later = per_user.select("first_day", F.explode("days").alias("day"))
    counts = later.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(F.count(F.lit(1)).alias("users"))
    # One row per pair of days. Everybody is active on the first day, which therefore has the most users.
    total = F.max("users").over(Window.partitionBy("first_day"))
    return counts.select("first_day", "days_after", "users", (F.col("users") / total).alias("share"))


def error_incidents(raw: DataFrame, factor: int = 2) -> DataFrame:
    """Unbroken runs of UTC hours in which a server's share of server errors is at least ``factor`` times its overall share.

    Lines are summed per server and hour first; only these sums are put in order.
    """
    lines = distinct_parsed(raw, ["source_host", "event_time", "status"], F.col("parsed") & F.col("event_time").isNotNull())
    hours = lines.groupBy("source_host", _hour_start(F.col("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").between(500, 599)).alias("errors")
    )
    server = Window.partitionBy("source_host")
    all_errors, all_requests = (F.sum(c).over(server).cast("decimal(18)") for c in ("errors", "requests"))
    bad = hours.withColumn("bad", (F.col("errors") > 0) & (F.col("errors") * all_requests >= factor * F.col("requests") * all_errors)).where("bad")
    # hours of one run are as far apart as their numbers
    run = F.unix_seconds("hour") - 3600 * F.row_number().over(server.orderBy("hour"))
    return bad.withColumn("run", run).groupBy("source_host", "run").agg(
        F.min("hour").alias("incident_start"),
        F.timestamp_seconds(F.unix_seconds(F.max("hour")) + 3600).alias("incident_end"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
    ).drop("run")


def access_log_error_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a collecting server answered unusually many requests with server errors."""
    return error_incidents(read_lines(spark, root))


def host_quality(raw: DataFrame) -> DataFrame:
    """Per collecting server: delivered rows, distinct lines, redeliveries and unparsed share.

    Copies of a line share their server, so one aggregation by (server, line_id) yields
    each line's delivery count and parse flag, and a second rolls those up per server.
    """
    ok = logs.parse_columns(F.col("line"))["parsed"]
    per_line = raw.select("source_host", "line_id", ok.alias("ok")).groupBy("source_host", "line_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("ok").alias("ok")
    )
    per_host = per_line.groupBy("source_host").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("ok")).alias("unparsed"),
    )
    return per_host.select(
        "source_host", "rows", "lines", (F.col("rows") - F.col("lines")).alias("redelivered"), "unparsed",
        (F.col("unparsed") / F.col("lines")).alias("unparsed_share"),
    )


def arrival_delay(raw: DataFrame) -> DataFrame:
    """Per server: lines with a valid event time, min/max delay in whole seconds (rounded down), late counts."""
    lines = distinct_parsed(raw, ["parsed", "source_host", "received_at", "event_time"], F.col("parsed") & F.col("event_time").isNotNull())
    micros = F.unix_micros("received_at") - F.unix_micros("event_time")
    delay = ((micros - F.pmod(micros, F.lit(1000000))) / F.lit(1000000)).cast("bigint")
    d = lines.select("source_host", delay.alias("d"))
    return d.groupBy("source_host").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("d").alias("min_delay"),
        F.max("d").alias("max_delay"),
        F.count_if(F.col("d") > 60).alias("over_1m"),
        F.count_if(F.col("d") > 3600).alias("over_1h"),
        F.count_if(F.col("d") > 86400).alias("over_1d"),
    )


def _on_table(fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(read_lines(spark, root))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


access_log_status_summary = _on_table(status_summary)
access_log_hourly_traffic = _on_table(hourly_traffic)
access_log_top_requests = _on_table(top_requests)
access_log_distinct_ips_approx = _on_table(distinct_ips_per_request)
access_log_bytes_quantiles_approx = _on_table(bytes_quantiles)
access_log_heavy_hitters_approx = _on_table(heavy_hitter_ips)
access_log_rollup_daily = _on_table(daily_rollup)
access_log_visits = _on_table(visits)
access_log_user_retention = _on_table(user_retention)
access_log_user_activity = _on_table(user_activity)
access_log_host_quality = _on_table(host_quality)
access_log_arrival_delay = _on_table(arrival_delay)


# ---------------------------------------------------------------------------------------
# SQL restatements (DuckDB) of the jobs above, over a view named ``access_lines``; the
# tests compare each job with its statement.
# ---------------------------------------------------------------------------------------

_P = logs.LOG_PATTERN.replace("'", "''")

# One row per distinct line_id with the parse flag, typed fields and UTC event time.
PARSED_LINES_SQL = f"""
SELECT line_id, source_host, received_at, ok AS parsed,
  CASE WHEN ok THEN regexp_extract(line, '{_P}', 1) END AS ip,
  CASE WHEN ok THEN regexp_extract(line, '{_P}', 2) END AS ident,
  CASE WHEN ok THEN regexp_extract(line, '{_P}', 3) END AS "user",
  CASE WHEN ok THEN regexp_extract(line, '{_P}', 4) END AS time_text,
  CASE WHEN ok THEN regexp_extract(line, '{_P}', 5) END AS request,
  CASE WHEN ok THEN CAST(regexp_extract(line, '{_P}', 6) AS INTEGER) END AS status,
  CASE WHEN ok THEN TRY_CAST(regexp_extract(line, '{_P}', 7) AS BIGINT) END AS bytes,
  CASE WHEN ok THEN regexp_extract(line, '{_P}', 8) END AS referer,
  CASE WHEN ok THEN regexp_extract(line, '{_P}', 9) END AS agent,
  CASE WHEN ok THEN (try_strptime(substr(regexp_extract(line, '{_P}', 4), 1, 20), '%d/%b/%Y:%H:%M:%S')
      - (CASE WHEN substr(regexp_extract(line, '{_P}', 4), 22, 1) = '-' THEN -1 ELSE 1 END)
        * (CAST(substr(regexp_extract(line, '{_P}', 4), 23, 2) AS INTEGER) * INTERVAL 1 HOUR
           + CAST(substr(regexp_extract(line, '{_P}', 4), 25, 2) AS INTEGER) * INTERVAL 1 MINUTE)
    ) AT TIME ZONE 'UTC' END AS event_time
FROM (
  SELECT *, regexp_matches(line, '{_P}') AS ok
  FROM (SELECT * FROM access_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at) = 1)
)
"""

# Roll-up over every delivered row, anonymous and unparsed lines under the null key.
ROLLUP_SQL = f"""
WITH p AS (SELECT line, regexp_matches(line, '{_P}') AS ok, regexp_extract(line, '{_P}', 3) AS u FROM access_lines)
SELECT CASE WHEN ok AND u <> '"-"' THEN regexp_extract(line, '{_P}', 1) END AS ip,
       CASE WHEN ok AND u <> '"-"' THEN u END AS "user",
       CASE WHEN ok AND u <> '"-"' THEN regexp_extract(line, '{_P}', 5) END AS request,
       count(*) AS requests,
       CAST(sum(CASE WHEN ok THEN coalesce(TRY_CAST(regexp_extract(line, '{_P}', 7) AS BIGINT), 0) ELSE 0 END) AS BIGINT) AS bytes
FROM p GROUP BY ALL
"""

# The same roll-up over one row per distinct line_id (streaming and merged roll-ups).
DISTINCT_ROLLUP_SQL = ROLLUP_SQL.replace(
    "FROM access_lines)", "FROM (SELECT * FROM access_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at) = 1))"
)

PARSE_SQL = f"""
SELECT line_id, received_at, parsed, ip, ident, "user", time_text, request, status, bytes, referer, agent, event_time
FROM ({PARSED_LINES_SQL})
"""

QUARANTINE_SQL = f"""
SELECT line_id, source_host, received_at, line
FROM (SELECT * FROM access_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at) = 1)
WHERE NOT regexp_matches(line, '{_P}')
"""

STATUS_SUMMARY_SQL = f"""
SELECT status, count(*) AS requests, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes,
       count(*) / sum(count(*)) OVER () AS share
FROM ({PARSED_LINES_SQL}) WHERE parsed GROUP BY status
"""

HOURLY_TRAFFIC_SQL = f"""
SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS requests,
       CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes, count(DISTINCT ip) AS distinct_ips
FROM ({PARSED_LINES_SQL}) WHERE parsed AND event_time IS NOT NULL GROUP BY 1
"""

STREAM_HOURLY_SQL = f"""
SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       (date_trunc('hour', event_time AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS requests, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes
FROM ({PARSED_LINES_SQL}) WHERE parsed AND event_time IS NOT NULL GROUP BY 1, 2
"""

TOP_REQUESTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, request) AS INTEGER) AS rank, request, requests, bytes
FROM (SELECT request, count(*) AS requests, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes
      FROM ({PARSED_LINES_SQL}) WHERE parsed GROUP BY request)
ORDER BY bytes DESC, request LIMIT 10
"""

DISTINCT_IPS_SQL = f"""
SELECT request, CAST(count(DISTINCT ip) AS DOUBLE) AS distinct_ips
FROM ({PARSED_LINES_SQL}) WHERE parsed GROUP BY request
"""

USER_ACTIVITY_SQL = f"""
SELECT "user", count(*) AS requests, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes,
       count(DISTINCT request) AS distinct_requests, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ({PARSED_LINES_SQL}) WHERE parsed AND "user" <> '"-"' GROUP BY "user"
"""

HOST_QUALITY_SQL = f"""
SELECT source_host, count(*) AS "rows", count(DISTINCT line_id) AS lines,
       count(*) - count(DISTINCT line_id) AS redelivered,
       count(DISTINCT CASE WHEN NOT regexp_matches(line, '{_P}') THEN line_id END) AS unparsed,
       count(DISTINCT CASE WHEN NOT regexp_matches(line, '{_P}') THEN line_id END) / count(DISTINCT line_id) AS unparsed_share
FROM access_lines GROUP BY source_host
"""

ARRIVAL_DELAY_SQL = f"""
SELECT source_host, count(*) AS lines, min(d) AS min_delay, max(d) AS max_delay,
       count(*) FILTER (WHERE d > 60) AS over_1m, count(*) FILTER (WHERE d > 3600) AS over_1h,
       count(*) FILTER (WHERE d > 86400) AS over_1d
FROM (SELECT source_host, CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS d
      FROM ({PARSED_LINES_SQL}) WHERE parsed AND event_time IS NOT NULL)
GROUP BY source_host
"""

DEDUP_MERGE_SQL = """
SELECT line_id, source_host, received_at, line
FROM access_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at) = 1
"""

DAILY_ROLLUP_SQL = f"""
WITH p AS (SELECT *, coalesce(parsed AND "user" <> '"-"', false) AS named FROM ({PARSED_LINES_SQL}))
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, CASE WHEN named THEN ip END AS ip,
       CASE WHEN named THEN "user" END AS "user", CASE WHEN named THEN request END AS request,
       count(*) AS requests, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes
FROM p GROUP BY ALL
"""

VISITS_SQL = f"""
WITH p AS (SELECT *, lag(event_time) OVER w AS before FROM ({PARSED_LINES_SQL}) WHERE parsed AND event_time IS NOT NULL
           WINDOW w AS (PARTITION BY ip ORDER BY event_time, line_id)),
v AS (SELECT *, count(*) FILTER (before IS NULL OR event_time - before > INTERVAL 30 MINUTE)
               OVER (PARTITION BY ip ORDER BY event_time, line_id) AS visit FROM p)
SELECT ip, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS requests,
       CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes, first(request ORDER BY event_time, line_id) AS entry_request,
       last(request ORDER BY event_time, line_id) AS exit_request
FROM v GROUP BY ip, visit
"""

USER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT "user", CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day FROM ({PARSED_LINES_SQL})
           WHERE parsed AND event_time IS NOT NULL AND "user" <> '"-"'),
f AS (SELECT *, min(day) OVER (PARTITION BY "user") AS first_day FROM a),
c AS (SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, count(*) AS users FROM f GROUP BY ALL)
SELECT first_day, days_after, users, users / sum(users) FILTER (days_after = 0) OVER (PARTITION BY first_day) AS share FROM c
"""

ERROR_INCIDENTS_SQL = f"""
WITH h AS (SELECT source_host, date_trunc('hour', event_time) AS hour, count(*) AS n, count(*) FILTER (status BETWEEN 500 AND 599) AS e
           FROM ({PARSED_LINES_SQL}) WHERE parsed AND event_time IS NOT NULL GROUP BY 1, 2),
b AS (SELECT * FROM h JOIN (SELECT source_host, sum(n) AS ns, sum(e) AS es FROM h GROUP BY 1) USING (source_host) WHERE e > 0 AND e * ns >= 2 * es * n),
r AS (SELECT *, hour - to_hours(row_number() OVER (PARTITION BY source_host ORDER BY hour)) AS run FROM b)
SELECT source_host, min(hour) AS incident_start, max(hour) + INTERVAL 1 HOUR AS incident_end,
       CAST(sum(n) AS BIGINT) AS requests, CAST(sum(e) AS BIGINT) AS errors
FROM r GROUP BY source_host, run
"""
