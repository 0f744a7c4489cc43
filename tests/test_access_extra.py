import pytest
from pyspark.sql import functions as F

from quarry.plans import access_logs as al
from quarry.sources.tables import read_table, values_table


def _raw(spark, lines):
    return values_table(spark, [(i, "edge-01", line) for i, line in enumerate(lines)], "line_id bigint, source_host string, line string")


def test_rollup_edge_cases(spark):
    # Made-up log lines for the test.
    tail = ' "GET /a HTTP/1.1" 200 {b} "http://r.example/" "agent/1"'
    lines = [
        '10.0.0.1 - "-" [01/Mar/2026:00:00:00 +0000]' + tail.format(b=40),
        "truncated record",
        '10.0.0.1 - - [01/Mar/2026:00:00:00 +0000]' + tail.format(b="-"),
        '10.0.0.1 - - [01/Mar/2026:00:00:00 +0000]' + tail.format(b=2**40),
        '10.0.0.1 - "Mona" [01/Mar/2026:00:00:00 +0000]' + tail.format(b=1200),
        '10.0.0.1 - "Mona" [01/Mar/2026:00:00:00 +0000]' + tail.format(b=34),
        ' 10.0.0.1 - "Mona" [01/Mar/2026:00:00:00 +0000]' + tail.format(b=1),
        '10.0.0.1 - "Mona" [01/Mar/2026:00:00:00 +0000] "GET /a HTTP/1.1" 200 5 "" "agent/1"',
    ]
    got = {(r["ip"], r["user"], r["request"]): (r["requests"], r["bytes"]) for r in al.rollup(_raw(spark, lines)).collect()}
    assert got == {
        (None, None, None): (4, 40),
        ("10.0.0.1", "-", "GET /a HTTP/1.1"): (2, 2**40),
        ("10.0.0.1", '"Mona"', "GET /a HTTP/1.1"): (2, 1234),
    }


def test_sample_lines_rollup(spark):
    rows = al.rollup_from_path(spark).collect()
    assert len(rows) == 1 and rows[0]["requests"] == 2 and rows[0]["bytes"] == 9216 and rows[0]["user"] == '"ALICE"'


def test_event_time_offsets(spark):
    tail = ' "GET / HTTP/1.1" 200 1 "r" "a"'
    lines = [
        "1.2.3.4 - u [01/Mar/2026:05:30:15 +0530]" + tail,
        "1.2.3.4 - u [28/Feb/2026:19:02:07 -0500]" + tail,
        "1.2.3.4 - u [31/Feb/2026:19:02:07 -0500]" + tail,
    ]
    got = [r["event_time"] for r in al.parse_table(_raw(spark, lines).withColumn("received_at", F.current_timestamp())).orderBy("line_id").collect()]
    assert [g.strftime("%Y-%m-%d %H:%M:%S") if g else None for g in got] == ["2026-03-01 00:00:15", "2026-03-01 00:02:07", None]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, data_root, dataset):
    raw = read_table(spark, f"{data_root}/{dataset}", "access_lines")
    lines = al.distinct_parsed(raw, ["parsed", "ip"]).where("parsed")
    n = lines.count()
    exact = {r["ip"]: r["count"] for r in lines.groupBy("ip").count().collect()}
    got = {r["ip"]: r["requests"] for r in al.heavy_hitter_ips(raw).collect()}
    assert "203.0.113.7" in got
    for ip, c in exact.items():
        if c >= 0.01 * n:
            assert ip in got
    for ip, est in got.items():
        assert exact[ip] >= 0.009 * n and abs(est - exact[ip]) <= 0.001 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_bytes_quantiles_rank_error(spark, data_root, dataset):
    raw = read_table(spark, f"{data_root}/{dataset}", "access_lines")
    lines = al.distinct_parsed(raw, ["parsed", "status", "bytes"]).where(F.col("parsed") & F.col("bytes").isNotNull())
    values = {}
    for r in lines.select("status", "bytes").collect():
        values.setdefault(r["status"], []).append(r["bytes"])
    for row in al.bytes_quantiles(raw).collect():
        vals = sorted(values[row["status"]])
        n = len(vals)
        assert row["lines"] == n
        for q, key in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[key]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (row["status"], key)
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks) or vals[0] <= v <= vals[-1] and n == 1


@pytest.mark.parametrize("job", [al.hourly_traffic, al.user_activity, al.arrival_delay, al.visits, al.user_retention, al.bytes_quantiles])
def test_reports_match_each_line_once(spark, small_tables, job):
    plan = job(al.read_lines(spark, small_tables))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1
