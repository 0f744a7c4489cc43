import pytest
from pyspark.sql import functions as F

from quarry.functions import logs
from quarry.plans import access_logs as al
from quarry.sources.tables import read_table
from tests.sqlcheck import assert_same, connect

SQL_JOBS = [
    ("access_log_rollup", al.access_log_rollup, al.ROLLUP_SQL),
    ("access_log_status_summary", al.access_log_status_summary, al.STATUS_SUMMARY_SQL),
    ("access_log_hourly_traffic", al.access_log_hourly_traffic, al.HOURLY_TRAFFIC_SQL),
    ("access_log_top_requests", al.access_log_top_requests, al.TOP_REQUESTS_SQL),
    ("access_log_distinct_ips_approx", al.access_log_distinct_ips_approx, al.DISTINCT_IPS_SQL),
    ("access_log_user_activity", al.access_log_user_activity, al.USER_ACTIVITY_SQL),
    ("access_log_host_quality", al.access_log_host_quality, al.HOST_QUALITY_SQL),
    ("access_log_arrival_delay", al.access_log_arrival_delay, al.ARRIVAL_DELAY_SQL),
    ("access_log_parse", al.access_log_parse, al.PARSE_SQL),
    ("access_log_quarantine", al.access_log_quarantine, al.QUARANTINE_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", SQL_JOBS, ids=[j[0] for j in SQL_JOBS])
def test_matches_sql(spark, data_root, dataset, name, job, sql):
    root = f"{data_root}/{dataset}"
    assert_same(job(spark, root), connect(root), sql)
