"""Physical plans: filters reach the Parquet scan, only needed columns are
read, and no Python evaluation sits in any job."""

import re

import pytest

from gatelens.plans import audit_jobs as A
from gatelens.plans import fleet_jobs as J
from gatelens.plans import summary_jobs as S


def plan_of(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan):
    """(columns, table, pushed filters) of every Parquet scan in the plan."""
    out = []
    for line in plan.splitlines():
        if "FileScan parquet" not in line:
            continue
        cols = re.search(r"FileScan parquet \[([^\]]*)\]", line).group(1)
        table = re.search(r"/(\w+)\.parquet\]", line).group(1)
        pushed = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", line).group(1)
        out.append((cols, table, pushed))
    return out


def test_time_filters_are_pushed_into_the_scan(spark, sf001):
    found = scans(plan_of(A.login_users_1m(spark, sf001)))
    assert found and all("GreaterThan(datetime" in f and "EqualTo(status,1)" in f for _, _, f in found)
    found = scans(plan_of(A.command_count_3m(spark, sf001)))
    assert found and all("GreaterThan(timestamp,1727740800)" in f for _, _, f in found)
    found = scans(plan_of(A.upload_count_3m(spark, sf001)))
    assert found and all("GreaterThan(date_start" in f for _, _, f in found)


def test_only_needed_columns_are_read(spark, sf001):
    plan = plan_of(A.command_count_3m(spark, sf001))
    for cols, table, _ in scans(plan):
        assert table == "command_log"
        assert set(c.split("#")[0] for c in cols.split(", ")) <= {"id", "timestamp"}
    assert "ReadSchema: struct<id:string,timestamp:bigint>" in plan


def test_summary_scans_each_table_a_bounded_number_of_times(spark, sf001):
    df = S.audit_summary(spark, sf001)
    df.collect()
    plan = plan_of(df)
    final = plan.split("+- == Initial Plan ==")[0]
    tables = [t for _, t, _ in scans(final)]
    assert tables.count("session_log") == 1
    assert tables.count("command_log") == 1
    assert tables.count("ftp_log") == 1
    assert tables.count("login_log") == 2


@pytest.mark.parametrize("name", [n for n in dir(A) if not n.startswith("_") and callable(getattr(A, n))
                                  and n not in ("annotations", "DataFrame", "SparkSession", "read_table")])
def test_no_python_evaluation_in_audit_jobs(spark, sf001, name):
    fn = getattr(A, name)
    if getattr(fn, "__module__", "") != A.__name__:
        return
    assert "Python" not in plan_of(fn(spark, sf001))


@pytest.mark.parametrize("name", J.FLEET_QUERIES)
def test_no_python_evaluation_in_fleet_jobs(spark, sf001, name):
    assert "Python" not in plan_of(getattr(J, name)(spark, sf001))
