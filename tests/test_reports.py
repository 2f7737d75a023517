"""Reports by value: each field against the job that it comes from."""

import json

import pytest
from pyspark.sql import functions as F

from gatelens.functions.text import norm_key
from gatelens.operators import summary as S
from gatelens.plans import fleet_jobs as J
from gatelens.plans import report as R
from gatelens.sources.tables import Tables
from tests.conftest import norm_value, rows_of

HK = ["run_id", "host"]


@pytest.fixture(scope="module")
def root(odd):
    return odd


@pytest.fixture(scope="module")
def hosts(spark, root):
    rows = [norm_row(r) for r in R.run_host_report(spark, root).collect()]
    found = {(r["run_id"], r["host"]): r for r in rows}
    assert rows and len(found) == len(rows)
    return found


def norm_row(row):
    return {k: norm_value(v) for k, v in row.asDict().items()}


FLAT = {
    "host_identity": {}, "host_uptime": {}, "host_cpu": {}, "host_memory": {}, "host_security_flags": {}, "host_zombies": {},
    "host_port_ranges": {}, "replay_storage": {}, "component_log_sizes": {}, "db_settings": {}, "db_replication": {},
    "db_open_transactions": {}, "cache_health": {}, "db_throughput": {"uptime_seconds": "db_uptime_seconds"},
    "db_table_count": {"n": "db_table_count"},
}


@pytest.mark.parametrize("name", FLAT)
def test_host_fields_equal_their_jobs(spark, root, hosts, name):
    rows = [norm_row(r) for r in getattr(J, name)(spark, root).collect()]
    assert rows
    for row in rows:
        host = hosts[row["run_id"], row["host"]]
        for field, value in row.items():
            assert host[FLAT[name].get(field, field)] == value, (name, field)


@pytest.mark.parametrize("name, field, order, fields", [
    ("host_disks", "disk_info_list", "line_no", ["file_system", "file_type", "file_size", "file_used", "file_available",
                                                 "file_usage_rate", "file_mount"]),
    ("container_status", "component_info", "line_no", ["service_name", "service_status", "service_port"]),
    ("largest_tables", "top_10_table", "rank", ["table_name", "table_record", "table_size"])])
def test_nested_lists_keep_their_order(spark, root, hosts, name, field, order, fields):
    want = {}
    for row in getattr(J, name)(spark, root).where(F.col(order).isNotNull()).orderBy(*HK, order).collect():
        want.setdefault((row.run_id, row.host), []).append(tuple(norm_value(row[f]) for f in fields))
    assert want and {k: list(h[field]) for k, h in hosts.items() if h[field]} == want


def test_every_valid_machine_has_a_record(spark, root, hosts):
    eligible = {(r.run_id, r.host): r.type for r in J.eligible_hosts(spark, root).collect()}
    assert {k: h["machine_type"] for k, h in hosts.items()} == eligible
    assert all(h["machine_name"] == h["host"] for h in hosts.values())


@pytest.fixture(scope="module")
def reports(spark, root):
    return R.run_inspection_report(spark, root)


def test_report_sections_equal_their_jobs(spark, root, hosts, reports):
    overview = {r.run_id: r for r in J.fleet_overview(spark, root).collect()}
    found = sorted(rows_of(J.host_findings(spark, root).select("run_id", "node_name", "level", "desc", "level_display")))
    rows = reports.collect()
    assert {r.run_id for r in rows} == set(overview)
    for r in rows:
        for field in ("inspect_datetime", "bastion_count", "mysql_count", "redis_count", "other_count", "total_count", "machines"):
            assert r[field] == overview[r.run_id][field]
        listed = [norm_row(h) for h in r.hosts]
        assert listed == [{k: v for k, v in hosts[key].items() if k not in HK} for key in sorted(hosts) if key[0] == r.run_id]
        assert [(r.run_id, *norm_value(a)) for a in r.abnormal] == [f for f in found if f[0] == r.run_id]


def test_report_has_the_usage_of_its_site(spark, root, reports):
    """The summary and charts of one deployment, over the rows of each site alone."""
    t = Tables(spark, root)
    sites = {r.deployment for r in t.deployment_organizations.collect()}
    seen = 0
    for r in reports.select("deployment", "usage", "charts").distinct().collect():
        if r.deployment not in sites:
            assert r.usage is None and r.charts is None
            continue
        here = t.deployment_organizations.where(F.col("deployment") == r.deployment).select("org_id")
        mine = lambda df: df.join(here, "org_id", "left_semi")
        names = mine(t.user_accounts).select(norm_key("username").alias("name"))
        own = lambda df, user: df.join(names, norm_key(user) == F.col("name"), "left_semi")
        logins, sessions = own(t.login_log, "username"), mine(t.session_log)
        usage = S.audit_summary(mine(t.user_accounts), t.organizations.join(here, F.col("id") == F.col("org_id"), "left_semi"),
                                t.platforms, mine(t.assets), logins, sessions, own(t.ftp_log, "user"), mine(t.command_log))
        assert r.usage == usage.first()
        assert r.charts == S.audit_charts(logins, sessions).first()
        seen += 1
    assert seen


def test_sites_without_organizations_have_no_usage(spark, root):
    t = Tables(spark, root)
    usage = S.usage_by_site(t.deployment_organizations.limit(0), t.organizations, t.user_accounts, t.platforms, t.assets,
                            t.login_log, t.session_log, t.ftp_log, t.command_log)
    report = R.inspection_report(J.Fleet(spark, root), usage)
    assert [r.usage for r in report.select("usage").collect()] == [None] * t.inspections.count()


def test_reports_hold_no_password(spark, root, reports):
    secrets = set()
    for r in Tables(spark, root).inspections.collect():
        lines = [line.rstrip("\r").split(",") for line in r.inventory_csv.split("\n")[1:]]
        secrets |= {line[6 - 1] if len(line) == 6 else line[-1] for line in lines if len(line) >= 6}
        secrets |= {v.strip() for k, _, v in (x.partition("=") for x in r.config_text.splitlines()) if "PASSWORD" in k.upper()}
    text = json.dumps([r.asDict(recursive=True) for r in reports.collect()], default=str)
    secrets = {s for s in secrets if len(s) > 5}
    assert secrets and not [s for s in secrets if json.dumps(s)[1:-1] in text]


def test_health_tables_equal_their_jobs(spark, root, tmp_path):
    counts = {r.table: r.rows for r in R.run_fleet_health_tables(spark, root, str(tmp_path)).collect()}
    for name, rows in counts.items():
        written = spark.read.parquet(f"{tmp_path}/{name}")
        job = getattr(J, name)(spark, root)
        key = lambda r: str(r)
        assert sorted(rows_of(written), key=key) == sorted(rows_of(job), key=key), name
        assert written.count() == rows
