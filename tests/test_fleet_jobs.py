"""Fleet jobs against plain SQL statements of the same parsing rules."""

import pytest

from gatelens.operators import fleet_sql as Q
from gatelens.plans import fleet_jobs as J
from tests.conftest import assert_same

NAMES = [
    "parse_inventory",
    "config_lines",
    "resolve_config",
    "deployment_settings",
    "validate_machines",
    "eligible_hosts",
    "inventory_errors",
    "machine_role_counts",
    "read_probes",
    "host_identity",
    "host_memory",
    "host_security_flags",
    "host_zombies",
    "host_listening_ports",
    "service_paths",
    "merged_db_status",
    "db_settings",
    "db_open_transactions",
    "db_catalog",
    "db_table_count",
    "largest_tables",
    "cache_health",
    "host_findings",
    "host_uptime",
    "host_cpu",
    "host_disks",
    "replay_storage",
    "component_log_sizes",
    "container_status",
    "db_throughput",
    "db_replication",
    "host_port_ranges",
    "fleet_overview",
    "findings_by_deployment",
    "disk_usage_findings",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_fleet_job_matches_sql(spark, request, tables, name):
    root = request.getfixturevalue(tables)
    assert_same(getattr(J, name)(spark, root), root, getattr(Q, name.upper() + "_SQL"))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_load_report_matches_sql(spark, request, tables):
    from gatelens.sources.loader import run_load_audit_exports
    from gatelens.sources.loader_sql import LOAD_AUDIT_EXPORTS_SQL

    root = request.getfixturevalue(tables)
    assert_same(run_load_audit_exports(spark, root), root, LOAD_AUDIT_EXPORTS_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_in_row_disk_and_port_lists_match_row_jobs(spark, request, tables):
    """The report builds a host's disk listing and listening ports inside
    its row; they must equal the row-per-mount and row-per-port jobs."""
    from pyspark.sql import functions as F

    from gatelens.operators import hosts as H
    from gatelens.plans.fleet_jobs import Fleet

    wide = Fleet(spark, request.getfixturevalue(tables)).wide("os", H.OS_PROBES)
    listed = wide.select("run_id", "host", F.inline(H.disk_list_column()))
    rows = H.host_disks(wide).drop("line_no")
    assert sorted(map(tuple, listed.collect())) == sorted(map(tuple, rows.collect()))
    for k in (1, 2):
        in_row = wide.select("run_id", "host", F.explode(H.listening_port_array(k)).alias("port"))
        per_port = H.host_listening_ports(wide, k).select("run_id", "host", "port")
        assert sorted(map(tuple, in_row.collect())) == sorted(map(tuple, per_port.collect()))
