"""Hand-built captures covering the parsing rules and their odd cases.
All inventory, configuration and probe text here is made up for the test."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from gatelens.operators import hosts as H
from gatelens.operators import inventory as I
from gatelens.operators import services as V
from gatelens.sources.schemas import FLEET_SCHEMAS

UTC = dt.timezone.utc


def inspections(spark, rows):
    return spark.createDataFrame(
        [(r, "site", dt.datetime(2024, 7, 1, tzinfo=UTC), cfg, inv) for r, cfg, inv in rows],
        FLEET_SCHEMAS["inspections"])


def wide(spark, **cols):
    names = list(cols)
    return spark.createDataFrame([("r1", "h1", *[cols[n] for n in names])],
                                 "run_id string, host string, " + ", ".join(f"{n} string" for n in names))


def test_inventory_rows_and_validation(spark):
    inv = ("name,role,ip,port,user,password\r\n"
           "a,bastion,10.0.0.1,22,root,x\r\n"
           "\r\n"
           "b,MySql,10.0.0.256,22,root,x\n"
           "c,redis,010.0.0.1,22,root\n"
           "dup,other,10.0.0.2,ssh,root,x\n"
           "dup,other,10.0.0.3,22,root,x\n"
           "short,redis\n"
           "节点,Redis,10.0.0.9,2222,ops,x\n")
    insp = inspections(spark, [("r1", "", inv), ("r2", "", "name,role\n")])
    m = I.parse_inventory(insp)
    rows = [r.asDict() for r in m.orderBy("line_no").collect()]
    assert [r["line_no"] for r in rows] == [1, 2, 3, 4, 5, 6, 7]
    assert rows[0]["type"] == "BASTION" and rows[1]["type"] == "MYSQL"
    assert "password" not in m.columns
    assert rows[5]["ssh_ip"] is None and rows[6]["host"] == "节点"
    probes = spark.createDataFrame(
        [("r1", h, "connect", None, "", None if h != "节点" else "") for h in ("a", "b", "c", "dup")]
        + [("r1", "节点", "connect", None, "", "timed out")],
        FLEET_SCHEMAS["host_probes"])
    v = {r.line_no: (r.valid, r.reason, r.port) for r in I.validate_machines(m, probes).collect()}
    assert v[1] == (True, None, 22)
    assert v[2][1] == "bad_address" and v[3][1] == "bad_address"
    assert v[4] == (False, "duplicate_name", None)
    assert v[5][1] == "duplicate_name"
    assert v[6][1] == "incomplete" and v[7][1] == "unreachable"
    errs = sorted((r.run_id, r.error, r.line_no) for r in I.inventory_errors(insp, m).collect())
    assert ("r2", "no_machines", None) in errs and ("r1", "duplicate_name", None) in errs
    counts = {r.run_id: r.asDict() for r in I.machine_role_counts(insp, m).collect()}
    assert counts["r2"]["total_count"] == 0
    c = counts["r1"]
    assert c["bastion_count"] + c["mysql_count"] + c["redis_count"] + c["other_count"] == c["total_count"] == 7


def test_config_rules(spark):
    cfg = ("# comment\r\n\r\n KEY = one \r\nKEY=two\r\nURL=a=b\r\nQUOTED=\"x\" # note\r\nnoequals\r\n"
           "EMPTY=\r\nVOLUME_DIR=/data/\r\nCURRENT_VERSION=v3.1\r\n")
    insp = inspections(spark, [("r1", cfg, ""), ("r2", "VOLUME_DIR=", "")])
    lines = I.config_lines(insp)
    assert lines.where("run_id = 'r1'").count() == 10
    kv = {(r.run_id, r.key): r.value for r in I.resolve_config(lines).collect()}
    assert kv[("r1", "KEY")] == "two" and kv[("r1", "URL")] == "a=b"
    assert kv[("r1", "QUOTED")] == '"x" # note' and kv[("r1", "EMPTY")] == ""
    s = {r.run_id: r for r in I.deployment_settings(insp, I.resolve_config(lines)).collect()}
    assert (s["r1"].api_version, s["r1"].volume_dir, s["r1"].db_name) == ("v3", "/data/", None)
    assert (s["r2"].api_version, s["r2"].volume_dir) == ("v2", "")
    paths = {(r.run_id, r.component): r.path for r in V.service_paths(
        I.deployment_settings(insp, I.resolve_config(lines))).collect()}
    assert paths[("r1", "core")] == "/data/core/data/logs"
    assert paths[("r2", "core")] == "/core/logs" and paths[("r2", "replay")] == "/core/data/media/replay"


def test_uptime_forms(spark):
    cases = {
        "10:00:00 up 5 days,  3:04,  2 users,  load average: 0.1": (5 * 86400 + 3 * 3600 + 4 * 60, "5 天"),
        "10:00:00 up  3:04,  2 users": (11040, "3:04"),
        "10:00:00 up 15 min,  1 user": (900, "0:15"),
        "10:00:00 up 1 day, 7 min,  1 user": (86820, "1 天"),
        "garbage": (None, None),
    }
    for text, want in cases.items():
        r = H.host_uptime(wide(spark, uptime=text)).first()
        assert (r.uptime_seconds, r.operating_time) == want, text


def test_cpu_without_core_lines(spark):
    info = "processor\t: 0\nmodel name\t: B cpu\n\nprocessor\t: 1\nmodel name\t: A cpu\nphysical id\t: 0"
    r = H.host_cpu(wide(spark, cpuinfo=info)).first()
    assert (r.cpu_num, r.cpu_physical_cores, r.cpu_logical_cores, r.cpu_model) == (1, None, 2, "A cpu, B cpu")
    r = H.host_cpu(wide(spark, cpuinfo=None)).first()
    assert (r.cpu_num, r.cpu_logical_cores, r.cpu_model) == (None, None, None)


def test_disks_keep_mount_blanks_and_skip_pseudo(spark):
    df = ("Filesystem Type Size Used Avail Use% Mounted on\n"
          "tmpfs tmpfs 1G 0 1G 0% /dev/shm\n\n"
          "/dev/sdb1 ext4 10G 1G 9G 10% /mnt/backup disk\n"
          "/dev/sdc1 xfs 5G")
    rows = H.host_disks(wide(spark, disks=df)).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [4, 5]
    assert rows[0].file_mount == "/mnt/backup disk" and rows[1].file_used is None
    nested = H.disk_list_column()
    listed = wide(spark, disks=df).select(nested.alias("d")).first().d
    assert [tuple(x) for x in listed] == [tuple(r)[3:] for r in rows]
    assert wide(spark, disks=None).select(nested.alias("d")).first().d is None
    assert wide(spark, disks="Filesystem Type\ntmpfs tmpfs 1G").select(nested.alias("d")).first().d is None


@settings(max_examples=15, deadline=None)
@given(st.sets(st.integers(min_value=0, max_value=300), max_size=25))
def test_port_ranges_expand_back_to_ports(spark, ports):
    lines = ["Netid State Recv-Q Send-Q Local Peer"] + [
        f"tcp LISTEN 0 128 0.0.0.0:{p} 0.0.0.0:*" for p in sorted(ports)] + ["udp UNCONN 0 0 *:53 *:*"]
    w = wide(spark, sockets="\n".join(lines))
    text = H.host_port_ranges(w).first().expose_port
    back = set()
    for item in filter(None, text.split(", ")):
        lo, _, hi = item.partition("-")
        back.update(range(int(lo), int(hi or lo) + 1))
    assert back == ports


def test_port_filters(spark):
    s = ("Netid State Recv-Q Send-Q Local Peer\n"
         "tcp LISTEN 0 128 [::]:22 [::]:*\ntcp LISTEN 0 128 0.0.0.0:22 0.0.0.0:*\n"
         "tcp LISTEN 0 128 *:* *:*\ntcp LISTEN 0 128 [fe80::1%eth0]:99999 *:*\n"
         "tcp LISTEN 0 128 127.0.0.1:631 0.0.0.0:*")
    w = wide(spark, sockets=s)
    got = {(r.port, r.bindings) for r in H.host_listening_ports(w).collect()}
    assert got == {(22, 2), (631, 1)}
    assert {r.port for r in H.host_listening_ports(w, min_bindings=2).collect()} == {22}
    assert H.host_port_ranges(w, min_bindings=2).first().expose_port == "22"
    assert H.host_port_ranges(wide(spark, sockets=None)).first().expose_port is None
    assert H.host_port_ranges(wide(spark, sockets="Netid State\nudp UNCONN 0 0 *:53 *:*")).first().expose_port == ""


def test_flags_and_zombies(spark):
    w = wide(spark, selinux="Enforcing", firewall="Active: inactive (dead)", rsyslog=None, cron="",
             processes=" PPID STAT\n 1 Ss\n 2 Z+\n 3 Zs\n 4")
    f = H.host_security_flags(w).first()
    assert (f.firewall_enable, f.rsyslog_enable, f.exist_crontab) == (False, None, False)
    z = H.host_zombies(w).first()
    assert (z.zombie_count, z.exist_zombie) == (2, True)


def test_containers(spark):
    text = "NAMES***STATUS***PORTS\nweb***Up 2 days***443/tcp, 80/tcp\n\nidle***Exited (0)***\nbare"
    rows = V.container_status(wide(spark, containers=text)).orderBy("line_no").collect()
    assert [(r.line_no, r.service_name, r.service_status, r.service_port) for r in rows] == [
        (2, "web", "Up 2 days", "443/tcp\n80/tcp"), (4, "idle", "Exited (0)", ""), (5, "bare", None, None)]
    none = V.container_status(wide(spark, containers=None)).collect()
    assert len(none) == 1 and none[0].line_no is None
    assert V.container_status(wide(spark, containers="NAMES***STATUS***PORTS")).count() == 0


def test_disk_usage_findings_thresholds(spark):
    from gatelens.operators.findings import disk_usage_findings

    df = ("Filesystem Type Size Used Avail Use% Mounted on\n"
          "/dev/a xfs 10G 9G 1G 90% /\n"
          "/dev/b xfs 10G 8G 2G 89% /data\n"
          "/dev/c xfs 10G 8G 2G 80% /var/log\n"
          "/dev/d xfs 10G 7G 3G 79% /home\n"
          "/dev/e xfs 10G 10G 0 100% /mnt/full disk\n"
          "tmpfs tmpfs 1G 1G 0 100% /dev/shm\n"
          "/dev/f xfs 10G 9G 1G - /odd\n"
          "/dev/g xfs 10G 9G 1G 95%")
    key = lambda r: (r[0] is None, r[0] or "")
    got = sorted(((r.file_mount, r.usage_pct, r.level, r.level_display, r.desc)
                  for r in disk_usage_findings(H.host_disks(wide(spark, disks=df))).collect()), key=key)
    assert got == sorted([
        ("/", 90, "critical", "严重", "file system usage 90%"),
        ("/data", 89, "normal", "一般", "file system usage 89%"),
        ("/var/log", 80, "normal", "一般", "file system usage 80%"),
        ("/mnt/full disk", 100, "critical", "严重", "file system usage 100%"),
        (None, 95, "critical", "严重", "file system usage 95%"),
    ], key=key)
    assert disk_usage_findings(H.host_disks(wide(spark, disks=None))).count() == 0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=40), max_size=30), st.integers(min_value=1, max_value=3))
def test_port_bindings_threshold(spark, ports, k):
    from collections import Counter

    lines = ["Netid State Recv-Q Send-Q Local Peer"] + [f"tcp LISTEN 0 128 0.0.0.0:{p} 0.0.0.0:*" for p in ports]
    got = wide(spark, sockets="\n".join(lines)).select(H.listening_port_array(k).alias("p")).first().p
    assert got == sorted(p for p, n in Counter(ports).items() if n >= k)


def test_table_size_is_rounded_once(spark):
    """26,214 bytes are 0.024999 MiB: 0.02, although 0.025 would give 0.03."""
    from gatelens.operators.datastores import largest_tables

    catalog = spark.createDataFrame([("r", "h", "app", f"t{n}", n, n) for n in (26_214, 26_215, 0)] +
                                    [("r", "h", "app", "v", None, None)],
                                    "run_id string, host string, table_schema string, table_name string, "
                                    "table_rows long, data_length long")
    settings = spark.createDataFrame([("r", "app")], "run_id string, db_name string")
    got = {r.table_name: r.table_size for r in largest_tables(catalog, settings).collect()}
    assert got == {"t26214": 0.02, "t26215": 0.03, "t0": 0.0, "v": None}


def test_inventory_line_of_a_tab_is_blank(spark):
    from gatelens.operators.inventory import parse_inventory

    runs = spark.createDataFrame([("r", "name,role\n\t\nweb,core\n \t \r\n")], "run_id string, inventory_csv string")
    assert [(r.line_no, r.host) for r in parse_inventory(runs).collect()] == [(1, "web")]
