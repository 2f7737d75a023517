"""File sources and the report writer: round trips in fresh folders.
The inventory and configuration text is made up for the test."""

import os
import tempfile

from pyspark.sql import functions as F

from gatelens.operators.inventory import config_lines, parse_inventory, resolve_config
from gatelens.plans.report import write_report
from gatelens.sources.files import conformed, read_config_files, read_inventory_files
from gatelens.sources.schemas import AUDIT_SCHEMAS, FLEET_SCHEMAS


def test_gbk_inventory_files_read_like_parsed_text(spark):
    base = tempfile.mkdtemp(prefix="gatelens-src-")
    text = "名称,类型,IP,端口,用户名,密码\n节点1,bastion,10.0.0.1,22,root,secret\nb,MySql,10.0.0.2,,root,s\n"
    for run in ("r1", "r2"):
        os.makedirs(os.path.join(base, f"run_id={run}"))
        with open(os.path.join(base, f"run_id={run}", "inventory.csv"), "wb") as fh:
            fh.write(text.encode("gbk"))
    got = sorted(tuple(r) for r in read_inventory_files(spark, base, encoding="GBK").collect())
    import datetime as dt

    insp = spark.createDataFrame([(r, "s", dt.datetime(2024, 1, 1), "", text) for r in ("r1", "r2")],
                                 FLEET_SCHEMAS["inspections"])
    want = sorted(tuple(r) for r in parse_inventory(insp).collect())
    assert got == want
    assert ("r1", 1, "节点1", "BASTION", "10.0.0.1", "22", "root") in got


def test_config_files(spark):
    base = tempfile.mkdtemp(prefix="gatelens-src-")
    os.makedirs(os.path.join(base, "run_id=r1"))
    with open(os.path.join(base, "run_id=r1", "config.env"), "w") as fh:
        fh.write("A=1\r\n# x\r\nA=2\r\nB= b \r\n")
    kv = {r.key: r.value for r in resolve_config(config_lines(read_config_files(spark, base))).collect()}
    assert kv == {"A": "2", "B": "b"}


def test_report_written_per_run_and_rewritten_in_place(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="gatelens-src-"), "report")
    df = spark.createDataFrame([("r1", 1, None), ("r2", 2, "x")], "run_id string, n int, note string")
    write_report(df, out)
    write_report(spark.createDataFrame([("r2", 3, None)], "run_id string, n int, note string"), out)
    rows = sorted((r.run_id, r.n) for r in spark.read.parquet(out).collect())
    assert rows == [("r1", 1), ("r2", 3)]
    write_report(df, out + "_json", fmt="json")
    text = open([os.path.join(dp, f) for dp, _, fs in os.walk(out + "_json") for f in fs
                 if f.endswith(".json") and "r1" in dp][0]).read()
    assert '"note":null' in text


def test_json_captures_read_like_parquet(spark, sf001):
    from gatelens.operators.probes import read_probes
    from gatelens.sources.tables import read_table

    out = tempfile.mkdtemp(prefix="gatelens-src-")
    read_table(spark, sf001, "host_probes").write.json(os.path.join(out, "host_probes.json"))
    a = sorted(tuple(r) for r in read_probes(read_table(spark, out, "host_probes", fmt="json")).collect())
    b = sorted(tuple(r) for r in read_probes(read_table(spark, sf001, "host_probes")).collect())
    assert a == b


def test_database_rows_conform_to_declared_types(spark):
    """Flags stored as numbers, numbers stored as flags, other order, more columns, nulls."""
    rows = spark.sql("""
        select 'x' as extra, timestamp'2024-12-01 10:00:00' as datetime, true as status, cast(1 as smallint) as mfa,
               'u' as username, 'i' as id, 'W' as type, '10.0.0.1' as ip, 'c' as city, cast(null as string) as user_agent,
               '' as reason, 'b' as backend""")
    found = conformed(rows, "login_log")
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in AUDIT_SCHEMAS["login_log"]]
    row = found.first()
    assert (row.id, row.status, row.mfa, row.user_agent) == ("i", 1, 1, None)

    sessions = spark.createDataFrame([], AUDIT_SCHEMAS["session_log"]).select(
        *[F.col(c).cast("int").alias(c) if c in ("is_success", "has_replay") else c
          for c in AUDIT_SCHEMAS["session_log"].names])
    assert conformed(sessions, "session_log").schema["has_replay"].dataType.simpleString() == "boolean"
