"""Timeline, dangerous command trace, access review and unusual command orders."""

import datetime as dt
import glob
import random

import pytest
from pyspark.sql import functions as F

from gatelens.operators import investigations as V
from gatelens.operators import investigations_sql as Q
from gatelens.plans import investigation_jobs as J
from gatelens.sources.schemas import AUDIT_SCHEMAS
from tests.conftest import assert_same, rows_of

START = dt.datetime(2024, 11, 5, 10, tzinfo=dt.timezone.utc)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def table(spark, name, rows):
    """Rows given as dicts, made up for the test; other columns are NULL."""
    schema = AUDIT_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["dangerous_command_trace", "audit_timeline", "access_review", "unusual_command_sequences"])
def test_jobs_match_sql(spark, request, tables, name):
    root = request.getfixturevalue(tables)
    assert_same(getattr(J, name)(spark, root), root, getattr(Q, f"{name.upper()}_SQL"))


def test_trace_finds_the_latest_login_by_brute_force(spark):
    rnd = random.Random(2)
    names = ["ann", "Ann ", "bob", None, "carl"]
    logins = [{"id": f"l{i}", "username": rnd.choice(names), "status": rnd.choice([1, 1, 1, 0, None]),
               "datetime": at(rnd.randrange(0, 600, 5)), "ip": f"ip{i}", "city": "x"} for i in range(120)]
    sessions = [{"id": f"s{i}", "date_start": at(rnd.randrange(0, 600, 5)), "remote_addr": f"r{i}"} for i in range(30)]
    commands = [{"id": f"c{i}", "user": rnd.choice(names), "input": " rm\n", "session": f"s{rnd.randrange(40)}",
                 "risk_level": rnd.choice([5, 5, 4, 6]), "timestamp": int(at(rnd.randrange(600)).timestamp())} for i in range(80)]
    found = V.dangerous_command_trace(table(spark, "command_log", commands + commands[:9]),
                                      table(spark, "session_log", sessions + sessions[:5]),
                                      table(spark, "login_log", logins + logins[:20]))
    started = {s["id"]: s["date_start"] for s in sessions}
    key = lambda name: name and name.rstrip(" ").lower()
    want = {}
    for c in commands:
        if c["risk_level"] == 5:
            until = started.get(c["session"], dt.datetime.fromtimestamp(c["timestamp"], dt.timezone.utc))
            before = [(x["datetime"], x["id"]) for x in logins if x["status"] == 1 and key(x["username"]) is not None
                      and key(x["username"]) == key(c["user"]) and x["datetime"] <= until]
            want[c["id"]] = max(before)[1] if before else None
    assert {r.id: r.login_id for r in found.collect()} == want and None in want.values()


def test_timeline_is_the_same_after_a_second_run(spark, odd, tmp_path):
    def files():
        return {f.rsplit("/", 2)[1]: rows_of(spark.read.parquet(f)) for f in sorted(glob.glob(f"{tmp_path}/t/*/*.parquet"))}

    J.audit_timeline(spark, odd, f"{tmp_path}/t")
    first = files()
    table_ = J.audit_timeline(spark, odd, f"{tmp_path}/t")
    assert files() == first and table_.schema.names == V.TIMELINE_COLUMNS


def test_days_without_events_disappear_and_busy_days_are_split(spark, tmp_path):
    logins = table(spark, "login_log", [{"id": str(i), "username": "A ", "datetime": at(i), "status": i % 2 or None}
                                         for i in range(300)] + [{"id": "x", "datetime": at(9999)}])
    none = [table(spark, n, []) for n in ("session_log", "command_log", "ftp_log", "tickets")]
    path = f"{tmp_path}/t"
    merge = "spark.sql.adaptive.coalescePartitions.enabled"  # would put these few rows into one task
    spark.conf.set(merge, "false")
    V.write_timeline(V.audit_events(logins, *none), path, rows_per_file=50)
    spark.conf.set(merge, "true")
    assert len(glob.glob(f"{path}/day=2024-11-05/*.parquet")) > 1
    assert len(glob.glob(f"{path}/day=*")) == 2
    V.write_timeline(V.audit_events(logins.where("id <> 'x'"), *none), path)
    assert len(glob.glob(f"{path}/day=*")) == 1
    rows = spark.read.parquet(path)
    assert rows.count() == 300 and {(r.user, r.success) for r in rows.collect()} == {("a", True), ("a", None)}


def test_review_counts_every_row_once(spark, odd):
    review = J.access_review(spark, odd)
    total = review.agg(F.sum("sessions"), F.sum("commands"), F.sum("uploads")).first()
    from gatelens.plans import audit_jobs as A
    assert tuple(total) == tuple(job(spark, odd).first().n for job in (A.session_count_3m, A.command_count_3m, A.upload_count_3m))


def test_review_of_known_rows(spark):
    sessions = table(spark, "session_log", [
        {"id": "1", "user": "Ann ", "asset": "Web(10.0.0.1)", "account": "root", "date_start": at(0)},
        {"id": "1", "user": "Ann ", "asset": "Web(10.0.0.1)", "account": "root", "date_start": at(0)},
        {"id": "2", "user": "bob", "asset": "db", "account": "x", "date_start": dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)}])
    commands = table(spark, "command_log", [
        {"id": "1", "user": "ann", "asset": "web ", "account": "Root", "risk_level": 5, "timestamp": int(at(9).timestamp())}])
    files = table(spark, "ftp_log", [{"id": "1", "user": "ann", "asset": "web", "account": "root", "operate": "UPLOAD ",
                                      "date_start": at(5)}])
    users = table(spark, "user_accounts", [{"username": "ANN", "is_active": False}, {"username": "ann ", "is_active": True}])
    found = V.access_review(users, table(spark, "assets", []), sessions, commands, files)
    # The session at the cutoff itself doesn't count.
    assert rows_of(found) == [("ann", "web", ("Root", "root"), 1, 1, 1, 1, at(9).replace(tzinfo=None), True, None)]


def test_steps_lead_over_hours_of_a_session(spark):
    typed = [("1", "s", "ls -l", 0), ("2", "s", "\t cd /", 1), ("3", "s", "ls", 300), ("4", "s", "  ", 301),
             ("5", "s", "rm x", 302), ("6", "one", "ls", 0), ("7", "t", "ls", 5), ("8", "t", "cd", 5), ("9", "t", "ls", 900)]
    rows = [{"id": i, "session": s, "user": f"u{i}", "input": text, "timestamp": int(at(m).timestamp())} for i, s, text, m in typed]
    found = {r.session: r for r in V.unusual_command_sequences(table(spark, "command_log", rows + rows[:3])).collect()}
    # From ls: twice to cd, once to rm.  From cd: always to ls.
    assert set(found) == {"s", "t"}
    assert (found["s"].steps, found["s"].user, found["s"].rarest_from, found["s"].rarest_to) == (3, "u1", "ls", "rm")
    assert found["s"].score == pytest.approx((0.4054651 + 0 + 1.0986123) / 3)
    assert (found["t"].steps, found["t"].rarest_to) == (2, "cd")


def test_steps_are_scored_without_moving_the_log_again(spark):
    rows = [{"id": f"{i}", "session": f"s{i % 7}", "user": "u", "input": f"c{i % 5}", "timestamp": i * 600} for i in range(200)]
    found = V.unusual_command_sequences(table(spark, "command_log", rows + rows[:50]))
    assert found.count() == 7
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id" not in plan and "BroadcastHashJoin" in plan
