"""Streaming jobs and the session upsert: equal to the batch answer however
the input is split, with late rows, repeated rows, restarts and replays."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gatelens.sources.schemas import AUDIT_SCHEMAS
from gatelens.streaming import audit_streams as S
from gatelens.streaming import session_merge as M
from gatelens.streaming import streams_sql as Q
from gatelens.streaming.changelog import read_latest
from tests.conftest import assert_same, rows_of

UTC = dt.timezone.utc


def scratch():
    return tempfile.mkdtemp(prefix="gatelens-stream-")


@pytest.mark.parametrize("job,sql,ordered", [
    (S.streaming_daily_logins, Q.STREAMING_DAILY_LOGINS_SQL, True),
    (M.streaming_open_sessions, Q.STREAMING_OPEN_SESSIONS_SQL, False),
    (S.streaming_dangerous_commands, Q.STREAMING_DANGEROUS_COMMANDS_SQL, False),
    (M.incremental_session_merge, Q.INCREMENTAL_SESSION_MERGE_SQL, False),
], ids=["daily_logins", "open_sessions", "dangerous_commands", "session_merge"])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stream_over_export_matches_sql(spark, request, tables, job, sql, ordered):
    root = request.getfixturevalue(tables)
    assert_same(job(spark, root), root, sql, ordered)


def _login(i, when, status=1, user="alice"):
    # Made-up login rows for the test.
    return (f"id-{i}", user, "W", "10.0.0.1", "Nowhere", "ua", 0, "", "local", status, when)


def _write(spark, rows, table, folder, name):
    df = spark.createDataFrame(rows, AUDIT_SCHEMAS[table]).coalesce(1)
    df.write.mode("overwrite").parquet(os.path.join(folder, "_staging", name))
    staged = os.path.join(folder, "_staging", name)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.rename(os.path.join(staged, part), os.path.join(folder, f"{name}.parquet"))


def _batch_daily(spark, folder):
    logins = spark.read.schema(AUDIT_SCHEMAS["login_log"]).parquet(os.path.join(folder, "*.parquet"))
    return sorted(rows_of(logins.where("status = 1").dropDuplicates(["id"])
                          .groupBy(F.to_date("datetime").alias("day")).count()))


def test_late_and_repeated_logins_across_batches_and_restart(spark):
    base = scratch()
    src, home = os.path.join(base, "src"), os.path.join(base, "job")
    os.makedirs(src)
    t0 = dt.datetime(2024, 7, 10, 12, tzinfo=UTC)
    day = dt.timedelta(days=1)
    _write(spark, [_login(i, t0 + i * day) for i in range(8)], "login_log", src, "f1")
    # Second file: rows up to five days late, one repeat of an earlier id,
    # a failed attempt and a row exactly at midnight.
    late = [_login(100 + i, t0 + (7 - 5) * day + i * dt.timedelta(hours=1)) for i in range(3)]
    _write(spark, late + [_login(3, t0 + 3 * day), _login(200, t0, status=0),
                          _login(201, dt.datetime(2024, 7, 15, tzinfo=UTC))], "login_log", src, "f2")

    def run():
        stream = S.daily_logins_stream(S.read_export_stream(spark, src, "login_log", max_files_per_trigger=1))
        S.run_to_changelog(stream, f"{home}/ck", f"{home}/out")
        return sorted(rows_of(read_latest(spark, f"{home}/out", ["day"])))

    assert run() == _batch_daily(spark, src)
    # Restart with a new file: the checkpoint resumes, nothing counts twice.
    _write(spark, [_login(300, t0 + 9 * day), _login(5, t0 + 5 * day)], "login_log", src, "f3")
    assert run() == _batch_daily(spark, src)
    # A restart with nothing new changes nothing.
    assert run() == _batch_daily(spark, src)


def _session(i, start, end=None, finished=1, asset="web-1"):
    # Made-up session rows for the test.
    return (f"s-{i}", "alice", asset, "root", "ssh", "WT", "10.0.0.2", True, finished, False,
            start, end, "org-1")


def test_session_upsert_keeps_latest_state_in_any_order(spark):
    start = dt.datetime(2024, 9, 1, 8, tzinfo=UTC)
    hour = dt.timedelta(hours=1)
    b1 = [_session(1, start, None, 0), _session(2, start, start + hour), _session(3, start + 30 * hour)]
    b2 = [_session(1, start, start + 2 * hour, 1), _session(2, start, start + hour),
          _session(4, start + 60 * hour, None, 0, asset="db-1 ")]
    b3 = [_session(1, start, start + hour, 1), _session(3, start + 30 * hour, start + 31 * hour, 0)]
    schema = AUDIT_SCHEMAS["session_log"]
    frames = [spark.createDataFrame(b, schema) for b in (b1, b2, b3)]

    def merged(order):
        target = os.path.join(scratch(), "t")
        for i in order:
            M.merge_batch(spark, frames[i], target)
        return sorted(rows_of(M.read_sessions(spark, target)))

    want = sorted(rows_of(M.latest_state(frames[0].unionByName(frames[1]).unionByName(frames[2]))))
    assert merged([0, 1, 2]) == want
    assert merged([2, 1, 0]) == want
    assert merged([0, 1, 1, 2, 0]) == want
    got = {r[0]: r for r in want}
    assert got["s-1"][11] == (start + 2 * hour).replace(tzinfo=None)  # the later end wins
    assert got["s-3"][11] == (start + 31 * hour).replace(tzinfo=None)  # an end wins over none


def test_session_merge_stream_restarts_without_loss(spark):
    base = scratch()
    src, home = os.path.join(base, "src"), os.path.join(base, "job")
    os.makedirs(src)
    start = dt.datetime(2024, 9, 1, 8, tzinfo=UTC)
    hour = dt.timedelta(hours=1)
    _write(spark, [_session(1, start, None, 0), _session(2, start + 50 * hour)], "session_log", src, "a")
    M.run_session_merge(spark, src, f"{home}/t", f"{home}/ck")
    _write(spark, [_session(1, start, start + hour, 1), _session(1, start, None, 0)], "session_log", src, "b")
    M.run_session_merge(spark, src, f"{home}/t", f"{home}/ck")
    rows = {r.id: r for r in M.read_sessions(spark, f"{home}/t").collect()}
    assert sorted(rows) == ["s-1", "s-2"]
    assert rows["s-1"].is_finished == 1


def test_changelog_compaction_keeps_the_latest_rows(spark, tmp_path):
    """Snapshots change how much of the log is read, never the table."""
    import os

    from gatelens.streaming.changelog import ChangelogSink, batch_ids, compact, compact_if_due, latest_snapshot

    path = str(tmp_path / "log")
    sink = ChangelogSink(path)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5), ("b", 3)], [("a", 4)], [("d", 1), ("c", 6)]]

    def write(i):
        sink(spark.createDataFrame(batches[i], "k string, n long"), i)

    def want(upto):
        table = {}
        for rows in batches[:upto + 1]:
            table.update(dict(rows))
        return sorted(table.items())

    for i in range(3):
        write(i)
    assert sorted(rows_of(read_latest(spark, path, ["k"]))) == want(2)
    assert compact_if_due(spark, path, ["k"], every=4) is None
    assert compact(spark, path, ["k"]) == 2
    assert latest_snapshot(spark, path)[0] == 2
    assert sorted(rows_of(read_latest(spark, path, ["k"]))) == want(2)
    # An interrupted snapshot (no commit marker) is ignored.
    broken = os.path.join(path, "_snapshots", "upto=9.interrupted")
    spark.createDataFrame([("a", 99)], "k string, n long").write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    for i in range(3, 5):
        write(i)
    assert batch_ids(spark, path) == [0, 1, 2, 3, 4]
    assert sorted(rows_of(read_latest(spark, path, ["k"]))) == want(4)
    assert compact(spark, path, ["k"]) == 4
    assert sorted(rows_of(read_latest(spark, path, ["k"]))) == want(4)
    assert compact(spark, path, ["k"]) == 4


def test_streams_over_an_empty_folder_give_empty_tables(spark, tmp_path):
    """No export has landed yet: the jobs return empty tables, not errors."""
    src = tmp_path / "exports"
    src.mkdir()
    for job, cols in [(S.streaming_daily_logins, ["day", "n"]),
                      (M.streaming_open_sessions, ["asset", "open_sessions", "last_start"]),
                      (S.streaming_dangerous_commands, ["user", "hour", "n", "max_risk"])]:
        out = job(spark, str(src), home=str(tmp_path / job.__name__))
        assert out.columns == cols and out.count() == 0


@pytest.mark.parametrize("job,table", [
    (S.streaming_daily_logins, "login_log"), (S.streaming_dangerous_commands, "command_log"),
    (M.streaming_open_sessions, "session_log"), (M.incremental_session_merge, "session_log")])
def test_one_file_a_folder_of_parts_and_a_replaced_export_agree(spark, sf001, job, table):
    """An export is read whole however it is stored, and again when it was replaced."""
    rows = spark.read.schema(AUDIT_SCHEMAS[table]).parquet(f"{sf001}/{table}.parquet")
    want = sorted(map(str, job(spark, sf001).collect()))
    root = scratch()
    rows.limit(50).repartition(2).write.parquet(f"{root}/{table}.parquet")
    job(spark, root).collect()
    rows.repartition(3).write.mode("overwrite").parquet(f"{root}/{table}.parquet")
    assert want and sorted(map(str, job(spark, root).collect())) == want


def test_session_that_changes_its_day_or_finishes_later(spark):
    root = scratch()
    midnight = dt.datetime(2024, 9, 2, tzinfo=UTC)
    second = dt.timedelta(seconds=1)
    schema = AUDIT_SCHEMAS["session_log"]
    spark.createDataFrame([_session(1, midnight - second, None, 0), _session(2, midnight, None, 0)],
                          schema).write.parquet(f"{root}/session_log.parquet")
    assert [r.open_sessions for r in M.streaming_open_sessions(spark, root).collect()] == [2]
    spark.createDataFrame([_session(1, midnight + second, midnight + 2 * second)],
                          schema).write.mode("append").parquet(f"{root}/session_log.parquet")
    assert sorted(r.id for r in M.incremental_session_merge(spark, root).collect()) == ["s-1", "s-2"]
    assert [r.open_sessions for r in M.streaming_open_sessions(spark, root).collect()] == [1]
