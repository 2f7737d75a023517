"""Audit metrics and database jobs on a few rows, with results worked out by hand.

The rows are made up around the rules' edges: times exactly at a cutoff, missing
status, repeated rows, trailing blanks, ties, negative durations and half-way means.
The report date is 2025-01-01, so the one-month cutoff is 2024-12-01 at midnight.
"""

import datetime as dt

import pytest

from gatelens.operators import audit as A
from gatelens.operators import datastores as D
from gatelens.sources.schemas import AUDIT_SCHEMAS, FLEET_SCHEMAS
from tests.conftest import rows_of


def utc(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


ROWS = {
    "user_accounts": [{"id": "1", "is_service_account": 0}, {"id": "2", "is_service_account": 1},
                      {"id": "3", "is_service_account": 0}, {"id": "4"}],
    "assets": [{"id": str(i), "platform_id": p} for i, p in enumerate([1, 1, 2, 3, 3, 4, 9, None])],
    "platforms": [{"id": 1, "name": "Linux"}, {"id": 2, "name": "linux "}, {"id": 3, "name": "AIX"}, {"id": 4, "name": " linux"}],
    "organizations": [{"id": "a"}, {"id": "b"}],
    "login_log": [
        {"id": "1", "username": "Ann", "status": 1, "datetime": utc("2024-12-01")},  # at the cutoff
        {"id": "2", "username": "ann ", "status": 1, "datetime": utc("2024-12-01T00:00:00.000001")},
        {"id": "2", "username": "ann ", "status": 1, "datetime": utc("2024-12-01T00:00:00.000001")},
        {"id": "3", "username": "bob", "status": None, "datetime": utc("2024-12-05")},
        {"id": "4", "username": "bob", "status": 0, "datetime": utc("2024-12-05")},
        {"id": "5", "username": None, "status": 1, "datetime": utc("2024-12-26")},
        {"id": "6", "username": "carl", "status": 1, "datetime": utc("2024-12-25T23:59:59")},
        {"id": "7", "username": "dora", "status": 1, "datetime": utc("2024-10-01")},
        {"id": "8", "username": "eve", "status": 1, "datetime": utc("2025-02-01")}],  # there is no upper bound
    "session_log": [
        {"id": "1", "asset": "Web", "protocol": "SSH", "is_finished": 1, "date_start": utc("2024-12-31"), "date_end": utc("2024-12-31T00:00:02.999")},
        {"id": "2", "asset": "web ", "protocol": "ssh ", "is_finished": 1, "date_start": utc("2024-12-31"), "date_end": utc("2024-12-31T00:00:01")},
        {"id": "3", "asset": "db", "protocol": "rdp", "is_finished": 0, "date_start": utc("2024-12-01"), "date_end": None},
        {"id": "3", "asset": "db", "protocol": "rdp", "is_finished": 0, "date_start": utc("2024-12-01"), "date_end": None},
        {"id": "4", "asset": "db", "protocol": "rdp", "is_finished": 1, "date_start": utc("2024-10-01"), "date_end": utc("2024-10-09")}],
    "ftp_log": [{"id": "1", "operate": "UPLOAD ", "date_start": utc("2024-12-02"), "is_success": False},
                {"id": "2", "operate": "Upload", "date_start": utc("2024-12-01")},
                {"id": "3", "operate": "Download", "date_start": utc("2024-12-02")}],
    "command_log": [{"id": "1", "risk_level": 5, "timestamp": 1727740800}, {"id": "2", "risk_level": 5, "timestamp": 1727740801},
                    {"id": "2", "risk_level": 5, "timestamp": 1727740801}, {"id": "3", "risk_level": 6, "timestamp": 1733000000}],
    "tickets": [{"id": "1", "date_created": utc("2024-10-01")}, {"id": "2", "date_created": utc("2024-10-01T00:00:01")}],
}


@pytest.fixture(scope="module")
def t(spark):
    def frame(name, rows):
        schema = AUDIT_SCHEMAS[name]
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
    return {name: frame(name, rows) for name, rows in ROWS.items()}


day = dt.date.fromisoformat

CASES = {
    "users": (lambda t: A.user_count(t["user_accounts"]), [(2,)]),
    "assets": (lambda t: A.asset_count(t["assets"]), [(8,)]),
    "organizations": (lambda t: A.organization_count(t["organizations"]), [(2,)]),
    "open sessions": (lambda t: A.online_session_count(t["session_log"]), [(1,)]),
    "login users of a month": (lambda t: A.login_users(t["login_log"]), [(3,)]),  # ann, carl, eve
    "login users of three months": (lambda t: A.login_users(t["login_log"], months=3), [(3,)]),
    "sessions of a month": (lambda t: A.session_count(t["session_log"]), [(2,)]),
    "sessions of three months": (lambda t: A.session_count(t["session_log"], months=3), [(3,)]),
    "uploads of a month": (lambda t: A.upload_count(t["ftp_log"]), [(1,)]),
    "uploads of three months": (lambda t: A.upload_count(t["ftp_log"], months=3), [(2,)]),
    "commands": (lambda t: A.command_count(t["command_log"]), [(2,)]),
    "dangerous commands": (lambda t: A.command_count(t["command_log"], risk_level=5), [(1,)]),
    "longest session": (lambda t: A.max_session_seconds(t["session_log"]), [(2,)]),
    "mean session": (lambda t: A.avg_session_seconds(t["session_log"]), [(2,)]),  # 1.5 rounds up
    "tickets": (lambda t: A.ticket_count(t["tickets"]), [(1,)]),
    "platforms": (lambda t: A.top_platforms(t["assets"], t["platforms"]), [(1, "linux", 3), (2, "aix", 2), (3, " linux", 1)]),
    "peak login day": (lambda t: A.peak_login_day(t["login_log"]), [(day("2024-12-01"), 2, "2(2024-12-01)")]),
    "peak login day of three months": (lambda t: A.peak_login_day(t["login_log"], months=3), [(day("2024-12-01"), 2, "2(2024-12-01)")]),
    "peak login day of a month": (lambda t: A.peak_login_day(t["login_log"], months=1), [(day("2024-12-01"), 1, "1(2024-12-01)")]),
    "peak session day": (lambda t: A.peak_session_day(t["session_log"]), [(day("2024-12-31"), 2, "2(2024-12-31)")]),
    "daily logins": (lambda t: A.daily_logins(t["login_log"]), [(day("2024-12-26"), 1), (day("2025-02-01"), 1)]),
    "daily sessions": (lambda t: A.daily_sessions(t["session_log"]), [(day("2024-12-31"), 2)]),
    # The cutoff itself counts for rankings, and equal counts go by name, null last.
    "active users": (lambda t: A.top_active_users(t["login_log"]), [(1, "ann", 2), (2, "carl", 1), (3, "eve", 1), (4, None, 1)]),
    "active assets": (lambda t: A.top_active_assets(t["session_log"]), [(1, "db", 2), (2, "web", 2)]),
    "protocols": (lambda t: A.protocol_distribution(t["session_log"]), [("rdp", 2), ("ssh", 2)]),
}


@pytest.mark.parametrize("name", CASES)
def test_metric(t, name):
    job, want = CASES[name]
    assert rows_of(job(t)) == want


@pytest.mark.parametrize("ends, mean", [([-1, -2], -2), ([1, 2], 2), ([1, 1, 2], 1), ([-3], -3), ([], None)])
def test_means_round_half_away_from_zero(spark, ends, mean):
    start = utc("2024-12-31")
    rows = [(str(i), start, start + dt.timedelta(seconds=s)) for i, s in enumerate(ends)]
    sessions = spark.createDataFrame(rows, "id string, date_start timestamp, date_end timestamp")
    assert rows_of(A.avg_session_seconds(sessions)) == [(mean,)]


def test_database_throughput(spark):
    """Counters of one made-up server, which runs for 10 seconds, and one that has just started."""
    values = {"Uptime": "10", "Questions": "25", "Com_commit": "7", "Com_rollback": "2"}
    rows = [("r", h, "status", 0, k, "0" if (h, k) == ("new", "Uptime") else v) for h in ("db", "new") for k, v in values.items()]
    snapshots = spark.createDataFrame(rows, FLEET_SCHEMAS["snapshots"])
    hosts = spark.createDataFrame([("r", "db"), ("r", "new"), ("r", "silent")], "run_id string, host string")
    status = D.merged_db_status(snapshots, hosts)
    assert {r.host for r in status.collect()} == {"db", "new"}
    found = {r.host: tuple(r)[2:] for r in D.db_throughput(status, hosts).collect()}
    # 25 questions and 9 transactions in 10 seconds; a host without counters counts as up for one second.
    assert found == {"db": (2.5, 0.9, 10, "0:00:10"), "new": (None, None, 0, "0:00:00"), "silent": (0.0, 0.0, 1, "0:00:01")}
