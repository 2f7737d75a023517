"""Dormant accounts on accounts and logins built here (made up for the
test): a login exactly at the cutoff, failures only, service and inactive
accounts, and user names that differ only in case and trailing blanks."""

import datetime as dt

from pyspark.sql import types as T

from gatelens.operators import audit as A
from gatelens.sources.schemas import AUDIT_SCHEMAS
from tests.conftest import rows_of

UTC = dt.timezone.utc
CUT = dt.datetime(2024, 12, 1, tzinfo=UTC)  # M(1) for as_of 2025-01-01
JOINED = dt.datetime(2023, 1, 1, tzinfo=UTC)


def _frame(spark, table, rows):
    schema = AUDIT_SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_dormant_accounts_edges(spark):
    accounts = [
        # (id, username, is_active, is_service_account)
        ("a1", "Active.User", True, 0),     # logs in after the cutoff as 'active.user  '
        ("a2", "at.cutoff", True, 0),       # last success exactly at the cutoff
        ("a3", "failed.only", True, 0),     # only failed logins
        ("a4", "never", True, 0),           # no log rows at all
        ("a5", "bot", True, 1),             # service account
        ("a6", "gone", False, 0),           # disabled
        ("a7", None, True, 0),              # no name: never matched
    ]
    users = _frame(spark, "user_accounts", [
        {"id": i, "username": u, "name": u, "source": "local", "is_active": act,
         "is_service_account": svc, "org_id": "o1", "date_joined": JOINED} for i, u, act, svc in accounts])
    logins = _frame(spark, "login_log", [
        {"id": "l1", "username": "active.user  ", "status": 1, "datetime": CUT + dt.timedelta(days=3)},
        {"id": "l1", "username": "active.user  ", "status": 1, "datetime": CUT + dt.timedelta(days=3)},
        {"id": "l2", "username": "AT.CUTOFF", "status": 1, "datetime": CUT},
        {"id": "l3", "username": "at.cutoff", "status": 1, "datetime": CUT - dt.timedelta(days=40)},
        {"id": "l4", "username": "failed.only", "status": 0, "datetime": CUT + dt.timedelta(days=1)},
        {"id": "l5", "username": "failed.only", "status": None, "datetime": CUT + dt.timedelta(days=2)},
        {"id": "l6", "username": None, "status": 1, "datetime": CUT + dt.timedelta(days=2)},
        {"id": "l7", "username": "bot", "status": 1, "datetime": CUT - dt.timedelta(days=90)},
    ])
    got = sorted(rows_of(A.dormant_accounts(users, logins).select("id", "last_seen")), key=lambda r: r[0])
    naive = lambda d: d.astimezone(UTC).replace(tzinfo=None)
    assert got == [("a2", naive(CUT)), ("a3", None), ("a4", None), ("a7", None)]
    assert A.dormant_accounts(users, logins).schema["last_seen"].dataType == T.TimestampType()
