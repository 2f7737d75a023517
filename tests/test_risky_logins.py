"""Logins that a dangerous command follows, from streams in any split."""

import datetime as dt
import os

import pytest

from gatelens.sources.schemas import AUDIT_SCHEMAS
from gatelens.streaming.risky_logins import streaming_risky_logins
from gatelens.streaming.streams_sql import STREAMING_RISKY_LOGINS_SQL
from tests.conftest import assert_same, rows_of

START = dt.datetime(2024, 11, 5, 10, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_alerts_match_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same(streaming_risky_logins(spark, root), root, STREAMING_RISKY_LOGINS_SQL)


def add_file(spark, folder, name, rows):
    schema = AUDIT_SCHEMAS[name]
    path = f"{folder}/{name}.parquet"
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).coalesce(1).write.mode("append").parquet(path)


def login(number, minute, user="Ann ", status=1):
    return {"id": f"l{number}", "username": user, "status": status, "datetime": START + dt.timedelta(minutes=minute), "ip": "i", "city": "c"}


def command(number, minute, user="ann", level=5):
    return {"id": f"c{number}", "user": user, "risk_level": level, "timestamp": int(START.timestamp()) + 60 * minute}


def test_late_rows_restarts_and_splits(spark, tmp_path):
    """Made-up rows that arrive in several files, some of them days late."""
    exports, homes = str(tmp_path / "exports"), [str(tmp_path / "a"), str(tmp_path / "b")]
    run = lambda home, **how: sorted(rows_of(streaming_risky_logins(spark, exports, home, **how)))
    add_file(spark, exports, "login_log", [login(1, 0), login(2, 20), login(3, 0, "bob"), login(4, 0, None), login(5, 0, status=0)])
    add_file(spark, exports, "command_log", [command(1, 30), command(2, 31), command(3, 0, "bob", 6), command(1, 30)])
    first = run(homes[0])
    assert [(r[0], r[5]) for r in first] == [("l1", 1), ("l2", 2)]
    # Four days later, rows of the first day arrive, one of them again.
    add_file(spark, exports, "login_log", [login(6, 5760), login(7, 25)])
    add_file(spark, exports, "command_log", [command(4, 5761), command(5, 0), command(2, 31), command(6, 1, "bob")])
    want = [("l1", 2, 0), ("l2", 2, 30), ("l3", 1, 1), ("l6", 1, 5761), ("l7", 2, 30)]
    minutes = lambda t: (t - START.replace(tzinfo=None)).total_seconds() / 60
    restarted, at_once = run(homes[0]), run(homes[1], files_per_batch=1)
    assert [(r[0], r[5], minutes(r[6])) for r in restarted] == want
    assert at_once == restarted == run(homes[0])
    assert os.path.isdir(f"{homes[0]}/matches")
