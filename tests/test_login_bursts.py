"""Failed login bursts against a brute-force count on rows built here.

The login rows below are made up for the test: a few hand-placed bursts
(on the window edge, across a time-bucket edge, at one instant, with
copies and mixed-case names), rows that must not count, and a seeded
random log with one user holding a third of all failures.
"""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatelens.operators import audit as A
from gatelens.operators.audit_sql import FAILED_LOGIN_BURSTS_SQL
from gatelens.sources.schemas import AUDIT_SCHEMAS
from gatelens.sources.tables import read_table
from tests.conftest import assert_same, rows_of

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 11, 3, 9, 55, 0, tzinfo=UTC)  # 09:55, five minutes before a 600 s bucket edge


def _row(i, user, at, status=0, ip="10.0.0.1"):
    return {"id": f"id-{i}", "username": user, "type": "W", "ip": ip, "city": "LAN",
            "user_agent": "test", "mfa": 0, "reason": "Password incorrect" if status == 0 else "",
            "backend": "password", "status": status, "datetime": at}


def _built_rows():
    s = lambda sec: T0 + dt.timedelta(seconds=sec)
    rows = []
    n = iter(range(10_000))
    # alice: five failures spanning exactly 600 s, across the bucket edge,
    # under two spellings of the name, one of them copied.
    for sec, name in [(0, "alice"), (150, "Alice"), (300, "alice "), (450, "ALICE"), (600, "alice")]:
        rows.append(_row(next(n), name, s(sec)))
    rows.append(dict(rows[1]))
    # bob: four failures, then a fifth 601 s after the first: no burst.
    for sec in [0, 10, 20, 30, 601]:
        rows.append(_row(next(n), "bob", s(sec), ip="10.0.0.2"))
    # carol: six failures at the same instant, plus successes that never count.
    for _ in range(6):
        rows.append(_row(next(n), "carol", s(5000), ip="10.0.0.3"))
    for sec in range(0, 100, 10):
        rows.append(_row(next(n), "carol", s(sec), status=1, ip="10.0.0.3"))
    # failures with no user name or no status are not attributed.
    for sec in range(0, 50, 5):
        rows.append(_row(next(n), None, s(sec), ip="10.0.0.4"))
        rows.append(_row(next(n), "dave", s(sec), status=None, ip="10.0.0.4"))
    return rows


def _random_rows(seed=7, count=3000):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        user = "hot" if rng.random() < 0.34 else f"u{rng.randrange(40)}"
        at = T0 + dt.timedelta(seconds=rng.randrange(0, 6 * 3600), microseconds=rng.choice([0, 1, 999_999]))
        rows.append(_row(i, user, at, status=rng.choice([0, 0, 0, 1]), ip=f"10.1.0.{rng.randrange(8)}"))
    rows += [dict(r) for r in rng.sample(rows, 50)]
    return rows


def _write(tmp_path, rows):
    root = str(tmp_path)
    schema = pa.schema([(f.name, {"StringType()": pa.string(), "IntegerType()": pa.int32(),
                                  "TimestampType()": pa.timestamp("us", tz="UTC")}[str(f.dataType)])
                        for f in AUDIT_SCHEMAS["login_log"].fields])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{root}/login_log.parquet")
    return root


def _brute_force(rows, window, threshold, key):
    seen, failed = set(), []
    for r in rows:
        k = r[key]
        if r["status"] != 0 or k is None or r["id"] in seen:
            continue
        seen.add(r["id"])
        failed.append((k.rstrip(" ").lower() if key == "username" else k, r["datetime"]))
    out = {}
    for k, t in failed:
        n = sum(1 for k2, t2 in failed if k2 == k and t - dt.timedelta(seconds=window) <= t2 <= t)
        o = out.setdefault(k, [0, 0, 0, None, None])
        o[0] += 1
        o[2] = max(o[2], n)
        if n >= threshold:
            o[1] += 1
            o[3] = t if o[3] is None else min(o[3], t)
            o[4] = t if o[4] is None else max(o[4], t)
    res = [(k, *v) for k, v in out.items() if v[1] > 0]
    return sorted(res, key=lambda r: (-r[3], r[4], r[0]))


def _naive(rows):
    return [tuple(x.astimezone(UTC).replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in r)
            for r in rows]


def test_hand_placed_bursts(spark, tmp_path):
    rows = _built_rows()
    root = _write(tmp_path, rows)
    got = rows_of(A.failed_login_bursts(read_table(spark, root, "login_log")))
    assert [(r[0], r[1], r[2], r[3]) for r in got] == [("carol", 6, 6, 6), ("alice", 5, 1, 5)]
    assert got == _naive(_brute_force(rows, 600, 5, "username"))
    assert_same(A.failed_login_bursts(read_table(spark, root, "login_log")), root,
                FAILED_LOGIN_BURSTS_SQL, ordered=True)


@pytest.mark.parametrize("window,threshold,key", [(600, 5, "username"), (900, 4, "username"), (60, 2, "ip")])
def test_random_log_with_a_hot_user(spark, tmp_path, window, threshold, key):
    rows = _random_rows()
    root = _write(tmp_path, rows)
    got = A.failed_login_bursts(read_table(spark, root, "login_log"), window, threshold, key)
    want = _naive(_brute_force(rows, window, threshold, key))
    assert want, "the random log should contain bursts"
    assert rows_of(got) == want


def test_matches_sql_on_random_log(spark, tmp_path):
    root = _write(tmp_path, _random_rows(seed=11))
    assert_same(A.failed_login_bursts(read_table(spark, root, "login_log")), root,
                FAILED_LOGIN_BURSTS_SQL, ordered=True)


EDGE = dt.datetime(2024, 11, 3, 10, 0, 0, tzinfo=UTC)  # a multiple of 60 s and of 600 s


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "A ", "b"]), st.integers(-150, 150), st.sampled_from([0, 0, 1])),
                min_size=1, max_size=40),
       st.sampled_from([(60, 2), (60, 3), (30, 4)]))
def test_random_bursts_near_bucket_edges(spark, tmp_path_factory, events, params):
    """Made-up failures packed around bucket edges, including equal times."""
    window, threshold = params
    rows = [_row(i, u, EDGE + dt.timedelta(seconds=s), status=st_) for i, (u, s, st_) in enumerate(events)]
    root = _write(tmp_path_factory.mktemp("bursts"), rows)
    got = A.failed_login_bursts(read_table(spark, root, "login_log"), window, threshold)
    assert rows_of(got) == _naive(_brute_force(rows, window, threshold, "username"))
