"""Peak concurrent sessions against a brute-force count on sessions built
here (made up for the test), including zero-length sessions, an end before
its start, ends at exactly another start, unfinished sessions spanning
days, copies and simultaneous starts, plus a seeded random log."""

import datetime as dt
import random

from gatelens.operators import audit as A
from gatelens.sources.schemas import AUDIT_SCHEMAS
from tests.conftest import rows_of

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 11, 3, 22, 30, tzinfo=UTC)


def _frame(spark, sessions):
    schema = AUDIT_SCHEMAS["session_log"]
    rows = [{"id": i, "user": "u", "asset": "a", "date_start": s, "date_end": e} for i, s, e in sessions]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _brute_force(sessions):
    seen, s = set(), []
    for i, st, en in sessions:
        if i in seen:
            continue
        seen.add(i)
        s.append((st, None if en is None else max(en, st)))
    best = {}
    for t in sorted({st for st, _ in s}):
        n = sum(1 for st, en in s if st <= t and (en is None or en > t))
        day = t.astimezone(UTC).date()
        if day not in best or n > best[day][0]:
            best[day] = (n, t)
    return sorted((d, n, t.astimezone(UTC).replace(tzinfo=None)) for d, (n, t) in best.items())


def _m(minutes):
    return T0 + dt.timedelta(minutes=minutes)


HAND = [
    ("a", _m(0), _m(90)),          # crosses midnight and two hour edges
    ("b", _m(10), None),           # never ends
    ("c", _m(20), _m(20)),         # zero length: never open
    ("d", _m(40), _m(30)),         # ends before it starts: zero length
    ("e", _m(45), _m(60)),
    ("f", _m(60), _m(70)),         # starts as e ends: e is gone
    ("g", _m(60), _m(61)),         # simultaneous start
    ("g", _m(60), _m(61)),         # copy
    ("h", _m(95), _m(200)),
]


def test_hand_built_sessions(spark):
    got = rows_of(A.peak_concurrent_sessions(_frame(spark, HAND)).orderBy("day"))
    assert got == _brute_force(HAND)
    # 3 Nov 23:30: e has just ended, f and g start: a, b, f, g.  4 Nov 00:05:
    # a ended at midnight, so b and h.
    assert [(r[0].isoformat(), r[1], r[2].strftime("%H:%M")) for r in got] == [
        ("2024-11-03", 4, "23:30"), ("2024-11-04", 2, "00:05")]


def test_random_sessions(spark):
    rng = random.Random(5)
    sessions = []
    for i in range(600):
        st = T0 + dt.timedelta(seconds=rng.randrange(0, 3 * 86400))
        en = None if rng.random() < 0.05 else st + dt.timedelta(seconds=rng.choice([0, 1, 60, 3600, rng.randrange(0, 20000)]))
        sessions.append((f"s{i}", st, en))
    sessions += rng.sample(sessions, 30)
    got = rows_of(A.peak_concurrent_sessions(_frame(spark, sessions)).orderBy("day"))
    assert got == _brute_force(sessions)
