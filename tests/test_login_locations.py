"""New login locations on logins built here (made up for the test): history
exactly at the cutoff, a brand-new user, failures, missing cities, copies
and user names that differ only in case and trailing blanks."""

import datetime as dt

from gatelens.operators import audit as A
from gatelens.sources.schemas import AUDIT_SCHEMAS
from tests.conftest import rows_of

UTC = dt.timezone.utc
CUT = dt.datetime(2024, 12, 1, tzinfo=UTC)  # M(1) for as_of 2025-01-01


def _logins(spark, rows):
    schema = AUDIT_SCHEMAS["login_log"]
    full = [{"id": i, "username": u, "city": c, "ip": ip, "status": st, "datetime": t}
            for i, u, c, ip, st, t in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in full], schema)


def _day(n):
    return CUT + dt.timedelta(days=n)


ROWS = [
    # ann: history in LAN (at the cutoff itself) and Riverton; new: Lakeside twice (one copy), Unknown once.
    ("1", "ann", "LAN", "10.0.0.1", 1, CUT),
    ("2", "Ann ", "Riverton", "10.0.0.2", 1, _day(-30)),
    ("3", "ANN", "Lakeside", "10.0.0.3", 1, _day(2)),
    ("3", "ANN", "Lakeside", "10.0.0.3", 1, _day(2)),
    ("4", "ann", "Lakeside", "10.0.0.4", 1, _day(5)),
    ("5", "ann", "Unknown", "10.0.0.1", 1, _day(7)),
    ("6", "ann", "LAN", "10.0.0.1", 1, _day(8)),
    # failed and unknown-status logins from a new city never count.
    ("7", "ann", "Northgate", "10.0.0.9", 0, _day(3)),
    ("8", "ann", "Northgate", "10.0.0.9", None, _day(3)),
    # a missing city is not judged.
    ("9", "ann", None, "10.0.0.8", 1, _day(4)),
    # ben started after the cutoff: no history, not judged.
    ("10", "ben", "LAN", "10.0.1.1", 1, _day(1)),
    ("11", "ben", "Lakeside", "10.0.1.2", 1, _day(2)),
    # cat: old city only, nothing new.
    ("12", "cat", "LAN", "10.0.2.1", 1, _day(-3)),
    ("13", "cat", "LAN", "10.0.2.1", 1, _day(3)),
    # no user name: not judged.
    ("14", None, "Lakeside", "10.0.3.1", 1, _day(-3)),
    ("15", None, "Riverton", "10.0.3.1", 1, _day(3)),
]


def test_new_cities(spark):
    got = sorted(rows_of(A.new_login_locations(_logins(spark, ROWS))))
    naive = lambda d: d.astimezone(UTC).replace(tzinfo=None)
    assert got == [("ann", "Lakeside", naive(_day(2)), 2, 4, 2), ("ann", "Unknown", naive(_day(7)), 1, 4, 2)]


def test_new_addresses(spark):
    """By address the row without a city is judged too (its address is new)."""
    got = sorted(rows_of(A.new_login_locations(_logins(spark, ROWS), location="ip")))
    naive = lambda d: d.astimezone(UTC).replace(tzinfo=None)
    assert got == [("ann", "10.0.0.3", naive(_day(2)), 1, 5, 2), ("ann", "10.0.0.4", naive(_day(5)), 1, 5, 2),
                   ("ann", "10.0.0.8", naive(_day(4)), 1, 5, 2)]
