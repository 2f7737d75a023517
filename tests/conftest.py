import datetime as dt
import math
import os
import tempfile

import pytest

from gatelens.session import local_session

AUDIT_AND_FLEET_TABLES = (
    "platforms organizations user_accounts assets login_log session_log command_log "
    "ftp_log tickets inspections host_probes snapshots deployment_organizations disk_captures"
).split()


def data_root(name: str) -> str:
    """Folder of one generated table set (sf0.001, sf0.01, sf0.1 or odd)."""
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gatelens-test-")
    s = local_session(8, 8, extra={
        "spark.checkpoint.dir": scratch,
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_root("odd")


_duck_cache = {}


def duck(root: str):
    """A DuckDB connection with one view per table of `root`."""
    import duckdb

    if root not in _duck_cache:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in AUDIT_AND_FLEET_TABLES:
            p = os.path.join(root, f"{t}.parquet")
            if os.path.exists(p):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
        _duck_cache[root] = con
    return _duck_cache[root]


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm_value(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return round(float(v), 6)
    except ImportError:
        pass
    return v


def rows_of(df):
    return [tuple(norm_value(x) for x in r) for r in df.collect()]


def sql_rows(root, sql):
    return [tuple(norm_value(x) for x in r) for r in duck(root).execute(sql).fetchall()]


def assert_same(df, root, sql, ordered=False):
    got = rows_of(df)
    want = sql_rows(root, sql)
    if not ordered:
        key = lambda r: tuple((x is None, str(x)) for x in r)
        got, want = sorted(got, key=key), sorted(want, key=key)
    assert got == want
