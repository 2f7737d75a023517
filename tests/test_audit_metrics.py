"""Audit metrics against plain SQL statements of the same rules."""

import pytest

from gatelens.operators import audit_sql as Q
from gatelens.plans import audit_jobs as J
from tests.conftest import assert_same

CASES = [
    ("user_count", Q.USER_COUNT_SQL, False),
    ("asset_count", Q.ASSET_COUNT_SQL, False),
    ("organization_count", Q.ORGANIZATION_COUNT_SQL, False),
    ("online_session_count", Q.ONLINE_SESSION_COUNT_SQL, False),
    ("login_users_1m", Q.LOGIN_USERS_1M_SQL, False),
    ("login_users_3m", Q.LOGIN_USERS_3M_SQL, False),
    ("session_count_1m", Q.SESSION_COUNT_1M_SQL, False),
    ("session_count_3m", Q.SESSION_COUNT_3M_SQL, False),
    ("upload_count_1m", Q.UPLOAD_COUNT_1M_SQL, False),
    ("upload_count_3m", Q.UPLOAD_COUNT_3M_SQL, False),
    ("command_count_3m", Q.COMMAND_COUNT_3M_SQL, False),
    ("dangerous_command_count_3m", Q.DANGEROUS_COMMAND_COUNT_3M_SQL, False),
    ("ticket_count_3m", Q.TICKET_COUNT_3M_SQL, False),
    ("max_session_seconds", Q.MAX_SESSION_SECONDS_SQL, False),
    ("avg_session_seconds", Q.AVG_SESSION_SECONDS_SQL, False),
    ("top_platforms", Q.TOP_PLATFORMS_SQL, True),
    ("peak_login_day", Q.PEAK_LOGIN_DAY_SQL, False),
    ("peak_login_day_3m", Q.PEAK_LOGIN_DAY_3M_SQL, False),
    ("peak_session_day", Q.PEAK_SESSION_DAY_SQL, False),
    ("peak_session_day_3m", Q.PEAK_SESSION_DAY_3M_SQL, False),
    ("daily_logins", Q.DAILY_LOGINS_SQL, True),
    ("daily_sessions", Q.DAILY_SESSIONS_SQL, True),
    ("top_active_users", Q.TOP_ACTIVE_USERS_SQL, True),
    ("top_active_assets", Q.TOP_ACTIVE_ASSETS_SQL, True),
    ("protocol_distribution", Q.PROTOCOL_DISTRIBUTION_SQL, True),
    ("failed_login_bursts", Q.FAILED_LOGIN_BURSTS_SQL, True),
    ("dormant_accounts", Q.DORMANT_ACCOUNTS_SQL, False),
    ("new_login_locations", Q.NEW_LOGIN_LOCATIONS_SQL, False),
    ("peak_concurrent_sessions", Q.PEAK_CONCURRENT_SESSIONS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_metric_matches_sql(spark, request, tables, name, sql, ordered):
    root = request.getfixturevalue(tables)
    assert_same(getattr(J, name)(spark, root), root, sql, ordered)


def test_approx_login_users_within_two_percent(spark, sf001):
    exact = J.login_users_3m(spark, sf001).first().n
    approx = J.approx_login_users_3m(spark, sf001).first().n
    assert abs(approx - exact) <= 0.02 * exact


def test_one_month_never_exceeds_three_months(spark, odd):
    assert J.login_users_1m(spark, odd).first().n <= J.login_users_3m(spark, odd).first().n
    assert J.session_count_1m(spark, odd).first().n <= J.session_count_3m(spark, odd).first().n
    assert J.upload_count_1m(spark, odd).first().n <= J.upload_count_3m(spark, odd).first().n


def test_approx_login_users_within_two_percent_past_exact_mode(spark):
    """200,000 made-up user names, each logging in twice under two
    spellings, are far beyond the sketch's exact list mode."""
    from pyspark.sql import functions as F

    from gatelens.operators import audit as A

    ids = spark.range(0, 400_000, numPartitions=8)
    logins = ids.select(
        F.when(F.col("id") % 2 == 0, F.concat(F.lit("User"), (F.col("id") / 2).cast("long").cast("string")))
        .otherwise(F.concat(F.lit("user"), ((F.col("id") - 1) / 2).cast("long").cast("string"), F.lit("  ")))
        .alias("username"),
        F.lit(1).alias("status"),
        F.lit("2024-12-15 10:00:00").cast("timestamp").alias("datetime"))
    n = A.approx_login_users(logins).first().n
    assert abs(n - 200_000) <= 0.02 * 200_000
