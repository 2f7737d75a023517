"""Audit usage jobs over a folder of audit exports.

Each function reads the exports it needs from `root` (one Parquet dataset
per table) and returns the metric as a DataFrame.  The report date `as_of`
defaults to 2025-01-01.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatelens.operators import audit as A
from gatelens.sources.tables import read_table

AS_OF = A.DEFAULT_AS_OF


def user_count(spark: SparkSession, root: str) -> DataFrame:
    return A.user_count(read_table(spark, root, "user_accounts"))


def asset_count(spark: SparkSession, root: str) -> DataFrame:
    return A.asset_count(read_table(spark, root, "assets"))


def online_session_count(spark: SparkSession, root: str) -> DataFrame:
    return A.online_session_count(read_table(spark, root, "session_log"))


def organization_count(spark: SparkSession, root: str) -> DataFrame:
    return A.organization_count(read_table(spark, root, "organizations"))


def login_users_1m(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return A.login_users(read_table(spark, root, "login_log"), as_of, months=1)


def login_users_3m(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return A.login_users(read_table(spark, root, "login_log"), as_of, months=3)


def approx_login_users_3m(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return A.approx_login_users(read_table(spark, root, "login_log"), as_of, months=3)


def session_count_1m(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return A.session_count(read_table(spark, root, "session_log"), as_of, months=1)


def session_count_3m(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return A.session_count(read_table(spark, root, "session_log"), as_of, months=3)


def upload_count_1m(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return A.upload_count(read_table(spark, root, "ftp_log"), as_of, months=1)


def upload_count_3m(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return A.upload_count(read_table(spark, root, "ftp_log"), as_of, months=3)


def command_count_3m(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return A.command_count(read_table(spark, root, "command_log"), as_of, months=3)


def dangerous_command_count_3m(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return A.command_count(read_table(spark, root, "command_log"), as_of, months=3, risk_level=5)


def max_session_seconds(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return A.max_session_seconds(read_table(spark, root, "session_log"), as_of, months=3)


def avg_session_seconds(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return A.avg_session_seconds(read_table(spark, root, "session_log"), as_of, months=3)


def ticket_count_3m(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return A.ticket_count(read_table(spark, root, "tickets"), as_of, months=3)


def top_platforms(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return A.top_platforms(read_table(spark, root, "assets"), read_table(spark, root, "platforms"), k)


def peak_login_day(spark: SparkSession, root: str) -> DataFrame:
    return A.peak_login_day(read_table(spark, root, "login_log"))


def peak_login_day_3m(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return A.peak_login_day(read_table(spark, root, "login_log"), as_of, months=3)


def peak_session_day(spark: SparkSession, root: str) -> DataFrame:
    return A.peak_session_day(read_table(spark, root, "session_log"))


def peak_session_day_3m(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return A.peak_session_day(read_table(spark, root, "session_log"), as_of, months=3)


def daily_logins(spark: SparkSession, root: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    return A.daily_logins(read_table(spark, root, "login_log"), as_of, days)


def daily_sessions(spark: SparkSession, root: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    return A.daily_sessions(read_table(spark, root, "session_log"), as_of, days)


def top_active_users(spark: SparkSession, root: str, as_of=AS_OF, months: int = 1, k: int = 5) -> DataFrame:
    return A.top_active_users(read_table(spark, root, "login_log"), as_of, months, k)


def top_active_assets(spark: SparkSession, root: str, as_of=AS_OF, months: int = 3, k: int = 5) -> DataFrame:
    return A.top_active_assets(read_table(spark, root, "session_log"), as_of, months, k)


def protocol_distribution(spark: SparkSession, root: str, as_of=AS_OF, months: int = 3) -> DataFrame:
    return A.protocol_distribution(read_table(spark, root, "session_log"), as_of, months)


def failed_login_bursts(spark: SparkSession, root: str) -> DataFrame:
    """User names with 5 or more failed logins within 10 minutes."""
    return A.failed_login_bursts(read_table(spark, root, "login_log"), window_seconds=600, threshold=5)


def dormant_accounts(spark: SparkSession, root: str, as_of=AS_OF, months: int = 1) -> DataFrame:
    """Active personal accounts without a successful login in the last month."""
    return A.dormant_accounts(read_table(spark, root, "user_accounts"), read_table(spark, root, "login_log"),
                              as_of, months)


def new_login_locations(spark: SparkSession, root: str, as_of=AS_OF, months: int = 1) -> DataFrame:
    """Users logging in during the last month from a city they never used before."""
    return A.new_login_locations(read_table(spark, root, "login_log"), as_of, months)


def peak_concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Most sessions open at once on each UTC day, and when."""
    return A.peak_concurrent_sessions(read_table(spark, root, "session_log"))
