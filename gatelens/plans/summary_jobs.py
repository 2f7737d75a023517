"""Whole-report audit jobs: fused summary, per-organization summary, chart
arrays and the monthly trend, each over a folder of audit exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatelens.operators import summary as S
from gatelens.operators.audit import DEFAULT_AS_OF
from gatelens.sources.tables import Tables


def audit_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return S.audit_summary(t.user_accounts, t.organizations, t.platforms, t.assets, t.login_log,
                           t.session_log, t.ftp_log, t.command_log, as_of)


def audit_summary_by_org(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return S.audit_summary_by_org(t.organizations, t.user_accounts, t.assets, t.login_log,
                                  t.session_log, t.ftp_log, t.command_log, as_of)


def audit_charts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return S.audit_charts(t.login_log, t.session_log, as_of)


def audit_charts_by_org(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return S.audit_charts_by_org(t.organizations, t.user_accounts, t.login_log, t.session_log, as_of)


def summary_trend(spark: SparkSession, root: str, first="2024-08-01", last="2025-01-01") -> DataFrame:
    t = Tables(spark, root)
    return S.summary_trend(t.login_log, t.session_log, t.ftp_log, first, last)
