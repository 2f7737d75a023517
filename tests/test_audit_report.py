"""Whole-report audit jobs: fused summary, per-organization summary, charts
and the monthly trend."""

import pytest
from pyspark.sql import functions as F

from gatelens.functions.text import norm_key
from gatelens.operators import summary as S
from gatelens.operators import summary_sql as Q
from gatelens.plans import summary_jobs as J
from gatelens.sources.tables import Tables
from tests.conftest import assert_same, rows_of


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_summary_equals_its_parts(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same(J.audit_summary(spark, root), root, Q.AUDIT_SUMMARY_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_charts_match_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same(J.audit_charts(spark, root), root, Q.AUDIT_CHARTS_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_trend_matches_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same(J.summary_trend(spark, root), root, Q.SUMMARY_TREND_SQL, ordered=True)


def test_summary_on_empty_tables(spark, odd):
    t = Tables(spark, odd)
    none = F.lit(False)
    row = S.audit_summary(*(getattr(t, n).where(none) for n in (
        "user_accounts", "organizations", "platforms", "assets", "login_log",
        "session_log", "ftp_log", "command_log"))).first().asDict()
    assert row["user_count"] == 0 and row["last_3_month_command_count"] == 0
    assert row["last_3_month_max_session_duration"] is None
    assert row["last_3_month_avg_session_duration"] is None
    assert row["max_login_count"] == "0" and row["last_3_month_max_connect_asset_count"] == "0"
    assert row["asset_count_display"] == ""


def test_by_org_equals_summary_of_each_org(spark, odd):
    """Brute force: filter every table to one organization and run the
    single-deployment summary on it; the grouped job must agree."""
    t = Tables(spark, odd)
    by_org = {r.org_id: r.asDict() for r in J.audit_summary_by_org(spark, odd).collect()}
    org_ids = [r.id for r in t.organizations.collect()]
    assert sorted(by_org) == sorted(org_ids)
    accounts = (t.user_accounts.groupBy(norm_key("username").alias("u"))
                .agg(F.min("org_id").alias("org_of")))

    def via_user(df, col):
        return (df.join(accounts, norm_key(col) == F.col("u"), "inner")
                .drop("u"))

    for org in org_ids[:3]:
        one = F.col("org_id") == org
        logins = via_user(t.login_log, "username").where(F.col("org_of") == org)
        ftp = via_user(t.ftp_log, "user").where(F.col("org_of") == org)
        want = S.audit_summary(t.user_accounts.where(one), t.organizations.where(F.col("id") == org),
                               t.platforms, t.assets.where(one), logins, t.session_log.where(one),
                               ftp, t.command_log.where(one)).first().asDict()
        got = by_org[org]
        for k in S.BY_ORG_COLUMNS[1:]:
            assert got[k] == want[k], (org, k)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_charts_by_org_equal_charts_of_each_org(spark, request, tables):
    t = Tables(spark, request.getfixturevalue(tables))
    found = {r.org_id: r.asDict(recursive=True) for r in
             S.audit_charts_by_org(t.organizations, t.user_accounts, t.login_log, t.session_log).collect()}
    org_ids = sorted({r.id for r in t.organizations.collect() if r.id is not None})
    assert sorted(found) == org_ids
    for org in org_ids[:3]:
        names = t.user_accounts.where(F.col("org_id") == org).select(norm_key("username").alias("name"))
        logins = t.login_log.join(names, norm_key("username") == F.col("name"), "left_semi")
        want = S.audit_charts(logins, t.session_log.where(F.col("org_id") == org)).first().asDict(recursive=True)
        assert found[org] == {"org_id": org, **want}


def test_charts_by_org_without_activity(spark, odd):
    t = Tables(spark, odd)
    none = F.lit(False)
    rows = S.audit_charts_by_org(t.organizations, t.user_accounts, t.login_log.where(none),
                                 t.session_log.where(none)).collect()
    assert rows and all(value == [] for r in rows for value in r[1:])


def test_one_month_metrics_never_exceed_three_months(spark, sf001):
    r = J.audit_summary(spark, sf001).first()
    assert r.last_1_month_login_count <= r.last_3_month_login_count
    assert r.last_1_month_connect_asset_count <= r.last_3_month_connect_asset_count
    assert r.last_1_month_upload_count <= r.last_3_month_upload_count


def test_trend_last_row_is_the_one_month_summary(spark, sf001):
    last = rows_of(J.summary_trend(spark, sf001))[-1]
    s = J.audit_summary(spark, sf001).first()
    assert last[1:] == (s.last_1_month_login_count, s.last_1_month_connect_asset_count,
                        s.last_1_month_upload_count)
