"""Plain SQL statements of the whole-report jobs at the default report date
(2025-01-01), in DuckDB's dialect over views named like the exports.  They
are assembled from the single-metric statements, which is exactly the rule
the fused jobs must keep: the summary equals its parts."""

from gatelens.operators import audit_sql as Q


def _scalar(sql: str) -> str:
    return f"({sql.strip()})"


def _peak_text(sql: str) -> str:
    return f"coalesce((SELECT display FROM ({sql.strip()})), '0')"


AUDIT_SUMMARY_SQL = f"""
SELECT
  {_scalar(Q.USER_COUNT_SQL)} AS user_count,
  {_scalar(Q.ASSET_COUNT_SQL)} AS asset_count,
  {_scalar(Q.ONLINE_SESSION_COUNT_SQL)} AS online_session,
  {_scalar(Q.ORGANIZATION_COUNT_SQL)} AS organization_count,
  {_scalar(Q.LOGIN_USERS_1M_SQL)} AS last_1_month_login_count,
  {_scalar(Q.LOGIN_USERS_3M_SQL)} AS last_3_month_login_count,
  {_scalar(Q.SESSION_COUNT_1M_SQL)} AS last_1_month_connect_asset_count,
  {_scalar(Q.SESSION_COUNT_3M_SQL)} AS last_3_month_connect_asset_count,
  {_scalar(Q.UPLOAD_COUNT_1M_SQL)} AS last_1_month_upload_count,
  {_scalar(Q.UPLOAD_COUNT_3M_SQL)} AS last_3_month_upload_count,
  {_scalar(Q.COMMAND_COUNT_3M_SQL)} AS last_3_month_command_count,
  {_scalar(Q.DANGEROUS_COMMAND_COUNT_3M_SQL)} AS last_3_month_danger_command_count,
  {_scalar(Q.MAX_SESSION_SECONDS_SQL)} AS last_3_month_max_session_duration,
  {_scalar(Q.AVG_SESSION_SECONDS_SQL)} AS last_3_month_avg_session_duration,
  coalesce((SELECT string_agg(name || '类型: ' || CAST(n AS VARCHAR) || '个', '，' ORDER BY rank)
            FROM ({Q.TOP_PLATFORMS_SQL.strip()})), '') AS asset_count_display,
  {_peak_text(Q.PEAK_LOGIN_DAY_SQL)} AS max_login_count,
  {_peak_text(Q.PEAK_LOGIN_DAY_3M_SQL)} AS last_3_month_max_login_count,
  {_peak_text(Q.PEAK_SESSION_DAY_SQL)} AS max_connect_asset_count,
  {_peak_text(Q.PEAK_SESSION_DAY_3M_SQL)} AS last_3_month_max_connect_asset_count
"""

AUDIT_CHARTS_SQL = f"""
SELECT
  coalesce((SELECT list(strftime(day, '%Y-%m-%d') ORDER BY day) FROM ({Q.DAILY_LOGINS_SQL.strip()})), []) AS login_days,
  coalesce((SELECT list(n ORDER BY day) FROM ({Q.DAILY_LOGINS_SQL.strip()})), []) AS login_counts,
  coalesce((SELECT list(strftime(day, '%Y-%m-%d') ORDER BY day) FROM ({Q.DAILY_SESSIONS_SQL.strip()})), []) AS session_days,
  coalesce((SELECT list(n ORDER BY day) FROM ({Q.DAILY_SESSIONS_SQL.strip()})), []) AS session_counts,
  coalesce((SELECT list(username ORDER BY rank) FROM ({Q.TOP_ACTIVE_USERS_SQL.strip()})), []) AS user_names,
  coalesce((SELECT list(n ORDER BY rank) FROM ({Q.TOP_ACTIVE_USERS_SQL.strip()})), []) AS user_counts,
  coalesce((SELECT list(asset ORDER BY rank) FROM ({Q.TOP_ACTIVE_ASSETS_SQL.strip()})), []) AS asset_names,
  coalesce((SELECT list(n ORDER BY rank) FROM ({Q.TOP_ACTIVE_ASSETS_SQL.strip()})), []) AS asset_counts,
  coalesce((SELECT list({{'name': name, 'value': value}} ORDER BY value DESC, name ASC NULLS LAST)
            FROM ({Q.PROTOCOL_DISTRIBUTION_SQL.strip()})), []) AS protocols
"""

SUMMARY_TREND_SQL = """
WITH months AS (
  SELECT CAST(x AS DATE) AS as_of,
         timezone('UTC', CAST(CAST(x AS DATE) - INTERVAL 1 MONTH AS TIMESTAMP)) AS cut
  FROM generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) t(x)
)
SELECT as_of,
  (SELECT CAST(count(DISTINCT lower(rtrim(username))) AS BIGINT) FROM login_log
    WHERE status = 1 AND datetime > cut) AS login_users,
  (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM session_log WHERE date_start > cut) AS sessions,
  (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM ftp_log
    WHERE lower(rtrim(operate)) = 'upload' AND date_start > cut) AS uploads
FROM months ORDER BY as_of
"""
