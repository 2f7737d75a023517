"""Plain SQL statements (DuckDB dialect) of what the investigation jobs return."""

_ASSET = r"lower(rtrim(regexp_replace({c}, '\([0-9]+(\.[0-9]+){{3}}\)$', ''), ' '))"


def _asset(column: str) -> str:
    return _ASSET.format(c=column)


DANGEROUS_COMMAND_TRACE_SQL = """
WITH c AS (SELECT DISTINCT * FROM command_log WHERE risk_level = 5),
s AS (SELECT DISTINCT id, date_start, remote_addr FROM session_log),
l AS (SELECT DISTINCT id, lower(rtrim(username, ' ')) AS name, datetime, ip, city FROM login_log WHERE status = 1),
t AS (
  SELECT c.*, s.date_start, s.remote_addr, coalesce(s.date_start, to_timestamp(c.timestamp)) AS until
  FROM c LEFT JOIN s ON s.id = c.session
),
ranked AS (
  SELECT t.*, l.id AS login_id, l.datetime AS login_at, l.ip AS login_ip, l.city AS login_city,
         row_number() OVER (PARTITION BY t.id ORDER BY l.datetime DESC NULLS LAST, l.id DESC) AS r
  FROM t LEFT JOIN l ON l.name = lower(rtrim(t.user, ' ')) AND l.datetime <= t.until
)
SELECT id, to_timestamp(timestamp) AS run_at, "user", asset, account, input, session, date_start AS session_start,
       remote_addr, login_id, login_at, login_ip, login_city
FROM ranked WHERE r = 1
"""

AUDIT_TIMELINE_SQL = f"""
WITH e AS (
  SELECT DISTINCT 'login' AS kind, id, datetime AS "at", username AS u, NULL AS asset, NULL AS account, ip AS address,
         type AS action, status = 1 AS success FROM login_log
  UNION ALL
  SELECT DISTINCT 'session', id, date_start, "user", {_asset('asset')}, account, remote_addr, protocol, is_success
  FROM session_log
  UNION ALL
  SELECT DISTINCT 'command', id, to_timestamp(timestamp), "user", {_asset('asset')}, account, NULL, input, NULL
  FROM command_log
  UNION ALL
  SELECT DISTINCT 'transfer', id, date_start, "user", {_asset('asset')}, account, remote_addr, operate, is_success
  FROM ftp_log
  UNION ALL
  SELECT DISTINCT 'ticket', id, date_created, applicant, NULL, NULL, NULL, type, NULL FROM tickets
)
SELECT kind, id, "at", CAST("at" AT TIME ZONE 'UTC' AS DATE) AS day, lower(rtrim(u, ' ')) AS "user", asset, account,
       address, action, success FROM e
"""

ACCESS_REVIEW_SQL = f"""
WITH e AS (
  SELECT 'session' AS kind, id, "user" AS u, asset, account, date_start AS "at", false AS danger, false AS upload
  FROM session_log
  UNION ALL
  SELECT 'command', id, "user", asset, account, to_timestamp(timestamp), risk_level = 5, false FROM command_log
  UNION ALL
  SELECT 'transfer', id, "user", asset, account, date_start, false, lower(rtrim(operate, ' ')) = 'upload' FROM ftp_log
),
used AS (
  SELECT lower(rtrim(u, ' ')) AS u, {_asset('asset')} AS asset, list_sort(list(DISTINCT account)) AS accounts,
         count(DISTINCT id) FILTER (WHERE kind = 'session') AS sessions,
         count(DISTINCT id) FILTER (WHERE kind = 'command') AS commands,
         count(DISTINCT id) FILTER (WHERE danger) AS dangerous_commands,
         count(DISTINCT id) FILTER (WHERE upload) AS uploads, max("at") AS last_access
  FROM e WHERE "at" > TIMESTAMPTZ '2024-10-01 00:00:00+00' GROUP BY 1, 2
),
people AS (SELECT lower(rtrim(username, ' ')) AS u, bool_or(is_active) AS active FROM user_accounts GROUP BY 1),
machines AS (SELECT {_asset('name')} AS asset, bool_or(is_active) AS active FROM assets GROUP BY 1)
SELECT used.u AS "user", used.asset, accounts, sessions, commands, dangerous_commands, uploads, last_access,
       people.active AS user_active, machines.active AS asset_active
FROM used LEFT JOIN people USING (u) LEFT JOIN machines ON machines.asset = used.asset
"""

UNUSUAL_COMMAND_SEQUENCES_SQL = r"""
WITH c AS (
  SELECT DISTINCT id, session, "user", timestamp, regexp_extract(input, '^[ \t\r\n]*([^ \t\r\n]+)', 1) AS word
  FROM command_log
),
s AS (
  SELECT *, lag(word) OVER o AS previous, first_value("user") OVER o AS first_user
  FROM c WHERE word <> '' WINDOW o AS (PARTITION BY session ORDER BY timestamp, id)
),
p AS (
  SELECT *, CAST(count(*) OVER (PARTITION BY previous, word) AS DOUBLE) / count(*) OVER (PARTITION BY previous) AS share
  FROM s WHERE previous IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY session ORDER BY share, timestamp, id) AS r FROM p)
SELECT session, any_value(first_user) AS "user", count(*) AS steps, avg(abs(ln(share))) AS score,
       any_value(previous) FILTER (WHERE r = 1) AS rarest_from, any_value(word) FILTER (WHERE r = 1) AS rarest_to,
       to_timestamp(any_value(timestamp) FILTER (WHERE r = 1)) AS rarest_at
FROM r GROUP BY session
"""
