"""Plain SQL statements of the audit metrics at the default report date.

They state, in DuckDB's dialect over views named like the exports, what the
Spark jobs in `gatelens.operators.audit` return for ``as_of = 2025-01-01``
(M(1) = 2024-12-01, M(3) = 2024-10-01 = epoch 1727740800, D(6) = 2024-12-26).
Tests run them next to the jobs and compare results.
"""

USER_COUNT_SQL = """
SELECT CAST(count(*) FILTER (WHERE is_service_account = 0) AS BIGINT) AS n FROM user_accounts
"""

ASSET_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM assets"

ORGANIZATION_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM organizations"

ONLINE_SESSION_COUNT_SQL = """
SELECT CAST(count(DISTINCT id) AS BIGINT) AS n FROM session_log WHERE is_finished = 0
"""

LOGIN_USERS_1M_SQL = """
SELECT CAST(count(DISTINCT lower(rtrim(username))) AS BIGINT) AS n FROM login_log
WHERE status = 1 AND datetime > TIMESTAMPTZ '2024-12-01 00:00:00+00'
"""

LOGIN_USERS_3M_SQL = """
SELECT CAST(count(DISTINCT lower(rtrim(username))) AS BIGINT) AS n FROM login_log
WHERE status = 1 AND datetime > TIMESTAMPTZ '2024-10-01 00:00:00+00'
"""

SESSION_COUNT_1M_SQL = """
SELECT CAST(count(DISTINCT id) AS BIGINT) AS n FROM session_log
WHERE date_start > TIMESTAMPTZ '2024-12-01 00:00:00+00'
"""

SESSION_COUNT_3M_SQL = """
SELECT CAST(count(DISTINCT id) AS BIGINT) AS n FROM session_log
WHERE date_start > TIMESTAMPTZ '2024-10-01 00:00:00+00'
"""

UPLOAD_COUNT_1M_SQL = """
SELECT CAST(count(DISTINCT id) AS BIGINT) AS n FROM ftp_log
WHERE lower(rtrim(operate)) = 'upload' AND date_start > TIMESTAMPTZ '2024-12-01 00:00:00+00'
"""

UPLOAD_COUNT_3M_SQL = """
SELECT CAST(count(DISTINCT id) AS BIGINT) AS n FROM ftp_log
WHERE lower(rtrim(operate)) = 'upload' AND date_start > TIMESTAMPTZ '2024-10-01 00:00:00+00'
"""

COMMAND_COUNT_3M_SQL = """
SELECT CAST(count(DISTINCT id) AS BIGINT) AS n FROM command_log WHERE "timestamp" > 1727740800
"""

DANGEROUS_COMMAND_COUNT_3M_SQL = """
SELECT CAST(count(DISTINCT id) AS BIGINT) AS n FROM command_log
WHERE "timestamp" > 1727740800 AND risk_level = 5
"""

TICKET_COUNT_3M_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n FROM tickets
WHERE date_created > TIMESTAMPTZ '2024-10-01 00:00:00+00'
"""

_FINISHED_3M = """
SELECT DISTINCT id,
       CAST(trunc((epoch_us(date_end) - epoch_us(date_start)) / 1000000.0) AS BIGINT) AS seconds
FROM session_log
WHERE date_start > TIMESTAMPTZ '2024-10-01 00:00:00+00' AND date_end IS NOT NULL
"""

MAX_SESSION_SECONDS_SQL = f"SELECT max(seconds) AS seconds FROM ({_FINISHED_3M})"

AVG_SESSION_SECONDS_SQL = f"""
SELECT CAST(CASE WHEN count(*) = 0 THEN NULL
            ELSE sign(sum(seconds)) * floor((2 * abs(sum(seconds)) + count(*)) / (2 * count(*))) END
       AS BIGINT) AS seconds
FROM ({_FINISHED_3M})
"""

TOP_PLATFORMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, name ASC NULLS LAST) AS INTEGER) AS rank, name, n
FROM (SELECT lower(rtrim(p.name)) AS name, CAST(count(*) AS BIGINT) AS n
      FROM assets a JOIN platforms p ON a.platform_id = p.id GROUP BY 1)
QUALIFY rank <= 3
ORDER BY rank
"""


def _peak(table: str, ts: str, where: str) -> str:
    return f"""
SELECT day, n, CAST(n AS VARCHAR) || '(' || strftime(day, '%Y-%m-%d') || ')' AS display
FROM (SELECT CAST(timezone('UTC', {ts}) AS DATE) AS day, CAST(count(DISTINCT id) AS BIGINT) AS n
      FROM {table} WHERE {where} GROUP BY 1)
ORDER BY n DESC, day ASC LIMIT 1
"""


PEAK_LOGIN_DAY_SQL = _peak("login_log", "datetime", "status = 1")
PEAK_LOGIN_DAY_3M_SQL = _peak(
    "login_log", "datetime", "status = 1 AND datetime > TIMESTAMPTZ '2024-10-01 00:00:00+00'")
PEAK_SESSION_DAY_SQL = _peak("session_log", "date_start", "true")
PEAK_SESSION_DAY_3M_SQL = _peak(
    "session_log", "date_start", "date_start > TIMESTAMPTZ '2024-10-01 00:00:00+00'")

DAILY_LOGINS_SQL = """
SELECT CAST(timezone('UTC', datetime) AS DATE) AS day, CAST(count(DISTINCT id) AS BIGINT) AS n
FROM login_log WHERE status = 1 AND datetime >= TIMESTAMPTZ '2024-12-26 00:00:00+00'
GROUP BY 1 ORDER BY 1
"""

DAILY_SESSIONS_SQL = """
SELECT CAST(timezone('UTC', date_start) AS DATE) AS day, CAST(count(DISTINCT id) AS BIGINT) AS n
FROM session_log WHERE date_start >= TIMESTAMPTZ '2024-12-26 00:00:00+00'
GROUP BY 1 ORDER BY 1
"""

TOP_ACTIVE_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, username ASC NULLS LAST) AS INTEGER) AS rank, username, n
FROM (SELECT lower(rtrim(username)) AS username, CAST(count(DISTINCT id) AS BIGINT) AS n
      FROM login_log WHERE status = 1 AND datetime >= TIMESTAMPTZ '2024-12-01 00:00:00+00' GROUP BY 1)
QUALIFY rank <= 5
ORDER BY rank
"""

TOP_ACTIVE_ASSETS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, asset ASC NULLS LAST) AS INTEGER) AS rank, asset, n
FROM (SELECT lower(rtrim(asset)) AS asset, CAST(count(DISTINCT id) AS BIGINT) AS n
      FROM session_log WHERE date_start >= TIMESTAMPTZ '2024-10-01 00:00:00+00' GROUP BY 1)
QUALIFY rank <= 5
ORDER BY rank
"""

PROTOCOL_DISTRIBUTION_SQL = """
SELECT lower(rtrim(protocol)) AS name, CAST(count(DISTINCT id) AS BIGINT) AS value
FROM session_log WHERE date_start >= TIMESTAMPTZ '2024-10-01 00:00:00+00'
GROUP BY 1 ORDER BY value DESC, name ASC NULLS LAST
"""

# Failed logins per user name within 600 seconds, alerting at 5, stated by
# pairing every failed login with the earlier ones of the same user.
FAILED_LOGIN_BURSTS_SQL = """
WITH failed AS (
  SELECT DISTINCT ON (id) id, lower(rtrim(username)) AS username, datetime
  FROM login_log WHERE status = 0 AND datetime IS NOT NULL AND username IS NOT NULL),
counted AS (
  SELECT a.id, a.username, a.datetime, count(*) AS n
  FROM failed a JOIN failed b ON a.username = b.username
   AND b.datetime BETWEEN a.datetime - INTERVAL 600 SECOND AND a.datetime
  GROUP BY a.id, a.username, a.datetime)
SELECT username,
       CAST(count(*) AS BIGINT) AS failed_logins,
       CAST(count(*) FILTER (WHERE n >= 5) AS BIGINT) AS burst_logins,
       CAST(max(n) AS BIGINT) AS peak_in_window,
       min(datetime) FILTER (WHERE n >= 5) AS first_burst_at,
       max(datetime) FILTER (WHERE n >= 5) AS last_burst_at
FROM counted GROUP BY username HAVING count(*) FILTER (WHERE n >= 5) > 0
ORDER BY peak_in_window DESC, first_burst_at, username
"""

DORMANT_ACCOUNTS_SQL = """
WITH seen AS (
  SELECT lower(rtrim(username)) AS u, max(datetime) AS last_seen
  FROM login_log WHERE status = 1 AND username IS NOT NULL GROUP BY 1)
SELECT a.id, a.username, a.org_id, a.source, a.date_joined, s.last_seen
FROM user_accounts a LEFT JOIN seen s ON lower(rtrim(a.username)) = s.u
WHERE a.is_active AND a.is_service_account = 0
  AND (s.last_seen IS NULL OR s.last_seen <= TIMESTAMPTZ '2024-12-01 00:00:00+00')
"""

NEW_LOGIN_LOCATIONS_SQL = """
WITH ok AS (
  SELECT DISTINCT ON (id) id, lower(rtrim(username)) AS username, city, datetime
  FROM login_log WHERE status = 1 AND username IS NOT NULL AND city IS NOT NULL),
pairs AS (
  SELECT username, city, min(datetime) AS first_seen,
         CAST(count(*) FILTER (WHERE datetime > TIMESTAMPTZ '2024-12-01 00:00:00+00') AS BIGINT) AS logins
  FROM ok GROUP BY 1, 2)
SELECT p.username, p.city, p.first_seen, p.logins, h.recent_logins, h.known_locations
FROM pairs p JOIN (
  SELECT username, CAST(sum(logins) AS BIGINT) AS recent_logins,
         CAST(count(*) FILTER (WHERE first_seen <= TIMESTAMPTZ '2024-12-01 00:00:00+00') AS BIGINT) AS known_locations
  FROM pairs GROUP BY 1 HAVING known_locations > 0) h USING (username)
WHERE p.first_seen > TIMESTAMPTZ '2024-12-01 00:00:00+00'
"""

# Sessions open at each start instant, by pairing it with every session.
PEAK_CONCURRENT_SESSIONS_SQL = """
WITH s AS (
  SELECT DISTINCT ON (id) id, date_start,
         CASE WHEN date_end IS NOT NULL THEN greatest(date_end, date_start) END AS date_end
  FROM session_log WHERE date_start IS NOT NULL),
starts AS (SELECT DISTINCT date_start AS t FROM s),
open_at AS (
  SELECT st.t, CAST(count(*) AS BIGINT) AS n
  FROM starts st JOIN s ON s.date_start <= st.t AND (s.date_end IS NULL OR s.date_end > st.t)
  GROUP BY st.t)
SELECT day, n AS peak_sessions, t AS peak_at FROM (
  SELECT CAST(timezone('UTC', t) AS DATE) AS day, n, t,
         row_number() OVER (PARTITION BY CAST(timezone('UTC', t) AS DATE) ORDER BY n DESC, t) AS rn
  FROM open_at)
WHERE rn = 1
"""
