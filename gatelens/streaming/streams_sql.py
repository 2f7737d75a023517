"""Plain SQL statements of the final tables the streaming jobs and the
session merge converge to, in DuckDB's dialect over views named like the
exports.  However the input is split into batches and however late rows
arrive (within the allowance), the streamed result equals these."""

STREAMING_DAILY_LOGINS_SQL = """
SELECT CAST(timezone('UTC', datetime) AS DATE) AS day, CAST(count(DISTINCT id) AS BIGINT) AS n
FROM login_log WHERE status = 1 GROUP BY 1 ORDER BY 1
"""

STREAMING_OPEN_SESSIONS_SQL = """
SELECT lower(rtrim(regexp_replace(asset, '\\([^()]*\\)\\s*$', ''))) AS asset,
       CAST(count(DISTINCT id) AS BIGINT) AS open_sessions, max(date_start) AS last_start
FROM session_log WHERE is_finished = 0 GROUP BY 1
"""

STREAMING_DANGEROUS_COMMANDS_SQL = """
SELECT lower(rtrim("user")) AS "user",
       timezone('UTC', date_trunc('hour', timezone('UTC', to_timestamp("timestamp")))) AS hour,
       CAST(count(DISTINCT id) AS BIGINT) AS n, CAST(max(risk_level) AS INTEGER) AS max_risk
FROM command_log WHERE risk_level >= 5 GROUP BY 1, 2
"""

INCREMENTAL_SESSION_MERGE_SQL = "SELECT DISTINCT * FROM session_log"

STREAMING_RISKY_LOGINS_SQL = """
WITH l AS (SELECT DISTINCT id, lower(rtrim(username, ' ')) AS u, datetime, ip, city FROM login_log WHERE status = 1),
c AS (SELECT DISTINCT id, lower(rtrim("user", ' ')) AS u, to_timestamp(timestamp) AS run_at FROM command_log
      WHERE risk_level = 5)
SELECT l.id AS login_id, l.u AS "user", datetime AS login_at, ip, city, count(*) AS commands, min(run_at) AS first_command_at
FROM l JOIN c ON c.u = l.u AND run_at BETWEEN datetime AND datetime + INTERVAL 30 MINUTE
GROUP BY l.id, l.u, datetime, ip, city
"""
