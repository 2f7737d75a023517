"""Plain SQL statements (DuckDB dialect) of what the history jobs return."""

from gatelens.operators import fleet_sql as S

FLEET_CHANGE_HISTORY_SQL = f"""
WITH i AS ({S.HOST_IDENTITY_SQL}), c AS ({S.HOST_CPU_SQL}), m AS ({S.HOST_MEMORY_SQL}),
s AS ({S.HOST_SECURITY_FLAGS_SQL}), p AS ({S.HOST_PORT_RANGES_SQL}),
facts AS (
  UNPIVOT (
    SELECT i.run_id, i.host, os_version, kernel_version, cpu_arch, cpu_model, memory_total, selinux_enable,
           CAST(firewall_enable AS VARCHAR) AS firewall_enable, CAST(rsyslog_enable AS VARCHAR) AS rsyslog_enable,
           CAST(exist_crontab AS VARCHAR) AS exist_crontab, expose_port
    FROM i LEFT JOIN c USING (run_id, host) LEFT JOIN m USING (run_id, host)
    LEFT JOIN s USING (run_id, host) LEFT JOIN p USING (run_id, host)
  ) ON COLUMNS(* EXCLUDE (run_id, host)) INTO NAME fact VALUE value
),
r AS (
  SELECT deployment, host, fact, value, f.run_id, inspected_at,
         row_number() OVER (PARTITION BY deployment, host, fact ORDER BY inspected_at, f.run_id) AS n,
         row_number() OVER (PARTITION BY deployment, host, fact, value ORDER BY inspected_at, f.run_id) AS k
  FROM facts f JOIN inspections USING (run_id)
),
g AS (
  SELECT deployment, host, fact, value, arg_min(run_id, n) AS first_run_id, min(inspected_at) AS valid_from,
         min(n) AS n, count(*) AS runs
  FROM r GROUP BY deployment, host, fact, value, n - k
)
SELECT deployment, host, fact, value, first_run_id, valid_from,
       lead(valid_from) OVER (PARTITION BY deployment, host, fact ORDER BY n) AS valid_to, runs
FROM g
"""

_BYTES = """CASE WHEN regexp_full_match({c}, '[0-9]+([.][0-9]+)?[KMGTP]?') THEN
  CAST(regexp_extract({c}, '^[0-9.]+') AS DOUBLE) * pow(1024, instr('KMGTP', regexp_extract({c}, '[KMGTP]$'))
    * CAST(regexp_matches({c}, '[KMGTP]$') AS INTEGER)) END"""

DISK_FULL_FORECAST_SQL = rf"""
WITH captures AS (
  SELECT DISTINCT id, deployment, host, captured_at, {S._trim('stdout')} AS disks
  FROM disk_captures WHERE coalesce(stderr, '') = ''
),
lines AS (
  SELECT * EXCLUDE (disks), unnest(regexp_split_to_array(disks, '\r?\n')) AS line, generate_subscripts(regexp_split_to_array(disks, '\r?\n'), 1) AS no
  FROM captures
),
fields AS (
  SELECT *, regexp_extract({S._trim('line')}, '{S._DISK_RE}', ['fs', 'kind', 'size', 'used', 'free', 'rate', 'mount']) AS f
  FROM lines WHERE no > 1 AND {S._trim('line')} <> ''
),
sizes AS (
  SELECT *, f.mount AS mount, {_BYTES.format(c='f.used')} AS used, {_BYTES.format(c='f.free')} AS free
  FROM fields WHERE f.kind NOT IN ('tmpfs', 'overlay', 'devtmpfs') AND f.mount <> ''
),
latest AS (
  SELECT * FROM sizes WHERE used IS NOT NULL AND free IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, mount ORDER BY no DESC) = 1
),
trend AS (
  SELECT deployment, host, mount, count(*) AS captures, max(captured_at) AS last_at,
         arg_max(used, (captured_at, id)) AS used_bytes, arg_max(free, (captured_at, id)) AS available_bytes,
         CASE WHEN count(DISTINCT captured_at) > 1 THEN
           regr_slope(used, epoch_us(captured_at) / 86400e6 - 19900) END AS slope
  FROM latest GROUP BY deployment, host, mount
)
SELECT deployment, host, mount, captures, last_at, used_bytes, available_bytes,
       CASE WHEN abs(slope) < 1048576 THEN 0 ELSE slope END AS bytes_per_day,
       CASE WHEN slope >= 1048576 THEN available_bytes / slope END AS days_left
FROM trend
"""
