"""Plain SQL statements of the fleet jobs, in DuckDB's dialect over views
named like the capture tables (inspections, host_probes, snapshots).

They restate the parsing rules with SQL string and list functions, as an
independent second reading of the same rules; tests run them next to the
Spark jobs and compare results.
"""

# White space trimmed from both ends of captured text.
_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


_IPV4 = r"^(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]|[0-9])){3}$"

MACHINES_CTE = r"""
inv_split AS (
  SELECT run_id, string_split(inventory_csv, chr(10)) AS l FROM inspections
),
inv_pos AS (
  SELECT run_id, l, unnest(generate_series(1, len(l))) AS i FROM inv_split
),
inv_lines AS (
  SELECT run_id, i, regexp_replace(l[i], '\r$', '') AS line FROM inv_pos
  WHERE i > 1 AND trim(regexp_replace(l[i], '\r$', '')) <> ''
),
machines AS (
  SELECT run_id,
         CAST(row_number() OVER (PARTITION BY run_id ORDER BY i) AS INTEGER) AS line_no,
         nullif(string_split(line, ',')[1], '') AS host,
         upper(nullif(string_split(line, ',')[2], '')) AS type,
         nullif(string_split(line, ',')[3], '') AS ssh_ip,
         nullif(string_split(line, ',')[4], '') AS ssh_port,
         nullif(string_split(line, ',')[5], '') AS ssh_username
  FROM inv_lines
)"""

VALIDATED_CTE = MACHINES_CTE + rf""",
conn AS (
  SELECT run_id, host, bool_or(coalesce(stderr, '') = '') AS reachable
  FROM host_probes WHERE probe = 'connect' GROUP BY 1, 2
),
validated AS (
  SELECT m.run_id, m.line_no, m.host, m.type, m.ssh_ip,
         CASE WHEN regexp_full_match(m.ssh_port, '[0-9]+') THEN TRY_CAST(m.ssh_port AS INTEGER) END AS port,
         m.ssh_username, m.ssh_port AS ssh_port_text,
         CASE WHEN m.host IS NULL OR m.type IS NULL OR m.ssh_ip IS NULL OR m.ssh_port IS NULL
                   OR m.ssh_username IS NULL THEN 'incomplete'
              WHEN count(*) OVER (PARTITION BY m.run_id, m.host) > 1 THEN 'duplicate_name'
              WHEN NOT regexp_full_match(m.ssh_ip, '{_IPV4}') THEN 'bad_address'
              WHEN NOT coalesce(c.reachable, false) THEN 'unreachable' END AS reason
  FROM machines m LEFT JOIN conn c ON c.run_id = m.run_id AND c.host = m.host
),
eligible AS (
  SELECT run_id, host, type, 'os' AS section FROM validated WHERE reason IS NULL
  UNION ALL
  SELECT run_id, host, type,
         CASE type WHEN 'BASTION' THEN 'service' WHEN 'MYSQL' THEN 'db' ELSE 'cache' END
  FROM validated WHERE reason IS NULL AND type IN ('BASTION', 'MYSQL', 'REDIS')
)"""

CONFIG_CTE = r"""
cfg_split AS (
  SELECT run_id, config_text,
         string_split(config_text, chr(10)) AS l FROM inspections
),
cfg_pos AS (
  SELECT run_id, config_text, l, unnest(generate_series(1, len(l))) AS i FROM cfg_split
),
config_lines AS (
  SELECT run_id, CAST(i AS INTEGER) AS line_no, regexp_replace(l[i], '\r$', '') AS line FROM cfg_pos
  WHERE config_text <> '' AND NOT (i = len(l) AND l[i] = '')
),
resolved AS (
  SELECT run_id, key, arg_max(value, line_no) AS value FROM (
    SELECT run_id, line_no,
           """ + _trim("split_part(line, '=', 1)") + r""" AS key,
           """ + _trim("substr(line, strpos(line, '=') + 1)") + r""" AS value
    FROM config_lines
    WHERE """ + _trim("line") + r""" <> '' AND NOT starts_with(""" + _trim("line") + r""", '#')
      AND strpos(line, '=') > 0)
  GROUP BY 1, 2
),
settings AS (
  SELECT i.run_id,
         coalesce(substr(max(CASE WHEN key = 'CURRENT_VERSION' THEN value END), 1, 2), 'v2') AS api_version,
         coalesce(max(CASE WHEN key = 'VOLUME_DIR' THEN value END), '/') AS volume_dir,
         max(CASE WHEN key = 'DB_NAME' THEN value END) AS db_name
  FROM inspections i LEFT JOIN resolved r ON r.run_id = i.run_id
  GROUP BY 1
)"""

PROBES_CTE = r"""
probe_values AS (
  SELECT DISTINCT run_id, host, probe, target,
         CASE WHEN coalesce(stderr, '') = '' THEN """ + _trim("stdout") + r""" END AS value
  FROM host_probes
),
os_hosts AS (SELECT run_id, host FROM eligible WHERE section = 'os'),
pv AS (
  SELECT h.run_id, h.host,
         max(CASE WHEN p.probe = 'hostname' THEN p.value END) AS hostname,
         max(CASE WHEN p.probe = 'language' THEN p.value END) AS language,
         max(CASE WHEN p.probe = 'addresses' THEN p.value END) AS addresses,
         max(CASE WHEN p.probe = 'os' THEN p.value END) AS os,
         max(CASE WHEN p.probe = 'kernel' THEN p.value END) AS kernel,
         max(CASE WHEN p.probe = 'arch' THEN p.value END) AS arch,
         max(CASE WHEN p.probe = 'clock' THEN p.value END) AS clock,
         max(CASE WHEN p.probe = 'boot' THEN p.value END) AS boot,
         max(CASE WHEN p.probe = 'uptime' THEN p.value END) AS uptime,
         max(CASE WHEN p.probe = 'cpuinfo' THEN p.value END) AS cpuinfo,
         max(CASE WHEN p.probe = 'memory' THEN p.value END) AS memory,
         max(CASE WHEN p.probe = 'disks' THEN p.value END) AS disks,
         max(CASE WHEN p.probe = 'selinux' THEN p.value END) AS selinux,
         max(CASE WHEN p.probe = 'firewall' THEN p.value END) AS firewall,
         max(CASE WHEN p.probe = 'rsyslog' THEN p.value END) AS rsyslog,
         max(CASE WHEN p.probe = 'cron' THEN p.value END) AS cron,
         max(CASE WHEN p.probe = 'sockets' THEN p.value END) AS sockets,
         max(CASE WHEN p.probe = 'processes' THEN p.value END) AS processes
  FROM os_hosts h LEFT JOIN probe_values p ON p.run_id = h.run_id AND p.host = h.host
  GROUP BY 1, 2
)"""

ALL_CTE = "WITH " + VALIDATED_CTE + "," + CONFIG_CTE + "," + PROBES_CTE


def _with(select: str) -> str:
    return ALL_CTE + "\n" + select


PARSE_INVENTORY_SQL = _with("SELECT run_id, line_no, host, type, ssh_ip, ssh_port, ssh_username FROM machines")

CONFIG_LINES_SQL = _with("SELECT run_id, line_no, line FROM config_lines")

RESOLVE_CONFIG_SQL = _with("SELECT run_id, key, value FROM resolved")

DEPLOYMENT_SETTINGS_SQL = _with("SELECT run_id, api_version, volume_dir, db_name FROM settings")

VALIDATE_MACHINES_SQL = _with(
    "SELECT run_id, line_no, host, type, ssh_ip, port, ssh_username, reason IS NULL AS valid, reason "
    "FROM validated")

ELIGIBLE_HOSTS_SQL = _with("SELECT run_id, host, type, section FROM eligible")

INVENTORY_ERRORS_SQL = _with("""
SELECT run_id, CAST(NULL AS INTEGER) AS line_no, host, 'duplicate_name' AS error
FROM machines WHERE host IS NOT NULL GROUP BY run_id, host HAVING count(*) > 1
UNION ALL
SELECT run_id, line_no, host, 'incomplete' FROM machines
WHERE host IS NULL OR type IS NULL OR ssh_ip IS NULL OR ssh_port IS NULL OR ssh_username IS NULL
UNION ALL
SELECT run_id, NULL, NULL, 'no_machines' FROM inspections
WHERE run_id NOT IN (SELECT run_id FROM machines)
""")

MACHINE_ROLE_COUNTS_SQL = _with("""
SELECT i.run_id,
       CAST(count(*) FILTER (WHERE type = 'BASTION') AS BIGINT) AS bastion_count,
       CAST(count(*) FILTER (WHERE type = 'MYSQL') AS BIGINT) AS mysql_count,
       CAST(count(*) FILTER (WHERE type = 'REDIS') AS BIGINT) AS redis_count,
       CAST(count(m.line_no) FILTER (WHERE type IS NULL OR type NOT IN ('BASTION', 'MYSQL', 'REDIS'))
            AS BIGINT) AS other_count,
       CAST(count(m.line_no) AS BIGINT) AS total_count
FROM inspections i
LEFT JOIN (SELECT * FROM machines WHERE type IS NULL OR type <> 'VIRTUAL') m ON m.run_id = i.run_id
GROUP BY 1
""")

READ_PROBES_SQL = r"""
SELECT DISTINCT run_id, host, probe, target, coalesce(stderr, '') = '' AS ok,
       CASE WHEN coalesce(stderr, '') = '' THEN """ + _trim("stdout") + r""" END AS value, stdout, stderr
FROM host_probes
"""

HOST_IDENTITY_SQL = _with("""
SELECT run_id, host, hostname AS machine_hostname, language AS machine_language, addresses AS machine_ip,
       os AS os_version, kernel AS kernel_version, arch AS cpu_arch, clock AS "current_time",
       CASE WHEN len(regexp_split_to_array(boot, '[ \t]+')) >= 3
            THEN array_to_string(regexp_split_to_array(boot, '[ \t]+')[3:4], ' ') END AS last_up_time
FROM pv
""")

HOST_MEMORY_SQL = _with(r"""
SELECT run_id, host,
       mem[2] AS memory_total, mem[3] AS memory_used, CASE WHEN len(mem) > 1 THEN mem[-1] END AS memory_available,
       swap[2] AS swap_total, swap[3] AS swap_used, swap[4] AS swap_free
FROM (SELECT run_id, host,
        regexp_split_to_array(""" + _trim(
    "list_filter(regexp_split_to_array(memory, '\\r?\\n'), lambda x: starts_with(x, 'Mem:'))[1]") + r""", '[ \t]+') AS mem,
        regexp_split_to_array(""" + _trim(
    "list_filter(regexp_split_to_array(memory, '\\r?\\n'), lambda x: starts_with(x, 'Swap:'))[1]") + r""", '[ \t]+') AS swap
      FROM pv)
""")

HOST_SECURITY_FLAGS_SQL = _with(r"""
SELECT run_id, host, selinux AS selinux_enable,
       regexp_matches(firewall, 'Active:[ \t]+active\b') AS firewall_enable,
       regexp_matches(rsyslog, 'Active:[ \t]+active\b') AS rsyslog_enable,
       length(cron) > 0 AS exist_crontab
FROM pv
""")

HOST_ZOMBIES_SQL = _with(r"""
SELECT run_id, host,
       CASE WHEN processes IS NOT NULL THEN CAST(len(list_filter(
         regexp_split_to_array(processes, '\r?\n')[2:],
         lambda x: coalesce(contains(regexp_split_to_array(""" + _trim("x") + r""", '[ \t]+')[2], 'Z'), false))) AS BIGINT)
       END AS zombie_count,
       CASE WHEN processes IS NOT NULL THEN len(list_filter(
         regexp_split_to_array(processes, '\r?\n')[2:],
         lambda x: coalesce(contains(regexp_split_to_array(""" + _trim("x") + r""", '[ \t]+')[2], 'Z'), false))) > 0
       END AS exist_zombie
FROM pv
""")

HOST_LISTENING_PORTS_SQL = _with(r"""
SELECT run_id, host, CAST(port AS INTEGER) AS port, CAST(count(*) AS BIGINT) AS bindings
FROM (
  SELECT run_id, host, i, f,
         TRY_CAST(CASE WHEN regexp_full_match(split_part(f[5], ':', -1), '[0-9]{1,5}')
                       THEN split_part(f[5], ':', -1) END AS INTEGER) AS port
  FROM (SELECT run_id, host, i, regexp_split_to_array(""" + _trim("l[i]") + r""", '[ \t]+') AS f
        FROM (SELECT run_id, host, l, unnest(generate_series(2, len(l))) AS i
              FROM (SELECT run_id, host, regexp_split_to_array(sockets, '\r?\n') AS l FROM pv
                    WHERE sockets IS NOT NULL)))
  WHERE f[2] = 'LISTEN')
WHERE port BETWEEN 0 AND 65535
GROUP BY 1, 2, 3
""")

SERVICE_PATHS_SQL = _with(r"""
SELECT run_id, component,
       CASE WHEN sub IS NOT NULL THEN regexp_replace(volume_dir, '/+$', '') || '/' || sub END AS path
FROM (
  SELECT run_id, volume_dir, unnest([
    {'component': 'replay', 'sub': 'core/data/media/replay'},
    {'component': 'web', 'sub': 'nginx/data/logs'},
    {'component': 'core', 'sub': CASE api_version WHEN 'v2' THEN 'core/logs'
                                                  WHEN 'v3' THEN 'core/data/logs' END},
    {'component': 'koko', 'sub': 'koko/data/logs'},
    {'component': 'lion', 'sub': 'lion/data/logs'}], recursive := true)
  FROM settings)
""")

_DB = """
db_hosts AS (SELECT run_id, host FROM eligible WHERE section = 'db'),
status AS (
  SELECT s.run_id, s.host, s.key, arg_max(s.value, (s.source = 'status', s.row_no)) AS value
  FROM snapshots s JOIN db_hosts h ON h.run_id = s.run_id AND h.host = s.host
  WHERE s.source IN ('variables', 'status') GROUP BY 1, 2, 3
)"""


def _with_db(select: str) -> str:
    return ALL_CTE + "," + _DB + "\n" + select


MERGED_DB_STATUS_SQL = _with_db("SELECT run_id, host, key, value FROM status")

DB_SETTINGS_SQL = _with_db("""
SELECT h.run_id, h.host,
       max(CASE WHEN key = 'sql_mode' THEN value END) AS db_sql_mode,
       max(CASE WHEN key = 'max_connections' THEN value END) AS db_max_connect,
       max(CASE WHEN key = 'Threads_connected' THEN value END) AS db_current_connect,
       max(CASE WHEN key = 'slow_query_log' THEN value END) AS db_slow_query,
       max(CASE WHEN key = 'character_set_database' THEN value END) AS db_charset,
       max(CASE WHEN key = 'collation_database' THEN value END) AS db_sort_rule
FROM db_hosts h LEFT JOIN status s ON s.run_id = h.run_id AND s.host = h.host
GROUP BY 1, 2
""")

DB_OPEN_TRANSACTIONS_SQL = _with_db("""
SELECT h.run_id, h.host, CAST(count(DISTINCT s.row_no) AS BIGINT) AS db_current_transaction
FROM db_hosts h LEFT JOIN snapshots s ON s.run_id = h.run_id AND s.host = h.host AND s.source = 'innodb_trx'
GROUP BY 1, 2
""")

_CATALOG = r"""
SELECT s.run_id, s.host, s.row_no,
       max(CASE WHEN key = 'table_schema' THEN value END) AS table_schema,
       max(CASE WHEN key = 'table_name' THEN value END) AS table_name,
       max(CASE WHEN key = 'table_type' THEN value END) AS table_type,
       TRY_CAST(CASE WHEN regexp_full_match(trim(max(CASE WHEN key = 'table_rows' THEN value END)), '[+-]?[0-9]+')
                     THEN trim(max(CASE WHEN key = 'table_rows' THEN value END)) END AS BIGINT) AS table_rows,
       TRY_CAST(CASE WHEN regexp_full_match(trim(max(CASE WHEN key = 'data_length' THEN value END)), '[+-]?[0-9]+')
                     THEN trim(max(CASE WHEN key = 'data_length' THEN value END)) END AS BIGINT) AS data_length
FROM snapshots s JOIN db_hosts h ON h.run_id = s.run_id AND h.host = s.host
WHERE s.source = 'tables' GROUP BY 1, 2, 3
"""

DB_CATALOG_SQL = _with_db(_CATALOG)

DB_TABLE_COUNT_SQL = _with_db(f"""
SELECT h.run_id, h.host, CAST(count(c.row_no) FILTER (WHERE c.table_type = 'BASE TABLE') AS BIGINT) AS n
FROM db_hosts h LEFT JOIN ({_CATALOG}) c ON c.run_id = h.run_id AND c.host = h.host
GROUP BY 1, 2
""")

LARGEST_TABLES_SQL = _with_db(f"""
SELECT run_id, host, rank, table_name, table_record, table_size FROM (
  SELECT c.run_id, c.host,
         CAST(row_number() OVER (PARTITION BY c.run_id, c.host
                                 ORDER BY c.table_rows DESC NULLS LAST, c.table_name ASC NULLS LAST) AS INTEGER) AS rank,
         c.table_name, c.table_rows AS table_record,
         CAST(round(CAST(c.data_length AS DECIMAL(38, 6)) / 1048576, 2) AS DOUBLE) AS table_size
  FROM ({_CATALOG}) c JOIN settings st ON st.run_id = c.run_id AND st.db_name = c.table_schema)
WHERE rank <= 10
""")

CACHE_HEALTH_KEYS = [
    ("redis_version", "redis_version"), ("redis_mode", "redis_mode"), ("tcp_port", "redis_port"),
    ("uptime_in_days", "redis_uptime"), ("connected_clients", "redis_connect"),
    ("cluster_connections", "redis_cluster_connect"), ("maxclients", "redis_max_connect"),
    ("blocked_clients", "redis_blocked_connect"), ("used_memory_human", "used_memory_human"),
    ("used_memory_rss_human", "used_memory_rss_human"), ("used_memory_peak_human", "used_memory_peak_human"),
    ("used_memory_lua_human", "used_memory_lua_human"), ("maxmemory_human", "maxmemory_human"),
    ("maxmemory_policy", "maxmemory_policy"), ("total_connections_received", "total_connections_received"),
    ("total_commands_processed", "total_commands_processed"),
    ("instantaneous_ops_per_sec", "instantaneous_ops_per_sec"), ("total_net_input_bytes", "total_net_input_bytes"),
    ("total_net_output_bytes", "total_net_output_bytes"), ("rejected_connections", "rejected_connections"),
    ("expired_keys", "expired_keys"), ("evicted_keys", "evicted_keys"), ("keyspace_hits", "keyspace_hits"),
    ("keyspace_misses", "keyspace_misses"), ("pubsub_channels", "pubsub_channels"),
    ("pubsub_patterns", "pubsub_patterns"),
]

CACHE_HEALTH_SQL = _with("SELECT h.run_id, h.host, " + ", ".join(
    f"max(CASE WHEN s.key = '{k}' THEN s.value END) AS {c}" for k, c in CACHE_HEALTH_KEYS) + """
FROM (SELECT run_id, host FROM eligible WHERE section = 'cache') h
LEFT JOIN snapshots s ON s.run_id = h.run_id AND s.host = h.host AND s.source = 'info'
GROUP BY 1, 2
""")

HOST_FINDINGS_SQL = _with(r"""
SELECT run_id, host AS node_name, 'critical' AS level, '节点下防火墙未开启' AS "desc", '严重' AS level_display
FROM pv WHERE NOT regexp_matches(firewall, 'Active:[ \t]+active\b')
UNION ALL
SELECT run_id, host, 'normal', '节点下存在僵尸进程', '一般'
FROM pv WHERE processes IS NOT NULL AND len(list_filter(
  regexp_split_to_array(processes, '\r?\n')[2:],
  lambda x: coalesce(contains(regexp_split_to_array(""" + _trim("x") + r""", '[ \t]+')[2], 'Z'), false))) > 0
""")

_UP = r"\bup\s+(?:(\d+)\s+days?,?\s*)?(?:(\d+):(\d+)|(\d+)\s+min)"


def _up_group(i: int) -> str:
    return f"coalesce(TRY_CAST(nullif(regexp_extract(uptime, '{_UP}', {i}), '') AS BIGINT), 0)"


HOST_UPTIME_SQL = _with(f"""
SELECT run_id, host,
       CASE WHEN regexp_matches(uptime, '{_UP}')
            THEN {_up_group(1)} * 86400 + {_up_group(2)} * 3600 + ({_up_group(3)} + {_up_group(4)}) * 60
       END AS uptime_seconds,
       CASE WHEN regexp_matches(uptime, '{_UP}') THEN
            CASE WHEN {_up_group(1)} >= 1 THEN CAST({_up_group(1)} AS VARCHAR) || ' 天'
                 ELSE CAST({_up_group(2)} AS VARCHAR) || ':' ||
                      lpad(CAST({_up_group(3)} + {_up_group(4)} AS VARCHAR), 2, '0') END
       END AS operating_time
FROM pv
""")

_KV = r"""list_transform(regexp_split_to_array(cpuinfo, '\r?\n'), lambda l: {
        'k': """ + _trim("split_part(l, ':', 1)") + r""",
        'v': CASE WHEN strpos(l, ':') > 0 THEN """ + _trim("substr(l, strpos(l, ':') + 1)") + r""" END})"""


def _values(key: str) -> str:
    return f"list_transform(list_filter(kv, lambda x: x.k = '{key}'), lambda x: x.v)"


HOST_CPU_SQL = _with(f"""
SELECT run_id, host,
       CASE WHEN cpuinfo IS NOT NULL THEN CAST(len(list_distinct({_values('physical id')})) AS BIGINT) END AS cpu_num,
       CASE WHEN cpuinfo IS NOT NULL THEN TRY_CAST({_values('cpu cores')}[-1] AS INTEGER) END AS cpu_physical_cores,
       CASE WHEN cpuinfo IS NOT NULL THEN CAST(len({_values('processor')}) AS BIGINT) END AS cpu_logical_cores,
       CASE WHEN cpuinfo IS NOT NULL THEN array_to_string(list_sort(list_distinct({_values('model name')})), ', ')
       END AS cpu_model
FROM (SELECT run_id, host, cpuinfo, {_KV} AS kv FROM pv)
""")

_F = r"([^ \t]+)"
_DISK_RE = "^" + _F + "".join(r"(?:[ \t]+" + _F + ")?" for _ in range(5)) + r"(?:[ \t]+(.*))?$"

HOST_DISKS_SQL = _with(r"""
SELECT run_id, host, line_no, """ + ", ".join(
    f"nullif(regexp_extract(t, '{_DISK_RE}', {i + 1}), '') AS {n}" for i, n in enumerate(
        ["file_system", "file_type", "file_size", "file_used", "file_available", "file_usage_rate",
         "file_mount"])) + r"""
FROM (
  SELECT run_id, host, CAST(i AS INTEGER) AS line_no, """ + _trim("l[i]") + r""" AS t
  FROM (SELECT run_id, host, l, unnest(generate_series(2, len(l))) AS i
        FROM (SELECT run_id, host, regexp_split_to_array(disks, '\r?\n') AS l FROM pv WHERE disks IS NOT NULL)))
WHERE t <> '' AND coalesce(nullif(regexp_extract(t, '""" + _DISK_RE + r"""', 2), '')
                           NOT IN ('tmpfs', 'overlay', 'devtmpfs'), true)
""")

_SERVICE = r"""
service_hosts AS (SELECT run_id, host FROM eligible WHERE section = 'service'),
paths AS (""" + SERVICE_PATHS_SQL[len(ALL_CTE):] + r"""),
targeted AS (
  SELECT h.run_id, h.host, p.component, p.path, v.probe, v.value
  FROM service_hosts h JOIN paths p ON p.run_id = h.run_id AND p.path IS NOT NULL
  JOIN probe_values v ON v.run_id = h.run_id AND v.host = h.host AND v.target = p.path
)"""


def _with_service(select: str) -> str:
    return ALL_CTE + "," + _SERVICE + "\n" + select


def _last_line(x: str) -> str:
    return _trim(f"regexp_split_to_array({x}, '\\r?\\n')[-1]")


REPLAY_STORAGE_SQL = _with_service(f"""
SELECT h.run_id, h.host, p.path AS replay_path,
       max(CASE WHEN t.probe = 'fs_size' THEN {_last_line('t.value')} END) AS replay_total,
       max(CASE WHEN t.probe = 'dir_size' THEN split_part(t.value, chr(9), 1) END) AS replay_used,
       max(CASE WHEN t.probe = 'fs_avail' THEN {_last_line('t.value')} END) AS replay_unused
FROM service_hosts h
LEFT JOIN paths p ON p.run_id = h.run_id AND p.component = 'replay'
LEFT JOIN targeted t ON t.run_id = h.run_id AND t.host = h.host AND t.component = 'replay'
GROUP BY 1, 2, 3
""")

COMPONENT_LOG_SIZES_SQL = _with_service("SELECT h.run_id, h.host, " + ", ".join(
    f"max(CASE WHEN t.component = '{c}' THEN split_part(t.value, chr(9), 1) END) AS {c}_log_size"
    for c in ("web", "core", "koko", "lion")) + """
FROM service_hosts h
LEFT JOIN targeted t ON t.run_id = h.run_id AND t.host = h.host AND t.probe = 'dir_size'
GROUP BY 1, 2
""")

CONTAINER_STATUS_SQL = _with_service(r"""
, containers AS (
  SELECT h.run_id, h.host, max(v.value) AS value
  FROM service_hosts h LEFT JOIN probe_values v
    ON v.run_id = h.run_id AND v.host = h.host AND v.probe = 'containers'
  GROUP BY 1, 2
), lines AS (
  SELECT run_id, host, CAST(i AS INTEGER) AS line_no, l[i] AS line
  FROM (SELECT run_id, host, l, unnest(generate_series(2, len(l))) AS i
        FROM (SELECT run_id, host, regexp_split_to_array(value, '\r?\n') AS l
              FROM containers WHERE value IS NOT NULL))
  WHERE """ + _trim("l[i]") + r""" <> ''
)
SELECT run_id, host, line_no,
       split_part(line, '***', 1) AS service_name,
       CASE WHEN strpos(line, '***') > 0 THEN split_part(line, '***', 2) END AS service_status,
       CASE WHEN regexp_matches(line, '^(?:.*?\*\*\*){2}')
            THEN array_to_string(list_sort(string_split(
                   regexp_replace(regexp_extract(line, '^(?:.*?\*\*\*){2}(.*)$', 1), '\s', '', 'g'), ',')), chr(10))
       END AS service_port
FROM lines
UNION ALL
SELECT run_id, host, NULL, NULL, NULL, NULL FROM containers WHERE value IS NULL
""".replace("\n, containers AS", ", containers AS", 1))

DB_THROUGHPUT_SQL = _with_db(r"""
, w AS (
  SELECT h.run_id, h.host,
         coalesce(TRY_CAST(CASE WHEN regexp_full_match(trim(max(CASE WHEN key = 'Uptime' THEN value END)), '[+-]?[0-9]+')
                                THEN trim(max(CASE WHEN key = 'Uptime' THEN value END)) END AS BIGINT), 1) AS up,
         coalesce(TRY_CAST(CASE WHEN regexp_full_match(trim(max(CASE WHEN key = 'Questions' THEN value END)), '[+-]?[0-9]+')
                                THEN trim(max(CASE WHEN key = 'Questions' THEN value END)) END AS BIGINT), 0) AS q,
         coalesce(TRY_CAST(CASE WHEN regexp_full_match(trim(max(CASE WHEN key = 'Com_commit' THEN value END)), '[+-]?[0-9]+')
                                THEN trim(max(CASE WHEN key = 'Com_commit' THEN value END)) END AS BIGINT), 0)
       + coalesce(TRY_CAST(CASE WHEN regexp_full_match(trim(max(CASE WHEN key = 'Com_rollback' THEN value END)), '[+-]?[0-9]+')
                                THEN trim(max(CASE WHEN key = 'Com_rollback' THEN value END)) END AS BIGINT), 0) AS tx
  FROM db_hosts h LEFT JOIN status s ON s.run_id = h.run_id AND s.host = h.host
  GROUP BY 1, 2
)
SELECT run_id, host,
       CASE WHEN up <> 0 THEN round(q / up, 2) END AS db_qps,
       CASE WHEN up <> 0 THEN round(tx / up, 2) END AS db_tps,
       up AS uptime_seconds,
       CASE WHEN up // 86400 = 1 THEN '1 day, ' WHEN up // 86400 > 1 THEN CAST(up // 86400 AS VARCHAR) || ' days, '
            ELSE '' END
       || CAST((up % 86400) // 3600 AS VARCHAR) || ':' || lpad(CAST((up % 3600) // 60 AS VARCHAR), 2, '0')
       || ':' || lpad(CAST(up % 60 AS VARCHAR), 2, '0') AS db_operating_time
FROM w
""".replace("\n, w AS", ", w AS", 1))

DB_REPLICATION_SQL = _with_db("""
, r AS (
  SELECT s.run_id, s.host, s.row_no,
         max(CASE WHEN key = 'Slave_IO_Running' THEN value END) AS io,
         max(CASE WHEN key = 'Slave_SQL_Running' THEN value END) AS sq
  FROM snapshots s JOIN db_hosts h ON h.run_id = s.run_id AND h.host = s.host
  WHERE s.source = 'replica' GROUP BY 1, 2, 3
)
SELECT h.run_id, h.host, arg_min(r.io, r.row_no) AS db_slave_io_running,
       arg_min(r.sq, r.row_no) AS db_slave_sql_running
FROM db_hosts h LEFT JOIN r ON r.run_id = h.run_id AND r.host = h.host
GROUP BY 1, 2
""".replace("\n, r AS", ", r AS", 1))

HOST_PORT_RANGES_SQL = ALL_CTE + ", ports AS (" + HOST_LISTENING_PORTS_SQL[len(ALL_CTE):] + """),
islands AS (
  SELECT run_id, host, min(port) AS lo, max(port) AS hi FROM (
    SELECT run_id, host, port, port - row_number() OVER (PARTITION BY run_id, host ORDER BY port) AS grp
    FROM ports) GROUP BY run_id, host, grp
),
ranges AS (
  SELECT run_id, host,
         string_agg(CASE WHEN lo = hi THEN CAST(lo AS VARCHAR) ELSE CAST(lo AS VARCHAR) || '-' || CAST(hi AS VARCHAR) END,
                    ', ' ORDER BY lo) AS r
  FROM islands GROUP BY 1, 2
)
SELECT pv.run_id, pv.host, CASE WHEN pv.sockets IS NOT NULL THEN coalesce(ranges.r, '') END AS expose_port
FROM pv LEFT JOIN ranges ON ranges.run_id = pv.run_id AND ranges.host = pv.host
"""

FLEET_OVERVIEW_SQL = _with("""
SELECT i.run_id, strftime(timezone('UTC', i.inspected_at), '%Y-%m-%d %H:%M:%S') AS inspect_datetime,
       c.bastion_count, c.mysql_count, c.redis_count, c.other_count, c.total_count,
       coalesce(l.machines, []) AS machines
FROM inspections i
JOIN (""" + MACHINE_ROLE_COUNTS_SQL[len(ALL_CTE):] + """) c ON c.run_id = i.run_id
LEFT JOIN (
  SELECT run_id, list({'machine_name': host, 'machine_type': type, 'machine_ip': ssh_ip,
                       'machine_port': ssh_port_text, 'machine_username': ssh_username,
                       'machine_valid': reason IS NULL} ORDER BY line_no) AS machines
  FROM validated WHERE type IS NULL OR type <> 'VIRTUAL' GROUP BY 1) l ON l.run_id = i.run_id
""")

FINDINGS_BY_DEPLOYMENT_SQL = ALL_CTE + ", findings AS (" + HOST_FINDINGS_SQL[len(ALL_CTE):] + """)
SELECT i.run_id, i.deployment, i.inspected_at,
       CAST((SELECT count(*) FROM eligible e WHERE e.run_id = i.run_id AND e.section = 'os') AS BIGINT) AS hosts,
       CAST((SELECT count(*) FROM findings f WHERE f.run_id = i.run_id AND f.level = 'critical') AS BIGINT) AS critical,
       CAST((SELECT count(*) FROM findings f WHERE f.run_id = i.run_id AND f.level = 'normal') AS BIGINT) AS normal,
       lag(CAST((SELECT count(*) FROM findings f WHERE f.run_id = i.run_id AND f.level = 'critical') AS BIGINT))
         OVER (PARTITION BY i.deployment ORDER BY i.inspected_at, i.run_id) AS prev_critical
FROM inspections i
"""


# Mounted file systems at 80% usage or more, critical from 90%.
DISK_USAGE_FINDINGS_SQL = r"""
SELECT run_id, host AS node_name, file_mount, usage_pct, level,
       printf('file system usage %d%%', usage_pct) AS "desc",
       CASE level WHEN 'critical' THEN '严重' WHEN 'normal' THEN '一般' END AS level_display
FROM (SELECT *, CASE WHEN usage_pct >= 90 THEN 'critical' WHEN usage_pct >= 80 THEN 'normal' END AS level
      FROM (SELECT run_id, host, file_mount,
                   CAST(nullif(regexp_extract(file_usage_rate, '^\s*([0-9]{1,3})%\s*$', 1), '') AS INTEGER) AS usage_pct
            FROM (""" + HOST_DISKS_SQL + r""")))
WHERE level IS NOT NULL
"""
