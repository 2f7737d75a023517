"""Database and cache server health from captured status snapshots.

Snapshots are long key/value rows per (run_id, host, source, row_no):
server variables and status counters, replica rows, open transactions,
the table catalog, and cache server info.  Every job keeps one row per
eligible host, even one without any snapshot, by left-joining from the
host list; fixed key lists are pivoted with conditional aggregates so the
output schema never depends on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HK = ["run_id", "host"]

# Database settings reported by the health check: snapshot key -> column.
DB_SETTINGS = {
    "sql_mode": "db_sql_mode",
    "max_connections": "db_max_connect",
    "Threads_connected": "db_current_connect",
    "slow_query_log": "db_slow_query",
    "character_set_database": "db_charset",
    "collation_database": "db_sort_rule",
}

# Cache server info fields reported by the health check: key -> column.
CACHE_FIELDS = {
    "redis_version": "redis_version",
    "redis_mode": "redis_mode",
    "tcp_port": "redis_port",
    "uptime_in_days": "redis_uptime",
    "connected_clients": "redis_connect",
    "cluster_connections": "redis_cluster_connect",
    "maxclients": "redis_max_connect",
    "blocked_clients": "redis_blocked_connect",
    "used_memory_human": "used_memory_human",
    "used_memory_rss_human": "used_memory_rss_human",
    "used_memory_peak_human": "used_memory_peak_human",
    "used_memory_lua_human": "used_memory_lua_human",
    "maxmemory_human": "maxmemory_human",
    "maxmemory_policy": "maxmemory_policy",
    "total_connections_received": "total_connections_received",
    "total_commands_processed": "total_commands_processed",
    "instantaneous_ops_per_sec": "instantaneous_ops_per_sec",
    "total_net_input_bytes": "total_net_input_bytes",
    "total_net_output_bytes": "total_net_output_bytes",
    "rejected_connections": "rejected_connections",
    "expired_keys": "expired_keys",
    "evicted_keys": "evicted_keys",
    "keyspace_hits": "keyspace_hits",
    "keyspace_misses": "keyspace_misses",
    "pubsub_channels": "pubsub_channels",
    "pubsub_patterns": "pubsub_patterns",
}

CATALOG_KEYS = ["table_schema", "table_name", "table_type", "table_rows", "data_length"]


def _pick(keys: dict[str, str] | list[str]) -> list[Column]:
    items = keys.items() if isinstance(keys, dict) else [(k, k) for k in keys]
    return [F.max(F.when(F.col("key") == k, F.col("value"))).alias(c) for k, c in items]


def _whole(c: Column) -> Column:
    """Text as a bigint when it is a whole number, else NULL."""
    return F.when(F.trim(c).rlike(r"^[+-]?[0-9]+$"), F.trim(c).try_cast("long"))


def merged_db_status(snapshots: DataFrame, hosts: DataFrame) -> DataFrame:
    """Variables and status merged per host and key (case-sensitive); where
    both hold a key the status value wins, even when it reads 'N/A' or is
    NULL."""
    kv = (snapshots.where(F.col("source").isin("variables", "status"))
          .join(hosts.select(*HK), HK, "left_semi"))
    rank = F.struct((F.col("source") == "status").alias("is_status"), F.col("row_no"))
    return kv.groupBy(*HK, "key").agg(F.max_by("value", rank).alias("value"))


THROUGHPUT_KEYS = ["Questions", "Com_commit", "Com_rollback", "Uptime"]


def status_pivot(status: DataFrame, hosts: DataFrame, keys: list[str]) -> DataFrame:
    """Eligible hosts with one text column per status key (named as the key)."""
    wide = status.where(F.col("key").isin(keys)).groupBy(*HK).agg(*_pick(keys))
    return hosts.select(*HK).join(wide, HK, "left")


def settings_columns() -> list[Column]:
    return [F.col(k).alias(c) for k, c in DB_SETTINGS.items()]


def db_settings(status: DataFrame, hosts: DataFrame) -> DataFrame:
    """Six settings per database host, renamed; absent keys are NULL."""
    return status_pivot(status, hosts, list(DB_SETTINGS)).select(*HK, *settings_columns())


def _duration_text(seconds: Column) -> Column:
    """'H:MM:SS', preceded by '1 day, ' or 'N days, ' from a day on."""
    days = F.floor(seconds / 86400).cast("long")
    rest = seconds - days * 86400
    hms = F.format_string("%d:%02d:%02d", F.floor(rest / 3600).cast("long"),
                          F.floor((rest % 3600) / 60).cast("long"), (rest % 60).cast("long"))
    prefix = F.when(days == 1, F.lit("1 day, ")).when(days > 1, F.concat(days.cast("string"), F.lit(" days, ")))
    return F.concat(F.coalesce(prefix, F.lit("")), hms)


def throughput_columns(uptime_name: str = "uptime_seconds") -> list[Column]:
    up = F.coalesce(_whole(F.col("Uptime")), F.lit(1))
    q = F.coalesce(_whole(F.col("Questions")), F.lit(0))
    tx = F.coalesce(_whole(F.col("Com_commit")), F.lit(0)) + F.coalesce(_whole(F.col("Com_rollback")), F.lit(0))
    return [F.round(F.try_divide(q.cast("double"), up), 2).alias("db_qps"),
            F.round(F.try_divide(tx.cast("double"), up), 2).alias("db_tps"),
            up.alias(uptime_name),
            _duration_text(up).alias("db_operating_time")]


def db_throughput(status: DataFrame, hosts: DataFrame) -> DataFrame:
    """Lifetime queries and transactions per second: Questions / Uptime and
    (Com_commit + Com_rollback) / Uptime, rounded to 2 places.  Missing or
    unparseable counters count 0, a missing Uptime counts 1, and an Uptime
    of 0 gives NULL rates instead of a division error."""
    return status_pivot(status, hosts, THROUGHPUT_KEYS).select(*HK, *throughput_columns())


def db_replication(snapshots: DataFrame, hosts: DataFrame) -> DataFrame:
    """IO and SQL thread state from the replica row with the lowest row_no;
    NULL when a host has no replica rows."""
    rows = (snapshots.where(F.col("source") == "replica")
            .groupBy(*HK, "row_no").agg(
                F.max(F.when(F.col("key") == "Slave_IO_Running", F.col("value"))).alias("io"),
                F.max(F.when(F.col("key") == "Slave_SQL_Running", F.col("value"))).alias("sql")))
    first = rows.groupBy(*HK).agg(F.min_by(F.struct("io", "sql"), "row_no").alias("r"))
    return (hosts.select(*HK).join(first, HK, "left")
            .select(*HK, F.col("r.io").alias("db_slave_io_running"),
                    F.col("r.sql").alias("db_slave_sql_running")))


def db_catalog(snapshots: DataFrame, hosts: DataFrame) -> DataFrame:
    """Catalog entries as typed rows, one per (run_id, host, row_no);
    table_rows and data_length are NULL when absent or not whole numbers
    (views have none)."""
    rows = (snapshots.where(F.col("source") == "tables")
            .join(hosts.select(*HK), HK, "left_semi")
            .groupBy(*HK, "row_no").agg(*_pick(CATALOG_KEYS)))
    return rows.select(*HK, "row_no", "table_schema", "table_name", "table_type",
                       _whole(F.col("table_rows")).alias("table_rows"),
                       _whole(F.col("data_length")).alias("data_length"))


def db_table_count(catalog: DataFrame, hosts: DataFrame) -> DataFrame:
    """Base tables over every schema of each host; 0 when none."""
    n = catalog.groupBy(*HK).agg(F.count_if(F.col("table_type") == "BASE TABLE").alias("n"))
    return (hosts.select(*HK).join(n, HK, "left")
            .select(*HK, F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def largest_tables(catalog: DataFrame, settings: DataFrame, k: int = 10) -> DataFrame:
    """Top `k` tables of the run's application schema (db_name) by row
    count, NULL counts last, then name; size is data_length in MiB rounded
    half up to 2 places.  Spark evaluates the per-host ranking with a
    group limit, keeping at most k rows per host before the final sort."""
    app = catalog.join(settings.select("run_id", F.col("db_name").alias("table_schema")),
                       ["run_id", "table_schema"], "inner")
    w = Window.partitionBy(*HK).orderBy(F.col("table_rows").desc_nulls_last(), F.col("table_name").asc_nulls_last())
    # Hundredths of a MiB in whole numbers, so a half is never the result of an earlier rounding.
    size = F.expr("(200 * cast(data_length as decimal(30, 0)) + 1048576) div 2097152") / 100
    return (app.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*HK, F.col("rank").cast("int"), "table_name",
                    F.col("table_rows").alias("table_record"), size.alias("table_size")))


def db_open_transactions(snapshots: DataFrame, hosts: DataFrame) -> DataFrame:
    """Open transactions: distinct innodb_trx rows per host, 0 when none."""
    n = (snapshots.where(F.col("source") == "innodb_trx")
         .groupBy(*HK).agg(F.count_distinct("row_no").alias("n")))
    return (hosts.select(*HK).join(n, HK, "left")
            .select(*HK, F.coalesce("n", F.lit(0)).cast("long").alias("db_current_transaction")))


def cache_health(snapshots: DataFrame, hosts: DataFrame) -> DataFrame:
    """The 26 cache server fields per cache host, as text; absent keys and
    hosts without a snapshot give NULL."""
    wide = (snapshots.where((F.col("source") == "info") & F.col("key").isin(list(CACHE_FIELDS)))
            .groupBy(*HK).agg(*_pick(CACHE_FIELDS)))
    return hosts.select(*HK).join(wide, HK, "left").select(*HK, *CACHE_FIELDS.values())
