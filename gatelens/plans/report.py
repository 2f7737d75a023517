"""The inspection report as data, and the batch job that materialises every
per-host health table.

`host_report` merges all section facts of a valid host into one record;
`inspection_report` nests, per run, the machine listing, the host records
and the findings, and is written partitioned by run so a run's report can
be read (or rewritten) on its own.  `fleet_health_tables` writes every
typed per-host table of all runs at once from a single materialised scan of
the captures.

All per-host frames are keyed by (run_id, host), so the left joins that
assemble a host record shuffle each side once on the same key and Spark
reuses that partitioning across the joins.  A run's nested arrays are
bounded by the size of its own inventory.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelens.operators import datastores as D
from gatelens.operators import hosts as H
from gatelens.operators import inventory as I
from gatelens.operators import probes as P
from gatelens.operators import services as V
from gatelens.operators.audit import DEFAULT_AS_OF
from gatelens.operators.findings import host_findings
from gatelens.operators.summary import usage_by_site
from gatelens.plans.fleet_jobs import Fleet
from gatelens.session import fresh_dir
from gatelens.sources.tables import Tables

HK = ["run_id", "host"]


def _nest(rows: DataFrame, order: str, fields: list[str], name: str) -> DataFrame:
    """Per host: the child rows as an array of structs in `order`."""
    items = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), *fields)))
    return rows.groupBy(*HK).agg(F.transform(items, lambda x: F.struct(*[x[f].alias(f) for f in fields]))
                                 .alias(name))


def host_sections(f: Fleet, min_bindings: int = 1) -> dict[str, DataFrame]:
    """Every per-host health table of the fleet, by name."""
    wide_os = f.wide("os", H.OS_PROBES)
    ports = H.host_listening_ports(wide_os, min_bindings)
    dirs = P.probe_values(f.host_probes, ["fs_size", "fs_avail", "dir_size"])
    service = f.hosts("service")
    db, cache = f.hosts("db"), f.hosts("cache")
    status, catalog = f.db_status, f.catalog
    return {
        "host_identity": H.host_identity(wide_os),
        "host_uptime": H.host_uptime(wide_os),
        "host_cpu": H.host_cpu(wide_os),
        "host_memory": H.host_memory(wide_os),
        "host_disks": H.host_disks(wide_os),
        "host_security_flags": H.host_security_flags(wide_os),
        "host_listening_ports": ports,
        "host_port_ranges": H.host_port_ranges(wide_os, min_bindings),
        "host_zombies": H.host_zombies(wide_os),
        "replay_storage": V.replay_storage(dirs, service, f.paths),
        "component_log_sizes": V.component_log_sizes(dirs, service, f.paths),
        "container_status": V.container_status(f.wide("service", ["containers"])),
        "db_settings": D.db_settings(status, db),
        "db_throughput": D.db_throughput(status, db),
        "db_replication": D.db_replication(f.snapshots, db),
        "db_table_count": D.db_table_count(catalog, db).withColumnRenamed("n", "db_table_count"),
        "db_open_transactions": D.db_open_transactions(f.snapshots, db),
        "largest_tables": D.largest_tables(catalog, f.settings),
        "cache_health": D.cache_health(f.snapshots, cache),
    }


def host_report(f: Fleet) -> DataFrame:
    """One merged record per valid host: machine name and type, then every
    field of the sections it takes part in (NULL for the others), with
    disks, containers and largest tables nested as arrays.

    Row-local facts of one section come from one projection of that
    section's probe pivot (the disk listing and port ranges included, as
    arrays built inside the row), so the record needs one join per section
    source rather than one per fact."""
    wide_os = f.wide("os", H.OS_PROBES)
    os_facts = wide_os.select(*HK, *H.identity_columns(), *H.uptime_columns(), *H.cpu_columns(),
                              *H.memory_columns(), *H.security_columns(), *H.zombie_columns(),
                              H.port_ranges_column().alias("expose_port"),
                              H.disk_list_column().alias("disk_info_list"))
    container_fields = ["service_name", "service_status", "service_port"]
    table_fields = ["table_name", "table_record", "table_size"]
    service, db, cache = f.hosts("service"), f.hosts("db"), f.hosts("cache")
    dirs = P.probe_values(f.host_probes, ["fs_size", "fs_avail", "dir_size"])
    db_facts = (D.status_pivot(f.db_status, db, list(D.DB_SETTINGS) + D.THROUGHPUT_KEYS)
                .select(*HK, *D.settings_columns(), *D.throughput_columns("db_uptime_seconds")))
    catalog = f.catalog
    hosts = (f.eligible.select(*HK, "type").distinct()
             .select(*HK, F.col("host").alias("machine_name"), F.col("type").alias("machine_type")))
    parts = [
        os_facts,
        V.replay_storage(dirs, service, f.paths),
        V.component_log_sizes(dirs, service, f.paths),
        _nest(V.container_status(f.wide("service", ["containers"])).where(F.col("line_no").isNotNull()),
              "line_no", container_fields, "component_info"),
        db_facts,
        D.db_replication(f.snapshots, db),
        D.db_table_count(catalog, db).withColumnRenamed("n", "db_table_count"),
        D.db_open_transactions(f.snapshots, db),
        _nest(D.largest_tables(catalog, f.settings), "rank", table_fields, "top_10_table"),
        D.cache_health(f.snapshots, cache),
    ]
    out = hosts
    for p in parts:
        out = out.join(p, HK, "left")
    return out


def _empty_array(df: DataFrame, col: str) -> Column:
    return F.coalesce(F.col(col), F.array().cast(df.schema[col].dataType))


def inspection_report(f: Fleet, usage: DataFrame) -> DataFrame:
    """One nested row per run: inspection time, role counts, the machine
    listing, the merged host records, the findings, and the usage and charts of
    the run's site from `usage` (see `usage_by_site`; NULL for a site without
    organizations)."""
    overview = I.fleet_overview(f.inspections, f.validated(keep_port_text=True),
                                I.machine_role_counts(f.inspections, f.machines))
    hosts = host_report(f)
    host_cols = [c for c in hosts.columns if c not in HK]
    by_run = hosts.groupBy("run_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct(F.col("host").alias("o"), *host_cols))),
        lambda x: F.struct(*[x[c].alias(c) for c in host_cols])).alias("hosts"))
    w = f.wide("os", ["selinux", "firewall", "rsyslog", "cron", "processes"])
    found = host_findings(H.host_security_flags(w).join(H.host_zombies(w), HK))
    abnormal = found.groupBy("run_id").agg(F.array_sort(F.collect_list(
        F.struct("node_name", "level", "desc", "level_display"))).alias("abnormal"))
    rep = (f.inspections.select("run_id", "deployment")
           .join(overview, "run_id", "left").join(by_run, "run_id", "left").join(abnormal, "run_id", "left")
           .join(usage, "deployment", "left"))
    return rep.select(*[c for c in rep.columns if c not in ("hosts", "abnormal")],
                      _empty_array(rep, "hosts").alias("hosts"),
                      _empty_array(rep, "abnormal").alias("abnormal"))


def write_report(report: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store report rows partitioned by run_id.  Dynamic partition
    overwrite replaces only the runs being written, so re-running one
    inspection leaves the others untouched.  JSON keeps NULL fields."""
    w = (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id"))
    if fmt == "json":
        w.option("ignoreNullFields", "false").json(path)
    else:
        w.format(fmt).save(path)


def site_usage(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Usage and charts of every site that hosts organizations."""
    t = Tables(spark, root)
    return usage_by_site(t.deployment_organizations, t.organizations, t.user_accounts, t.platforms, t.assets,
                         t.login_log, t.session_log, t.ftp_log, t.command_log, as_of)


def run_inspection_report(spark: SparkSession, root: str, output: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build and write the report of every run under `root`, with the usage as
    of `as_of`; returns the written report read back."""
    output = output or fresh_dir(spark, "inspection_report")
    # The logs are read once, and the report joins a row per site.
    usage, path = site_usage(spark, root, as_of), fresh_dir(spark, "site_usage")
    usage.write.parquet(path)
    write_report(inspection_report(Fleet(spark, root).materialize(), spark.read.parquet(path)), output)
    return spark.read.parquet(output)


def run_host_report(spark: SparkSession, root: str) -> DataFrame:
    return host_report(Fleet(spark, root).materialize())


def run_fleet_health_tables(spark: SparkSession, root: str, output: str | None = None,
                            parallel_writes: int = 8) -> DataFrame:
    """Write every per-host health table of every run under `output`, one
    Parquet table each, sorted by (run_id, host) so lookups of one run skip
    row groups.  The probe captures are deduplicated and cleaned once into a
    checkpoint that all tables read, instead of one scan per table.
    Returns (table, rows) for what was written."""
    output = output or fresh_dir(spark, "fleet_health")
    f = Fleet(spark, root).materialize()
    tables = host_sections(f)

    def write(name: str) -> None:
        tables[name].sortWithinPartitions(*HK).write.mode("overwrite").parquet(f"{output}/{name}")

    # Independent writes are submitted together so the scheduler can run
    # their small stages side by side instead of one table at a time.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        list(pool.map(write, tables))
    counts = None
    for name in tables:
        c = spark.read.parquet(f"{output}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
