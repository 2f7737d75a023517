"""Fleet health jobs over a folder of inspection captures.

`Fleet` wires the shared steps once (inventory parsing, validation, the
eligible host list, settings and paths) as lazy DataFrames; each job below
picks what it needs, so Spark only plans and scans what that job uses.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from gatelens.operators import datastores as D
from gatelens.operators import findings as R
from gatelens.operators import hosts as H
from gatelens.operators import inventory as I
from gatelens.operators import probes as P
from gatelens.operators import services as V
from gatelens.session import fresh_dir
from gatelens.sources.tables import read_table


class Fleet:
    """Lazy shared frames of one folder of inspection captures."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.inspections = read_table(spark, root, "inspections")
        self.host_probes = read_table(spark, root, "host_probes")
        self.snapshots = read_table(spark, root, "snapshots")
        self._eligible: DataFrame | None = None
        self._settings: DataFrame | None = None
        self._wide_os: DataFrame | None = None

    def materialize(self) -> "Fleet":
        """Write the deduplicated probe captures and the small shared frames
        (eligible hosts, settings) as Parquet into a fresh folder of the
        shared work area and read them back.  Jobs that build many tables
        from them then scan the captures once, keep short lineages that
        recover quickly when an executor is lost, and let the planner see
        real file sizes, so small sides are broadcast only when their
        measured size is under the broadcast threshold."""
        home = fresh_dir(self.spark, "fleet")
        lines = I.config_lines(self.inspections)
        # Snapshots are read as they are (their lineage is a single scan),
        # so copying them would add a write and cut nothing.
        frames = {
            "host_probes": self.host_probes.distinct(),
            "eligible": I.eligible_hosts(self.validated()),
            "settings": I.deployment_settings(self.inspections, I.resolve_config(lines)),
        }
        with ThreadPoolExecutor(max_workers=len(frames)) as pool:
            list(pool.map(lambda kv: kv[1].write.mode("overwrite").parquet(f"{home}/{kv[0]}"),
                          frames.items()))
        read = {name: self.spark.read.parquet(f"{home}/{name}") for name in frames}
        self.host_probes = read["host_probes"]
        self._eligible, self._settings = read["eligible"], read["settings"]
        # The per-host pivot of all OS probes feeds most host tables; it is
        # written once so each of them reads a small table instead of
        # re-pivoting the captures.
        self.wide("os", H.OS_PROBES).write.mode("overwrite").parquet(f"{home}/wide_os")
        self._wide_os = self.spark.read.parquet(f"{home}/wide_os")
        return self

    @property
    def machines(self) -> DataFrame:
        return I.parse_inventory(self.inspections)

    def validated(self, keep_port_text: bool = False) -> DataFrame:
        return I.validate_machines(self.machines, self.host_probes, keep_port_text)

    @property
    def eligible(self) -> DataFrame:
        if self._eligible is not None:
            return self._eligible
        return I.eligible_hosts(self.validated())

    def hosts(self, section: str) -> DataFrame:
        return I.hosts_in(self.eligible, section)

    @property
    def settings(self) -> DataFrame:
        if self._settings is not None:
            return self._settings
        lines = I.config_lines(self.inspections)
        return I.deployment_settings(self.inspections, I.resolve_config(lines))

    @property
    def paths(self) -> DataFrame:
        return V.service_paths(self.settings)

    def wide(self, section: str, names: list[str]) -> DataFrame:
        """Eligible hosts of `section` with one column per named probe."""
        if section == "os" and self._wide_os is not None and set(names) <= set(H.OS_PROBES):
            return self._wide_os.select("run_id", "host", *names)
        return P.pivot_probes(P.probe_values(self.host_probes, names), self.hosts(section), names)

    @property
    def db_status(self) -> DataFrame:
        return D.merged_db_status(self.snapshots, self.hosts("db"))

    @property
    def catalog(self) -> DataFrame:
        return D.db_catalog(self.snapshots, self.hosts("db"))

    def findings(self) -> DataFrame:
        wide = self.wide("os", ["selinux", "firewall", "rsyslog", "cron", "processes"])
        facts = H.host_security_flags(wide).join(H.host_zombies(wide), H.HK)
        return R.host_findings(facts)


# --- inventory and configuration ---------------------------------------------------

def parse_inventory(spark: SparkSession, root: str) -> DataFrame:
    return Fleet(spark, root).machines


def config_lines(spark: SparkSession, root: str) -> DataFrame:
    return I.config_lines(Fleet(spark, root).inspections)


def resolve_config(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    return I.resolve_config(I.config_lines(Fleet(spark, root).inspections), prefix)


def deployment_settings(spark: SparkSession, root: str) -> DataFrame:
    return Fleet(spark, root).settings


def validate_machines(spark: SparkSession, root: str) -> DataFrame:
    return Fleet(spark, root).validated()


def inventory_errors(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return I.inventory_errors(f.inspections, f.machines)


def machine_role_counts(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return I.machine_role_counts(f.inspections, f.machines)


def eligible_hosts(spark: SparkSession, root: str) -> DataFrame:
    return Fleet(spark, root).eligible


def fleet_overview(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return I.fleet_overview(f.inspections, f.validated(keep_port_text=True),
                            I.machine_role_counts(f.inspections, f.machines))


# --- probes and host health ----------------------------------------------------------

def read_probes(spark: SparkSession, root: str) -> DataFrame:
    return P.read_probes(Fleet(spark, root).host_probes)


def host_identity(spark: SparkSession, root: str) -> DataFrame:
    return H.host_identity(Fleet(spark, root).wide("os", H.IDENTITY_PROBES))


def host_uptime(spark: SparkSession, root: str) -> DataFrame:
    return H.host_uptime(Fleet(spark, root).wide("os", ["uptime"]))


def host_cpu(spark: SparkSession, root: str) -> DataFrame:
    return H.host_cpu(Fleet(spark, root).wide("os", ["cpuinfo"]))


def host_memory(spark: SparkSession, root: str) -> DataFrame:
    return H.host_memory(Fleet(spark, root).wide("os", ["memory"]))


def host_disks(spark: SparkSession, root: str) -> DataFrame:
    return H.host_disks(Fleet(spark, root).wide("os", ["disks"]))


def host_security_flags(spark: SparkSession, root: str) -> DataFrame:
    return H.host_security_flags(Fleet(spark, root).wide("os", ["selinux", "firewall", "rsyslog", "cron"]))


def host_listening_ports(spark: SparkSession, root: str, min_bindings: int = 1) -> DataFrame:
    return H.host_listening_ports(Fleet(spark, root).wide("os", ["sockets"]), min_bindings)


def host_port_ranges(spark: SparkSession, root: str, min_bindings: int = 1) -> DataFrame:
    return H.host_port_ranges(Fleet(spark, root).wide("os", ["sockets"]), min_bindings)


def host_zombies(spark: SparkSession, root: str) -> DataFrame:
    return H.host_zombies(Fleet(spark, root).wide("os", ["processes"]))


def host_findings(spark: SparkSession, root: str) -> DataFrame:
    return Fleet(spark, root).findings()


def disk_usage_findings(spark: SparkSession, root: str, critical_pct: int = 90, normal_pct: int = 80) -> DataFrame:
    """File systems at 80% usage or more (critical from 90%) on every host."""
    return R.disk_usage_findings(H.host_disks(Fleet(spark, root).wide("os", ["disks"])), critical_pct, normal_pct)


def findings_by_deployment(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return R.findings_by_deployment(f.inspections, f.eligible, f.findings())


# --- bastion services ------------------------------------------------------------------

def service_paths(spark: SparkSession, root: str) -> DataFrame:
    return Fleet(spark, root).paths


def replay_storage(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    values = P.probe_values(f.host_probes, ["fs_size", "fs_avail", "dir_size"])
    return V.replay_storage(values, f.hosts("service"), f.paths)


def component_log_sizes(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return V.component_log_sizes(P.probe_values(f.host_probes, ["dir_size"]), f.hosts("service"), f.paths)


def container_status(spark: SparkSession, root: str) -> DataFrame:
    return V.container_status(Fleet(spark, root).wide("service", ["containers"]))


# --- databases and caches ----------------------------------------------------------------

def merged_db_status(spark: SparkSession, root: str) -> DataFrame:
    return Fleet(spark, root).db_status


def db_settings(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return D.db_settings(f.db_status, f.hosts("db"))


def db_throughput(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return D.db_throughput(f.db_status, f.hosts("db"))


def db_replication(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return D.db_replication(f.snapshots, f.hosts("db"))


def db_catalog(spark: SparkSession, root: str) -> DataFrame:
    return Fleet(spark, root).catalog


def db_table_count(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return D.db_table_count(f.catalog, f.hosts("db"))


def largest_tables(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    f = Fleet(spark, root)
    return D.largest_tables(f.catalog, f.settings, k)


def db_open_transactions(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return D.db_open_transactions(f.snapshots, f.hosts("db"))


def cache_health(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return D.cache_health(f.snapshots, f.hosts("cache"))


FLEET_QUERIES = [
    "parse_inventory", "config_lines", "resolve_config", "deployment_settings", "validate_machines",
    "inventory_errors", "machine_role_counts", "eligible_hosts", "fleet_overview", "read_probes",
    "host_identity", "host_uptime", "host_cpu", "host_memory", "host_disks", "host_security_flags",
    "host_listening_ports", "host_port_ranges", "host_zombies", "host_findings", "disk_usage_findings",
    "findings_by_deployment", "service_paths", "replay_storage", "component_log_sizes",
    "container_status", "merged_db_status", "db_settings", "db_throughput", "db_replication",
    "db_catalog", "db_table_count", "largest_tables", "db_open_transactions", "cache_health",
]

