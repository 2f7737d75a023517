"""Inspection inventory and configuration, for any number of runs.

An inspection run (one row of `inspections`) carries the deployment's
machine list as CSV text and its ``KEY=VALUE`` configuration file.  These
jobs turn both into typed rows, validate machines, list every problem as
data rather than failing the run, and decide which report sections each
valid machine takes part in.

Per-run text is split with array functions inside the row (`split`,
`filter`, `posexplode`), so parsing needs no shuffle; only steps that
compare machines of a run with each other group by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatelens.functions.text import lines_of, strip_ws
from gatelens.functions.time import utc_text

# Inventory CSV fields, in file order.  The password is read only so that
# the positions line up; it is dropped immediately and never output.
INVENTORY_SCHEMA = (
    "name string, role string, address string, port string, user string, password string"
)

# Roles that add a report section, next to 'os' for every valid machine.
ROLE_SECTIONS = {"BASTION": "service", "MYSQL": "db", "REDIS": "cache"}

# A dotted IPv4 address: four numbers 0-255 without leading zeros.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]|[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def parse_inventory(inspections: DataFrame) -> DataFrame:
    """Machine rows of every run's inventory.

    Lines are split at LF (a CR before it is dropped), the header line is
    skipped and blank lines are ignored; ``line_no`` numbers the remaining
    data lines from 1.  Fields are CSV in the order name, role, address,
    port, user, password; an empty or missing field is NULL.  The role is
    upper-cased, everything else is kept as written.  The password never
    leaves this function.
    """
    data = F.filter(lines_of("inventory_csv"), lambda x, i: (i > 0) & (strip_ws(x) != ""))
    rows = inspections.select("run_id", F.posexplode(data).alias("pos", "line"))
    fields = F.from_csv(F.col("line"), INVENTORY_SCHEMA)
    return rows.select(
        "run_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        fields["name"].alias("host"),
        F.upper(fields["role"]).alias("type"),
        fields["address"].alias("ssh_ip"),
        fields["port"].alias("ssh_port"),
        fields["user"].alias("ssh_username"),
    )


def connect_status(probes: DataFrame) -> DataFrame:
    """Per (run_id, host): whether a captured `connect` probe succeeded."""
    ok = F.coalesce(F.col("stderr"), F.lit("")) == ""
    return (probes.where(F.col("probe") == "connect")
            .groupBy("run_id", "host").agg(F.max(ok).alias("reachable")))


def validate_machines(machines: DataFrame, probes: DataFrame, keep_port_text: bool = False) -> DataFrame:
    """Each machine with its numeric port, validity and the first failing
    reason: 'incomplete' (a NULL name, role, address, port or user),
    'duplicate_name' (name used more than once in the run, exact
    comparison), 'bad_address' (not a dotted IPv4), 'unreachable' (no
    successful connect capture).  Duplicated names are never valid, so
    later joins on (run_id, host) cannot fan out.  With `keep_port_text`
    the port as written is kept as ``ssh_port`` for display.
    """
    per_name = Window.partitionBy("run_id", "host")
    complete = F.lit(True)
    for c in ("host", "type", "ssh_ip", "ssh_port", "ssh_username"):
        complete = complete & F.col(c).isNotNull()
    port = F.when(F.col("ssh_port").rlike(r"^[0-9]+$"), F.col("ssh_port").try_cast("int"))
    v = (machines
         .withColumn("name_uses", F.when(F.col("host").isNotNull(), F.count(F.lit(1)).over(per_name)))
         .join(connect_status(probes), ["run_id", "host"], "left"))
    reason = (F.when(~complete, F.lit("incomplete"))
              .when(F.col("name_uses") > 1, F.lit("duplicate_name"))
              .when(~F.col("ssh_ip").rlike(IPV4_PATTERN), F.lit("bad_address"))
              .when(~F.coalesce(F.col("reachable"), F.lit(False)), F.lit("unreachable")))
    return v.select(
        "run_id", "line_no", "host", "type", "ssh_ip", port.alias("port"), "ssh_username",
        reason.isNull().alias("valid"), reason.alias("reason"),
        *(["ssh_port"] if keep_port_text else []),
    )


def inventory_errors(inspections: DataFrame, machines: DataFrame) -> DataFrame:
    """Every inventory problem as a row: 'duplicate_name' once per run and
    repeated name, 'incomplete' per line missing a required field, and
    'no_machines' per run whose inventory has no data line."""
    dup = (machines.where(F.col("host").isNotNull())
           .groupBy("run_id", "host").count().where(F.col("count") > 1)
           .select("run_id", F.lit(None).cast("int").alias("line_no"), "host",
                   F.lit("duplicate_name").alias("error")))
    missing = F.lit(False)
    for c in ("host", "type", "ssh_ip", "ssh_port", "ssh_username"):
        missing = missing | F.col(c).isNull()
    incomplete = machines.where(missing).select(
        "run_id", "line_no", "host", F.lit("incomplete").alias("error"))
    empty = (inspections.select("run_id").join(machines.select("run_id"), "run_id", "left_anti")
             .select("run_id", F.lit(None).cast("int").alias("line_no"),
                     F.lit(None).cast("string").alias("host"), F.lit("no_machines").alias("error")))
    return dup.unionByName(incomplete).unionByName(empty)


def machine_role_counts(inspections: DataFrame, machines: DataFrame) -> DataFrame:
    """Machines per role in each run, valid or not.  Unknown and NULL roles
    count as other; 'VIRTUAL' rows are skipped; runs without machines give
    zeros."""
    t = F.col("type")
    real = machines.where(t.isNull() | (t != "VIRTUAL"))
    counts = real.groupBy("run_id").agg(
        F.count_if(t == "BASTION").alias("bastion_count"),
        F.count_if(t == "MYSQL").alias("mysql_count"),
        F.count_if(t == "REDIS").alias("redis_count"),
        F.count_if(t.isNull() | ~t.isin("BASTION", "MYSQL", "REDIS")).alias("other_count"),
        F.count(F.lit(1)).alias("total_count"))
    cols = ["bastion_count", "mysql_count", "redis_count", "other_count", "total_count"]
    return (inspections.select("run_id").join(counts, "run_id", "left")
            .select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]))


def eligible_hosts(validated: DataFrame) -> DataFrame:
    """(run_id, host, type, section) for every valid machine: 'os' for all,
    plus 'service' for BASTION, 'db' for MYSQL and 'cache' for REDIS."""
    extra = F.lit(None).cast("string")
    for role, section in ROLE_SECTIONS.items():
        extra = F.when(F.col("type") == role, F.lit(section)).otherwise(extra)
    sections = F.array_compact(F.array(F.lit("os"), extra))
    return (validated.where(F.col("valid"))
            .select("run_id", "host", "type", F.explode(sections).alias("section")))


def hosts_in(eligible: DataFrame, section: str) -> DataFrame:
    """(run_id, host) of the hosts eligible for one report section."""
    return eligible.where(F.col("section") == section).select("run_id", "host")


# --- configuration ----------------------------------------------------------------

def config_lines(inspections: DataFrame) -> DataFrame:
    """Lines of each run's configuration text in order (1-based line_no).

    Split at LF with a CR before it removed; the empty piece after a final
    line feed is not a line; blank and comment lines are kept."""
    text = F.col("config_text")
    pieces = lines_of(text)
    pieces = F.when(text == "", F.array().cast("array<string>")).when(
        text.endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return inspections.select("run_id", F.posexplode(pieces).alias("pos", "line")).select(
        "run_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def resolve_config(lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """Effective settings per run: blank lines, '#' comments and lines
    without '=' are skipped; a line splits at its first '='; key and value
    are trimmed; the last line of a repeated key wins.  Quotes and inline
    comments stay in the value.  Keys are case-sensitive; `prefix` keeps
    only keys starting with it."""
    body = strip_ws(F.col("line"))
    kept = lines.where((body != "") & ~body.startswith("#") & F.col("line").contains("="))
    parts = F.split(F.col("line"), "=", 2)
    kv = kept.select("run_id", "line_no",
                     strip_ws(parts[0]).alias("key"), strip_ws(parts[1]).alias("value"))
    if prefix:
        kv = kv.where(F.col("key").startswith(prefix))
    return kv.groupBy("run_id", "key").agg(F.max_by("value", "line_no").alias("value"))


def deployment_settings(inspections: DataFrame, resolved: DataFrame) -> DataFrame:
    """API version (first two characters of CURRENT_VERSION, default 'v2'),
    volume directory (VOLUME_DIR, default '/'; an empty value stays '') and
    application database name (DB_NAME, NULL when absent), one row per run.
    No other setting, secrets included, leaves this function."""
    keys = ["CURRENT_VERSION", "VOLUME_DIR", "DB_NAME"]
    wide = (resolved.where(F.col("key").isin(keys)).groupBy("run_id")
            .agg(*[F.max(F.when(F.col("key") == k, F.col("value"))).alias(k) for k in keys]))
    return (inspections.select("run_id").join(wide, "run_id", "left").select(
        "run_id",
        F.coalesce(F.substring("CURRENT_VERSION", 1, 2), F.lit("v2")).alias("api_version"),
        F.coalesce(F.col("VOLUME_DIR"), F.lit("/")).alias("volume_dir"),
        F.col("DB_NAME").alias("db_name")))


def fleet_overview(inspections: DataFrame, validated: DataFrame, role_counts: DataFrame) -> DataFrame:
    """Per run: inspection time as UTC text, role counts and the machine
    listing of the report (ordered by line, 'VIRTUAL' skipped, no
    password).  `validated` comes from ``validate_machines(...,
    keep_port_text=True)``.  A run's listing is bounded by its inventory."""
    t = F.col("type")
    listing = (validated.where(t.isNull() | (t != "VIRTUAL"))
               .groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct(
                   F.col("line_no").alias("o"),
                   F.col("host").alias("machine_name"),
                   t.alias("machine_type"),
                   F.col("ssh_ip").alias("machine_ip"),
                   F.col("ssh_port").alias("machine_port"),
                   F.col("ssh_username").alias("machine_username"),
                   F.col("valid").alias("machine_valid")))).alias("items")))
    fields = ["machine_name", "machine_type", "machine_ip", "machine_port",
              "machine_username", "machine_valid"]
    machines = F.transform(F.col("items"), lambda x: F.struct(*[x[f].alias(f) for f in fields]))
    empty = F.array().cast(
        "array<struct<machine_name:string,machine_type:string,machine_ip:string,"
        "machine_port:string,machine_username:string,machine_valid:boolean>>")
    return (inspections.select("run_id", "inspected_at")
            .join(role_counts, "run_id", "left")
            .join(listing, "run_id", "left")
            .select("run_id", utc_text("inspected_at").alias("inspect_datetime"),
                    "bastion_count", "mysql_count", "redis_count", "other_count", "total_count",
                    F.coalesce(machines, empty).alias("machines")))
