"""Host health facts parsed from captured probe output.

Each function takes the per-host pivot of probe values (see
`gatelens.operators.probes.pivot_probes`: one row per eligible host, one
text column per probe) and parses the text with array and regex functions
inside the row: no Python, no shuffle.  Only `host_listening_ports`, which
counts the lines giving each port, aggregates by (run_id, host, port).

A failed or absent probe gives NULL facts unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.functions.text import blank_fields, lines_of, strip_ws

HK = ["run_id", "host"]

# Probes each job reads.
IDENTITY_PROBES = ["hostname", "language", "addresses", "os", "kernel", "arch", "clock", "boot"]
OS_PROBES = IDENTITY_PROBES + [
    "uptime", "cpuinfo", "memory", "disks", "selinux", "firewall", "rsyslog", "cron",
    "sockets", "processes",
]

# File system types that are not real disks and are left out of the listing.
PSEUDO_FS = ["tmpfs", "overlay", "devtmpfs"]

# Columns of one mounted file system, in the order of the disks probe's fields.
DISK_FIELDS = ["file_system", "file_type", "file_size", "file_used", "file_available",
               "file_usage_rate", "file_mount"]


def _field(arr: Column, i: int) -> Column:
    return F.try_element_at(arr, F.lit(i))


def identity_columns() -> list[Column]:
    boot = blank_fields(F.col("boot"))
    last_up = F.when(F.col("boot").isNotNull(), F.concat_ws(" ", F.slice(boot, 3, 2)))
    return [
        F.col("hostname").alias("machine_hostname"),
        F.col("language").alias("machine_language"),
        F.col("addresses").alias("machine_ip"),
        F.col("os").alias("os_version"),
        F.col("kernel").alias("kernel_version"),
        F.col("arch").alias("cpu_arch"),
        F.col("clock").alias("current_time"),
        F.when(F.size(boot) >= 3, last_up).alias("last_up_time"),
    ]


def host_identity(wide: DataFrame) -> DataFrame:
    """Name, language, addresses, OS, kernel, architecture and clock as
    captured; ``last_up_time`` is the 3rd and 4th blank-separated fields of
    the boot line, e.g. '2024-01-25 06:56'."""
    return wide.select(*HK, *identity_columns())


# 'up' then optional 'N day(s),' then 'H:MM' or 'M min'.
UPTIME_PATTERN = r"\bup\s+(?:(\d+)\s+days?,?\s*)?(?:(\d+):(\d+)|(\d+)\s+min)"


def uptime_columns() -> list[Column]:
    u = F.col("uptime")
    hit = u.rlike(UPTIME_PATTERN)

    def grp(i: int) -> Column:
        g = F.regexp_extract(u, UPTIME_PATTERN, i)
        return F.when(g != "", g.cast("long")).otherwise(F.lit(0))

    days, hours, minutes = grp(1), grp(2), grp(3) + grp(4)
    seconds = F.when(hit, days * 86400 + hours * 3600 + minutes * 60)
    text = F.when(hit, F.when(days >= 1, F.concat(days.cast("string"), F.lit(" 天")))
                  .otherwise(F.format_string("%d:%02d", hours, minutes)))
    return [seconds.alias("uptime_seconds"), text.alias("operating_time")]


def host_uptime(wide: DataFrame) -> DataFrame:
    """Uptime in seconds and as display text ('N 天' from a day on, else
    'H:MM'); NULL when the text does not parse."""
    return wide.select(*HK, *uptime_columns())


def cpu_columns() -> list[Column]:
    kv = F.transform(lines_of(F.col("cpuinfo")), lambda line: F.struct(
        strip_ws(F.split(line, ":", 2)[0]).alias("k"),
        strip_ws(F.try_element_at(F.split(line, ":", 2), F.lit(2))).alias("v")))

    def values(key: str) -> Column:
        return F.transform(F.filter(kv, lambda x: x["k"] == key), lambda x: x["v"])

    present = F.col("cpuinfo").isNotNull()
    return [
        F.when(present, F.size(F.array_distinct(values("physical id")))).cast("long").alias("cpu_num"),
        F.when(present, F.try_element_at(values("cpu cores"), F.lit(-1)).try_cast("int"))
        .alias("cpu_physical_cores"),
        F.when(present, F.size(values("processor"))).cast("long").alias("cpu_logical_cores"),
        F.when(present, F.array_join(F.array_sort(F.array_distinct(values("model name"))), ", "))
        .alias("cpu_model"),
    ]


def host_cpu(wide: DataFrame) -> DataFrame:
    """Sockets (distinct 'physical id'), cores per socket (last 'cpu cores'),
    logical processors ('processor' lines) and the sorted distinct model
    names joined by ', '.  Keys are matched exactly after trimming."""
    return wide.select(*HK, *cpu_columns())


def memory_columns() -> list[Column]:
    lines = lines_of(F.col("memory"))

    def row(prefix: str) -> Column:
        first = F.try_element_at(F.filter(lines, lambda x: x.startswith(prefix)), F.lit(1))
        return blank_fields(first)

    mem, swap = row("Mem:"), row("Swap:")
    return [
        _field(mem, 2).alias("memory_total"),
        _field(mem, 3).alias("memory_used"),
        F.when(F.size(mem) > 1, _field(mem, -1)).alias("memory_available"),
        _field(swap, 2).alias("swap_total"),
        _field(swap, 3).alias("swap_used"),
        _field(swap, 4).alias("swap_free"),
    ]


def host_memory(wide: DataFrame) -> DataFrame:
    """Memory total, used and available (the last column, not 'free') from
    the 'Mem:' line; swap total, used and free from the 'Swap:' line."""
    return wide.select(*HK, *memory_columns())


def host_disks(wide: DataFrame) -> DataFrame:
    """One row per mounted file system: the header, blank lines and pseudo
    file systems are skipped.  A line splits at runs of blanks into at most
    7 fields, so the mount point keeps inner blanks.  ``line_no`` is the
    1-based line in the captured text.  A failed capture gives no rows."""
    rows = wide.where(F.col("disks").isNotNull()).select(
        *HK, F.posexplode(lines_of(F.col("disks"))).alias("pos", "line"))
    f = blank_fields(F.col("line"), 7)
    return (rows.where((F.col("pos") > 0) & (strip_ws("line") != ""))
            .select(*HK, (F.col("pos") + 1).cast("int").alias("line_no"), f.alias("f"))
            .where(~F.coalesce(_field(F.col("f"), 2).isin(PSEUDO_FS), F.lit(False)))
            .select(*HK, "line_no", *[_field(F.col("f"), i + 1).alias(n) for i, n in enumerate(DISK_FIELDS)]))


def disk_list_column() -> Column:
    """`host_disks` of one host as an array of structs in line order, built
    inside the row (a host's listing is bounded by its own capture, so no
    grouping is needed).  NULL when the capture failed or lists no real
    file system."""
    numbered = F.transform(lines_of(F.col("disks")), lambda line, i: F.struct(
        (i + 1).alias("line_no"), line.alias("line")))
    body = F.filter(numbered, lambda x: (x["line_no"] > 1) & (strip_ws(x["line"]) != ""))
    split = F.transform(body, lambda x: blank_fields(x["line"], 7))
    real = F.filter(split, lambda f: ~F.coalesce(_field(f, 2).isin(PSEUDO_FS), F.lit(False)))
    disks = F.transform(real, lambda f: F.struct(*[_field(f, i + 1).alias(n) for i, n in enumerate(DISK_FIELDS)]))
    return F.when(F.size(disks) > 0, disks)


# A unit status line reporting the unit as running.
ACTIVE_PATTERN = r"(?m)Active:[ \t]+active\b"


def security_columns() -> list[Column]:
    return [
        F.col("selinux").alias("selinux_enable"),
        F.col("firewall").rlike(ACTIVE_PATTERN).alias("firewall_enable"),
        F.col("rsyslog").rlike(ACTIVE_PATTERN).alias("rsyslog_enable"),
        (F.length("cron") > 0).alias("exist_crontab"),
    ]


def host_security_flags(wide: DataFrame) -> DataFrame:
    """SELinux mode as text; firewall and rsyslog on when a line reads
    'Active:' + blanks + 'active' ('inactive' is off); cron entries present
    when the spool listing is non-empty."""
    return wide.select(*HK, *security_columns())


def host_listening_ports(wide: DataFrame, min_bindings: int = 1) -> DataFrame:
    """Ports of LISTEN sockets: the text after the last ':' of the 5th
    field, kept when it is a whole number 0-65535.  ``bindings`` counts the
    lines giving the port; ports bound fewer than `min_bindings` times are
    dropped."""
    rows = wide.where(F.col("sockets").isNotNull()).select(
        *HK, F.posexplode(lines_of(F.col("sockets"))).alias("pos", "line"))
    f = blank_fields(F.col("line"))
    port_text = F.substring_index(_field(f, 5), ":", -1)
    port = F.when(port_text.rlike(r"^[0-9]{1,5}$"), port_text.cast("int"))
    ports = (rows.where((F.col("pos") > 0) & (_field(f, 2) == "LISTEN"))
             .select(*HK, port.alias("port"))
             .where(F.col("port").between(0, 65535)))
    return (ports.groupBy(*HK, "port").agg(F.count(F.lit(1)).alias("bindings"))
            .where(F.col("bindings") >= min_bindings))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` applied to `value`, which is computed once.  A column that is named
    inside a lambda function would be computed again for every element."""
    return F.transform(F.array(value), use)[0]


def listening_port_array(min_bindings: int = 1) -> Column:
    """The sorted distinct ports `host_listening_ports` finds in one host's
    sockets capture, as an int array built inside the row."""
    lines = F.filter(lines_of(F.col("sockets")), lambda x, i: i > 0)
    listen = F.filter(lines, lambda x: F.coalesce(_field(blank_fields(x), 2) == "LISTEN", F.lit(False)))

    def port_of(line: Column) -> Column:
        t = F.substring_index(_field(blank_fields(line), 5), ":", -1)
        return F.when(t.rlike(r"^[0-9]{1,5}$"), t.cast("int"))

    ports = F.filter(F.transform(listen, port_of), lambda p: p.isNotNull() & p.between(0, 65535))
    if min_bindings <= 1:
        return F.array_sort(F.array_distinct(ports))
    # In the sorted list a port's bindings are the span from its first to
    # its last position; both ends are found by comparing neighbours.
    def repeated(srt: Column) -> Column:
        pos = F.transform(srt, lambda p, i: F.struct(p.alias("p"), i.alias("i")))
        firsts = F.filter(pos, lambda x: F.coalesce(F.get(srt, x["i"] - 1) != x["p"], F.lit(True)))
        lasts = F.filter(pos, lambda x: F.coalesce(F.get(srt, x["i"] + 1) != x["p"], F.lit(True)))
        spans = F.arrays_zip(firsts.alias("a"), lasts.alias("b"))
        kept = F.filter(spans, lambda s: s["b"]["i"] - s["a"]["i"] + 1 >= min_bindings)
        return F.transform(kept, lambda s: s["a"]["p"])

    return _with(F.array_sort(ports), repeated)


def port_ranges_column(min_bindings: int = 1) -> Column:
    """Listening ports merged into ranges: '22, 80-82, 8080'.  '' when the
    host listens on nothing, NULL when its sockets capture is absent or
    failed.  In the sorted ports a range starts where the previous port is
    not one less and ends where the next is not one more; the i-th start
    pairs with the i-th end.  Linear in the host's ports, inside the row."""
    def merged(ps: Column) -> Column:
        starts = F.filter(ps, lambda p, i: F.coalesce(F.get(ps, i - 1) != p - 1, F.lit(True)))
        ends = F.filter(ps, lambda p, i: F.coalesce(F.get(ps, i + 1) != p + 1, F.lit(True)))
        return F.arrays_zip(starts.alias("lo"), ends.alias("hi"))

    ranges = _with(listening_port_array(min_bindings), merged)
    text = F.array_join(F.transform(ranges, lambda r: F.when(r["lo"] == r["hi"], r["lo"].cast("string"))
                                    .otherwise(F.concat(r["lo"].cast("string"), F.lit("-"), r["hi"].cast("string")))),
                        ", ")
    return F.when(F.col("sockets").isNotNull(), text)


def host_port_ranges(wide: DataFrame, min_bindings: int = 1) -> DataFrame:
    """`port_ranges_column` of every host, as ``expose_port``."""
    return wide.select(*HK, port_ranges_column(min_bindings).alias("expose_port"))


def zombie_columns() -> list[Column]:
    lines = F.filter(lines_of(F.col("processes")), lambda x, i: i > 0)
    zombies = F.size(F.filter(lines, lambda x: F.coalesce(
        _field(blank_fields(x), 2).contains("Z"), F.lit(False))))
    present = F.col("processes").isNotNull()
    return [F.when(present, zombies).cast("long").alias("zombie_count"),
            F.when(present, zombies > 0).alias("exist_zombie")]


def host_zombies(wide: DataFrame) -> DataFrame:
    """Processes whose state (2nd field) contains 'Z', header skipped."""
    return wide.select(*HK, *zombie_columns())
