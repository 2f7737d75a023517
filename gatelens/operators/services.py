"""Bastion service health: replay storage, component log sizes and
container status, from directory probes captured on bastion hosts.

Directory probes are keyed by their target path, which lives under the
run's volume directory.  `service_paths` derives those paths per run, and
the jobs join probes to them on (run_id, target), so captures of other
directories are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.functions.text import lines_of, strip_ws

HK = ["run_id", "host"]

# Sub-directories under the volume directory, per component.  The core log
# directory moved between API versions v2 and v3; other versions have none.
COMPONENT_SUBPATHS = {
    "replay": "core/data/media/replay",
    "web": "nginx/data/logs",
    "koko": "koko/data/logs",
    "lion": "lion/data/logs",
}
CORE_LOG_SUBPATH = {"v2": "core/logs", "v3": "core/data/logs"}
LOG_COMPONENTS = ["web", "core", "koko", "lion"]


def service_paths(settings: DataFrame) -> DataFrame:
    """Five rows per run: (run_id, component, path) for replay, web, core,
    koko and lion, under the volume directory with trailing '/' removed.
    The component table is expanded inside each row (`inline`), so this
    needs no join."""
    base = F.regexp_replace(F.col("volume_dir"), "/+$", "")
    v = F.col("api_version")
    core = F.when(v == "v2", F.lit(CORE_LOG_SUBPATH["v2"])).when(v == "v3", F.lit(CORE_LOG_SUBPATH["v3"]))
    subs = [("replay", F.lit(COMPONENT_SUBPATHS["replay"])), ("web", F.lit(COMPONENT_SUBPATHS["web"])),
            ("core", core), ("koko", F.lit(COMPONENT_SUBPATHS["koko"])),
            ("lion", F.lit(COMPONENT_SUBPATHS["lion"]))]
    items = F.array(*[F.struct(F.lit(c).alias("component"), s.cast("string").alias("sub")) for c, s in subs])
    return (settings.select("run_id", base.alias("base"), F.inline(items))
            .select("run_id", "component",
                    F.when(F.col("sub").isNotNull(), F.concat(F.col("base"), F.lit("/"), F.col("sub")))
                    .alias("path")))


def _first_tab_field(c: Column) -> Column:
    return F.split(c, "\t")[0]


def _last_line(c: Column) -> Column:
    return strip_ws(F.try_element_at(lines_of(c), F.lit(-1)))


def _targeted(values: DataFrame, hosts: DataFrame, paths: DataFrame) -> DataFrame:
    """(run_id, host, component, path, probe, value): each service host's
    captures whose target is one of its run's component paths."""
    hp = hosts.select(*HK).join(paths.where(F.col("path").isNotNull()), "run_id", "inner")
    caps = values.where(F.col("target").isNotNull()).select(
        *HK, F.col("target").alias("path"), "probe", "value")
    return hp.join(caps, [*HK, "path"], "inner")


def replay_storage(values: DataFrame, hosts: DataFrame, paths: DataFrame) -> DataFrame:
    """Per bastion host: replay path, file system size (last line of
    fs_size), free space (last line of fs_avail) and used size (first tab
    field of dir_size) of the replay directory; sizes are text like '1.5G'
    and need not add up."""
    replay = paths.where(F.col("component") == "replay")
    caps = _targeted(values, hosts, replay).groupBy(*HK).agg(
        F.max(F.when(F.col("probe") == "fs_size", _last_line(F.col("value")))).alias("replay_total"),
        F.max(F.when(F.col("probe") == "dir_size", _first_tab_field(F.col("value")))).alias("replay_used"),
        F.max(F.when(F.col("probe") == "fs_avail", _last_line(F.col("value")))).alias("replay_unused"))
    return (hosts.select(*HK).join(replay.select("run_id", F.col("path").alias("replay_path")), "run_id", "left")
            .join(caps, HK, "left")
            .select(*HK, "replay_path", "replay_total", "replay_used", "replay_unused"))


def component_log_sizes(values: DataFrame, hosts: DataFrame, paths: DataFrame) -> DataFrame:
    """Per bastion host: size of each component's log directory (first tab
    field of its dir_size capture); NULL when the path or capture is
    missing or failed."""
    logs = paths.where(F.col("component").isin(LOG_COMPONENTS))
    caps = (_targeted(values.where(F.col("probe") == "dir_size"), hosts, logs)
            .groupBy(*HK).agg(*[
                F.max(F.when(F.col("component") == c, _first_tab_field(F.col("value")))).alias(f"{c}_log_size")
                for c in LOG_COMPONENTS]))
    return hosts.select(*HK).join(caps, HK, "left").select(*HK, *[f"{c}_log_size" for c in LOG_COMPONENTS])


def container_status(wide: DataFrame) -> DataFrame:
    """One row per container line of the containers capture (header and
    blank lines skipped): name, status and published ports split at '***'.
    Ports lose all blanks, are split at ',', sorted as text and joined by
    line feeds.  An absent or failed capture gives one all-NULL row."""
    v = F.col("containers")
    numbered = F.transform(lines_of(v), lambda x, i: F.struct((i + 1).cast("int").alias("line_no"),
                                                              x.alias("line")))
    kept = F.filter(numbered, lambda r: (r["line_no"] > 1) & (strip_ws(r["line"]) != ""))
    none = F.array(F.struct(F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("string").alias("line")))
    rows = wide.select(*HK, F.explode(F.when(v.isNull(), none).otherwise(kept)).alias("r"))
    parts = F.split(F.col("r.line"), r"\*\*\*", 3)
    ports = F.regexp_replace(F.try_element_at(parts, F.lit(3)), r"\s", "")
    port_text = F.array_join(F.array_sort(F.split(ports, ",")), "\n")
    return rows.select(
        *HK,
        F.col("r.line_no").alias("line_no"),
        F.try_element_at(parts, F.lit(1)).alias("service_name"),
        F.try_element_at(parts, F.lit(2)).alias("service_status"),
        port_text.alias("service_port"),
    )
