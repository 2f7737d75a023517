"""Rule-based findings on host facts, and their trend per deployment.

A rule is a name, a boolean column over the facts of one host, a severity
level and a description.  Rules are evaluated row by row: each host row
yields the array of rules that fire, which is exploded, so adding a rule
never adds a join or a shuffle.  A rule whose condition is NULL (the fact
was not captured) does not fire.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HK = ["run_id", "host"]

# Display labels of the severity levels; anything else reads 未知 (unknown).
LEVEL_LABELS = {"critical": "严重", "normal": "一般", "slight": "轻微"}
UNKNOWN_LABEL = "未知"


@dataclass(frozen=True)
class Rule:
    name: str
    condition: Column
    level: str
    desc: str


def default_rules() -> list[Rule]:
    """The two host rules: firewall off is critical, zombie processes are
    normal."""
    return [
        Rule("firewall_off", F.col("firewall_enable") == F.lit(False), "critical", "节点下防火墙未开启"),
        Rule("zombies", F.col("exist_zombie") == F.lit(True), "normal", "节点下存在僵尸进程"),
    ]


def level_label(level: Column) -> Column:
    out = F.lit(UNKNOWN_LABEL)
    for lv, label in reversed(list(LEVEL_LABELS.items())):
        out = F.when(level == lv, F.lit(label)).otherwise(out)
    return out


def host_findings(facts: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row per fired rule and host: run_id, node_name, level, desc,
    level_display.  `facts` holds (run_id, host) plus the columns the
    rules read."""
    rules = rules if rules is not None else default_rules()
    fired = F.array_compact(F.array(*[
        F.when(F.coalesce(r.condition, F.lit(False)),
               F.struct(F.lit(r.level).alias("level"), F.lit(r.desc).alias("desc")))
        for r in rules]))
    rows = facts.select("run_id", F.col("host").alias("node_name"), F.explode(fired).alias("f"))
    return rows.select("run_id", "node_name", F.col("f.level").alias("level"),
                       F.col("f.desc").alias("desc"), level_label(F.col("f.level")).alias("level_display"))


def disk_usage_findings(disks: DataFrame, critical_pct: int = 90, normal_pct: int = 80) -> DataFrame:
    """One finding per mounted file system that is nearly full: usage at
    or above `critical_pct` percent is critical, at or above `normal_pct`
    normal.  Columns: run_id, node_name, file_mount, usage_pct, level, desc,
    level_display.  `disks` is the per-mount listing (`host_disks`); a usage
    figure that is not a whole percentage ('83%') raises nothing.  Each
    listing row is judged on its own, so this is a filter with no shuffle.
    """
    digits = F.regexp_extract("file_usage_rate", r"^\s*([0-9]{1,3})%\s*$", 1)
    pct = F.when(digits != "", digits.cast("int"))
    level = F.when(pct >= critical_pct, F.lit("critical")).when(pct >= normal_pct, F.lit("normal"))
    rows = (disks.select("run_id", F.col("host").alias("node_name"), "file_mount",
                         pct.alias("usage_pct"), level.alias("level"))
            .where(F.col("level").isNotNull()))
    return rows.select("run_id", "node_name", "file_mount", "usage_pct", "level",
                       F.format_string("file system usage %d%%", F.col("usage_pct")).alias("desc"),
                       level_label(F.col("level")).alias("level_display"))


def findings_by_deployment(inspections: DataFrame, eligible: DataFrame, findings: DataFrame) -> DataFrame:
    """Per run: deployment, inspection time, eligible 'os' hosts, findings
    by level, and the critical count of the same deployment's previous run
    (by inspection time, ties by run_id; NULL for its first run)."""
    hosts = (eligible.where(F.col("section") == "os").groupBy("run_id")
             .agg(F.count(F.lit(1)).alias("hosts")))
    levels = findings.groupBy("run_id").agg(
        F.count_if(F.col("level") == "critical").alias("critical"),
        F.count_if(F.col("level") == "normal").alias("normal"))
    w = Window.partitionBy("deployment").orderBy("inspected_at", "run_id")
    return (inspections.select("run_id", "deployment", "inspected_at")
            .join(hosts, "run_id", "left").join(levels, "run_id", "left")
            .select("run_id", "deployment", "inspected_at",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("hosts", "critical", "normal")])
            .withColumn("prev_critical", F.lag("critical").over(w)))
