"""Audit metrics kept current from the exports read as streams.

Exports land as Parquet files in a folder; Structured Streaming picks up
new files in arrival order.  Rows may arrive days late and a few arrive
twice.  Each job:

* drops repeated ids with `dropDuplicatesWithinWatermark`, whose state for
  an id is kept for the late allowance and then released;
* aggregates per event-time window in update mode, so a late row updates
  its day or hour for as long as the watermark allows (six days by
  default, above the five days rows are known to be late);
* writes each micro-batch's changed keys to a `ChangelogSink` and reads the
  current table back with `read_latest`.

The query checkpoint records which files and state a batch covered, so a
restarted job resumes where it stopped and a replayed batch overwrites its
own output instead of counting twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelens.functions.text import norm_key
from gatelens.functions.time import utc_day
from gatelens.session import work_dir
from gatelens.sources.schemas import AUDIT_SCHEMAS
from gatelens.streaming.changelog import ChangelogSink, compact_if_due, read_latest, sub_folders

LATE_ALLOWANCE = "6 days"
HOME_VERSION = 2


def read_export_stream(spark: SparkSession, source_dir: str, table: str,
                       file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one export from `source_dir` with the
    export's declared schema; `file_glob` selects its files by name."""
    r = spark.readStream.schema(AUDIT_SCHEMAS[table])
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(source_dir)


def daily_logins_stream(logins: DataFrame, late: str = LATE_ALLOWANCE) -> DataFrame:
    """Successful logins per UTC day (distinct ids), as an update stream."""
    ok = (logins.where(F.col("status") == 1).select("id", "datetime")
          .withWatermark("datetime", late).dropDuplicatesWithinWatermark(["id"]))
    return (ok.groupBy(F.window("datetime", "1 day")).agg(F.count(F.lit(1)).alias("n"))
            .select(utc_day(F.col("window.start")).alias("day"), "n"))


def asset_key(c: str = "asset"):
    """Asset name without a final '(address)' part, trailing blanks removed,
    lower-cased."""
    return F.lower(F.rtrim(F.regexp_replace(F.col(c), r"\([^()]*\)\s*$", "")))


def dangerous_commands_stream(commands: DataFrame, late: str = LATE_ALLOWANCE, min_level: int = 5) -> DataFrame:
    """Commands of risk level `min_level` or above per user key and UTC hour:
    distinct ids and the highest level."""
    ev = (commands.where(F.col("risk_level") >= min_level)
          .select("id", norm_key("user").alias("user"), "risk_level",
                  F.timestamp_seconds("timestamp").alias("ts"))
          .withWatermark("ts", late).dropDuplicatesWithinWatermark(["id"]))
    return (ev.groupBy("user", F.window("ts", "1 hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.max("risk_level").cast("int").alias("max_risk"))
            .select("user", F.col("window.start").alias("hour"), "n", "max_risk"))


def run_to_changelog(stream: DataFrame, checkpoint: str, output: str) -> None:
    """Process everything available now, then stop (restartable)."""
    q = (stream.writeStream.outputMode("update").foreachBatch(ChangelogSink(output))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def export_path(root: str, table: str) -> str:
    """Pattern that finds an export stored as one file or as a folder of part files.

    A stream takes a folder or a pattern, but not the plain path of a file."""
    return f"{root.rstrip('/')}/{table}.parque[t]"


def stream_home(spark: SparkSession, name: str, source: str | list[str]) -> str:
    """Checkpoint and output folder of one job over its sources, under the shared work folder.

    A later run resumes there.  A stream never reads a file twice, so when a file
    that was read has changed or gone (a replaced export), the job starts over
    in a new folder.  `HOME_VERSION` goes up when a job's state changes.  Jobs
    take an explicit `home` to start from scratch instead."""
    tag = hashlib.sha1(" ".join([source] if isinstance(source, str) else source).encode()).hexdigest()[:12]
    base = f"{work_dir(spark)}/streams/{name}-v{HOME_VERSION}-{tag}"
    files = (spark.read.format("binaryFile").load(source)
             .select("path", "length", F.unix_micros("modificationTime").alias("changed")))
    runs = sorted(int(n.removeprefix("run-")) for n, _, _ in sub_folders(spark, base) if n.startswith("run-"))
    run = runs[-1] if runs else 0
    if runs and not spark.read.schema(files.schema).parquet(f"{base}/run-{run}/files").subtract(files).isEmpty():
        run += 1
    known = f"{base}/run-{run}/files"
    if run in runs:  # the list grows by new files only
        files = files.subtract(spark.read.schema(files.schema).parquet(known))
    files.write.mode("append").parquet(known)
    return f"{base}/run-{run}"


def streaming_daily_logins(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Stream the login export under `root` and return the per-day table."""
    source = export_path(root, "login_log")
    home = home or stream_home(spark, "daily_logins", source)
    stream = daily_logins_stream(read_export_stream(spark, source, "login_log"))
    run_to_changelog(stream, f"{home}/checkpoint", f"{home}/table")
    compact_if_due(spark, f"{home}/table", ["day"])
    return read_latest(spark, f"{home}/table", ["day"], stream.schema).orderBy("day")


def streaming_dangerous_commands(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Stream the command export under `root` and return dangerous commands
    per user and hour."""
    source = export_path(root, "command_log")
    home = home or stream_home(spark, "dangerous_commands", source)
    stream = dangerous_commands_stream(read_export_stream(spark, source, "command_log"))
    run_to_changelog(stream, f"{home}/checkpoint", f"{home}/table")
    compact_if_due(spark, f"{home}/table", ["user", "hour"])
    return read_latest(spark, f"{home}/table", ["user", "hour"], stream.schema)
