"""Alerts on logins that a dangerous command of the same user follows.

Both logs are read as streams and joined within a time span.  Rows may arrive
days late: each side keeps its rows until no partner can come any more, which
the two watermarks and the span decide.  The matches of every micro-batch are
written under its batch id, so a repeated batch replaces its own, and the alerts
are counted from distinct matches.  That way neither the order of arrival nor
restarts or repeated rows change them.

A busy user's rows don't meet in one task: both sides are dealt out by user and
time, in steps as long as the span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelens.functions.text import norm_key
from gatelens.operators.audit import success
from gatelens.streaming.audit_streams import LATE_ALLOWANCE, export_path, read_export_stream, stream_home
from gatelens.streaming.changelog import ChangelogSink, batch_ids

MINUTES = 30
MATCH = "login_id string, user string, login_at timestamp, ip string, city string, command_id string, command_at timestamp"


def risky_login_matches(logins: DataFrame, commands: DataFrame, minutes: int = MINUTES,
                        late: str = LATE_ALLOWANCE) -> DataFrame:
    """Pairs of a successful login and a command of risk level 5 by the same user,
    at the same time or at most `minutes` later.  Repeated rows give repeated pairs."""
    seconds = 60 * minutes
    step = lambda at: F.floor(F.unix_seconds(at) / seconds)
    entered = (logins.where(success() & F.col("username").isNotNull())
               .select(F.col("id").alias("login_id"), norm_key("username").alias("user"), F.col("datetime").alias("login_at"),
                       "ip", "city").withWatermark("login_at", late)
               # A command that follows lies in the login's step or in the next one.
               .withColumn("step", F.explode(F.array(step(F.col("login_at")), step(F.col("login_at")) + 1))))
    risky = (commands.where(F.col("risk_level") == 5)
             .select(F.col("id").alias("command_id"), norm_key("user").alias("by"),
                     F.timestamp_seconds("timestamp").alias("command_at")).withWatermark("command_at", late)
             .withColumn("at_step", step(F.col("command_at"))))
    span = F.expr(f"command_at >= login_at AND command_at <= login_at + INTERVAL {seconds} SECONDS")
    return (entered.join(risky, (F.col("user") == F.col("by")) & (F.col("step") == F.col("at_step")) & span)
            .select("login_id", "user", "login_at", "ip", "city", "command_id", "command_at"))


def alerts(matches: DataFrame) -> DataFrame:
    """One row per login with the number of commands that follow it and the first one's time."""
    return (matches.dropDuplicates(["login_id", "command_id"])
            .groupBy("login_id", "user", "login_at", "ip", "city")
            .agg(F.count(F.lit(1)).alias("commands"), F.min("command_at").alias("first_command_at")))


def streaming_risky_logins(spark: SparkSession, root: str, home: str | None = None, minutes: int = MINUTES,
                           files_per_batch: int | None = None) -> DataFrame:
    """Process what the login and command exports under `root` hold now, and return all alerts so far."""
    sources = [export_path(root, name) for name in ("login_log", "command_log")]
    home = home or stream_home(spark, f"risky_logins-{minutes}", sources)
    logins, commands = (read_export_stream(spark, source, name, max_files_per_trigger=files_per_batch)
                        for source, name in zip(sources, ("login_log", "command_log")))
    query = (risky_login_matches(logins, commands, minutes).writeStream.outputMode("append")
             .foreachBatch(ChangelogSink(f"{home}/matches")).option("checkpointLocation", f"{home}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    found = spark.createDataFrame([], MATCH)
    if batch_ids(spark, f"{home}/matches"):
        found = spark.read.schema(MATCH).parquet(f"{home}/matches")
    return alerts(found)
