"""Investigation jobs over a folder of audit exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatelens.operators import investigations as V
from gatelens.operators.audit import DEFAULT_AS_OF
from gatelens.session import fresh_dir
from gatelens.sources.tables import Tables


def dangerous_command_trace(spark: SparkSession, root: str) -> DataFrame:
    """Dangerous commands with their session and the login before it."""
    t = Tables(spark, root)
    return V.dangerous_command_trace(t.command_log, t.session_log, t.login_log)


def audit_timeline(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write all events of the bastion by day, and return the written table."""
    t, output = Tables(spark, root), output or fresh_dir(spark, "audit_timeline")
    events = V.audit_events(t.login_log, t.session_log, t.command_log, t.ftp_log, t.tickets)
    V.write_timeline(events, output)
    return spark.read.schema(events.schema).parquet(output).select(*V.TIMELINE_COLUMNS)


def access_review(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which user reached which asset in the last three months."""
    t = Tables(spark, root)
    return V.access_review(t.user_accounts, t.assets, t.session_log, t.command_log, t.ftp_log, as_of)


def unusual_command_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sessions by how unusual their order of commands is."""
    return V.unusual_command_sequences(Tables(spark, root).command_log)
