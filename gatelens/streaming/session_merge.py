"""Upsert session exports into a session table keyed by id.

Session rows describe a session's last known state, and an export may
repeat a session in an older state.  For each id the kept row is the one
with an end time over one without, then the later end, then finished over
unfinished; remaining ties are broken by the whole row, so the choice is a
total order.  Picking the maximum under a total order is associative,
commutative and idempotent: merging batches in any order, or the same
batch twice, gives the same table.

Each batch is reduced to one row per id and written to a changelog (see
`changelog`); the table is the log folded by the same maximum.  So a session
whose start moved to another day is still one row, a batch that is replayed
after a stop replaces only itself, and nothing already written is touched.
Compaction keeps the number of files to fold small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelens.sources.schemas import AUDIT_SCHEMAS
from gatelens.streaming.audit_streams import asset_key, export_path, read_export_stream, stream_home
from gatelens.streaming.changelog import ChangelogSink, batch_ids, compact_if_due, read_latest

SESSION_COLUMNS = [f.name for f in AUDIT_SCHEMAS["session_log"].fields]


def latest_state(sessions: DataFrame) -> DataFrame:
    """One row per session id: its most advanced state."""
    pref = F.struct(
        F.col("date_end").isNotNull().alias("ended"),
        F.col("date_end").alias("end"),
        (F.col("is_finished") == 1).alias("finished"),
        F.struct(*SESSION_COLUMNS).alias("row"))
    best = sessions.groupBy("id").agg(F.max(pref).alias("m"))
    return best.select(*[F.col(f"m.row.{c}").alias(c) for c in SESSION_COLUMNS])


def _fold_states(log: DataFrame, _keys: list[str]) -> DataFrame:
    return latest_state(log)


def merge_batch(spark: SparkSession, batch: DataFrame, target: str, batch_id: int | None = None) -> None:
    """Add a batch of session rows to the table at `target`, by default as its newest batch."""
    if batch_id is None:
        batch_id = max(batch_ids(spark, target), default=-1) + 1
    ChangelogSink(target)(latest_state(batch.select(*SESSION_COLUMNS)), batch_id)


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """The merged session table with the export's columns."""
    return read_latest(spark, target, ["id"], AUDIT_SCHEMAS["session_log"], _fold_states)


def run_session_merge(spark: SparkSession, source: str, target: str, checkpoint: str,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Stream session exports from `source` and merge every micro-batch
    into `target`; processes what is available now and stops."""
    stream = read_export_stream(spark, source, "session_log", file_glob, max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(lambda df, batch_id: merge_batch(spark, df, target, batch_id))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    compact_if_due(spark, target, ["id"], fold=_fold_states)


def incremental_session_merge(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Merge the session export under `root` into a session table in the
    shared work folder and return the table."""
    source = export_path(root, "session_log")
    home = home or stream_home(spark, "session_merge", source)
    run_session_merge(spark, source, f"{home}/table", f"{home}/checkpoint")
    return read_sessions(spark, f"{home}/table")


def streaming_open_sessions(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Sessions still open per asset, and the latest start among them.

    They come from the merged session table, so a session that finishes in a
    later export disappears, and the stream itself keeps no state."""
    sessions = incremental_session_merge(spark, root, home)
    return (sessions.where(F.col("is_finished") == 0).groupBy(asset_key().alias("asset"))
            .agg(F.count(F.lit(1)).alias("open_sessions"), F.max("date_start").alias("last_start")))
