"""An idempotent, restartable table sink for streaming aggregates.

Streaming aggregations run in update mode: each micro-batch emits the keys
it changed with their new totals.  `ChangelogSink` writes every batch under
``<path>/batch_id=<n>/``, overwriting that folder, so a batch replayed after
a failure replaces its own earlier attempt instead of adding to it.
`read_latest` folds the log into the current table: for each key, the row
of the highest batch id.  Together with the query's checkpoint this gives
exactly-once results across restarts.

A long-running stream adds a folder per micro-batch, so folding the whole
log gets slower with its age.  `compact` writes the folded table up to the
newest batch as a snapshot under ``<path>/_snapshots/`` (a folder Spark's
partition discovery skips); `read_latest` then folds the newest complete
snapshot with only the batches after it.  Compaction adds files and never
removes any: each snapshot goes to a fresh folder, and a snapshot counts
only once its write has committed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOTS = "_snapshots"


class ChangelogSink:
    """`foreachBatch` target writing each micro-batch as its own folder."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def sub_folders(spark: SparkSession, folder: str) -> list[tuple[str, str, bool]]:
    """(name, full path, committed) of the sub-folders of `folder`."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if st.isDirectory():
            q = st.getPath()
            out.append((q.getName(), q.toString(), fs.exists(jvm.org.apache.hadoop.fs.Path(q, "_SUCCESS"))))
    return out


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Ids of the committed batches of the log at `path`, ascending."""
    return sorted(int(n.split("=", 1)[1]) for n, _, ok in sub_folders(spark, path)
                  if ok and n.startswith("batch_id="))


def latest_snapshot(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """(last batch id covered, folder) of the newest committed snapshot."""
    done = [(int(n[len("upto="):].split(".", 1)[0]), full) for n, full, ok in sub_folders(spark, f"{path}/{SNAPSHOTS}")
            if ok and n.startswith("upto=")]
    return max(done) if done else None


def _fold(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _log(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    """The log as rows with their batch id: the newest snapshot as one batch,
    then the batches after it (up to `upto`), pruned by the batch_id
    partition column."""
    path = path.rstrip("/")
    log = spark.read.parquet(path)
    snap = latest_snapshot(spark, path)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    if snap is None:
        return log
    n, folder = snap
    base = spark.read.parquet(folder).withColumn("batch_id", F.lit(n).cast(log.schema["batch_id"].dataType))
    return base.unionByName(log.where(F.col("batch_id") > n))


def read_latest(spark: SparkSession, path: str, keys: list[str], schema=None, fold=_fold) -> DataFrame:
    """Current table of a changelog: the latest row of every key, or whatever
    `fold` makes of the log (with its batch_id) and the keys.  With
    `schema`, a log that has no committed batch yet (the stream has seen no
    input) reads as an empty table of that schema."""
    if schema is not None and not batch_ids(spark, path) and latest_snapshot(spark, path.rstrip("/")) is None:
        return spark.createDataFrame([], schema)
    return fold(_log(spark, path), keys)


def compact(spark: SparkSession, path: str, keys: list[str], fold=_fold) -> int | None:
    """Write the table as of the newest committed batch as a snapshot and
    return that batch id (None when the log is empty).  Batches a running
    stream commits meanwhile are left for the next snapshot."""
    path = path.rstrip("/")
    ids = batch_ids(spark, path)
    if not ids:
        return None
    upto = ids[-1]
    snap = latest_snapshot(spark, path)
    if snap is not None and snap[0] >= upto:
        return snap[0]
    folder = f"{path}/{SNAPSHOTS}/upto={upto}.{uuid.uuid4().hex[:12]}"
    fold(_log(spark, path, upto), keys).write.mode("errorifexists").parquet(folder)
    return upto


def compact_if_due(spark: SparkSession, path: str, keys: list[str], every: int = 100, fold=_fold) -> int | None:
    """`compact` once `every` batches have been committed since the newest
    snapshot; returns the batch id of the snapshot written, if any."""
    snap = latest_snapshot(spark, path.rstrip("/"))
    since = [b for b in batch_ids(spark, path) if snap is None or b > snap[0]]
    return compact(spark, path, keys, fold) if len(since) >= every else None
