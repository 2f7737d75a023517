"""Session helpers: a tuned local session for tests and tools, and the
shared work folder that jobs write intermediate and output tables to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and skewed join partitions are
# split.  Session time zone is UTC so displayed times read as UTC.  The
# report jobs build plans of several hundred expressions; recording the
# Python call site of each (for error messages) costs several JVM round
# trips per expression, so it is off.  Streaming state (ids seen, open
# sessions, window counts) lives in RocksDB off the JVM heap, and each
# micro-batch checkpoints only its changes, so state can outgrow memory.
RECOMMENDED_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "gatelens", extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings (tests, small runs)."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach; otherwise the checkpoint folder already set on
    the context.  Only where neither is set (a local session, as in tests)
    a fresh folder is made and registered as the checkpoint folder, so
    ``DataFrame.checkpoint()`` works too.  A non-local session with neither
    set is an error: a machine-local folder would not be reachable by the
    other executors, nor survive the loss of this one.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = os.environ.get("TMPDIR", tempfile.gettempdir())
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gatelens-", dir=base))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared work folder and read back.

    Later steps start from the files, so a lost executor costs no more than
    the tasks it was running."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
