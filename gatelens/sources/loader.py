"""Load audit exports into typed, deduplicated tables.

Each export is read with its declared schema (no inference).  Rows missing
a value in a declared non-null column are set aside in a rejects table;
the remaining rows are deduplicated by id (copies of an event share the id
and are identical) and written as one Parquet table per export, replacing
the previous load so that re-running the job over the same input gives the
same tables.

Deduplication shuffles hashes of all ids, and whole rows only where an id may
occur again, which spreads evenly however skewed users or assets are.  All
other rows are written where they are read.  Within each output file rows are sorted by the
export's time column, so Parquet min/max statistics let the report's time
filters skip row groups of older data.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelens.functions.keys import likely
from gatelens.sources.schemas import AUDIT_SCHEMAS, EVENT_LOGS, NOT_NULL, TIME_COLUMN
from gatelens.sources.tables import read_table
from gatelens.session import fresh_dir

AUDIT_TABLES = list(AUDIT_SCHEMAS)


def split_rejects(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows) by the export's non-null columns."""
    bad = F.lit(False)
    for c in NOT_NULL[table]:
        bad = bad | F.col(c).isNull()
    return df.where(~bad), df.where(bad)


def one_per_id(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """One of the `rows` for each id.  `ids` has the ids of all rows, and may have more.

    Rows whose id certainly occurs once are not shuffled."""
    key = F.xxhash64("id").alias("_key")
    repeated = ids.select(key).groupBy("_key").count().where("count > 1")
    judged = likely(rows.select("*", key), repeated, "_key").drop("_key")
    return (judged.where("not _likely").drop("_likely")
            .union(judged.where("_likely").drop("_likely").dropDuplicates(["id"])))


def load_table(spark: SparkSession, root: str, table: str, output: str) -> None:
    """Load one export from `root` into `output/<table>` (and its rejects
    into `output/_rejects/<table>`), overwriting earlier loads."""
    raw = read_table(spark, root, table)
    valid, rejected = split_rejects(raw, table)
    kept = one_per_id(valid, raw.select("id"))
    if table in TIME_COLUMN:
        kept = kept.sortWithinPartitions(TIME_COLUMN[table])
    kept.write.mode("overwrite").parquet(f"{output}/{table}")
    rejected.write.mode("overwrite").parquet(f"{output}/_rejects/{table}")


def load_audit_exports(spark: SparkSession, root: str, output: str,
                       tables: list[str] | None = None, parallel_loads: int | None = None) -> DataFrame:
    """Load every audit export and report, per table, rows read, rows kept
    (distinct ids), duplicates dropped and rows rejected.  The loads are
    independent jobs and are submitted together (at most `parallel_loads`
    at a time, all by default), so small exports share the executors with
    the large ones instead of waiting behind them."""
    tables = tables or AUDIT_TABLES
    with ThreadPoolExecutor(max_workers=parallel_loads or len(tables)) as pool:
        list(pool.map(lambda t: load_table(spark, root, t, output), tables))
    stats = None
    for t in tables:
        read = read_table(spark, root, t).agg(F.count(F.lit(1)).alias("rows_read"))
        kept = spark.read.parquet(f"{output}/{t}").agg(F.count(F.lit(1)).alias("rows_kept"))
        rej = spark.read.parquet(f"{output}/_rejects/{t}").agg(F.count(F.lit(1)).alias("rows_rejected"))
        row = (read.unionByName(kept, allowMissingColumns=True)
               .unionByName(rej, allowMissingColumns=True)
               .agg(*[F.max(c).alias(c) for c in ("rows_read", "rows_kept", "rows_rejected")])
               .select(F.lit(t).alias("table"), "rows_read", "rows_kept",
                       (F.col("rows_read") - F.col("rows_kept") - F.col("rows_rejected"))
                       .alias("duplicates_dropped"), "rows_rejected"))
        stats = row if stats is None else stats.unionByName(row)
    return stats


def run_load_audit_exports(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Load the exports under `root` into a fresh folder of the shared work
    area (or `output`) and return the load report."""
    return load_audit_exports(spark, root, output or fresh_dir(spark, "audit_tables"))


__all__ = ["AUDIT_TABLES", "EVENT_LOGS", "load_audit_exports", "load_table", "run_load_audit_exports",
           "split_rejects"]
