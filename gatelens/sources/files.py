"""Readers for inspection captures kept as files rather than in tables.

Layout: one folder per inspection run named ``run_id=<id>``, holding the
run's machine inventory (CSV with a header line) and configuration file
(``KEY=VALUE`` text).  Partition discovery turns the folder name into the
``run_id`` column, so any number of runs is read as one DataFrame and a
filter on run_id prunes folders.

Audit tables can also come straight from the database over JDBC, split
into parallel range reads on a numeric or time column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelens.operators.inventory import INVENTORY_SCHEMA
from gatelens.sources.schemas import AUDIT_SCHEMAS

_CSV_SCHEMA = INVENTORY_SCHEMA + ", run_id string"


def read_inventory_files(spark: SparkSession, path: str, encoding: str = "UTF-8",
                         file_glob: str = "*.csv") -> DataFrame:
    """Machine rows of every run's inventory file under `path`.

    Same columns as `parse_inventory`; the password field is never
    selected.  Legacy encodings such as GBK need
    ``spark.sql.legacy.javaCharsets=true`` on Spark 4, which is set here
    for the session when another encoding than UTF-8 is asked for.
    ``line_no`` numbers data lines of a file by their order in the file.
    """
    if encoding.upper().replace("-", "") != "UTF8":
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    raw = (spark.read.schema(_CSV_SCHEMA).option("header", "true").option("encoding", encoding)
           .option("pathGlobFilter", file_glob).option("recursiveFileLookup", "false")
           .csv(path))
    # Lines are numbered per run in file order: ids from
    # monotonically_increasing_id grow with the position Spark reads them at.
    w = Window.partitionBy("run_id").orderBy(F.col("_file"), F.col("_pos"))
    numbered = raw.select("*", F.col("_metadata.file_path").alias("_file"),
                          F.monotonically_increasing_id().alias("_pos"))
    return numbered.select(
        "run_id",
        F.row_number().over(w).cast("int").alias("line_no"),
        F.col("name").alias("host"),
        F.upper("role").alias("type"),
        F.col("address").alias("ssh_ip"),
        F.col("port").alias("ssh_port"),
        F.col("user").alias("ssh_username"),
    )


def read_config_files(spark: SparkSession, path: str, file_glob: str = "*.env") -> DataFrame:
    """(run_id, config_text) of every run's configuration file under
    `path`, each file read whole, ready for `config_lines`."""
    texts = (spark.read.option("wholetext", "true").option("pathGlobFilter", file_glob).text(path))
    return texts.select("run_id", F.col("value").alias("config_text"))


def conformed(df: DataFrame, table: str) -> DataFrame:
    """The declared columns of an audit table, in their order and with their types.

    Databases have other types for some: a small number for a flag, or a flag
    for a small number.  Further columns are dropped."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in AUDIT_SCHEMAS[table].fields])


def read_audit_jdbc(spark: SparkSession, url: str, table: str, source_table: str,
                    partition_column: str | None = None, lower=None, upper=None,
                    partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read one audit table over JDBC, conformed to its declared schema.

    With `partition_column` and bounds, Spark issues `partitions` range
    queries in parallel instead of one full-table read."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", source_table)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if partition_column:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", str(lower))
             .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return conformed(r.load(), table)
