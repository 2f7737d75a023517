"""Helpers shared by the corpus operators: table access, words, row keys,
written intermediate tables and a semi-join that spares the large side."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gatelens.functions.keys import likely
from gatelens.session import fresh_dir, saved

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# White space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[ \t-\r]+"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Everything in ASCII that is neither a letter nor a digit, after lower-casing.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@contextmanager
def intermediate(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """`saved` for tables that nothing reads after the block, which removes them at its end.

    Each table's shuffle files go as soon as it is written.  Otherwise they would stay
    as long as its plan is referenced, and steps that shuffle much would fill the disks."""
    folder = fresh_dir(spark, name)

    def save(df: DataFrame, step: str) -> DataFrame:
        before = spark.conf.get(SHUFFLE_CLEANUP, "false")
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(f"{folder}/{step}")
        finally:
            spark.conf.set(SHUFFLE_CLEANUP, before)
        return spark.read.schema(df.schema).parquet(f"{folder}/{step}")

    try:
        yield save
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, everything else untouched (pure ASCII takes the fast way)."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def space_words(text: Column) -> Column:
    """Words between white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def plain_words(text: Column) -> Column:
    """Lower-cased words of letters, digits and non-ASCII characters; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def row_key(*columns: Column) -> Column:
    """A 128-bit key of a row's content.  Equal rows share it, so results that
    are joined back by it are right for repeated ids and for null ids."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(*reversed(columns), F.lit(1)).alias("b"))


# Explode word arrays with posexplode_outer: for the inner form Spark adds a filter on
# the array's size, which would split the text a second time.
def gram(words: Column, position: Column, n: int) -> Column:
    """Hash of the `n` words that start at `position` (from 0)."""
    return F.xxhash64(*[F.get(words, position + i) for i in range(n)])


def matching(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` occurs in `keys`; most others are dropped before the shuffle."""
    return (likely(rows, keys, key).where("_likely").drop("_likely")
            .join(keys.select(key).distinct(), key, "left_semi").select(*rows.columns))


def missing(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` does not occur in `keys`; most are never shuffled."""
    judged = likely(rows, keys, key)
    return (judged.where("not _likely").drop("_likely")
            .union(judged.where("_likely").drop("_likely").join(keys.select(key).distinct(), key, "left_anti")
                   .select(*rows.columns)))


def held_out(id_column: str) -> Column:
    """A fixed quarter of the rows, by their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))
