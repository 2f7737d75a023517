"""Readers for the audit exports and inspection captures.

A source root is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a single file or a directory of part files).  Reads are
lazy and carry the declared schema, so projections and filters written later
are pruned and pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatelens.sources.schemas import AUDIT_SCHEMAS, FLEET_SCHEMAS

ALL_SCHEMAS = {**AUDIT_SCHEMAS, **FLEET_SCHEMAS}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one audit or fleet table from `root` with its declared schema.

    `fmt` is any file source Spark reads with a schema: Parquet (the
    default), ORC, or JSON lines (``<table>.json``), e.g. for probe captures
    shipped as JSON."""
    if name not in ALL_SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(ALL_SCHEMAS[name]).format(fmt).load(table_path(root, name, fmt))


class Tables:
    """Lazy accessor: ``Tables(spark, root).login_log`` reads on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
