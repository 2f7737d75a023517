"""Captured probe output: success flag, cleaned value, and per-host pivots.

A probe is one captured command output for one host of one run (and, for
directory probes, one target path).  Any text on stderr marks the capture
failed, even a harmless warning, and a failed capture has no value.  A
capture sent twice is one row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.functions.text import strip_ws

HK = ["run_id", "host"]


def read_probes(host_probes: DataFrame) -> DataFrame:
    """Distinct captures with ``ok`` (stderr NULL or empty) and ``value``
    (stdout trimmed when ok, else NULL); stdout and stderr are kept."""
    ok = F.coalesce(F.col("stderr"), F.lit("")) == ""
    return (host_probes.select("run_id", "host", "probe", "target", "stdout", "stderr").distinct()
            .select("run_id", "host", "probe", "target", ok.alias("ok"),
                    F.when(ok, strip_ws("stdout")).alias("value"), "stdout", "stderr"))


def probe_values(host_probes: DataFrame, names: Iterable[str]) -> DataFrame:
    """(run_id, host, probe, target, value) for the named probes only; the
    probe filter is pushed into the scan."""
    names = list(names)
    ok = F.coalesce(F.col("stderr"), F.lit("")) == ""
    return (host_probes.where(F.col("probe").isin(names))
            .select("run_id", "host", "probe", "target", F.when(ok, strip_ws("stdout")).alias("value")))


def pivot_probes(values: DataFrame, hosts: DataFrame, names: Iterable[str]) -> DataFrame:
    """One row per host of `hosts` with one column per probe name holding
    its value (NULL when absent or failed).  Hosts without any capture keep
    their row.  Twice-sent captures are identical, so `max` picks either."""
    names = list(names)
    wide = values.groupBy(*HK).agg(
        *[F.max(F.when(F.col("probe") == n, F.col("value"))).alias(n) for n in names])
    return hosts.select(*HK).join(wide, HK, "left")
