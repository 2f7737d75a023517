"""Usage figures that are answered from stored summaries instead of the session log.

A summary holds what can be merged later: counts, and sketches for distinct users
(HLL) and durations (KLL).  Summaries are stored by day or month, so new sessions
are added without reading old ones, and any range or subtotal is a merge of a few
small rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.functions.text import norm_key
from gatelens.functions.time import as_date, utc_day
from gatelens.operators.audit import session_seconds

# A KLL sketch of this size misses a rank by 0.13% at most in 99% of cases.
KLL_SIZE = 4096
# 2^14 registers: a standard error of 0.8%.
HLL_SIZE = 14


def _midnight(day: dt.date | str) -> dt.datetime:
    return dt.datetime.combine(as_date(day), dt.time(), dt.timezone.utc)


def replace_partitions(summaries: DataFrame, path: str, by: str) -> None:
    """Store `summaries`, replacing only the partitions that they have rows for."""
    (summaries.repartition(by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(path))


# --- session durations -----------------------------------------------------------------

def duration_summaries(sessions: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """A summary of the durations in seconds for every UTC day and protocol, of the
    sessions that started between the two days (both included) and have ended."""
    rows = sessions.where(F.col("date_end").isNotNull())
    if first_day is not None:
        rows = rows.where(F.col("date_start") >= F.lit(_midnight(first_day)))
    if last_day is not None:
        rows = rows.where(F.col("date_start") < F.lit(_midnight(as_date(last_day) + dt.timedelta(days=1))))
    return (rows.select("id", utc_day("date_start").alias("day"), norm_key("protocol").alias("protocol"),
                        session_seconds().alias("seconds")).dropDuplicates(["id"])
            .groupBy("day", "protocol")
            .agg(F.count(F.lit(1)).alias("sessions"), F.kll_sketch_agg_bigint("seconds", F.lit(KLL_SIZE)).alias("durations")))


def duration_quantiles(summaries: DataFrame, first_day, last_day) -> DataFrame:
    """Sessions and estimated p50, p90 and p99 of their seconds per protocol, for the
    days from `first_day` to `last_day`."""
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("durations", F.lit(q)).cast("double")
    return (summaries.where(F.col("day").between(F.lit(as_date(first_day)), F.lit(as_date(last_day))))
            .groupBy("protocol")
            .agg(F.sum("sessions").alias("sessions"), F.kll_merge_agg_bigint("durations", F.lit(KLL_SIZE)).alias("durations"))
            .select("protocol", "sessions", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"), quantile(0.99).alias("p99")))


# --- usage cube --------------------------------------------------------------------------

def usage_summaries(sessions: DataFrame, first_month=None) -> DataFrame:
    """Sessions and a sketch of their users for every organization, protocol and month
    (its first day), from `first_month` on."""
    rows = sessions
    if first_month is not None:
        rows = rows.where(F.col("date_start") >= F.lit(_midnight(as_date(first_month).replace(day=1))))
    return (rows.select("id", "org_id", norm_key("protocol").alias("protocol"), norm_key("user").alias("user"),
                        F.trunc(utc_day("date_start"), "month").alias("month")).dropDuplicates(["id"])
            .groupBy("org_id", "protocol", "month")
            .agg(F.count(F.lit(1)).alias("sessions"), F.hll_sketch_agg("user", HLL_SIZE).alias("users")))


def usage_cube(summaries: DataFrame) -> DataFrame:
    """Sessions and estimated distinct users by organization, protocol and month, with
    all subtotals.  A column that is summed over is NULL."""
    return (summaries.cube("org_id", "protocol", "month")
            .agg(F.sum("sessions").alias("sessions"), F.hll_union_agg("users").alias("users"))
            .select("org_id", "protocol", "month", "sessions", F.hll_sketch_estimate("users").cast("double").alias("users")))
