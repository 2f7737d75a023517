"""URL filter: allow and block rules for hosts and path prefixes.

A rule fits its host, all subdomains, and the paths that start with its own.
Each URL is looked up under its host and every parent domain.  With the host
labels reversed, a key such as ``com.example//de/`` turns a rule into an
interval of sorted keys that holds exactly the keys it is a prefix of, and
the intervals of different rules nest or are disjoint.  So one sweep over
keys and interval ends in sorted order finds each key's rule: the depth of
nesting is a running sum, and the innermost open rule (the top of the stack)
is the last one that was opened at that depth.  The sweep runs in ranges of
keys, each with the stack it inherits from the ranges before it, so no host
needs to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gatelens.llm.common import UPPER, saved, table

SITE_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
              ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    text, pattern = F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (F.translate(F.regexp_extract(text, pattern, 1), UPPER, UPPER.lower()),
            F.regexp_extract(text, pattern, 2))


def _key(labels: Column, path: Column) -> Column:
    return F.encode(F.concat(F.array_join(F.reverse(labels), "."), F.lit("/"), path), "UTF-8")


def _points(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Keys of the addresses, and start and end of each rule's interval."""
    rules = (rules.select(F.translate("host", UPPER, UPPER.lower()).alias("host"), "path", "verdict")
             .dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    labels = F.split("host", r"\.")
    deepest = rules.agg(F.max(F.size(labels))).first()[0] or 1
    rule = F.struct((F.char_length("host") + F.char_length("path")).alias("length"),
                    F.char_length("host").alias("host_length"),
                    F.concat("host", "path").alias("rule"), "verdict")
    keyed = rules.select(_key(labels, F.col("path")).alias("key"), rule.alias("rule"))
    no_address = [F.lit(None).cast("string").alias(c) for c in ("host", "path")]
    starts = keyed.select("key", F.lit(0).alias("kind"), F.lit(1).alias("step"), *no_address, "rule")
    # The byte FF never occurs in UTF-8, so an end sorts behind all that its rule is a prefix of.
    ends = keyed.select(F.concat("key", F.lit(b"\xff")), F.lit(2), F.lit(-1), *no_address,
                        F.lit(None).cast(keyed.schema["rule"].dataType))
    tails = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest))),
                        lambda n: F.slice(labels, -n, n))
    looked_up = (addresses.select("host", "path", F.explode(tails).alias("labels"))
                 .select(_key(F.col("labels"), F.col("path")), F.lit(1), F.lit(0), "host", "path",
                         F.lit(None).cast(keyed.schema["rule"].dataType)))
    return starts.union(ends).union(looked_up)


def find_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each (host, path); those without one are left out."""
    ranges = int(addresses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = saved(_points(addresses, rules).repartitionByRange(ranges, "key", "kind", "host", "path")
                   .withColumn("range", F.spark_partition_id()), "url-points")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    opened = (points.groupBy("range").agg(F.sum("step").alias("net"))
              .select("range", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("inherited")))
    so_far = lambda *by: (Window.partitionBy(*by).orderBy("key", "kind")
                          .rowsBetween(Window.unboundedPreceding, 0))
    swept = (points.join(opened, "range")
             .withColumn("depth", F.col("inherited") + F.sum("step").over(so_far("range")))
             .withColumn("top", F.last("rule", ignorenulls=True).over(so_far("range", "depth"))))
    inherited = (swept.groupBy("range", "depth")
                 .agg(F.max_by("rule", F.when(F.col("kind") == 0, F.col("key"))).alias("last"))
                 .select("range", "depth", F.last("last", ignorenulls=True).over(
                     Window.partitionBy("depth").orderBy("range")
                     .rowsBetween(Window.unboundedPreceding, -1)).alias("stacked")))
    return (swept.where("kind = 1 and depth > 0").join(inherited, ["range", "depth"])
            .groupBy("host", "path").agg(F.max(F.coalesce("top", "stacked")).alias("found")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """`pages` with ``host``, ``path``, ``rule`` and ``verdict`` (which replace columns
    of these names).

    `rules` has the columns host, path and verdict; rules with a null are
    ignored, and of two equal ones with different verdicts the later by
    alphabet (block) holds.  The longest fitting rule decides, by its
    characters, then by its host's.  Pages that no rule fits, null URLs among
    them, get a null rule and the `default` verdict.  Each page row is kept,
    repeated ones too."""
    host, path = url_parts(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    found = find_rules(pages.select("host", "path").distinct(), rules)
    kept = [c for c in pages.columns if c.lower() not in ("rule", "verdict")]
    return (pages.select(*kept).join(found.withColumnRenamed("found", "_found"), ["host", "path"], "left")
            .select(*kept, F.col("_found.rule").alias("rule"),
                    F.coalesce("_found.verdict", F.lit(default)).alias("verdict")))


def site_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page of the crawl with the verdict of the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "verdict string, host string, path string")
    pages = table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
