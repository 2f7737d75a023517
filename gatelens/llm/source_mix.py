"""Mixing sources to target weights by weighted fair queueing.

Every source has a target of words to give.  Its documents queue in shuffled
order, and a document's virtual finish time is the words its source has sent
by then, divided by the source's target.  Sorted by that time, the corpus is
well mixed from its first document on: any stretch of it holds the sources in
their target proportions.  A source with a target beyond its own size queues
again, pass after pass.  The running total reaches the budget, which is the
sum of the targets, exactly at virtual time 1, where all sources stop.

A source may hold any share of the corpus: its running total is summed by
slices of the shuffled order first, then inside each slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gatelens.llm.common import SPACES, saved, table

SLICES = 4096


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """`sources` (with ``source`` and ``source_size``) and the ``target`` of each.

    Weights are dealt by the sources' order, null last, and repeat.  The
    sources share `share` times all words by weight; none gives more than
    `most` times its own words, and the others take over what is left."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    numbers = F.array(*[F.lit(float(w)) for w in weights])
    dealt = (sources.withColumn("weight", F.get(numbers, (F.row_number().over(by_name) - 1) % len(weights)))
             .withColumn("limit", F.col("source_size") * most))
    # Sources reach their limit in this order as the level (words per unit of weight) rises.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    filled = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = ((F.sum("source_size").over(all_rows) * share - filled)
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    return (dealt.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("limit") >= F.col("level") * F.col("weight"),
                                              F.col("level"))).over(all_rows))
            .select(*sources.columns, F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, order_by: list[str], weights: tuple[int, ...] = (5, 2, 1),
                share: float = 1.5, most: float = 2.0) -> DataFrame:
    """`docs` (with ``source`` and ``size``, its words) as a mix, in order of virtual finish time.

    Adds ``source_size``, ``target``, ``pass``, ``finish`` and ``taken``, which
    replace columns of these names.  There is a row for each `pass` (from 0) that
    the mix makes over the document's source, so up to `most`, and one at least;
    `taken` counts the words that it takes of the document in that pass.  The
    document at which a source reaches its target is taken in part.
    The hash of the `order_by` columns shuffles the documents, so reruns agree.
    A null size counts as 0, documents without words are never taken, and null
    is a source like any other."""
    added = ("source_size", "target", "pass", "finish", "taken", "_slice", "_hash", "_key", "_before")
    docs = (docs.select(*[c for c in docs.columns if c.lower() not in added])
            .withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
            .withColumn("_hash", F.xxhash64(*order_by))
            .withColumn("_slice", F.pmod("_hash", F.lit(SLICES)))
            .withColumn("_key", F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))))
    slices = saved(docs.groupBy("_key", "source", "_slice").agg(F.sum("size").alias("slice_size")), "mix-slices")
    targets = source_targets(slices.groupBy("_key", "source").agg(F.sum("slice_size").alias("source_size")),
                             weights, share, most)
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (slices.withColumn("_before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
               .join(targets.drop("source"), "_key")
               .select("_key", "_slice", "_before", "source_size", "target"))
    inside = (Window.partitionBy("_key", "_slice").orderBy("_hash", *order_by, "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    in_pass = F.col("_before") + F.sum("size").over(inside)
    last = F.greatest(F.ceil(F.col("_cut") / F.col("source_size")) - 1, F.lit(0))
    left = F.col("_cut") - (F.col("_sent") - F.col("size"))
    return (docs.join(offsets, ["_key", "_slice"])
            .withColumns({"_sent": in_pass, "_cut": F.round("target").cast("long")})
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.when(F.col("source_size") > 0, last).otherwise(0).cast("int"))))
            .withColumn("_sent", F.col("_sent") + F.col("pass") * F.col("source_size"))
            .withColumn("finish", F.when(F.col("target") > 0, F.col("_sent") / F.col("target")))
            .withColumn("taken", F.least(F.greatest(left, F.lit(0)), F.col("size")).cast("long"))
            .drop("_key", "_slice", "_hash", "_before", "_sent", "_cut")
            .orderBy(F.col("finish").asc_nulls_last(), *order_by, "pass"))


def corpus_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the 5 : 2 : 1 mix takes of every document, over all passes, and when it first does."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(SPACES.replace("[", "[^", 1)))
    sized = saved(table(spark, root, "documents")
                  .select("doc_id", "source", words.alias("size"), F.monotonically_increasing_id().alias("row")), "mix-sizes")
    return (mix_sources(sized, ["doc_id"]).groupBy("row", "doc_id", "size", "source_size", "target")
            .agg(F.sum("taken").alias("taken"), F.min("finish").alias("finish")).drop("row")
            .orderBy(F.col("finish").asc_nulls_last(), "doc_id"))
