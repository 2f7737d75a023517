"""License scan: finds phrases and license notices in documents by diagonal voting.

Templates are short phrases, which must occur word for word, and longer
notices, which may be quoted with changes.  All rolling word k-grams of the
documents are joined by hash to the k-grams of the templates.  Each hit votes
for a diagonal, the difference of the two positions, which is where the
template would start in the document.  A phrase occurs where one diagonal has
all of its votes.  For a notice, neighbouring diagonals are merged, since
inserted or missing words shift the rest, and the span counts if the votes
cover enough of the notice's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gatelens.llm.common import gram, plain_words, row_key, saved, table

PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]

# Sentences by which texts state the common public licenses.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike License"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]


def _template_grams(templates: DataFrame, longest: int) -> DataFrame:
    """k-grams of the templates; k is `longest`, or less for shorter templates."""
    words = (templates.select("template", "label", "exact", plain_words(F.col("text")).alias("words"))
             .withColumns({"length": F.size("words"), "k": F.least(F.size("words"), F.lit(longest))})
             .where("length > 0"))
    at = F.col("at")
    hashed = F.coalesce(*[F.when(F.col("k") == k, gram(F.col("words"), at, k)) for k in range(1, longest + 1)])
    return (words.select("*", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("k"))).alias("at"))
            .select("template", "label", "exact", "length", "k", "at", hashed.alias("gram")))


def license_places(docs: DataFrame, templates: DataFrame, key: Column, text: str = "text",
                   longest: int = 3, drift: int = 2, least: float = 0.8) -> DataFrame:
    """Places of the templates (label, text, exact) in the documents.

    Returns ``key``, ``label``, ``exact``, ``start`` (word position from 0) and
    ``cover``, the share of the template's words that the votes found there,
    which is 1 for exact ones and `least` or more for the others.  Diagonals up
    to `drift` words apart are merged.  Null and empty texts have no places;
    equal rows (by `key`) count once."""
    templates = templates.withColumn("template", F.xxhash64("label", "text", "exact"))
    # Written, so that its true size decides whether the join can broadcast it.
    known = saved(_template_grams(templates.dropDuplicates(["template"]), longest), "template-grams")
    sizes = sorted(r.k for r in known.select("k").distinct().collect())  # at most `longest` numbers
    words = docs.select(key.alias("key"), plain_words(F.col(text)).alias("words"))
    rolled = words.select("key", F.posexplode_outer("words").alias("pos", "word"), "words").select(
        "key", "pos", F.explode(F.array(*[
            F.struct(F.lit(k).alias("k"), F.when(F.col("pos") + k <= F.size("words"),
                                                 gram(F.col("words"), F.col("pos"), k)).alias("gram"))
            for k in sizes])).alias("g")).select("key", "pos", "g.k", "g.gram")
    votes = (rolled.join(known, ["k", "gram"])
             .groupBy("key", "template", "label", "exact", "length", "k", (F.col("pos") - F.col("at")).alias("diagonal"))
             .agg(F.collect_set("at").alias("ats")))
    whole = (votes.where(F.col("exact") & (F.size("ats") == F.col("length") - F.col("k") + 1))
             .select("key", "label", "exact", F.col("diagonal").alias("start"), F.lit(1.0).alias("cover")))
    along = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > drift
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        F.flatten(F.collect_set("ats")), lambda at: F.sequence(at, at + F.first("k") - 1)))))
    quoted = (votes.where(~F.col("exact"))
              .withColumn("span", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(along))
              .groupBy("key", "template", "label", "exact", "length", "span")
              .agg(F.greatest(F.min("diagonal"), F.lit(0)).alias("start"), covered.alias("found"))
              .select("key", "label", "exact", "start", (F.col("found") / F.col("length")).alias("cover"))
              .where(F.col("cover") >= least))
    return whole.union(quoted)


def scan_licenses(docs: DataFrame, templates: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per document with its places and labels.

    ``n_base``, ``first_word`` and ``last_word`` count and bound the exact
    phrases; ``labels`` adds the notices'.  ``score`` is the best cover, 0
    without any place.  Repeated rows each get their own result row; null texts
    have no words and no labels."""
    key = row_key(F.col(id_column), F.col("text"))
    exact = F.col("exact")
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    found = (license_places(docs, templates, key).groupBy("key")
             .agg(F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("start"))).alias("first_word"),
                  F.max(F.when(exact, F.col("start"))).alias("last_word"),
                  joined(F.when(exact, F.col("label"))).alias("base_labels"), joined("label").alias("labels"),
                  F.max("cover").alias("score")))
    return (docs.select(id_column, F.size(plain_words(F.col("text"))).cast("long").alias("n_words"), key.alias("key"))
            .join(found, "key", "left")
            .select(id_column, "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
                    F.col("first_word").cast("long"), F.col("last_word").cast("long"),
                    F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))


def template_table(spark: SparkSession) -> DataFrame:
    rows = [(label, text, True) for label, text in PHRASES] + [(label, text, False) for label, text in NOTICES]
    return spark.createDataFrame(rows, "label string, text string, exact boolean")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(table(spark, root, "documents").select("doc_id", "text"), template_table(spark))
