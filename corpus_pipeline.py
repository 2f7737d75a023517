"""From raw documents to a training mix.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before it kept, and returns the columns of ``documents``; the last one adds how
much of each document the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gatelens.llm.common import SPACES, missing, saved, table
from gatelens.llm.decontaminate import contamination
from gatelens.llm.line_dedup import remove_repeated_lines
from gatelens.llm.near_duplicates import near_duplicates
from gatelens.llm.quality_classifier import learn_quality, score_quality
from gatelens.llm.source_mix import mix_sources


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good."""
    model = learn_quality(docs, table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines seen before.  Those with nothing else are dropped."""
    left = remove_repeated_lines(docs).where(r"n_removed = 0 or text rlike '[^ \\t-\\r]'")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near duplicates."""
    copies = saved(near_duplicates(docs).where("not kept").select("doc_id"), "duplicates")
    return missing(docs, copies, "doc_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return contamination(docs, table(spark, sf_dir, "benchmark")).where("n_hit = 0").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, in its order, with the words ``taken`` of each.

    A document comes again for every further ``pass`` that the mix makes over its source."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(SPACES.replace("[", "[^", 1)))
    return mix_sources(docs.withColumn("size", size), ["doc_id"]).where("taken > 0")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
