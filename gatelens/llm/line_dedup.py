"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

A line is the set of its words, and it goes if some earlier line has a Jaccard
similarity of `PERCENT` or more.  Lines without words stay.  This is an exact
set-similarity join:

* The words of a line are put in one global order, long ones first.  Two similar
  lines differ in so few words that some two words stand side by side in both,
  near the beginning (the prefix).  So only lines that meet at such a pair of
  words are compared.  Most pairs of words occur in a single line; these are
  dropped before anything is sorted.
* Lines whose sizes cannot reach the similarity are dropped before their words
  are compared.  So are those whose bitmaps, 64 or 128 bits of which every word of
  a line flips one, differ in more bits than similar lines can differ in words.
* A line needs just one earlier match.  At each of its pairs of words it is first
  compared with the first line there and the `NEAR` before it, which covers
  rare pairs altogether; only lines without a match go on to all others at the
  busier ones.  So thousands of copies are never all compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gatelens.llm.common import gram, intermediate, likely, saved, space_words, table

PERCENT = 80
LEAST_WORDS = 4  # shorter lines can only be equal to reach PERCENT
LONG = 24  # words from which a line has a bitmap of twice the size
NEAR = 3
SLOTS = 1 << 26  # of the bitmap that finds the pairs of words of a single line
Save = Callable[[DataFrame, str], DataFrame]


def line_words(line: Column) -> Column:
    """Words of a text without line feeds.  Most have no white space but blanks, and those are split faster."""
    other = reduce(or_, [F.contains(line, F.lit(c)) for c in "\t\v\f\r"])
    return F.when(other, space_words(line)).otherwise(F.array_remove(F.split(line, " "), ""))


def ordered_words(line: Column) -> Column:
    """The distinct words of a line as numbers that sort long words first, since these are rarer.

    The low 48 bits are a word's hash, the others hold its length."""
    return F.sort_array(F.array_distinct(F.transform(line_words(line), lambda w: (
        F.xxhash64(w).bitwiseAND(F.lit((1 << 48) - 1)) + F.greatest(63 - F.octet_length(w), F.lit(0)) * F.lit(1 << 48)))))


def prefix_length(size: Column) -> Column:
    """Words of a line among which two stand side by side in any similar line too.

    If similar lines of n and m words differ in d words, the d words part those that both
    have into d + 1 stretches at most, so the first d + 2 shared words hold two neighbours.
    With the words that only this line has, these are at most 2 * (100 - PERCENT)% of n, and 2."""
    return F.floor(size * (2 * (100 - PERCENT)) / 100).cast("int") + 2


def _needed(size: Column, other: Column) -> Column:
    """Words that sets of these sizes must share."""
    return F.ceil((size + other) * PERCENT / (100 + PERCENT))


def _similar(docs: DataFrame, places: DataFrame, pairs: DataFrame, save: Save, step: str) -> DataFrame:
    """``line`` of the pairs (line, earlier) whose full sets of words are similar.

    The words are found again in the texts of `docs`, for the lines of the pairs alone."""
    place = F.xxhash64("key", "no").alias("at")
    with intermediate(docs.sparkSession, f"{step}-steps") as keep:
        pairs = keep(pairs, "pairs")
        both = pairs.select("line").union(pairs.select("earlier")).distinct()
        places = keep(places.join(both, "line").select("line", "place.key", "place.no").select("line", place), "places")
        texts = docs.select("key", F.posexplode_outer(F.split("text", "\n")).alias("no", "text")).select(place, "text")
        hashes = F.array_distinct(F.transform(line_words(F.col("text")), lambda w: F.xxhash64(w)))
        words = keep(likely(texts, places, "at").where("_likely").select("at", hashes.alias("words"))
                     .join(places, "at").dropDuplicates(["line"]).select("line", "words"), "words")
        earlier = words.select(F.col("line").alias("earlier"), F.col("words").alias("others"))
        shared = F.size(F.array_intersect("words", "others"))
        return save(pairs.join(words, "line").join(earlier, "earlier")
                    .where(shared >= _needed(F.size("words"), F.size("others"))).select("line").distinct(), f"{step}-lines")


def repeated_lines(docs: DataFrame, save: Save) -> DataFrame:
    """Places (key, no) of the lines of `docs` (key, id, text) that repeat an earlier one,
    by id, then key, then line number.  `save` writes the tables between the steps."""
    size = F.size("words")
    # 32 bits of a word's hash: words that share them only cause a comparison in vain.
    short = lambda w: (w.bitwiseAND(F.lit((1 << 32) - 1)) - (1 << 31)).cast("int")
    prefix = F.transform(F.slice("words", 1, prefix_length(size)), short)
    # Every word flips one of 64 bits.  In long lines too many would meet there, so those
    # also have the bits that words of the upper half flip, which parts the two halves.
    flip = lambda a, bit, w: a.bitwiseXOR(F.call_function("shiftleft", bit, w.bitwiseAND(F.lit(63)).cast("int")))
    none = F.lit(0).cast("long")
    bits = F.aggregate("words", none, lambda a, w: flip(a, F.lit(1).cast("long"), w))
    upper = F.aggregate("words", none, lambda a, w: flip(a, (w.bitwiseAND(F.lit(64)) != 0).cast("long"), w))
    with intermediate(docs.sparkSession, "word-steps") as keep:
        lines = keep(docs.select("key", "id", F.posexplode_outer(F.split("text", "\n")).alias("no", "line"))
                      .select("key", "id", "no", ordered_words(F.col("line")).alias("words"))
                      .select("key", "id", "no", F.xxhash64("words").alias("set"), size.alias("size"),
                              F.when(size >= LEAST_WORDS, prefix).alias("prefix"),
                              F.when(size >= LEAST_WORDS, bits).alias("bits"),
                              F.when(size > LONG, upper).alias("upper")), "words")
        lines = lines.where("size > 0")  # after the write, or the words would be found twice
        # Numbers in the order of the corpus: a smaller number is an earlier line.
        first = lines.groupBy("set").agg(F.min(F.struct("id", "key", "no")).alias("place"), F.count("*").alias("copies"))
        places = save(first.orderBy("place").withColumn("line", F.monotonically_increasing_id()), "places")
        # Apart from the places, so that the prefixes are shuffled once and never sorted by place.
        kept = ("size", "prefix", "bits", "upper")
        sets = save(lines.where("prefix is not null").groupBy("set").agg(*[F.any_value(c).alias(c) for c in kept])
                    .join(places.select("set", "line"), "set").select("line", *kept), "line-sets")
        lines = save(lines.select("set", "key", "no"), "lines")

    own = ("line", "size", "bits", "upper")
    row = F.struct(*own)
    at_pair = Window.partitionBy("pair").orderBy("line")
    needed = _needed(F.col("size"), F.col("other.size"))
    half = F.coalesce(F.col("upper").bitwiseXOR(F.col("other.upper")), none)
    differ = F.bit_count(F.col("bits").bitwiseXOR(F.col("other.bits")).bitwiseXOR(half)) + F.bit_count(half)
    fits = ((F.col("other.line") < F.col("line")) & (F.least("size", "other.size") >= needed)
            & (differ <= F.col("size") + F.col("other.size") - 2 * needed))

    # Lines to compare with a neighbour and, paired with themselves, the lines at pairs of words that have more.
    busy = F.col("other.line") == F.col("line")
    words = (sets.select(*own, "prefix", F.explode(F.sequence(F.lit(0), F.size("prefix") - 2)).alias("at"))
             .select(*own, F.when(F.col("at") > 0, F.get("prefix", F.col("at") - 1)).alias("last"),
                     gram(F.col("prefix"), F.col("at"), 2).alias("pair")))
    shared = save(words.groupBy("pair").count().where("count > 1").select("pair"), "shared-pairs")
    met = save(likely(words, shared, "pair", SLOTS)
                .where("_likely").drop("_likely")
                .withColumns({"rank": F.row_number().over(at_pair), "first": F.first(row).over(at_pair),
                              "lines": F.count("*").over(Window.partitionBy("pair")),
                              **{f"before{i}": F.lag(row, i).over(at_pair) for i in range(1, NEAR + 1)}})
                .where("lines > 1")
                .withColumn("other", F.explode(F.array(*[f"before{i}" for i in range(1, NEAR + 1)],
                                                       F.when(F.col("rank") > NEAR + 1, F.col("first")),
                                                       F.when(F.col("lines") > NEAR + 2, row))))
                .where(fits | (busy & (F.col("lines") > NEAR + 2)))
                .select("line", F.col("other.line").alias("earlier"),
                        *[F.when(busy, F.col(c)).alias(c) for c in ("pair", "last", "rank", "size", "bits", "upper")]),
                "line-meetings")
    pairs = met.where("earlier < line").select("line", "earlier").distinct()
    near = _similar(docs, places, pairs, save, "near")
    rows = met.where("earlier = line").drop("earlier")
    # Lines with the same word before a pair of words have met at the pair before it already.
    pairs = (rows.where(F.col("rank") > NEAR + 2).join(near, "line", "left_anti")
             .join(rows.select("pair", F.struct(*own, "last").alias("other")), "pair")
             .where(fits & F.coalesce(F.col("last") != F.col("other.last"), F.lit(True)))
             .select("line", F.col("other.line").alias("earlier")).distinct())
    near = near.union(_similar(docs, places, pairs, save, "busy"))

    judged = (places.join(near.withColumn("near", F.lit(True)), "line", "left")
              .where("near or copies > 1").select("set", "place", "near"))
    return (likely(lines, judged, "set").where("_likely").join(judged, "set")
            .where("near or key <> place.key or no <> place.no").select("key", "no"))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """`docs` without repeated lines in ``text``, and with ``n_lines`` and ``n_removed``, which
    replace columns of these names.

    Equal rows are one document, so neither repeats the other; null ids come
    first.  Null texts stay null and have no lines."""
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed", "_key")]
    docs = docs.select(*kept, F.xxhash64(id_column, "text").alias("_key"))
    with intermediate(docs.sparkSession, "line-steps") as save:
        gone = repeated_lines(docs.select(F.col("_key").alias("key"), F.col(id_column).alias("id"), "text"), save)
        gone = saved(gone.groupBy(F.col("key").alias("_key")).agg(F.collect_set("no").alias("_gone")), "repeated-lines")
    count = F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long")
    judged = likely(docs, gone, "_key")
    maybe = judged.where("_likely").join(gone, "_key", "left").withColumn("_lines", F.split("text", "\n"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("_lines", i)), "\n"))
    return (judged.where("not _likely").select(*kept, count.alias("n_lines"), F.lit(0).cast("long").alias("n_removed"))
            .union(maybe.select(*[text.alias(c) if c == "text" else F.col(c) for c in kept], count.alias("n_lines"),
                                F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_removed"))))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier document or line has."""
    return remove_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))
