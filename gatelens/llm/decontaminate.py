"""Benchmark decontamination: finds benchmark passages in documents by winnowing.

Of every `SPAN` consecutive words only one fingerprint is kept, the smallest
hash of the `GRAM`-word grams inside.  A passage that a document shares with
a benchmark item has the same smallest gram on both sides, so joining the
fingerprints finds every shared span of `SPAN` words or more while only a
fraction of the grams is compared.  Each match is then extended word by word,
which also removes chance matches of hashes.  It never needs to go further than
`SPAN` words, since every shared span has a match of its own, so the work grows
with the matches and not with the length of the texts around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gatelens.llm.common import gram, matching, plain_words, row_key, saved, table

SPAN, GRAM = 10, 5
WINDOW = SPAN - GRAM + 1
POSITION = (1 << 31) - 1  # the low bits of a fingerprint hold the gram's position


def fingerprints(texts: DataFrame) -> DataFrame:
    """Winnowed grams of `texts` (key, words): ``key``, ``length``, ``gram``, ``pos``."""
    count = F.size("words") - GRAM + 1
    hashed = F.when(count >= WINDOW, F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda i: gram(F.col("words"), i, GRAM).bitwiseAND(F.lit(~POSITION)).bitwiseOR(i)))
    smallest = lambda first: F.least(*[F.get("grams", first + i) for i in range(WINDOW)])
    at = F.col("at")
    return (texts.select("key", hashed.alias("grams"))
            .select("key", "grams", F.posexplode_outer("grams").alias("at", "own"))
            .where(at + WINDOW <= F.size("grams"))
            .select("key", smallest(at).alias("print"), F.when(at > 0, smallest(at - 1)).alias("last"))
            .where(F.col("last").isNull() | (F.col("print") != F.col("last")))
            .select("key", F.lit(SPAN).alias("length"), F.col("print").bitwiseAND(F.lit(~POSITION)).alias("gram"),
                    F.col("print").bitwiseAND(F.lit(POSITION)).cast("int").alias("pos")))


def phrases(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """All grams of so many words, where items that are too short for a fingerprint may stand."""
    grams = F.array(*[F.struct(F.lit(n).alias("length"), gram(F.col("words"), F.col("pos"), n).alias("gram")) for n in lengths])
    return (texts.select("key", "words", F.posexplode_outer("words").alias("pos", "word"))
            .select("key", "pos", F.size("words").alias("size"), F.explode(grams).alias("of"))
            .where(F.col("pos") + F.col("of.length") <= F.col("size"))
            .select("key", "of.length", "of.gram", "pos"))


def _shared_span() -> Column:
    """How many words are equal `before` a match and from its start on (`after`), and how many are `needed`.

    The row has the document's words `around` the matching gram, which is at `at` there and
    at `pos` in the document, and all words of the item with the gram's position."""
    same = lambda i: F.coalesce(F.get("around", F.col("at") + i) == F.get("item_words", F.col("item_pos") + i), F.lit(False))

    def run(steps: range) -> Column:
        """How many words are equal before the first that differs."""
        return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda count, i: F.when(
            (count == F.abs(i - steps.start)) & same(i), count + 1).otherwise(count))

    before, after = run(range(-1, GRAM - SPAN - 1, -1)), run(range(SPAN))
    short = F.size("item_words") < SPAN
    return F.struct(F.when(short, 0).otherwise(before).alias("before"), after.alias("after"),
                    F.least(F.lit(SPAN), F.size("item_words")).alias("needed"))


def contaminated_words(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Shared passages of documents (key, text) and items (item_id, text).

    Returns ``key``, ``item_id``, ``first`` and ``last``: stretches of the document's
    words inside occurrences of `SPAN` consecutive item words; an item of
    fewer words must occur whole.  A pair has several rows if it shares several
    spans, and those may overlap.  Null and empty texts share nothing, and
    repeated rows on either side count once."""
    docs = docs.select("key", "text")
    tested = saved(items.select("item_id", plain_words(F.col("text")).alias("words")).distinct()
                   .where(F.size("words") > 0).withColumn("key", F.monotonically_increasing_id()), "benchmark-words")
    short = [r.n for r in tested.select(F.size("words").alias("n")).where(F.col("n") < SPAN).distinct().collect()]
    worded = docs.select("key", plain_words(F.col("text")).alias("words"))
    found, known = fingerprints(worded), fingerprints(tested)
    if short:  # at most SPAN - 1 lengths
        found = found.union(phrases(worded, short))
        # Hashes pass over the nulls behind a short item's last word.
        known = known.union(tested.where(F.size("words") < SPAN).select(
            "key", F.size("words").alias("length"), gram(F.col("words"), F.lit(0), SPAN - 1).alias("gram"), F.lit(0).alias("pos")))
    known = known.select(F.col("key").alias("item"), "length", "gram", F.col("pos").alias("item_pos"))
    hits = saved(found.join(known, ["length", "gram"]).select("key", "item", "pos", "item_pos"), "benchmark-hits")
    tested = tested.select(F.col("key").alias("item"), "item_id", F.col("words").alias("item_words"))
    at = F.least(F.col("pos"), F.lit(SPAN - GRAM))
    # The grouping comes after the split, or the join would split the text again for every match.
    # Keys of one type, down to what may be null, let one shuffle of the texts serve all steps.
    docs = docs.withColumn("key", F.col("key").cast(hits.schema["key"].dataType))
    texts = matching(docs, hits, "key").select("key", plain_words(F.col("text")).alias("words")).dropDuplicates(["key"])
    spans = saved(texts.join(hits.distinct(), "key")
                  # Only these few words go on, not a copy of the text for every match.
                  .select("key", "item", "pos", "item_pos", at.alias("at"),
                          F.slice("words", F.col("pos") - at + 1, at + SPAN).alias("around"))
                  .join(tested, "item")
                  .select("key", "item_id", "pos", _shared_span().alias("of")), "benchmark-spans")
    return (spans.where("of.before + of.after >= of.needed")
            .select("key", "item_id", (F.col("pos") - F.col("of.before")).alias("first"),
                    (F.col("pos") + F.col("of.after") - 1).alias("last")).distinct())


def contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """`docs` with ``n_words``, ``n_hit`` (words inside benchmark passages) and ``items``,
    the sorted ids of the items found, which replace columns of these names.

    Every row is kept; null texts have no words."""
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_hit", "items")]
    keyed = docs.select(*kept, row_key(F.col(id_column), F.col("text")).alias("_key"))
    shared = contaminated_words(keyed.select(F.col("_key").alias("key"), "text"), items)
    words = shared.select("key", F.explode(F.sequence("first", "last")).alias("place")).distinct().groupBy("key").count()
    ids = shared.groupBy("key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    found = saved(words.join(ids, "key").select(F.col("key").alias("_key"), F.col("count").alias("n_hit"), "items"),
                  "contaminated")
    return (keyed.join(found, "_key", "left")
            .select(*kept, F.size(plain_words(F.col("text"))).cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stems from which benchmark items."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return (contamination(docs, table(spark, root, "benchmark"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))
