"""Quality rules: per-document text statistics and a learned decision list.

The statistics are computed inside the row, without a shuffle.  The list is
learned by sequential covering: grow a conjunction of thresholds that picks
out low-quality documents, prune it on documents it has not seen, keep it if
it is precise there, remove what it covers, and go on.  Learning needs only
counts of good and bad documents by interval of every statistic, which one
aggregation over all labelled documents yields; there are at most
`CUTS` + 1 intervals to the power of the number of statistics.  The list
becomes an ordered conditional expression that names the rule a document
falls under.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gatelens.llm.common import saved, space_words, table

CUTS = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)  # quantiles of the bad documents that serve as thresholds

# What the rules may look at: shares, so that long and short texts compare.
RATIOS = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}

Condition = tuple[str, str, float]  # statistic, ">=" or "<", threshold


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with word, symbol, capital, line and repetition counts (long), which
    replace columns of these names.  All are 0 for null and empty texts.

    ``n_repeat_words`` counts words inside 3-word windows that occur twice or
    more in the text.  The windows' hashes are sorted with their positions in
    the low bits, so equal ones are neighbours."""
    value = F.coalesce(F.col(text), F.lit(""))
    added = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")
    kept = [c for c in docs.columns if c.lower() not in added]
    words, grams, places = F.col("_words"), F.col("_grams"), F.col("_places")
    bits = "length(bin(size(_words)))"  # bits that a position needs
    hashed = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    tagged = F.expr(f"transform(_hashes, (h, i) -> shiftleft(h, {bits}) | i)")
    same = f"shiftright(g, {bits}) = shiftright(get(_grams, %s), {bits})"
    repeated = F.expr(f"transform(filter(_grams, (g, i) -> coalesce({same % 'i - 1'}, false) or "
                      f"coalesce({same % 'i + 1'}, false)), g -> g & (shiftleft(1L, {bits}) - 1))")
    reach = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
    lines = F.filter(F.split(value, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    count = lambda c: c.cast("long")
    return (docs.select(*kept, space_words(value).alias("_words"), lines.alias("_lines"),
                        count(F.regexp_count(value, F.lit(r"[#*$%&|<>]"))).alias("n_symbols"),
                        count(F.regexp_count(value, F.lit(r"\p{Lu}"))).alias("n_capitals"))
            .withColumn("_hashes", F.when(F.size(words) >= 3, hashed).otherwise(F.array().cast("array<bigint>")))
            .withColumn("_grams", F.sort_array(tagged))
            .withColumn("_places", F.sort_array(repeated))
            .select(*kept, count(F.size(words)).alias("n_words"),
                    count(F.char_length(F.array_join(words, ""))).alias("word_chars"), "n_symbols", "n_capitals",
                    count(F.size("_lines")).alias("n_lines"),
                    count(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
                    F.aggregate(reach, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words")))


def _covers(rule: list[tuple[int, bool, int]], cell: tuple[int, ...]) -> bool:
    return all((cell[f] > cut) == above for f, above, cut in rule)


def _totals(cells: dict, rule: list) -> list[int]:
    """Grown-on bad and good, held-back bad and good documents that `rule` covers."""
    return [sum(x) for x in zip(*(n for c, n in cells.items() if _covers(rule, c)))] or [0, 0, 0, 0]


def _grow(cells: dict, n_features: int, n_cuts: int) -> list:
    """Add the threshold with the largest information gain until no good document is left."""
    rule: list = []
    while True:
        inside = {c: n for c, n in cells.items() if _covers(rule, c)}
        bad, good = (sum(n[i] for n in inside.values()) for i in (0, 1))
        if not bad or not good:
            return rule
        best, gain = None, 1e-9
        for f in range(n_features):
            by_bin = [[0, 0] for _ in range(n_cuts + 1)]
            for c, n in inside.items():
                by_bin[c[f]][0] += n[0]
                by_bin[c[f]][1] += n[1]
            below = [0, 0]
            for cut in range(n_cuts):
                below = [below[0] + by_bin[cut][0], below[1] + by_bin[cut][1]]
                for above, b, g in ((False, *below), (True, bad - below[0], good - below[1])):
                    if b and (won := b * (math.log(b / (b + g)) - math.log(bad / (bad + good)))) > gain:
                        best, gain = (f, above, cut), won
        if best is None:
            return rule
        rule.append(best)


def learn_rules(labelled: DataFrame, features: list[str], label: str, id_column: str,
                precision: float = 0.9, most_rules: int = 12) -> list[list[Condition]]:
    """Ordered rules for rows whose `label` is 0, each a conjunction of thresholds.

    A third of the rows, by the hash of `id_column`, is held back to prune the
    rules; one that is below `precision` there ends the list.  Rows with a null
    label or statistic are ignored.  Without rows of both labels there are no
    rules."""
    labelled = labelled.where(F.col(label).isNotNull()).dropna(subset=features)
    cuts = labelled.where(F.col(label) == 0).agg(*[
        F.percentile_approx(f, list(CUTS), 10_000).alias(f) for f in features]).first()
    if cuts[0] is None:
        return []
    intervals = [reduce(lambda a, b: a + b, [(F.col(f) >= cut).cast("int") for cut in cuts[f]]).alias(f)
                 for f in features]
    held_back = F.pmod(F.xxhash64(id_column), F.lit(3)) == 0
    counts = (labelled.groupBy(*intervals)
              .agg(*[F.count_if((F.col(label) == value) & (held_back == later))
                     for later in (False, True) for value in (0, 1)]).collect())
    cells = {tuple(r[:len(features)]): list(r[len(features):]) for r in counts}
    rules: list = []
    while len(rules) < most_rules and (rule := _grow(cells, len(features), len(CUTS))):
        def worth(r: list) -> float:
            _, _, bad, good = _totals(cells, r)
            return (bad - good) / max(1, bad + good)
        while len(rule) > 1 and (shorter := max((rule[:i] + rule[i + 1:] for i in range(len(rule))), key=worth)) \
                and worth(shorter) >= worth(rule):
            rule = shorter
        _, _, bad, good = _totals(cells, rule)
        if not bad or bad < precision * (bad + good):
            break
        rules.append(rule)
        cells = {c: n for c, n in cells.items() if not _covers(rule, c)}
    return [[(features[f], ">=" if above else "<", cuts[f][cut]) for f, above, cut in rule] for rule in rules]


def first_rule(rules: list[list[Condition]]) -> Column:
    """Number of the first rule (from 1) that holds for a row; null if none does."""
    test = lambda c: F.col(c[0]) >= c[2] if c[1] == ">=" else F.col(c[0]) < c[2]
    number = F.when(F.lit(False), 0)
    for i, rule in enumerate(rules, 1):
        number = number.when(reduce(lambda a, b: a & b, map(test, rule)), i)
    return number


def judge_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Statistics and verdict of every document.

    ``base_failed``: fewer than 50 words, or more than half of them repeated.
    ``kept``: neither that nor any learned rule.  `labels` has the id and
    ``quality``, 0 or 1; without labels only the base decides."""
    ratios = {name: F.expr(text) for name, text in RATIOS.items()}
    judged = saved(text_statistics(docs.select(id_column, "text")).withColumns(ratios)
                   .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")),
                   "text-statistics")
    rules = learn_rules(judged.where("not base_failed").join(labels.select(id_column, "quality"), id_column),
                        list(RATIOS), "quality", id_column)
    return (judged.withColumn("rule", first_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics, base verdict and learned verdict of every document."""
    return (judge_quality(table(spark, root, "documents"), table(spark, root, "labels"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "rule"))
