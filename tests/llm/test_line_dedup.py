"""Removal of repeated lines against a comparison of all lines with all earlier ones."""

import random
import re

from gatelens.llm.common import intermediate, table
from gatelens.llm.line_dedup import NEAR, remove_repeated_lines, repeated_lines
from tests.conftest import data_root


def brute_force(rows):
    """Text left of every (id, text); ids are distinct."""
    seen, left = [], {}
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        if text is None:
            left[key] = None
            continue
        stay = []
        for line in text.split("\n"):
            words = frozenset(re.findall(r"[^ \t-\r]+", line))
            similar = words and any(100 * len(words & s) >= 80 * len(words | s) for s in seen
                                    if 5 * min(len(s), len(words)) >= 4 * max(len(s), len(words)))
            seen.append(words)
            if not similar:
                stay.append(line)
        left[key] = "\n".join(stay)
    return left


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert found == brute_force(rows)


def test_generated_documents(spark):
    check(spark, [tuple(r) for r in table(spark, data_root("sf0.001"), "documents").select("doc_id", "text").collect()])


def test_variants_of_few_lines(spark):
    """Many near copies share all their words, so they meet at busy words too."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)]
    models = [rng.sample(vocabulary, n) for n in (3, 4, 5, 9, 10, 20, 30)]
    rows = []
    for i in range(60):
        lines = []
        for words in rng.choices(models, k=3 * NEAR):
            words = [rng.choice(vocabulary) if rng.random() < 0.12 else w for w in words]
            rng.shuffle(words)
            lines.append(" ".join(words))
        rows.append((i, "\n".join(lines)))
    check(spark, rows)


def test_odd_texts(spark):
    line = "one two three four five six"
    check(spark, [(None, line), (1, None), (2, ""), (3, "\n\n"), (4, line + "\r\n" + line + " seven"), (5, "a b\na b"),
                  (6, "ünï cödé wörds ärë fïnë\tand " + "x" * 100_000), (7, "ünï cödé wörds ärë fïnë and " + "x" * 100_000)])


def test_short_lines_that_repeat(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\n\na b c d"), (2, "one\n\nAll rights reserved.\na b c d e"),
                                  (3, "All rights\none")], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    assert found == {1: ("All rights reserved.\n\na b c d", 0), 2: ("one\n", 2), 3: ("All rights", 1)}


def test_equal_rows_extra_columns_and_no_rows(spark):
    line = "one two three four five six"
    rows = [(1, line, "p", 7), (1, line, "q", 8), (2, line, "r", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, n_lines int")
    found = sorted(tuple(r) for r in remove_repeated_lines(docs).select("doc_id", "text", "key", "n_removed").collect())
    assert found == [(1, line, "p", 0), (1, line, "q", 0), (2, "", "r", 1)]
    assert remove_repeated_lines(docs.limit(0)).collect() == []


def test_lines_that_differ_at_every_second_word(spark):
    """Words of different lengths, in order of them: the first two neighbours that both lines have come late."""
    words = ["x" * (60 - i) for i in range(45)]
    shared = [w for i, w in enumerate(words) if i % 2 == 0 or i > 18]
    assert len(shared) == 36
    longer, shorter = " ".join(words), " ".join(shared)
    check(spark, [(1, longer), (2, shorter)])
    check(spark, [(1, shorter), (2, longer), (3, " ".join(shared[1:] + words[:10]))])


def test_lines_of_common_words_hardly_meet(spark):
    """Different lines that share many single words leave next to nothing to store between the steps."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(1000)]
    rows = [(i, i, " ".join(rng.sample(vocabulary, 40))) for i in range(2000)]
    docs = spark.createDataFrame(rows, "key long, id long, text string")
    met = {}
    with intermediate(spark, "test-steps") as save:
        def counted(df, step):
            table = save(df, step)
            met[step] = table.count()
            return table
        assert repeated_lines(docs, counted).count() == 0
    assert met["line-sets"] == 2000 and met["line-meetings"] < 2000
