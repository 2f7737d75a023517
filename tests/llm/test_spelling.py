import random
from collections import Counter

import pandas as pd
import pytest

from gatelens.llm import spelling
from gatelens.llm.spelling import (LATER, UNUSED, boxes, grow, letter_counts, letters, one_edit, spelling_variants, text_words,
                                   visits)


def near(a, b):
    """Whether one inserted, deleted or replaced letter leads from `a` to `b`."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def variants(counts):
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    close = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in close.items() if v}
    forms = {w: b for w, b in best.items() if counts[b] >= 5 * counts[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, len(close[w]), counts[forms[w]] if w in forms else None) for w, n in counts.items()}


@pytest.mark.parametrize("box", [1000, 5])  # the second splits even this small vocabulary
def test_variants_match_brute_force(spark, monkeypatch, box):
    monkeypatch.setattr(spelling, "BOX", box)
    rnd, counts = random.Random(4), Counter()
    for _ in range(60):  # made-up words and misspellings of them
        word = "".join(rnd.choice("abcdé") for _ in range(rnd.randint(5, 9)))
        for n in (700, 90, 12, 5, 4):
            counts[word] += n
            at = rnd.randrange(len(word))
            word = word[:at] + rnd.choice(["", "a", "ab", "é"]) + word[at + 1:]
    words = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n int")
    words = words.selectExpr("word", "explode(sequence(1, n)) n")
    assert {tuple(r) for r in spelling_variants(words).collect()} == variants(counts)


def test_every_near_word_is_in_a_box_that_is_searched():
    rnd = random.Random(5)
    words = pd.Series(sorted({"".join(rnd.choice("abcde") for _ in range(7)) for _ in range(1500)}))  # made up
    points = letter_counts(words)
    tree = grow(points, 3)
    home = {row: box for box, rows in boxes(tree, points) for row in rows}
    searched = {(row, box) for box, rows in boxes(tree, points, UNUSED, UNUSED) for row in rows}
    assert len(set(home.values())) > 100
    assert len(searched) < len(words) * len(set(home.values())) / 3
    for a in range(0, len(words), 15):
        assert all((a, home[b]) in searched for b in range(len(words)) if near(words[a], words[b]))


def test_one_of_two_near_words_is_enough_to_find_the_pair():
    rnd = random.Random(6)
    words = pd.Series(sorted({"".join(rnd.choice("abcde") for _ in range(7)) for _ in range(1500)}))  # made up
    points = letter_counts(words)
    tree = grow(points, 3)
    home = {row: box for box, rows in boxes(tree, points) for row in rows}
    sent = {(row, box): left for box, rows, _, lowered in visits(tree, points, UNUSED, LATER) for row, left in zip(rows, lowered)}
    assert {place for place, left in sent.items() if left == LATER} == set(home.items())
    assert len(sent) < 0.7 * sum(len(rows) for _, rows in boxes(tree, points, UNUSED, UNUSED))
    for a in range(0, len(words), 15):
        assert all((a, home[b]) in sent or (b, home[a]) in sent for b in range(len(words)) if near(words[a], words[b]))


def test_one_edit():
    pairs = [("abcdef", "abcdeg"), ("abcdef", "abdcef"), ("abcdef", "abcdeff"), ("abcdef", "xabcdef"), ("abcdef", "abxcdex")]
    assert [bool(one_edit(letters(pd.Series([a])), letters(pd.Series([b])))[0]) for a, b in pairs] == [near(*p) for p in pairs]


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "It's ÉTÉ, Été2x"), (2, None), (3, "12")], "doc_id int, text string")
    assert sorted(r.word for r in text_words(docs).collect()) == sorted(["it", "s", "ÉtÉ", "Été", "x"])


def test_nothing_frequent(spark):
    words = spark.createDataFrame([("seldom",), (None,), ("",)], "word string")
    assert spelling_variants(words).count() == 0
    assert spelling_variants(words.limit(0)).count() == 0
