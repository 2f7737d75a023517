"""Classifiers: held-out accuracy, odd texts and missing labels."""

import itertools
import math
import os
import tracemalloc
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from gatelens.llm import language_id, quality_classifier
from gatelens.llm.common import table
from tests.conftest import data_root

# Made up for the tests: odd texts that every operator must take.
ODD = [None, "", "1 2 3", "?!", "a", "é" * 100_000, "the and of " * 5000, "퟿\U0010ffff", "same", "same"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, "old") for i, t in enumerate(ODD)] + [(None, "the", None)],
                                 "doc_id long, text string, Score string")


def test_quality_of_held_out_documents(spark):
    root = data_root("sf0.01")
    rows = quality_classifier.document_quality(spark, root)
    assert rows.count() == table(spark, root, "documents").count()
    rows = rows.join(table(spark, root, "labels"), "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    assert np.mean(np.array(good) >= 0.7) > 0.97 and np.mean(np.array(bad) >= 0.7) < 0.3


def test_quality_of_odd_texts(spark, odd_docs):
    labels = spark.createDataFrame([(8, 1), (6, 0), (2, None), (99, 1)], "doc_id long, quality int")
    model = quality_classifier.learn_quality(odd_docs, labels)
    rows = quality_classifier.score_quality(odd_docs, model).collect()
    assert len(rows) == len(ODD) + 1 and all(0 <= r.score <= 1 for r in rows)
    scores = {r.doc_id: r.score for r in rows}
    assert scores[8] == scores[9] > 0.7 > scores[6] and scores[0] == scores[1]
    assert quality_classifier.learn_quality(odd_docs, labels.limit(0)) is None
    assert {r.predicted for r in quality_classifier.score_quality(odd_docs, None).collect()} == {1}
    assert quality_classifier.score_quality(odd_docs.limit(0), model).count() == 0


def test_neighbours_are_exact():
    letters = np.random.default_rng(2).choice(list("abcdefg "), (24, 60))
    texts = ["".join(row) for row in letters]
    found = quality_classifier.trigram_frequencies(texts)
    model = quality_classifier.NeighbourModel.fit(found, [i % 2 for i in range(len(texts))], neighbours=5)
    vectors = model.embed(found)
    for text, vector, score in zip(texts, vectors, model.score(texts)):
        near = sorted(range(len(texts)), key=lambda j: -float(vector @ model.vectors[j]))[:5]
        votes = [max(0.0, float(vector @ model.vectors[j])) ** 4 for j in near]
        want = sum(v * (j % 2) for v, j in zip(votes, near)) + 0.005
        assert score == pytest.approx(want / (sum(votes) + 0.01), abs=1e-4), text


def test_marks_late_in_long_texts_are_learned(spark):
    # Made up for the test: texts that differ only after 100,000 characters.
    same = "plain words here " * 6_000
    docs = spark.createDataFrame([(i, same + ("zqx kvj " if i % 2 else "mud log ") * 9_000) for i in range(20)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, quality int")
    model = quality_classifier.learn_quality(docs, labels)
    for r in quality_classifier.score_quality(docs, model).collect():
        assert (r.score > 0.5) == (r.doc_id % 2 == 1)


@pytest.fixture(scope="module")
def pieces():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return language_id.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_languages_of_held_out_documents(spark, pieces):
    root = data_root("sf0.01")
    rows = (language_id.document_languages(spark, root).where("held_out")
            .join(table(spark, root, "documents").select("doc_id", "lang"), "doc_id").collect())
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98


def test_word_chance_sums_over_all_segmentations():
    model = language_id.PieceModel(["a", "b", "ab", "ba", "aba"], ["one", "two"])
    model.chances[:] = np.random.default_rng(1).random(model.chances.shape)
    single = {p: np.exp(s) for p, s in zip("ab?", model.score(["a", "b", "?"]))}

    def piece_chance(piece, language):
        if len(piece) == 1:
            return single.get(piece, single["?"])[language]
        value = np.zeros(1, np.uint64)
        for letter in piece:
            value = language_id._extend(value, np.array([ord(letter)], np.uint64))
        at = np.flatnonzero(model.hashes == value)
        return model.chances[at[0], language] if len(at) else 0.0

    for word in ("ab", "aba", "abab", "bac"):
        for language in (0, 1):
            total = 0.0
            for cuts in itertools.product((0, 1), repeat=len(word) - 1):
                ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]
                total += np.prod([piece_chance(word[a:b], language) for a, b in zip([0, *ends], ends)])
            assert model.score([word])[0, language] == pytest.approx(np.log(total))


def test_long_words_and_long_pieces():
    """The sum over all segmentations, worked out letter by letter with exact fractions."""
    pieces = ["a", "b", "ab", "bbabbaabab", "abbaabbaabba", "ba" * 16]
    model = language_id.PieceModel(pieces, ["one", "two"])
    model.chances[:] = np.random.default_rng(4).random(model.chances.shape) * [1, 1e-3]
    number = {p: np.flatnonzero(model.hashes == language_id.PieceModel([p], ["x"]).hashes[0])[0] for p in pieces}
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(pieces, n)) for n in (1, 3, 9, 40, 200)] + ["ab" * 16, "ba" * 32, "a" * 31 + "b" * 33]
    for word, scores in zip(words, model.score(words)):
        for language in (0, 1):
            total = [Fraction(1)]
            for end in range(1, len(word) + 1):
                total.append(sum(total[end - len(p)] * Fraction(model.chances[number[p], language])
                                 for p in pieces if word[:end].endswith(p)))
            want = math.log(total[-1].numerator) - math.log(total[-1].denominator)
            assert scores[language] == pytest.approx(want), word


def test_learning_from_long_words_equals_their_expected_pieces():
    """One step of learning on a long word, against sums over all places of each piece."""
    pieces, word = ["a", "b", "ab", "bab"], "abbabab" * 12
    model = language_id.PieceModel(pieces, ["one"])
    chances = {p: 1 / 5 for p in pieces}
    number = {p: np.flatnonzero(model.hashes == language_id.PieceModel([p], ["x"]).hashes[0])[0] for p in pieces}
    ahead, behind = [1.0] + [0.0] * len(word), [0.0] * len(word) + [1.0]
    spots = [(i, i + len(p), p) for i in range(len(word)) for p in pieces if word.startswith(p, i)]
    for start, end, p in spots:
        ahead[end] += ahead[start] * chances[p]
    for start, end, p in reversed(spots):
        behind[start] += behind[end] * chances[p]
    expected = Counter({p: 0.01 for p in [*pieces, None]})
    for start, end, p in spots:
        expected[p] += 3 * ahead[start] * chances[p] * behind[end] / ahead[-1]
    model.learn({"one": Counter({word: 3})}, rounds=1)
    for p in pieces:
        assert model.chances[number[p], 0] == pytest.approx(expected[p] / sum(expected.values()))


def test_words_late_in_long_texts_are_learned(spark):
    # Made up for the test: both languages begin alike.
    docs = spark.createDataFrame([(i, "same " * 3_000 + word * 3_000, name) for i, (word, name) in
                                  enumerate([("aab ", "one"), ("bba ", "two")] * 2)], "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs, ["a", "b", "s", "m", "e", "aab", "bba"])
    assert list(model.predict(pd.Series(["aab aab", "bba"])).lang_pred) == ["one", "two"]


def test_languages_of_odd_texts(spark, odd_docs, pieces):
    model = language_id.PieceModel(pieces, ["en", "fr"]).learn(
        {"en": Counter(["the", "and", "of"]), "fr": Counter(["été", "les", "é"])})
    docs = odd_docs.withColumnRenamed("Score", "LANG_pred")
    found = {r.doc_id: r.lang_pred for r in language_id.predict_languages(docs, model).collect()}
    assert [found[i] for i in range(7)] == ["und"] * 4 + [found[4], "fr", "en"] and found[None] == "en"
    assert language_id.predict_languages(docs.limit(0), model).count() == 0
    assert {r.lang_pred for r in language_id.predict_languages(docs, None).collect()} == {"und"}
    no_language = spark.createDataFrame([(1, "text", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert language_id.learn_languages(no_language, pieces) is None


def test_learning_quality_takes_little_more_memory_than_the_frequencies(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat(concat('the text of ', sha(cast(id as string)), ' '), 5) as text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    tracemalloc.start()
    try:
        assert quality_classifier.learn_quality(docs, labels).vectors.shape == (3000, 64)
        assert tracemalloc.get_traced_memory()[1] < 2 * 3000 * quality_classifier.TRIGRAMS * 4
    finally:
        tracemalloc.stop()
