import random

import numpy as np
import pytest

from gatelens.llm import periodic_runs
from gatelens.llm.periodic_runs import collapse_runs, runs, strongest


def runs_by_definition(words):
    """(start, end, period) of all runs, found by trying every period at every place."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            stretch = words[start:end + q]
            smaller = any(stretch[r:] == stretch[:-r] for r in range(1, q))
            if end > start and len(stretch) >= max(6, 4 * q) and not smaller:
                found.append((start, end + q, q))
            start = end + 1
    return sorted(found)


def made_up_words(rnd, size):
    """Words of a small vocabulary, made up for the test, some with a repeated passage."""
    words = [rnd.randrange(rnd.choice([1, 2, 3, 9])) for _ in range(size)]
    if rnd.random() < 0.6 and size:
        at, period = rnd.randrange(size), rnd.randint(1, 12)
        words[at:] = [words[at:][i % period] if i % period < len(words[at:]) else 0 for i in range(size - at)]
    return words


def test_runs_match_their_definition():
    rnd = random.Random(7)
    for _ in range(1500):
        words = made_up_words(rnd, rnd.randint(0, 70))
        assert runs(np.array(words, np.int64), 1, 1024) == runs_by_definition(words)


def test_many_tiles_give_the_same_runs(spark, monkeypatch):
    # Small tiles, so that runs cross them and long periods need longer ones.
    for name, value in {"PERIODS": 2, "OVERLAP": 8, "STEP": 24, "LONG_TEXT": 150}.items():
        monkeypatch.setattr(periodic_runs, name, value)
    rnd = random.Random(8)
    texts = [made_up_words(rnd, rnd.randint(0, 400)) for _ in range(150)] + [[1] * 500, [1, 2, 3] * 90 + [1] * 90]
    docs = spark.createDataFrame([(i, " ".join(map(str, t))) for i, t in enumerate(texts)], "doc_id int, text string")
    got = {r.doc_id: [(x.start, x.start + x.length, x.period) for x in r.runs] for r in collapse_runs(docs).collect()}
    for i, words in enumerate(texts):
        assert got[i] == runs_by_definition(words), i


@pytest.fixture(scope="module")
def collapsed(spark):
    rows = [(1, "a b c", "x"), (2, "so " * 7 + "it\tgoes", "x"), (3, None, "x"), (4, "", "x"), (5, " \n ", "x"),
            (6, "go on " * 4 + "stop", "x"), (6, "go on " * 4 + "stop", "x"), (None, "no " * 6, None), (7, "no " * 5, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    return collapse_runs(docs)


def test_collapsed_texts(collapsed):
    rows = sorted(((r.doc_id, r.collapsed, [tuple(x) for x in r.runs]) for r in collapsed.collect()), key=str)
    assert rows == sorted([
        (1, "a b c", []), (2, "so it goes", [(0, 1, 7)]), (3, "", []), (4, "", []), (5, "", []),
        (6, "go on stop", [(0, 2, 8)]), (6, "go on stop", [(0, 2, 8)]), (None, "no", [(0, 1, 6)]),
        (7, "no no no no no", [])], key=str)


def test_strongest_run(spark):
    # Made up: 5.5 times, 6 times (twice) and 4 times.
    docs = spark.sql("""select array(named_struct('start', 0L, 'period', 2L, 'length', 11L),
        named_struct('start', 9L, 'period', 3L, 'length', 18L), named_struct('start', 40L, 'period', 1L, 'length', 6L),
        named_struct('start', 50L, 'period', 5L, 'length', 20L)) runs
        union all select array()""")
    assert {r.best and r.best.start for r in docs.select(strongest(docs.runs).alias("best")).collect()} == {9, None}


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
