"""Near duplicates and repeated text against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from gatelens.llm import near_duplicates, repeated_text
from gatelens.llm.common import table
from gatelens.llm.components import components
from tests.conftest import data_root

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_root(request.param)


def set_of(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups_of(texts, size, percent=80):
    """Component of each id, by comparing all pairs that share a shingle."""
    sets = {i: set_of(t, size) for i, t in texts.items()}
    holders, group = defaultdict(list), {i: i for i in texts}
    for i in sorted(sets):
        for other in {j for s in sets[i] for j in holders[s]}:
            shared = len(sets[i] & sets[other])
            if 100 * shared >= percent * len(sets[i] | sets[other]):
                a, b = group[i], group[other]
                group = {k: min(a, b) if g in (a, b) else g for k, g in group.items()}
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_groups_match_brute_force(spark, root):
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates.duplicate_documents(spark, root).collect()}
    assert got == groups_of({r.doc_id: r.text for r in table(spark, root, "documents").collect()}, 2)


def edited_copies(n, words, edits, seed):
    """Made up for the test: copies of one text, each with some words replaced."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(5000)}" for _ in range(words)]
    for _ in range(n):
        copy = list(base)
        for at in rng.sample(range(words), rng.randint(0, edits)):
            copy[at] = f"x{rng.randrange(10**6)}"
        yield " ".join(copy)


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 3_000])
def test_large_groups_in_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = [None, "", " ", "one", "One", "two words", "two words", *edited_copies(120, 100, 12, 1),
             *edited_copies(30, 400, 3, 2), "a b " * 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(9, texts[9], "y")],
                                 "doc_id long, text string, N int".replace("N int", "N string"))
    rows = near_duplicates.near_duplicates(docs, size=2).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: tuple(r)[1:] for r in rows} == groups_of(dict(enumerate(texts)), 2)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def template_texts(n, shared, own, seed):
    """Made up for the test: texts with a common passage, and after every third an edited copy of it."""
    rng = random.Random(seed)
    passage = [f"p{i}" for i in range(shared)]
    for i in range(n):
        words = passage + [f"w{rng.randrange(10**9)}" for _ in range(own)]
        yield " ".join(words)
        if i % 3 == 0:
            words[shared + own // 2] = "edited"
            yield " ".join(words)


def test_copies_among_many_with_a_common_passage(spark, monkeypatch):
    """Few and short bands make the buckets of some texts as crowded as those of millions."""
    monkeypatch.setattr(near_duplicates, "BANDS", 8)
    monkeypatch.setattr(near_duplicates, "ROWS", 1)
    texts = dict(enumerate(template_texts(300, 40, 47, 5)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicates.near_duplicates(docs, size=2).collect()} == groups_of(texts, 2)


def test_no_task_compares_a_whole_large_group(spark, monkeypatch):
    """The texts resemble each other enough for one group, but few are linked."""
    shingle_sets = near_duplicates.shingle_sets

    def bounded(texts, size):
        sets = shingle_sets(texts, size)
        assert sum(map(len, sets)) < 9_000
        return sets

    monkeypatch.setattr(near_duplicates, "BLOCK", 3_000)
    monkeypatch.setattr(near_duplicates, "shingle_sets", bounded)
    texts = dict(enumerate(template_texts(300, 45, 15, 6)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(8)
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicates.near_duplicates(docs, size=2).collect()} == groups_of(texts, 2)


def test_likelihood_tells_similar_sets():
    rng = np.random.default_rng(4)
    for similarity, expected in ((0.9, True), (0.8, True), (0.3, False)):
        shared = int(2000 * similarity / (1 + similarity))
        pool = rng.integers(1 << 63, size=(50, 2000), dtype=np.uint64)
        a = [np.frombuffer(near_duplicates.sketch(p[:1000]), np.uint8) for p in pool]
        b = [np.frombuffer(near_duplicates.sketch(p[1000 - shared:2000 - shared]), np.uint8) for p in pool]
        n = np.full(50, 1000)
        assert (near_duplicates.possible(np.array(a), np.array(b), n, n, 0.8) == expected).all()


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 150)] + [(200, 200), (149, 100)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 150)}


def cut_of(texts):
    """(n_bytes, n_removed, n_spans, hash of the rest) by listing all strings of 100 bytes."""
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 99):
            string = data[at:at + 100]
            if string in seen:
                gone[at:at + 100] = True
            seen.add(string)
        rest = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = len(data), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(rest).hexdigest()
    return out


def test_repeated_text_matches_brute_force(spark, root):
    got = {r.doc_id: tuple(r)[1:] for r in repeated_text.unrepeated_documents(spark, root).collect()}
    assert got == cut_of({r.doc_id: r.text for r in table(spark, root, "documents").collect()})


def test_repeats_in_odd_texts(spark, monkeypatch):
    rng = random.Random(3)
    passage = "".join(rng.choice("abcdé ") for _ in range(300))
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "ab" * 300, passage, "é" + passage[20:250] + "z",
             passage[:99], passage[:120] + passage[100:], "\0" * 150, "\0" * 250, "y" + "ba" * 200 + passage]
    schema = "doc_id long, text string, N_removed string"
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], schema)
    import pyspark.sql.functions as F
    result = lambda d: {r.doc_id: tuple(r)[1:] for r in repeated_text.remove_repeats(d).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256)).collect()}
    assert result(docs) == cut_of(dict(enumerate(texts)))
    assert result(docs.union(docs.where("doc_id = 6"))) == cut_of(dict(enumerate(texts)))
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_phrase_with_many_surroundings(spark, monkeypatch):
    """No task sorts all surroundings of a phrase that most texts hold."""
    sort_blocks = repeated_text._sort_blocks

    def bounded(frames):
        frames = list(frames)
        if frames:
            assert pd.concat(frames).groupby("anchor").piece.sum().map(len).max() <= 10_000
        yield from sort_blocks(iter(frames))

    monkeypatch.setattr(repeated_text, "BLOCK", 10_000)
    monkeypatch.setattr(repeated_text, "_sort_blocks", bounded)
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choice("abcdefghé ") for _ in range(n))
    phrase = noise(80)
    texts = [noise(rng.randrange(150)) + phrase + noise(rng.randrange(150)) for _ in range(300)]
    texts += [noise(9) + t[rng.randrange(40):] + noise(9) for t in texts[:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    import pyspark.sql.functions as F
    got = repeated_text.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == cut_of(dict(enumerate(texts)))


def test_suffix_array_order():
    rng = np.random.default_rng(1)
    for alphabet in (2, 4, 200):
        data = rng.integers(0, alphabet, 600, dtype=np.uint8)
        data[100:140] = 1
        text = data.tobytes()
        want = sorted(range(len(text)), key=lambda i: text[i:])
        got = repeated_text.suffix_array(data)
        assert [text[i:i + 100] for i in got] == [text[i:i + 100] for i in want]
