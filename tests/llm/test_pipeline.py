"""Line removal against brute force, and the stages of the corpus pipeline."""

import random
import re

import pytest

import corpus_pipeline
from gatelens.llm import line_dedup
from gatelens.llm.common import table
from tests.conftest import data_root

BLANKS = r"[^\x20\x09-\x0D]+"


def without_repeats(texts):
    """Texts by id without lines similar to an earlier one, comparing all pairs."""
    earlier, short, out = [], set(), {}
    for i in sorted(texts):
        kept = []
        for line in (texts[i] or "").split("\n"):
            words = set(re.findall(BLANKS, line))
            if len(words) >= 4:
                if not any(100 * len(words & w) >= 80 * len(words | w) for w in earlier
                           if 0.8 * len(w) <= len(words) <= 1.25 * len(w)):
                    kept.append(line)
                earlier.append(words)
            elif not words or frozenset(words) not in short:
                kept.append(line)
                short.add(frozenset(words))
        out[i] = None if texts[i] is None else "\n".join(kept)
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_lines_match_brute_force(spark, name):
    docs = table(spark, data_root(name), "documents").where("doc_id < 400")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == without_repeats({r.doc_id: r.text for r in docs.collect()})


def test_odd_and_edited_lines(spark):
    # Made up for the test: many copies of a line, each with a few words replaced.
    rng = random.Random(5)
    base = [f"w{i}" for i in range(30)]
    lines = [" ".join(f"x{rng.randrange(999)}" if rng.random() < 0.08 else w for w in base) for _ in range(150)]
    texts = [None, "", "\n\n", "a b c d", "a b c d", "a b c d e", "e d c b a\na b c d e f", "a\nb", *lines,
             "\n".join(lines[:3]), "the same line here again\n" * 200]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, N_lines string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == without_repeats(dict(enumerate(texts)))
    assert line_dedup.remove_repeated_lines(docs.union(docs)).where("doc_id = 8").first().text == lines[0]
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_stages_keep_clean_documents_and_columns(spark):
    root = data_root("sf0.001")
    docs = table(spark, root, "documents")
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs, root)
        # The mix brings documents again for further passes over their source.
        mixed = name == corpus_pipeline.STAGES[-1][0]
        rows = left.select("doc_id", *["pass"] * mixed)
        assert rows.distinct().count() == rows.count(), name
        assert 0.5 * docs.count() < left.select("doc_id").distinct().count() <= docs.count(), name
        if not mixed:
            assert left.columns == docs.columns, name
        assert stage(spark, docs.limit(0), root).count() == 0
    mixed = corpus_pipeline.run(spark, root)
    assert mixed.count() > 0 and {"doc_id", "text", "taken"} <= set(mixed.columns)
