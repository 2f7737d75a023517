"""The corpus operators made of built-in functions, against plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from gatelens.llm import decontaminate, license_scan, quality_rules, source_mix, url_rules
from gatelens.llm.common import table
from tests.conftest import data_root

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
spaced = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, N_WORDS string")


# Made up for the tests: odd texts that every operator must take.
ODD = [None, "", " \n ", "word", "...", "É é É", "a b a b a b", "x" * 5000, "a b c " * 3000, "same", "same"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_root(request.param)


def rule_of(url, rules, default="allow"):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate(LOWER), m[2]) if m else ("", "")
    fit = [(len(h + p), len(h), h + p, v) for v, h, p in rules
           if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fit)[2:] if fit else (None, default)))


def test_site_verdicts(spark, root):
    got = {r.page_id: tuple(r)[1:] for r in url_rules.site_verdicts(spark, root).collect()}
    want = {r.page_id: rule_of(r.url, url_rules.SITE_RULES) for r in table(spark, root, "pages").collect()}
    assert got == want


def test_nested_rules_and_odd_urls(spark):
    rules = [("block", "a.com", "/"), ("allow", "a.com", "/x/"), ("block", "a.com", "/x/y"), ("allow", "com", "/x/y/z"),
             ("block", "b.a.com", ""), ("allow", "com", "/é"), ("block", "com", "/é/\U0010ffff")]
    urls = [None, "", "a.com/x", "http://", "http://A.com/x/yes", "http://b.a.com", "http://b.a.com/x/y/zz?q", "x://.com/x/y/z",
            "http://notа.com/", "http://a.com/x/", "http://c.a.com/é/\U0010ffff\U0010ffff", "http://com/é/", "http://a..com/x/y/z"] * 2
    urls += [f"http://h{i}.a.com/x/{c}{i}" for i in range(60) for c in "yz"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, Rule string")
    table_ = spark.createDataFrame([*rules, ("block", None, "/")], "verdict string, host string, path string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, table_).collect()}
    assert got == {i: rule_of(u, rules) for i, u in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), table_).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, table_.limit(0)).collect()} == {"allow"}


def targets_of(sizes, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > most * sizes[s]}
        for s in over or open_:
            target[s] = most * sizes[s] if over else level * weight[s]
        left -= sum(target[s] for s in over)
        open_ = open_ - over if over else set()
    return target


def test_corpus_mix(spark, root):
    rows = source_mix.corpus_mix(spark, root).collect()
    docs = {r.doc_id: r for r in table(spark, root, "documents").collect()}
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r.size == len(spaced(docs[r.doc_id].text)) and 0 <= r.taken <= 2 * r.size
        sizes[docs[r.doc_id].source] += r.size
        taken[docs[r.doc_id].source] += r.taken
    want = targets_of(sizes)
    assert len(rows) == len(docs)
    for r in rows:
        s = docs[r.doc_id].source
        assert r.source_size == sizes[s] and r.target == pytest.approx(want[s]) and abs(taken[s] - r.target) <= 1
    assert rows == source_mix.corpus_mix(spark, root).collect()


def test_mix_of_odd_rows(spark):
    rows = [(1, "a", 10), (1, "a", 10), (2, "a", None), (3, None, 4), (None, "b", 0), (4, "", 7)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, size long, Taken string")
    got = source_mix.mix_sources(docs, ["doc_id"]).collect()
    assert sum(r["pass"] == 0 for r in got) == 6 and all(r.taken <= r.size for r in got)
    assert sum(r.taken for r in got) == pytest.approx(1.5 * 31, abs=2)
    assert source_mix.mix_sources(docs.limit(0), ["doc_id"]).count() == 0


def test_any_stretch_of_the_mix_holds_the_target_shares(spark):
    """Also where sources are smaller than their targets and queue again."""
    rows = [(i, "abc"[min(i % 10, 2)], 5 + i % 7) for i in range(6_000)]
    mix = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), ["doc_id"])
    got = [r for r in mix.collect() if r.taken]
    share = {r.source: r.target for r in got}
    assert {r.source for r in got if r["pass"] == 1} >= {"a", "b"}
    for i in range(0, len(got) - 2_000, 1_000):
        words = Counter()
        for r in got[i:i + 2_000]:
            words[r.source] += r.taken
        for source, target in share.items():
            assert words[source] / sum(words.values()) == pytest.approx(target / sum(share.values()), abs=0.05)


def overlap_of(text, items):
    words, hit, found = plain(text), set(), set()
    places = defaultdict(list)
    for n in {min(10, len(w)) for _, w in items}:
        for i in range(len(words) - n + 1):
            places[tuple(words[i:i + n])].append(i)
    for item, w in items:
        n = min(10, len(w))
        for i in range(len(w) - n + 1):
            for p in places.get(tuple(w[i:i + n]), []):
                hit |= set(range(p, p + n))
                found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_benchmark_overlap(spark, root):
    items = [(r.item_id, w) for r in table(spark, root, "benchmark").collect() if (w := plain(r.text))]
    got = {r.doc_id: tuple(r)[1:] for r in decontaminate.benchmark_overlap(spark, root).collect()}
    want = {r.doc_id: overlap_of(r.text, items) for r in table(spark, root, "documents").collect()}
    assert any(w[4] for w in want.values()) and got == want


def test_overlap_with_short_and_odd_items(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    texts = [*ODD, passage, f"zero {passage.upper()} {passage}", passage.replace("six", "6"), "ten eleven", "é one É one two " * 9]
    items = [(1, passage), (1, passage), (2, "É one"), (3, None), (4, "?"), (5, "word"), (None, "ten eleven"), (6, "a b c " * 7)]
    docs = documents(spark, [(i, t, None, "x") for i, t in enumerate(texts)] + [(0, None, None, "x")])
    rows = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    tested = [(i, w) for i, t in items if (w := plain(t))]
    assert len(rows) == len(texts) + 1
    for r in rows:
        n_words, n_hit, _, _, _ = overlap_of(texts[r.doc_id], tested)
        assert (r.n_words, r.n_hit) == (n_words, n_hit)
    assert decontaminate.contamination(docs, spark.createDataFrame([], "item_id long, text string")).count() == len(rows)


def test_texts_are_shuffled_once_when_there_are_many_matches(spark, tmp_path, monkeypatch):
    plans, threshold = {}, "spark.sql.autoBroadcastJoinThreshold"
    save = decontaminate.saved

    def planned(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return save(df, name)

    monkeypatch.setattr(decontaminate, "saved", planned)
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the matches were too many to broadcast
    try:
        spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
        docs = spark.read.parquet(f"{tmp_path}/docs")
        rows = decontaminate.contamination(docs, spark.createDataFrame([(1, "b")], "item_id long, text string")).collect()
    finally:
        spark.conf.set(threshold, before)
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in rows) == [(0, 2, 1), (1, 3, 1), (1, 3, 1), (2, 0, 0)]
    # One for the texts.  The others have matches (2), their keys (2) and the words of the items, which meet the matches (2).
    assert plans["benchmark-spans"].count("Exchange hashpartitioning(") == 7


def test_very_many_matches_in_one_document(spark):
    """Work that grew with matches times words would take hours here."""
    docs = spark.createDataFrame([(1, "the cat " * 150_000)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "the"), (2, "cat the cat"), (3, "the dog")], "item_id long, text string")
    row = decontaminate.contamination(docs, items).first()
    assert (row.n_words, row.n_hit, row["items"]) == (300_000, 300_000, ["1", "2"])


def licenses_of(text):
    words, places, labels = plain(text), [], set()
    for label, phrase in license_scan.PHRASES:
        p = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(p)] == p]
        places += at
        labels |= {label} if at else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_license_labels(spark, root):
    docs = {r.doc_id: r.text for r in table(spark, root, "documents").collect()}
    rows = license_scan.license_labels(spark, root).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: licenses_of(t) for i, t in docs.items()}
    for r in rows:
        assert ("mit" in r.labels.split(",")) == ("Released under the MIT License" in (docs[r.doc_id] or ""))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_changed_notice_and_odd_texts(spark):
    notice = ("We say: permission is hereby granted, free of any charge, to any person who is "
              "obtaining a copy of this software")
    texts = [*ODD, "cc by cc-by CC BY", notice, "general public", "all rights reserved"]
    rows = license_scan.scan_licenses(documents(spark, [(i, t, None, "x") for i, t in enumerate(texts)]),
                                      license_scan.template_table(spark)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: licenses_of(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.labels for r in rows}[len(ODD) + 1] == "mit"


def statistics_of(text):
    words = spaced(text)
    grams = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if spaced(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_text_statistics(spark, root):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = table(spark, root, "documents").union(
        spark.createDataFrame([(-i - 1, t, None, None, None) for i, t in enumerate(ODD)], table(spark, root, "documents").schema))
    got = {r.doc_id: tuple(r)[1:] for r in quality_rules.text_statistics(docs).select("doc_id", *names).collect()}
    assert got == {r.doc_id: statistics_of(r.text) for r in docs.collect()}


def test_rules_find_low_quality_and_spare_the_rest(spark):
    root = data_root("sf0.01")
    rows = quality_rules.quality_verdicts(spark, root).join(table(spark, root, "labels"), "doc_id").collect()
    bad, good = ([r.kept for r in rows if r.quality == q and not r.base_failed] for q in (0, 1))
    assert sum(bad) / len(bad) < 0.3 and sum(good) / len(good) > 0.95


def test_rules_without_labels(spark):
    docs = documents(spark, [(i, t, None, "x") for i, t in enumerate(ODD)])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert not any(r.kept for r in quality_rules.judge_quality(docs, none).collect() if r.n_words < 50)
    assert quality_rules.judge_quality(docs.limit(0), none).count() == 0
