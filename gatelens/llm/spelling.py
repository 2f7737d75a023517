"""Spelling variants: words that differ from a much more common word by one letter.

Two words are near if one inserted, deleted or replaced letter leads from one to the
other.  Such an edit raises at most one letter count of a word by one, and lowers at
most one.  So words are points with their letter counts as coordinates, and near ones
lie side by side.  For every length of words a k-d tree halves the points by one letter
count at a time into boxes of about `BOX` words.  A word looks for near ones of its own
length and of the next in every box that one edit can reach; all others are pruned.
Of two words of one length in different boxes, only that one looks for the other which
has less of the letter where their ways part.
Each box is a task's work, where a tree with smaller boxes goes on in the same way, with
what is left of the edit.  What has fitting letter counts is then compared letter by letter.

The upper trees are fitted on `SAMPLE` words at most, which decides only how evenly the
work is dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from gatelens.llm.common import ascii_lower, saved

LETTERS = "([A-Za-zÀ-ÿ]+)"  # a word is a longest run of them
LEAST_LETTERS, LEAST_COUNT, RATIO = 6, 5, 5
DIMENSIONS = 64  # letters are counted by their code point modulo this
BOX, SMALL_BOX, SAMPLE = 1000, 64, 100_000
UNUSED, SPENT, LATER = -1, -2, -3  # LATER: unused, but only after a letter count has risen


class Node(NamedTuple):
    """Points with at most `limit` of a letter lie in `below`, the others in `above`.  None is a box."""
    letter: int
    limit: float
    below: Node | None
    above: Node | None


def letters(words: pd.Series) -> np.ndarray:
    """The letters of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def one_edit(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether one edit leads from each word to the other, which differs and may be longer by one letter."""
    size = words.shape[1]
    start = np.logical_and.accumulate(words == others[:, :size], axis=1).sum(1)
    end = np.logical_and.accumulate((words == others[:, -size:])[:, ::-1], axis=1).sum(1)
    return start + end >= others.shape[1] - 1


def letter_counts(words: pd.Series) -> np.ndarray:
    """A row of letter counts for each word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(words)), words.str.len())
    counts = np.bincount(row * DIMENSIONS + letters % DIMENSIONS, minlength=len(words) * DIMENSIONS)
    return counts.reshape(-1, DIMENSIONS).astype(float)


def grow(points: np.ndarray, size: float) -> Node | None:
    """A tree with at most `size` of the points in each box, unless they are equal."""
    if len(points) <= size:
        return None
    middle = np.sort(points, axis=0)[len(points) // 2]
    limits = np.stack([middle - 1, middle])
    uneven = np.abs((points <= limits[:, None]).mean(1) - 0.5)
    side, letter = np.unravel_index(uneven.argmin(), uneven.shape)
    below = points[:, letter] <= limits[side, letter]
    if below.all() or not below.any():
        return None
    return Node(int(letter), limits[side, letter], grow(points[below], size), grow(points[~below], size))


def visits(tree: Node | None, points: np.ndarray, raised: np.ndarray | int,
           lowered: np.ndarray | int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Numbers of the boxes, each with the points (as row numbers) that one edit leads there.

    `raised` and `lowered` say for each point what the edit may still do: one letter count
    rises or falls by one if they are UNUSED.  Behind the points they come as they are left
    in that box, where a letter stands for its count that had to rise or fall."""
    def visit(node: Node | None, box: int, rows: np.ndarray, up: np.ndarray, down: np.ndarray):
        if not len(rows):
            return
        if node is None:
            yield box, rows, up, down
            return
        letter, limit, below, above = node
        count = points[rows, letter] + (up == letter) - (down == letter)
        low = count <= limit
        fall = (count == limit + 1) & (down == UNUSED) & (up != letter)
        rise = (count == limit) & (up == UNUSED) & (down != letter)
        to = low | fall
        yield from visit(below, 2 * box, rows[to], up[to], np.where(fall, letter, down)[to])
        to = ~low | rise
        yield from visit(above, 2 * box + 1, rows[to], np.where(rise, letter, up)[to],
                         np.where(rise & (down == LATER), UNUSED, down)[to])

    yield from visit(tree, 1, np.arange(len(points)), *(np.full(len(points), x, np.int8) for x in (raised, lowered)))


def boxes(tree: Node | None, points: np.ndarray, raised: int = SPENT, lowered: int = SPENT) -> Iterator[tuple[int, np.ndarray]]:
    """Numbers of the boxes, each with the points (as row numbers) that lie in it.

    With `raised` or `lowered` UNUSED, also with those that get there if one letter
    count rises or falls by one."""
    for box, rows, _, _ in visits(tree, points, raised, lowered):
        yield box, rows


def word_counts(words: DataFrame) -> DataFrame:
    """How often (``n``) each `LEAST_LETTERS` or longer ``word`` of `words` occurs; rarer ones than `LEAST_COUNT` are left out."""
    return (words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= LEAST_COUNT))


def text_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """A row for every ``word`` in `docs`, with A-Z in lower case, beside the other columns.  Null texts have none."""
    kept = [c for c in docs.columns if c not in (text, "word")]
    return docs.select(*kept, F.explode(F.regexp_extract_all(ascii_lower(F.col(text)), F.lit(LETTERS))).alias("word"))


def near_words(counts: DataFrame) -> DataFrame:
    """``word``, ``other`` and its ``n`` for all near words of `counts` (word, n), each pair in both directions."""
    total = counts.count()
    sample = counts.select("word").orderBy(F.xxhash64("word")).limit(SAMPLE).toPandas().word
    share = len(sample) / max(total, 1)
    trees = {int(size): grow(letter_counts(words), BOX * share) for size, words in sample.groupby(sample.str.len())}

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, rows in frame.groupby(frame.word.str.len()):
                points = letter_counts(rows.word)
                for length, lowered in ((size, LATER), (size + 1, SPENT)):
                    found = [(np.full(len(at), box), at, up, down)
                             for box, at, up, down in visits(trees.get(length), points, UNUSED, lowered)]
                    box, at, up, down = map(np.concatenate, zip(*found))
                    yield rows.iloc[at].assign(length=length, box=box, raised=up, lowered=down)

    def search(words: pd.DataFrame) -> pd.DataFrame:
        stored, pairs = words[words.lowered == LATER], []  # these got here without an edit
        if len(stored):
            length = int(words.length.iloc[0])
            points, spelled = letter_counts(stored.word), letters(stored.word)
            tree, norms = grow(points, SMALL_BOX), (points ** 2).sum(1)
            members = dict(boxes(tree, points))
            for size, asking in words.groupby(words.word.str.len()):
                wanted, written = letter_counts(asking.word), letters(asking.word)
                # Counts that differ by one in two places at most: a squared distance of 2, or 1 for an insertion.
                most = 2 - (length - size) - (wanted ** 2).sum(1)
                found = []
                for box, at, _, down in visits(tree, wanted, asking.raised, asking.lowered):
                    here = members.get(box, np.empty(0, int))
                    a, b = np.nonzero(norms[here] - 2 * wanted[at] @ points[here].T <= most[at, None])
                    own, a, b = down[a] == LATER, at[a], here[b]
                    near = one_edit(written[a], spelled[b])
                    found.append((a[near], b[near], own[near]))
                a, b, own = map(np.concatenate, zip(*found))
                a, b = asking.iloc[a], stored.iloc[b]
                found = pd.DataFrame({"a": a.word.to_numpy(), "n_a": a.n.to_numpy(), "b": b.word.to_numpy(), "n_b": b.n.to_numpy()})
                # Words of one small box each ask for the other, and for themselves.
                pairs.append(found[~own | (found.a < found.b)])
        return pd.concat(pairs) if pairs else pd.DataFrame(columns=["a", "n_a", "b", "n_b"])

    dealt = counts.select("word", "n").mapInPandas(deal, "word string, n long, length int, box long, raised byte, lowered byte")
    pairs = dealt.groupBy("length", "box").applyInPandas(search, "a string, n_a long, b string, n_b long")
    both = F.inline(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("n")),
                            F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("n_a").alias("n"))))
    return pairs.select(both)


def roots(forms: DataFrame) -> DataFrame:
    """The ``root`` of each ``word`` of `forms` (word, form): where following the forms ends.

    A form is at least `RATIO` times as frequent as its word, so few steps are needed."""
    forms = saved(forms, "word-forms")
    steps = [forms.select("word", F.col("form").alias("root"), F.lit(0).alias("step"))]
    following = forms.select(F.col("word").alias("root"), "form")
    while True:
        further = saved(steps[-1].join(following, "root").select("word", F.col("form").alias("root"), F.lit(len(steps)).alias("step")),
                        "word-roots")
        if further.isEmpty():
            break
        steps.append(further)
    found = steps[0]
    for step in steps[1:]:
        found = found.union(step)
    return found.groupBy("word").agg(F.max_by("root", "step").alias("root"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Every frequent ``word`` of `words` (word), with the common word that it is a variant of.

    ``form`` is its most frequent near word (of equal ones the first by code points) if
    that is `RATIO` times as frequent, else null; ``root`` is where following the forms
    ends, the word itself without a form.  ``n``, ``n_near`` and ``form_n`` count the
    word's occurrences, its near words and the form's occurrences."""
    counts = saved(word_counts(words), "word-counts")
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col("other").alias("word")))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = counts.join(near, "word", "left")
    common = -F.col("best.n") >= RATIO * F.col("n")
    found = saved(found.select("word", F.when(common, F.col("best.word")).alias("form"), "n",
                               F.coalesce("n_near", F.lit(0)).alias("n_near"),
                               F.when(common, -F.col("best.n")).alias("form_n")), "near-words")
    return (found.join(roots(found.where("form is not null").select("word", "form")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
