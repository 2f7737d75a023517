"""Stretches of a text in which the same words come again and again, such as loops of a language model.

A run is a stretch of words that repeats its first ``period`` words at least
`TIMES` times (the last time perhaps in part) and has `LEAST` words or more.  It has
no smaller period, and no neighbouring word would continue it.

Texts are cut into overlapping tiles, so that a very long one is no single task's
work.  The longer the periods, the longer the tiles: one length serves all periods
below `PERIODS`, each later octave of periods has its own.  Every tile is solved by
itself, and pieces of a run that crosses tiles are joined per document and period.

In a tile, an octave of periods from P to below 2P is searched at every P-th word.
A run with such a period holds some boundary whose next 2P words come again one
period later, which hashes of 2P words tell.  If they come again at two distances,
theory says that a smaller period explains both.  From a boundary with one distance,
the Z values forwards and backwards (how many words agree with those one period away)
give the run's ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StringType

from gatelens.llm.common import SPACES, likely, row_key, saved, space_words

LEAST, TIMES = 6, 4
PERIODS = 1024
OVERLAP = TIMES * PERIODS  # words of a tile that the next one has too: the longest period `TIMES` times
STEP = 3 * OVERLAP
LONG_TEXT = 1 << 20  # bytes from which the tiles of a text are dealt to other tasks


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common prefix."""
    at, size, end = 0, 64, min(len(left), len(right))
    while at < end:
        differs = np.flatnonzero(left[at:min(at + size, end)] != right[at:min(at + size, end)])
        if len(differs):
            return at + int(differs[0])
        at, size = at + size, 4 * size
    return end


def _smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a run from `start` on has no period below `period`.  It could only be a divisor."""
    left, factor = period, 2
    while left > 1:
        if factor * factor > left:
            factor = left
        if left % factor == 0:
            other = period // factor
            if (words[start:start + period] == words[start + other:start + other + period]).all():
                return False
            while left % factor == 0:
                left //= factor
        factor += 1
    return True


def runs(words: np.ndarray, low: int, high: int) -> list[tuple[int, int, int]]:
    """Runs (start, end, period) of numbered words with periods from `low`, a power of two, to below `high`."""
    found, width, hashes = set(), 1, words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    while 2 * width <= len(words) and width < high:
        hashes = (hashes[:-width] * np.uint64(0xD6E8FEB86659FD93)) ^ (hashes[width:] + np.uint64(width))
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)  # of 2 * width words
        if width >= low:
            later = hashes[width:]
            again = np.flatnonzero(np.repeat(hashes[::width], width)[:len(later)] == later)
            block, first, count = np.unique(again // width, return_index=True, return_counts=True)
            block, period = block[count == 1], (again[first] % width + width)[count == 1]
            new = np.ones(len(block), bool)
            new[1:] = (np.diff(block) != 1) | (np.diff(period) != 0)
            for at, q in zip((block[new] * width).tolist(), period[new].tolist()):
                end = at + q + _agreeing(words[at:], words[at + q:])
                start = at - _agreeing(words[:at][::-1], words[:at + q][::-1])
                if end - start >= max(LEAST, TIMES * q) and _smallest(words, start, q):
                    found.add((start, end, q))
        width *= 2
    return sorted(found)


def _tiles(docs: DataFrame) -> DataFrame:
    """Overlapping tiles of the hashed words of `docs` (key, text): key, low, high, start, words.

    A tile is searched for periods from `low` to below `high`."""
    count, scale = F.size("words"), lambda level: F.call_function("shiftleft", F.lit(1), level)
    # Level 0 has the periods below PERIODS, each later level an octave.  A text has the levels whose shortest period fits in `TIMES` times.
    levels = F.sequence(F.lit(0), F.when(count >= OVERLAP, F.floor(F.log2(count / OVERLAP)).cast("int") + 1).otherwise(0))
    starts = lambda level: F.sequence(F.lit(0), F.greatest(F.lit(0), count - OVERLAP * scale(level) - 1), STEP * scale(level))
    places = F.flatten(F.transform(levels, lambda level: F.transform(
        starts(level), lambda start: F.struct(F.when(level == 0, 1).otherwise(PERIODS * scale(level - 1)).alias("low"),
                                              (PERIODS * scale(level)).alias("high"), start.alias("start")))))
    return (docs.select("key", F.transform(space_words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
            .select("key", "words", F.explode_outer(places).alias("tile"))
            .select("key", "tile.*", F.slice("words", F.col("tile.start") + 1,
                                             F.col("tile.high") * ((OVERLAP + STEP) // PERIODS)).alias("words")))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs (key, period, start, end) of tiles, many of which are searched as one sequence."""
    for batch in batches:
        lows, highs, start = (batch.column(c).to_numpy() for c in ("low", "high", "start"))
        for high in np.unique(highs).tolist():
            tiles = np.flatnonzero(highs == high)
            words = batch.column("words").take(pa.array(tiles))
            sizes = np.diff(words.offsets.to_numpy())
            row = np.repeat(np.arange(len(tiles)), sizes)
            # Between two tiles stands a word that no other place has.
            joined = np.arange(len(row) + len(tiles), dtype=np.int64)
            joined[np.arange(len(row)) + row] = words.flatten().to_numpy()
            found = np.array(runs(joined, int(lows[tiles[0]]), high), np.int64).reshape(-1, 3)
            first = np.concatenate([[0], np.cumsum(sizes + 1)])
            tile = np.searchsorted(first, found[:, 0], side="right") - 1
            shift = start[tiles[tile]] - first[tile]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(tiles[tile])), pa.array(found[:, 2]),
                 pa.array(found[:, 0] + shift), pa.array(found[:, 1] + shift)], ["key", "period", "start", "end"])


def document_runs(docs: DataFrame) -> DataFrame:
    """``runs`` (start, period, length), in this order, of every `docs` (key, text) that has any."""
    long = F.octet_length("text") >= LONG_TEXT
    tiles = (_tiles(docs.where(~long)).union(_tiles(docs.where(long)).repartition("key", "high", "start")))
    key = docs.schema["key"].dataType.simpleString()
    pieces = tiles.mapInArrow(_solve, f"key {key}, period long, start long, end long")
    # Pieces of one run share at least a period; different runs of one period share less.
    ordered = Window.partitionBy("key", "period").orderBy("start")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int")
    return (pieces.withColumn("new", new).withColumn("run", F.sum("new").over(ordered))
            .groupBy("key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("key").agg(F.array_sort(F.collect_list(F.struct(
                "start", "period", (F.col("end") - F.col("start")).alias("length")))).alias("runs")))


@F.pandas_udf(StringType())
def _collapsed(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """The words of the texts outside the stretches."""
    out = []
    for text, start, end in zip(texts, starts, ends):
        words = np.array(text.encode().split(), dtype=object)
        change = np.bincount(start, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
        out.append(b" ".join(words[np.cumsum(change)[:-1] == 0]).decode())
    return pd.Series(out, dtype=object)


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with their ``runs`` and the text ``collapsed``, in which each run's words stand once.

    ``runs`` is an array of (start, period, length), counted in words from 0 and
    sorted by start; it is empty where nothing repeats.  ``collapsed`` has one blank
    between words, and none for null texts.  Both replace columns of these names."""
    kept = [c for c in docs.columns if c.lower() not in ("runs", "collapsed", "_key")]
    docs = docs.select(*kept, row_key(F.col(id_column), F.col(text)).alias("_key"))
    found = saved(document_runs(docs.select(F.col("_key").alias("key"), F.col(text).alias("text")).dropDuplicates(["key"]))
                  .withColumnRenamed("key", "_key").withColumnRenamed("runs", "_runs"), "periodic-runs")
    none = F.array().cast(found.schema["_runs"].dataType)
    plain = F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "))
    judged = likely(docs, found, "_key")
    maybe = judged.where("_likely").join(found, "_key", "left")
    again = _collapsed(F.col(text), F.transform("_runs", lambda r: r["start"] + r["period"]),
                       F.transform("_runs", lambda r: r["start"] + r["length"]))
    result = lambda rows, runs, left: rows.select(*kept, runs.alias("runs"), left.alias("collapsed"))
    return (result(judged.where("not _likely"), none, plain)
            .union(result(maybe.where("_runs is null"), none, plain))
            .union(result(maybe.where("_runs is not null"), F.col("_runs"), again)))


def strongest(runs: Column) -> Column:
    """The run with the most repetitions; of equal ones the earliest, then the one of the shorter period."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]  # exact, unlike the quotients
    return F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))), F.get(runs, F.lit(0)),
                       lambda best, run: F.when(more(run, best), run).otherwise(best))
