"""Exact removal of long repeated strings with suffix arrays.

Every byte goes that lies in a string of `LENGTH` bytes which also starts
earlier in the corpus.  No machine could sort the suffixes of a whole corpus
at once, so the suffixes are dealt out by content:

1. Of every `LENGTH` consecutive bytes the smallest hash of the grams inside is
   an anchor.  Equal strings have the same anchor, so they meet at it.  An
   anchor's surroundings are all strings that it stands for.
2. Surroundings that equal earlier ones are repeated as a whole.
3. Where an anchor has different surroundings, their suffixes are sorted, and
   neighbours with a common prefix of `LENGTH` bytes are repetitions.
4. An anchor with more surroundings than one sort takes is a phrase that many
   texts share.  Their strings of `LENGTH` bytes are dealt out by hash instead.

The sort is two-stage: only suffixes smaller than their successors are sorted
directly; the order of the others follows from one pass over the buckets of
first bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gatelens.llm.common import likely, matching, row_key, saved, table

LENGTH, GRAM = 100, 32
WINDOW = LENGTH - GRAM + 1
STEP, MARGIN = 1 << 20, 2 * LENGTH  # long texts are hashed in overlapping parts
BLOCK = 1_000_000  # bytes whose suffixes are sorted at once
FACTOR = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.full(STEP + 2 * MARGIN + 1, FACTOR, np.uint64)) * np.uint64(pow(FACTOR, -1, 1 << 64))
INVERSES = np.cumprod(np.full(STEP + 2 * MARGIN + 1, pow(FACTOR, -1, 1 << 64), np.uint64)) * np.uint64(FACTOR)
BYTES = np.random.default_rng(5).integers(1 << 63, size=256, dtype=np.uint64)


def _sliding(values: np.ndarray, width: int, smaller: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every `width` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = smaller(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions, hashes, and hashes of the surroundings of the anchors of a text."""
    found = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64))]
    for start in range(0, len(data), STEP):
        low = max(0, start - MARGIN)
        part = data[low:start + STEP + MARGIN]
        if len(part) < LENGTH:
            continue
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[part] * POWERS[:len(part)])])
        grams = (total[GRAM:] - total[:-GRAM]) * INVERSES[:len(part) - GRAM + 1]
        grams ^= grams >> np.uint64(32)
        grams = grams * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1)
        lowest = np.pad(_sliding(grams, WINDOW, np.minimum), WINDOW - 1)
        at = np.flatnonzero(_sliding(lowest, WINDOW, np.maximum) == grams)
        # In repetitive text many equal grams are smallest: the first and last in each stretch will do.
        stretch = grams[at] ^ (((at + low) // WINDOW).astype(np.uint64) * np.uint64(FACTOR))
        first, last = (np.unique(s, return_index=True)[1] for s in (stretch, stretch[::-1]))
        at = at[np.union1d(first, len(at) - 1 - last)]
        at = at[(at + low >= start) & (at + low < start + STEP)]
        left, right = np.maximum(at - (LENGTH - GRAM), 0), np.minimum(at + LENGTH, len(part))
        around = (total[right] - total[left]) * INVERSES[left]
        around = (around ^ (around >> np.uint64(32))) * np.uint64(FACTOR) + ((at - left) * 256 + right - at).astype(np.uint64)
        found.append((at + low, grams[at], around))
    return tuple(np.concatenate(x) for x in zip(*found))


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors (key, id, at, anchor, around) of documents (key, id, text), some megabytes of text at a time."""
    for batch in batches:
        rows, found, size = [], [], 0
        for row, text in enumerate(batch.column(2)):
            data = np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), np.uint8)
            found.append(anchors(data))
            rows.append(row)
            size += len(data)
            if size >= STEP * 4 or row == len(batch) - 1:
                at, anchor, around = (np.concatenate(x) for x in zip(*found))
                which = pa.array(np.repeat(rows, [len(x[0]) for x in found]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(which), batch.column(1).take(which), pa.array(at.astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64))], ["key", "id", "at", "anchor", "around"])
                rows, found, size = [], [], 0


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in the order of their first `LENGTH` bytes, at least."""
    n = len(data)
    differs = np.append(np.flatnonzero(data[:-1] != data[1:]), n - 1)
    following = differs[np.searchsorted(differs, np.arange(n))]
    padded = np.append(data, np.zeros(LENGTH, np.uint8))
    # A suffix is smaller than its successor if the next other byte is larger; the last never is.
    small = (following < n - 1) & (padded[following] < padded[following + 1])
    sorted_ = np.flatnonzero(small)
    strings = np.lib.stride_tricks.sliding_window_view(padded, LENGTH)[sorted_].view(f"S{LENGTH}").ravel()
    sorted_ = sorted_[np.argsort(strings, kind="stable")]
    bounds = np.searchsorted(data[sorted_], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        bucket = []
        latest = np.concatenate([np.empty(0, int), *induced[byte]])
        while len(latest):
            bucket.append(latest)
            before = latest[latest > 0] - 1
            latest = before[(data[before] == byte) & ~small[before]]
        bucket.append(sorted_[bounds[byte]:bounds[byte + 1]])
        order = np.concatenate(bucket)
        out.append(order)
        before = order[order > 0] - 1
        before = before[(data[before] > byte) & ~small[before]]
        before = before[np.argsort(data[before], kind="stable")]
        ends = np.searchsorted(data[before], np.arange(257))
        for other in np.unique(data[before]):
            induced[other].append(before[ends[other]:ends[other + 1]])
    return np.concatenate(out)


def repeats(pieces: list[bytes], order: np.ndarray) -> np.ndarray:
    """Starts, in the joined pieces, of strings that a piece of smaller `order` holds too.

    `order` has the rank of every byte of the joined pieces in the corpus."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    left = np.repeat(sizes.cumsum(), sizes) - np.arange(len(data))
    suffixes = suffix_array(data)
    suffixes = suffixes[left[suffixes] >= LENGTH]
    if not len(suffixes):
        return suffixes
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    new = np.ones(len(suffixes), bool)  # without a common prefix of LENGTH bytes with the one before
    for i in range(1, len(suffixes), 50_000):
        here = suffixes[i:i + 50_000]
        new[i:i + 50_000] = (strings[here] != strings[suffixes[i - 1:i - 1 + len(here)]]).any(1)
    earliest = np.minimum.reduceat(order[suffixes], np.flatnonzero(new))
    return suffixes[order[suffixes] > earliest[np.cumsum(new) - 1]]


def _sort_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated spans of surroundings that come sorted by anchor, about `BLOCK` bytes at a time.

    A block ends between two anchors."""
    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "key", "start"], ignore_index=True)
        sizes = rows.piece.map(len).to_numpy()
        first = np.concatenate([[0], sizes.cumsum()[:-1]])
        document = (rows.key != rows.key.shift()).cumsum().to_numpy()
        place = np.repeat(rows.start.to_numpy() - first, sizes) + np.arange(sizes.sum())
        found = repeats(list(rows.piece), np.repeat(document << 40, sizes) + place)
        row = np.searchsorted(first, found, side="right") - 1
        out = pd.DataFrame({"document": document[row], "start": place[found]}).drop_duplicates()
        out = out.sort_values(["document", "start"], ignore_index=True)
        span = ((out.start != out.start.shift() + 1) | (out.document != out.document.shift())).cumsum()
        out = out.groupby(span).agg(document=("document", "first"), start=("start", "first"), end=("start", "last"))
        keys = rows.key.to_numpy()[np.searchsorted(document, out.document)]
        return pd.DataFrame({"key": keys, "start": out.start.to_numpy(), "end": out.end.to_numpy() + LENGTH})

    kept: list[pd.DataFrame] = []
    for frame in frames:
        for at in range(0, len(frame), 2_000):
            kept.append(frame.iloc[at:at + 2_000])
            if sum(x.piece.map(len).sum() for x in kept) >= BLOCK:
                rows = pd.concat(kept, ignore_index=True)
                last = rows.anchor == rows.anchor.iloc[-1]
                kept = [rows[last]]
                if not last.all():
                    yield spans(rows[~last])
    if kept and len(rows := pd.concat(kept, ignore_index=True)):
        yield spans(rows)


def _hashed_spans(pieces: DataFrame) -> DataFrame:
    """Repeated strings of surroundings (key, id, anchor, start, piece), however many an anchor has."""
    starts = F.sequence(F.lit(0), F.octet_length("piece") - LENGTH)
    strings = F.transform(starts, lambda i: F.struct(
        (F.col("start") + i).alias("start"),
        row_key(F.col("anchor"), F.substring("piece", i + 1, F.lit(LENGTH))).alias("string")))
    strings = saved(pieces.where(F.octet_length("piece") >= LENGTH).select("key", "id", F.explode(strings).alias("s"))
                    .select("key", "id", "s.*"), "repeated-strings")
    earliest = (strings.groupBy("string").agg(F.min(F.struct("id", "key", "start")).alias("first"),
                                              F.count("*").alias("places")).where("places > 1"))
    return (strings.join(earliest, "string").where("key <> first.key or start <> first.start")
            .select("key", "start", (F.col("start") + LENGTH).alias("end")))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans (key, start, end) of `docs` (key, id, text) that start earlier too, by id, then position."""
    key, id_ = (docs.schema[c].dataType.simpleString() for c in ("key", "id"))
    found = docs.select("key", "id", "text").mapInArrow(
        _find_anchors, f"key {key}, id {id_}, at int, anchor long, around long")
    order = ["around", "id", "key", "at"]
    met_here = (Window.partitionBy("anchor").orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    place = F.struct("key", "at")
    first = F.first(place).over(Window.partitionBy("anchor", "around").orderBy(*order[1:]))
    met = saved(found.withColumn("mixed", F.first("around").over(met_here) != F.last("around").over(met_here))
                .withColumn("seen", first != place)
                .where("seen or mixed").select("key", "id", "at", "anchor", "seen"), "repeated-anchors")
    start, end = F.greatest(F.col("at") - (LENGTH - GRAM), F.lit(0)), F.col("at") + LENGTH
    copies = met.where("seen").select("key", start.alias("start"), end.alias("end"))
    firsts = met.where("not seen")

    def pieces(places: DataFrame) -> DataFrame:
        places = places.groupBy("key").agg(F.collect_list(F.struct("at", "anchor")).alias("anchors"))
        return (matching(docs, places, "key").dropDuplicates(["key"]).join(places, "key")
                .select("key", "id", F.encode("text", "UTF-8").alias("bytes"), F.explode("anchors").alias("a"))
                .select("key", "id", "a.at", "a.anchor", "bytes")
                .select("key", "id", "anchor", start.alias("start"),
                        F.substring("bytes", start + 1, end - start).alias("piece")))

    busy = saved(firsts.groupBy("anchor").count().where(F.col("count") * (2 * LENGTH - GRAM) > BLOCK).select("anchor"),
                 "busy-anchors")
    if not busy.isEmpty():
        copies = copies.union(_hashed_spans(pieces(firsts.join(busy, "anchor", "left_semi"))))
        firsts = firsts.join(busy, "anchor", "left_anti")
    sorted_ = (pieces(firsts).repartition("anchor").sortWithinPartitions("anchor")
               .mapInPandas(_sort_blocks, "key long, start int, end int"))
    return copies.union(sorted_)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_text``, the UTF-8 bytes
    that stay, which replace columns of these names.

    Documents are ordered by id, null first, then by a hash of the row.  Equal
    rows are one document, so neither is a repetition of the other.  Null texts
    are empty."""
    added = ("n_bytes", "n_removed", "n_spans", "kept_text", "_key")
    kept = [c for c in docs.columns if c.lower() not in added]
    docs = docs.select(*kept, F.xxhash64(id_column, text).alias("_key"))
    spans = repeated_spans(docs.select(F.col("_key").alias("key"), F.col(id_column).alias("id"), F.col(text).alias("text")))
    spans = saved(spans.groupBy(F.col("key").alias("_key"))
                  .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans")), "repeated-spans")

    @F.pandas_udf("n_removed long, n_spans long, kept_text binary")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for value, first, last in zip(texts, starts, ends):
            value, out, at, spans_ = bytes(value), [], 0, 0
            last = np.minimum(np.maximum.accumulate(last), len(value))
            for a, b in zip(first, last):
                if a > at or not spans_:
                    out.append(value[at:a])
                    spans_ += 1
                at = b
            out.append(value[at:])
            left = b"".join(out)
            rows.append((len(value) - len(left), spans_, left))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept_text"])

    judged = likely(docs.withColumn("_bytes", F.encode(F.coalesce(text, F.lit("")), "UTF-8")), spans, "_key")
    whole = lambda rows: rows.select(*kept, F.octet_length("_bytes").cast("long").alias("n_bytes"),
                                     F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
                                     F.col("_bytes").alias("kept_text"))
    maybe = judged.where("_likely").join(spans, "_key", "left")
    shortened = (maybe.where("_spans is not null")
                 .select(*kept, F.octet_length("_bytes").cast("long").alias("n_bytes"),
                         cut("_bytes", F.col("_spans.start"), F.col("_spans.end")).alias("_cut"))
                 .select(*kept, "n_bytes", "_cut.*"))
    return whole(judged.where("not _likely")).union(whole(maybe.where("_spans is null"))).union(shortened)


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its repeated strings."""
    return (remove_repeats(table(spark, root, "documents").select("doc_id", "text"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256")))
