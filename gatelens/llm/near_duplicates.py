"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles.  Its sketch has one register per
hash function: the smallest hash in the set, kept only as its exponent on an
exponential scale and truncated to a byte.  Sketches of parts merge by their
larger registers, and similar sets share most of theirs.

1. Documents with equal sets are one class; only classes go on.
2. Classes that agree in a band of registers meet in a bucket, which lines them
   up in an order of its own and proposes links between neighbours, not all pairs.
3. The likelihood of two sketches, given the sizes of the sets, rules out
   pairs that are too different.  The others tie classes into groups.
4. Dissimilar neighbours may stand between similar classes.  So in buckets that
   still hold several groups, the sketches are compared across all of them.
5. Inside a group the full sets are compared, one against all, until no link
   between its parts can be left.  Large groups are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gatelens.llm.common import matching, saved, table
from gatelens.llm.components import components

BANDS, ROWS = 40, 6  # at a similarity of 0.8, five pairs in a million share no band
BASE, OFFSET = 1.1, 22  # registers: exponents from -22 to 233
BLOCK = 2_000_000  # shingles, or registers, that a task compares at once
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FACTORS, SHIFTS = np.random.default_rng(7).integers(1 << 32, size=(2, BANDS * ROWS), dtype=np.uint32)


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct `size`-word shingles of each text.

    Words are separated by white space, and A-Z are lower-cased.  A text with
    fewer words is one shingle; without a word it has none."""
    # bytes.split() and bytes.lower() know exactly the ASCII white space and A-Z.
    words = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
    flat = np.array([w for row in words for w in row], object)
    hashed = pd.util.hash_array(flat) if len(flat) else np.empty(0, np.uint64)
    out, end = [], 0
    for row in words:
        start, end = end, end + len(row)
        width = min(size, len(row))
        value = np.zeros(len(row) - width + 1 if row else 0, np.uint64)
        for i in range(width):
            value = (value ^ hashed[start + i:end - width + i + 1]) * MULTIPLIER
            value ^= value >> np.uint64(31)
        out.append(np.unique(value))
    return out


def sketch(hashes: np.ndarray) -> bytes:
    """SetSketch registers of a set that is not empty."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    lowest = np.min([(short[i:i + 4096, None] * (FACTORS | np.uint32(1)) + SHIFTS).min(0)
                     for i in range(0, len(short), 4096)], axis=0)
    smallest = -np.log1p(-(lowest + 0.5) / 2**32)  # of exponentially distributed hashes
    return np.clip(np.floor(-np.log(smallest) / np.log(BASE)) + OFFSET, 0, 255).astype(np.uint8).tobytes()


def _larger(part: np.ndarray | float) -> np.ndarray | float:
    """Chance that a register is larger for a set that holds `part` of the union alone."""
    return -np.log1p(-np.clip(part, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def possible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float,
             odds: float = 12.0) -> np.ndarray:
    """Whether sets with the registers `a` and `b` may have a similarity of `least` or more.

    That is ruled out where some smaller similarity explains the registers
    e^`odds` times better."""
    larger, smaller = (a > b).sum(1), (a < b).sum(1)
    share = size_a / (size_a + size_b)
    best = {True: np.full(len(a), -np.inf), False: np.full(len(a), -np.inf)}
    for similarity in np.arange(0, 1.001, 0.02):
        up, down = _larger(share - (1 - share) * similarity), _larger(1 - share - share * similarity)
        likelihood = (larger * np.log(up + 1e-9) + smaller * np.log(down + 1e-9)
                      + (a.shape[1] - larger - smaller) * np.log(np.maximum(1 - up - down, 1e-9)))
        enough = bool(similarity >= least)
        best[enough] = np.maximum(best[enough], likelihood)
    return best[True] + odds >= best[False]


def links_between(similar: Callable[[int], np.ndarray], parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Pairs of similar sets that connect whatever similar sets connect.

    `similar` finds the sets similar to one, and `parts` numbers what is
    connected already.  Each pivot is compared with all sets, those of small
    parts first, until the pivots left are in one part with everything that
    they have not been compared with."""
    parts, open_, links = parts.copy(), np.ones(len(parts), bool), []
    waiting = np.zeros(len(parts), bool)
    waiting[pivots] = True
    while waiting.any() and len(np.unique(parts[open_])) > 1:
        counts = np.bincount(parts, open_)
        pivot = np.flatnonzero(waiting)[counts[parts[waiting]].argmin()]
        found = similar(pivot)
        found = found[parts[found] != parts[pivot]]
        for part in np.unique(parts[found]):
            links.append((pivot, found[parts[found] == part][0]))
        if len(found):
            parts[np.isin(parts, parts[found])] = parts[pivot]
        waiting[pivot] = open_[pivot] = False
    return np.array(links, int).reshape(-1, 2)


def similar_sets(sets: list[np.ndarray], percent: int) -> Callable[[int], np.ndarray]:
    """Finds the sets with a similarity of `percent` or more to one of them."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], sizes.cumsum()[:-1]])
    present = np.zeros(codes.max() + 1, bool)

    def similar(pivot: int) -> np.ndarray:
        own = codes[starts[pivot]:starts[pivot] + sizes[pivot]]
        present[own] = True
        shared = np.add.reduceat(present[codes], starts, dtype=np.int64)
        present[own] = False
        return np.flatnonzero(100 * shared >= percent * (sizes + sizes[pivot] - shared))
    return similar


def similar_sketches(registers: np.ndarray, sizes: np.ndarray, percent: int) -> Callable[[int], np.ndarray]:
    """Finds the sketches whose sets may have a similarity of `percent` or more to that of one."""
    by_register = np.ascontiguousarray(registers.T)
    # Similar sets have fewer equal registers than this once in 10^10 pairs.
    equal = 1 - _larger(1 - percent / 100)
    least = len(by_register) * equal - 7 * np.sqrt(len(by_register) * equal * (1 - equal))

    def similar(pivot: int) -> np.ndarray:
        same = (by_register == by_register[:, pivot, None]).view(np.uint8).sum(0, dtype=np.uint8)
        found = np.flatnonzero(same >= least)
        own = np.full(len(found), pivot)
        return found[possible(registers[own], registers[found], sizes[own], sizes[found], percent / 100)]
    return similar


def _compare(similar: Callable[[pd.DataFrame], Callable[[int], np.ndarray]]):
    """Links the classes of one group and block; ``pivot`` marks those to compare with all."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        links = links_between(similar(rows), pd.factorize(rows.part)[0], np.flatnonzero(rows["pivot"]))
        return pd.DataFrame({"a": rows.id.values[links[:, 0]], "b": rows.id.values[links[:, 1]]})
    return compare


def _across_parts(members: DataFrame, group: str, weight: Column) -> DataFrame:
    """Members (group, id, part) dealt to blocks and sides in which every one outside its
    group's largest part is a ``pivot`` and meets all others of the group.

    A block and a side have a `weight` of about `BLOCK` each.  Groups of one part are left out."""
    sizes = members.groupBy(group, "part").agg(F.count("*").alias("count"), F.sum(weight).alias("weight"))
    rank = F.struct("count", "part")
    sizes = (sizes.groupBy(group).agg(F.max_by("part", rank).alias("largest"), F.sum("weight").alias("all"),
                                      F.max_by("weight", rank).alias("most"), F.count("*").alias("parts"))
             .where("parts > 1")
             .select(group, "largest", F.ceil(F.col("all") / BLOCK).cast("int").alias("blocks"),
                     F.ceil((F.col("all") - F.col("most")) / BLOCK).cast("int").alias("sides")))
    outside = F.col("part") != F.col("largest")
    block, side = (F.pmod(F.xxhash64("id"), F.col(n)).cast("int") for n in ("blocks", "sides"))
    each = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    task = lambda b, s, pivot: F.struct(b.alias("block"), s.alias("side"), pivot.alias("pivot"))
    own = F.transform(each("sides"), lambda s: task(block, s, outside & (s == side)))
    others = F.transform(F.array_remove(each("blocks"), block), lambda b: task(b, side, F.lit(True)))
    return (members.join(sizes, group)
            .withColumn("task", F.explode(F.when(outside, F.concat(own, others)).otherwise(own)))
            .select(*members.columns, "task.*"))


def _bucket_ties(buckets: DataFrame, tied: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Ties between classes that share a bucket (bucket, id) but no group of `tied` yet."""
    def similar(rows: pd.DataFrame) -> Callable[[int], np.ndarray]:
        registers = np.frombuffer(b"".join(rows.registers), np.uint8).reshape(len(rows), -1)
        return similar_sketches(registers, rows.n.to_numpy(), percent)

    parts = (buckets.join(tied.withColumnRenamed("node", "id"), "id", "left")
             .select("bucket", "id", F.coalesce("component", "id").alias("part")))
    return (_across_parts(parts, "bucket", F.lit(BANDS * ROWS)).join(classes.select("id", "n", "registers"), "id")
            .groupBy("bucket", "block", "side").applyInPandas(_compare(similar), "a long, b long"))


def _group_links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links inside groups (group, id, n, text).

    A group of more than `BLOCK` shingles is compared block by block.  Then one
    class of each part found there stands for it, in new blocks, as long as that
    halves the parts.  At last every class outside its group's largest part is
    compared with all others of the group."""
    def dealt(rows: DataFrame, turn: int) -> DataFrame:
        blocks = rows.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
        return rows.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("id", F.lit(turn)), F.col("blocks")))

    compare = _compare(lambda rows: similar_sets(shingle_sets(list(rows.text), size), percent))
    run = lambda rows, *by: rows.groupBy(*by).applyInPandas(compare, "a long, b long")
    members = saved(dealt(members, 0), "duplicate-groups")
    alone = members.withColumns({"part": F.col("id"), "pivot": F.lit(True)})
    links = saved(run(alone, "group", "block"), "duplicate-links")
    large = members.where("blocks > 1").drop("blocks", "block")
    if large.isEmpty():
        return links

    def with_parts(found: DataFrame) -> DataFrame:
        return saved(large.join(components(found).withColumnRenamed("node", "id"), "id", "left").withColumn(
            "part", F.coalesce("component", "id")).drop("component"), "duplicate-parts")

    parts, turn, again = with_parts(links), 0, True
    while again:
        turn += 1
        first = dealt(parts.where("id = part").withColumn("pivot", F.lit(True)), turn)
        found = saved(run(first, "group", "block"), "duplicate-links")
        again = 2 * found.count() >= first.count() and not first.where("blocks > 1").isEmpty()
        links = links.union(found)
        parts = with_parts(links)
    return links.union(run(_across_parts(parts, "group", F.col("n")), "group", "block", "side"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of `percent` or more of their
    `size`-word shingles.

    Returns the id, ``n_shingles``, ``component_id`` (the smallest id that links
    reach) and ``kept`` (whether that is the document's own).  Documents without
    words, null texts among them, are linked with nothing.  Rows that share an
    id are one document.  A null id is never the smallest of a group with others."""

    @F.pandas_udf("id long, n int, registers binary")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for i in range(0, len(texts), 500):
            for found in shingle_sets(list(texts[i:i + 500]), size):
                code = pd.util.hash_array(np.array([found.tobytes()], object))[0].astype(np.int64)
                rows.append((code, len(found), sketch(found)) if len(found) else (None, 0, None))
        return pd.DataFrame(rows, columns=["id", "n", "registers"]).astype({"id": "Int64"})

    key = F.xxhash64(id_column, text).alias("key")
    described = saved(docs.select(id_column, key, describe(text).alias("d"))
                      .select(id_column, "key", "d.id", "d.n", "d.registers"), "sketches")
    classes = saved(described.where("n > 0").groupBy("id")
                    .agg(F.min(id_column).alias("first"), F.min("key").alias("key"),
                         F.any_value("n").alias("n"), F.any_value("registers").alias("registers")), "sketch-classes")

    band = lambda i: F.xxhash64(F.lit(i), F.substring("registers", i * ROWS + 1, ROWS))
    buckets = classes.select("id", F.posexplode(F.array(*map(band, range(BANDS)))).alias("band", "bucket"))
    in_line = Window.partitionBy("bucket").orderBy(F.xxhash64("band", "id"), "id")
    shared = saved(buckets.select("bucket", "id", F.lag("id").over(in_line).alias("other"),
                                  F.count("*").over(Window.partitionBy("bucket")).alias("members"))
                   .where("members > 1"), "duplicate-buckets")
    proposed = (shared.where("other is not null")
                .select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")).distinct())

    @F.pandas_udf("boolean")
    def plausible(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        registers = [np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (a, b)]
        # Less than asked for: two similar sets may both be further from the one between them.
        return pd.Series(possible(*registers, size_a.to_numpy(), size_b.to_numpy(), percent / 100 - 0.2))

    others = classes.select(F.col("id").alias("other"), F.col("n").alias("m"), F.col("registers").alias("others"))
    ties = (proposed.join(classes.select("id", "n", "registers"), "id").join(others, "other")
            .where(plausible("registers", "others", "n", "m")).select(F.col("id").alias("a"), F.col("other").alias("b")))
    tied = components(ties)
    more = _bucket_ties(shared.where("members > 2").select("bucket", "id"), tied, classes, percent)
    grouped = components(tied.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    grouped = saved(grouped.select(F.col("node").alias("id"), F.col("component").alias("group"))
                    .union(grouped.select("component", "component").distinct())
                    .join(classes.select("id", "n", "key"), "id"), "duplicate-candidates")
    texts = matching(docs.select(key, F.col(text).alias("text")), grouped, "key").dropDuplicates(["key"])
    linked = components(_group_links(grouped.join(texts, "key").drop("key"), size, percent))
    found = (classes.select("id", "first").join(linked.withColumnRenamed("node", "id"), "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    smallest = found.groupBy("component").agg(F.min("first").alias("component_id"))
    found = found.join(smallest, "component").select("id", "component_id")
    return (described.join(found, "id", "left")
            .select(id_column, F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component_id", id_column).alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their pairs of consecutive words."""
    return near_duplicates(table(spark, root, "documents").select("doc_id", "text"), size=2)
