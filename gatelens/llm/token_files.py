"""Token ids of a corpus in compact binary files, for training jobs that read them in order.

Every file holds the ids of consecutive documents in blocks of `BLOCK`.  A block
keeps the differences to its smallest id in as few bits as pay off: the width is
taken at the percentile of the differences that makes the block smallest, and the
few that need more bits stand in a list of exceptions.  All numbers are little-endian.

    block       smallest id (4 bytes), ids (4), exceptions (4), bits of each id (4),
                the packed ids, then the places and the values (4 bytes each) of the exceptions
    at the end  where each block starts (8 bytes each), number of blocks (8), ``MAGIC``

The table beside the files says which file holds a document, and where in it.
Tasks write and read the files themselves, through the store that the folder's
address names.  A repeated task writes a file of its own, and the table names
only files of tasks that ended well.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gatelens.llm.common import fresh_dir, saved, table

MAGIC = b"TOKPFOR1"
BLOCK = 1 << 16
PERCENTILES = (80, 90, 95, 98, 99, 99.5, 100)
CACHED, LONGEST = 1_200_000, 50  # pieces of text that a worker remembers (250 MB), and their characters
# White space and what follows it.  Byte-level vocabularies never join the end of a
# word with white space, so such pieces can be encoded one by one.
PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
PART = 1 << 20  # characters that are encoded at once


def pack(ids: np.ndarray) -> bytes:
    """A block of unsigned 32-bit ids."""
    base = ids.min()
    left = ids - base
    tops = np.unique(np.percentile(left, PERCENTILES, method="higher"))
    sizes = {int(top).bit_length(): 0 for top in tops}
    for width in sizes:
        sizes[width] = len(ids) * width + 64 * np.count_nonzero(left >> np.uint64(width))
    width = min(sizes, key=sizes.get)
    large = np.flatnonzero(left >> np.uint64(width)).astype("<u4")
    bits = np.unpackbits(left.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    head = np.array([base, len(ids), len(large), width], "<u4")
    return b"".join([head.tobytes(), np.packbits(bits, bitorder="little").tobytes(), large.tobytes(),
                     left[large].astype("<u4").tobytes()])


def unpack(block: bytes) -> np.ndarray:
    """The ids of a packed block."""
    base, count, large, width = np.frombuffer(block, "<u4", 4).tolist()
    end = 16 + (count * width + 7) // 8
    bits = np.zeros((count, 32), np.uint8)
    packed = np.frombuffer(block, np.uint8, end - 16, 16)
    bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    ids = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    places, values = np.frombuffer(block, "<u4", 2 * large, end).reshape(2, large)
    ids[places] = values
    return ids + np.uint32(base)


class TokenWriter:
    """Writes one file of token ids."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        store.create_dir(os.path.dirname(name), recursive=True)
        self.file, self.starts, self.left, self.count = store.open_output_stream(name), [], array("I"), 0

    def add(self, ids: bytes) -> None:
        self.left.frombytes(ids)
        self.count += len(ids) // 4
        whole = len(self.left) // BLOCK * BLOCK
        for at in range(0, whole, BLOCK):
            self._write(self.left[at:at + BLOCK])
        del self.left[:whole]

    def _write(self, ids: array) -> None:
        self.starts.append(self.file.tell())
        self.file.write(pack(np.frombuffer(ids, np.uint32)))

    def close(self) -> None:
        if self.left:
            self._write(self.left)
        self.file.write(np.array([*self.starts, len(self.starts)], "<u8").tobytes() + MAGIC)
        self.file.close()


class TokenReader:
    """Reads stretches of a file of token ids."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        count, magic = self.file.read_at(16, size - 16)[:8], self.file.read_at(8, size - 8)
        if magic != MAGIC:
            raise ValueError(f"{path} holds no token ids")
        count = int.from_bytes(count, "little")
        self.ends = size - 16 - 8 * count
        self.starts = np.frombuffer(self.file.read_at(8 * count, self.ends), "<u8").tolist() + [self.ends]
        self.latest = None, None

    def block(self, number: int) -> np.ndarray:
        if self.latest[0] != number:
            start, end = self.starts[number:number + 2]
            self.latest = number, unpack(self.file.read_at(end - start, start))
        return self.latest[1]

    def read(self, at: int, count: int) -> Iterator[np.ndarray]:
        """The `count` ids from place `at` on, block by block."""
        while count:
            ids = self.block(at // BLOCK)[at % BLOCK:][:count]
            yield ids
            at, count = at + len(ids), count - len(ids)


class Pieces(dict):
    """Ids, as bytes, of pieces of text.  A worker remembers most words, so few are encoded again."""

    def __init__(self, encode: Callable[[str], list[int]], only_plain: bool):
        self.encode, self.only_plain = encode, only_plain

    def __missing__(self, piece: str) -> bytes:
        if self.only_plain and (piece[:2].isspace() or piece[-1:].isspace()):
            raise KeyError(piece)
        ids = array("I", self.encode(piece)).tobytes()
        if len(piece) <= LONGEST:
            if len(self) >= CACHED:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> Callable[[str], Iterator[bytes]]:
    """Encodes texts with a tokenizer given as JSON."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    encode = lambda piece: model.encode(piece, add_special_tokens=False).ids
    plain, others = Pieces(encode, True), Pieces(encode, False)

    def encode_part(text: str) -> bytes:
        # Single blanks and line feeds are the quickest to split at.
        if "\0" not in text:
            try:
                return b"".join(map(plain.__getitem__, text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")))
            except KeyError:  # other white space
                pass
        return b"".join(map(others.__getitem__, PIECES.findall(text)))

    def encode_text(text: str) -> Iterator[bytes]:
        start = 0
        while start < len(text):
            end = start + PART
            while end < len(text) and (text[end - 1].isspace() or text[end] != " "):
                end += 1
            yield encode_part(text[start:end])
            start = end

    return encode_text


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Writes the ids of all texts, each followed by `end_id`, to files in `folder`, and returns where they are.

    `tokenizer` is the JSON text of a byte-level tokenizer.  The result has the id
    column, ``file``, ``at`` (place in the file), ``start`` (ids of all documents
    before this one) and ``n_tokens``.  Documents stand in the order of their ids,
    null first, those of one id in the order of a hash of the text.  Null texts are empty."""
    spark = docs.sparkSession
    order = [F.col("id"), F.xxhash64("text")]
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, part int, file string, at long, n_tokens long"
    end = array("I", [end_id]).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, encode, writer = TaskContext.get(), encoder(tokenizer), None
        path = f"{folder}/{context.partitionId():06d}-{context.taskAttemptId()}.tokens"
        for batch in batches:
            if not len(batch):
                continue
            writer, places = writer or TokenWriter(path), []
            for value in batch.column(1):
                places.append(writer.count)
                for ids in encode(value.as_py()):
                    writer.add(ids)
                writer.add(end)
            size = np.diff([*places, writer.count])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([context.partitionId()] * len(batch), pa.int32()),
                 pa.array([path] * len(batch)), pa.array(places, pa.int64()), pa.array(size, pa.int64())],
                ["id", "part", "file", "at", "n_tokens"])
        if writer:
            writer.close()

    places = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, schema), "token-places")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (places.groupBy("part").agg(F.sum("n_tokens").alias("size"))
             .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")))
    return places.join(files, "part").select(F.col("id").alias(id_column), "file", "at",
                                             (F.col("before") + F.col("at")).alias("start"), "n_tokens")


def _from_files(places: DataFrame, column: str, kind: str, value: Callable[[Iterator[np.ndarray]], object]) -> DataFrame:
    """`places` with a `column` made from each document's ids, which come block by block."""
    kept = [c for c in places.columns if c.lower() != column]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader = None, None
        for batch in batches:
            found = []
            for file, at, count in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "n_tokens"))):
                if file != path:
                    path, reader = file, TokenReader(file)
                found.append(value(reader.read(at, count)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, arrow_type)], [*kept, column])

    arrow_type = {"long": pa.int64(), "array<long>": pa.list_(pa.int64())}[kind]
    schema = ", ".join([f"`{c}` {places.schema[c].dataType.simpleString()}" for c in kept] + [f"{column} {kind}"])
    return places.select(*kept).mapInArrow(read, schema)


def read_tokens(places: DataFrame) -> DataFrame:
    """`places`, as `write_tokens` returns them, with the ids of each document in ``tokens``."""
    return _from_files(places, "tokens", "array<long>", lambda blocks: np.concatenate([*blocks]))


def token_checksums(places: DataFrame) -> DataFrame:
    """`places` with ``ids_crc32``, the checksum of each document's ids as the files hold them."""
    def checksum(blocks: Iterator[np.ndarray]) -> int:
        total = 0
        for ids in blocks:
            total = zlib.crc32(ids.astype("<u4").tobytes(), total)
        return total

    return _from_files(places, "ids_crc32", "long", checksum)


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document starts among all token ids, how many it has, and their checksum."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    places = write_tokens(table(spark, root, "documents"), fresh_dir(spark, "tokens"), tokenizer, end_id=2)
    return token_checksums(places).select("doc_id", "start", "n_tokens", "ids_crc32")
