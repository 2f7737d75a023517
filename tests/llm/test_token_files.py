import os
import zlib

import numpy as np
import pytest

from gatelens.llm import token_files
from gatelens.llm.token_files import BLOCK, TokenReader, pack, read_tokens, token_checksums, unpack, write_tokens
from gatelens.session import fresh_dir

TEXTS = ["", "one", "a  b\t\n c", "\x1c!\x1d a", "  ", "a \n", "x<|endoftext|> y", "it's 'll\xa0\xa0b", "　a   b",
         " a", "\na", "\n\na", "a\0 b", "\ta b\x0b", "café #1 \U0001f600", "word " * 50_000, "x" * 3000]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("ids", [
    [5], [7] * 9, [0, 2**32 - 1, 3], list(range(1000)), [1] * 500 + [60_000],
    np.random.default_rng(1).zipf(1.3, BLOCK) % 50_000])
def test_blocks_hold_their_ids(ids):
    ids = np.array(ids, np.uint32)
    assert (unpack(pack(ids)) == ids).all()


def test_rare_large_ids_are_exceptions():
    ids = np.full(10_000, 3, np.uint32)
    ids[::1000] = 50_000
    assert len(pack(ids)) < 200


def test_files_return_what_the_tokenizer_says(spark, vocabulary):
    from tokenizers import Tokenizer

    rows = [(i, text, "other") for i, text in enumerate(TEXTS)] + [(100, None, None), (None, "no id", None), (3, TEXTS[3], "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    places = write_tokens(docs, fresh_dir(spark, "tokens"), vocabulary, end_id=2)
    model = Tokenizer.from_str(vocabulary)
    want, start = [], 0
    for number, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((number, start, len(ids), ids))
        start += len(ids)
    got = read_tokens(places).orderBy("start").select("doc_id", "start", "n_tokens", "tokens").collect()
    assert [tuple(r) for r in got] == want
    sums = token_checksums(places).orderBy("start").collect()
    assert [r.ids_crc32 for r in sums] == [zlib.crc32(np.array(w[3], "<u4").tobytes()) for w in want]


def test_long_texts_are_encoded_in_parts(spark, vocabulary, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "PART", 7)
    encode, model = token_files.encoder(vocabulary), Tokenizer.from_str(vocabulary)
    for text in [*TEXTS[:-2], "Some longer text,  with\n\n odd \t blanks and   more."]:
        assert np.frombuffer(b"".join(encode(text)), np.uint32).tolist() == model.encode(text, add_special_tokens=False).ids


def test_no_documents(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_checksums(write_tokens(docs, fresh_dir(spark, "tokens"), vocabulary, 2)).count() == 0


def test_other_files_are_refused(tmp_path):
    path = tmp_path / "other"
    path.write_bytes(b"x" * 100)
    with pytest.raises(ValueError):
        TokenReader(str(path))
