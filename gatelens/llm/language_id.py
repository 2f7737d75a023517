"""Language identification with segmentation-marginalised unigram models.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut it into
pieces, which the forward algorithm adds up from left to right.  A text's
score is the product over its words, so no single segmentation has to be right.

The piece probabilities are learned by expectation maximisation from a
bounded sample of texts per language.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gatelens.llm.common import held_out, table

LETTERS = regex.compile(r"\p{L}+")
STRIDE = 32  # letters after which the forward sums are scaled back to 1, or they would vanish in long words
WORDS_AT_ONCE = 20_000
CELLS_AT_ONCE = WORDS_AT_ONCE * STRIDE  # letters of padded words
LETTERS_AT_ONCE = 4_000_000


def vocabulary(path: str) -> list[str]:
    """The pieces of letters of a SentencePiece model, lower-cased."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= STRIDE and LETTERS.fullmatch(p))


def letter_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    return LETTERS.findall((text or "").lower())


def _batches(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of words of similar length, and their code points padded with zeros."""
    lengths = np.array([len(w) for w in words], int)
    order = np.argsort(lengths, kind="stable")
    i = 0
    while i < len(order):
        rows = order[i:i + WORDS_AT_ONCE]
        padded = lengths[rows] * np.arange(1, len(rows) + 1)  # ascending
        rows = rows[:max(1, np.searchsorted(padded, CELLS_AT_ONCE, "right"))]
        i += len(rows)
        width = lengths[rows[-1]]
        text = "".join(words[r].ljust(width, "\0") for r in rows)
        yield rows, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(rows), width).astype(np.uint64)


def _extend(hashed: np.ndarray, letters: np.ndarray) -> np.ndarray:
    hashed = (hashed ^ letters) * np.uint64(0x9E3779B97F4A7C15)
    return hashed ^ (hashed >> np.uint64(29))


class PieceModel:
    """Piece probabilities by language.  Letters outside the vocabulary share one."""

    def __init__(self, pieces: list[str], languages: list[str]):
        self.languages = languages
        self.hashes = np.zeros(len(pieces), np.uint64)
        prefixes = [self.hashes[:0]]
        for rows, codes in _batches(pieces):
            value = np.zeros(len(rows), np.uint64)
            for letters in codes.T:
                value = np.where(letters > 0, _extend(value, letters), value)
                prefixes.append(value)
            self.hashes[rows] = value
        self.hashes.sort()
        self.prefixes = np.unique(np.concatenate(prefixes))
        # The piece that each prefix is, or the one of unknown letters if it is none.
        self.piece_of = np.full(len(self.prefixes), len(pieces))
        self.piece_of[np.searchsorted(self.prefixes, self.hashes)] = np.arange(len(pieces))
        self.chances = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))

    def _spans(self, codes: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start, end, words that have a piece there, and the pieces; by start."""
        found = []
        for start in range(codes.shape[1]):
            rows = np.flatnonzero(codes[:, start])
            value = np.zeros(len(rows), np.uint64)
            for end in range(start + 1, codes.shape[1] + 1):
                value = _extend(value, codes[rows, end - 1])
                at = np.minimum(np.searchsorted(self.prefixes, value), len(self.prefixes) - 1)
                begins = self.prefixes[at] == value
                piece = np.where(begins, self.piece_of[at], len(self.hashes))
                known = piece < len(self.hashes)
                if end == start + 1:
                    found.append((start, end, rows, piece))
                elif known.any():
                    found.append((start, end, rows[known], piece[known]))
                if end < codes.shape[1]:
                    begins &= codes[rows, end] > 0
                rows, value = rows[begins], value[begins]
                if not len(rows):
                    break
        return found

    def _forward(self, codes: np.ndarray, spans: list) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Probability of each word's first letters, by their number.

        From each multiple of `STRIDE` on, the probabilities are divided by the one
        there.  These divisors are returned too."""
        reach = np.zeros((codes.shape[1] + 1, len(codes), len(self.languages)))
        reach[0] = 1
        scales: dict[int, np.ndarray] = {}
        for start, end, rows, piece in spans:
            if start and start % STRIDE == 0 and start not in scales:
                scales[start] = np.where(reach[start] > 0, reach[start], 1)
                reach[start:start + STRIDE] /= scales[start]
            reach[end, rows] += reach[start, rows] * self.chances[piece]
        return reach, scales

    def score(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        out = np.empty((len(words), len(self.languages)))
        for rows, codes in _batches(words):
            reach, scales = self._forward(codes, self._spans(codes))
            out[rows] = np.log(reach[(codes > 0).sum(1), np.arange(len(codes))] + 1e-300)
            for scale in scales.values():
                out[rows] += np.log(scale)
        return out

    def learn(self, counts: dict[str, Counter], rounds: int = 3) -> PieceModel:
        """Expectation maximisation from the word counts of each language."""
        words = sorted(set().union(*counts.values()))
        weights = np.array([[counts[name][w] for name in self.languages] for w in words], float)
        for _ in range(rounds):
            expected = np.full_like(self.chances, 0.01)
            for rows, codes in _batches(words):
                spans = self._spans(codes)
                reach, scales = self._forward(codes, spans)
                ends = (codes > 0).sum(1), np.arange(len(codes))
                onward = np.zeros_like(reach)
                onward[ends] = weights[rows] / (reach[ends] + 1e-300)
                for start, end, at, piece in reversed(spans):
                    share = onward[end, at] * self.chances[piece]
                    scaled = end // STRIDE * STRIDE
                    if start < scaled and scaled in scales:
                        share /= scales[scaled][at]
                    np.add.at(expected, piece, reach[start, at] * share)
                    onward[start, at] += share
            self.chances = expected / expected.sum(0)
        return self

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Likeliest language of each text and its probability among all; texts
        without a letter are ``und`` with 0."""
        words = [letter_words(t) for t in texts]
        sizes = np.array([len(w) for w in words], int)
        totals = np.zeros((len(texts), len(self.languages)))
        if sizes.any():
            number, distinct = pd.factorize(np.array([w for row in words for w in row], object))
            text_of = np.repeat(np.arange(len(texts)), sizes)
            scores = self.score(list(distinct))
            for i in range(len(self.languages)):
                totals[:, i] = np.bincount(text_of, scores[number, i], len(texts))
        chance = np.exp(totals - totals.max(1, keepdims=True))
        names = np.array(self.languages, object)[chance.argmax(1)]
        return pd.DataFrame({"lang_pred": np.where(sizes > 0, names, "und"),
                             "score": np.where(sizes > 0, chance.max(1) / chance.sum(1), 0.0)})


def learn_languages(labelled: DataFrame, pieces: list[str], order_by: str = "doc_id",
                    texts_per_language: int = 300) -> PieceModel | None:
    """A model of the languages in ``lang``.

    It is fitted on the words of at most `texts_per_language` whole texts of each,
    by the hash of `order_by`.  The words are counted on Spark, and only the
    counts are collected.  Rows with a null text or language are ignored, and
    equal rows are one text.  None without any language."""
    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(letter_words)

    labelled = (labelled.where(r"lang is not null and text rlike '\\p{L}'")
                .select("lang", F.xxhash64(order_by, "text").alias("key"), F.xxhash64(order_by).alias("order"), "text"))
    by_hash = Window.partitionBy("lang").orderBy("order", "key")
    chosen = (labelled.select("lang", "order", "key").withColumn("rank", F.row_number().over(by_hash))
              .where(F.col("rank") <= texts_per_language).select("lang", "key").distinct())
    sample = labelled.join(F.broadcast(chosen), ["lang", "key"]).dropDuplicates(["lang", "key"])
    counts: dict[str, Counter] = {}
    for r in sample.select("lang", F.explode(words("text")).alias("word")).groupBy("lang", "word").count().collect():
        counts.setdefault(r.lang, Counter())[r.word] = r["count"]
    return PieceModel(pieces, sorted(counts)).learn(counts) if counts else None


def predict_languages(docs: DataFrame, model: PieceModel | None, text: str = "text") -> DataFrame:
    """`docs` with ``lang_pred`` and ``score``, which replace columns of these names.

    Whole texts are scored.  Without a model, or a letter in the text, the
    language is ``und`` and the score 0."""
    if model is None:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        part = texts.str.len().fillna(0).cumsum() // LETTERS_AT_ONCE
        return pd.concat([shared.value.predict(t) for _, t in texts.groupby(part, sort=False)]
                         or [shared.value.predict(texts)], ignore_index=True)

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*kept, predict(text).alias("_found")).select(*kept, "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Language of every document, learned from the documents that are not held out.

    `tokenizers` is the folder of ``piece_bpe_32k.model``, by default the one
    that the environment variable TOKENIZER_DIR names."""
    pieces = vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = table(spark, root, "documents")
    model = learn_languages(docs.where(~held_out("doc_id")), pieces)
    return (predict_languages(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))
