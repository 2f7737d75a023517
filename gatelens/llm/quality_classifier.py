"""Quality classifier: labelled neighbours vote in a latent semantic space.

A text is described by the frequencies of its hashed byte trigrams, and a
truncated singular value decomposition of the labelled texts turns those into
a short vector.  The labelled vectors, bounded in number, are broadcast; each
document's cosine to all of them is computed exactly, in blocks, and its
nearest neighbours vote with their labels, weighted by similarity.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from gatelens.llm.common import held_out, table

TRIGRAMS = 4096  # hash buckets
BLOCK = 1_000  # texts compared at once
THRESHOLD = 0.7


def trigram_frequencies(texts: list[str | None]) -> np.ndarray:
    """Square roots of the frequencies of hashed byte trigrams: a unit vector for each
    text, or zeros if it has fewer than three bytes."""
    out = np.zeros((len(texts), TRIGRAMS), np.float32)
    for row, text in zip(out, texts):
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
        if len(data) > 2:
            code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
            row[:] = np.sqrt(np.bincount(code >> 20, minlength=TRIGRAMS) / len(code))
    return out


@dataclass
class NeighbourModel:
    """Labelled texts in the latent space."""

    weights: np.ndarray  # of the trigrams: rare ones tell more
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(cls, found: np.ndarray, labels: list[int], dimensions: int = 64, neighbours: int = 15):
        """A model of the trigram frequencies `found`, one row for each labelled text."""
        weights = np.log((1 + len(found)) / (1 + (found > 0).sum(0))).astype(np.float32) + 1
        # Subspace iteration finds the leading right singular vectors in little memory.
        axes = np.random.default_rng(3).standard_normal((TRIGRAMS, 2 * dimensions), np.float32)
        for _ in range(8):
            axes = np.linalg.qr(weights[:, None] * (found.T @ (found @ (weights[:, None] * axes))))[0]
        model = cls(weights, axes[:, :dimensions].copy(), np.empty(0), np.array(labels, np.float32),
                    min(neighbours, len(found)))
        model.vectors = np.concatenate([model.embed(found[i:i + BLOCK]) for i in range(0, len(found), BLOCK)])
        return model

    def embed(self, frequencies: np.ndarray) -> np.ndarray:
        vectors = (frequencies * self.weights) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Share of label 1 in the votes of each text's neighbours.

        Votes are worth more the rarer their label is among the labelled texts.  One
        more vote of small weight, the labels' mean, decides for texts that resemble
        nothing."""
        mean = self.labels.mean()
        worth = np.where(self.labels == 1, 1.0, (mean / max(1 - mean, 1e-9)) ** 0.5)
        out = [np.empty(0)]
        for i in range(0, len(texts), BLOCK):
            cosine = self.embed(trigram_frequencies(texts[i:i + BLOCK])) @ self.vectors.T
            nearest = np.argpartition(-cosine, self.neighbours - 1, axis=1)[:, :self.neighbours]
            votes = np.maximum(np.take_along_axis(cosine, nearest, 1), 0) ** 4 * worth[nearest]
            out.append(((votes * self.labels[nearest]).sum(1) + 0.01 * mean) / (votes.sum(1) + 0.01))
        return np.concatenate(out).clip(0, 1)


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                  most_texts: int = 4_000) -> NeighbourModel | None:
    """A model of ``quality`` (0 or 1) from at most `most_texts` labelled texts, those
    with the smallest hashes of their ids.

    Whole texts are read where they lie, and only their trigram frequencies are
    collected, compressed since most are zero.  Rows with a null label are ignored, and a null text counts as
    empty.  None without labelled texts."""
    @F.pandas_udf("binary")
    def frequencies(texts: pd.Series) -> pd.Series:
        return pd.Series([zlib.compress(trigram_frequencies([t]).tobytes(), 1) for t in texts], dtype=object)

    known = (docs.select(id_column).join(labels.where("quality is not null").select(id_column, "quality"), id_column)
             .orderBy(F.xxhash64(id_column), id_column).limit(most_texts).distinct())
    sample = sorted(docs.select(id_column, "text").join(F.broadcast(known), id_column)
                    .select(id_column, frequencies("text").alias("found"), "quality").collect())
    if not sample:
        return None
    found = np.empty((len(sample), TRIGRAMS), np.float32)
    for row, r in zip(found, sample):
        row[:] = np.frombuffer(zlib.decompress(r.found), np.float32)
    return NeighbourModel.fit(found, [r.quality for r in sample])


def score_quality(docs: DataFrame, model: NeighbourModel | None, text: str = "text") -> DataFrame:
    """`docs` with ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on), which replace
    columns of these names.  Whole texts are scored; without a model all get 1."""
    if model is None:
        return docs.withColumns({"score": F.lit(1.0), "predicted": F.lit(1)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(list(texts)), dtype=float)

    return (docs.withColumn("score", score(text))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from labelled documents that are not held out."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = learn_quality(docs.where(~held_out("doc_id")), table(spark, root, "labels"))
    return (score_quality(docs.withColumn("held_out", held_out("doc_id")), model)
            .select("doc_id", "held_out", "score", "predicted"))
