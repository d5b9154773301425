"""Document quality by nearest-neighbour voting among labelled documents in a latent semantic space.

A text's terms are the shapes of its character triples (letters count as upper or lower case, digits as one, other
characters as themselves) and how its words repeat. Shapes carry over between languages and topics, as what makes a text junk
does. Weighted term vectors are reduced by a truncated singular value decomposition of the labelled sample. Every document
is compared with all labelled vectors, block by block, and its closest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightkit.llm.shared import held_out, read_table

#: The labelled documents that vote: at most about this many of each class.
SAMPLE = 1_500
DIMENSIONS = 24
NEIGHBOURS = 15
BLOCK = 512
THRESHOLD = 0.3
#: Score of a text without any character, which is of no use.
EMPTY = 0.0
#: Terms: hashed triples, then repetition features.
TRIPLES = 1024
REPEATS = 3
_SHAPES = np.arange(256, dtype=np.uint32)
_SHAPES[ord("a") : ord("z") + 1] = ord("a")
_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_SHAPES[128:] = ord("a")
_SHAPES[9:14] = ord(" ")
_PIECE = 1 << 20


def term_vector(text: str) -> np.ndarray:
    """Term frequencies as shares of the text, damped by a square root."""
    shapes = _SHAPES[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    counts = np.zeros(TRIPLES + REPEATS)
    for at in range(0, len(shapes), _PIECE):  # pieces overlap by two, so that no triple is lost
        part = shapes[at : at + _PIECE + 2]
        triples = (part[:-2] * 40503 + part[1:-1] * 7919 + part[2:] * 104729) >> 3
        counts[:TRIPLES] += np.bincount(triples % TRIPLES, minlength=TRIPLES)
    words = text.split()
    n = max(1, len(words))
    lines = text.split("\n")
    counts /= max(1.0, counts.sum())
    counts[TRIPLES:] = (sum(map(eq, words, words[1:])) / n, max(0, len(words) - 8 * len(set(words))) / n,
                        (len(lines) - len(set(lines))) / len(lines))
    return np.sqrt(counts)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourModel:
    """Labelled vectors in the latent space, and what projects term vectors into it."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, terms: np.ndarray, labels: np.ndarray) -> NeighbourModel:
        """``terms`` has a labelled document's term vector in each row."""
        rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))) + 1
        weighted = _unit(terms * rarity)
        _, axes = np.linalg.eigh(weighted.T @ weighted)  # its last columns are the largest right singular vectors
        projection = (rarity[:, None] * axes[:, -DIMENSIONS:]).astype(np.float32)
        return cls(projection, _unit(terms.astype(np.float32) @ projection), labels.astype(np.float32))

    def score(self, texts: list[str]) -> np.ndarray:
        """Share of the neighbours' votes for label 1; without any labelled document each text gets 0.5."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        vectors = _unit(np.stack([term_vector(t) for t in texts]).astype(np.float32) @ self.projection)
        cosines = vectors @ self.vectors.T
        k = min(NEIGHBOURS, cosines.shape[1])
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6) ** 8
        return (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality") -> NeighbourModel:
    """The model of a sample with at most about ``SAMPLE`` labelled documents per class, chosen by a hash of the id."""
    marked = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).filter(
        "id is not null and label in (0, 1)").groupBy("id").agg(F.min("label").alias("label"))
    sizes = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    part = {label: min(1.0, SAMPLE / max(1, sizes.get(label, 0))) for label in (0, 1)}
    chosen = marked.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.when(F.col("label") == 1, part[1]).otherwise(part[0]) * (1 << 20))

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"].astype(str), "label": batch["label"],
                                "terms": [term_vector(t).astype(np.float32).tobytes() for t in batch["text"]]})

    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter("length(text) > 0")
            .join(F.broadcast(chosen), "id").select("id", "label", "text").mapInPandas(terms, "id string, label int, terms binary")
            .toPandas().drop_duplicates("id").sort_values("id"))
    terms_of = [np.frombuffer(t, np.float32) for t in rows["terms"]]
    return NeighbourModel.fit(np.array(terms_of).reshape(-1, TRIPLES + REPEATS), rows["label"].to_numpy())


def quality(text: Column, model: Broadcast) -> Column:
    """Column of scores from 0 to 1; ``model`` is a broadcast of what ``learn`` returns."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = np.full(len(texts), EMPTY)
            filled = np.flatnonzero([bool(t) for t in texts])
            for at in range(0, len(filled), BLOCK):
                rows = filled[at : at + BLOCK]
                out[rows] = model.value.score([texts.iloc[i] for i in rows])
            yield pd.Series(out)

    return scores(text)


def score_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``held_out``, ``score`` and ``predicted``. Held-out labels are never looked at.

    Null and empty texts score 0.
    """
    apart = held_out(F.col(id_column), 5, 0)
    model = docs.sparkSession.sparkContext.broadcast(learn(docs, labels.filter(~apart), id_column, text_column))
    return docs.select(F.col(id_column), apart.alias("held_out"), quality(F.col(text_column), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def run_quality_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
