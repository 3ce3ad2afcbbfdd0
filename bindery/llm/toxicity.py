"""Toxicity scores from a sparse linear model over hashed words, word pairs and skip-pairs.

The model is logistic regression trained by FTRL-proximal: each weight has a learning rate
of its own, and an L1 penalty keeps weights at exactly zero until the labels speak for them.
A few thousand weights remain, which travel to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import mix, read_parquet, slices, word_hashes

#: Labelled texts that the model learns from, at most.
TRAINING_ROWS = 20_000
BITS = 24

# Letters and digits stay (A to Z in lower case), other ASCII characters become blanks.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of some texts and the text that each belongs to, with repeats."""
    words = [word_hashes.of((t or b"").translate(_LETTERS).split()) for t in texts]
    every = np.concatenate([*words, np.empty(0, np.uint64)])
    owner = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    found, owners = [mix(every)], [owner]
    for apart in (1, 2):  # neighbours, and words with one between them
        same = owner[apart:] == owner[:-apart]
        found.append(mix(every[:-apart] * np.uint64(2 * apart + 1) + mix(every[apart:]))[same])
        owners.append(owner[apart:][same])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


class FtrlProximal:
    """Online logistic regression with per-coordinate rates and L1 sparsity."""

    def __init__(self, rate: float = 4.0, l1: float = 5.0, l2: float = 0.01):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros(1 << BITS, np.float32), np.zeros(1 << BITS, np.float32)
        self.bias = 0.0

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        pull = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0, pull / ((1 + np.sqrt(self.n[at])) / self.rate + self.l2))

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(w.sum() + self.bias, -30, 30))) - label
        n = self.n[at]
        self.z[at] += error - (np.sqrt(n + error ** 2) - np.sqrt(n)) / self.rate * w
        self.n[at] = n + error ** 2
        self.bias -= 0.02 * error


def _train(passes: int):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.frombuffer(f, np.int32), t) for b in batches
                for f, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist())]
        model, order = FtrlProximal(), np.random.default_rng(0)
        for _ in range(passes if rows else 0):
            for i in order.permutation(len(rows)):
                model.learn(*rows[i])
        at = np.flatnonzero(np.abs(model.z) > model.l1)
        yield pa.RecordBatch.from_pydict({"at": [-1, *at.tolist()],
                                          "weight": [model.bias, *model.weights(at).tolist()]})
    return train


def _distinct_features(texts: pa.Array) -> pa.Array:
    return pa.array([np.unique(features([t])[0]).astype(np.int32).tobytes()
                     for part in slices(texts) for t in part.cast(pa.binary()).to_pylist()], pa.binary())


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS,
                   passes: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Learn from up to ``rows`` labelled texts; returns places and weights of the model.

    ``labels`` has ``doc_id, toxic``; rows with a NULL in either are ignored.  The sample is
    chosen by a hash of the id, so it does not depend on the order of the tables.  Without
    any labels every text scores one half.
    """
    chosen = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .where("doc_id is not null and toxic in (0, 1)").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    seen = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.arrow_udf(_distinct_features, "binary")("text").alias("features"), "toxic", "doc_id"))
    # Online learning follows one sequence; its length is bounded by ``rows``.
    model = (seen.repartition(1).sortWithinPartitions("doc_id").select("features", "toxic")
             .mapInArrow(_train(passes), "at bigint, weight double").toPandas())
    return model["at"].to_numpy(np.int64), model["weight"].to_numpy(np.float64)


def toxicity_score(model: tuple[np.ndarray, np.ndarray], text: str = "text") -> Column:
    """The chance that a text is toxic; a NULL text counts as empty."""
    places, weights = model

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weighted = np.zeros(1 << BITS, bool)
        weighted[places[1:]] = True
        for column in columns:
            scores = [np.empty(0)]
            for part in slices(column):
                at, owner = features(part.cast(pa.binary()).to_pylist())
                used = np.flatnonzero(weighted[at])
                pairs = np.unique(owner[used] << BITS | at[used])  # a feature counts once in a text
                found = np.searchsorted(places, pairs & (1 << BITS) - 1)
                total = np.bincount(pairs >> BITS, weights[found] if len(found) else None, len(part))
                scores.append(1 / (1 + np.exp(-np.clip(total + weights[:1].sum(), -30, 30))))
            yield pa.array(np.concatenate(scores), pa.float64())
    score.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double")(text)


def held_out(id_column: str = "doc_id") -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    docs = read_parquet(spark, base, "documents")
    model = train_toxicity(docs, read_parquet(spark, base, "labels").where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
