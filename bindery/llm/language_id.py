"""Languages of texts, told apart by the letter sequences that they hold.

Two texts are as alike as the share of letter sequences that both hold: a kernel over the
presence of all sequences of one to four letters (their blended spectrum).  Some texts serve as
landmarks, and kernel ridge regression on the likeness to them (Nystroem's method) learns one
score for each language against the rest.  The kernel is a product of presence vectors, so
landmarks and coefficients fold into one weight for each sequence and language, and a batch of
texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import mix, read_parquet, slices, store

#: Texts that the model learns from, at most, in equal shares of all languages.
TRAINING_ROWS = 4_000
#: Texts that others are compared with.
LANDMARKS = 256
LONGEST = 4
BITS = 16
ROWS_AT_ONCE = 64
_PIECE = 1 << 20
UNKNOWN = "und"


def letters(text: str) -> Column:
    """A text's letters in lower case, with one blank for anything between them."""
    return F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{M}]+", " ")


def _sequences(text: str) -> Iterator[np.ndarray]:
    """Hashed places of all letter sequences of a text, with repeats."""
    for start in range(0, len(text), _PIECE):
        piece = text[start:start + _PIECE + LONGEST - 1]
        characters = np.frombuffer(piece.encode("utf-32-le"), np.uint32).astype(np.uint64)
        hashed = np.zeros(len(characters), np.uint64)
        for length in range(1, LONGEST + 1):
            if length > len(characters):
                break
            hashed = mix(hashed[:len(characters) - length + 1] + characters[length - 1:] + np.uint64(length << 32))
            yield (hashed >> np.uint64(64 - BITS)).astype(np.int64)


def presence(texts: list[str]) -> np.ndarray:
    """One row for each text: 1 where it holds a sequence, scaled to unit length."""
    held = np.zeros((len(texts), 1 << BITS), np.float32)
    for row, text in zip(held, texts):
        for places in _sequences(text):
            row[places] = 1
    return held / np.sqrt(np.maximum(held.sum(1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # sequences x languages


def _sample(texts: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` distinct texts (one more for each language at most), evenly over languages."""
    counts = store(texts.groupBy("lang").count(), "languages")
    each = -(-rows // max(counts.count(), 1))
    # Thinned by a hash before anything moves, so that a large language fills no task.
    chance = F.lit(4.0 * each) / F.col("count")
    place = F.xxhash64("letters")
    some = (texts.join(counts, "lang").where(F.pmod(place, F.lit(1 << 30)) < chance * (1 << 30))
            .groupBy("lang", place.alias("place")).agg(F.max("letters").alias("letters")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    return some.withColumn("rank", rank).where(F.col("rank") <= each)


def train_languages(docs: DataFrame, rows: int = TRAINING_ROWS, landmarks: int = LANDMARKS,
                    ridge: float = 1e-3) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs``; rows without either are ignored.

    The model learns every language of the sample, and none if nothing is labelled.  Its weights
    take 256 kB for each language.
    """
    labelled = (docs.where("text is not null and lang is not null").select("lang", letters("text").alias("letters"))
                .where(F.trim("letters") != ""))
    sample = store(_sample(labelled, rows), "languages")
    chosen = [row["letters"] for row in sample.orderBy("rank", "place", "lang").limit(landmarks).collect()]
    if not chosen:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    marks = np.concatenate([presence(chosen[i:i + ROWS_AT_ONCE]) for i in range(0, len(chosen), ROWS_AT_ONCE)])

    def compare(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for part in slices(texts, ROWS_AT_ONCE)
                         for row in presence(part.to_pylist()) @ marks.T], pa.binary())
    seen = sample.select("lang", F.arrow_udf(compare, "binary")("letters").alias("likeness")).toPandas()
    languages = sorted(seen["lang"].unique())
    likeness = np.stack([np.frombuffer(x, np.float32) for x in seen["likeness"]]).astype(np.float64)
    target = (seen["lang"].to_numpy()[:, None] == np.array(languages, object)).astype(np.float64)
    among = (marks @ marks.T).astype(np.float64) + 1e-6 * np.eye(len(marks))
    shares = np.linalg.solve(likeness.T @ likeness + ridge * len(seen) * among, likeness.T @ target)
    return LanguageModel(languages, (marks.T @ shares).astype(np.float32))


def language(model: LanguageModel, text: str = "text") -> Column:
    """The language of a text and its score from 0 to 1, as a struct of ``lang`` and ``score``.

    A text that is NULL or has no letter is ``und`` with a score of 0, as is any text for a model
    without languages.  Equal scores go to the language that sorts first.
    """
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array([*model.languages, UNKNOWN], pa.string())
        for column in columns:
            best, scores = [np.empty(0, np.int64)], [np.empty(0)]
            for part in slices(column, ROWS_AT_ONCE):
                texts = part.to_pylist()
                known = np.array([t is not None for t in texts]) & bool(model.languages)
                found = presence([t or "" for t in texts]) @ model.weights
                best.append(np.where(known, found.argmax(1) if model.languages else 0, len(model.languages)))
                scores.append(np.where(known, found.max(1, initial=0).clip(0, 1), 0).astype(np.float64))
            yield pa.StructArray.from_arrays([names.take(pa.array(np.concatenate(best))),
                                              pa.array(np.concatenate(scores))], ["lang", "score"])
    score.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "lang string, score double")(F.when(F.col(text).rlike(r"\p{L}"), letters(text)))


def held_out(id_column: str = "doc_id") -> Column:
    """A third of all documents, whose languages are never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from labels outside the held-out third."""
    docs = read_parquet(spark, base, "documents")
    model = train_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
