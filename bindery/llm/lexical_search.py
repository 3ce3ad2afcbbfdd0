"""Ranked search for many queries at once, which share the work on the terms they share.

Queries with common terms would add up the same weights of a document again and again.  So
sets of terms that several queries hold are mined first, pair by pair: the two parts found
together most often become a new part.  The parts form a graph of additions.  For a batch of
documents every part is added up once, and the queries add up what is left.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_parquet, store

RESULTS = 50
#: Queries are answered in blocks of about so many terms, repeats included.
TERMS_AT_ONCE = 100_000
#: Shared sets are mined among so many of the most shared terms; others are added up one by one.
MINED_TERMS = 1024
#: Numbers that a task holds for one batch of documents.
_CELLS = 1 << 22
_PIECE = 1 << 20

# ASCII letters and digits (A to Z in lower case) and everything beyond ASCII belong to terms.
_TERM = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a bounded number at a time."""
    text, start = text.translate(_TERM), 0
    while start < len(text):
        end = text.find(b" ", start + _PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _distinct_terms(texts: pa.Array) -> pa.Array:
    return pa.array([sorted({w.decode() for part in _pieces(t or b"") for w in part})
                     for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.string()))


@dataclass
class SharedSums:
    """Sums over sets of terms as a graph: each level adds up pairs of earlier parts."""

    parts: int
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # new part, its two parts
    members: np.ndarray  # the parts of each query, one query after the other
    starts: np.ndarray

    def additions(self) -> int:
        return sum(len(level[0]) for level in self.levels) + len(self.members) - len(self.starts)

    def add_up(self, weights: np.ndarray) -> np.ndarray:
        """Sums of the queries; ``weights`` has a row for each part, filled for single terms."""
        for new, left, right in self.levels:
            weights[new] = weights[left] + weights[right]
        return np.add.reduceat(weights[self.members], self.starts, axis=0)


def share_sums(queries: list[np.ndarray], terms: int) -> SharedSums:
    """Find sets of terms that queries share; each query is an array of distinct terms."""
    every = np.concatenate(queries)
    owner = np.repeat(np.arange(len(queries)), [len(q) for q in queries])
    uses = np.bincount(every, minlength=terms)
    names = np.argsort(-uses, kind="stable")[:MINED_TERMS]
    names = names[uses[names] >= 3]  # a pair saves work from its third use on
    held = np.zeros((len(queries), len(names)), np.float32)
    column = np.full(terms, -1)
    column[names] = np.arange(len(names))
    mined = column[every] >= 0
    held[owner[mined], column[every[mined]]] = 1
    levels, parts = [], terms
    while len(names):
        together = held.T @ held
        np.fill_diagonal(together, 0)
        partner = together.argmax(1)
        left = np.flatnonzero((partner[partner] == np.arange(len(names))) & (np.arange(len(names)) < partner)
                              & (together.max(1) >= 3))
        if not len(left):
            break
        right, new = partner[left], np.arange(parts, parts + len(left))
        both = held[:, left] * held[:, right]
        held[:, left] -= both
        held[:, right] -= both
        levels.append((new, names[left], names[right]))
        held, names, parts = np.hstack([held, both]), np.append(names, new), parts + len(left)
    rest_owner, rest = np.nonzero(held)
    members, owners = np.append(every[~mined], names[rest]), np.append(owner[~mined], rest_owner)
    order = np.argsort(owners, kind="stable")
    return SharedSums(parts, levels, members[order], np.searchsorted(owners[order], np.arange(len(queries))))


def _count_terms(places: dict[bytes, int]):
    """Terms of each document that queries hold, with their counts, and its number of terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                found, length = Counter(), 0
                for words in _pieces(text.as_py() or b""):
                    length += len(words)
                    found.update(map(places.get, words))
                found.pop(None, None)
                lengths.append(length)
                terms.append(np.fromiter(found.keys(), np.int32, len(found)).tobytes())
                counts.append(np.fromiter(found.values(), np.int32, len(found)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()),
                                              pa.array(counts, pa.binary())], ["doc_id", "n", "terms", "counts"])
    return count


def _holders(terms: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms, np.int64)
        for batch in batches:
            for held in batch.column(0).to_pylist():
                found[np.frombuffer(held, np.int32)] += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": at, "df": found[at]})
    return count


def _best(sums: SharedSums, weights: np.ndarray, documents: int, length: int, items: pa.Array, k: int):
    """The ``k`` best documents of a task for each item."""
    at_once = max(16, _CELLS // sums.parts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, scores = np.zeros((len(items), 0), np.int64), np.zeros((len(items), 0), np.int64)
        for batch in batches:
            for start in range(0, len(batch), at_once):
                doc, n, terms, counts = batch.slice(start, at_once).columns
                terms = [np.frombuffer(t, np.int32) for t in terms.to_pylist()]
                owner, place = np.repeat(np.arange(len(terms)), [len(t) for t in terms]), np.concatenate(terms)
                tf = np.concatenate([np.frombuffer(c, np.int32) for c in counts.to_pylist()]).astype(np.int64)
                m = 100 - 50 + (50 * n.to_numpy() * documents) // length
                cells = np.zeros((sums.parts, len(terms)), np.int64)
                cells[place, owner] = weights[place] * ((1_000_000_000 * tf) // (1000 * tf + 20 * m[owner]))
                scores = np.hstack([scores, sums.add_up(cells)])
                ids = np.hstack([ids, np.broadcast_to(doc.to_numpy(), (len(items), len(terms)))])
                order = np.lexsort((ids, -scores), axis=1)[:, :k]
                scores, ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
        item, place = np.nonzero(scores > 0)
        yield pa.RecordBatch.from_arrays([items.take(pa.array(item)), pa.array(ids[item, place]),
                                          pa.array(scores[item, place])], ["item_id", "doc_id", "score"])
    return score


def search(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """Rank ``docs`` (``doc_id, text``) for each of ``items`` (``item_id, text``).

    Returns ``item_id, rank, doc_id, score`` of the ``k`` documents with the highest scores above
    0, equal scores by the smaller id.  Scores follow BM25 in whole numbers: frequent terms of a
    document count for more, terms of many documents and long documents for less.

    Texts that are NULL or have no terms match nothing.  Items that share an id are one item with
    the terms of all, NULL ids included; documents without an id are not ranked or counted.
    Repeated documents are ranked one by one.
    """
    terms = store(items.select("item_id", F.explode(F.arrow_udf(_distinct_terms, "array<string>")("text")).alias("term"))
                  .distinct(), "search")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    blocks = -(-terms.count() // TERMS_AT_ONCE)
    found = [_search_block(docs, terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k)
             for block in range(blocks)]
    best = docs.sparkSession.createDataFrame([], f"item_id {terms.schema[0].dataType.simpleString()}, "
                                                 "doc_id bigint, score bigint")
    for part in found:
        best = best.unionByName(part)
    # Two steps, so that no task gets the best of all tasks at once.
    for group in (["item_id", F.pmod("doc_id", F.lit(64))], ["item_id"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id"))
        best = best.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    held = pairs.orderBy("item_id", "term").toArrow()
    if not len(held):
        return docs.sparkSession.createDataFrame([], f"{pairs.schema[0].simpleString().replace(':', ' ')}, "
                                                     "doc_id bigint, score bigint")
    vocabulary = held["term"].combine_chunks().dictionary_encode()
    items = held["item_id"].combine_chunks().dictionary_encode("encode")
    place, owner = vocabulary.indices.to_numpy(), items.indices.to_numpy()
    size = len(vocabulary.dictionary)
    sums = share_sums(np.split(place, np.flatnonzero(np.diff(owner)) + 1), size)
    names = {t.encode(): i for i, t in enumerate(vocabulary.dictionary.to_pylist())}
    counted = store(docs.mapInArrow(_count_terms(names), "doc_id bigint, n bigint, terms binary, counts binary")
                    .where("n > 0"), "search")
    documents, length = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = (counted.select("terms").mapInArrow(_holders(size), "term bigint, df bigint")
          .groupBy("term").agg(F.sum("df").alias("df")).toPandas())
    holders = np.zeros(size, np.int64)
    holders[df["term"]] = df["df"]
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)
    kind = pairs.schema["item_id"].dataType.simpleString()
    return counted.mapInArrow(_best(sums, weights, documents, length, items.dictionary, k),
                              f"item_id {kind}, doc_id bigint, score bigint")


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(read_parquet(spark, base, "documents"), read_parquet(spark, base, "benchmark"))
