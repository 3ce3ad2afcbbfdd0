"""Language-model scores of documents from a hashed maximum-entropy model.

The model predicts a word in two factors: its class from the words before it, and the word
within its class, again from the words before it.  The classes are the very frequent words and,
for all others, the kind of letter they end in, which tells languages and styles apart.  The
class factor is a softmax over hashed features (the word before, the one before that, and both
together).  The word factor is a series of choices between two halves of the words that are
left, until one remains; each starts from the counts of both halves and has the same features.
Both are trained by gradient updates on blocks of documents in parallel and averaged.

A vocabulary grows with the corpus, so no task holds all of it.  Documents are dealt into
blocks; each block sends its distinct words to groups of the vocabulary and gets their
counts and last choices back.  The first choices are few and known everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import ROWS_AT_ONCE, mix, pack, read_parquet, slices, store, unpack

BLOCK_BYTES = 16 << 20
FREQUENT_SHARE = 128  # a word of its own class makes up one in so many tokens
FEATURE_BITS = 15
WORD_BITS = 20
BATCH = 16_384

# Endings: letters that tell languages apart stand alone, others share a class.
_ENDINGS = {letter: kind for kind, letter in enumerate(b"aeiounrstdhglyx")}
_OTHER, _ACCENTED, _POINT, _SINGLE = 15, 16, 17, 18
_END = np.uint64(_SINGLE)  # the end of a text, the first of the words with a class of their own


def _number(word: bytes) -> int:
    """A hash of a word whose lowest five bits name the word's class."""
    last = word[-1]
    kind = _ENDINGS.get(last, _ACCENTED if last >= 128 else _OTHER if chr(last).isalpha() else _POINT)
    return xxhash.xxh3_64_intdigest(word) & ~31 | kind


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word numbers of some texts, and the place among them of each token.

    Words are separated by ASCII white space, A to Z in lower case; an end token closes each text.
    Texts are split a few at a time, as split text takes many times its size.
    """
    parts = [_tokens(some) for some in slices(texts, 4 * ROWS_AT_ONCE)] or [_tokens(texts)]
    words, order = np.unique(np.concatenate([found for found, _ in parts]), return_inverse=True)
    order = np.split(order.astype(np.uint32), np.cumsum([len(found) for found, _ in parts])[:-1])
    return words, np.concatenate([mine[at] for mine, (_, at) in zip(order, parts)])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    found = lists.flatten().dictionary_encode()
    spelled, places = found.dictionary.cast(pa.binary()).to_pylist(), found.indices.to_numpy()
    # White space at the ends of a text leaves empty words.
    numbers = np.array([_number(w) if w else _SINGLE for w in spelled] + [_SINGLE], np.uint64)
    real = (numbers != _END)[places]
    stops = np.cumsum(np.bincount(owner[real], minlength=len(lists)) + 1)
    at = np.full(stops[-1] if len(stops) else 0, len(spelled))
    inside = np.ones(len(at), bool)
    inside[stops - 1] = False
    at[inside] = places[real]
    words, order = np.unique(numbers, return_inverse=True)
    return words, order.astype(np.uint32)[at]


def history(words: np.ndarray) -> np.ndarray:
    """Three features of the two words before each token but the first two, as 32-bit hashes."""
    first, second = words[1:-1], np.where(words[1:-1] == _END, _END, words[:-2])
    one, two = mix(first + np.uint64(1)), mix(second + np.uint64(2))
    return np.stack([one, two, mix(one * np.uint64(3) + two)]).view(np.uint32)[:, 1::2]


def batches(words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Where each batch of tokens begins, its features and the places of its words."""
    end = np.searchsorted(words, _END)
    before = np.concatenate([np.full(2, end, at.dtype), at])
    for start in range(0, len(at), BATCH):
        yield start, history(words[before[start:start + BATCH + 2]]), at[start:start + BATCH]


class ClassModel:
    """A softmax over word classes with hashed features."""

    def __init__(self, single: np.ndarray, prior: np.ndarray, weights: np.ndarray | None = None):
        self.single, self.prior = single, prior.astype(np.float32)  # words with a class of their own, in rising order
        self.weights = np.zeros((1 << FEATURE_BITS, len(prior)), np.float32) if weights is None else weights
        self.seen = np.full_like(self.weights, 1e-2) if weights is None else None

    def classes(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.single, words), len(self.single) - 1)
        return np.where(self.single[at] == words, _SINGLE + at, (words & np.uint64(31)).astype(np.int64))

    def chances(self, features: np.ndarray) -> np.ndarray:
        """The chance of every class after each history."""
        logits = self.prior + sum(self.weights.take(row >> np.uint32(32 - FEATURE_BITS), axis=0) for row in features)
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def learn(self, features: np.ndarray, kind: np.ndarray, rate: float = 0.2) -> None:
        """One gradient update, each weight with a rate of its own."""
        error = self.chances(features)
        error[np.arange(len(kind)), kind] -= 1
        places = (features >> np.uint32(32 - FEATURE_BITS)).astype(np.intp).ravel()
        rows = np.flatnonzero(np.bincount(places, minlength=len(self.weights)))
        # Summed class by class: the places of one class fit into a core's cache.
        slope = np.stack([np.bincount(places, np.tile(one, len(features)), len(self.weights)).take(rows)
                          for one in np.ascontiguousarray(error.T)], axis=1).astype(np.float32)
        seen = self.seen.take(rows, axis=0) + slope ** 2
        self.seen[rows] = seen
        self.weights[rows] -= rate * slope / np.sqrt(seen)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several runs, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


@dataclass
class Vocabulary:
    """Some words in rising order, with their counts and the last choices that lead to each."""

    words: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray   # number of last choices of each word
    depths: np.ndarray  # the bit that each choice decides
    odds: np.ndarray    # log odds by counts of the half taken, in eighths

    def __post_init__(self):
        self.starts = np.cumsum(self.sizes, dtype=np.int64) - self.sizes

    @classmethod
    def read(cls, lists: pa.Table) -> Vocabulary:
        rows = sorted(lists.to_pylist(), key=lambda r: r["part"])

        def column(name: str, kind: type, rising: bool = False) -> np.ndarray:
            return np.concatenate([unpack(r[name], kind, rising) for r in rows] or [np.empty(0, kind)])
        return cls(column("words", np.uint64, True), column("counts", np.int64), column("sizes", np.uint8),
                   column("depths", np.uint8), column("odds", np.int8))


def last_choices(words: np.ndarray, mass: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Choices between words of one class that share their first ``depth`` bits.

    Returns the number of choices of each word, and the bit and odds of every choice.
    """
    kind = words & np.uint64(31)
    left = np.lexsort((words, kind))
    found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64), np.empty(0, np.uint8), np.empty(0, np.int8))]

    def halves(bits: int) -> np.ndarray:
        same = words[left] >> np.uint64(64 - bits)
        new = np.ones(len(left), bool)
        new[1:] = (same[1:] != same[:-1]) | (kind[left][1:] != kind[left][:-1])
        return np.add.reduceat(mass[left], np.flatnonzero(new))[np.cumsum(new) - 1]
    while len(left):
        whole, half = halves(depth), halves(depth + 1)
        real = half < whole
        odds = np.log(half[real] / (whole - half)[real]) * 8
        found.append((left[real], np.full(real.sum(), depth, np.uint8), np.clip(np.rint(odds), -127, 127).astype(np.int8)))
        left, depth = left[half > mass[left]], depth + 1
    at, depths, odds = map(np.concatenate, zip(*found))
    order = np.argsort(at, kind="stable")
    return np.bincount(at, minlength=len(words)).astype(np.uint8), depths[order], odds[order]


class WordModel:
    """Choices between halves of a class, down to one word, with hashed features.

    ``mass`` holds the smoothed counts of the words of each class by their first bits.
    """

    def __init__(self, mass: np.ndarray, weights: np.ndarray | None = None):
        self.mass, self.depth = mass, mass.shape[1].bit_length() - 1
        levels = [mass.astype(np.float64)]
        while levels[0].shape[1] > 1:
            levels.insert(0, levels[0].reshape(len(mass), -1, 2).sum(axis=2))
        tree = np.concatenate([np.zeros((len(mass), 1)), *levels], axis=1)
        other = tree[:, np.arange(tree.shape[1]) ^ 1]
        self.odds = np.log(np.maximum(tree, 1e-9) / np.maximum(other, 1e-9)).astype(np.float32).ravel()
        self.weights = np.zeros(1 << WORD_BITS, np.float32) if weights is None else weights
        self.seen = np.ones_like(self.weights) if weights is None else None

    def _choices(self, features: np.ndarray, vocabulary: Vocabulary, at: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """The first and the last choices of some words: weights used, half taken (1 or -1), its odds, and owners."""
        words = vocabulary.words[at]
        kind = (words & np.uint64(31)).astype(np.int32)
        half = (words >> np.uint64(64 - self.depth)).astype(np.int32) | 1 << self.depth
        half = half >> np.arange(self.depth - 1, -1, -1, dtype=np.int32)[:, None]
        node = half + (kind << self.depth + 1)
        sizes = vocabulary.sizes[at].astype(np.int64)
        owner, places = np.repeat(np.arange(len(at)), sizes), _spread(vocabulary.starts[at], sizes)
        shift = np.uint64(63) - vocabulary.depths[places]
        below = words[owner] >> shift
        name = (below >> np.uint64(1)) * np.uint64(2048) + (shift << np.uint64(5)).astype(np.uint64) + kind[owner].astype(np.uint64)
        name = (name * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
        found = []
        for features, name, half, odds, owner in (
                (features, (node >> 1).view(np.uint32) * np.uint32(0x9E3779B1), half, self.odds.take(node), None),
                (features.take(owner, axis=1), name, below.astype(np.int32), vocabulary.odds[places] * np.float32(1 / 8), owner)):
            side = ((half & 1) * 2 - 1).astype(np.float32)
            rows = [((f ^ name) * np.uint32(0x85EBCA6B) >> np.uint32(32 - WORD_BITS)).astype(np.intp) for f in features]
            total = self.weights.take(rows[0])
            for row in rows[1:]:
                total += self.weights.take(row)
            found.append((rows, side, np.clip(odds + side * total, -80, 80), owner))
        return found

    def chances(self, features: np.ndarray, vocabulary: Vocabulary, at: np.ndarray) -> np.ndarray:
        """Natural logarithm of the chance of each word among the known words of its class."""
        (_, _, first, _), (_, _, last, owner) = self._choices(features, vocabulary, at)
        return -(np.log(1 + np.exp(-first)).sum(axis=0) + np.bincount(owner, np.log(1 + np.exp(-last)), len(at)))

    def learn(self, features: np.ndarray, vocabulary: Vocabulary, at: np.ndarray, rate: float = 0.2) -> None:
        """One gradient update, each weight with a rate of its own."""
        for rows, side, odds, _ in self._choices(features, vocabulary, at):
            slope = (side / (1 + np.exp(odds))).ravel()
            square = slope * slope
            for row in rows:
                row = row.ravel()
                np.add.at(self.seen, row, square)
                np.add.at(self.weights, row, rate * slope / np.sqrt(self.seen.take(row)))


_LISTS = "part int, block bigint, words binary, counts binary"
_SENT = _LISTS + ", ids array<bigint>, held_out array<boolean>, tokens binary"
_LISTS_ARROW = [("part", pa.int32()), ("block", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())]
_SENT_ARROW = pa.schema([*_LISTS_ARROW, ("ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                         ("tokens", pa.binary())])


def _deal(parts: int, depth: int):
    # A part holds all words that share their first ``depth`` bits with one of its words.
    bounds = np.array([((i << depth) // parts) << (64 - depth) for i in range(1, parts)], np.uint64)

    def deal(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        """The texts of a block as tokens, and its distinct words with their counts in its training texts."""
        words, at = tokens(block["text"].combine_chunks())
        held_out = block["held_out"].to_numpy()
        stops = np.flatnonzero(at == np.searchsorted(words, _END)) + 1
        learned = np.repeat(~held_out, np.diff(stops, prepend=0))
        counts = np.bincount(at[learned], minlength=len(words)).astype(np.uint32)
        cuts = [0, *np.searchsorted(words, bounds).tolist(), len(words)]
        rows = [{"part": p, "block": key[0].as_py(), "words": pack(words[a:b]), "counts": pack(counts[a:b], False)}
                for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        rows.append({"part": -1, "block": key[0].as_py(), "counts": pack(counts.sum(keepdims=True, dtype=np.int64), False),
                     "ids": block["id"].to_pylist(), "held_out": held_out.tolist(),
                     "tokens": pack(at, False)})
        return pa.Table.from_pylist(rows, schema=_SENT_ARROW)
    return deal


_TOTALS = _LISTS + ", sizes binary, depths binary, odds binary, cells binary, mass binary"
_TOTALS_ARROW = pa.schema([*_LISTS_ARROW, *[(name, pa.binary()) for name in ("sizes", "depths", "odds", "cells", "mass")]])


def _total(n: int, depth: int):
    def total(group: pa.Table) -> pa.Table:
        """Add up the counts of one part of the vocabulary and return them, with the last choices, to every block."""
        rows = group.to_pylist()
        lists = [unpack(r["words"], np.uint64) for r in rows]
        words, at = np.unique(np.concatenate(lists), return_inverse=True)
        counts = np.bincount(at, np.concatenate([unpack(r["counts"], np.uint32, False) for r in rows])).astype(np.int64)
        single = (counts * FREQUENT_SHARE >= n) & (counts > 0) | (words == _END)
        shared = (counts > 0) & ~single
        sizes = np.zeros(len(words), np.uint8)
        sizes[shared], depths, odds = last_choices(words[shared], counts[shared] + 1, depth)
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        for row, mine in zip(rows, np.split(at, np.cumsum([len(x) for x in lists])[:-1])):
            places = _spread(starts[mine], sizes[mine].astype(np.int64))
            row |= {"counts": pack(counts[mine], False), "sizes": pack(sizes[mine], False),
                    "depths": pack(depths[places], False), "odds": pack(odds[places], False)}
        cells, at = np.unique((words[shared] & np.uint64(31)) << np.uint64(depth) | words[shared] >> np.uint64(64 - depth),
                              return_inverse=True)
        mass = np.bincount(at, counts[shared] + 1, len(cells)).astype(np.int64)
        rows.append({"part": -1, "words": pack(words[single]), "counts": pack(counts[single], False),
                     "cells": pack(cells), "mass": pack(mass, False)})
        return pa.Table.from_pylist(rows, schema=_TOTALS_ARROW)
    return total


_CHUNK = 1 << 14  # weights that travel together
_WEIGHTS = "chunk int, weights binary"


def _train(classes: ClassModel, choices: WordModel):
    single, prior, mass = classes.single, classes.prior, choices.mass

    def train(texts: pa.Table, lists: pa.Table) -> pa.Table:
        """Weights learned from the training texts of one block."""
        classes, choices, vocabulary = ClassModel(single, prior), WordModel(mass), Vocabulary.read(lists)
        kinds = classes.classes(vocabulary.words)
        for row in texts.to_pylist():
            at = unpack(row["tokens"], np.uint32, False)
            stops = np.flatnonzero(vocabulary.words[at] == _END) + 1
            at = at[np.repeat(~np.array(row["held_out"], bool), np.diff(stops, prepend=0))]
            for _, features, places in batches(vocabulary.words, at):
                classes.learn(features, kinds[places])
                shared = kinds[places] < _SINGLE
                choices.learn(features[:, shared], vocabulary, places[shared])
        weights = np.concatenate([classes.weights.ravel(), choices.weights]).astype(np.float16).reshape(-1, _CHUNK)
        return pa.table({"chunk": pa.array(range(len(weights)), pa.int32()),
                         "weights": pa.array([w.tobytes() for w in weights], pa.binary())})
    return train


def _average(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each weight's mean over the blocks that met its features."""
    total, met = np.zeros(_CHUNK), np.zeros(_CHUNK)
    for batch in batches:
        for packed in batch["weights"].to_pylist():
            weights = np.frombuffer(packed, np.float16)
            total, met = total + weights, met + (weights != 0)
    mean = (total / np.maximum(met, 1)).astype(np.float32)
    yield pa.RecordBatch.from_pydict({"chunk": pa.array([key[0].as_py()], pa.int32()),
                                      "weights": pa.array([mean.tobytes()], pa.binary())})


_average.__annotations__ = {"key": tuple[pa.Scalar, ...], "batches": Iterator[pa.RecordBatch],
                            "return": Iterator[pa.RecordBatch]}

_SCORES = ("id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
           "base_score double, score double")


def _score(classes: ClassModel, choices: WordModel, n: int, v: int):
    def score(texts: pa.Table, lists: pa.Table) -> pa.Table:
        vocabulary = Vocabulary.read(lists)
        kinds, known = classes.classes(vocabulary.words), vocabulary.counts > 0
        single = np.log10((vocabulary.counts + 1) / (n + v + 1))
        # All unknown words of a class have the share of one word.
        within = np.where(kinds >= _SINGLE, 0.0, np.where(known, np.log10(max(n + v, 1) / (n + v + 1)), single))
        tables = []
        for row in texts.to_pylist():
            at = unpack(row["tokens"], np.uint32, False)
            stops = np.flatnonzero(vocabulary.words[at] == _END) + 1
            own = within[at]
            for start, features, places in batches(vocabulary.words, at):
                chance = classes.chances(features)[np.arange(len(places)), kinds[places]]
                own[start:start + BATCH] += np.log10(np.maximum(chance, 1e-30))
                shared = np.flatnonzero(known[places] & (kinds[places] < _SINGLE))
                own[start + shared] += choices.chances(features[:, shared], vocabulary, places[shared]) / np.log(10)
            begins = np.concatenate([[0], stops[:-1]])
            tables.append(pa.table({
                "id": pa.array(row["ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()),
                "n_tokens": stops - begins, "n_known": np.add.reduceat(known[at].astype(np.int64), begins),
                "train_tokens": np.full(len(stops), n), "base_score": np.add.reduceat(single[at], begins),
                "score": np.add.reduceat(own, begins)}))
        return pa.concat_tables(tables)
    return score


def score_texts(docs: DataFrame, held_out, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each row.

    The model learns from the rows for which ``held_out`` is false.  Words are separated by
    ASCII white space, with A to Z in lower case; each text is closed by an end token, so a
    NULL or empty text has one token.  ``base_score`` is the text's log10 probability under
    single-word counts with one added to each, ``score`` the one under the model.  Repeated rows
    and ids each get their own result row.  Without training rows every word is unknown.
    """
    size = docs.select(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks = max(12, -(-size // BLOCK_BYTES))
    depth = max(12, blocks.bit_length())
    text = F.coalesce(F.col(text_column), F.lit(""))
    dealt = docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        text.alias("text"), F.pmod(F.xxhash64(id_column, text), F.lit(blocks)).alias("block"))
    sent = store(dealt.groupBy("block").applyInArrow(_deal(blocks, depth), _SENT), "language_model")
    texts = sent.where("part < 0").select("block", "ids", "held_out", "tokens")
    # One number for each block.
    n = sum(int(unpack(r["counts"], np.int64, False)[0]) for r in sent.where("part < 0").select("counts").collect())
    totals = store(sent.where("part >= 0").select("part", "block", "words", "counts").groupBy("part")
                   .applyInArrow(_total(n, depth), _TOTALS), "language_model")
    # The words with a class of their own, and the smoothed counts of all others by class and first bits.
    known = totals.where("part < 0").select("words", "counts", "cells", "mass").collect()
    found = {_SINGLE: 0}
    mass = np.zeros(32 << depth, np.int64)
    for r in known:
        found |= zip(unpack(r["words"], np.uint64).tolist(), unpack(r["counts"], np.int64, False).tolist())
        mass[unpack(r["cells"], np.uint64).astype(np.int64)] = unpack(r["mass"], np.int64, False)
    mass = mass.reshape(32, -1)[:_SINGLE]
    single = np.array(sorted(found), np.uint64)
    counts = np.array([found[w] for w in sorted(found)])
    v = int(mass.sum() + (counts + (counts > 0)).sum()) - n
    prior = np.concatenate([mass.sum(axis=1), counts]) + 1
    classes, choices = ClassModel(single, np.log(prior / prior.sum())), WordModel(mass)
    lists = totals.where("part >= 0").select(F.col("block").alias("for_block"), "part", "words", "counts", "sizes",
                                             "depths", "odds").groupBy("for_block")
    # Stored, so that the texts sent for training are gone from the disks before they are sent for scoring.
    averaged = store(texts.groupBy("block").cogroup(lists).applyInArrow(_train(classes, choices), _WEIGHTS)
                     .groupBy("chunk").applyInArrow(_average, _WEIGHTS), "language_model").orderBy("chunk").collect()
    if averaged:
        weights = np.frombuffer(b"".join(r["weights"] for r in averaged), np.float32)
        split = len(prior) << FEATURE_BITS
        classes = ClassModel(single, classes.prior, weights[:split].reshape(-1, len(prior)))
        choices = WordModel(mass, weights[split:])
    return (texts.groupBy("block").cogroup(lists).applyInArrow(_score(classes, choices, n, v), _SCORES)
            .withColumnRenamed("id", id_column))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_parquet(spark, base, "documents"), held_out)
