"""Removal of passages that a corpus repeats word for word.

A passage repeats when a run of ``window`` words also starts somewhere else.  Every run is
hashed to a fingerprint of 64 bits, and equal fingerprints count as equal runs; the words
themselves are not compared again.  Longer repeats are chains of such runs, so no suffix tree
is needed to find all the words that they cover.

The fingerprints are split into memory-sized groups by their leading bits; a larger corpus
uses more bits.  Tasks send each group the distinct
fingerprints of a block of documents in sorted, compact form, so a passage that a third of
all documents share reaches its group once per block.  Groups answer with the places of
their shared runs, and only those places travel back to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import content_key, pack, read_parquet, run_hashes, slices, unpack, word_hashes

#: Bytes of text in one block of documents, and for each group of fingerprints.
BLOCK_BYTES = 16 << 20
GROUP_BYTES = 8 << 20

_PARTS = ("group_id int, block bigint, keys binary, ends binary, prints binary, places binary")
_PARTS_ARROW = pa.schema([("group_id", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()),
                          ("ends", pa.binary()), ("prints", pa.binary()), ("places", pa.binary())])
_SPANS_ARROW = pa.schema([("content_key", pa.binary()), ("spans", pa.list_(pa.int32()))])


def _run_places(texts: list[bytes | None], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each text ends, in words, and the fingerprints and places of the runs inside the texts."""
    words = [word_hashes.of((t or b"").split()) for t in texts]
    ends = np.cumsum([len(w) for w in words], dtype=np.uint32)
    prints = run_hashes(np.concatenate(words), window)
    whole = np.ones(len(prints), bool)  # runs that stay inside one document
    for end in ends.tolist():
        whole[max(0, end - window + 1):end] = False
    places = np.flatnonzero(whole).astype(np.uint32)
    return ends, prints[places], places


def _blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Keys and runs (see ``_run_places``) of consecutive documents, about ``BLOCK_BYTES`` of text at a time.

    Texts are split a few at a time and not kept, so a task holds little more than the fingerprints.
    """
    keys: list[bytes] = []
    parts: list[tuple[np.ndarray, ...]] = []
    held = words = 0

    def joined() -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
        whole = b"".join(keys), *map(np.concatenate, zip(*parts))
        keys.clear()
        parts.clear()
        return whole
    for batch in batches:
        for some, column in zip(slices(batch.column(0)), slices(batch.column(1))):
            texts = column.cast(pa.binary()).to_pylist()
            ends, prints, places = _run_places(texts, window)
            parts.append((ends + np.uint32(words), prints, places + np.uint32(words)))
            keys += some.to_pylist()
            words += int(ends[-1])
            held += sum(len(t or b"") for t in texts)
            if held >= BLOCK_BYTES:
                yield joined()
                held = words = 0
    if keys:
        yield joined()


def _run_fingerprints(window: int, groups: int):
    bounds = np.array([(i << 64) // groups for i in range(1, groups)], np.uint64)

    def parts(seed: int, keys: bytes, ends: np.ndarray, prints: np.ndarray, places: np.ndarray) -> Iterator[tuple]:
        order = np.argsort(prints, kind="stable")
        prints = prints[order]
        places = places[order]
        del order
        first = np.ones(len(prints), bool)
        first[1:] = prints[1:] != prints[:-1]
        shared = ~first
        shared[:-1] |= shared[1:]  # all copies within the block, the first one too
        block = xxhash.xxh3_64_intdigest(keys, seed=seed) >> 1
        yield block % groups, block, keys, pack(ends), None, pack(np.sort(places[shared]))
        cuts = [0, *np.searchsorted(prints, bounds).tolist(), len(prints)]
        for group, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                some = first[a:b]
                yield group, block, None, None, pack(prints[a:b][some]), pack(places[a:b][some], rising=False)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed = TaskContext.get().partitionId() << 20
        for block in _blocks(batches, window):
            found = parts(seed, *block)
            del block
            while some := list(islice(found, 64)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), _PARTS_ARROW.types)],
                                                 schema=_PARTS_ARROW)
            seed += 1
    return send


def _shared_nodes(group: pa.Table) -> pa.Table:
    """Keep, of each block's fingerprints in a group, those that another block also has."""
    rows = group.to_pylist()
    out = [r for r in rows if r["keys"] is not None]
    rows = [r for r in rows if r["keys"] is None]
    if rows:
        prints = [unpack(r["prints"], np.uint64) for r in rows]
        cuts = np.cumsum([len(p) for p in prints])[:-1]
        every = np.concatenate(prints)
        order = np.argsort(every, kind="stable")
        every = every[order]
        same = np.zeros(len(every) + 1, bool)
        same[1:-1] = every[1:] == every[:-1]
        shared = np.empty(len(every), bool)
        shared[order] = same[1:] | same[:-1]
        for row, mine in zip(rows, np.split(shared, cuts)):
            if mine.any():
                places = unpack(row["places"], np.uint32, rising=False)[mine]
                out.append(row | {"prints": None, "places": pack(np.sort(places))})
    return pa.Table.from_pylist(out, schema=_PARTS_ARROW)


def _document_spans(window: int):
    def gather(block: pa.Table) -> pa.Table:
        """Turn the shared places of one block into spans of words of its documents."""
        rows = block.to_pylist()
        head = next(r for r in rows if r["keys"] is not None)
        ends = unpack(head["ends"], np.uint32).astype(np.int64)
        change = np.zeros(int(ends[-1]) + window + 1, np.int32)
        starts = np.unique(np.concatenate([unpack(r["places"], np.uint32) for r in rows]))
        change[starts] += 1
        change[starts + np.uint32(window)] -= 1
        covered = np.cumsum(change[:int(ends[-1])]) > 0
        begins = np.concatenate([[0], ends[:-1]])
        keys, spans = [], []
        touched = np.unique(np.searchsorted(ends, starts, side="right"))
        for doc in touched.tolist():
            mine = covered[begins[doc]:ends[doc]].astype(np.int8)
            keys.append(head["keys"][32 * doc:32 * doc + 32])
            spans.append(np.flatnonzero(np.diff(mine, prepend=0, append=0)).astype(np.int32))
        return pa.Table.from_arrays([pa.array(keys, pa.binary()), pa.array(spans, pa.list_(pa.int32()))],
                                    schema=_SPANS_ARROW)
    return gather


def repeated_spans(docs: DataFrame, window: int = 35, text_column: str = "text") -> DataFrame:
    """Find the words of each text that lie in a run of ``window`` words found elsewhere.

    Returns one row per distinct text with repeated words: ``content_key`` and ``spans``,
    the bounds ``[begin, end, begin, end, ...]`` of its repeated words.  Runs never cross
    documents; a run that a document repeats inside itself counts; equal texts in several
    rows repeat each other.  Texts that are NULL or shorter than ``window`` words have none.
    Read ``docs`` from stored files or a checkpoint: a task that is run again after a lost
    executor must meet its rows in the same order.
    Runs are told apart by 64-bit fingerprints: over n words, about n squared / 2^65 pairs
    of different runs are taken for equal.
    """
    size = docs.select(F.sum(F.octet_length(text_column))).first()[0] or 0
    groups = max(16, -(-size // GROUP_BYTES))
    sent = docs.select(content_key(text_column).alias("content_key"), F.col(text_column).alias("text")
                       ).mapInArrow(_run_fingerprints(window, groups), _PARTS)
    nodes = sent.groupBy("group_id").applyInArrow(_shared_nodes, _PARTS)
    spans = nodes.groupBy("block").applyInArrow(_document_spans(window), "content_key binary, spans array<int>")
    return spans.dropDuplicates(["content_key"])


_KEPT = "n_words bigint, n_removed bigint, kept string"


def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Words of a text, how many of them ``spans`` covers, and the others joined by blanks."""
    parts = []
    for some, cuts in zip(slices(texts), slices(spans)):
        n_words, n_removed, kept = [], [], []
        for text, cut in zip(some.cast(pa.binary()).to_pylist(), cuts.to_pylist()):
            words = (text or b"").split()
            n_words.append(len(words))
            for end, begin in zip(reversed((cut or [])[1::2]), reversed((cut or [])[::2])):
                del words[begin:end]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        parts.append(pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
        [("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


def without_spans(text: str, spans: str) -> Column:
    """A struct of ``n_words``, ``n_removed`` and ``kept`` for a text and its repeated spans."""
    return F.arrow_udf(_without_spans, _KEPT)(text, spans)


def remove_repeats(docs: DataFrame, window: int = 35,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``id, n_words, n_removed, kept`` for every row of ``docs``.

    ``kept`` is the text without the words that ``repeated_spans`` finds.  Words are runs
    of characters other than ASCII white space and keep their letters as they are.  All
    copies of a passage go, the first one too.  A NULL text has no words.
    """
    spans = repeated_spans(docs, window, text_column)
    return (docs.select(F.col(id_column), F.col(text_column).alias("text"),
                        content_key(text_column).alias("content_key"))
            .join(spans, "content_key", "left")
            .select(id_column, without_spans("text", "spans").alias("_kept"))
            .select(id_column, "_kept.*"))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document repeat elsewhere, and a digest of the rest."""
    return remove_repeats(read_parquet(spark, base, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
