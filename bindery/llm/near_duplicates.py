"""Groups of near-identical texts, by weighted Jaccard similarity of their word shingles.

A text is the multiset of its runs of five words.  BagMinHash gives it a short signature
whose components agree between two texts with a probability equal to their similarity:
every shingle starts a Poisson process in time for each of its copies, the points are dealt
to the components, and a component keeps its earliest point.  Copies are handled in blocks
that double in size, so a shingle repeated n times costs log n processes.

Texts that agree on a band of components are candidates.  In each bucket of candidates the
text that shares most buckets with others leads, and only it is compared with the rest, so
work stays linear in the size of a bucket.  What the leaders leave undecided is joined on its
rarest shingles: similar texts must share one of them, while texts that only have a template in
common do not meet.  Every link is verified on the exact multisets.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import content_key, mix, read_parquet, run_hashes, slices, store, word_hashes

SHINGLE = 5
SIMILAR = 0.8
#: 24 bands of 5 components find a pair with similarity 0.8 with probability 0.9999.
BANDS, ROWS = 24, 5
#: Texts that share a shingle meet in parts of so many.
MEETING = 200


def shingles(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's distinct shingles, and how often each occurs.

    Words are compared with A to Z in lower case; fewer than five form one shingle.
    """
    words = word_hashes.of((text or b"").lower().split())
    return np.unique(run_hashes(words, min(SHINGLE, max(1, len(words)))), return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    return float(both / (a[1].sum() + b[1].sum() - both))


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], size: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``size`` components for each non-empty multiset."""
    out = np.full((len(bags), size), np.inf)
    weight = np.array([counts.sum() for _, counts in bags], float)
    # By this time every component has a point, but for one text in fifty.
    horizon, todo = (np.log(size) + 4) * size / weight, np.arange(len(bags))
    while len(todo):
        ids = np.concatenate([bags[i][0] for i in todo])
        counts = np.concatenate([bags[i][1] for i in todo]).astype(np.uint64)
        owner = np.repeat(todo, [len(bags[i][0]) for i in todo])
        low, width = 0, 1
        while (here := np.flatnonzero(counts > low)).size:  # the block of copies low .. low + width - 1
            seed, doc = mix(ids[here] ^ mix(np.array([low + 1], np.uint64))), owner[here]
            inside, time, step = counts[here] - np.uint64(low), np.zeros(len(here)), 0
            while len(doc):
                step += 1
                draw = mix(seed + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
                time = time - np.log(((draw >> np.uint64(11)) + 0.5) * 2.0 ** -53) / width
                on = time <= horizon[doc]
                seed, doc, inside, time, draw = seed[on], doc[on], inside[on], time[on], mix(~draw[on])
                mine = (draw >> np.uint64(32)) % np.uint64(width) < inside  # the copy that the point belongs to
                place = doc[mine] * size + ((draw[mine] & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
                np.minimum.at(out.reshape(-1), place, time[mine])
            low, width = low + width, max(1, low + width)
        todo = todo[np.isinf(out[todo]).any(axis=1)]
        horizon[todo] *= 2
    return out


def _bands(texts: pa.Array) -> pa.Array:
    """Bucket numbers of each text, one for each band; NULL for texts without words."""
    found: list[np.ndarray | None] = []
    for part in slices(texts):
        bags = [shingles(t) for t in part.cast(pa.binary()).to_pylist()]
        full = [i for i, (ids, _) in enumerate(bags) if len(ids)]
        rows: list[np.ndarray | None] = [None] * len(bags)
        if full:
            keys = signatures([bags[i] for i in full]).view(np.uint64).reshape(len(full), BANDS, ROWS)
            bucket = np.broadcast_to(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), keys.shape[:2])
            for row in range(ROWS):
                bucket = mix(bucket ^ keys[:, :, row]) + np.uint64(row)
            for i, numbers in zip(full, bucket.view(np.int64)):
                rows[i] = numbers
        found += rows
    return pa.array(found, pa.list_(pa.int64()))


def _similarities(texts: pa.Array, others: pa.Array) -> pa.Array:
    known = lru_cache(64)(shingles)  # a leader meets many texts in a row
    return pa.array([similarity(shingles(a), known(b)) for some, rest in zip(slices(texts), slices(others))
                     for a, b in zip(some.cast(pa.binary()).to_pylist(), rest.cast(pa.binary()).to_pylist())],
                    pa.float64())


def _copies(texts: pa.Array) -> pa.Array:
    """A number for every copy of every shingle of a text, so that multisets compare as sets."""
    found = []
    for text in texts.cast(pa.binary()).to_pylist():
        ids, counts = shingles(text)
        copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        found.append(mix(np.repeat(ids, counts) + mix(copy.astype(np.uint64))).view(np.int64))
    return pa.array(found, pa.list_(pa.int64()))


def rare_pairs(texts: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of texts from different groups, among them all similar ones.

    ``texts`` has ``node, group, text``.  Texts of size n with similarity s share s * n shingles
    or more, so they share one of their n - s * n + 1 first ones in any common order.  The order
    is from rare to frequent, which keeps the meetings small.
    """
    copies = store(texts.select("node", "group", F.explode(F.arrow_udf(_copies, "array<bigint>")("text")).alias("shingle")),
                   "near_duplicates")
    # What occurs in one group only sorts first and meets nothing.
    often = (copies.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
             .agg(F.sum("n").alias("n"), F.max_by("group", "n").alias("main"), F.count(F.lit(1)).alias("groups"))
             .where("groups > 1").drop("groups"))
    ordered = (copies.join(often, "shingle", "left").groupBy("node", "group")
               .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "shingle", "main"))).alias("all"))
               .withColumn("size", F.size("all")))
    first = F.slice("all", 1, (F.col("size") - F.ceil(F.col("size") * SIMILAR - 1e-6) + 1).cast("int"))
    rare = store(ordered.select("node", "group", "size", F.posexplode(first).alias("at", "s"))
                 .select("node", "group", "size", "at", "s.*").where("n > 1"), "near_duplicates")
    parts = F.ceil(F.col("n") / MEETING).cast("int")
    left = rare.withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int")).alias("l")
    # One text of each pair is outside the largest group, so that group is not copied to every part.
    right = rare.where(F.col("group") != F.col("main")).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).alias("r")
    # At the first shingle they share, enough must be left in both.
    left_over = F.least(F.col("l.size") - F.col("l.at"), F.col("r.size") - F.col("r.at"))
    enough = left_over >= (F.col("l.size") + F.col("r.size")) * (SIMILAR / (1 + SIMILAR)) - 1e-6
    return (left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.part") == F.col("r.part"))
                      & (F.col("l.group") != F.col("r.group")) & enough)
            .select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")).distinct())


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``a, b, similarity`` for pairs of nodes."""
    return store(pairs.join(texts.select(F.col("node").alias("a"), "text"), "a")
                 .join(texts.select(F.col("node").alias("b"), F.col("text").alias("other")), "b")
                 .select("a", "b", F.arrow_udf(_similarities, "double")("text", "other").alias("similarity")),
                 "near_duplicates")


def similar_links(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Verified links ``a, b`` that connect all similar texts of each bucket.

    ``members`` has ``bucket, node`` for buckets of two or more, ``texts`` has ``node, text``.
    """
    popular = members.join(members.groupBy("bucket").count(), "bucket").groupBy("node").agg(
        F.sum("count").alias("shared"))
    ranked = members.join(popular, "node")
    leaders = ranked.groupBy("bucket").agg(F.max(F.struct("shared", "node")).alias("lead")).select(
        "bucket", F.col("lead.node").alias("leader"))
    led = store(members.join(leaders, "bucket").where("node != leader"), "near_duplicates")
    compared = _compared(led.select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct(), texts)
    links = compared.where(F.col("similarity") >= SIMILAR).select("a", "b")
    judged = led.join(compared.select(F.col("a").alias("node"), F.col("b").alias("leader"), "similarity"),
                      ["node", "leader"])
    # Of a bucket with members unlike its leader, the rest matters as far as it can be similar to them.
    unlike = judged.where(F.col("similarity") < SIMILAR).groupBy("bucket").agg(
        F.max("similarity").alias("nearest"))
    undecided = store(judged.join(unlike, "bucket").where(
        F.col("similarity") <= F.col("nearest") + (1 - SIMILAR) + 1e-9).select("node").distinct(), "near_duplicates")
    if undecided.isEmpty():
        return links
    # Texts that the leaders connect already need no more links.
    groups = undecided.join(connected(links), "node", "left").select("node", F.coalesce("root", "node").alias("group"))
    rest = _compared(rare_pairs(groups.join(texts, "node")), texts)
    return links.union(rest.where(F.col("similarity") >= SIMILAR).select("a", "b"))


def connected(links: DataFrame) -> DataFrame:
    """The smallest node of each node's component: ``node, root``.

    Every round hands each node the smallest label next to it and then follows labels of
    labels, so distances halve and long chains take few rounds.
    """
    both = store(links.union(links.select("b", "a")).distinct(), "near_duplicates")
    labels = store(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.col("node")).alias("root")), "near_duplicates")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        closer = labels.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        jumped = closer.join(labels.select(F.col("node").alias("next"), F.col("root").alias("beyond")), "next", "left")
        moved = store(jumped.select("node", F.least("next", F.coalesce("beyond", "next")).alias("to"), "root"),
                      "near_duplicates")
        labels = moved.select("node", F.col("to").alias("root"))
        if moved.where("to != root").isEmpty():
            return labels


def _classed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id, node, root`` for every row: its id, its text's digest and the name of its class."""
    key = F.substring(content_key(text_column), 1, 16)
    rows = store(docs.select(F.col(id_column).alias("id"), key.alias("node"),
                             F.arrow_udf(_bands, "array<bigint>")(text_column).alias("buckets")), "near_duplicates")
    entries = (rows.where("buckets is not null").dropDuplicates(["node"])
               .select("node", F.explode("buckets").alias("bucket")))
    shared = entries.groupBy("bucket").count().where("count > 1").select("bucket")
    members = store(entries.join(shared, "bucket"), "near_duplicates")
    texts = store(docs.select(key.alias("node"), F.col(text_column).alias("text"))
                  .join(members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]),
                  "near_duplicates")
    roots = connected(similar_links(texts, members)).withColumnRenamed("node", "name")
    # A wordless text must not meet its equals, so it takes its id for a name.
    name = F.when(F.col("buckets").isNotNull(), F.col("node")).otherwise(
        F.coalesce(F.unhex(F.md5(F.col("id").cast("string"))), F.col("node")))
    return (rows.select("id", "node", name.alias("name")).join(roots, "name", "left")
            .select("id", "node", F.coalesce("root", "name").alias("root")))


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``id, class_id`` for every row of ``docs``.

    Texts belong to one class if a chain of texts with similarity 0.8 or more connects them;
    ``class_id`` is the smallest id of the class.  Equal texts always share a class.  A text
    without words (NULL, empty or blank) is a class of its own.  Repeated rows and ids each
    get their own result row.
    """
    classed = _classed(docs, id_column, text_column)
    first = classed.groupBy("root").agg(F.min("id").alias("class_id"))
    return classed.join(first, "root").select(F.col("id").alias(id_column), "class_id")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each class the smallest id stays."""
    first = (_classed(docs, id_column, text_column).groupBy("root")
             .agg(F.min(F.struct("id", "node")).alias("first")).select("first.*"))
    # Whole rows are one column, so that no other can clash.
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("own"),
                       F.substring(content_key(text_column), 1, 16).alias("content"))
    same = (F.col("content") == F.col("node")) & F.col("own").eqNullSafe(F.col("id"))
    return rows.join(first, same, "left_semi").dropDuplicates(["own", "content"]).select("doc.*")


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document, and whether the document stands for it."""
    return near_duplicate_classes(read_parquet(spark, base, "documents")).withColumn(
        "representative", F.col("doc_id") == F.col("class_id"))
