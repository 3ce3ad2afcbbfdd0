"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A hash rotates a unit vector at random and names the signed axis closest to it.  Rotations
are products of random sign flips and Hadamard transforms, which need no stored matrix.
Several hashes together name a bucket: as many as the table needs for buckets of a few
vectors, so a growing table gets more buckets, not fuller ones.  Each hash table has its own
rotations.  A query looks into the buckets whose axes are closest to it, and every vector
found there is compared exactly.  How many buckets that takes is measured on a sample of the
queries, whose nearest neighbours are first found by comparing them with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_parquet, store

TABLES = 12
#: Vectors in a bucket, on average.
BUCKET_ROWS = 4
#: Vectors of neighbouring buckets that one task compares; fuller groups are cut into slices.
GROUP_ROWS = 1 << 15
#: Queries on which the number of probes is measured, and the share of their neighbours to find.
SAMPLE = 256
FOUND = 0.95


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no NULL, infinite or missing part, and not zero."""
    sound = F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _hadamard(size: int) -> np.ndarray:
    h = np.ones((1, 1), np.float32)
    while len(h) < size:
        h = np.block([[h, h], [h, -h]])
    return h


def _rotate(x: np.ndarray, *seed: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform, on rows padded to a power of two.

    The transform works on rows folded into rectangles: first along one side, then along the other.
    """
    bits = max(0, x.shape[1] - 1).bit_length()
    size, side = 1 << bits, 1 << bits // 2
    x = np.pad(x, ((0, 0), (0, size - x.shape[1]))).astype(np.float32)
    one, other = _hadamard(side), _hadamard(size // side)
    for flips in np.random.default_rng([*seed, size]).choice(np.float32([-1, 1]), (3, size)):
        x = ((x * flips).reshape(-1, side) @ one).reshape(len(x), -1, side)
        x = (x.swapaxes(1, 2).reshape(-1, size // side) @ other).reshape(len(x), size)
    return x / np.float32(size ** 1.5)


def _axes(length: int, rows: int) -> list[int]:
    """How many signed axes each hash of a bucket tells apart; the last one may use fewer than all."""
    most, wanted, axes = 2 << max(0, length - 1).bit_length(), -(-rows // BUCKET_ROWS), []
    while wanted > 1:
        axes.append(min(most, 1 << (wanted - 1).bit_length()))
        wanted = -(-wanted // axes[-1])
    return axes


def _buckets(x: np.ndarray, table: int, axes: list[int], probes: int) -> np.ndarray:
    """The ``probes`` buckets nearest to each unit vector, nearest first."""
    if not len(x):
        return np.empty((0, probes), np.int64)
    near, numbers = np.zeros((len(x), 1), np.float32), np.zeros((len(x), 1), np.int64)
    for place, n in enumerate(axes):
        y = _rotate(x, table, place)[:, :n // 2]
        near = (near[:, :, None] + np.concatenate([y, -y], axis=1)[:, None]).reshape(len(x), -1)
        numbers = (numbers[:, :, None] * n + np.arange(n)).reshape(len(x), -1)
        if near.shape[1] > probes:
            best = (near.argmax(axis=1)[:, None] if probes == 1
                    else np.argpartition(-near, probes - 1, axis=1)[:, :probes])
            near, numbers = np.take_along_axis(near, best, 1), np.take_along_axis(numbers, best, 1)
    return np.take_along_axis(numbers, np.argsort(-near, axis=1, kind="stable"), 1)


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of length one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _by_length(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The rows that hold vectors of each length; vectors of different lengths never meet."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths).tolist():
        yield length, np.flatnonzero(lengths == length)


_PLACED = "point bigint, vector {}, shelf bigint, buckets array<bigint>"


def _place(rows: int, tables: int, probes: int, hashed: bool):
    """Send vectors to the shelves, ranges of buckets, that hold their nearest buckets."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, here in _by_length(batch["vector"]):
                axes = _axes(length, rows) if hashed else []
                total = int(np.prod(axes, dtype=np.int64))
                shelves = -(-rows // GROUP_ROWS) if hashed else 1
                step = max(1, (1 << 21) // (min(probes, total) * max([1, *axes])))
                for some in np.split(here, range(step, len(here), step)):
                    part = batch.take(pa.array(some))
                    x = _unit(part["vector"])
                    for table in range(tables):
                        numbers = np.sort(_buckets(x, table, axes, min(probes, total)), axis=1)
                        shelf = numbers * shelves // total
                        first = np.diff(shelf, axis=1, prepend=-1) != 0
                        starts = np.flatnonzero(first.ravel())
                        lists = pa.ListArray.from_arrays(pa.array([*starts, numbers.size], pa.int32()),
                                                         pa.array(numbers.ravel()))
                        owner = pa.array(np.nonzero(first)[0])
                        yield pa.RecordBatch.from_arrays(
                            [part["point"].take(owner), part["vector"].take(owner),
                             pa.array((length * TABLES + table) * shelves + shelf[first]), lists],
                            names=["point", "vector", "shelf", "buckets"])
    return place


def _nearest(scores: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Places of the ``keep`` highest scores, highest first, ties to the smaller id."""
    near = (np.flatnonzero(scores >= np.partition(scores, -keep)[-keep]) if len(scores) > keep
            else np.arange(len(scores)))
    return near[np.lexsort((ids[near], -scores[near]))][:keep]


_FOUND = "query bigint, point bigint, score double"
_FOUND_ARROW = pa.schema([("query", pa.int64()), ("point", pa.int64()), ("score", pa.float64())])


def _found(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> list[pa.Array]:
    if not parts:
        return [pa.array([], t) for t in _FOUND_ARROW.types]
    queries, points, scores = zip(*parts)
    return [pa.array(np.repeat(np.array(queries, np.int64), [len(p) for p in points])),
            pa.array(np.concatenate(points)), pa.array(np.concatenate(scores))]


def _compare(keep: int):
    def compare(queries: pa.Table, points: pa.Table) -> pa.Table:
        """The ``keep`` nearest vectors among those of one shelf that lie in a query's buckets."""
        if not len(queries) or not len(points):
            return _FOUND_ARROW.empty_table()
        cells = points["buckets"].combine_chunks().flatten().to_numpy()
        order = np.argsort(cells, kind="stable")
        cells, ids, x = cells[order], points["point"].to_numpy()[order], _unit(points["vector"])[order]
        lists = queries["buckets"].combine_chunks()
        ends = np.cumsum(lists.value_lengths().to_numpy())
        wanted = lists.flatten().to_numpy()
        begin, end = np.searchsorted(cells, wanted), np.searchsorted(cells, wanted, side="right")
        found = []
        for start in range(0, len(queries), 1024):
            for i, y in enumerate(_unit(queries["vector"].slice(start, 1024)), start):
                mine = slice(ends[i - 1] if i else 0, ends[i])
                sizes = end[mine] - begin[mine]
                total = int(sizes.sum())
                if not total:
                    continue
                at = np.arange(total) + np.repeat(begin[mine] - np.cumsum(sizes) + sizes, sizes)
                scores = (x if total == len(x) else x[at]) @ y
                best = _nearest(scores, ids[at], keep)
                found.append((queries["point"][i].as_py(), ids[at[best]], scores[best]))
        return pa.Table.from_arrays(_found(found), schema=_FOUND_ARROW)
    return compare


def _compare_all(ids: list[int], vectors: pa.Array, keep: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ``keep`` nearest vectors of each batch to a few given ones, without these themselves."""
        asked = {length: (here, _unit(vectors.take(pa.array(here)))) for length, here in _by_length(vectors)}
        for batch in batches:
            found, points = [], batch["point"].to_numpy()
            for length, here in _by_length(batch["vector"]):
                rows, queries = asked.get(length, ((), None))
                if len(rows):
                    scores = queries @ _unit(batch["vector"].take(pa.array(here))).T
                    for row, own in zip(rows, scores):
                        own[points[here] == ids[row]] = -2
                        best = _nearest(own, points[here], keep)
                        best = best[own[best] > -2]
                        found.append((ids[row], points[here[best]], own[best]))
            yield pa.RecordBatch.from_arrays(_found(found), schema=_FOUND_ARROW)
    return compare


def probes_needed(points: DataFrame, sought: DataFrame, rows: int, k: int) -> int:
    """How many buckets of each table a query must look into to find ``FOUND`` of its ``k`` nearest.

    Measured on up to ``SAMPLE`` queries, which are compared with all vectors.
    """
    sample = (points.join(sought, "point", "left_semi").orderBy(F.xxhash64("point"), "point").limit(SAMPLE)
              .select("point", "vector").toArrow())
    if not len(sample):
        return 1
    ids, vectors = sample["point"].to_pylist(), sample["vector"].combine_chunks()
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "point"))
    near = (points.select("point", "vector").mapInArrow(_compare_all(ids, vectors, k), _FOUND)
            .withColumn("n", rank).where(F.col("n") <= k).join(points, "point").select("query", "vector").toArrow())
    if not len(near):
        return 1
    place = {p: i for i, p in enumerate(ids)}
    owner, others = np.array([place[q] for q in near["query"].to_pylist()]), near["vector"].combine_chunks()
    probes = 16
    while True:
        ranks, complete = [], True
        for length, here in _by_length(others):
            axes = _axes(length, rows)
            total = int(np.prod(axes, dtype=np.int64))
            complete &= probes >= total
            asked, mine = np.unique(owner[here], return_inverse=True)
            x, y = _unit(vectors.take(pa.array(asked))), _unit(others.take(pa.array(here)))
            best = np.full(len(here), probes)
            for table in range(TABLES):
                lists = np.concatenate([_buckets(x[i:i + 16], table, axes, min(probes, total))
                                        for i in range(0, len(x), 16)])
                same = lists[mine] == _buckets(y, table, axes, 1)
                best = np.minimum(best, np.where(same.any(axis=1), same.argmax(axis=1), probes))
            ranks.append(best)
        needed = int(np.quantile(np.concatenate(ranks), FOUND, method="higher")) + 1
        if needed <= probes or complete:
            return min(needed, probes)
        probes *= 4


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: up to ``k`` nearest vectors for each query.

    ``queries`` selects the query rows of ``vectors``; all other rows are their candidates.
    Scores are cosines in double precision; ties go to the smaller id.  Vectors without a
    direction (see ``usable``) and rows without id take no part; of rows with equal id and
    vector one counts.  Equal vectors are hashed and compared once: only their ``k + 1``
    smallest ids can be among the nearest.  A query whose buckets hold too few vectors looks
    into more of them, in the end into all, so no list is shorter than it must be.
    """
    rows = (vectors.where(F.col(id_column).isNotNull() & usable(vector_column))
            .select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"),
                    queries.alias("asks")).dropDuplicates(["id", "vector"]))
    order = Window.partitionBy("vector").orderBy("id")
    points = store(rows.select("id", "vector", F.row_number().over(order).alias("n")).where(F.col("n") <= k + 1)
                   .groupBy("vector").agg(F.min("id").alias("point"), F.collect_list("id").alias("ids")), "neighbours")
    asked = store(rows.where("asks").select("id", "vector").join(points, "vector").select("id", "point"), "neighbours")
    size = points.count()
    placed = _PLACED.format(points.schema["vector"].dataType.simpleString())

    def meet(sought: DataFrame, probes: int, tables: int = TABLES, hashed: bool = True) -> DataFrame:
        held = points.select("point", "vector").mapInArrow(_place(size, tables, 1, hashed), placed)
        asking = (points.join(sought, "point", "left_semi").select("point", "vector")
                  .mapInArrow(_place(size, tables, probes, hashed), placed))
        full = store(held.groupBy("shelf").count().where(F.col("count") > 2 * GROUP_ROWS)
                     .select("shelf", F.ceil(F.col("count") / GROUP_ROWS).alias("slices")), "neighbours")
        slices = F.coalesce("slices", F.lit(1))
        held = (held.join(full.toDF("shelf", "slices"), "shelf", "left")
                .select("point", "vector", "shelf", "buckets", F.pmod(F.xxhash64("point"), slices).alias("slice")))
        asking = (asking.join(full.toDF("shelf", "slices"), "shelf", "left").select(
            "point", "vector", "shelf", "buckets", F.explode(F.sequence(F.lit(0).cast("bigint"), slices - 1)).alias("slice")))
        return (asking.groupBy("shelf", "slice").cogroup(held.groupBy("shelf", "slice"))
                .applyInArrow(_compare(k + 1), _FOUND)
                .groupBy("query", "point").agg(F.max("score").alias("score")))
    sought = asked.select("point").distinct()
    probes = probes_needed(points, sought, size, k)
    near = store(meet(sought, probes), "neighbours")
    while True:
        full = near.groupBy("query").count().where(F.col("count") > k).select(F.col("query").alias("point"))
        short = store(sought.join(full, "point", "left_anti"), "neighbours")
        if short.isEmpty():
            break
        probes *= 16
        last = probes * BUCKET_ROWS >= size
        more = meet(short, 1, 1, hashed=False) if last else meet(short, probes)
        near = store(near.join(short, near["query"] == short["point"], "left_anti").unionByName(more), "neighbours")
        if last:
            break
    best = near.withColumn("n", F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "point"))).where(F.col("n") <= k + 1)
    answers = (best.join(points.select("point", "ids"), "point")
               .select("query", "score", F.explode("ids").alias("vec_id"))
               .withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")))
               .where(F.col("n") <= k + 1))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (asked.select(F.col("id").alias("query_id"), F.col("point").alias("query")).join(answers, "query")
            .where("vec_id != query_id").select("query_id", rank.alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= k))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read_parquet(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)
