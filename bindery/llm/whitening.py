"""Whitening of embeddings: their leading principal components, scaled to unit variance.

The components come from Chebyshev-filtered subspace iteration.  A block of directions is
multiplied again and again by the covariance, which is never built: every product is one
pass over the centred vectors, added up task by task.  A Chebyshev polynomial combines the
products so that they damp the unwanted end of the spectrum, and a Rayleigh-Ritz step turns
the block into estimates of components.  It ends when the estimates are certified by their
residuals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_parquet, store

COMPONENTS = 16
#: Vectors are rounded down to steps of 1/64, so that their sums and counts are exact.
STEPS = 64
#: Bytes of vectors that a task holds as one matrix.
BLOCK_BYTES = 1 << 22
#: Beyond so many blocks, the sums of the tasks are added up by other tasks first.
SUMMED_HERE = 2048
#: A component is certified if the covariance turns it by no more than this share.
CERTIFIED = 2e-14
MOST_ROUNDS = 500


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], width: int, count: int,
                         degree: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, and their unit eigenvectors as columns.

    ``product`` multiplies the covariance by a matrix.  The block holds three directions for
    each wanted one, so that the filter has a gap to work with.
    """
    random = np.random.default_rng(0)
    block = np.linalg.qr(random.standard_normal((width, min(width, 3 * count))))[0]
    lower = _least_eigenvalue(product, random.standard_normal(width)) if block.shape[1] < width else 0.0
    last = np.inf
    for _ in range(MOST_ROUNDS):
        moved = product(block)
        inner = block.T @ moved
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, moved = block @ turn, moved @ turn
        wanted = slice(0, min(count, width))
        worst = np.linalg.norm((moved - block * values)[:, wanted], axis=0).max()
        # Rounding keeps the residual from falling further once it is close to its floor.
        if worst <= CERTIFIED * values[0] or worst < 100 * CERTIFIED * values[0] and worst > last / 2:
            return values[wanted], block[:, wanted]
        last = worst
        block = np.linalg.qr(_filter(product, block, moved, lower, values, degree))[0]
    raise ArithmeticError(f"components are not certified after {MOST_ROUNDS} rounds")


def _least_eigenvalue(product: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 8) -> float:
    """A value below nearly all of the spectrum, by a few Lanczos steps."""
    basis, rows = [start / np.linalg.norm(start)], []
    for _ in range(min(steps, len(start))):
        moved = product(basis[-1][:, None])[:, 0]
        known = np.array(basis)
        rows.append(known @ moved)
        rest = moved - known.T @ rows[-1]
        rest -= known.T @ (known @ rest)
        left = np.linalg.norm(rest)
        if left <= 1e-12 * np.linalg.norm(moved):
            break
        basis.append(rest / left)
    inner = np.zeros((len(rows), len(rows)))
    for i, row in enumerate(rows):
        inner[:len(row), i] = inner[i, :len(row)] = row
    return max(0.0, np.linalg.eigvalsh(inner)[0] - left)


def _filter(product, block, moved, lower: float, values: np.ndarray, degree: int) -> np.ndarray:
    """Apply the Chebyshev polynomial that is small from ``lower`` to the block's least value.

    ``moved`` is the block's first product, which is known already.
    """
    centre, half = (values[-1] + lower) / 2, max((values[-1] - lower) / 2, 1e-9 * values[0])
    first = scale = half / max(values[0] - centre, half)
    before, now = block, (moved - centre * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (product(now) - centre * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


@dataclass
class Whitening:
    """A fitted whitening: ``n`` vectors with sums ``sums``, and the components as columns."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float
    identity_error: float


def usable(vector: str) -> F.Column:
    """Whether a vector has entries, and none that is NULL, infinite or not a number."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def _on_grid(vectors: pa.Array) -> pa.Array:
    entries = np.floor(STEPS * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return pa.array([x.tobytes() for x in np.split(entries, np.cumsum(vectors.value_lengths())[:-1])]
                    if len(vectors) else [], pa.binary())


def _blocks(width: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[bytes] = []
        for batch in batches:
            rows += batch.column(0).to_pylist()
            while len(rows) * width * 8 >= BLOCK_BYTES:
                some = max(1, BLOCK_BYTES // (width * 8))
                yield pa.RecordBatch.from_pydict({"rows": pa.array([b"".join(rows[:some])], pa.binary())})
                del rows[:some]
        if rows:
            yield pa.RecordBatch.from_pydict({"rows": pa.array([b"".join(rows)], pa.binary())})
    return pack


def _total(blocks: DataFrame, many: bool, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks; 0 without any."""
    def add(of: Callable[[bytes], np.ndarray]):
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = None
            for batch in batches:
                for packed in batch.column(0):
                    one = of(packed.as_py())
                    found = one if found is None else found + one
            if found is not None:
                yield pa.RecordBatch.from_pydict({"part": pa.array([found.tobytes()], pa.binary())})
        return add_up
    sums = blocks.mapInArrow(add(lambda x: part(np.frombuffer(x).reshape(-1, width))), "part binary")
    if many:
        sums = sums.repartition(64).mapInArrow(add(np.frombuffer), "part binary")
    return sum((np.frombuffer(row[0]) for row in sums.collect()), np.zeros(()))


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit the leading components of the distinct vectors, each rounded down to its step.

    Vectors that are not ``usable``, or not as long as most, are ignored.  Components without
    any variance are left out.  Returns None if no vector is left.
    """
    fit = vectors.where(usable(vector))
    width = fit.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return None
    width = width["width"]
    packed = fit.where(F.size(vector) == width).select(F.arrow_udf(_on_grid, "binary")(vector).alias("x")).distinct()
    blocks = store(packed.mapInArrow(_blocks(width), "rows binary"), "whitening").persist()
    many = blocks.count() > SUMMED_HERE
    counted = _total(blocks, many, width, lambda x: np.array([len(x), *x.sum(0)]))
    n, sums = int(counted[0]), counted[1:]

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def product(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            rows = centred(x)
            return rows.T @ (rows @ directions)
        return _total(blocks, many, width, part).reshape(directions.shape) / n
    total = float(_total(blocks, many, width, lambda x: np.square(centred(x)).sum(keepdims=True))[0]) / n
    if total == 0:
        values, directions = np.empty(0), np.empty((width, 0))
    else:
        values, directions = leading_eigenvectors(product, width, components)
        held = values > 1e-12 * values[0]
        values, directions = values[held], directions[:, held]
        # Either sign is right; this one does not depend on the order of the sums.
        directions = directions * np.sign(directions[np.abs(directions).argmax(0), np.arange(len(values))])

    def inner(x: np.ndarray) -> np.ndarray:
        whitened = centred(x) @ (directions / np.sqrt(values))
        return whitened.T @ whitened
    error = 0.0
    if len(values):
        error = float(np.abs(_total(blocks, many, width, inner).reshape(len(values), -1) / n - np.eye(len(values))).max())
    blocks.unpersist()
    return Whitening(n, sums, values, directions, total, error)


def whiten(vectors: DataFrame, fitted: Whitening, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Project every vector on the fitted components: ``id, deviation, whitened``.

    ``whitened`` has one number for each component.  ``deviation`` is the sum over all entries
    of ``(n * x - sum) ** 2`` in steps, exactly, or NULL if it does not fit into a long.
    Vectors that the fit ignores are left out; repeated rows and NULL ids stay.
    """
    n, sums, scaled = fitted.n, fitted.sums, fitted.directions / np.sqrt(fitted.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            apart = n * np.floor(STEPS * entries).reshape(-1, len(sums)) - sums
            fits = np.square(apart).sum(1) < 2.0 ** 62
            exact = np.square(np.where(fits[:, None], apart, 0).astype(np.int64)).sum(1)
            whitened = (apart / n) @ scaled
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(exact, mask=~fits),
                pa.ListArray.from_arrays(np.arange(0, whitened.size + 1, whitened.shape[1] or 1, np.int32)
                                         if whitened.size else np.zeros(len(batch) + 1, np.int32), whitened.ravel())],
                [id_column, "deviation", "whitened"])
    kind = vectors.schema[id_column].dataType.simpleString()
    return (vectors.where(usable(vector) & (F.size(vector) == len(sums))).select(id_column, vector)
            .mapInArrow(project, f"`{id_column}` {kind}, deviation bigint, whitened array<double>"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding on the 16 leading components, one row for each component."""
    vectors = read_parquet(spark, base, "embeddings")
    fitted = fit_whitening(vectors)
    if fitted is None:
        fitted = Whitening(0, np.zeros(1), np.empty(0), np.empty((1, 0)), 0.0, 0.0)
    shares = F.lit([float(v / fitted.total_variance) for v in fitted.variances] or [0.0])
    return (whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("bigint").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(fitted.identity_error).alias("identity_error")))
