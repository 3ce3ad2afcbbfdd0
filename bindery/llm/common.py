"""Helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_folder

#: Rows of text that a Python task holds as split words at one time.
ROWS_AT_ONCE = 500

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_parquet(spark: SparkSession, base: str, table: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared storage and read it back.

    Later steps then neither compute it again nor depend on the executors that made it.  The
    shuffle files of the write are deleted when it ends; otherwise they would fill the disks
    until the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    folder = job_folder(spark, job)
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_UP)
        else:
            spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(folder)


def content_key(text: str = "text") -> Column:
    """A 32-byte digest of a text; NULL counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def slices(column: pa.Array, size: int = ROWS_AT_ONCE):
    """Cut an Arrow column into consecutive pieces of at most ``size`` rows."""
    for start in range(0, len(column), size):
        yield column.slice(start, size)


class WordHashes(dict):
    """64-bit hashes of words (as bytes), remembered up to a bounded number of words."""

    def __init__(self, limit: int = 1 << 18):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


#: Python workers outlive a task, so all operators share one memory of words.
word_hashes = WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pack(numbers: np.ndarray, rising: bool = True) -> bytes:
    """Integers as planes of bytes, whose upper planes compress away; steps if they rise."""
    if rising:
        numbers = np.diff(numbers, prepend=numbers.dtype.type(0))
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpack(packed: bytes, kind: type, rising: bool = True) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    numbers = np.ascontiguousarray(planes.T).view(kind).ravel()
    return np.cumsum(numbers, dtype=kind) if rising else numbers


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    # Horner's rule by doubling: hash runs of 1, 2, 4, ... words and join them.
    base = 0x9E3779B97F4A7C15
    have, size, out, done = mix(words), 1, None, 0
    while True:
        if length & size:
            part = have[done:done + n]
            out = part.copy() if out is None else out * np.uint64(pow(base, size, 1 << 64)) + part
            done += size
        if 2 * size > length:
            return mix(out)
        have = have[:-size] * np.uint64(pow(base, size, 1 << 64)) + have[size:]
        size *= 2
