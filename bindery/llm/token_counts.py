"""Token counts of whole texts, remembered by content digest.

Counting tokens costs far more than hashing, and a corpus repeats itself between runs
(and within one), so counts are kept in a cache: a Parquet table of
``(content_digest, n_tokens)`` for each version of a tokenizer.  A run joins the digests
of its texts to the cache, encodes each distinct text that is missing once, appends those
counts, and answers from the cache.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_folder
from .common import content_key, read_parquet, slices

_CACHE = "content_digest binary, n_tokens bigint"
#: Distinct pieces of text whose token counts a Python worker remembers.
PIECES_KEPT = 1 << 19
# A piece is a run of non-blanks with the one blank before it.  Where blanks stand alone,
# a byte-level tokenizer always starts a token at that blank, so counts of pieces add up.
_PIECE = re.compile(r"\s?\S+|\s")
_BLANKS_TOGETHER = re.compile(r"\s\s|[\x1c-\x1f]")


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does, without special tokens added."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(self.tokenizer.to_str())
        split = spec["pre_tokenizer"] or {}
        self.adds_up = (spec["normalizer"] is None and split.get("type") == "ByteLevel"
                        and split["use_regex"] and not split["add_prefix_space"])
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.counts: dict[str, int] = {}

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        pieces = [_PIECE.findall(t) if self.adds_up and not _BLANKS_TOGETHER.search(t)
                  and not any(s in t for s in self.specials) else None for t in texts]
        new = list(set().union(*[p for p in pieces if p]).difference(self.counts))
        self.counts.update(zip(new, self._encode(new)))
        known = self.counts.__getitem__
        whole = iter(self._encode([t for t, p in zip(texts, pieces) if p is None]))
        found = [next(whole) if p is None else sum(map(known, p)) for p in pieces]
        for piece in new:
            if len(piece) > 64:
                del self.counts[piece]
        if len(self.counts) > PIECES_KEPT:
            self.counts.clear()
        return found


def _counting(path: str):
    @F.arrow_udf("bigint")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(path)
        for column in columns:
            yield pa.array([n for part in slices(column)
                            for n in counter.count([t or "" for t in part.to_pylist()])], pa.int64())
    return count


def tokenizer_version(path: str) -> str:
    """A name for a tokenizer file's exact content."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()[:32]


def count_tokens(docs: DataFrame, tokenizer: str, cache: str,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``id, n_bytes, n_tokens`` for every row of ``docs``.

    ``tokenizer`` is a file of the ``tokenizers`` library, present on every machine;
    ``cache`` is a folder in shared storage that holds the counts of earlier runs (it may
    not exist yet).  A NULL text counts as empty and has no tokens; repeated rows and ids
    each get their own result row; an empty table gives an empty result.  Texts are only
    normalised as far as this cannot change a count, so whole texts are digested as they are.
    """
    spark = docs.sparkSession
    cache = f"{cache.rstrip('/')}/tokenizer={tokenizer_version(tokenizer)}"
    # Appending nothing creates the table on the first run.
    spark.createDataFrame([], _CACHE).write.mode("append").parquet(cache)
    stored = spark.read.schema(_CACHE).parquet(cache)
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.col(id_column), text.alias("text"),
                        content_key(text_column).alias("content_digest"))
    missing = (keyed.select("content_digest", "text").join(stored, "content_digest", "left_anti")
               .dropDuplicates(["content_digest"]))
    (missing.select("content_digest", _counting(tokenizer)("text").alias("n_tokens"))
     .write.mode("append").parquet(cache))
    # Two runs at the same time may both have stored a text; either count is right.
    counts = (spark.read.schema(_CACHE).parquet(cache)
              .groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens")))
    return (keyed.select(id_column, F.octet_length("text").cast("bigint").alias("n_bytes"),
                         "content_digest")
            .join(counts, "content_digest", "left").select(id_column, "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, base: str, cache: str | None = None,
                          context: int = 1024) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's context length.

    Without ``cache`` the counts are kept in a new folder of this run only.
    """
    counts = count_tokens(read_parquet(spark, base, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                          cache or job_folder(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > context)
