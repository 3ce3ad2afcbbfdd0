"""Cleans a corpus of documents and encodes it for training.

Each stage takes the session, the documents that the stage before it kept, and the folder
of tables, and returns the documents that it keeps, with the columns of ``documents``.  The
last stage returns token ids.  Stages are joined by Parquet tables in shared storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bindery.llm import bpe, contamination, near_duplicates, repeats, toxicity
from bindery.llm.common import content_key, read_parquet, store


def _keyed(docs: DataFrame) -> DataFrame:
    """Whole rows as ``doc`` beside the key of their text, so that no column can clash."""
    return docs.select(content_key().alias("content_key"), F.struct("*").alias("doc"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that are more likely toxic than not.

    A NULL text counts as empty, repeated rows are judged alike, and without labels all stay.
    """
    labels = read_parquet(spark, base, "labels").where(~toxicity.held_out())
    model = toxicity.train_toxicity(docs, labels)
    return docs.where(toxicity.toxicity_score(model) <= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Texts without words are like no other, so those rows stay, NULL ones too.
    """
    return near_duplicates.keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages that occur more than once; documents without any stay as they are.

    ``n_chars`` follows the new text.  A text of nothing but repeated passages becomes empty, and a
    NULL text stays NULL.
    """
    rows = _keyed(docs).join(repeats.repeated_spans(docs), "content_key", "left")
    cut = F.col("spans").isNotNull()
    rows = rows.withColumn("kept", F.when(cut, repeats.without_spans("doc.text", "spans")["kept"]))
    changed = {"text": F.when(cut, F.col("kept")).otherwise(F.col("doc.text")),
               "n_chars": F.when(cut, F.length("kept")).otherwise(F.col("doc.n_chars")).cast("bigint")}
    return rows.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; NULL and empty texts hold none."""
    found = contamination.find_passages(docs, read_parquet(spark, base, "benchmark"))
    return _keyed(docs).join(found.select("content_key"), "content_key", "left_anti").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to; a NULL text has none."""
    return bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("contamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_parquet(spark, base, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, base), f"corpus_{name}")
    return docs
