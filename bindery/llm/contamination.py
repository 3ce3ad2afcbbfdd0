"""Benchmark passages in a corpus, found by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words.  A text can only contain a
window if it contains the window's rarest word, so that word alone is joined to the words
of the texts (the *prefix* of a containment join has one token).  Position and length then
rule out windows that would stick out of the text, and the words around each remaining
match are compared one by one.  Only built-in expressions are used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import content_key, read_parquet, store

#: Benchmarks with at most this many windows are sent whole to every task (about 200 bytes
#: each); beyond it, the words of the texts are shuffled to the windows instead.
WINDOWS_SENT = 200_000

# A word is a run of ASCII letters and digits and of everything beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    return F.coalesce(F.regexp_extract_all(F.col(text), F.lit(_WORD), 0), F.array().cast("array<string>"))


def _plain(word: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(word, ascii_uppercase, ascii_lowercase)


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows of the items: ``item_id, words``; a shorter item is one window."""
    words = F.transform(_words("text"), _plain)
    return (items.select("item_id", words.alias("all")).where(F.size("all") > 0)
            .select("item_id", "all", F.explode(F.sequence(
                F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))).alias("from"))
            .select("item_id", F.slice("all", F.col("from"), window).alias("words")).distinct())


def _word_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """One row per word: its place in the text, and ``token``, its form for joining."""
    return (docs.select(*columns, "words", F.posexplode("words").alias("at", "word"))
            .withColumn("token", F.lower("word")).drop("word"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Find every occurrence of a window of ``items`` in ``docs``.

    ``docs`` has ``text`` and ``items`` has ``item_id, text``.  Returns one row per distinct
    text with a match: ``content_key``, ``spans`` (the matched places as structs of
    ``begin`` and ``end`` in words, sorted) and ``item_ids`` (as sorted strings).
    """
    windows = store(item_windows(items, window), "contamination")
    small = windows.count() <= WINDOWS_SENT
    sent = F.broadcast if small else (lambda df: df)
    texts = docs.select("text", _words("text").alias("words"))
    # How often the corpus uses each benchmark word decides which word of a window is rarest.
    tokens = windows.select("item_id", "words", F.posexplode("words").alias("offset", "word")
                            ).withColumn("token", F.lower("word"))
    used = (_word_rows(texts).select("token")
            .join(sent(tokens.select("token").distinct()), "token", "left_semi")
            .groupBy("token").count())
    rarest = store(tokens.join(used, "token")
              .groupBy("item_id", "words").agg(
                  F.min(F.struct("count", "token", "offset")).alias("rare"), F.count(F.lit(1)).alias("present"))
              # A window with a word that no text uses cannot occur.
              .where(F.col("present") == F.size("words"))
              .select("item_id", F.col("words").alias("sought"), "rare.token", "rare.offset"), "contamination")
    rows = _word_rows(texts.select(content_key().alias("content_key"), "words"), "content_key")
    if small:
        rows = rows.join(F.broadcast(rarest.select("token").distinct()), "token", "left_semi")
    near = rows.select("content_key", "token", "at", F.slice(
        "words", F.greatest(F.col("at") - window + 2, F.lit(1)), 2 * window - 1).alias("near"))
    begin = F.col("at") - F.col("offset")
    inside = F.least(F.col("at"), F.lit(window - 1)) - F.col("offset")
    length = F.size("sought")
    found = near.join(sent(rarest), "token").where(
        (begin >= 0) & (inside + length <= F.size("near"))
        & (F.transform(F.slice("near", F.greatest(inside, F.lit(0)) + 1, length), _plain) == F.col("sought")))
    return (found.groupBy("content_key").agg(
        F.sort_array(F.collect_set(F.struct(begin.alias("begin"), (begin + length).alias("end")))).alias("spans"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))


def covered_words(spans: Column) -> Column:
    """How many words sorted, possibly overlapping spans cover."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(spans, start, lambda seen, s: F.struct(
        (seen["n"] + F.greatest(s["end"] - F.greatest(s["begin"], seen["upto"]), F.lit(0))).alias("n"),
        F.greatest(seen["upto"], s["end"]).alias("upto")), lambda seen: seen["n"])


def measure_contamination(docs: DataFrame, items: DataFrame, window: int = 10,
                          id_column: str = "doc_id") -> DataFrame:
    """Return ``id, n_words, n_hit, item_ids`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a run of ``window`` consecutive
    words of an item (of the whole item, if it is shorter).  Words are compared with A to Z
    in lower case.  A NULL or wordless text has no words and no hits; items without words
    match nothing; repeated items count once; without items nothing is hit.
    """
    found = find_passages(docs.select("text"), items.select("item_id", "text"), window)
    return (docs.select(F.col(id_column), F.size(_words("text")).cast("bigint").alias("n_words"),
                        content_key().alias("content_key"))
            .join(found, "content_key", "left")
            .select(id_column, "n_words",
                    F.coalesce(covered_words(F.col("spans")), F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    found = measure_contamination(read_parquet(spark, base, "documents"), read_parquet(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
