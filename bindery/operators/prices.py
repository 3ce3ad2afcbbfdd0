"""Price histories: periods without gaps or overlaps, from a list of price changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_DAY, time_block
from .ordered import running_sum, scan_last, scan_next


def price_history(books: DataFrame, changes: DataFrame, block_micros: int = 30 * MICROS_PER_DAY) -> DataFrame:
    """The periods of each catalog book's price, numbered from 1 in order of time.

    A book's changes are taken by ``effective_at``, then ``change_id``; the last of several at one
    moment holds.  ``conflict`` marks periods that begin with a change whose old price is not the
    price before it.  The first period has no start and the last no end.
    """
    order = F.struct("effective_at", "change_id")
    known = (changes.join(books.select("book_id"), "book_id", "left_semi").withColumn("_order", order)
             .withColumn("_block", time_block(F.col("effective_at"), block_micros)))
    known = scan_last(known, ["book_id"], "_order", "_block", {"_before": F.struct("new_price")}, inclusive=False)
    differs = F.col("_before").isNotNull() & ~F.col("old_price").eqNullSafe(F.col("_before.new_price"))
    starts = known.groupBy("book_id", F.col("effective_at").alias("valid_from"), "_block").agg(
        F.max_by("new_price", "change_id").alias("price"), F.max("change_id").alias("change_id"),
        F.bool_or(differs).alias("conflict"), F.min_by("old_price", "change_id").alias("_old_price"))
    later = scan_next(starts, ["book_id"], "valid_from", "_block", {"valid_to": F.col("valid_from")}, inclusive=False)
    later = running_sum(later, ["book_id"], "valid_from", "_block", F.lit(1), "_number")
    first = starts.groupBy("book_id").agg(F.min("valid_from").alias("valid_to"),
                                          F.min_by("_old_price", "valid_from").alias("_old_price"))
    none = F.lit(None)
    before = books.join(first, "book_id", "left").select(
        "book_id", F.lit(1).alias("period"), none.cast("timestamp").alias("valid_from"), "valid_to",
        F.when(F.col("valid_to").isNull(), F.col("price")).otherwise(F.col("_old_price")).alias("price"),
        none.cast("bigint").alias("change_id"), F.lit(False).alias("conflict"))
    return before.unionByName(later.select("book_id", (F.col("_number") + 1).cast("int").alias("period"), "valid_from",
                                           "valid_to", "price", "change_id", "conflict"))


def unlike_catalog(books: DataFrame, history: DataFrame, moment: dt.datetime) -> DataFrame:
    """Books whose catalog price is not the one that held just before ``moment``."""
    at = F.lit(moment)
    held = history.where((F.col("valid_from").isNull() | (F.col("valid_from") < at))
                         & (F.col("valid_to").isNull() | (F.col("valid_to") >= at)))
    return (books.select("book_id", F.col("price").alias("catalog_price"))
            .join(held.select("book_id", "price"), "book_id")
            .where(~F.col("catalog_price").eqNullSafe(F.col("price"))))
