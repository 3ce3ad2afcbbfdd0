"""Repairing stored carts so that their keys can be enforced."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Repair:
    """The repaired tables and what was set aside; lazy DataFrames."""

    carts: DataFrame       # cart_id, user_id, total_amount: one cart per known user
    lines: DataFrame       # cart_item_id, cart_id, user_id, book_id, quantity, merged_lines
    lines_aside: DataFrame  # the stored line, and reason
    carts_aside: DataFrame  # the stored cart, and reason


def repair_carts(books: DataFrame, users: DataFrame, carts: DataFrame, cart_items: DataFrame) -> Repair:
    """One cart per user, one line per book, and no line that points nowhere.

    A user's cart with the lowest id takes over the lines of the others; lines of one book
    are summed into the one with the lowest id, a missing quantity as 0.  Lines of unknown
    carts, books or users, carts of unknown users and emptied second carts are set aside.
    """
    known_users = users.select("user_id", F.lit(True).alias("_user"))
    first = carts.groupBy("user_id").agg(F.min("cart_id").alias("_kept_cart"))
    owned = (first.join(known_users, "user_id", "left")
             .select(F.col("user_id").alias("_owner"), "_kept_cart", "_user"))
    judged = carts.join(owned, F.col("user_id") == F.col("_owner"), "left")
    cart_reason = (F.when(F.col("_user").isNull(), F.lit("unknown_user"))
                    .when(F.col("cart_id") != F.col("_kept_cart"), F.lit("second_cart")))
    judged = judged.select(*carts.columns, "_user", "_kept_cart", cart_reason.alias("reason"))

    homes = judged.select("cart_id", "user_id", "_user", "_kept_cart", F.lit(True).alias("_cart"))
    shelf = books.select("book_id", F.lit(True).alias("_book"))
    line_reason = (F.when(F.col("_cart").isNull(), F.lit("unknown_cart"))
                    .when(F.col("_book").isNull(), F.lit("unknown_book"))
                    .when(F.col("_user").isNull(), F.lit("unknown_user")))
    lines = cart_items.join(homes, "cart_id", "left").join(shelf, "book_id", "left").withColumn("reason", line_reason)
    merged = (lines.where(F.col("reason").isNull())
              .groupBy(F.col("_kept_cart").alias("cart_id"), "user_id", "book_id")
              .agg(F.min("cart_item_id").alias("cart_item_id"),
                   F.sum(F.coalesce("quantity", F.lit(0))).alias("quantity"),
                   F.count(F.lit(1)).alias("merged_lines")))
    return Repair(
        carts=judged.where(F.col("reason").isNull()).select(*carts.columns),
        lines=merged.select("cart_item_id", "cart_id", "user_id", "book_id", "quantity", "merged_lines"),
        lines_aside=lines.where(F.col("reason").isNotNull()).select(*cart_items.columns, "reason"),
        carts_aside=judged.where(F.col("reason").isNotNull()).select(*carts.columns, "reason"))
