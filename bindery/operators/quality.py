"""Checks of the keys the cart jobs rely on, over the four shop tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import email_key


def _problem(rows: DataFrame, table: str, id_col: str, problem: str) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"),
                       F.lit(problem).alias("problem"))


def key_problems(books: DataFrame, users: DataFrame, carts: DataFrame,
                 cart_items: DataFrame) -> DataFrame:
    """One row per broken key: second carts, repeated lines, lines without cart or book,
    carts without user, and accounts sharing an email apart from case.

    Every check is an aggregation or a left join on the key it tests.
    """
    first_cart = carts.groupBy("user_id").agg(F.min("cart_id").alias("_first"))
    second_carts = (carts.where(F.col("user_id").isNotNull()).join(first_cart, "user_id")
                    .where(F.col("cart_id") > F.col("_first")))
    first_line = cart_items.groupBy("cart_id", "book_id").agg(F.min("cart_item_id").alias("_first"))
    cond = (cart_items["cart_id"].eqNullSafe(first_line["cart_id"])
            & cart_items["book_id"].eqNullSafe(first_line["book_id"]))
    repeated = (cart_items.join(first_line, cond)
                .where(F.col("cart_item_id") > F.col("_first"))
                .select(cart_items["cart_item_id"]))
    no_cart = cart_items.join(carts.select("cart_id").distinct(), "cart_id", "left_anti")
    no_book = cart_items.join(books.select("book_id"), "book_id", "left_anti")
    no_user = carts.join(users.select("user_id"), "user_id", "left_anti")
    keyed = users.where(F.col("email").isNotNull()).withColumn("_k", email_key(F.col("email")))
    first_user = keyed.groupBy("_k").agg(F.min("user_id").alias("_first"))
    shared = keyed.join(first_user, "_k").where(F.col("user_id") > F.col("_first"))
    parts = [
        _problem(second_carts, "carts", "cart_id", "second_cart"),
        _problem(repeated, "cart_items", "cart_item_id", "duplicate_line"),
        _problem(no_cart, "cart_items", "cart_item_id", "line_without_cart"),
        _problem(no_book, "cart_items", "cart_item_id", "line_without_book"),
        _problem(no_user, "carts", "cart_id", "cart_without_user"),
        _problem(shared, "users", "user_id", "shared_email"),
    ]
    return reduce(DataFrame.unionByName, parts)
