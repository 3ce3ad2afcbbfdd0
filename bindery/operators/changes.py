"""The difference between two states of the cart tables, as rows that another copy can apply."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import MONEY


def _compare(old: DataFrame, new: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows of ``keys`` that only one side has, or both with another ``value``; NULL equals NULL."""
    sides = [side.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.col(value).alias(f"old_{value}" if name == "o"
                         else f"new_{value}"), F.lit(True).alias(name)) for name, side in (("o", old), ("n", new))]
    same = reduce(Column.__and__, [F.col(f"o_{k}").eqNullSafe(F.col(f"n_{k}")) for k in keys])
    change = (F.when(F.col("o").isNull(), "insert").when(F.col("n").isNull(), "delete")
              .when(~F.col(f"old_{value}").eqNullSafe(F.col(f"new_{value}")), "update"))
    return (sides[0].join(sides[1], same, "full")
            .select(*[F.coalesce(f"n_{k}", f"o_{k}").alias(k) for k in keys], change.alias("change"),
                    f"old_{value}", f"new_{value}").where("change is not null"))


def cart_table_changes(old_heads: DataFrame, old_lines: DataFrame, heads: DataFrame, lines: DataFrame) -> DataFrame:
    """Inserted, updated and deleted carts and lines.

    Heads have ``user_id, cart_id, total_amount`` and lines ``user_id, book_id, quantity``, with
    one row for each user, or user and book.  A line deleted and added again with its old quantity
    is no change.
    """
    carts = _compare(old_heads, heads, ["user_id"], "total_amount")
    items = _compare(old_lines, lines, ["user_id", "book_id"], "quantity")
    nothing = F.lit(None)
    rows = carts.select(
        F.lit("carts").alias("table_name"), "user_id", nothing.cast("bigint").alias("book_id"), "change",
        nothing.cast("bigint").alias("old_quantity"), nothing.cast("bigint").alias("new_quantity"),
        F.col("old_total_amount").cast(MONEY).alias("old_total"), F.col("new_total_amount").cast(MONEY).alias("new_total")
    ).unionByName(items.select(
        F.lit("cart_items").alias("table_name"), "user_id", "book_id", "change", "old_quantity", "new_quantity",
        nothing.cast(MONEY).alias("old_total"), nothing.cast(MONEY).alias("new_total")))
    # No cart is ever dropped, so the new ones know the id of every user's cart.
    return (rows.join(heads.select("user_id", "cart_id"), "user_id")
            .select("table_name", "user_id", "book_id", "cart_id", "change", "old_quantity", "new_quantity",
                    "old_total", "new_total"))


def apply_changes(heads: DataFrame, lines: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bring an old state's carts and lines up to date with the rows of ``cart_table_changes``."""
    carts = changes.where("table_name = 'carts'")
    items = changes.where("table_name = 'cart_items'")
    kept = heads.join(carts, "user_id", "left_anti").select("user_id", "cart_id", "total_amount")
    new = carts.where("change != 'delete'").select("user_id", "cart_id", F.col("new_total").alias("total_amount"))
    touched = items.select(F.col("user_id").alias("_user"), F.col("book_id").alias("_book"))
    same = (F.col("user_id") == F.col("_user")) & F.col("book_id").eqNullSafe(F.col("_book"))
    left = lines.join(touched, same, "left_anti").select("user_id", "book_id", "quantity")
    put = items.where("change != 'delete'").select("user_id", "book_id", F.col("new_quantity").alias("quantity"))
    return kept.unionByName(new), left.unionByName(put)
