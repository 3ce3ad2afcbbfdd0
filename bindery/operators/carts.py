"""Stored carts as the cart and checkout pages show them, and audits of the cart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import zero, line_value, money_text, price_or_zero
from ..schemas import MONEY, MONEY_SUM
from .catalog import genre_label

# Share of the count by which an approximate quantile's rank may miss (1 / accuracy).
QUANTILE_ACCURACY = 10_000
CART_VALUE_PROBABILITIES = [0.5, 0.9, 0.99]
TOP_CARTED = 20


def cart_lines(cart_items: DataFrame, books: DataFrame) -> DataFrame:
    """Stored cart lines joined to the current catalog row of their book.

    Lines whose book is NULL or gone are hidden.  Lines of unknown carts, repeated
    (cart, book) lines and zero quantities are kept as stored.
    """
    catalog = books.select("book_id", "title", "price")
    return (cart_items.join(catalog, "book_id")
            .select("cart_item_id", "cart_id", F.col("book_id").alias("id"), "title", "price",
                    F.col("quantity").alias("qty")))


def line_subtotals(lines: DataFrame) -> DataFrame:
    """Unit price (NULL as 0.00) and exact price times quantity of each visible line."""
    return lines.select(
        "cart_item_id", "cart_id", F.col("id").alias("book_id"),
        price_or_zero(F.col("price")).alias("unit_price"), "qty",
        line_value(F.col("price"), F.col("qty")).alias("subtotal"))


def _visible_value_by_cart(subtotals: DataFrame) -> DataFrame:
    return subtotals.groupBy("cart_id").agg(
        F.sum("subtotal").cast(MONEY_SUM).alias("computed_total"),
        F.count(F.lit(1)).alias("visible_lines"))


def cart_totals(carts: DataFrame, subtotals: DataFrame) -> DataFrame:
    """Each cart's stored total (NULL read as 0.00, as shown) beside its lines' value."""
    values = _visible_value_by_cart(subtotals)
    return (carts.join(values, "cart_id", "left")
            .select("cart_id", "user_id",
                    F.coalesce(F.col("total_amount"), zero()).cast(MONEY).alias("stored_total"),
                    F.coalesce(F.col("computed_total"), zero()).cast(MONEY_SUM).alias("computed_total")))


def checkout_ready(carts: DataFrame, subtotals: DataFrame) -> DataFrame:
    """Carts holding at least one visible line, with both totals.

    A cart whose lines all point at missing books is not ready; a zero-quantity line
    still counts.
    """
    values = _visible_value_by_cart(subtotals)
    return (carts.join(values, "cart_id")
            .select("cart_id", "user_id",
                    F.coalesce(F.col("total_amount"), zero()).cast(MONEY).alias("stored_total"),
                    F.col("computed_total").cast(MONEY_SUM).alias("computed_total")))


def cart_summary(carts: DataFrame, lines: DataFrame) -> DataFrame:
    """The nested cart of the cart and checkout pages, for every cart at once.

    ``items`` lists the visible lines by ``cart_item_id`` (an empty array when there are
    none); ``total`` is the stored total with NULL as 0.00.
    """
    item = F.struct(F.col("cart_item_id"), F.col("id").alias("book_id"), F.col("title"),
                    F.col("price"), F.col("qty"))
    items = lines.groupBy("cart_id").agg(F.sort_array(F.collect_list(item)).alias("items"))
    total = F.coalesce(F.col("total_amount"), zero()).cast(MONEY)
    return (carts.join(items, "cart_id", "left")
            .withColumn("items", F.coalesce(F.col("items"), F.array().cast(items.schema["items"].dataType)))
            .select("cart_id", "user_id", "items",
                    F.size("items").cast("int").alias("item_count"),
                    total.alias("total"), money_text(total).alias("total_text")))


def stored_total_drift(totals: DataFrame) -> DataFrame:
    """Carts whose shown total differs from the value of their visible lines."""
    return (totals.where(F.col("stored_total") != F.col("computed_total"))
            .withColumn("difference",
                        (F.col("stored_total") - F.col("computed_total")).cast(MONEY_SUM)))


def orphan_cart_lines(cart_items: DataFrame, books: DataFrame, carts: DataFrame) -> DataFrame:
    """Stored lines whose book or cart does not exist (or is NULL)."""
    known_books = books.select("book_id", F.lit(True).alias("_book"))
    known_carts = carts.select("cart_id", F.lit(True).alias("_cart")).dropDuplicates(["cart_id"])
    flagged = (cart_items.join(known_books, "book_id", "left")
               .join(known_carts, "cart_id", "left"))
    no_book, no_cart = F.col("_book").isNull(), F.col("_cart").isNull()
    return (flagged.where(no_book | no_cart)
            .select("cart_item_id", "cart_id", "book_id", "quantity",
                    F.when(no_book & no_cart, "both").when(no_book, "book")
                     .otherwise("cart").alias("missing")))


def top_carted_books(lines: DataFrame, n: int = TOP_CARTED) -> DataFrame:
    """The ``n`` books with the most units in stored carts (visible lines only).

    Ties are broken by the lower book id.  ``carts`` counts distinct carts holding it.
    """
    per_book = lines.groupBy(F.col("id").alias("book_id")).agg(
        F.sum("qty").alias("units"), F.count_distinct("cart_id").alias("carts"),
        F.first("title").alias("title"))
    top = per_book.orderBy(F.desc("units"), F.asc("book_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("units"), F.asc("book_id")))
    return top.select(rank.cast("int").alias("rank"), "book_id", "title", "units", "carts")


def cart_genre_mix(cart_items: DataFrame, books: DataFrame) -> DataFrame:
    """Lines, units and value of stored carts per shelf label, at current prices."""
    visible = cart_items.join(books.select("book_id", "price", "genre"), "book_id")
    return visible.groupBy(genre_label(F.col("genre")).alias("label")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum(line_value(F.col("price"), F.col("quantity"))).cast(MONEY_SUM).alias("value"))


def cart_value_quantiles(ready: DataFrame,
                         probabilities: list[float] = CART_VALUE_PROBABILITIES,
                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of the value of carts ready for checkout.

    Each value is one taken by some cart, whose rank is within ``1 / accuracy`` of the
    count from the requested rank.  ``n`` is the exact number of carts.
    """
    summary = ready.agg(
        F.percentile_approx("computed_total", probabilities, accuracy).alias("values"),
        F.count(F.lit(1)).alias("n"))
    # One row per probability even with no carts (value NULL, n 0).
    asked = F.array(*[F.lit(float(p)) for p in probabilities])
    return (summary.select(F.posexplode(asked).alias("i", "p"), "values", "n")
            .select(F.col("p").cast("double").alias("p"),
                    F.element_at("values", (F.col("i") + 1).cast("int")).cast(MONEY_SUM).alias("value"),
                    "n"))
