"""Stored-cart jobs: the cart and checkout pages for every cart, and table audits."""

from pyspark.sql import DataFrame, SparkSession

from ..operators import carts
from ..sources.tables import read_table


def _lines(spark, base):
    return carts.cart_lines(read_table(spark, base, "cart_items"), read_table(spark, base, "books"))


def cart_lines(spark: SparkSession, base: str) -> DataFrame:
    """Visible stored cart lines with their catalog title and price."""
    return _lines(spark, base)


def line_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Unit price and exact subtotal of each visible line."""
    return carts.line_subtotals(_lines(spark, base))


def cart_totals(spark: SparkSession, base: str) -> DataFrame:
    """Shown and computed total of every stored cart."""
    return carts.cart_totals(read_table(spark, base, "carts"),
                             carts.line_subtotals(_lines(spark, base)))


def checkout_ready(spark: SparkSession, base: str) -> DataFrame:
    """Stored carts that may proceed to checkout."""
    return carts.checkout_ready(read_table(spark, base, "carts"),
                                carts.line_subtotals(_lines(spark, base)))


def cart_summary(spark: SparkSession, base: str) -> DataFrame:
    """The nested cart page of every stored cart."""
    return carts.cart_summary(read_table(spark, base, "carts"), _lines(spark, base))


def stored_total_drift(spark: SparkSession, base: str) -> DataFrame:
    """Carts whose shown total disagrees with their lines."""
    return carts.stored_total_drift(cart_totals(spark, base))


def orphan_cart_lines(spark: SparkSession, base: str) -> DataFrame:
    """Stored lines pointing at a missing book or cart."""
    return carts.orphan_cart_lines(read_table(spark, base, "cart_items"),
                                   read_table(spark, base, "books"),
                                   read_table(spark, base, "carts"))


def top_carted_books(spark: SparkSession, base: str) -> DataFrame:
    """The twenty books with the most units in stored carts."""
    return carts.top_carted_books(_lines(spark, base))


def cart_genre_mix(spark: SparkSession, base: str) -> DataFrame:
    """Stored cart contents per shelf label."""
    return carts.cart_genre_mix(read_table(spark, base, "cart_items"),
                                read_table(spark, base, "books"))


def cart_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, 90th and 99th percentile of checkout-ready cart values."""
    return carts.cart_value_quantiles(checkout_ready(spark, base))
