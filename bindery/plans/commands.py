"""Cart command jobs: checks on the log and single-action batches."""

from pyspark.sql import DataFrame, SparkSession

from ..operators import commands as ops
from ..sources.tables import read_table


def _state(spark, base):
    heads = ops.cart_heads(read_table(spark, base, "carts"))
    return heads, ops.start_lines(heads, read_table(spark, base, "cart_items"))


def normalize_commands(spark: SparkSession, base: str) -> DataFrame:
    """The change every add and update makes with its posted quantity."""
    return ops.normalize_commands(read_table(spark, base, "cart_commands"))


def require_login(spark: SparkSession, base: str) -> DataFrame:
    """Commands refused because nobody was logged in."""
    return ops.require_login(read_table(spark, base, "cart_commands"))


def validate_adds(spark: SparkSession, base: str) -> DataFrame:
    """Logged-in adds checked against the catalog."""
    return ops.validate_adds(read_table(spark, base, "cart_commands"), read_table(spark, base, "books"))


def ensure_carts(spark: SparkSession, base: str) -> DataFrame:
    """Carts created for requesting users who had none."""
    return ops.ensure_carts(read_table(spark, base, "carts"),
                            read_table(spark, base, "cart_commands"),
                            read_table(spark, base, "books"))


def add_items(spark: SparkSession, base: str) -> DataFrame:
    """The log's adds applied alone to the stored carts."""
    heads, lines = _state(spark, base)
    return ops.add_items(heads, lines, read_table(spark, base, "cart_commands"),
                         read_table(spark, base, "books"))


def update_items(spark: SparkSession, base: str) -> DataFrame:
    """The log's updates applied alone to the stored carts."""
    _, lines = _state(spark, base)
    return ops.update_items(lines, read_table(spark, base, "cart_commands"))


def remove_items(spark: SparkSession, base: str) -> DataFrame:
    """The log's removes applied alone to the stored carts."""
    _, lines = _state(spark, base)
    return ops.remove_items(lines, read_table(spark, base, "cart_commands"))


def clear_carts(spark: SparkSession, base: str) -> DataFrame:
    """The log's clears applied alone to the stored carts."""
    heads, lines = _state(spark, base)
    return ops.clear_carts(read_table(spark, base, "carts"), heads, lines,
                           read_table(spark, base, "cart_commands"))


def checkout_carts(spark: SparkSession, base: str) -> DataFrame:
    """The log's payments applied alone to the stored carts."""
    _, lines = _state(spark, base)
    return ops.checkout_carts(lines, read_table(spark, base, "cart_commands"),
                              read_table(spark, base, "books"))
