"""Catalog jobs: the home page, listing cards, shelves and book lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog
from ..operators.commands import distinct_by_seq
from ..sources.tables import read_table


def featured_book(spark: SparkSession, base: str) -> DataFrame:
    """The home page spotlight book."""
    return catalog.featured_book(read_table(spark, base, "books"))


def staff_picks(spark: SparkSession, base: str) -> DataFrame:
    """The six staff picks of the home page."""
    return catalog.staff_picks(read_table(spark, base, "books"))


def catalog_cards(spark: SparkSession, base: str) -> DataFrame:
    """Every book as a listing card."""
    return catalog.catalog_cards(read_table(spark, base, "books"))


def genre_counts(spark: SparkSession, base: str) -> DataFrame:
    """Books per shelf label."""
    return catalog.genre_counts(read_table(spark, base, "books"))


def shelves(spark: SparkSession, base: str) -> DataFrame:
    """Numbered home page shelves."""
    return catalog.shelves(read_table(spark, base, "books"))


def shelf_label_variants(spark: SparkSession, base: str) -> DataFrame:
    """Genre labels that split one shelf by case or spacing."""
    return catalog.shelf_label_variants(read_table(spark, base, "books"))


def build_home_feed(spark: SparkSession, base: str) -> DataFrame:
    """All rows of the home page."""
    return catalog.home_feed(read_table(spark, base, "books"))


def lookup_books(spark: SparkSession, base: str) -> DataFrame:
    """The catalog book named by every add, update and remove command."""
    # Copies are identical rows, so projecting before dropping them is exact.
    commands = distinct_by_seq(read_table(spark, base, "cart_commands")
                               .select("seq", "action", "book_id"))
    requests = commands.where(F.col("action").isin("add", "update", "remove"))
    return catalog.lookup_books(requests.select("seq", "book_id"), read_table(spark, base, "books"))
