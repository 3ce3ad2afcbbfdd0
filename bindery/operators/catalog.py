"""Catalog listings: spotlight, staff picks, cards, genre shelves and book lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.money import money_text, price_or_zero
from ..functions.text import or_default, trim_space
from ..schemas import MONEY
from .ordered import number_rows

SPOTLIGHT_BADGE = "Featured"
SPOTLIGHT_DESCRIPTION = "A new arrival waiting on the front table."
PICK_BADGE = "Staff pick"
STAFF_PICKS = 6
# Accent colours of the home page shelves, used in this order and then repeated.
SHELF_ACCENTS = ["#fff7ed", "#e0f2fe", "#f3e8ff", "#ecfeff"]
# The label that books without a genre are counted under.
DEFAULT_GENRE = "General"


def featured_book(books: DataFrame) -> DataFrame:
    """The spotlight of the home page: the book with the lowest id, or no row at all.

    The badge and description are the book's genre when it is neither NULL nor ''
    (a blank genre counts as present), else the shop's fixed texts.
    """
    first = books.orderBy("book_id").limit(1)
    return first.select(
        F.col("book_id").alias("id"), "title", "author",
        price_or_zero(F.col("price")).alias("price"),
        F.col("genre").alias("tagline"),
        or_default(F.col("genre"), SPOTLIGHT_BADGE).alias("badge"),
        or_default(F.col("genre"), SPOTLIGHT_DESCRIPTION).alias("description"))


def staff_picks(books: DataFrame, n: int = STAFF_PICKS) -> DataFrame:
    """The ``n`` books with the highest ids, highest first, as display rows.

    The spotlight book is not excluded.  ``n`` must be a whole number of at least 0.
    """
    if isinstance(n, bool) or not isinstance(n, int) or n < 0:
        raise ValueError(f"staff pick count must be a whole number >= 0, got {n!r}")
    top = books.orderBy(F.desc("book_id")).limit(n)
    # The window only sees the n rows left after the top-n cut.
    position = F.row_number().over(Window.orderBy(F.desc("book_id")))
    return top.select(
        position.cast("int").alias("position"),
        F.col("book_id").alias("id"), "title", "author",
        price_or_zero(F.col("price")).alias("price"),
        F.col("genre").alias("vibe"),
        F.lit(PICK_BADGE).alias("badge"))


def catalog_cards(books: DataFrame) -> DataFrame:
    """Every book as a listing card: price safe to show and written with two decimals."""
    price = price_or_zero(F.col("price"))
    return books.select(
        F.col("book_id").alias("id"), "title", "author",
        price.alias("price"), money_text(price).alias("price_text"),
        F.col("genre").alias("vibe"), F.lit(PICK_BADGE).alias("badge"))


def genre_label(genre):
    """The shelf label of a genre: NULL joins the literal 'General' label; '' stays ''."""
    return F.coalesce(genre, F.lit(DEFAULT_GENRE))


def genre_counts(books: DataFrame) -> DataFrame:
    """Number of books per shelf label, compared exactly (case, spaces and accents count)."""
    return books.groupBy(genre_label(F.col("genre")).alias("label")).agg(
        F.count(F.lit(1)).alias("count"))


def shelves(books: DataFrame) -> DataFrame:
    """Genre labels numbered into home page shelves.

    Shelves are ordered by count descending, ties by raw label in code-point order.  An
    empty label is shown as ``Shelf <position>``; accents cycle through
    ``SHELF_ACCENTS``.
    """
    counts = number_rows(genre_counts(books), [F.desc("count"), F.asc("label")], "position")
    accents = F.array(*[F.lit(a) for a in SHELF_ACCENTS])
    return counts.select(
        F.col("position").cast("int").alias("position"),
        F.when(F.col("label") == "", F.concat(F.lit("Shelf "), F.col("position").cast("string")))
         .otherwise(F.col("label")).alias("label"),
        "count",
        F.concat(F.col("count").cast("string"), F.lit(" titles ready to browse")).alias("blurb"),
        F.element_at(accents, (F.pmod(F.col("position") - 1, F.lit(len(SHELF_ACCENTS))) + 1)
                     .cast("int")).alias("accent"))


def shelf_label_variants(books: DataFrame) -> DataFrame:
    """Labels that differ only in case or surrounding white space from another label.

    Such labels split one shelf in two.  The canonical form is trimmed and lower-cased;
    accents are kept, and the empty label is never grouped.
    """
    counts = (genre_counts(books)
              .where(F.col("label") != "")
              .withColumn("canonical", F.lower(trim_space(F.col("label")))))
    groups = (counts.groupBy("canonical")
              .agg(F.count(F.lit(1)).alias("group_labels"))
              .where(F.col("group_labels") >= 2))
    return counts.join(groups, "canonical").select("label", "canonical", "count", "group_labels")


def lookup_books(requests: DataFrame, books: DataFrame) -> DataFrame:
    """Resolve the posted ``book_id`` of each request against the catalog.

    ``requests`` has ``seq`` and ``book_id``.  ``found`` tells whether the id names a
    catalog book; title, author, price (unchanged) and vibe (the genre) come from it.
    """
    catalog = books.select("book_id", "title", "author", "price",
                           F.col("genre").alias("vibe"), F.lit(True).alias("_found"))
    return (requests.join(catalog, "book_id", "left")
            .select("seq", "book_id", F.coalesce("_found", F.lit(False)).alias("found"),
                    "title", "author", "price", "vibe"))


# Rows the home page shows in place of a section that has no live rows.  Only an empty
# catalog leaves sections empty.
FALLBACK_SPOTLIGHT = [
    ("The Midnight Archive", "Clara Wren",
     "A bookshop mystery soaked in moonlight and old paper",
     "Follow archivist Elise Calder as she uncovers a century-old disappearance beneath the "
     "city's forgotten stacks.", "24.00", "New Arrival"),
]
FALLBACK_PICKS = [
    ("Ink & Ember", "Ravi Iyer", "19.50", "Atmospheric fantasy", "Staff pick"),
    ("Third Coast Essays", "Mae Lin", "17.00", "Sharp non-fiction", "Essay"),
    ("Quiet Hours", "Nadia Bloom", "15.20", "Slow-burn romance", "Comfort"),
]
FALLBACK_SHELVES = [
    ("Fiction", "Character-forward novels and transporting stories.", "#fff7ed"),
    ("Non-fiction", "Curious essays, culture writing, and modern history.", "#e0f2fe"),
    ("Young Adult", "Coming-of-age adventures with heart.", "#f3e8ff"),
    ("Comics & Art", "Illustrated worlds, risograph gems, and graphic novels.", "#ecfeff"),
]

HOME_FEED_COLUMNS = ["section", "position", "book_id", "title", "author", "price", "genre",
                     "badge", "description", "label", "blurb", "accent"]
_HOME_FEED_SCHEMA = T.StructType([
    T.StructField("section", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("book_id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()), T.StructField("price", MONEY),
    T.StructField("genre", T.StringType()), T.StructField("badge", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("label", T.StringType()),
    T.StructField("blurb", T.StringType()), T.StructField("accent", T.StringType())])


def _fallback_rows() -> list[tuple]:
    from decimal import Decimal
    rows = []
    for title, author, tagline, description, price, badge in FALLBACK_SPOTLIGHT:
        rows.append(("spotlight", 1, None, title, author, Decimal(price), tagline, badge,
                     description, None, None, None))
    for i, (title, author, price, vibe, badge) in enumerate(FALLBACK_PICKS, start=1):
        rows.append(("pick", i, None, title, author, Decimal(price), vibe, badge,
                     None, None, None, None))
    for i, (label, blurb, accent) in enumerate(FALLBACK_SHELVES, start=1):
        rows.append(("shelf", i, None, None, None, None, None, None, None, label, blurb, accent))
    return rows


def home_feed(books: DataFrame) -> DataFrame:
    """All rows of the home page: one spotlight, the staff picks and one row per shelf.

    An empty catalog gives the shop's fixed fallback rows instead.
    """
    spotlight = featured_book(books).select(
        F.lit("spotlight").alias("section"), F.lit(1).alias("position"),
        F.col("id").alias("book_id"), "title", "author", "price",
        F.col("tagline").alias("genre"), "badge", "description")
    picks = staff_picks(books).select(
        F.lit("pick").alias("section"), "position", F.col("id").alias("book_id"), "title",
        "author", "price", F.col("vibe").alias("genre"), "badge",
        F.lit(None).cast("string").alias("description"))
    shelf_rows = shelves(books).select(
        F.lit("shelf").alias("section"), "position", "label", "blurb", "accent")
    live = (spotlight.unionByName(picks)
            .unionByName(shelf_rows, allowMissingColumns=True)
            .select(*HOME_FEED_COLUMNS))
    live = live.select([F.col(f.name).cast(f.dataType) for f in _HOME_FEED_SCHEMA])
    fallback = books.sparkSession.createDataFrame(_fallback_rows(), _HOME_FEED_SCHEMA)
    # Every section has live rows as soon as the catalog has a book.
    no_books = books.select("book_id").limit(1).agg(F.count(F.lit(1)) == 0).scalar()
    missing = fallback.where(no_books)
    return live.unionByName(missing.select(*HOME_FEED_COLUMNS))
