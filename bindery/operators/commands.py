"""Cart commands: cleaning the log, checking requests, and single-action batches.

A cart command is one logged request to the cart or checkout pages: ``add``,
``update``, ``remove``, ``clear``, ``pay`` or ``view``.  The functions here check and
normalise commands and apply a batch of one kind of command to the stored carts.
Replaying a mixed log in order is in ``operators.replay``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import posted_number, quantity_change
from ..schemas import MONEY
from .ordered import number_rows

UNAUTHENTICATED = "unauthenticated"
UNKNOWN_BOOK = "unknown_book"
BAD_QUANTITY = "bad_quantity"
EMPTY_CART = "empty_cart"


def distinct_by_seq(log: DataFrame) -> DataFrame:
    """One row per ``seq``.

    Rows of a log that share a seq are redelivered copies, identical in every column,
    so a plain ``distinct`` keeps exactly one of each.  It runs as a hash aggregation
    with the row as key, where ``dropDuplicates(["seq"])`` would need a sort-based
    aggregation to carry the string columns.
    """
    return log.distinct()


def with_quantity_change(commands: DataFrame) -> DataFrame:
    """Add ``op`` and ``amount``: what an add or update does with its posted quantity."""
    staged = (commands.withColumn("_value", posted_number(F.col("qty_raw")))
              .withColumn("_change", quantity_change(F.col("action"), F.col("_value"))))
    return staged.select(*commands.columns, F.col("_change.op").alias("op"),
                         F.col("_change.amount").alias("amount"))


def normalize_commands(commands: DataFrame) -> DataFrame:
    """The change each add and update makes: add n, set n, delete, or bad_quantity."""
    adds_updates = (distinct_by_seq(commands.select("seq", "action", "qty_raw"))
                    .where(F.col("action").isin("add", "update")))
    return with_quantity_change(adds_updates).select("seq", "action", "qty_raw", "op", "amount")


def require_login(commands: DataFrame) -> DataFrame:
    """Commands sent while nobody was logged in, refused whatever their action."""
    return (distinct_by_seq(commands.select("seq", "action", "user_id"))
            .where(F.col("user_id").isNull())
            .select("seq", "action", F.lit(UNAUTHENTICATED).alias("reason")))


def catalog_ids(books: DataFrame) -> DataFrame:
    """The catalog's book ids, flagged; one shape everywhere so its broadcast is reused."""
    return books.select("book_id", F.lit(True).alias("_listed"))


def with_catalog_flag(commands: DataFrame, books: DataFrame) -> DataFrame:
    """Add ``in_catalog``: the posted book id is positive and names a catalog book.

    ``commands`` has ``seq`` and ``book_id``.
    """
    catalog = catalog_ids(books).withColumnRenamed("book_id", "_sought")
    listed = F.coalesce(F.col("_listed"), F.lit(False)) & F.coalesce(F.col("book_id") > 0, F.lit(False))
    # Many commands post no book; negative stand-ins, which are never listed, spread them.
    sought = F.coalesce("book_id", -1 - F.pmod("seq", F.lit(1 << 20)))
    return (commands.withColumn("_sought", sought).join(catalog, "_sought", "left")
            .select(*commands.columns, listed.alias("in_catalog")))


def validate_adds(commands: DataFrame, books: DataFrame) -> DataFrame:
    """Logged-in adds checked against the catalog; unknown books are refused."""
    adds = (distinct_by_seq(commands.select("seq", "action", "user_id", "book_id"))
            .where((F.col("action") == "add") & F.col("user_id").isNotNull()))
    checked = with_catalog_flag(adds, books)
    return checked.select(
        "seq", "user_id", "book_id", F.col("in_catalog").alias("accepted"),
        F.when(~F.col("in_catalog"), F.lit(UNKNOWN_BOOK)).alias("reason"))


def cart_heads(carts: DataFrame) -> DataFrame:
    """Each user's cart: the lowest ``cart_id`` they own, with its stored total.

    A race in cart creation can leave a user with two carts; the shop always finds the
    first one, so the others are never read or changed.
    """
    return (carts.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.min("cart_id").alias("cart_id"),
                 F.min_by("total_amount", "cart_id").alias("total_amount")))


def start_lines(heads: DataFrame, cart_items: DataFrame) -> DataFrame:
    """The lines of each user's cart, one per book (repeated lines merged by summing).

    Lines of second carts and of carts nobody owns are left out.  Lines of missing
    books are kept: they are hidden from the pages but still stored.
    """
    return (cart_items.join(heads.select("cart_id", "user_id"), "cart_id")
            .groupBy("user_id", "cart_id", "book_id")
            .agg(F.sum("quantity").alias("quantity")))


def ensure_carts(carts: DataFrame, commands: DataFrame, books: DataFrame) -> DataFrame:
    """New empty carts for users who send a cart request but own no cart.

    Every logged-in command creates the cart first, except an add of a book the shop
    does not sell.  New ids continue from the highest cart id, in the order of each
    user's first creating command.
    """
    cmds = with_catalog_flag(distinct_by_seq(commands).where(F.col("user_id").isNotNull()), books)
    creating = cmds.where((F.col("action") != "add") | F.col("in_catalog"))
    first = creating.groupBy("user_id").agg(F.min("seq").alias("first_seq"))
    owners = carts.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    new_users = first.join(owners, "user_id", "left_anti")
    ranked = number_rows(new_users, ["first_seq"], "rank")
    top = carts.select(F.coalesce(F.max("cart_id"), F.lit(0))).scalar()
    return ranked.select((top + F.col("rank")).alias("cart_id"), "user_id",
                         F.lit(0).cast(MONEY).alias("total_amount"))


def _counted(commands: DataFrame, action: str) -> DataFrame:
    return (distinct_by_seq(commands)
            .where((F.col("action") == action) & F.col("user_id").isNotNull()))


def add_items(heads: DataFrame, lines: DataFrame, commands: DataFrame,
              books: DataFrame) -> DataFrame:
    """A batch of adds applied alone: existing lines grow, missing lines are inserted.

    Counted adds are logged in, name a catalog book and have a usable quantity.  Adding
    is commutative, so the amounts are summed per line before the join.
    """
    adds = with_quantity_change(with_catalog_flag(_counted(commands, "add"), books))
    added = (adds.where(F.col("in_catalog") & (F.col("op") == "add"))
             .groupBy("user_id", "book_id").agg(F.sum("amount").alias("added")))
    old = lines.select("user_id", "book_id", F.col("quantity").alias("old_quantity"))
    return (added.join(old, ["user_id", "book_id"], "left")
            .select("user_id", "book_id", "old_quantity", "added",
                    (F.coalesce(F.col("old_quantity"), F.lit(0)) + F.col("added")).alias("quantity")))


def update_items(lines: DataFrame, commands: DataFrame) -> DataFrame:
    """A batch of updates applied alone: set or delete existing lines, never insert.

    Any delete of a line wins (a set cannot revive a deleted line); otherwise the set
    with the highest seq decides.  The catalog is not consulted.
    """
    updates = with_quantity_change(_counted(commands, "update").where(F.col("book_id").isNotNull()))
    per_line = (updates.where(F.col("op").isin("set", "delete"))
                .groupBy("user_id", "book_id")
                .agg(F.bool_or(F.col("op") == "delete").alias("deleted"),
                     F.max_by("amount", F.when(F.col("op") == "set", F.col("seq"))).alias("last_set")))
    return (lines.join(per_line, ["user_id", "book_id"])
            .select("user_id", "book_id", F.col("quantity").alias("old_quantity"),
                    F.when(F.col("deleted"), F.lit(None).cast("bigint"))
                     .otherwise(F.col("last_set")).alias("new_quantity")))


def remove_items(lines: DataFrame, commands: DataFrame) -> DataFrame:
    """A batch of removes applied alone: the named lines that exist, with their quantity."""
    named = (_counted(commands, "remove").where(F.col("book_id").isNotNull())
             .select("user_id", "book_id").distinct())
    return lines.join(named, ["user_id", "book_id"]).select("user_id", "book_id", "quantity")


def clear_carts(carts: DataFrame, heads: DataFrame, lines: DataFrame,
                commands: DataFrame) -> DataFrame:
    """A batch of clears applied alone: each requesting user's cart emptied, total 0.00.

    A user without a cart gets a new one (clearing creates the cart first), numbered
    after the highest cart id in the order of their first clear.
    """
    clears = _counted(commands, "clear").groupBy("user_id").agg(F.min("seq").alias("first_seq"))
    counts = lines.groupBy("user_id").agg(F.count(F.lit(1)).alias("lines_deleted"))
    known = clears.join(heads.select("user_id", "cart_id"), "user_id")
    new = number_rows(clears.join(heads, "user_id", "left_anti"), ["first_seq"], "rank")
    top = carts.select(F.coalesce(F.max("cart_id"), F.lit(0))).scalar()
    existing = (known.join(counts, "user_id", "left")
                .select("user_id", "cart_id",
                        F.coalesce(F.col("lines_deleted"), F.lit(0)).alias("lines_deleted")))
    created = new.select("user_id", (top + F.col("rank")).alias("cart_id"),
                         F.lit(0).cast("bigint").alias("lines_deleted"))
    return (existing.unionByName(created)
            .withColumn("stored_total", F.lit(0).cast(MONEY)))


def checkout_carts(lines: DataFrame, commands: DataFrame, books: DataFrame) -> DataFrame:
    """A batch of payments applied alone.

    A user's first payment is accepted when their cart holds a line of a catalog book;
    it empties the cart, so every later payment of the batch is refused as empty.
    """
    pays = _counted(commands, "pay").select("seq", "user_id")
    first = pays.groupBy("user_id").agg(F.min("seq").alias("seq"))
    catalog = books.select("book_id")
    payable = lines.join(catalog, "book_id", "left_semi").select("user_id").distinct()
    counts = lines.groupBy("user_id").agg(F.count(F.lit(1)).alias("_lines"))
    accepted = (first.join(payable, "user_id", "left_semi")
                .join(counts, "user_id", "left")
                .select("seq", F.lit(True).alias("accepted"), "_lines"))
    return (pays.join(accepted, "seq", "left")
            .select("seq", "user_id",
                    F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"),
                    F.when(F.col("accepted").isNull(), F.lit(EMPTY_CART)).alias("reason"),
                    F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("lines_cleared")))
