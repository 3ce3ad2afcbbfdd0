"""Replaying the cart command log in order, for all users at once, without a loop.

The shop serves one request at a time, so the carts it leaves behind depend on the
order of commands.  The replay here reaches the same state with aggregations, joins
and block-split scans only.  It rests on three facts about the shop's rules:

* A line's fate is a fold of its own adds, sets and deletes: after its last delete
  the line exists only if an add follows; the first such add creates it, a set
  before that add changes nothing, and the quantity is the last later set (or 0)
  plus the adds after it.  All of that is given by max/min/sum aggregates.
* After any payment (accepted or refused) and after a clear, the cart holds no line
  of a catalog book.  So the commands between two such *terminators* decide, on their
  own, whether the payment that ends them finds a payable line.
* A clear or an accepted payment deletes every line of the cart; the final lines
  are the fold of the commands after the user's last such *reset*.

Commands are first checked in the order the shop checks them: no user is
``unauthenticated``; an add of a book the shop does not sell is ``unknown_book``; an
unusable quantity is ``bad_quantity``; a payment that finds no payable line is
``empty_cart``.  Refused commands change no line.  Every command except the first two
refusals creates the user's cart if it has none.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import line_value, price_or_zero
from ..functions.time import MICROS_PER_HOUR, time_block
from ..session import cut_lineage
from ..schemas import MONEY
from .commands import (BAD_QUANTITY, EMPTY_CART, UNAUTHENTICATED, UNKNOWN_BOOK,
                       catalog_ids, distinct_by_seq, with_catalog_flag,
                       with_quantity_change)
from .ordered import number_rows, scan_next

# Start lines are ordered before every command of the log.
START_SEQ = -(2 ** 63)
# An open segment (commands after a user's last terminator).
OPEN_SEGMENT = 2 ** 63 - 1
# Default length of the time blocks that bound ordered scans (see operators.ordered).
DEFAULT_BLOCK_MICROS = MICROS_PER_HOUR


def prepare_commands(commands: DataFrame, books: DataFrame) -> DataFrame:
    """Drop redelivered copies and judge the rest (see ``judge_commands``)."""
    return judge_commands(distinct_by_seq(commands), books)


def judge_commands(commands: DataFrame, books: DataFrame) -> DataFrame:
    """Decide, per command, its refusal and its line effect.

    Adds ``op``, ``amount``, ``in_catalog``, ``reason`` (a refusal known without
    replaying: unauthenticated, unknown_book or bad_quantity) and ``kind``: ``add``,
    ``set`` or ``del`` for line changes, ``clear`` or ``pay`` for whole-cart commands,
    NULL for commands that change nothing (views, refusals, updates and removes without
    a book).
    """
    cmds = with_quantity_change(with_catalog_flag(commands, books))
    action, book = F.col("action"), F.col("book_id")
    reason = (F.when(F.col("user_id").isNull(), F.lit(UNAUTHENTICATED))
               .when((action == "add") & ~F.col("in_catalog"), F.lit(UNKNOWN_BOOK))
               .when(F.col("op") == BAD_QUANTITY, F.lit(BAD_QUANTITY)))
    kind = (F.when(reason.isNotNull(), F.lit(None).cast("string"))
             .when(action == "add", F.lit("add"))
             .when((action == "update") & book.isNotNull(),
                   F.when(F.col("op") == "set", F.lit("set")).otherwise(F.lit("del")))
             .when((action == "remove") & book.isNotNull(), F.lit("del"))
             .when(action.isin("clear", "pay"), action))
    return cmds.withColumns({"reason": reason, "kind": kind})


def _effects(events: DataFrame, keys: list[str], block: str) -> DataFrame:
    """What the events of each line do to it within each block, as one ``effect``.

    ``made`` and ``fresh`` tell whether the line exists after the block, and with which
    quantity, if it did not exist before or the block deletes it (``reset``).  An existing
    line otherwise becomes ``replaced``, if that is not NULL, or grows by ``added``.
    """
    kind, seq = F.col("kind"), F.col("seq")
    later = Window.partitionBy(*keys, block).orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    placed = events.select(*keys, block, "seq", "kind", "amount",
                           (F.count(F.when(kind == "del", 1)).over(later) == 0).alias("_lasts"),
                           (F.count(F.when(kind == "set", 1)).over(later) == 0).alias("_counts"))
    add, put = (kind == "add") & F.col("_lasts"), (kind == "set") & F.col("_lasts")
    sums = placed.groupBy(*keys, block).agg(
        F.max(kind == "del").alias("reset"),
        F.min(F.when(add, seq)).alias("_created"),
        F.sum(F.when(add, F.col("amount"))).alias("added"),
        F.max(F.when(put, seq)).alias("_set"),
        (F.max_by("amount", F.when(put, seq))
         + F.coalesce(F.sum(F.when(add & F.col("_counts"), F.col("amount"))), F.lit(0))).alias("replaced"))
    return sums.select(*keys, F.struct(
        F.col(block).alias("at"), "reset", F.col("_created").isNotNull().alias("made"),
        F.when(F.col("_set") > F.col("_created"), F.col("replaced")).otherwise(F.col("added"))
         .cast("bigint").alias("fresh"),
        F.col("replaced").cast("bigint").alias("replaced"),
        F.col("added").cast("bigint").alias("added")).alias("effect"))


def _apply_effect(line: Column, effect: Column) -> Column:
    grown = F.coalesce(line["quantity"] + effect["added"], line["quantity"], effect["added"])
    anew = effect["reset"] | ~line["exists"]
    return F.struct(
        F.when(anew, effect["made"]).otherwise(F.lit(True)).alias("exists"),
        F.when(anew, effect["fresh"]).otherwise(F.coalesce(effect["replaced"], grown)).alias("quantity"))


def fold_lines(events: DataFrame, keys: list[str], block: str = "_block") -> DataFrame:
    """Fold each line's ``add``/``set``/``del`` events (``seq``, ``kind``, ``amount``).

    Returns ``keys`` and ``quantity`` for the lines that exist after the last event.  The
    events of a line within one block become one small effect, and a line's effects (one for
    each block of the log at most) are then applied in order.  Nothing is joined back to the
    events, and a line with a huge number of events is spread over as many tasks as it has
    blocks.
    """
    start = F.struct(F.lit(False).alias("exists"), F.lit(None).cast("bigint").alias("quantity"))
    return (_effects(events, keys, block)
            .groupBy(*keys).agg(F.sort_array(F.collect_list("effect")).alias("_effects"))
            .select(*keys, F.aggregate("_effects", start, _apply_effect).alias("_line"))
            .where("_line.exists").select(*keys, F.col("_line.quantity").alias("quantity")))


@dataclass
class Replay:
    """The outcome of a replay; every member is a lazy DataFrame."""

    commands: DataFrame   # prepared commands (see prepare_commands)
    lines: DataFrame      # user_id, book_id, quantity: every line at the end
    heads: DataFrame      # user_id, cart_id, total_amount: every user's cart at the end
    rejects: DataFrame    # seq, ts, user_id, action, reason
    payments: DataFrame   # seq, ts, user_id: accepted payments
    baskets: DataFrame    # seq, ts, user_id, book_id, quantity: what each payment bought
    cached: list          # intermediate frames kept in memory (or on disk) for reuse

    def release(self) -> None:
        """Drop the cached intermediates once every needed output has been written."""
        for frame in self.cached:
            frame.unpersist()


def event_block(block_micros: int) -> Column:
    return (F.when(F.col("seq") == START_SEQ, F.lit(START_SEQ))
             .otherwise(time_block(F.col("ts"), block_micros)))


def replay(heads: DataFrame, lines: DataFrame, commands: DataFrame, books: DataFrame,
           top_cart_id: Column, block_micros: int = DEFAULT_BLOCK_MICROS) -> Replay:
    """Replay ``commands`` in seq order against a start state.

    ``heads`` (user_id, cart_id, total_amount) names each user's cart and ``lines``
    (user_id, book_id, quantity) its lines, one per book.  ``top_cart_id`` is the
    highest cart id in use; new carts are numbered after it in the order of their
    creating commands.  The log must be ordered by ``ts`` as ``seq`` grows.
    """
    # The prepared log feeds every branch below; keep it rather than re-read it.
    cmds = prepare_commands(commands, books).persist(StorageLevel.MEMORY_AND_DISK)
    kind = F.col("kind")
    line_cols = ["user_id", "book_id", "seq", "ts", "kind", "amount"]

    start = lines.select("user_id", "book_id", F.lit(START_SEQ).alias("seq"),
                         F.lit(None).cast("timestamp").alias("ts"), F.lit("add").alias("kind"),
                         F.col("quantity").alias("amount")).persist(StorageLevel.MEMORY_AND_DISK)
    terminators = cmds.where(kind.isin("clear", "pay")).select(*line_cols)

    # Every line event and terminator gets its segment: the seq of the next clear or
    # payment at or after it (a block-split scan per user).
    catalog = catalog_ids(books)
    listed = F.coalesce(F.col("_listed"), F.lit(False)) & F.coalesce(F.col("book_id") > 0, F.lit(False))
    start_rows = (start.join(catalog, "book_id", "left")
                  .select(*line_cols, listed.alias("in_catalog")))
    change_rows = cmds.where(kind.isin("add", "set", "del")).select(*line_cols, "in_catalog")
    terminator_rows = terminators.withColumn("in_catalog", F.lit(False))
    segmented = scan_next(
        start_rows.unionByName(change_rows).unionByName(terminator_rows)
        .withColumn("_block", event_block(block_micros)),
        ["user_id"], "seq", "_block",
        {"segment": F.when(kind.isin("clear", "pay"), F.col("seq"))})
    # Checkpointed: the two folds below both read it.
    segmented = cut_lineage(
        segmented.withColumn("segment", F.coalesce("segment", F.lit(OPEN_SEGMENT))))
    line_events = segmented.where(kind.isin("add", "set", "del"))

    # A payment is accepted when a catalog line exists at the end of its segment.
    at_segment_end = fold_lines(line_events.where(F.col("in_catalog")),
                                ["user_id", "segment", "book_id"])
    pays = terminators.where(kind == "pay").select("seq", "ts", "user_id")
    payable = at_segment_end.select("user_id", F.col("segment").alias("seq")).distinct()
    # Accepted payments feed the final lines, the carts and the refusals; keep them.
    payments = (pays.join(payable, ["user_id", "seq"], "left_semi")
                .persist(StorageLevel.MEMORY_AND_DISK))
    baskets = (at_segment_end.withColumnRenamed("segment", "seq")
               .join(payments, ["user_id", "seq"])
               .select("seq", "ts", "user_id", "book_id", "quantity"))

    # Final lines: fold the events after each user's last reset (a clear or an accepted
    # payment).  The fold re-partitions by line, so adaptive execution may split a hot
    # user's partition of this join.
    resets = (terminators.where(kind == "clear").select("seq", "user_id")
              .unionByName(payments.select("seq", "user_id")))
    last_reset = resets.groupBy("user_id").agg(F.max("seq").alias("_reset"))
    after_reset = (line_events.join(last_reset, "user_id", "left")
                   .where(F.col("_reset").isNull() | (F.col("seq") > F.col("_reset"))))
    final_lines = fold_lines(after_reset, ["user_id", "book_id"])

    # Carts: existing ones (total reset to 0 by a clear or payment) and new ones.
    creating = cmds.where(F.col("user_id").isNotNull()
                          & (F.col("reason").isNull() | (F.col("reason") == BAD_QUANTITY)))
    first = creating.groupBy("user_id").agg(F.min("seq").alias("_first"))
    new = number_rows(first.join(heads, "user_id", "left_anti"), ["_first"], "_rank")
    was_reset = last_reset.select("user_id", F.lit(True).alias("_was_reset"))
    kept = (heads.join(was_reset, "user_id", "left")
            .select("user_id", "cart_id",
                    F.when(F.col("_was_reset"), F.lit(0).cast(MONEY))
                     .otherwise(F.col("total_amount")).cast(MONEY).alias("total_amount")))
    created = new.select("user_id", (top_cart_id + F.col("_rank")).alias("cart_id"),
                         F.lit(0).cast(MONEY).alias("total_amount"))
    final_heads = kept.unionByName(created)

    refused = cmds.where(F.col("reason").isNotNull()).select("seq", "ts", "user_id", "action", "reason")
    empty = (pays.join(payments, ["seq"], "left_anti")
             .select("seq", "ts", "user_id", F.lit("pay").alias("action"),
                     F.lit(EMPTY_CART).alias("reason")))
    return Replay(commands=cmds, lines=final_lines, heads=final_heads,
                  rejects=refused.unionByName(empty), payments=payments, baskets=baskets,
                  cached=[cmds, start, payments])


def priced_baskets(baskets: DataFrame, books: DataFrame) -> DataFrame:
    """What each accepted payment bought, at the book's current price (NULL as 0.00)."""
    return (baskets.join(books.select("book_id", "price"), "book_id")
            .select("seq", "ts", "user_id", "book_id", "quantity",
                    price_or_zero(F.col("price")).alias("unit_price"),
                    line_value(F.col("price"), F.col("quantity")).alias("line_value")))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
