"""Sales jobs: returning buyers and the effect of price changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import demand, prices, sales
from ..session import job_folder
from ..functions.time import utc_day
from ..operators.replay import prepare_commands
from ..sources.tables import read_table
from .carts import cart_lines, cart_totals
from .replay import page_totals, paid_baskets, replay_log

# The logs cover this time; price changes from its end on are still planned.
LOG_START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
LOG_END = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def buyer_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many of each week's new buyers pay again in later weeks."""
    return sales.buyer_retention(paid_baskets(spark, base))


def price_change_exposure(spark: SparkSession, base: str, now: dt.datetime = LOG_END) -> DataFrame:
    """Stored and replayed carts that a price change planned from ``now`` on would move."""
    books = read_table(spark, base, "books")
    planned = read_table(spark, base, "price_changes").where(F.col("effective_at") >= F.lit(now))
    result = replay_log(spark, base)
    stored, replayed = F.lit("stored").alias("state"), F.lit("replayed").alias("state")
    totals = (cart_totals(spark, base).select(stored, "cart_id", "user_id", "computed_total")
              .unionByName(page_totals(result, books).select(replayed, "cart_id", "user_id", "computed_total")))
    lines = (cart_lines(spark, base)
             .select(stored, "cart_id", F.col("id").alias("book_id"), F.col("qty").alias("quantity"))
             .unionByName(result.lines.join(result.heads, "user_id")
                          .select(replayed, "cart_id", "book_id", "quantity")))
    return sales.price_change_exposure(planned, books, lines, totals)


def price_change_response(spark: SparkSession, base: str, start: dt.datetime = LOG_START,
                          end: dt.datetime = LOG_END) -> DataFrame:
    """What was sold of a book before and after each past price change."""
    return sales.price_change_response(read_table(spark, base, "price_changes"), read_table(spark, base, "books"),
                                       paid_baskets(spark, base), start, end)


def sales_cube(spark: SparkSession, base: str) -> DataFrame:
    """Payments, buyers, units and revenue by shelf label, by day, by both and in total."""
    return demand.sales_cube(paid_baskets(spark, base), read_table(spark, base, "books"))


def demand_breaks(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a book's daily adds change their level lastingly."""
    commands = read_table(spark, base, "cart_commands")
    days = commands.agg(F.min(utc_day(F.col("ts"))), F.max(utc_day(F.col("ts")))).first()
    judged = prepare_commands(commands, read_table(spark, base, "books"))
    return demand.demand_breaks(judged.where("kind = 'add'"), *days)


def book_price_history(spark: SparkSession, base: str, folder: str | None = None, now: dt.datetime = LOG_END) -> DataFrame:
    """The periods of every catalog book's price, written as a table.

    Beside it, ``set_aside`` holds changes of books that are not in the catalog, and
    ``unlike_catalog`` the books whose catalog price is not the one that held just before ``now``.
    ``folder`` must not exist yet; by default a new one below the checkpoint folder is used.
    """
    folder = folder or job_folder(spark, "price_history")
    books, changes = read_table(spark, base, "books"), read_table(spark, base, "price_changes")
    history = prices.price_history(books, changes)
    history.write.parquet(f"{folder}/history")
    written = spark.read.schema(history.schema).parquet(f"{folder}/history")
    changes.join(books, "book_id", "left_anti").write.parquet(f"{folder}/set_aside")
    prices.unlike_catalog(books, written, now).write.parquet(f"{folder}/unlike_catalog")
    return written
