"""Sales over time: returning buyers, and what price changes do to carts and to sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import line_value, price_or_zero
from ..functions.time import MICROS_PER_DAY, time_block, utc_day
from ..schemas import MONEY_SUM
from .ordered import scan_last, scan_next


def buyer_retention(baskets: DataFrame) -> DataFrame:
    """Per week of first payment and later week: who of that cohort paid, and how much.

    ``baskets`` are priced basket lines.  Weeks start on Monday 00:00 UTC and are named by
    that date.  Weeks without a payment of the cohort are listed with zeros, up to the week
    of the last payment of all.
    """
    day = utc_day(F.col("ts"))
    payments = baskets.groupBy("seq", "user_id", F.date_sub(day, F.weekday(day)).alias("week")).agg(
        F.sum("line_value").alias("value"))
    weekly = payments.groupBy("user_id", "week").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("value").alias("revenue"))
    cohorts = weekly.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    later = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    paid = (weekly.join(cohorts, "user_id").groupBy("cohort_week", later.alias("weeks_later"))
            .agg(F.count(F.lit(1)).alias("buyers"), F.sum("payments").alias("payments"),
                 F.sum("revenue").alias("revenue")))
    last_week = weekly.select(F.max("week")).scalar()
    grid = (cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
            .select("cohort_week", "cohort_size", F.explode(F.sequence(
                F.lit(0), F.floor(F.date_diff(last_week, "cohort_week") / 7).cast("int"))).alias("weeks_later")))
    buyers = F.coalesce("buyers", F.lit(0))
    return grid.join(paid, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week", "weeks_later", "cohort_size", buyers.alias("buyers"),
        F.coalesce("payments", F.lit(0)).alias("payments"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        (buyers / F.col("cohort_size")).alias("share"))


def price_change_exposure(changes: DataFrame, books: DataFrame, lines: DataFrame,
                          totals: DataFrame) -> DataFrame:
    """The carts whose value each of ``changes`` would move, taken alone, and by how much.

    ``lines`` (state, cart_id, book_id, quantity) are cart lines, ``totals`` (state, cart_id,
    user_id, computed_total) the carts' present values.  The new price is compared with the
    catalog's present one; missing prices count as 0.00.
    """
    moved = (changes.join(books.select("book_id", "price"), "book_id")
             .where(price_or_zero(F.col("new_price")) != price_or_zero(F.col("price")))
             .select("change_id", "book_id", "new_price", "price"))
    held = lines.groupBy("state", "cart_id", "book_id").agg(F.sum("quantity").alias("quantity"))
    difference = line_value(F.col("new_price"), F.col("quantity")) - line_value(F.col("price"), F.col("quantity"))
    return (held.where(F.col("quantity") != 0).join(moved, "book_id")
            .join(totals, ["state", "cart_id"])
            .withColumn("difference", difference.cast(MONEY_SUM))
            .select("change_id", "state", "cart_id", "user_id", "book_id", "quantity",
                    F.col("computed_total").alias("total_before"),
                    (F.col("computed_total") + F.col("difference")).cast(MONEY_SUM).alias("total_after"),
                    "difference"))


def price_change_response(changes: DataFrame, books: DataFrame, baskets: DataFrame,
                          start: dt.datetime, end: dt.datetime,
                          span: dt.timedelta = dt.timedelta(days=14)) -> DataFrame:
    """Units and revenue of a book in the ``span`` before and after each of its price changes.

    A period is cut short by the book's neighbouring changes and by ``start`` and ``end``, the
    limits of the sales log.  Of changes of a book at the same moment the highest id counts.

    A sale lies between two neighbouring changes, so it is given to these two by ordered
    scans; no sale is compared with all changes of its book.
    """
    single = (changes.groupBy("book_id", "effective_at")
              .agg(F.max_by(F.struct("change_id", "old_price", "new_price"), "change_id").alias("_c"))
              .join(books.select("book_id"), "book_id", "left_semi")
              .select("book_id", F.col("effective_at").alias("at"), "_c.*"))
    # A change comes before the sales of the same moment.
    events = (single.select("book_id", "at", "change_id", F.lit(None).cast("bigint").alias("quantity"),
                            F.lit(0).alias("_sale"))
              .unionByName(baskets.select("book_id", F.col("ts").alias("at"), F.lit(None).cast("bigint").alias(
                  "change_id"), "quantity", F.lit(1).alias("_sale")))
              .withColumn("_order", F.unix_micros("at") * 2 + F.col("_sale"))
              .withColumn("_block", time_block(F.col("at"), MICROS_PER_DAY)))
    change = F.when(F.col("_sale") == 0, F.struct("change_id", "at"))
    events = scan_last(events, ["book_id"], "_order", "_block", {"_previous": change}, inclusive=False)
    events = scan_next(events, ["book_id"], "_order", "_block", {"_next": change}, inclusive=False).persist()

    first, last = F.lit(start), F.lit(end)
    sales = events.where(F.col("_sale") == 1)
    after = sales.where((F.col("at") < F.col("_previous.at") + F.lit(span)) & (F.col("at") < last)).select(
        F.col("_previous.change_id").alias("change_id"), F.lit(0).alias("before"), F.col("quantity").alias("after"))
    before = sales.where((F.col("at") >= F.col("_next.at") - F.lit(span)) & (F.col("at") >= first)).select(
        F.col("_next.change_id").alias("change_id"), F.col("quantity").alias("before"), F.lit(0).alias("after"))
    units = before.unionByName(after).groupBy("change_id").agg(
        F.sum("before").alias("units_before"), F.sum("after").alias("units_after"))

    def days(begin, finish):
        return (F.unix_micros(finish) - F.unix_micros(begin)) / F.lit(float(MICROS_PER_DAY))

    periods = events.where((F.col("_sale") == 0) & (F.col("at") >= first) & (F.col("at") < last)).select(
        "change_id",
        days(F.greatest(first, F.col("at") - F.lit(span), F.col("_previous.at")), F.col("at")).alias("days_before"),
        days(F.col("at"), F.least(last, F.col("at") + F.lit(span), F.col("_next.at"))).alias("days_after"))
    result = (single.join(periods, "change_id").join(units, "change_id", "left")
              .fillna(0, ["units_before", "units_after"]))
    rate = {side: F.try_divide(f"units_{side}", f"days_{side}") for side in ("before", "after")}
    return result.select(
        "change_id", "book_id", "old_price", "new_price", "days_before", "days_after", "units_before", "units_after",
        line_value(F.col("old_price"), F.col("units_before")).alias("revenue_before"),
        line_value(F.col("new_price"), F.col("units_after")).alias("revenue_after"),
        (rate["after"] - rate["before"]).alias("daily_shift"))
