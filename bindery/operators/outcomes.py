"""What becomes of views and baskets: the payment that follows, or none."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, time_block
from .commands import distinct_by_seq
from .ordered import scan_next

# A payment this long after a view still counts as its outcome.
WITHIN = dt.timedelta(hours=2)


def cart_views(commands: DataFrame) -> DataFrame:
    """Views of the cart or checkout page by users who are logged in."""
    return commands.where("action = 'view' and user_id is not null").select("seq", "ts", "user_id")


def checkout_outcomes(views: DataFrame, payments: DataFrame, within: dt.timedelta = WITHIN,
                      block_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Pair each view with the user's next payment, if it follows ``within`` that time.

    Time never decreases as ``seq`` grows, so if the next payment comes too late, all do.
    Both tables have ``seq, ts, user_id``.
    """
    paid = payments.select("seq", "ts", "user_id", F.struct("seq", "ts").alias("_paid"))
    rows = (distinct_by_seq(views).select("seq", "ts", "user_id").unionByName(paid, allowMissingColumns=True)
            .withColumn("_block", time_block(F.col("ts"), block_micros)))
    found = scan_next(rows, ["user_id"], "seq", "_block", {"_next": F.col("_paid")}, inclusive=False)
    near = F.when(F.col("_next.ts") <= F.col("ts") + F.lit(within), F.col("_next"))
    return (found.where(F.col("_paid").isNull())
            .select("seq", "ts", "user_id", near["seq"].alias("pay_seq"), near["ts"].alias("pay_ts")))


def time_to_payment(adds: DataFrame, payments: DataFrame, log_end: dt.datetime | None,
                    block_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Estimate the share of baskets still unpaid after each day (Kaplan and Meier's estimate).

    A basket begins with a user's first add after a payment and ends with the next payment.
    Baskets without one are open at ``log_end``: they count as unpaid for as long as they were
    seen, and not at all from then on.  ``adds`` and ``payments`` have ``seq, ts, user_id``.
    """
    paid = payments.select("seq", "ts", "user_id", F.struct("seq", "ts").alias("_paid"))
    rows = (adds.select("seq", "ts", "user_id").unionByName(paid, allowMissingColumns=True)
            .withColumn("_block", time_block(F.col("ts"), block_micros)))
    baskets = (scan_next(rows, ["user_id"], "seq", "_block", {"_end": F.col("_paid")}, inclusive=False)
               .where(F.col("_paid").isNull())
               .groupBy("user_id", "_end").agg(F.min("ts").alias("begun")))
    ended = F.coalesce(F.col("_end.ts"), F.lit(log_end))
    age = F.floor((F.unix_micros(ended) - F.unix_micros("begun")) / F.lit(MICROS_PER_DAY)).cast("int")
    ages = baskets.groupBy(age.alias("day")).agg(F.count("_end").alias("paid"),
                                                 F.count_if(F.col("_end").isNull()).alias("cut_off"))
    # From here on there is one row for each day of the log.
    days = ages.agg(F.max("day").alias("_last")).where("_last is not null").select(
        F.explode(F.sequence(F.lit(0), "_last")).alias("day"))
    counts = days.join(ages, "day", "left").na.fill(0, ["paid", "cut_off"])
    onwards = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("at_risk", F.sum(F.col("paid") + F.col("cut_off")).over(onwards))
            .select("day", "at_risk", "paid", "cut_off",
                    F.product(1 - F.col("paid") / F.col("at_risk")).over(so_far).alias("unpaid_share")))
