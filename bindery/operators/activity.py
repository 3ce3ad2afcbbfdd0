"""Traffic and demand summaries over the logs, exact or with bounded-memory sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_day
from .commands import distinct_by_seq, with_catalog_flag

# Relative standard error of the distinct-count sketches (HyperLogLog++).
DISTINCT_RSD = 0.01
# Books drawing at least this share of all adds are heavy hitters.
HEAVY_SHARE = 0.01
# Frequent-items sketch size: the estimate error is a few times 1 / HEAVY_TRACKED of the
# total, far below the 0.1% the report promises.
HEAVY_TRACKED = 100_000


def approx_book_reach(commands: DataFrame, books: DataFrame) -> DataFrame:
    """Per book: an estimate of the distinct users who added it, and the exact adds."""
    adds = with_catalog_flag(
        distinct_by_seq(commands.select("seq", "action", "user_id", "book_id"))
        .where((F.col("action") == "add") & F.col("user_id").isNotNull()),
        books).where(F.col("in_catalog"))
    return adds.groupBy("book_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14)).alias("users"),
        F.count(F.lit(1)).alias("adds"))


def heavy_hitter_books(commands: DataFrame, share: float = HEAVY_SHARE,
                       tracked: int = HEAVY_TRACKED) -> DataFrame:
    """Books drawing at least ``share`` of all adds, found in one pass.

    A frequent-items sketch (``approx_top_k``) keeps at most ``tracked`` counters per
    task and merges them map-side, so memory stays bounded however many books exist.
    Every book at or above ``share`` is reported; the cut is set a little below it so
    the sketch's error cannot drop a true heavy hitter, and well above 0.9 of it so no
    light book gets in.
    """
    adds = (distinct_by_seq(commands.select("seq", "action", "book_id"))
            .where((F.col("action") == "add") & F.col("book_id").isNotNull()))
    k = int(1 / (share * 0.9)) + 1
    summary = adds.agg(F.expr(f"approx_top_k(book_id, {k}, {tracked})").alias("top"),
                       F.count(F.lit(1)).alias("n"))
    return (summary.select(F.explode("top").alias("t"), "n")
            .select(F.col("t.item").cast("bigint").alias("book_id"),
                    F.col("t.count").cast("bigint").alias("adds"), "n")
            .where(F.col("adds") >= F.lit(share * 0.95) * F.col("n"))
            .select("book_id", "adds", (F.col("adds") / F.col("n")).alias("share")))


def approx_distinct_sessions_daily(events: DataFrame) -> DataFrame:
    """Per UTC day: an estimate of the distinct sessions seen, and the exact events."""
    return (distinct_by_seq(events.select("seq", "ts", "session_id"))
            .groupBy(utc_day(F.col("ts")).alias("day"))
            .agg(F.approx_count_distinct("session_id", DISTINCT_RSD).alias("sessions"),
                 F.count(F.lit(1)).alias("events")))


def action_counts_hourly(commands: DataFrame, hour: "F.Column") -> DataFrame:
    """Per hour and action: distinct commands, distinct users and anonymous commands."""
    return (commands.groupBy(hour.alias("window_start"), "action")
            .agg(F.count(F.lit(1)).alias("commands"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_if(F.col("user_id").isNull()).alias("anonymous")))


def reject_summary(cart_rejects: DataFrame, account_rejects: DataFrame) -> DataFrame:
    """Refused requests per UTC day, source (cart or account) and reason."""
    both = (cart_rejects.select("seq", "ts", "reason", F.lit("cart").alias("source"))
            .unionByName(account_rejects.select("seq", "ts", "reason",
                                                F.lit("account").alias("source"))))
    return (both.groupBy(utc_day(F.col("ts")).alias("day"), "source", "reason")
            .agg(F.count(F.lit(1)).alias("count")))
