"""Traffic and demand summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_hour_start
from ..operators import activity as act
from ..operators import accounts as acc
from ..operators.commands import distinct_by_seq
from ..sources.tables import read_table
from .replay import replay_log


def approx_book_reach(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct adders and exact adds per book."""
    return act.approx_book_reach(read_table(spark, base, "cart_commands"), read_table(spark, base, "books"))


def heavy_hitter_books(spark: SparkSession, base: str) -> DataFrame:
    """Books drawing a large share of adds."""
    return act.heavy_hitter_books(read_table(spark, base, "cart_commands"))


def approx_distinct_sessions_daily(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct sessions and exact events per day."""
    return act.approx_distinct_sessions_daily(read_table(spark, base, "account_events"))


def action_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Commands, users and anonymous commands per hour and action (batch form)."""
    commands = distinct_by_seq(read_table(spark, base, "cart_commands"))
    return act.action_counts_hourly(commands, utc_hour_start(F.col("ts")))


def reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Refused cart commands and registrations per day and reason."""
    cart = replay_log(spark, base).rejects
    account = acc.register(read_table(spark, base, "users"),
                           read_table(spark, base, "account_events")).refused
    return act.reject_summary(cart, account)
