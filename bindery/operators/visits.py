"""Visits: stretches of a browser session without a long silence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_HOUR, time_block
from .commands import distinct_by_seq
from .ordered import scan_last

# A visit ends when its session sends nothing for longer than this.
SILENCE = dt.timedelta(minutes=30)


def visit_columns() -> list[Column]:
    """What is told of a visit, as aggregates over its requests."""
    moment = F.struct("ts", "seq")
    return [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("requests"),
            F.min_by("path", moment).alias("entry_path"), F.max_by("path", moment).alias("exit_path")]


def visit_sessions(requests: DataFrame, silence: dt.timedelta = SILENCE, block_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Split each browser session into visits, which end after more than ``silence``.

    The request before each one is found by ordered scans that cut a session into blocks of time,
    so a session with a large share of all requests is spread over tasks.
    """
    rows = (distinct_by_seq(requests.select("seq", "ts", "session_id", "path"))
            .withColumn("_block", time_block(F.col("ts"), block_micros)))
    rows = scan_last(rows, ["session_id"], "seq", "_block", {"_before": F.col("ts")}, inclusive=False)
    begins = F.col("_before").isNull() | (F.col("ts") > F.col("_before") + F.lit(silence))
    rows = scan_last(rows, ["session_id"], "seq", "_block", {"_visit": F.when(begins, F.col("seq"))})
    return rows.groupBy("session_id", "_visit").agg(*visit_columns()).drop("_visit")
