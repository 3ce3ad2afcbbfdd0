"""Visits of browser sessions, from the raw request log read as a stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.visits import SILENCE, visit_columns, visit_sessions
from .common import log_stream

# No request arrives more than two hours (in ts) after the newest one seen.  A second more,
# because a request exactly at the bound would count as too late.
REQUEST_LATENESS = "7201 seconds"

_VISITS = ("session_id string, first_ts timestamp, last_ts timestamp, requests bigint, entry_path string, "
           "exit_path string")


def visits_stream(requests: DataFrame, silence: dt.timedelta = SILENCE, lateness: str = REQUEST_LATENESS) -> DataFrame:
    """Visits as session windows, each given once, when no request can join it any more."""
    unique = requests.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["seq"])
    # Session windows that only touch are one, so exactly this silence does not end a visit.
    gap = f"{silence // dt.timedelta(microseconds=1)} microseconds"
    visits = unique.groupBy("session_id", F.session_window("ts", gap)).agg(*visit_columns())
    return visits.drop("session_window")


def run_visits(spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int | None = None):
    """Append ended visits to Parquet files in ``output``; returns when caught up."""
    stream = log_stream(spark, source, schemas.WEB_REQUESTS, files_per_batch)
    query = (visits_stream(stream).writeStream.format("parquet").outputMode("append").option("path", output)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def visits_so_far(spark: SparkSession, output: str, log: DataFrame) -> DataFrame:
    """Ended visits from the stream's output, plus those that may still go on.

    The latter are split from ``log``, the requests read so far, after each session's last
    ended visit.
    """
    ended = spark.read.schema(_VISITS).parquet(output)
    until = ended.groupBy("session_id").agg(F.max("last_ts").alias("_until"))
    rest = (log.join(until, "session_id", "left").where(F.col("_until").isNull() | (F.col("ts") > F.col("_until")))
            .select(*log.columns))
    return ended.unionByName(visit_sessions(rest))
