"""Hourly command counts as a live view fed by the command stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.time import utc_hour_start
from ..operators.activity import action_counts_hourly
from .common import log_stream

# No command arrives more than this long (in ts) after the newest one seen.
COMMAND_LATENESS = "7 hours"


def hourly_counts_stream(commands: DataFrame, lateness: str = COMMAND_LATENESS) -> DataFrame:
    """Per UTC hour and action: commands, distinct users and anonymous commands.

    Copies are dropped by seq within the watermark, then two chained windowed
    aggregations count commands per (hour, action, user) and roll those up per
    (hour, action).  In append mode an hour is emitted once, when the watermark has
    passed its end, so no row for it can still arrive.
    """
    unique = commands.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["seq"])
    per_user = (unique.groupBy(F.window("ts", "1 hour").alias("w"), "action", "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_user.groupBy(F.window(F.window_time("w"), "1 hour").alias("hour"), "action")
            .agg(F.sum("n").alias("commands"), F.count("user_id").alias("users"),
                 F.sum(F.when(F.col("user_id").isNull(), F.col("n")).otherwise(0)).alias("anonymous"))
            .select(F.col("hour.start").alias("window_start"), "action",
                    F.col("commands").cast("bigint").alias("commands"),
                    F.col("users").cast("bigint").alias("users"),
                    F.col("anonymous").cast("bigint").alias("anonymous")))


def run_hourly_counts(spark: SparkSession, folder: str, output: str, checkpoint: str,
                      files_per_batch: int | None = None):
    """Append finished hours to Parquet files in ``output``; returns when caught up."""
    stream = log_stream(spark, folder, schemas.CART_COMMANDS, files_per_batch)
    query = (hourly_counts_stream(stream).writeStream.format("parquet")
             .outputMode("append").option("path", output)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def hourly_counts_so_far(spark: SparkSession, output: str, log: DataFrame) -> DataFrame:
    """Finished hours from the stream's output, plus the hours still open.

    Open hours (not yet emitted because rows for them could still arrive) are counted
    from ``log``, the commands read so far.
    """
    done = spark.read.schema(
        "window_start timestamp, action string, commands bigint, users bigint, anonymous bigint"
    ).parquet(output)
    # Hours are emitted in time order, so the open ones all follow the last emitted hour;
    # the bound is pushed down to the file scan.
    bound = done.select(F.coalesce(F.max("window_start") + F.expr("INTERVAL 1 HOUR"),
                                   F.lit("0001-01-01").cast("timestamp"))).scalar()
    open_rows = log.where(F.col("ts") >= bound).distinct()
    return done.unionByName(action_counts_hourly(open_rows, utc_hour_start(F.col("ts"))))
