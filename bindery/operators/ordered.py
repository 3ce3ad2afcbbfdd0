"""Ordered scans that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key into one task.
For a shop log where one account (a kiosk, a bot) sends a third of all requests, that
task alone would scan a third of the data.  The scans here cut each key's rows into
*blocks*: a caller-supplied block number that never decreases as the order column
grows (for the shop's logs, a fixed-length time block of ``ts``).  Each block is
scanned by its own window; a small per-key table of block summaries carries values
from one block to the next, and is joined back to the block's rows.  No window
partition ever holds more than one block of one key.

Results do not depend on the block length; only the work per task does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def number_rows(df: DataFrame, order: Sequence[Column | str], out: str) -> DataFrame:
    """Add ``out`` = 1, 2, 3, ... following ``order`` over the whole frame.

    The frame is range-partitioned by ``order`` (Spark samples the boundaries), each
    range is numbered by its own window, and every range is shifted by the number of
    rows in the ranges before it.  The shift table holds one row per range, so it is
    broadcast.  Rows that tie on ``order`` are numbered in an arbitrary order.
    """
    # Stored first: counted and numbered rows must agree on their range, and Spark may merge
    # or cut partitions differently each time it computes them.
    ranged = cut_lineage(df.orderBy(*order).withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    shifts = sizes.select(
        "_range",
        F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_shift"))
    return (local.join(F.broadcast(shifts), "_range")
            .withColumn(out, (F.col("_local") + F.col("_shift")).cast("bigint"))
            .drop("_range", "_local", "_shift"))


def _parts(df: DataFrame, keys: Sequence[str], block: str) -> DataFrame:
    """Add ``_part``, the block of a key as one value.

    Parts with a NULL key field equal each other, so a plain equality join finds them and
    the rows keep the partitioning of their window.
    """
    return df.withColumn("_part", F.struct(*keys, F.col(block).alias("_at")))


def _scan(df: DataFrame, keys: Sequence[str], order: str, block: str,
          values: dict[str, Column], forward: bool, inclusive: bool, sums: dict[str, Column]) -> DataFrame:
    names = {out: f"_v{i}" for i, out in enumerate(values)}
    totals = {out: f"_s{i}" for i, out in enumerate(sums)}
    rows = _parts(df.select("*", *[col.alias(names[out]) for out, col in values.items()],
                            *[F.coalesce(col, F.lit(0)).alias(totals[out]) for out, col in sums.items()]), keys, block)
    # A backward scan reads its rows in falling order, so that frames only ever grow.
    direction, block_pick = (F.asc, F.max_by) if forward else (F.desc, F.min_by)
    within = Window.partitionBy("_part").orderBy(direction(order)).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    up_to = Window.partitionBy("_part").orderBy(direction(order)).rowsBetween(Window.unboundedPreceding, 0)
    scanned = rows.select("*", *[F.last(v, ignorenulls=True).over(within).alias(f"{v}_in") for v in names.values()],
                          *[F.sum(s).over(up_to).alias(f"{s}_in") for s in totals.values()])
    # Needs no window: Spark reads only the columns used here and combines them before the shuffle.
    summary = rows.groupBy("_part").agg(*[
        block_pick(v, F.when(F.col(v).isNotNull(), F.col(order))).alias(f"{v}_b")
        for v in names.values()], *[F.sum(s).alias(f"{s}_b") for s in totals.values()])
    across = Window.partitionBy(*[F.col("_part")[k] for k in keys]).orderBy(
        direction(F.col("_part")["_at"])).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("_part", *[F.last(f"{v}_b", ignorenulls=True).over(across).alias(f"{v}_c")
                                      for v in names.values()],
                           *[F.coalesce(F.sum(f"{s}_b").over(across), F.lit(0)).alias(f"{s}_c") for s in totals.values()])
    return scanned.join(carry, "_part", "left").select(
        *df.columns, *[F.coalesce(f"{v}_in", f"{v}_c").alias(out) for out, v in names.items()],
        *[(F.col(f"{s}_in") + F.col(f"{s}_c")).alias(out) for out, s in totals.items()])


def scan_last(df: DataFrame, keys: Sequence[str], order: str, block: str,
              values: dict[str, Column], inclusive: bool = True,
              sums: dict[str, Column] | None = None) -> DataFrame:
    """For each ``out: value`` pair, add ``out``: the last non-NULL ``value`` at or
    before each row (by ``order``) among the rows of the same ``keys``.

    With ``inclusive=False`` the row itself is skipped.  ``block`` must never decrease
    as ``order`` grows within a key; NULL is a key like any other.  A value may be a
    struct, to carry several columns from the same row.  ``sums`` adds, in the same way, the sum
    of a value (NULL as 0) over the rows at or before each row.  All values share one pass.
    """
    return _scan(df, keys, order, block, values, True, inclusive, sums or {})


def scan_next(df: DataFrame, keys: Sequence[str], order: str, block: str,
              values: dict[str, Column], inclusive: bool = True) -> DataFrame:
    """The mirror image of ``scan_last``: the first non-NULL value at or after each row."""
    return _scan(df, keys, order, block, values, False, inclusive, {})


def running_sum(df: DataFrame, keys: Sequence[str], order: str, block: str,
                value: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` (NULL as 0) over the rows at or before each row."""
    return scan_last(df, keys, order, block, {}, sums={out: value})
