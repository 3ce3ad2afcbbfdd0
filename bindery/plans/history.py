"""History jobs over the replayed cart log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import commands as ops
from ..operators import history
from ..operators import replay as rp
from ..sources.tables import read_table
from .replay import replay_log


def cart_line_history(spark: SparkSession, base: str,
                      block_micros: int = rp.DEFAULT_BLOCK_MICROS) -> DataFrame:
    """Every change to every cart line over the replayed log."""
    heads = ops.cart_heads(read_table(spark, base, "carts"))
    start = ops.start_lines(heads, read_table(spark, base, "cart_items")).drop("cart_id")
    return history.line_history(replay_log(spark, base, block_micros=block_micros), start,
                                block_micros)


def bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of books bought together in at least two accepted payments."""
    return history.bought_together(replay_log(spark, base).baskets)
