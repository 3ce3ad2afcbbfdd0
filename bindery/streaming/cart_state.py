"""Keeping the cart tables current from a stream of cart commands.

Every micro-batch is replayed like a whole log (``operators.replay``): in blocks of time, so that
the commands of one very busy account are served by many tasks.  Carts, lines, refusals and
payments are stored as one marked version per batch; a batch whose version is marked already is
skipped after a restart.

Commands that an earlier one may still overtake wait in the version, but the result already shows
the carts as if they were served, so it always covers everything read so far.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import commands as ops
from ..operators import replay as rp
from ..sources.versioned import VersionedStore
from .common import all_versions, batch_version, hold_back, log_stream, run_stream

# Cart commands arrive at most this much (in ts) after the newest command seen.
CART_LATENESS = dt.timedelta(hours=7)

_META = "newest_micros bigint, applied_seq bigint, top_cart_id bigint"


@dataclass
class CartTables:
    """The tables as of everything read so far; every member is a lazy DataFrame."""

    lines: DataFrame      # user_id, book_id, quantity
    heads: DataFrame      # user_id, cart_id, total_amount
    rejects: DataFrame    # seq, ts, user_id, action, reason
    payments: DataFrame   # seq, ts, user_id: accepted payments


class CartStateStream:
    """Carts, lines, refusals and payments kept current from a cart command stream.

    The start state is the snapshot of ``carts`` and ``cart_items``; ``books`` is held fixed.
    ``folder`` holds the versions and the stream's progress; a stream with the same folder goes on
    where the last one stopped.  Each version holds all carts and lines, so few large batches
    write less than many small ones.
    """

    def __init__(self, spark: SparkSession, books: DataFrame, carts: DataFrame, cart_items: DataFrame,
                 folder: str, lateness: dt.timedelta = CART_LATENESS,
                 block_micros: int = rp.DEFAULT_BLOCK_MICROS):
        self.spark, self.books, self.carts, self.cart_items = spark, books, carts, cart_items
        self.store, self.checkpoint = VersionedStore(spark, f"{folder}/state"), f"{folder}/progress"
        self.lateness, self.block_micros = lateness, block_micros

    def _load(self) -> tuple[DataFrame, DataFrame, DataFrame, tuple[int | None, int | None, int]]:
        """Carts, lines and waiting commands of the newest version, and how far it got."""
        latest = self.store.latest()
        if latest is None:
            heads = ops.cart_heads(self.carts)
            top = self.carts.agg(F.max("cart_id")).first()[0] or 0
            return (heads, ops.start_lines(heads, self.cart_items).drop("cart_id"),
                    self.spark.createDataFrame([], schemas.CART_COMMANDS), (None, None, top))
        heads, lines, waiting = (self.store.read(latest[1], name) for name in ("carts", "lines", "waiting"))
        return heads, lines, waiting, tuple(self.store.read(latest[1], "meta").first())

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        """Serve one micro-batch; a batch whose version is already marked is skipped."""
        version = batch_version(batch_id)
        if self.store.find(version) is not None:
            return
        heads, lines, waiting, (newest, applied, top) = self._load()
        # Stored first: the steps below read the batch several times.
        folder = self.store.new_folder(version)
        batch.select(*schemas.CART_COMMANDS.fieldNames()).write.parquet(f"{folder}/received")
        received = self.store.read(folder, "received", schemas.CART_COMMANDS)
        latest = received.agg(F.max(F.unix_micros("ts"))).first()[0]
        newest = max((m for m in (newest, latest) if m is not None), default=None)
        commands = waiting.unionByName(received)
        if applied is not None:
            # Served commands are never overtaken, so what is not above them is a copy.
            commands = commands.where(F.col("seq") > applied)
        ready, held = hold_back(commands, None if newest is None else F.timestamp_micros(F.lit(newest)), self.lateness)
        result = rp.replay(heads, lines, ready, self.books, F.lit(top), self.block_micros)
        carts = result.heads.persist()
        served = ready.agg(F.max("seq")).first()[0]
        meta = (newest, applied if served is None else served, carts.agg(F.max("cart_id")).first()[0] or top)
        self.store.commit(version, batch_id, {
            "carts": carts, "lines": result.lines, "rejects": result.rejects, "payments": result.payments,
            "waiting": ops.distinct_by_seq(held), "meta": self.spark.createDataFrame([meta], _META)}, folder)
        carts.unpersist()
        result.release()

    def run(self, source: str, files_per_batch: int | None = None, once: bool = True):
        """Read the log files in ``source``: those present now, or with ``once=False`` for good."""
        stream = log_stream(self.spark, source, schemas.CART_COMMANDS, files_per_batch)
        return run_stream(stream, self._handle, self.checkpoint, once)

    def settled(self) -> tuple[DataFrame | None, Column]:
        """Accepted payments that no late command can undo, and the moment before which all are known."""
        newest = self._load()[3][0]
        return all_versions(self.store, "payments"), F.timestamp_micros(F.lit(newest)) - F.lit(self.lateness)

    def current(self) -> CartTables:
        """The tables as of everything read so far."""
        heads, lines, waiting, (_, _, top) = self._load()
        # Only the carts of users with waiting commands can still change.
        users = waiting.select("user_id").distinct()
        result = rp.replay(heads.join(users, "user_id", "left_semi"), lines.join(users, "user_id", "left_semi"),
                           waiting, self.books, F.lit(top), self.block_micros)

        def so_far(table: str, newest: DataFrame) -> DataFrame:
            done = all_versions(self.store, table)
            return newest if done is None else done.unionByName(newest)
        return CartTables(lines.join(users, "user_id", "left_anti").unionByName(result.lines),
                          heads.join(users, "user_id", "left_anti").unionByName(result.heads),
                          so_far("rejects", result.rejects), so_far("payments", result.payments))
