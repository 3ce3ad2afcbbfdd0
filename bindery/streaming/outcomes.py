"""Views and the payments that follow them, while the command log streams in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.outcomes import WITHIN, cart_views, checkout_outcomes
from ..sources.versioned import VersionedStore
from .cart_state import CartStateStream
from .common import batch_version, log_stream, run_stream

_VIEWS = "seq bigint, ts timestamp, user_id bigint"
_OUTCOMES = _VIEWS + ", pay_seq bigint, pay_ts timestamp"


class OutcomeStream:
    """Outcomes of views, kept below ``folder`` next to the payments of ``carts``.

    Each micro-batch pairs the views whose outcome nothing can change any more and appends them to
    the table of outcomes; the others wait for a later batch.  Views and payments meet in blocks of
    time, so a busy user is spread over tasks.
    """

    def __init__(self, carts: CartStateStream, folder: str, within: dt.timedelta = WITHIN):
        self.spark: SparkSession = carts.spark
        self.carts, self.within = carts, within
        self.output, self.checkpoint = f"{folder}/outcomes", f"{folder}/outcome_progress"
        self.store = VersionedStore(self.spark, f"{folder}/waiting_views")

    def _waiting(self) -> DataFrame:
        latest = self.store.latest()
        return self.store.read(latest[1], "waiting") if latest else self.spark.createDataFrame([], _VIEWS)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        """Pair the views of one micro-batch; a batch that is marked already is skipped."""
        version = batch_version(batch_id)
        if self.store.find(version) is not None:
            return
        folder = self.store.new_folder(version)
        cart_views(batch).write.parquet(f"{folder}/received")
        views = self._waiting().unionByName(self.store.read(folder, "received", _VIEWS))
        payments, known = self.carts.settled()
        final = F.col("ts") + F.lit(self.within) < known
        first = views.agg(F.min("ts").alias("_first"))
        near = payments.join(F.broadcast(first), F.col("ts") >= F.col("_first")).drop("_first")
        # A batch that stops before its marker is paired again; ``so_far`` drops the copies.
        checkout_outcomes(views.where(final), near, self.within).write.mode("append").parquet(self.output)
        self.store.commit(version, batch_id, {"waiting": views.where(~final).distinct()}, folder)

    def run(self, source: str, files_per_batch: int | None = None) -> None:
        """Serve the commands in ``source``, then pair its views; returns when caught up."""
        self.carts.run(source, files_per_batch)
        run_stream(log_stream(self.spark, source, schemas.CART_COMMANDS, files_per_batch), self._handle, self.checkpoint)

    def so_far(self) -> DataFrame:
        """Outcomes of all views read so far: final ones, and those of the views that still wait."""
        waiting = checkout_outcomes(self._waiting(), self.carts.current().payments, self.within)
        if self.store.latest() is None:
            return waiting
        return self.spark.read.schema(_OUTCOMES).parquet(self.output).distinct().unionByName(waiting)
