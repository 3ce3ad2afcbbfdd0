"""Streams over files arriving in batches equal the batch jobs, across a restart."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bindery import schemas
from bindery.operators import commands as ops
from bindery.operators import replay as rp
from bindery.operators.activity import action_counts_hourly
from bindery.plans import replay
from bindery.streaming.cart_state import CartStateStream
from .test_replay import BOOKS, CARTS, ITEMS, outcome, small_shop


def link_files(spark, order, schema, work, size):
    """Store rows as files of ``size`` rows each; returns the files, in order."""
    for part, start in enumerate(range(0, len(order), size)):
        spark.createDataFrame(order[start:start + size], schema).coalesce(1).write.parquet(f"{work}/in/batch-{part:03d}")
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(f"{work}/in") for f in fs if f.endswith(".parquet"))


@pytest.mark.parametrize("lateness", [dt.timedelta(hours=7), dt.timedelta(minutes=90)])
def test_cart_stream_equals_replay_across_restarts(spark, lateness):
    books, carts, items, cmds = small_shop(spark, minutes=90)
    # Deliver in stored order with some rows late and one copy in a later file.
    rows = sorted(cmds.collect(), key=lambda r: r.seq)
    order = rows[:5] + rows[6:7] + [rows[5]] + rows[7:] + [rows[-2]]
    work = tempfile.mkdtemp(prefix="stream-test-")
    files = link_files(spark, order, schemas.CART_COMMANDS, work, 6)
    flat = os.path.join(work, "flat")
    os.makedirs(flat)
    heads = ops.cart_heads(carts)
    lines = ops.start_lines(heads, items).drop("cart_id")
    top = carts.agg({"cart_id": "max"}).first()[0]
    for stop in (len(files) // 2, len(files)):
        for path in files[len(os.listdir(flat)):stop]:
            os.link(path, os.path.join(flat, f"{len(os.listdir(flat)):04d}.parquet"))
        job = CartStateStream(spark, books, carts, items, os.path.join(work, "state"), lateness)
        job.run(flat, files_per_batch=1)
        streamed = job.current()
        read = spark.createDataFrame(order[:6 * stop], schemas.CART_COMMANDS)
        batch = outcome(rp.replay(heads, lines, read, books, F.lit(top), 600_000_000))
        assert {(r.user_id, r.book_id): r.quantity for r in streamed.lines.collect()} == batch["lines"]
        assert {r.user_id: (r.cart_id, r.total_amount) for r in streamed.heads.collect()} == batch["heads"]
        assert {r.seq: r.reason for r in streamed.rejects.collect()} == batch["rejects"]
        assert {r.seq for r in streamed.payments.collect()} == {b[0] for b in batch["baskets"]}


def test_marked_batch_of_a_busy_account_is_served_once(spark, tmp_path):
    # Made up: one account that adds the same book every ten minutes for four days.
    books, carts, items, _ = small_shop(spark)
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(seq, start + dt.timedelta(minutes=10 * seq), 77, "add", 1, "2") for seq in range(600)],
                                schemas.CART_COMMANDS)
    log.coalesce(1).write.parquet(f"{tmp_path}/in")
    job = CartStateStream(spark, books, carts, items, f"{tmp_path}/state")
    job.run(f"{tmp_path}/in")
    # The same files under lost progress come as the same batch, which is marked already.
    job.checkpoint = f"{tmp_path}/new_progress"
    job.run(f"{tmp_path}/in")
    assert [(r.book_id, r.quantity) for r in job.current().lines.where("user_id = 77").collect()] == [(1, 1200)]
    assert job.store.manifest().count() == 1


def deliver_in_two_runs(spark, data_dir, table, folder, run):
    """Store a sample log as several files, run on the first half of them, then on all."""
    log = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{table}.parquet")).orderBy("ts", "seq").collect()
    return deliver_log(spark, log, table, folder, run)


def deliver_log(spark, log, table, folder, run):
    step = len(log) // 4 + 1
    target = os.path.join(folder, f"{table}.parquet")
    for part in range(4):
        (spark.createDataFrame(log[part * step:(part + 1) * step], schemas.TABLES[table])
         .coalesce(1).write.mode("append").parquet(target))
        if part % 2:
            result = run()
    return result
