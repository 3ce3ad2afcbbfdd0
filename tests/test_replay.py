"""The block-split replay equals a plain sequential model of the shop."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from bindery import schemas
from bindery.operators import commands as ops
from bindery.operators import replay as rp
from bindery.plans import replay as jobs

from . import shop_model


def table_rows(base, name):
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


def outcome(result):
    return {
        "lines": {(r.user_id, r.book_id): r.quantity for r in result.lines.collect()},
        "heads": {r.user_id: (r.cart_id, r.total_amount) for r in result.heads.collect()},
        "rejects": {r.seq: r.reason for r in result.rejects.collect()},
        "baskets": sorted((r.seq, r.user_id, r.book_id, r.quantity) for r in result.baskets.collect()),
    }


def expected(rows):
    model = shop_model.replay(rows["books"], rows["carts"], rows["cart_items"], rows["cart_commands"])
    return {k: model[k] for k in ("lines", "heads", "rejects", "baskets")}


@pytest.mark.parametrize("scale, block", [("sf0.01", 3_600_000_000), ("odd", 60_000_000)])
def test_replay_matches_sequential_model(spark, data_dir, scale, block):
    base = os.path.join(data_dir, scale)
    rows = {t: table_rows(base, t) for t in ("books", "carts", "cart_items", "cart_commands")}
    assert outcome(jobs.replay_log(spark, base, block_micros=block)) == expected(rows)


T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# Small shop, built for these tests.
BOOKS = [(1, "Atlas of Salt", "A. Reed", Decimal("24.00"), None),
         (2, "Brass Harbour", "B. Osei", Decimal("19.50"), "Fiction"),
         (3, "Cold Orchard", "C. Diaz", Decimal("17.00"), "Fiction"),
         (4, "Dust Ledger", "D. Kim", None, ""),
         (5, "East Stair", "E. Novak", Decimal("15.20"), "General"),
         (6, "Fen Lights", "F. Adler", Decimal("1234.50"), "Fiction"),
         (7, "Glass Mile", "G. Sato", Decimal("8.25"), "History"),
         (8, "Hill Weather", "H. Lund", Decimal("11.00"), "Poetry")]
CARTS = [(10, 1, Decimal("0.00")), (20, 2, None), (30, 3, Decimal("5.00"))]
ITEMS = [(100, 10, 2, 2), (101, 10, 5, 3), (102, 10, 4, 1), (103, 20, 99, 1)]
COMMANDS = [
    (1, 1, "add", 2, None), (2, 1, "add", 3, "-4"), (3, 1, "update", 3, "5"),
    (4, 1, "update", 7, "2"), (5, 1, "update", 5, "abc"), (6, 1, "update", 5, "9"),
    (7, 1, "add", 5, "2"), (8, 1, "remove", 4, None), (9, 2, "pay", None, None),
    (10, 2, "update", 99, "4"), (11, 3, "add", 1, "2"), (12, 3, "pay", None, None),
    (13, 3, "pay", None, None), (14, 3, "add", 7, "0"), (15, 4, "add", 99, "1"),
    (16, 5, "view", None, None), (17, None, "add", 1, "1"), (18, 1, "add", 2, "2.5"),
    (18, 1, "add", 2, "2.5"),  # a redelivered copy
]


def small_shop(spark, commands=COMMANDS, minutes=1):
    books = spark.createDataFrame(BOOKS, schemas.BOOKS)
    carts = spark.createDataFrame(CARTS, schemas.CARTS)
    items = spark.createDataFrame(ITEMS, schemas.CART_ITEMS)
    cmds = spark.createDataFrame(
        [(s, T0 + dt.timedelta(minutes=minutes * s), u, a, b, q) for s, u, a, b, q in commands],
        schemas.CART_COMMANDS)
    return books, carts, items, cmds


def run_small(spark, commands=COMMANDS, block=60_000_000, minutes=1):
    books, carts, items, cmds = small_shop(spark, commands, minutes)
    heads = ops.cart_heads(carts)
    lines = ops.start_lines(heads, items).drop("cart_id")
    top = carts.select(F.max("cart_id")).scalar()
    return rp.replay(heads, lines, cmds, books, top, block)


def test_small_log_outcome(spark):
    result = outcome(run_small(spark))
    assert result["lines"] == {(1, 2): 3, (1, 3): 5, (1, 5): 2, (2, 99): 4, (3, 7): 1}
    assert result["heads"] == {1: (10, Decimal("0.00")), 2: (20, None), 3: (30, Decimal("0.00")),
                               5: (31, Decimal("0.00"))}
    assert result["rejects"] == {9: "empty_cart", 13: "empty_cart", 15: "unknown_book",
                                 17: "unauthenticated", 18: "bad_quantity"}
    assert result["baskets"] == [(12, 3, 1, 2)]


@pytest.mark.parametrize("block", [1, 60_000_000, 3_600_000_000 * 24 * 365])
def test_block_length_does_not_change_the_outcome(spark, block):
    assert outcome(run_small(spark, block=block)) == outcome(run_small(spark))


def test_random_logs_match_model(spark):
    import random
    rng = random.Random(7)
    actions = ["add", "add", "add", "update", "remove", "clear", "pay", "view"]
    qtys = [None, "", " ", "1", "2", "3", "0", "-1", "2.5", "abc", "1e2", "Infinity", "007"]
    log = []
    for seq in range(1, 400):
        user = rng.choice([1, 2, 3, 4, 5, 6, None, 1, 1, 1])
        book = rng.choice([1, 2, 3, 4, 5, 8, 99, None, 0])
        log.append((seq, user, rng.choice(actions), book, rng.choice(qtys)))
    log += log[::37]  # redelivered copies
    got = outcome(run_small(spark, log, block=600_000_000))
    rows = {
        "books": [dict(zip(["book_id", "title", "author", "price", "genre"], b)) for b in BOOKS],
        "carts": [dict(zip(["cart_id", "user_id", "total_amount"], c)) for c in CARTS],
        "cart_items": [dict(zip(["cart_item_id", "cart_id", "book_id", "quantity"], i)) for i in ITEMS],
        "cart_commands": [dict(zip(["seq", "user_id", "action", "book_id", "qty_raw"], c)) for c in log],
    }
    assert got == expected(rows)


def test_running_values_of_a_key_across_blocks(spark):
    from bindery.operators.ordered import scan_last
    rows = [(k, seq, None if seq % 5 == 0 else seq * (1 + (k or 0))) for k in (1, 2, None) for seq in range(40)]
    frame = spark.createDataFrame(rows, "k int, seq int, n int").withColumn("_block", F.floor(F.col("seq") / 7))
    got = scan_last(frame, ["k"], "seq", "_block", {"before": F.col("n")}, inclusive=False, sums={"total": F.col("n")})
    expected = set()
    for key in (1, 2, None):
        before, total = None, 0
        for k, seq, n in rows:
            if k == key:
                total += n or 0
                expected.add((k, seq, before, total))
                before = before if n is None else n
    assert {(r.k, r.seq, r.before, r.total) for r in got.collect()} == expected
