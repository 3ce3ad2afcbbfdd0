"""Retention and price change jobs against plain Python over small invented sales."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from bindery import schemas
from bindery.operators import sales
from bindery.plans import carts, replay
from bindery.plans import sales as jobs

UTC = dt.timezone.utc
START, END = dt.datetime(2026, 3, 2, tzinfo=UTC), dt.datetime(2026, 6, 1, tzinfo=UTC)
BASKETS = "seq bigint, ts timestamp, user_id bigint, book_id bigint, quantity bigint, line_value decimal(38,2)"


def utc(value):
    return value.astimezone(UTC)


def test_buyer_retention(spark):
    def at(day):
        return START + dt.timedelta(days=day)
    rows = [(1, at(0), 1, 1, 1, Decimal(5)), (1, at(0), 1, 2, 1, Decimal(2)), (2, at(6.99), 2, 1, 1, Decimal(1)),
            (3, at(14), 1, 1, 2, Decimal(10)), (4, at(15), 1, 1, 1, Decimal(5)), (5, at(7), 3, 1, 0, Decimal(0))]
    got = {(r.cohort_week.isoformat(), r.weeks_later): tuple(r)[2:]
           for r in sales.buyer_retention(spark.createDataFrame(rows, BASKETS)).collect()}
    assert got == {
        ("2026-03-02", 0): (2, 2, 2, Decimal(8), 1.0), ("2026-03-02", 1): (2, 0, 0, Decimal(0), 0.0),
        ("2026-03-02", 2): (2, 1, 2, Decimal(15), 0.5),
        ("2026-03-09", 0): (1, 1, 1, Decimal(0), 1.0), ("2026-03-09", 1): (1, 0, 0, Decimal(0), 0.0)}
    assert sales.buyer_retention(spark.createDataFrame([], BASKETS)).count() == 0


def test_price_change_response_equals_a_scan_of_all_sales(spark):
    rng = random.Random(5)
    def moment():
        return START + dt.timedelta(hours=12 * rng.randrange(-10, 200))
    changes = [(i, rng.randrange(1, 6), moment(), rng.choice([None, Decimal(3)]), Decimal(i)) for i in range(60)]
    changes += [(100, 1, START, Decimal(1), Decimal(2)), (101, 1, START, Decimal(1), None)]
    sold = [(i, START + dt.timedelta(hours=12 * rng.randrange(0, 182)), 1, rng.randrange(1, 6), rng.randrange(4),
             Decimal(0)) for i in range(800)]
    books = spark.createDataFrame([(b, None, None, None, None) for b in range(1, 5)], schemas.BOOKS)
    frame = sales.price_change_response(spark.createDataFrame(changes, schemas.PRICE_CHANGES), books,
                                        spark.createDataFrame(sold, BASKETS), START, END)
    last = {}
    for c in sorted(changes):
        last[c[1], c[2]] = c
    want, span = {}, dt.timedelta(days=14)
    for cid, book, at, old, new in last.values():
        if book == 5 or not START <= at < END:
            continue
        others = [t for b, t in last if b == book]
        low = max([START, at - span, *[t for t in others if t < at]])
        high = min([END, at + span, *[t for t in others if t > at]])
        before = sum(s[4] for s in sold if s[3] == book and low <= s[1] < at)
        after = sum(s[4] for s in sold if s[3] == book and at <= s[1] < high)
        d1, d2 = (at - low) / dt.timedelta(days=1), (high - at) / dt.timedelta(days=1)
        want[cid] = (d1, d2, before, after, before * (old or 0), after * (new or 0),
                     pytest.approx(after / d2 - before / d1) if d1 and d2 else None)
    got = {r.change_id: tuple(r)[4:] for r in frame.collect()}
    assert got == want and 101 in got and 100 not in got


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_exposure_moves_totals_by_the_price_difference(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    prices = {r.book_id: r.price or 0 for r in spark.read.parquet(f"{base}/books.parquet").collect()}
    planned = [r for r in spark.read.parquet(f"{base}/price_changes.parquet").collect()
               if utc(r.effective_at) >= END and r.book_id in prices]
    held, total = defaultdict(int), {}
    for r in carts.cart_lines(spark, base).collect():
        held["stored", r.cart_id, r.id] += r.qty or 0
    for r in carts.cart_totals(spark, base).collect():
        total["stored", r.cart_id] = r.computed_total
    for r in replay.replayed_cart_summary(spark, base, write=False).collect():
        total["replayed", r.cart_id] = r.computed_total
        for item in r["items"]:
            held["replayed", r.cart_id, item.book_id] += item.qty or 0
    want = {}
    for c in planned:
        step = (c.new_price or 0) - prices[c.book_id]
        for (state, cart, book), n in held.items():
            if book == c.book_id and n * step and (state, cart) in total:
                want[c.change_id, state, cart] = (n, total[state, cart], total[state, cart] + n * step, n * step)
    got = {(r.change_id, r.state, r.cart_id): tuple(r)[5:] for r in jobs.price_change_exposure(spark, base).collect()}
    assert got == want and got
