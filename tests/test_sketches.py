"""Approximate jobs stay within their promised error of the exact answers."""

import os

from pyspark.sql import functions as F

from bindery.operators import activity, carts
from bindery.plans import carts as cart_jobs
from bindery.sources.tables import read_table


def test_book_reach_and_sessions_close_to_exact(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    cmds, books = read_table(spark, base, "cart_commands"), read_table(spark, base, "books")
    approx = {r.book_id: (r.users, r.adds) for r in activity.approx_book_reach(cmds, books).collect()}
    adds = (cmds.distinct().where("action = 'add' AND user_id IS NOT NULL AND book_id > 0")
            .join(books.select("book_id"), "book_id", "left_semi"))
    exact = {r.book_id: (r.u, r.n) for r in adds.groupBy("book_id").agg(
        F.count_distinct("user_id").alias("u"), F.count(F.lit(1)).alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for book, (users, n) in approx.items():
        assert n == exact[book][1]
        assert abs(users - exact[book][0]) <= max(2, 0.05 * exact[book][0])
    events = read_table(spark, base, "account_events")
    days = {r.day: r.sessions for r in activity.approx_distinct_sessions_daily(events).collect()}
    truth = {r.day: r.s for r in events.distinct().groupBy(F.to_date("ts").alias("day")).agg(
        F.count_distinct("session_id").alias("s")).collect()}
    for day, s in truth.items():
        assert abs(days[day] - s) <= max(2, 0.03 * s)


def test_heavy_hitters_bounds(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    cmds = read_table(spark, base, "cart_commands")
    adds = cmds.distinct().where("action = 'add' AND book_id IS NOT NULL")
    n = adds.count()
    exact = {r.book_id: r["count"] for r in adds.groupBy("book_id").count().collect()}
    got = {r.book_id: r.adds for r in activity.heavy_hitter_books(cmds).collect()}
    for book, c in exact.items():
        if c >= 0.01 * n:
            assert book in got
        if c < 0.009 * n:
            assert book not in got
    for book, est in got.items():
        assert abs(est - exact[book]) <= 0.001 * n


def test_quantiles_rank_within_one_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    ready = cart_jobs.checkout_ready(spark, base)
    values = sorted(r.computed_total for r in ready.collect())
    n = len(values)
    for row in carts.cart_value_quantiles(ready).collect():
        assert row.n == n
        ranks = [i for i, v in enumerate(values, start=1) if v == row.value]
        assert ranks and min(abs(r - row.p * n) for r in ranks) <= 0.01 * n + 1


def test_quantiles_of_no_carts(spark):
    empty = spark.createDataFrame([], "cart_id long, user_id long, stored_total decimal(12,2), "
                                      "computed_total decimal(38,2)")
    rows = carts.cart_value_quantiles(empty).collect()
    assert [(r.p, r.value, r.n) for r in rows] == [(0.5, None, 0), (0.9, None, 0), (0.99, None, 0)]
