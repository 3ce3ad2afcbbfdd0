"""Visits, outcomes of views, unpaid baskets and table changes against plain Python versions."""

import datetime as dt

import numpy as np
import pytest

from bindery import schemas
from bindery.functions.time import MICROS_PER_HOUR
from bindery.operators import outcomes, visits
from bindery.plans import replay
from bindery.streaming.cart_state import CartStateStream
from bindery.streaming.outcomes import OutcomeStream

from .conftest import as_rows
from .test_replay import small_shop, table_rows

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def split_visits(rows, silence=dt.timedelta(minutes=30)):
    found, open_visits = [], {}
    for seq, ts, session, path in sorted({(r.seq, r.ts, r.session_id, r.path) for r in rows}):
        visit = open_visits.get(session)
        if visit is None or ts - visit[2] > silence:
            visit = open_visits[session] = [session, ts, ts, 0, path, path]
            found.append(visit)
        visit[2], visit[3], visit[5] = ts, visit[3] + 1, path
    return found


def web_log(spark, moments):
    rows = [(seq, T0 + gap, session, None, "GET", path, None, None) for seq, gap, session, path in moments]
    return spark.createDataFrame(rows, schemas.WEB_REQUESTS)


@pytest.fixture(scope="module")
def edge_log(spark):
    """Requests made up for the tests: silences of exactly 30 minutes and a microsecond more."""
    half, tick = dt.timedelta(minutes=30), dt.timedelta(microseconds=1)
    moments = [(1, 0 * half, "a", "/"), (2, half, "a", "/cart"), (3, 2 * half + tick, "a", "/x"), (3, 2 * half + tick, "a", "/x"),
               (4, 2 * half + tick, "b", "/"), (5, 3 * half + tick, "a", "/y"), (6, 90 * half, "b", "/z"), (7, 90 * half, "b", "/w")]
    return web_log(spark, moments)


@pytest.mark.parametrize("block", [1_000_000, MICROS_PER_HOUR])
def test_visits_end_after_more_than_the_silence(spark, edge_log, block):
    assert as_rows(visits.visit_sessions(edge_log, block_micros=block).collect()) == as_rows(split_visits(edge_log.collect()))


def next_payments(views, payments, within=dt.timedelta(hours=2)):
    for seq, ts, user in sorted(views):
        after = min(((s, t) for s, t, u in payments if u == user and s > seq and ts <= t <= ts + within), default=(None, None))
        yield seq, ts, user, *after


def test_views_served_again_have_one_outcome(spark, tmp_path):
    # A made-up log: an account adds, views and pays every hour for two days.
    books, carts, items, _ = small_shop(spark)
    log = [(3 * hour + step, T0 + dt.timedelta(hours=hour, minutes=10 * step), 77, action, 1, "1")
           for hour in range(48) for step, action in enumerate(("add", "view", "pay"))]
    spark.createDataFrame(log, schemas.CART_COMMANDS).coalesce(1).write.parquet(f"{tmp_path}/in")
    job = OutcomeStream(CartStateStream(spark, books, carts, items, f"{tmp_path}/state"), f"{tmp_path}/state")
    job.run(f"{tmp_path}/in")
    # The same files under lost progress come as the same batch, which is marked already.
    job.checkpoint = f"{tmp_path}/new_progress"
    job.run(f"{tmp_path}/in")
    assert sorted((r.seq, r.pay_seq) for r in job.so_far().collect()) == [(3 * h + 1, 3 * h + 2) for h in range(48)]


def test_outcome_of_a_view_is_the_next_payment_in_time(spark):
    hour = dt.timedelta(hours=1)
    views = [(1, T0, 7), (3, T0 + hour, 7), (9, T0 + 5 * hour, 7), (10, T0, 8)]
    payments = [(2, T0, 7), (5, T0 + 3 * hour, 7), (6, T0 + 3 * hour, 7), (12, T0 + 2 * hour + dt.timedelta(microseconds=1), 8)]
    kind = "seq bigint, ts timestamp, user_id bigint"
    got = outcomes.checkout_outcomes(spark.createDataFrame(views, kind), spark.createDataFrame(payments, kind))
    assert as_rows(got.collect()) == as_rows(next_payments(views, payments))


def test_share_of_unpaid_baskets(spark):
    day, kind = dt.timedelta(days=1), "seq bigint, ts timestamp, user_id bigint"
    adds = [(1, T0, 1), (2, T0 + day, 1), (5, T0 + 3 * day, 1), (6, T0, 2), (7, T0 + day, 3), (8, T0, 4)]
    payments = [(4, T0 + 2 * day, 1), (9, T0 + 2.5 * day, 2), (10, T0 + 3 * day, 4), (11, T0 + 3 * day, 5), (12, T0 + 4 * day, 4)]
    # Baskets: user 1 paid after 2 days and open for 1, user 2 paid after 2, user 3 open for 3, user 4 paid after 3.
    got = outcomes.time_to_payment(spark.createDataFrame(adds, kind), spark.createDataFrame(payments, kind), T0 + 4 * day)
    assert as_rows(got.collect()) == as_rows(
        [(0, 5, 0, 0, 1.0), (1, 5, 0, 1, 1.0), (2, 4, 2, 0, 0.5), (3, 2, 1, 1, 0.25)])
    none = spark.createDataFrame([], kind)
    assert outcomes.time_to_payment(none, none, None).count() == 0


def test_changes_lead_from_the_old_tables_to_the_new(spark, data_dir, tmp_path):
    from . import shop_model
    base = f"{data_dir}/odd"
    tables = {t: table_rows(base, t) for t in ("books", "carts", "cart_items", "cart_commands")}
    old, new = (shop_model.replay(tables["books"], tables["carts"], tables["cart_items"], log)
                for log in ([], tables["cart_commands"]))
    expected = []
    for table, part in (("carts", "heads"), ("cart_items", "lines")):
        for key in {*old[part], *new[part]}:
            a, b = (side[part].get(key) for side in (old, new))
            if a != b or (key in old[part]) != (key in new[part]):
                change = "insert" if key not in old[part] else "delete" if key not in new[part] else "update"
                user, book = (key, None) if table == "carts" else key
                values = (None, None, a and a[1], b and b[1]) if table == "carts" else (a, b, None, None)
                expected.append((table, user, book, new["heads"][user][0], change, *values))
    got = replay.cart_table_changes(spark, base, f"{tmp_path}/changes")
    assert as_rows(got.collect()) == as_rows(expected)
