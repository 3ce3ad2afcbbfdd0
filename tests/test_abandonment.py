import datetime as dt
from collections import defaultdict
from decimal import Decimal

from bindery.plans import replay
from bindery.sources.tables import read_table


def test_abandoned_carts_follow_from_the_carts_of_that_moment(spark, data_dir):
    base, moment = f"{data_dir}/sf0.001", dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    prices = {r["book_id"]: r["price"] or Decimal(0) for r in read_table(spark, base, "books").collect()}
    emails = {r["user_id"]: r["email"] for r in read_table(spark, base, "users").collect()}
    # Seconds since 1970, so the test does not depend on the machine's time zone.
    last = defaultdict(int)
    for user, ts in read_table(spark, base, "cart_commands").selectExpr("user_id", "unix_micros(ts)").collect():
        if ts < moment.timestamp() * 1e6:
            last[user] = max(last[user], ts)
    expected = defaultdict(lambda: [0, 0, Decimal(0)])
    for r in replay.carts_as_of(spark, base, moment).collect():
        if r["book_id"] in prices and last.get(r["user_id"], 0) < (moment - dt.timedelta(days=14)).timestamp() * 1e6:
            held = expected[r["user_id"]]
            held[0] += 1
            held[1] += r["quantity"] or 0
            held[2] += prices[r["book_id"]] * (r["quantity"] or 0)
    rows = replay.cart_abandonment(spark, base).collect()
    assert len(rows) == len(expected) > 0
    for r in rows:
        assert [r["lines"], r["units"] or 0, r["value"] or 0] == expected[r["user_id"]]
        assert r["email"] == emails.get(r["user_id"])
        assert r["cart_id"] is not None
