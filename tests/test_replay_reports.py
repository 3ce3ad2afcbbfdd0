"""Values of the reports over stored and replayed carts, against the sequential shop model."""

import os
from collections import Counter, defaultdict
from datetime import timezone
from decimal import Decimal

import pytest

from bindery.plans import activity, carts, replay

from . import shop_model
from .test_replay import table_rows


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def rows(base):
    return {t: table_rows(base, t) for t in ("books", "carts", "cart_items", "cart_commands", "users", "account_events")}


@pytest.fixture(scope="module")
def model(rows):
    return shop_model.replay(rows["books"], rows["carts"], rows["cart_items"], rows["cart_commands"])


@pytest.fixture(scope="module")
def sent(rows):
    return {c["seq"]: c for c in rows["cart_commands"]}


@pytest.fixture(scope="module")
def catalog(rows):
    return {b["book_id"]: b for b in rows["books"]}


def day(moment):
    return moment.astimezone(timezone.utc).date()


def value(book, quantity):
    return (book["price"] or Decimal(0)) * (quantity or 0)


def test_cart_summary(spark, base, rows, catalog):
    lines = defaultdict(list)
    for i in sorted(rows["cart_items"], key=lambda i: i["cart_item_id"]):
        if i["book_id"] in catalog:
            book = catalog[i["book_id"]]
            lines[i["cart_id"]].append((i["cart_item_id"], i["book_id"], book["title"], book["price"], i["quantity"]))
    expected = {c["cart_id"]: (c["user_id"], lines[c["cart_id"]], len(lines[c["cart_id"]]),
                               c["total_amount"] or Decimal(0), f"{c['total_amount'] or Decimal(0):.2f}")
                for c in rows["carts"]}
    got = {r.cart_id: (r.user_id, [tuple(i) for i in r["items"]], r.item_count, r.total, r.total_text)
           for r in carts.cart_summary(spark, base).collect()}
    assert got == expected


def test_replayed_cart_summary(spark, base, model, catalog):
    lines = defaultdict(list)
    for (user, book), quantity in model["lines"].items():
        if book in catalog:
            lines[user].append((book, catalog[book]["title"], catalog[book]["price"], quantity))
    expected = {user: (cart, sorted(lines[user]), total or Decimal(0),
                       sum((value(catalog[b], q) for b, _, _, q in lines[user]), Decimal(0)), bool(lines[user]))
                for user, (cart, total) in model["heads"].items()}
    got = {r.user_id: (r.cart_id, [tuple(i) for i in r["items"]], r.stored_total, r.computed_total, r.ready)
           for r in replay.replayed_cart_summary(spark, base).collect()}
    assert got == expected


def test_book_funnel(spark, base, model, sent, catalog):
    adds, paid = defaultdict(list), defaultdict(list)
    for seq, c in sent.items():
        if c["action"] == "add" and seq not in model["rejects"]:
            adds[c["book_id"]].append(c["user_id"])
    for _, _, book, quantity in model["baskets"]:
        paid[book].append(quantity or 0)
    expected = {b: (len(users), len(set(users)), sum(paid[b]), len(paid[b])) for b, users in adds.items() if b in catalog}
    got = {r.book_id: (r.adds, r.adders, r.paid_units, r.paid_baskets) for r in replay.book_funnel(spark, base).collect()}
    assert got == expected


def test_daily_paid_revenue(spark, base, model, sent, catalog):
    days = defaultdict(list)
    for seq, _, book, quantity in model["baskets"]:
        days[day(sent[seq]["ts"])].append((seq, quantity or 0, value(catalog[book], quantity)))
    expected = {d: (len({s for s, _, _ in b}), sum(q for _, q, _ in b), sum(v for _, _, v in b)) for d, b in days.items()}
    got = {r.day: (r.payments, r.units, r.revenue) for r in replay.daily_paid_revenue(spark, base).collect()}
    assert got == expected


def test_user_cart_activity(spark, base, model, sent):
    users = defaultdict(list)
    for c in sent.values():
        if c["user_id"] is not None:
            users[c["user_id"]].append(c)
    expected = {}
    for user, log in users.items():
        served = Counter(c["action"] for c in log if c["seq"] not in model["rejects"])
        expected[user] = (len(log), len(log) - served.total(), served["add"], served["pay"],
                          min(c["ts"] for c in log).timestamp(), max(c["ts"] for c in log).timestamp())
    got = {r.user_id: (r.commands, r.refused, r.adds, r.payments, r.first_ts.timestamp(), r.last_ts.timestamp())
           for r in replay.user_cart_activity(spark, base).collect()}
    assert got == expected


def test_reject_summary(spark, base, rows, model, sent):
    expected = Counter((day(sent[seq]["ts"]), "cart", reason) for seq, reason in model["rejects"].items())
    taken = {u["email"].lower() for u in rows["users"] if u["email"]}
    for _, e in sorted({e["seq"]: e for e in rows["account_events"]}.items()):
        if e["action"] == "register":
            if not (e["name"] and e["email"] and e["credential"]):
                expected[day(e["ts"]), "account", "missing_fields"] += 1
            elif e["email"].lower() in taken:
                expected[day(e["ts"]), "account", "duplicate_email"] += 1
            else:
                taken.add(e["email"].lower())
    got = {(r.day, r.source, r.reason): r["count"] for r in activity.reject_summary(spark, base).collect()}
    assert got == expected
