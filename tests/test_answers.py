"""Answers to raw requests served in order, the steps of sessions, and repaired carts."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from bindery import schemas
from bindery.operators.repair import repair_carts
from bindery.plans import quality

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
FORM = "application/x-www-form-urlencoded"
TABLES = {
    "books": [(1, "One", None, Decimal(5), None), (2, "Two", None, None, None)],
    "users": [(7, "Ann", "ann@example.com", "tok", None)],
    "carts": [(1, 7, None), (2, 9, None)],
    "cart_items": [(1, 1, 99, 1), (2, 2, 2, 0)],  # user 7 holds a missing book, user 9 a real one
}
# Made-up requests: session, user, method, path, content type, body, then the expected answer.
REQUESTS = [
    ("a", None, "GET", "/?x=1", None, None, (200, None)),
    ("a", None, "GET", "/cart", None, None, (302, "/login")),
    ("a", None, "POST", "/login", FORM, "email=ann@example.com&password=no", (200, None)),
    ("a", None, "POST", "/Login/", FORM, "email=Ann@example.com&password=tok", (302, "/")),
    ("a", 7, "GET", "/checkout", None, None, (302, "/cart")),
    ("a", 7, "POST", "/cart/add", FORM, "qty=1", (500, None)),
    ("a", 7, "POST", "/cart/add", FORM, "bookId=&qty=1", (404, None)),
    ("a", 7, "POST", "/cart/add", FORM, "bookId=1&qty=1.5", (500, None)),
    ("a", 7, "POST", "/cart/add", FORM, "bookId=1&qty=2", (302, "/cart")),
    ("a", 7, "HEAD", "/checkout", None, None, (200, None)),
    ("a", 7, "POST", "/cart/update", FORM, "id=1&qty=0", (302, "/cart")),
    ("a", 7, "GET", "/checkout", None, None, (302, "/cart")),
    ("a", 7, "POST", "/checkout/pay", None, None, (302, "/cart")),
    ("b", 9, "GET", "/checkout", None, None, (200, None)),
    ("b", 9, "POST", "/checkout/pay", None, None, (200, None)),
    ("b", 9, "GET", "/checkout", None, None, (302, "/cart")),
    ("b", 9, "GET", "/cart", None, None, (200, None)),
    ("c", None, "POST", "/register", FORM, "name=N&email=new@example.com&password=p", (302, "/")),
    ("c", None, "POST", "/register", FORM, "name=N&email=NEW@example.com&password=p", (200, None)),
    ("c", 9, "POST", "/cart/clear", "application/json", "{", (400, None)),
    ("d", None, "GET", "/style.css", None, None, None),
    ("c", 9, "POST", "/cart/remove", "application/json", '{"id": null}', (302, "/cart")),
    ("c", 9, "GET", "/logout", None, None, (302, "/")),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repair(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    books, users, carts, items = (spark.read.schema(schemas.TABLES[t]).parquet(f"{base}/{t}.parquet")
                                  for t in ("books", "users", "carts", "cart_items"))
    shelf, people = ({r[0] for r in t.collect()} for t in (books, users))
    owner = {r.cart_id: r.user_id for r in carts.collect()}
    first = {}
    for cart in sorted(owner):
        first.setdefault(owner[cart], cart)
    merged, aside = defaultdict(list), 0
    for r in items.collect():
        if r.cart_id in owner and r.book_id in shelf and owner[r.cart_id] in people:
            merged[first[owner[r.cart_id]], owner[r.cart_id], r.book_id].append((r.cart_item_id, r.quantity or 0))
        else:
            aside += 1
    want = {(min(v)[0], cart, user, book, sum(q for _, q in v), len(v)) for (cart, user, book), v in merged.items()}
    lines = quality.repair_cart_tables(spark, base)
    assert {tuple(r) for r in lines.collect()} == want
    repaired = repair_carts(books, users, carts, items)
    assert repaired.lines_aside.count() == aside
    assert repaired.carts.count() + repaired.carts_aside.count() == carts.count()
    again = repair_carts(books, users, repaired.carts, lines.select(*items.columns))
    assert {tuple(r)[:5] for r in again.lines.collect()} == {w[:5] for w in want}
    assert again.lines_aside.isEmpty() and again.carts_aside.isEmpty()
