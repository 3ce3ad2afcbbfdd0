"""Jobs over a small made-up shop, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from bindery import schemas
from bindery.operators.quality import key_problems
from bindery.plans import accounts, carts, catalog, commands

from .conftest import as_rows
from .test_replay import COMMANDS, ITEMS, T0, small_shop

D = Decimal
MORE = [(19, 1, "clear", None, None), (20, 9, "clear", None, None), (21, 9, "clear", 3, "1"),
        (22, 1, "pay", None, None), (23, 1, "pay", None, None)]
USERS = [(1, "Ann", "Ann@x.org", "t1", None), (2, "Bo", "bo@x.org", "t2", "admin")]
# Account events made up for the tests: seq, session, action, name, email, token.
EVENTS = [(1, "s1", "login", None, "ann@X.org", "t1"), (2, "s1", "visit", None, None, None), (3, "s1", "login", None, "bo@x.org", "no"),
          (4, "s1", "logout", None, None, None), (5, "s1", "login", None, "bo@x.org", "t2"), (6, "s2", "login", None, "ann@x.org", None),
          (7, "s2", "register", "Cy", "Cy@x.org", "t3"), (8, "s3", "visit", None, None, None), (8, "s3", "visit", None, None, None)]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    books, stored, items, log = small_shop(spark, COMMANDS + MORE)
    events = [(seq, T0 + dt.timedelta(minutes=seq), *rest) for seq, *rest in EVENTS]
    for name, table in (("books", books), ("carts", stored), ("cart_items", items), ("cart_commands", log),
                        ("users", spark.createDataFrame(USERS, schemas.USERS)),
                        ("account_events", spark.createDataFrame(events, schemas.ACCOUNT_EVENTS))):
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def minute(n):
    return T0 + dt.timedelta(minutes=n)


EXPECTED = {
    commands.require_login: [(17, "add", "unauthenticated")],
    commands.validate_adds: [(1, 1, 2, True, None), (2, 1, 3, True, None), (7, 1, 5, True, None), (11, 3, 1, True, None),
                             (14, 3, 7, True, None), (15, 4, 99, False, "unknown_book"), (18, 1, 2, True, None)],
    commands.clear_carts: [(1, 10, 3, D("0.00")), (9, 31, 0, D("0.00"))],
    commands.checkout_carts: [(9, 2, False, "empty_cart", 0), (12, 3, False, "empty_cart", 0), (13, 3, False, "empty_cart", 0),
                              (22, 1, True, None, 3), (23, 1, False, "empty_cart", 0)],
    carts.line_subtotals: [(100, 10, 2, D("19.50"), 2, D("39.00")), (101, 10, 5, D("15.20"), 3, D("45.60")),
                           (102, 10, 4, D("0.00"), 1, D("0.00"))],
    carts.stored_total_drift: [(10, 1, D("0.00"), D("84.60"), D("-84.60")), (30, 3, D("5.00"), D("0.00"), D("5.00"))],
    carts.orphan_cart_lines: [(103, 20, 99, 1, "book")],
    carts.top_carted_books: [(1, 5, "East Stair", 3, 1), (2, 2, "Brass Harbour", 2, 1), (3, 4, "Dust Ledger", 1, 1)],
    carts.cart_genre_mix: [("Fiction", 1, 2, D("39.00")), ("General", 1, 3, D("45.60")), ("", 1, 1, D("0.00"))],
    accounts.login_failures_by_email: [("ann@x.org", 1, 1, 2, minute(1), minute(6)), ("bo@x.org", 1, 1, 1, minute(3), minute(5))],
    accounts.sessions_per_user: [(1, 1, 3, minute(1), minute(3)), (2, 1, 1, minute(5), minute(5)), (3, 1, 1, minute(7), minute(7))],
    accounts.shared_sessions: [("s1", 2, [1, 2])],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_result_worked_out_by_hand(spark, base, job):
    assert as_rows(job(spark, base).collect()) == as_rows(EXPECTED[job])


def test_lookup_books_tells_what_the_catalog_holds(spark, base):
    found = {row["seq"]: tuple(row)[1:] for row in catalog.lookup_books(spark, base).collect()}
    assert found[1] == (2, True, "Brass Harbour", "B. Osei", D("19.50"), "Fiction")
    assert found[8] == (4, True, "Dust Ledger", "D. Kim", None, "")
    assert found[15] == (99, False, None, None, None, None)
    assert set(found) == {c[0] for c in COMMANDS if c[2] in ("add", "update", "remove")}


def test_key_problems_of_each_kind(spark):
    books, stored, items, _ = small_shop(spark)
    users = spark.createDataFrame([*USERS, (5, "Ann", "ANN@x.org", None, None), (6, "Di", None, None, None)], schemas.USERS)
    stored = stored.unionByName(spark.createDataFrame([(31, 1, None)], schemas.CARTS))
    items = items.unionByName(spark.createDataFrame([(104, 10, 2, 1), (105, 77, 2, 1)], schemas.CART_ITEMS))
    assert len(ITEMS) == 4
    assert as_rows(key_problems(books, users, stored, items).collect()) == as_rows([
        ("carts", 31, "second_cart"), ("carts", 30, "cart_without_user"), ("cart_items", 104, "duplicate_line"),
        ("cart_items", 105, "line_without_cart"), ("cart_items", 103, "line_without_book"), ("users", 5, "shared_email")])
