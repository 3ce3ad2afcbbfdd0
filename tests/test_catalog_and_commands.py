"""Catalog listings, quantity rules and single-action batches on hand-built rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bindery import schemas
from bindery.operators import catalog, commands as ops

from .test_replay import BOOKS, CARTS, ITEMS, small_shop


@pytest.fixture(scope="module")
def books(spark):
    return spark.createDataFrame(BOOKS, schemas.BOOKS)


def test_featured_and_picks(books, spark):
    (f,) = catalog.featured_book(books).collect()
    assert (f.id, f.price, f.tagline, f.badge) == (1, Decimal("24.00"), None, "Featured")
    assert f.description == "A new arrival waiting on the front table."
    picks = catalog.staff_picks(books).collect()
    assert [p.id for p in picks] == [8, 7, 6, 5, 4, 3] and [p.position for p in picks] == [1, 2, 3, 4, 5, 6]
    assert picks[4].price == Decimal("0.00") and {p.badge for p in picks} == {"Staff pick"}
    assert catalog.staff_picks(books, 0).count() == 0
    with pytest.raises(ValueError):
        catalog.staff_picks(books, -1)


def test_genre_counts_and_shelves(books):
    counts = {r.label: r["count"] for r in catalog.genre_counts(books).collect()}
    assert counts == {"Fiction": 3, "General": 2, "": 1, "History": 1, "Poetry": 1}
    rows = sorted(catalog.shelves(books).collect(), key=lambda r: r.position)
    assert [r.label for r in rows] == ["Fiction", "General", "Shelf 3", "History", "Poetry"]
    assert [r.accent for r in rows] == ["#fff7ed", "#e0f2fe", "#f3e8ff", "#ecfeff", "#fff7ed"]
    assert rows[0].blurb == "3 titles ready to browse"


def test_home_feed_and_fallbacks(books, spark):
    feed = catalog.home_feed(books).collect()
    assert sorted((r.section for r in feed)) == ["pick"] * 6 + ["shelf"] * 5 + ["spotlight"]
    empty = catalog.home_feed(books.limit(0)).collect()
    assert sorted(r.section for r in empty) == ["pick"] * 3 + ["shelf"] * 4 + ["spotlight"]


def test_catalog_cards_price_text(books):
    cards = {r.id: r.price_text for r in catalog.catalog_cards(books).collect()}
    assert cards[6] == "1234.50" and cards[4] == "0.00"


def test_label_variants(spark):
    rows = [(i, "t", "a", None, g) for i, g in enumerate(["Fiction", "fiction", "Fiction ", "Poésie",
                                                          "Poetry", "", "History", None, "general"])]
    got = {r.label: (r.canonical, r.group_labels)
           for r in catalog.shelf_label_variants(spark.createDataFrame(rows, schemas.BOOKS)).collect()}
    assert got == {"Fiction": ("fiction", 3), "fiction": ("fiction", 3), "Fiction ": ("fiction", 3),
                   "General": ("general", 2), "general": ("general", 2)}


# Posted quantity -> (op on add, op on update), with the amounts they carry.
QUANTITIES = {
    None: (("add", 1), ("delete", None)), "abc": (("add", 1), ("delete", None)),
    "NaN": (("add", 1), ("delete", None)), "2d": (("add", 1), ("delete", None)),
    "": (("add", 1), ("delete", None)), " ": (("add", 1), ("delete", None)),
    "0": (("add", 1), ("delete", None)), "-4": (("add", 1), ("delete", None)),
    " 3 ": (("add", 3), ("set", 3)), "1e2": (("add", 100), ("set", 100)),
    "0.5": (("add", 1), ("bad_quantity", None)), "2.5": (("bad_quantity", None), ("bad_quantity", None)),
    "1e30": (("bad_quantity", None), ("bad_quantity", None)),
    "Infinity": (("bad_quantity", None), ("delete", None)),
    "-Infinity": (("add", 1), ("delete", None)), "0x10": (("add", 1), ("delete", None)),
    "007": (("add", 7), ("set", 7)), "-0": (("add", 1), ("delete", None)),
    "1,000": (("add", 1), ("delete", None)), "３": (("add", 1), ("delete", None)),
    "2147483648": (("bad_quantity", None), ("bad_quantity", None)),
}


def test_quantity_rules(spark):
    rows = [(i * 2 + k, None, None, a, 1, q) for i, q in enumerate(QUANTITIES)
            for k, a in enumerate(["add", "update"])]
    cmds = spark.createDataFrame(rows, schemas.CART_COMMANDS)
    got = {(r.action, r.qty_raw): (r.op, r.amount) for r in ops.normalize_commands(cmds).collect()}
    for q, (on_add, on_update) in QUANTITIES.items():
        assert got[("add", q)] == on_add, q
        assert got[("update", q)] == on_update, q


def test_single_action_batches(spark):
    books, carts, items, cmds = small_shop(spark)
    heads = ops.cart_heads(carts)
    lines = ops.start_lines(heads, items).drop("cart_id")
    adds = {(r.user_id, r.book_id): (r.old_quantity, r.added, r.quantity)
            for r in ops.add_items(heads, lines, cmds, books).collect()}
    assert adds == {(1, 2): (2, 1, 3), (1, 3): (None, 1, 1), (1, 5): (3, 2, 5),
                    (3, 1): (None, 2, 2), (3, 7): (None, 1, 1)}
    updates = {(r.user_id, r.book_id): r.new_quantity for r in ops.update_items(lines, cmds).collect()}
    assert updates == {(1, 5): None, (2, 99): 4}
    removes = {(r.user_id, r.book_id) for r in ops.remove_items(lines, cmds).collect()}
    assert removes == {(1, 4)}
    pays = {r.seq: (r.accepted, r.reason, r.lines_cleared)
            for r in ops.checkout_carts(lines, cmds, books).collect()}
    assert pays == {9: (False, "empty_cart", 0), 12: (False, "empty_cart", 0),
                    13: (False, "empty_cart", 0)}
    new = {r.user_id: r.cart_id for r in ops.ensure_carts(carts, cmds, books).collect()}
    assert new == {5: 31}
