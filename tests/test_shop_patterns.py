"""Sales cubes, demand, prices, similar accounts and paths against plain Python versions."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, product

import numpy as np
import pytest

from bindery import schemas
from bindery.operators import demand, prices, similar
from bindery.plans import accounts
from bindery.sources.tables import read_table

from .conftest import as_rows

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def test_sales_cube_tells_missing_genres_from_subtotals(spark):
    books = [(1, None), (2, "General"), (3, ""), (4, "Poetry")]
    sales = [(seq, T0 + seq % 3 * DAY, seq % 4, book, 1 + seq, Decimal(book * seq))
             for seq in range(12) for book in (1, 2 + seq % 3)]
    label = dict(books) | {1: "General"}
    cells = defaultdict(lambda: [set(), set(), 0, 0])
    for seq, ts, user, book, quantity, value in sales:
        for level, key in (("label_day", (label[book], ts.date())), ("label", (label[book], None)),
                           ("day", (None, ts.date())), ("total", (None, None))):
            cell = cells[level, *key]
            cell[0].add(seq)
            cell[1].add(user)
            cell[2] += quantity
            cell[3] += value
    expected = [(*key, len(a), len(b), units, value) for key, (a, b, units, value) in cells.items()]
    rows = spark.createDataFrame(sales, "seq bigint, ts timestamp, user_id bigint, book_id bigint, quantity bigint, "
                                        "line_value decimal(38,2)")
    catalog = spark.createDataFrame(books, "book_id bigint, genre string")
    assert as_rows(demand.sales_cube(rows, catalog).collect()) == as_rows(expected)
    assert demand.sales_cube(rows.limit(0), catalog).count() == 0


def breaks_one_by_one(counts, begin=0):
    """The best split of a series, searched by hand, and those of both parts."""
    term = lambda s, n: s * math.log(s / n) if s else 0.0
    gains = [(term(sum(counts[:k]), k) + term(sum(counts[k:]), len(counts) - k) - term(sum(counts), len(counts)), k)
             for k in range(7, len(counts) - 6)]
    if not gains or max(gains)[0] < 6:
        return []
    gain, at = next(g for g in gains if g[0] >= max(gains)[0] - 1e-9)
    return breaks_one_by_one(counts[:at], begin) + [(begin + at, gain)] + breaks_one_by_one(counts[at:], begin + at)


def test_demand_breaks(spark):
    random = np.random.default_rng(2)
    series = {1: [3] * 60, 2: [1] * 20 + [6] * 25 + [2] * 15, 3: [0] * 50 + [4] * 10, 4: random.poisson(2, 60).tolist(),
              5: random.poisson([1] * 30 + [3] * 30).tolist(), 6: [0] * 59 + [90]}
    adds = spark.createDataFrame([(T0 + day * DAY, book) for book, counts in series.items()
                                  for day, n in enumerate(counts) for _ in range(n)], "ts timestamp, book_id bigint")
    expected = []
    for book, counts in series.items():
        found = breaks_one_by_one(counts)
        edges = [0, *(at for at, _ in found), 60]
        means = [sum(counts[a:b]) / (b - a) for a, b in zip(edges, edges[1:])]
        expected += [(book, (T0 + at * DAY).date(), gain, *levels) for (at, gain), levels in zip(found, zip(means, means[1:]))]
    assert [row[1] for row in expected if row[0] in (1, 2)] == [dt.date(2026, 3, 22), dt.date(2026, 4, 16)]
    got = demand.demand_breaks(adds, T0.date(), (T0 + 59 * DAY).date())
    assert as_rows(got.collect()) == as_rows(expected)
    assert demand.demand_breaks(adds.limit(0), None, None).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_history(spark, data_dir, folder):
    books = read_table(spark, f"{data_dir}/{folder}", "books")
    changes = read_table(spark, f"{data_dir}/{folder}", "price_changes")
    per_book = defaultdict(list)
    for row in changes.collect():
        per_book[row["book_id"]].append((row["effective_at"], row["change_id"], row["old_price"], row["new_price"]))
    expected = []
    for book in books.collect():
        known = sorted(per_book[book["book_id"]], key=lambda c: c[:2])
        periods = [[None, known[0][2] if known else book["price"], None, False]]
        before = None
        for i, (at, change, old, new) in enumerate(known):
            if periods[-1][0] != at:
                periods.append([at, None, None, False])
            periods[-1][1:] = [new, change, periods[-1][3] or (i > 0 and old != before)]
            before = new
        ends = [p[0] for p in periods[1:]] + [None]
        expected += [(book["book_id"], n, start, end, price, change, conflict)
                     for n, ((start, price, change, conflict), end) in enumerate(zip(periods, ends), 1)]
    assert as_rows(prices.price_history(books, changes).collect()) == as_rows(expected)


def one_error(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        apart = [i for i in range(len(a)) if a[i] != b[i]]
        return len(apart) == 1 or (len(apart) == 2 and apart[1] == apart[0] + 1
                                   and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_similar_emails_equal_comparing_all_pairs(spark):
    random = np.random.default_rng(4)
    # Short made-up addresses, so that many are close to each other.
    emails = ["".join(random.choice(list("abé𝄞@"), random.integers(0, 6))) for _ in range(350)]
    emails += ["Dana@x.org", "dnaa@x.org", " dana@x.org", "dana@x.org", None, None, "", "A"]
    rows = list(enumerate(emails))
    expected = [(i, j, a.lower(), b.lower()) for (i, a), (j, b) in combinations(rows, 2)
                if a is not None and b is not None and one_error(a.lower(), b.lower())]
    got = similar.similar_emails(spark.createDataFrame(rows, "user_id bigint, email string"))
    assert as_rows(got.collect()) == as_rows(expected)


def test_shortened_emails_are_never_sent_whole_to_every_task(spark, capsys):
    # There are about as many shortened emails as characters, so they outgrow any one machine first.
    users = spark.range(50).selectExpr("id as user_id", "concat('reader', id, '@x.test') as email")
    similar.similar_emails(users).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [form#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_merged_accounts_keep_all_units(spark, tmp_path):
    tables = {
        "users": [(1, "a", "Ann@x", "c", None), (2, "b", "ann@X", "c", None), (3, "c", " ", "c", None), (4, "d", " ", "c", None),
                  (5, "e", None, "c", None), (6, "f", "ANN@x", None, None), (7, "g", "joe@x", None, None)],
        "carts": [(10, 6, None), (11, 1, None), (12, 2, None), (13, 2, None), (14, 7, None), (15, 7, None), (16, None, None)],
        "cart_items": [(1, 10, 5, 2), (2, 11, 5, 1), (3, 12, 5, None), (4, 12, 6, 4), (5, 14, 5, 1), (6, 99, 5, 1), (7, 13, None, 3)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = accounts.merge_accounts(spark, str(tmp_path), f"{tmp_path}/merged")
    assert as_rows(got.collect()) == as_rows([(2, 1, "ann@x", 2, 3, 7), (6, 1, "ann@x", 1, 1, 2)])
    read = lambda name: as_rows(spark.read.schema(schemas.TABLES[name]).parquet(f"{tmp_path}/merged/versions/*/*/{name}").collect())
    assert [row[0] for row in read("users")] == [1, 3, 4, 5, 7]
    assert read("carts") == as_rows([(10, 1, None), (14, 7, None), (15, 7, None), (16, None, None)])
    assert read("cart_items") == as_rows([(1, 10, 5, 3), (4, 10, 6, 4), (5, 14, 5, 1), (6, 99, 5, 1), (7, 10, None, 3)])
    # Merging the merged tables again finds nothing.
    assert similar.accounts_to_merge(spark.createDataFrame(tables["users"], schemas.USERS).where("user_id not in (2, 6)")).isEmpty()
