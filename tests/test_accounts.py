"""Registrations, logins and session attribution on a small hand-built log."""

import datetime as dt

import pytest

from bindery import schemas
from bindery.operators import accounts as acc

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# Made-up accounts and tokens for these tests.
USERS = [(1, "Ann", "ann@example.com", "t1", "buyer"), (2, "Bo", "bo@example.com", "t2", None),
         (3, "Cy", "cy@example.com", "t3", "admin"), (4, "Di", "di@example.com", "t4", ""),
         (5, "Ed", "ed@example.com", "t5", "buyer"), (6, "Ed2", "ED@example.com", "t6", "buyer")]
EVENTS = [(1, "a", "login", None, "flo@example.com", "t6"),
          (2, "a", "register", "", "flo@example.com", "t0"),
          (3, "a", "register", "Flo", "Flo@Example.com", "t6"),
          (4, "b", "register", "Fay", "FLO@example.com", "t7"),
          (5, "b", "register", "Ann", "ANN@example.com", "t8"),
          (6, "b", "login", None, "BO@example.com", "t2"),
          (7, "b", "login", None, "ann@example.com", "T1"),
          (8, "b", "logout", None, None, None),
          (9, "b", "visit", None, None, None),
          (10, "a", "visit", None, None, None),
          (11, "c", "register", " ", " ann@example.com", "t9"),
          (11, "c", "register", " ", " ann@example.com", "t9"),  # a redelivered copy
          (12, "d", "login", None, "flo@example.com", "t6"),
          (13, "d", "login", None, None, "t6"),
          (14, "e", "login", None, "ed@example.com", "t5")]


@pytest.fixture(scope="module")
def shop(spark):
    users = spark.createDataFrame(USERS, schemas.USERS)
    events = spark.createDataFrame(
        [(s, T0 + dt.timedelta(minutes=s), sid, a, n, e, c) for s, sid, a, n, e, c in EVENTS],
        schemas.ACCOUNT_EVENTS)
    return users, events, acc.register(users, events)


def test_registrations(shop):
    _, _, reg = shop
    created = {r.seq: (r.user_id, r.username, r.email, r.role) for r in reg.accepted.collect()}
    assert created == {3: (7, "Flo", "flo@example.com", "buyer"),
                       11: (8, " ", " ann@example.com", "buyer")}
    refused = {r.seq: (r.reason, r.taken_by, r.first_seq) for r in reg.refused.collect()}
    assert refused == {2: ("missing_fields", None, None), 4: ("duplicate_email", "log", 3),
                       5: ("duplicate_email", "users", None)}


def test_validate_registrations(shop):
    _, events, _ = shop
    got = {r.seq: (r.valid, r.reason) for r in acc.validate_registrations(events).collect()}
    assert got == {2: (False, "missing_fields"), 3: (True, None), 4: (True, None),
                   5: (True, None), 11: (True, None)}


def test_logins(shop):
    users, events, reg = shop
    got = {r.seq: (r.success, r.user_id, r.role) for r in acc.classify_logins(users, events, reg).collect()}
    assert got == {1: (False, None, None), 6: (True, 2, "buyer"), 7: (False, None, None),
                   12: (True, 7, "buyer"), 13: (False, None, None), 14: (True, 5, "buyer")}


def test_lookup_prefers_lowest_id(shop):
    users, events, _ = shop
    got = {r.seq: (r.found, r.user_id) for r in acc.lookup_users(events, users).collect()}
    assert got[14] == (True, 5) and got[5] == (True, 1) and got[13] == (False, None)


@pytest.mark.parametrize("block", [1, 60_000_000, 3_600_000_000])
def test_session_attribution(shop, block):
    users, events, reg = shop
    logins = acc.classify_logins(users, events, reg)
    got = {r.seq: r.user_id for r in acc.attribute_sessions(events, logins, reg, block).collect()}
    assert got == {1: None, 2: None, 3: 7, 4: None, 5: None, 6: 2, 7: 2, 8: None, 9: None,
                   10: 7, 11: 8, 12: 7, 13: 7, 14: 5}


def test_attribution_carries_state_between_parts(shop):
    users, events, reg = shop
    carried = events.sparkSession.createDataFrame([("b", 5)], "session_id string, user_id bigint")
    later = events.where("seq >= 9")
    reg2 = acc.register(users, later)
    logins = acc.classify_logins(users, later, reg2)
    got = {r.seq: r.user_id for r in acc.attribute_sessions(later, logins, reg2, carried=carried).collect()}
    assert got[9] == 5 and got[10] is None


def test_email_case_collisions(shop):
    users, _, _ = shop
    rows = [(r.email_key, list(r.user_ids), r.keeper) for r in acc.email_case_collisions(users).collect()]
    assert rows == [("ed@example.com", [5, 6], 5)]


def test_link_components_match_union_find(spark):
    pairs = [("s1", 1), ("s1", 2), ("s2", 2), ("s2", 3), ("s3", 4), ("s4", 5), ("s4", 6),
             ("s5", 6), ("s5", 7), ("s6", 9), ("s7", 8), ("s7", 9), ("s8", 3), ("s8", 10)]
    attributed = spark.createDataFrame(pairs, "session_id string, user_id bigint")
    got = {r.user_id: (r.component, r.size) for r in acc.link_components(attributed).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    by_session = {}
    for s, u in pairs:
        find(u)
        if s in by_session:
            a, b = find(by_session[s]), find(u)
            parent[max(a, b)] = min(a, b)
        else:
            by_session[s] = u
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    expected = {u: (min(g), len(g)) for g in groups.values() for u in g}
    assert got == expected
