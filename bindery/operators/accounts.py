"""Accounts: registrations, logins, and who is logged in on each browser session.

The shop lower-cases an email (without trimming it) both when it stores one and when
it looks one up, and when several accounts share such a key the lowest id wins.
Registration refuses incomplete forms and keys that are already taken; a login
succeeds when the posted token equals the matched account's token exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import email_key, or_default, present
from ..session import cut_lineage
from ..functions.time import MICROS_PER_HOUR, time_block
from .commands import distinct_by_seq
from .ordered import number_rows, scan_last

MISSING_FIELDS = "missing_fields"
# Carried session state sorts before every event of the log.
_BEFORE_LOG = -(2 ** 63)
DUPLICATE_EMAIL = "duplicate_email"
DEFAULT_ROLE = "buyer"


def registrations(events: DataFrame) -> DataFrame:
    """Distinct register events with ``valid`` (name, email and token all present)."""
    regs = distinct_by_seq(events).where(F.col("action") == "register")
    return regs.withColumn("valid", present(F.col("name")) & present(F.col("email"))
                           & present(F.col("credential")))


def validate_registrations(events: DataFrame) -> DataFrame:
    """Every registration form checked for a name, an email and a token."""
    return registrations(events).select(
        "seq", "valid", F.when(~F.col("valid"), F.lit(MISSING_FIELDS)).alias("reason"))


def stored_accounts(users: DataFrame) -> DataFrame:
    """One stored account per email key: the one with the lowest id."""
    return (users.where(F.col("email").isNotNull())
            .groupBy(email_key(F.col("email")).alias("email_key"))
            .agg(F.min_by(F.struct("user_id", "username", "email", "credential", "role"),
                          "user_id").alias("account"))
            .select("email_key", "account.*"))


@dataclass
class Registration:
    """Outcome of the registrations of a log; lazy DataFrames."""

    accepted: DataFrame   # seq, ts, session_id, email_key, user_id, username, email, credential, role
    refused: DataFrame    # seq, ts, session_id, email, email_key, reason, taken_by, first_seq


def register(users: DataFrame, events: DataFrame) -> Registration:
    """Decide every registration of the log, in seq order, without a loop.

    A valid registration is refused when its email key belongs to a stored account or
    to an earlier accepted registration.  So the accepted ones are exactly the first
    valid registration of each key that no stored account holds.  New ids continue from
    the highest stored id in seq order.
    """
    regs = registrations(events).withColumn("email_key", email_key(F.col("email")))
    regs = regs.persist(StorageLevel.MEMORY_AND_DISK)
    valid = regs.where(F.col("valid"))
    taken = (users.where(F.col("email").isNotNull())
             .select(email_key(F.col("email")).alias("email_key")).distinct()
             .withColumn("_stored", F.lit(True)))
    # The first valid registration of each key, straight from a map-side aggregation.
    firsts = (valid.groupBy("email_key")
              .agg(F.min_by(F.struct("seq", "ts", "session_id", "name", "credential"), "seq")
                   .alias("_first"))
              .join(taken, "email_key", "left"))
    winners = (firsts.where(F.col("_stored").isNull())
               .select("email_key", "_first.*"))
    top = users.select(F.coalesce(F.max("user_id"), F.lit(0))).scalar()
    # Accepted registrations feed logins, sessions and the users table; keep them.
    accepted = (number_rows(winners, ["seq"], "_rank")
                .select("seq", "ts", "session_id", "email_key",
                        (top + F.col("_rank")).alias("user_id"),
                        F.col("name").alias("username"),
                        F.col("email_key").alias("email"), "credential",
                        F.lit(DEFAULT_ROLE).alias("role"))
                .persist(StorageLevel.MEMORY_AND_DISK))
    holders = firsts.select("email_key", F.col("_first.seq").alias("first_seq"),
                            F.coalesce("_stored", F.lit(False)).alias("_stored"))
    duplicates = (valid.join(holders, "email_key")
                  .where(F.col("_stored") | (F.col("seq") != F.col("first_seq")))
                  .select("seq", "ts", "session_id", "email", "email_key",
                          F.lit(DUPLICATE_EMAIL).alias("reason"),
                          F.when(F.col("_stored"), F.lit("users")).otherwise(F.lit("log"))
                           .alias("taken_by"),
                          F.when(~F.col("_stored"), F.col("first_seq")).alias("first_seq")))
    incomplete = (regs.where(~F.col("valid"))
                  .select("seq", "ts", "session_id", "email", "email_key",
                          F.lit(MISSING_FIELDS).alias("reason"),
                          F.lit(None).cast("string").alias("taken_by"),
                          F.lit(None).cast("bigint").alias("first_seq")))
    return Registration(accepted=accepted, refused=incomplete.unionByName(duplicates))


def duplicate_emails(registration: Registration) -> DataFrame:
    """Valid registrations refused because their email key was already taken."""
    return (registration.refused.where(F.col("reason") == DUPLICATE_EMAIL)
            .select("seq", "email_key", "taken_by", "first_seq"))


def registration_rejects(registration: Registration) -> DataFrame:
    """Every refused registration with its reason and the email as posted."""
    return registration.refused.select("seq", "session_id", "email", "reason")


def lookup_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """The stored account each login and registration email resolves to, if any."""
    posted = (distinct_by_seq(events).where(F.col("action").isin("login", "register"))
              .withColumn("email_key", email_key(F.col("email"))))
    accounts = stored_accounts(users).withColumn("_found", F.lit(True))
    return (posted.join(accounts.select("email_key", "_found", F.col("user_id"), "username",
                                        F.col("email").alias("stored_email"), "role"),
                        "email_key", "left")
            .select("seq", "email", F.coalesce("_found", F.lit(False)).alias("found"),
                    "user_id", "username", "stored_email", "role"))


def classify_logins(users: DataFrame, events: DataFrame, registration: Registration) -> DataFrame:
    """Every login attempt as success or failure, with the user and role of a success.

    The email key is matched against stored accounts first (their ids are all lower
    than new ones, and registration never accepts a stored key), else against the
    registration accepted for that key, if it came earlier in the log.  An unknown email
    and a wrong token look the same.
    """
    logins = (distinct_by_seq(events).where(F.col("action") == "login")
              .withColumn("email_key", email_key(F.col("email"))))
    # One row per email key: the stored account, else the account registered in the
    # log (registration never accepts a stored key).  One join, so adaptive execution
    # may split an address that draws a large share of the attempts.
    stored = stored_accounts(users).select(
        "email_key", "user_id", "credential", or_default(F.col("role"), DEFAULT_ROLE).alias("role"),
        F.lit(None).cast("bigint").alias("since"))
    created = registration.accepted.select(
        "email_key", "user_id", "credential", F.lit(DEFAULT_ROLE).alias("role"),
        F.col("seq").alias("since"))
    accounts = stored.unionByName(created).select(
        "email_key", F.struct("user_id", "credential", "role", "since").alias("_acct"))
    joined = logins.join(accounts, "email_key", "left")
    usable = F.col("_acct").isNotNull() & (F.col("_acct.since").isNull()
                                          | (F.col("_acct.since") < F.col("seq")))
    match = F.when(usable, F.col("_acct.user_id"))
    token = F.when(usable, F.col("_acct.credential"))
    role = F.when(usable, F.col("_acct.role"))
    success = match.isNotNull() & F.col("credential").isNotNull() & (F.col("credential") == token)
    success = F.coalesce(success, F.lit(False))
    return joined.select(
        "seq", "ts", "session_id", "email", "email_key", success.alias("success"),
        F.when(success, match).alias("user_id"), F.when(success, role).alias("role"))


def attribute_sessions(events: DataFrame, logins: DataFrame, registration: Registration,
                       block_micros: int = MICROS_PER_HOUR,
                       carried: DataFrame | None = None) -> DataFrame:
    """The user logged in on each event's session right after the event.

    Accepted registrations and successful logins set the session's user, logouts clear
    it, and everything else (visits, refused registrations, failed logins) keeps it.
    The last change at or before each event is found with a block-split scan per
    session, so a very busy session does not end up in one task.  ``carried``
    (session_id, user_id) gives the user already logged in on sessions before the
    first of these events, when a log is handled in parts.
    """
    logged = distinct_by_seq(events).select("seq", "ts", "session_id", "action")
    block = time_block(F.col("ts"), block_micros)
    changes = (registration.accepted.select("seq", "user_id")
               .unionByName(logins.where(F.col("success")).select("seq", "user_id"))
               .withColumn("_set", F.lit(True)))
    marked = logged.join(changes, "seq", "left").withColumn("_block", block)
    if carried is not None:
        marked = marked.unionByName(carried.select(
            F.lit(_BEFORE_LOG).alias("seq"), F.lit(None).cast("timestamp").alias("ts"),
            "session_id", F.lit(None).cast("string").alias("action"), "user_id",
            F.lit(True).alias("_set"), F.lit(_BEFORE_LOG).alias("_block")))
    change = (F.when(F.col("_set"), F.struct(F.col("user_id").alias("user")))
               .when(F.col("action") == "logout",
                     F.struct(F.lit(None).cast("bigint").alias("user"))))
    scanned = scan_last(marked, ["session_id"], "seq", "_block", {"_state": change})
    return (scanned.where(F.col("seq") != _BEFORE_LOG)
            .select("seq", "ts", "session_id", "action", F.col("_state.user").alias("user_id")))


def login_failures_by_email(logins: DataFrame) -> DataFrame:
    """Failed and successful logins per lower-cased email, with sessions and time span."""
    return logins.groupBy("email_key").agg(
        F.count_if(~F.col("success")).alias("failures"),
        F.count_if(F.col("success")).alias("successes"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def email_case_collisions(users: DataFrame) -> DataFrame:
    """Stored accounts whose emails are one address apart from letter case."""
    return (users.where(F.col("email").isNotNull())
            .groupBy(email_key(F.col("email")).alias("email_key"))
            .agg(F.sort_array(F.collect_list("user_id")).alias("user_ids"),
                 F.min("user_id").alias("keeper"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= 2).drop("_n"))


def sessions_per_user(attributed: DataFrame) -> DataFrame:
    """Per user: sessions and events in which they were logged in, and the time span."""
    return (attributed.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count_distinct("session_id").alias("sessions"),
                 F.count(F.lit(1)).alias("events"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def shared_sessions(attributed: DataFrame) -> DataFrame:
    """Sessions in which at least two different users were logged in over time."""
    pairs = attributed.where(F.col("user_id").isNotNull()).select("session_id", "user_id").distinct()
    return (pairs.groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.sort_array(F.collect_list("user_id")).alias("user_ids"))
            .where(F.col("users") >= 2))


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge ``a, b`` with ``low``, the smallest of ``a`` and its neighbours."""
    lows = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return edges.join(lows, "a")


def link_components(attributed: DataFrame) -> DataFrame:
    """Users grouped into clusters linked through shared sessions, transitively.

    Links are rewired until every user points at the smallest id of its cluster: first each
    user's larger neighbours are linked to its smallest one, then its smaller ones are
    (alternating large stars and small stars).  The number of rounds grows with the logarithm
    of the number of users, not with the longest chain.  Each round is checkpointed.
    """
    pairs = cut_lineage(attributed.where(F.col("user_id").isNotNull()).select("session_id", "user_id").distinct())
    users = pairs.select("user_id").distinct()
    # A session links each of its users to the smallest one.
    firsts = pairs.groupBy("session_id").agg(F.min("user_id").alias("b"))
    edges = cut_lineage(pairs.join(firsts, "session_id").where("user_id != b")
                        .select(F.col("user_id").alias("a"), "b").distinct())
    state = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")))
    before, now = None, edges.agg(state).first()
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_smallest_neighbour(both).where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        small = _smallest_neighbour(large)
        edges = cut_lineage(small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .unionByName(small.select("a", F.col("low").alias("b"))).distinct())
        before, now = now, edges.agg(state).first()
    labels = users.join(edges.withColumnRenamed("a", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("b", "user_id").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("user_id", "component", "size")
