"""Registrations and session attribution kept current from a stream of account events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import accounts as acc
from ..operators.commands import distinct_by_seq
from ..sources.versioned import VersionedStore
from .common import all_versions, batch_version, hold_back, log_stream, run_stream

# Account events arrive at most this much (in ts) after the newest event seen.
ACCOUNT_LATENESS = dt.timedelta(hours=3)
_META = "newest_ts timestamp, applied_seq bigint"
_USER_COLUMNS = ["user_id", "username", "email", "credential", "role"]


class AccountStream:
    """Users created from registrations, and the user logged in on every session.

    Each batch version holds the whole users table (stored users plus every user
    created so far, with the seq that created it), the user currently logged in on
    each session, the held-back events, and this batch's attributed events and
    refused registrations.
    """

    def __init__(self, spark: SparkSession, users: DataFrame, state_root: str,
                 lateness: dt.timedelta = ACCOUNT_LATENESS):
        self.spark = spark
        self.users = users
        self.store = VersionedStore(spark, state_root)
        self.lateness = lateness

    def _load(self):
        latest = self.store.latest()
        if latest is None:
            users = self.users.select(*_USER_COLUMNS, F.lit(None).cast("bigint").alias("seq"))
            sessions = self.spark.createDataFrame([], "session_id string, user_id bigint")
            pending = self.spark.createDataFrame([], schemas.ACCOUNT_EVENTS)
            return users, sessions, pending, (None, None)
        _, folder = latest
        meta = self.store.read(folder, "meta").first()
        return (self.store.read(folder, "users"), self.store.read(folder, "sessions"),
                self.store.read(folder, "pending"), (meta["newest_ts"], meta["applied_seq"]))

    @staticmethod
    def _apply(users: DataFrame, sessions: DataFrame, ready: DataFrame):
        """Registrations, logins and attribution of ``ready`` events after a state."""
        stored = users.select(*_USER_COLUMNS)
        registration = acc.register(stored, ready)
        logins = acc.classify_logins(stored, ready, registration)
        attributed = acc.attribute_sessions(ready, logins, registration, carried=sessions)
        created = registration.accepted.select(*_USER_COLUMNS, "seq")
        last = (attributed.groupBy("session_id")
                .agg(F.max_by("user_id", "seq").alias("user_id")))
        new_sessions = (sessions.join(last.select("session_id"), "session_id", "left_anti")
                        .unionByName(last).where(F.col("user_id").isNotNull()))
        return (users.unionByName(created), new_sessions, attributed.drop("ts"),
                registration, created)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch; a batch whose version is already marked is skipped."""
        version = batch_version(batch_id)
        if self.store.find(version) is not None:
            return
        users, sessions, pending, (newest, applied) = self._load()
        incoming = batch.select(*schemas.ACCOUNT_EVENTS.fieldNames())
        batch_newest = incoming.agg(F.max("ts")).first()[0]
        if batch_newest is not None and (newest is None or batch_newest > newest):
            newest = batch_newest
        waiting = distinct_by_seq(pending.unionByName(incoming))
        if applied is not None:
            waiting = waiting.where(F.col("seq") > F.lit(applied))
        late = incoming.where(F.col("seq") <= F.lit(applied))
        ready, held = hold_back(waiting, newest, self.lateness)
        ready = ready.persist()
        ready_top = ready.agg(F.max("seq")).first()[0]
        new_users, new_sessions, attributed, registration, _ = self._apply(users, sessions, ready)
        attributed = attributed.persist()
        marks = [x for x in (applied, ready_top) if x is not None]
        meta = self.spark.createDataFrame([(newest, max(marks) if marks else None)], _META)
        self.store.commit(version, batch_id, {
            "users": new_users, "sessions": new_sessions, "pending": held, "late": late,
            "attributed": attributed, "rejects": registration.refused, "meta": meta})
        attributed.unpersist()
        registration.accepted.unpersist()
        ready.unpersist()

    def run(self, folder: str, checkpoint: str, files_per_batch: int | None = None,
            once: bool = True):
        stream = log_stream(self.spark, folder, schemas.ACCOUNT_EVENTS, files_per_batch)
        return run_stream(stream, self.handle, checkpoint, once)

    def _tail(self):
        users, sessions, pending, _ = self._load()
        return self._apply(users, sessions, distinct_by_seq(pending))

    def attributed(self) -> DataFrame:
        """Every event read so far with the user logged in on its session after it."""
        done = all_versions(self.store, "attributed")
        tail = self._tail()[2]
        return tail if done is None else done.unionByName(tail)

    def created_users(self) -> DataFrame:
        """Every user created so far from registrations, held-back events included."""
        users, _, _, _, created = self._tail()
        return (users.where(F.col("seq").isNotNull())
                .select("user_id", "username", "email", "role", "seq"))
