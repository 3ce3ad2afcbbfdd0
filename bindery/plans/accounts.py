"""Account jobs: registrations, logins and session attribution."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts as acc
from ..operators import similar
from ..session import checkpoint_root, cut_lineage
from ..sources.tables import content_version, read_table
from ..sources.versioned import VersionedStore, now_ordinal


def _registration(spark, base):
    return acc.register(read_table(spark, base, "users"), read_table(spark, base, "account_events"))


def _logins(spark, base, registration=None):
    users = read_table(spark, base, "users")
    events = read_table(spark, base, "account_events")
    return acc.classify_logins(users, events, registration or _registration(spark, base))


def attributed_events(spark: SparkSession, base: str) -> DataFrame:
    registration = _registration(spark, base)
    events = read_table(spark, base, "account_events")
    return acc.attribute_sessions(events, _logins(spark, base, registration), registration)


def lookup_users(spark: SparkSession, base: str) -> DataFrame:
    """The stored account each posted email resolves to."""
    return acc.lookup_users(read_table(spark, base, "account_events"), read_table(spark, base, "users"))


def validate_registrations(spark: SparkSession, base: str) -> DataFrame:
    """Registration forms checked for missing fields."""
    return acc.validate_registrations(read_table(spark, base, "account_events"))


def duplicate_emails(spark: SparkSession, base: str) -> DataFrame:
    """Registrations refused because their email was taken."""
    return acc.duplicate_emails(_registration(spark, base))


def registration_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every refused registration with its reason."""
    return acc.registration_rejects(_registration(spark, base))


def register_accounts(spark: SparkSession, base: str, state_root: str | None = None) -> DataFrame:
    """Users created from the log's registrations.

    Writes the grown users table (stored users plus new ones, with their tokens) and
    the refused registrations as one marked version below the checkpoint folder, and
    returns the created users read back from it.
    """
    users = read_table(spark, base, "users")
    registration = _registration(spark, base)
    store = VersionedStore(spark, state_root or f"{checkpoint_root(spark)}/bindery/users")
    created = registration.accepted.select("user_id", "username", "email", "credential", "role", "seq")
    grown = users.withColumn("seq", F.lit(None).cast("bigint")).unionByName(created)
    version = content_version([users, read_table(spark, base, "account_events")])
    folder = store.commit_once(version, now_ordinal(), lambda: {
        "users": grown, "rejects": registration.refused})
    return (store.read(folder, "users").where(F.col("seq").isNotNull())
            .select("user_id", "username", "email", "role", "seq"))


def classify_logins(spark: SparkSession, base: str) -> DataFrame:
    """Every login attempt as success or failure."""
    return _logins(spark, base).select("seq", "session_id", "success", "user_id", "role")


def attribute_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The user logged in on each event's session after it; written as a table."""
    attributed = attributed_events(spark, base).select("seq", "session_id", "action", "user_id")
    folder = f"{checkpoint_root(spark)}/bindery/attributed_events/{now_ordinal()}"
    attributed.write.parquet(folder)
    return spark.read.parquet(folder)


def login_failures_by_email(spark: SparkSession, base: str) -> DataFrame:
    """Failed and successful logins per email address."""
    return acc.login_failures_by_email(_logins(spark, base))


def email_case_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Stored accounts whose emails differ only in case."""
    return acc.email_case_collisions(read_table(spark, base, "users"))


def sessions_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Sessions and events per logged-in user."""
    return acc.sessions_per_user(attributed_events(spark, base))


def shared_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions used by more than one user."""
    return acc.shared_sessions(attributed_events(spark, base))


def account_link_components(spark: SparkSession, base: str) -> DataFrame:
    """Users clustered through shared sessions."""
    return acc.link_components(attributed_events(spark, base))


def similar_emails(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of accounts whose emails are one typing error apart."""
    return similar.similar_emails(read_table(spark, base, "users"))


def merge_accounts(spark: SparkSession, base: str, state_root: str | None = None) -> DataFrame:
    """Accounts that share an email with an older one, merged into it.

    The merged users, carts and lines are written together as one marked version, after a check
    that no email is shared any more and no cart belongs to an account that is gone.
    """
    store = VersionedStore(spark, state_root or f"{checkpoint_root(spark)}/bindery/merged_accounts")
    users, carts, cart_items = (read_table(spark, base, name) for name in ("users", "carts", "cart_items"))
    merges = cut_lineage(similar.accounts_to_merge(users))

    def check(folder: str) -> None:
        left = similar.accounts_to_merge(store.read(folder, "users", users.schema))
        astray = store.read(folder, "carts", carts.schema).join(merges, "user_id", "left_semi")
        if not (left.isEmpty() and astray.isEmpty()):
            raise ValueError(f"accounts in {folder} still share an email, or own a cart although they are gone")
    version = content_version([users, carts, cart_items])
    if store.find(version) is None:
        store.commit(version, now_ordinal(), similar.merge_accounts(merges, users, carts, cart_items), check=check)
    return similar.merged_summary(merges, carts, cart_items)
