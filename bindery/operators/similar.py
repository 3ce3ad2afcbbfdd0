"""Accounts that look like one: similar emails, and accounts that share an email."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordered import number_rows


def _shortened(text: Column) -> Column:
    """Hashes of a text and of all texts with one character less."""
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.length(text)), lambda i: F.xxhash64(
        F.concat(F.substring(text, F.lit(1), F.greatest(i - 1, F.lit(0))), F.substring(text, i + 1, F.length(text))))))


def _one_error_apart(a: Column, b: Column) -> Column:
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a))) == b)
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & (F.levenshtein(a, b) == 2) & swapped)


def similar_emails(users: DataFrame) -> DataFrame:
    """Pairs of accounts whose emails are one typing error apart.

    An error is a character too many, too few or wrong, or two neighbours swapped.  Such emails
    are equal once a character is taken out of one or both, so only emails that share a shortened
    form are compared.  Letter case does not count; blanks do.
    """
    accounts = users.where("email is not null").select("user_id", F.lower("email").alias("email_key"))
    forms = accounts.select("email_key").distinct().withColumn("form", F.explode(_shortened(F.col("email_key"))))
    shared = forms.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("form"))).where("_n > 1").drop("_n")
    # Merged: Spark takes the forms for as small as the emails and would send all of them to every task.
    pairs = (shared.join(shared.withColumnRenamed("email_key", "other_email_key").hint("merge"), "form")
             .where((F.col("email_key") < F.col("other_email_key"))
                    & _one_error_apart(F.col("email_key"), F.col("other_email_key")))
             .select("email_key", "other_email_key").distinct())
    other = accounts.select(F.col("user_id").alias("other_user_id"), F.col("email_key").alias("other_email_key"))
    found = pairs.join(accounts, "email_key").join(other, "other_email_key")
    lower = F.col("user_id") < F.col("other_user_id")
    return found.select(*[F.when(lower, F.col(a)).otherwise(F.col(b)).alias(a) for a, b in (
        ("user_id", "other_user_id"), ("other_user_id", "user_id"), ("email_key", "other_email_key"),
        ("other_email_key", "email_key"))])


def accounts_to_merge(users: DataFrame) -> DataFrame:
    """Accounts that share an email with one of a lower id: ``user_id, keeper_id, email_key``.

    Logins find only the account with the lowest id.  NULL and blank emails are nobody's.
    """
    keyed = users.select("user_id", F.lower("email").alias("email_key")).where(F.trim("email_key") != "")
    keepers = keyed.groupBy("email_key").agg(F.min("user_id").alias("keeper_id"))
    return keyed.join(keepers, "email_key").where("user_id != keeper_id").select("user_id", "keeper_id", "email_key")


def merged_summary(merges: DataFrame, carts: DataFrame, cart_items: DataFrame) -> DataFrame:
    """Each merge with the carts, lines and units that pass to the staying account."""
    held = cart_items.groupBy("cart_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    passed = (carts.join(merges.select("user_id"), "user_id", "left_semi").join(held, "cart_id", "left").groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("carts"), F.sum("lines").alias("lines"), F.sum("units").alias("units")))
    return merges.join(passed, "user_id", "left").na.fill(0, ["carts", "lines", "units"]).select(
        "user_id", "keeper_id", "email_key", "carts", "lines", "units")


def merge_accounts(merges: DataFrame, users: DataFrame, carts: DataFrame, cart_items: DataFrame) -> dict[str, DataFrame]:
    """The tables ``users``, ``carts`` and ``cart_items`` after the merges.

    All carts of a staying account are joined into its lowest one, and lines of the same book there
    into one line with the lowest id and the sum of their quantities.  Other carts stay as they are.
    """
    moved = merges.select("user_id", "keeper_id")
    owned = carts.join(moved, "user_id", "left").withColumn("user_id", F.coalesce("keeper_id", "user_id")).drop("keeper_id")
    first = (owned.join(merges.select(F.col("keeper_id").alias("user_id")).distinct(), "user_id", "left_semi")
             .groupBy("user_id").agg(F.min("cart_id").alias("_first")))
    placed = owned.join(first, "user_id", "left")
    target = placed.where("_first is not null").select("cart_id", "_first")
    joined = (cart_items.join(target, "cart_id").groupBy("_first", "book_id")
              .agg(F.min("cart_item_id").alias("cart_item_id"), F.sum("quantity").alias("quantity")))
    return {
        "users": users.join(merges, "user_id", "left_anti").select(*users.columns),
        "carts": placed.where("_first is null or cart_id = _first").select(*carts.columns),
        "cart_items": cart_items.join(target, "cart_id", "left_anti").select(*cart_items.columns).unionByName(
            joined.withColumnRenamed("_first", "cart_id").select(*cart_items.columns)),
    }
