"""Text rules of the shop: present fields, defaults and email keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(c: Column) -> Column:
    """True when a posted field is neither NULL nor ''.  White space alone is present."""
    return c.isNotNull() & (c != "")


def or_default(c: Column, default: str) -> Column:
    """The value, or ``default`` when it is NULL or '' (the script's "or" fallback)."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def email_key(c: Column) -> Column:
    """The lookup key of an email: lower-cased and not trimmed.  NULL stays NULL."""
    return F.lower(c)


def trim_space(c: Column) -> Column:
    """Remove white space (ASCII and Unicode separators) at both ends."""
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
