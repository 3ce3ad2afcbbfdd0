"""Explicit schemas of the shop's tables and logs.

Reading with these schemas (never inferring) fixes column types across files and
scales: ids are 64-bit integers, money is DECIMAL(12,2) and times are UTC instants.
"""

from pyspark.sql.types import (DecimalType, LongType, StringType, StructField,
                               StructType, TimestampType)

MONEY = DecimalType(12, 2)
# Sums of money over many lines keep two decimals with the widest precision.
MONEY_SUM = DecimalType(38, 2)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BOOKS = _schema(("book_id", LongType()), ("title", StringType()), ("author", StringType()),
                ("price", MONEY), ("genre", StringType()))

USERS = _schema(("user_id", LongType()), ("username", StringType()), ("email", StringType()),
                ("credential", StringType()), ("role", StringType()))

CARTS = _schema(("cart_id", LongType()), ("user_id", LongType()), ("total_amount", MONEY))

CART_ITEMS = _schema(("cart_item_id", LongType()), ("cart_id", LongType()),
                     ("book_id", LongType()), ("quantity", LongType()))

CART_COMMANDS = _schema(("seq", LongType()), ("ts", TimestampType()), ("user_id", LongType()),
                        ("action", StringType()), ("book_id", LongType()),
                        ("qty_raw", StringType()))

ACCOUNT_EVENTS = _schema(("seq", LongType()), ("ts", TimestampType()),
                         ("session_id", StringType()), ("action", StringType()),
                         ("name", StringType()), ("email", StringType()),
                         ("credential", StringType()))

WEB_REQUESTS = _schema(("seq", LongType()), ("ts", TimestampType()),
                       ("session_id", StringType()), ("user_id", LongType()),
                       ("method", StringType()), ("path", StringType()),
                       ("content_type", StringType()), ("body", StringType()))

PRICE_CHANGES = _schema(("change_id", LongType()), ("book_id", LongType()),
                        ("effective_at", TimestampType()), ("old_price", MONEY), ("new_price", MONEY))

TABLES = {
    "books": BOOKS,
    "users": USERS,
    "carts": CARTS,
    "cart_items": CART_ITEMS,
    "cart_commands": CART_COMMANDS,
    "account_events": ACCOUNT_EVENTS,
    "web_requests": WEB_REQUESTS,
    "price_changes": PRICE_CHANGES,
}
