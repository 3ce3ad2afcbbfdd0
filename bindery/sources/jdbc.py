"""Copying the shop's live relational tables into typed Parquet snapshots.

The shop's database names its tables ``books``, ``user``, ``cart`` and ``cart_items``
and keeps tokens in ``user_password``.  Each table is read in parallel: the id range
is split into ``partitions`` slices, each read by its own task and connection, and
the rows are cast to the explicit schemas of ``bindery.schemas``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from .versioned import VersionedStore, now_ordinal

# Shop table -> (database table, id column, {our column: database column}).
SHOP_DATABASE = {
    "books": ("books", "book_id", {}),
    "users": ("user", "user_id", {"credential": "user_password"}),
    "carts": ("cart", "cart_id", {}),
    "cart_items": ("cart_items", "cart_item_id", {}),
}
DEFAULT_PARTITIONS = 10


def read_database_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                        partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """One shop table read over JDBC in ``partitions`` id ranges, with our schema."""
    table, key, renamed = SHOP_DATABASE[name]
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds",
        properties=properties).first()
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds else (None, None)
    if lo is None:
        raw = spark.read.jdbc(url, table, properties=properties)
    else:
        raw = spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                              numPartitions=partitions, properties=properties)
    schema = schemas.TABLES[name]
    return raw.select([F.col(renamed.get(f.name, f.name)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def extract_shop_database(spark: SparkSession, url: str, properties: dict[str, str],
                          target: str, partitions: int = DEFAULT_PARTITIONS) -> str:
    """Copy the four shop tables into one marked snapshot version below ``target``."""
    tables = {name: read_database_table(spark, url, name, properties, partitions)
              for name in SHOP_DATABASE}
    store = VersionedStore(spark, target)
    return store.commit(f"extract-{now_ordinal()}", now_ordinal(), tables)
