"""Reading the shop's tables from a folder of Parquet snapshots, with explicit schemas."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def stream_path(base: str, name: str) -> str:
    """The path by which a stream reads one table, be it a file or a folder of files."""
    return os.path.join(base, f"{{{name}}}.parquet")  # a stream takes a single file only as a pattern


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one shop table (``books``, ``users``, ``carts``, ``cart_items``,
    ``cart_commands``, ``account_events``, ``web_requests`` or ``price_changes``) below ``base``.

    The schema is fixed, never inferred, so every scale and every file agrees on types;
    Parquet still prunes columns and pushes filters down to the scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


class ShopTables:
    """Lazy access to the shop tables of one folder: ``tables.books`` and so on."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def content_version(tables: list[DataFrame]) -> str:
    """A name for the files behind some tables that changes when any of them is replaced.

    It rests on each file's path, length and modification time; contents are not read.
    """
    files = sorted({file for table in tables for file in table.inputFiles()})
    rows = (tables[0].sparkSession.read.format("binaryFile").load(files)
            .select("path", "length", F.unix_micros("modificationTime")).collect()) if files else []
    return "log-" + hashlib.sha1("\n".join(sorted(map(str, map(tuple, rows)))).encode()).hexdigest()[:16]
