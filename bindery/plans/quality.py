"""Table validation: typed snapshots of the shop tables and a report of broken keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import key_problems
from ..operators.repair import repair_carts
from ..session import checkpoint_root
from ..sources.tables import read_table
from ..sources.versioned import VersionedStore, now_ordinal

SHOP_TABLES = ("books", "users", "carts", "cart_items")


def validate_shop_tables(spark: SparkSession, base: str) -> DataFrame:
    """Read the four tables with explicit schemas, write them with the problem report
    as one marked snapshot version, and return the report read back from it."""
    tables = {name: read_table(spark, base, name) for name in SHOP_TABLES}
    report = key_problems(tables["books"], tables["users"], tables["carts"], tables["cart_items"])
    store = VersionedStore(spark, f"{checkpoint_root(spark)}/bindery/snapshots")
    folder = store.commit(f"snapshot-{now_ordinal()}", now_ordinal(), {**tables, "problems": report})
    return store.read(folder, "problems")


def repair_cart_tables(spark: SparkSession, base: str) -> DataFrame:
    """Repair the stored carts and return the lines that remain.

    Carts, lines and what was set aside are written as one version below the checkpoint
    folder.  It is marked complete only if no key that the repair promises is broken.
    """
    tables = {name: read_table(spark, base, name) for name in SHOP_TABLES}
    repaired = repair_carts(tables["books"], tables["users"], tables["carts"], tables["cart_items"])
    store = VersionedStore(spark, f"{checkpoint_root(spark)}/bindery/repaired_carts")

    def check(folder: str) -> None:
        left = key_problems(tables["books"], tables["users"], store.read(folder, "carts"),
                            store.read(folder, "cart_items")).where(F.col("table_name") != "users")
        if not left.isEmpty():
            raise ValueError(f"the repaired carts in {folder} still have broken keys: {left.first()}")

    folder = store.commit(f"repair-{now_ordinal()}", now_ordinal(), {
        "carts": repaired.carts, "cart_items": repaired.lines,
        "lines_aside": repaired.lines_aside, "carts_aside": repaired.carts_aside}, check=check)
    return store.read(folder, "cart_items")
