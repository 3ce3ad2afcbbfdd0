"""Jobs over the replayed cart command log: final carts, refusals, payments and history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import zero, line_value
from ..functions.time import utc_day
from ..operators import changes, outcomes
from ..operators import commands as ops
from ..operators import replay as rp
from ..schemas import MONEY, MONEY_SUM
from ..session import checkpoint_root, cut_lineage, job_folder
from ..sources.tables import content_version, read_table
from ..sources.versioned import VersionedStore, now_ordinal

# The moment ``carts_as_of`` rebuilds the carts at.
AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
# The moment from which carts are judged abandoned.
FOLLOW_UP_AT = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def replay_log(spark: SparkSession, base: str, before: dt.datetime | None = None,
               block_micros: int = rp.DEFAULT_BLOCK_MICROS) -> rp.Replay:
    """Replay the folder's cart command log against its stored carts.

    With ``before``, only commands received before that moment are replayed.
    """
    carts = read_table(spark, base, "carts")
    heads = ops.cart_heads(carts)
    lines = ops.start_lines(heads, read_table(spark, base, "cart_items")).drop("cart_id")
    commands = read_table(spark, base, "cart_commands")
    if before is not None:
        commands = commands.where(F.col("ts") < F.lit(before))
    top = carts.select(F.coalesce(F.max("cart_id"), F.lit(0))).scalar()
    return rp.replay(heads, lines, commands, read_table(spark, base, "books"), top, block_micros)


def _log_version(spark: SparkSession, base: str) -> str:
    return content_version([read_table(spark, base, name)
                            for name in ("books", "carts", "cart_items", "cart_commands")])


def cart_state_store(spark: SparkSession) -> VersionedStore:
    """The versioned cart state (carts, lines, rejects) below the checkpoint folder."""
    return VersionedStore(spark, f"{checkpoint_root(spark)}/bindery/cart_state")


def write_replayed_state(spark: SparkSession, base: str, store: VersionedStore | None = None) -> str:
    """Replay the log once and store carts, lines and rejects as one marked version.

    The version is named after the state of the input files, so running the job again on the same
    snapshot and log reuses the marked version instead of applying the log twice.
    """
    store = store or cart_state_store(spark)
    version = _log_version(spark, base)
    done = store.find(version)
    if done is not None:
        return done
    result = replay_log(spark, base)
    folder = store.commit(version, now_ordinal(), {
        "carts": result.heads, "lines": result.lines, "rejects": result.rejects})
    result.release()
    return folder


def apply_cart_log(spark: SparkSession, base: str, state_root: str | None = None) -> DataFrame:
    """Every cart line after the whole log is replayed, read from the stored version.

    ``state_root`` overrides the state folder (by default below the checkpoint folder).
    """
    store = VersionedStore(spark, state_root) if state_root else cart_state_store(spark)
    folder = write_replayed_state(spark, base, store)
    return store.read(folder, "lines").select("user_id", "book_id", "quantity")


def replay_cart_headers(spark: SparkSession, base: str) -> DataFrame:
    """Every user's cart after the replay, with its id and stored total."""
    return replay_log(spark, base).heads.select(
        "user_id", "cart_id", F.col("total_amount").alias("stored_total"))


def replay_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every command the replay refuses, with the shop's reason."""
    return replay_log(spark, base).rejects.select("seq", "user_id", "action", "reason")


def paid_baskets(spark: SparkSession, base: str) -> DataFrame:
    """What each accepted payment bought."""
    result = replay_log(spark, base)
    return rp.priced_baskets(result.baskets, read_table(spark, base, "books"))


def carts_as_of(spark: SparkSession, base: str, moment: dt.datetime = AS_OF) -> DataFrame:
    """Every cart line as it stood at ``moment``."""
    return replay_log(spark, base, before=moment).lines.select("user_id", "book_id", "quantity")


def cart_abandonment(spark: SparkSession, base: str, moment: dt.datetime = FOLLOW_UP_AT,
                     idle: dt.timedelta = dt.timedelta(days=14)) -> DataFrame:
    """Carts with visible lines at ``moment`` whose owners sent no command for ``idle``.

    Any command counts as activity, refused ones and views too.  The list is written as a
    table below the checkpoint folder, and the written table is returned.
    """
    result = replay_log(spark, base, before=moment)
    held = (result.lines.join(read_table(spark, base, "books").select("book_id", "price"), "book_id")
            .groupBy("user_id").agg(
                F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
                F.sum(line_value(F.col("price"), F.col("quantity"))).cast(MONEY_SUM).alias("value")))
    last = (read_table(spark, base, "cart_commands").where(F.col("ts") < F.lit(moment))
            .groupBy("user_id").agg(F.max("ts").alias("last_ts")))
    users = read_table(spark, base, "users").select("user_id", "email")
    abandoned = (held.join(result.heads.select("user_id", "cart_id"), "user_id")
                 .join(last, "user_id", "left")
                 .where(F.col("last_ts").isNull() | (F.col("last_ts") < F.lit(moment - idle)))
                 .join(users, "user_id", "left")
                 .select("user_id", "cart_id", "email", "last_ts", "lines", "units", "value"))
    folder = f"{checkpoint_root(spark)}/bindery/cart_abandonment/{now_ordinal()}"
    abandoned.write.parquet(folder)
    result.release()
    return spark.read.schema(abandoned.schema).parquet(folder)


def page_totals(result: rp.Replay, books: DataFrame) -> DataFrame:
    """Every user's cart after a replay with the value of its visible lines."""
    values = (result.lines.join(books.select("book_id", "price"), "book_id").groupBy("user_id")
              .agg(F.sum(line_value(F.col("price"), F.col("quantity"))).alias("_value")))
    return result.heads.join(values, "user_id", "left").select(
        "cart_id", "user_id", F.coalesce("_value", zero()).cast(MONEY_SUM).alias("computed_total"))


def replayed_cart_summary(spark: SparkSession, base: str, write: bool = True) -> DataFrame:
    """Every user's cart page after the replay.

    The summaries are written as a table below the checkpoint folder, and the written
    table is returned.
    """
    books = read_table(spark, base, "books")
    result = replay_log(spark, base)
    item = F.struct("book_id", "title", "price", F.col("quantity").alias("qty"))
    shown = result.lines.join(books.select("book_id", "title", "price"), "book_id")
    per_user = shown.groupBy("user_id").agg(
        F.sort_array(F.collect_list(item)).alias("items"),
        F.sum(line_value(F.col("price"), F.col("quantity"))).cast(MONEY_SUM).alias("computed_total"))
    empty = F.array().cast("array<struct<book_id:bigint,title:string,price:decimal(12,2),qty:bigint>>")
    summary = (result.heads.join(per_user, "user_id", "left")
               .select("user_id", "cart_id",
                       F.coalesce("items", empty).alias("items"),
                       F.coalesce("total_amount", zero()).cast(MONEY).alias("stored_total"),
                       F.coalesce("computed_total", zero().cast(MONEY_SUM)).cast(MONEY_SUM)
                        .alias("computed_total"))
               .withColumn("ready", F.size("items") > 0))
    if not write:
        return summary
    folder = f"{checkpoint_root(spark)}/bindery/cart_pages/{_log_version(spark, base)}-{now_ordinal()}"
    summary.write.parquet(folder)
    return spark.read.parquet(folder)


def book_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per book: accepted adds, distinct adders, paid units and paid baskets."""
    books = read_table(spark, base, "books")
    result = replay_log(spark, base)
    adds = (result.commands.where(F.col("kind") == "add")
            .groupBy("book_id").agg(F.count(F.lit(1)).alias("adds"),
                                    F.count_distinct("user_id").alias("adders")))
    paid = result.baskets.groupBy("book_id").agg(F.sum("quantity").alias("paid_units"),
                                                 F.count(F.lit(1)).alias("paid_baskets"))
    return (adds.join(books.select("book_id"), "book_id", "left_semi")
            .join(paid, "book_id", "left")
            .select("book_id", "adds", "adders",
                    F.coalesce("paid_units", F.lit(0)).cast("bigint").alias("paid_units"),
                    F.coalesce("paid_baskets", F.lit(0)).cast("bigint").alias("paid_baskets")))


def daily_paid_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Accepted payments, units and revenue per UTC day."""
    baskets = paid_baskets(spark, base)
    return baskets.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count_distinct("seq").alias("payments"), F.sum("quantity").alias("units"),
        F.sum("line_value").cast(MONEY_SUM).alias("revenue"))


def user_cart_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per user: commands, refusals, accepted adds and payments, first and last time."""
    result = replay_log(spark, base)
    cmds = result.commands.where(F.col("user_id").isNotNull())
    per_user = cmds.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("commands"),
        F.count_if(F.col("reason").isNotNull()).alias("_refused_early"),
        F.count_if(F.col("kind") == "add").alias("adds"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    pays = cmds.where(F.col("kind") == "pay").select("seq", "user_id")
    accepted = pays.join(result.payments.select("seq", F.lit(1).alias("_ok")), "seq", "left")
    pay_counts = accepted.groupBy("user_id").agg(
        F.count(F.col("_ok")).alias("payments"),
        F.count_if(F.col("_ok").isNull()).alias("_refused_pays"))
    return (per_user.join(pay_counts, "user_id", "left")
            .select("user_id", "commands",
                    (F.col("_refused_early") + F.coalesce("_refused_pays", F.lit(0))).alias("refused"),
                    "adds", F.coalesce("payments", F.lit(0)).alias("payments"),
                    "first_ts", "last_ts"))


def time_to_payment(spark: SparkSession, base: str) -> DataFrame:
    """The estimated share of baskets still unpaid after each day."""
    result = replay_log(spark, base)
    log_end = read_table(spark, base, "cart_commands").agg(F.max("ts")).first()[0]
    return outcomes.time_to_payment(result.commands.where("kind = 'add'"), result.payments, log_end)


def cart_table_changes(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """What the replayed log changes in the stored carts and lines, written to a table.

    The written rows are applied to the old state, and the job fails if that does not give the
    new one.  ``folder`` must not exist yet; by default a new one below the checkpoint folder is used.
    """
    folder = folder or job_folder(spark, "cart_table_changes")
    old_heads = ops.cart_heads(read_table(spark, base, "carts"))
    old_lines = ops.start_lines(old_heads, read_table(spark, base, "cart_items")).drop("cart_id")
    result = replay_log(spark, base)
    heads, lines = cut_lineage(result.heads), cut_lineage(result.lines)
    result.release()
    found = changes.cart_table_changes(old_heads, old_lines, heads, lines)
    found.write.parquet(folder)
    written = spark.read.schema(found.schema).parquet(folder)
    for applied, wanted in zip(changes.apply_changes(old_heads, old_lines, written), (heads, lines)):
        wanted = wanted.select(*applied.columns)
        if not (applied.exceptAll(wanted).isEmpty() and wanted.exceptAll(applied).isEmpty()):
            raise ValueError(f"the changes in {folder} do not lead from the old carts to the new ones")
    return written
