"""Sales by label and day, and days on which the demand for a book changes for good."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_day
from ..schemas import MONEY_SUM

# A level holds for at least so many days, and a change of level must gain at least so much
# log-likelihood over no change.
LEAST_DAYS = 7
LEAST_GAIN = 6.0
# Gains this close are equal, and the earliest day counts.
EQUAL = 1e-9


def sales_cube(sales: DataFrame, books: DataFrame) -> DataFrame:
    """Payments, buyers, units and revenue by label, by day, by both and in total.

    ``sales`` has ``seq, ts, user_id, book_id, quantity, line_value``.  ``level`` tells which rows
    are subtotals; NULL genres count under ``General``, so a NULL label always spans all labels.
    """
    label = F.coalesce("genre", F.lit("General"))
    lines = (sales.join(books.select("book_id", label.alias("label")), "book_id")
             .groupBy("label", utc_day(F.col("ts")).alias("day"), "seq", "user_id")
             .agg(F.sum("quantity").alias("quantity"), F.sum("line_value").alias("line_value")))
    level = F.element_at(F.array(*map(F.lit, ("label_day", "label", "day", "total"))), F.grouping_id().cast("int") + 1)
    return (lines.cube("label", "day")
            .agg(level.alias("level"), F.count_distinct("seq").alias("payments"),
                 F.count_distinct("user_id").alias("buyers"), F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("line_value").cast(MONEY_SUM).alias("revenue"))
            .where("payments > 0").select("level", "label", "day", "payments", "buyers", "units", "revenue"))


def find_breaks(counts: np.ndarray, least_days: int = LEAST_DAYS, least_gain: float = LEAST_GAIN) -> list[tuple[int, float]]:
    """Places where a series of counts changes its level, each with its gain.

    Each run is split where two Poisson rates explain it best, and both parts are searched again.
    """
    sums, found, runs = np.concatenate([[0], np.cumsum(counts)]), [], [(0, len(counts))]

    def fit(total, days):
        return total * np.log(np.where(total > 0, total, 1) / days)
    while runs:
        begin, end = runs.pop()
        at = np.arange(begin + least_days, end - least_days + 1)
        if not len(at):
            continue
        gains = (fit(sums[at] - sums[begin], at - begin) + fit(sums[end] - sums[at], end - at)
                 - fit(sums[end] - sums[begin], end - begin))
        best = int(np.argmax(gains >= gains.max() - EQUAL))
        if gains[best] >= least_gain:
            found.append((int(at[best]), float(gains[best])))
            runs += [(begin, int(at[best])), (int(at[best]), end)]
    return sorted(found)


def demand_breaks(adds: DataFrame, first_day: dt.date | None, last_day: dt.date | None) -> DataFrame:
    """Days on which a book's daily adds change their level lastingly.

    ``adds`` has ``ts, book_id``; days without adds count as 0.  Adds are counted before they
    move, so a book's series has one number for each day of the log.
    """
    kind = "book_id bigint, day date, gain double, level_before double, level_after double"
    if first_day is None:
        return adds.sparkSession.createDataFrame([], kind)
    days = (last_day - first_day).days + 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for book, series in zip(*(column.to_pylist() for column in batch.columns)):
                counts = np.zeros(days)
                for one in series:
                    counts[one["at"]] = one["adds"]
                breaks = find_breaks(counts)
                edges = [0, *(at for at, _ in breaks), days]
                levels = [counts[a:b].mean() for a, b in zip(edges, edges[1:])]
                rows += [{"book_id": book, "day": first_day + dt.timedelta(days=at), "gain": gain, "level_before": before,
                          "level_after": after} for (at, gain), before, after in zip(breaks, levels, levels[1:])]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("book_id", pa.int64()), ("day", pa.date32()), ("gain", pa.float64()), ("level_before", pa.float64()),
                ("level_after", pa.float64())]))
    at = F.date_diff(utc_day(F.col("ts")), F.lit(first_day)).alias("at")
    return (adds.groupBy("book_id", at).agg(F.count(F.lit(1)).alias("adds"))
            .groupBy("book_id").agg(F.collect_list(F.struct("at", "adds")).alias("series"))
            .mapInArrow(search, kind))
