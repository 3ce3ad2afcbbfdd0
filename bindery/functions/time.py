"""Time columns computed from UTC microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def time_block(ts: Column, block_micros: int) -> Column:
    """Number of the fixed-length time block holding an instant.

    Logs whose time never decreases as their sequence number grows can be cut into such
    blocks to bound the work of an ordered scan (see ``operators.ordered``).
    """
    return F.floor(F.unix_micros(ts) / F.lit(block_micros)).cast("bigint")
