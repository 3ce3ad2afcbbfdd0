"""Exact money columns: DECIMAL(12,2) prices, DECIMAL(38,2) sums, plain two-decimal text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MONEY, MONEY_SUM



def zero() -> Column:
    """0.00 as a price."""
    return F.lit(0).cast(MONEY)


def price_or_zero(price: Column) -> Column:
    """A price safe to show: NULL reads as 0.00."""
    return F.coalesce(price, zero()).cast(MONEY)


def line_value(price: Column, qty: Column) -> Column:
    """Price (NULL as 0) times quantity, exact, with two decimals."""
    return (price_or_zero(price) * qty.cast("decimal(20,0)")).cast(MONEY_SUM)


def money_text(amount: Column) -> Column:
    """Two decimals with a dot and no thousands separator: 1234.5 -> '1234.50'."""
    return amount.cast(MONEY_SUM).cast("string")
