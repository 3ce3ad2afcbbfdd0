"""Reading posted quantities the way the shop's server code reads a number.

The shop passes a posted quantity through its scripting language's number conversion:
white space at both ends is ignored, an empty or blank text is 0, a plain decimal
literal (with optional sign, fraction and exponent) or a signed ``Infinity`` gives its
value, and anything else (hexadecimal, ``NaN``, thousands separators, full-width
digits, words) is not a number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space the script strips from both ends: ASCII white space, Unicode space
# separators and the byte-order mark.
_EDGE_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"
# A decimal literal: digits with an optional fraction (``1``, ``1.``, ``1.5``) or a bare
# fraction (``.5``), then an optional exponent; or a signed Infinity.
_DECIMAL_LITERAL = r"^[+-]?(([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|Infinity)$"
# The largest quantity the cart tables accept (a signed 32-bit integer).
MAX_QUANTITY = 2147483647


def posted_number(raw: Column) -> Column:
    """The numeric value of posted text as a double; NULL when it is not a number.

    NULL, '' and blank texts read as 0.  Literals too large for a double read as
    infinite.
    """
    text = F.regexp_replace(raw, _EDGE_SPACE, "")
    return (F.when(raw.isNull() | (text == ""), F.lit(0.0))
             .when(text.rlike(_DECIMAL_LITERAL), text.try_cast("double"))
             .otherwise(F.lit(None).cast("double")))


def quantity_change(action: Column, value: Column) -> Column:
    """What an add or update does with its posted quantity ``value`` (see posted_number).

    Returns a struct ``(op, amount)``:

    * add: a non-number or 0 becomes 1, then anything below 1 becomes 1; op ``add``.
    * update: a non-number, an infinite value or anything at most 0 deletes the line
      (op ``delete``); otherwise op ``set``.
    * For add and set, a value that is not whole or exceeds ``MAX_QUANTITY`` is refused
      with op ``bad_quantity``.

    ``amount`` is the whole quantity for add and set, NULL otherwise.  Other actions give
    a NULL struct.  Pass the parsed value as a column of its own, so the parsing runs
    once per row.
    """
    v = value
    add_value = F.when(v.isNull() | (v < 1.0), F.lit(1.0)).otherwise(v)
    is_delete = v.isNull() | (F.abs(v) == float("inf")) | (v <= 0.0)

    def checked(op_name: str, amount: Column) -> Column:
        whole = (amount == F.floor(amount)) & (amount <= MAX_QUANTITY)
        return F.struct(F.when(whole, F.lit(op_name)).otherwise(F.lit("bad_quantity")).alias("op"),
                        F.when(whole, amount.cast("bigint")).alias("amount"))

    return (F.when(action == "add", checked("add", add_value))
             .when(action == "update",
                   F.when(is_delete, F.struct(F.lit("delete").alias("op"),
                                              F.lit(None).cast("bigint").alias("amount")))
                    .otherwise(checked("set", v))))
