"""Typing rules for the raw export, all as built-in Spark expressions.

Every raw column arrives as nullable text. These functions turn text into typed
values without ever failing a row: text that does not parse becomes NULL.
They return Columns, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.text import as_column, trim_spaces

# Optional sign followed by digits only: '4.0' and 'n/a' are not integers.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# The export's timestamp layout 'yyyy-MM-dd HH:mm:ss', with an optional fraction.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\z"

MONEY_TYPE = "decimal(10,2)"
COORDINATE_TYPE = "decimal(10,8)"


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces and turn the empty string into NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def to_int(c: Column | str) -> Column:
    """Trimmed text of an optional sign and digits as int; anything else, or overflow, is NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def to_zip(c: Column | str) -> Column:
    """A zip prefix: quotes deleted first, so '"01037"' is 1037."""
    return to_int(F.translate(as_column(c), '"', ""))


def to_decimal(c: Column | str, decimal_type: str = MONEY_TYPE) -> Column:
    """Trimmed text as a decimal, rounded half up to the type's scale; NULL if blank,
    unparsable or too large. A trailing carriage return is ignored."""
    t = blank_to_null(F.translate(as_column(c), "\r", ""))
    return t.try_cast(decimal_type)


def to_money(c: Column | str) -> Column:
    """Money as decimal(10,2), rounded half up."""
    return to_decimal(c, MONEY_TYPE)


def to_coordinate(c: Column | str, decimal_type: str = COORDINATE_TYPE) -> Column:
    """A coordinate read through decimal(10,8), then as double.

    A magnitude of 100 or more does not fit the decimal and becomes NULL."""
    return to_decimal(c, decimal_type).cast("double")


def to_timestamp(c: Column | str) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss[.fraction]' as timestamp_ntz; impossible dates and junk are NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def round_to_second(ts: Column | str) -> Column:
    """Round a timestamp_ntz half up to whole seconds (23:59:59.6 becomes the next 00:00:00).

    Works on the wall-clock value only, so the session time zone never matters."""
    t = as_column(ts)
    fraction = F.date_part(F.lit("SECOND"), t) - F.second(t)
    floored = F.timestamp_add("MICROSECOND", -(fraction * 1000000).cast("long"), t)
    return F.timestamp_add("SECOND", F.when(fraction >= 0.5, 1).otherwise(0), floored)


def int_div(num: Column, den: Column) -> Column:
    """Integer division truncated toward zero; NULL when the divisor is 0 or NULL.

    The remainder is removed first, so the division itself is exact."""
    return F.when(den.isNotNull() & (den != 0), ((num - num % den) / den).cast("long"))
