"""Calendar arithmetic used by the dimensional model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.text import as_column


def date_key(c: Column | str) -> Column:
    """The int yyyyMMdd of a date or timestamp; NULL stays NULL."""
    d = F.to_date(as_column(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_or_zero(c: Column | str) -> Column:
    """yyyyMMdd, or 0 (the missing-member key) for NULL."""
    return F.coalesce(date_key(c), F.lit(0))


def week_of_year(c: Column | str) -> Column:
    """Week number with weeks starting on Sunday and 1 January always in week 1.

    2016-01-01 (a Friday) is week 1, 2016-01-03 week 2 and 2018-12-31 week 53.
    Spark's weekofyear is ISO-8601 and would say 53 for 2016-01-01."""
    d = F.to_date(as_column(c))
    first_weekday = F.dayofweek(F.trunc(d, "YEAR"))
    return ((F.dayofyear(d) + first_weekday - 2) / 7).cast("int") + 1


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name, e.g. 'Friday'."""
    return F.date_format(as_column(c), "EEEE")


def is_weekend(c: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(as_column(c)).isin(1, 7)


def hours_crossed(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed from start to end: 10:59 to 11:01 is 1.

    Whole days between the dates times 24, plus end hour minus start hour."""
    s, e = as_column(start), as_column(end)
    return (F.datediff(F.to_date(e), F.to_date(s)) * 24 + F.hour(e) - F.hour(s)).cast("int")


def midnights_crossed(start: Column | str, end: Column | str) -> Column:
    """Midnights between start and end: 23:59 to 00:01 the next day is 1."""
    return F.datediff(F.to_date(as_column(end)), F.to_date(as_column(start)))
