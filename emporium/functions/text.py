"""Text cleaning rules shared by all layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from a product category before it is compared or stored:
# tab, carriage return, line feed and the no-break space.
CATEGORY_JUNK = "\t\r\n\u00a0"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (U+0020 only; tabs and no-break spaces stay)."""
    return F.trim(as_column(c))


def clean_id(c: Column | str, strip_cr: bool = False) -> Column:
    """Delete every double quote (and carriage return if asked), then trim spaces.

    An id that becomes empty stays ''."""
    chars = '"\r' if strip_cr else '"'
    return F.trim(F.translate(as_column(c), chars, ""))


def strip_end_quotes(c: Column | str) -> Column:
    """Remove double quotes at either end only: '"a"b"' becomes 'a"b'."""
    return F.btrim(as_column(c), F.lit('"'))


def standardise(c: Column | str) -> Column:
    """Trim spaces, lower-case (Unicode-aware, accents kept) and turn '' into NULL."""
    return F.nullif(F.lower(F.trim(as_column(c))), F.lit(""))


def clean_category(c: Column | str) -> Column:
    """Normalise a category name: delete tabs, CR, LF and no-break spaces, trim trailing
    spaces only, lower-case. NULL stays NULL."""
    return F.lower(F.rtrim(F.translate(as_column(c), CATEGORY_JUNK, "")))


def cut(c: Column | str, width: int) -> Column:
    """The first `width` characters."""
    return F.substring(as_column(c), 1, width)


def text_length(c: Column | str) -> Column:
    """Characters (code points) without trailing spaces; 0 for NULL."""
    return F.length(F.rtrim(F.coalesce(as_column(c), F.lit(""))))
