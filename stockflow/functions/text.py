"""Cleaning rules shared by every reader.

Raw inputs arrive as text exactly as typed into spreadsheets and JSON files.
These functions turn that text into keys and numbers with JVM-side built-in
expressions only, so they stay inside whole-stage code generation and never
raise on junk under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: ASCII blanks and
# line breaks, the file/group/record/unit separators, NEL, no-break space,
# the Unicode space separators, and the line and paragraph separators.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular-expression class, for splitting on white space.
WHITESPACE_CLASS = r"[\s\p{Z}\x{85}\x{1c}-\x{1f}]"

# A lenient decimal: optional sign, digits with an optional fraction (or a
# leading point), optional exponent. Anything else, such as '1,234', '12d',
# 'nan' or 'inf', is junk.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A JSON number, and an optionally signed run of digits inside a JSON string.
JSON_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
JSON_DIGIT_STRING_PATTERN = r"^[+-]?[0-9]+$"

_INFINITY = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Built-in `btrim` with the explicit character set: no regular expression
    per value, and it stays inside generated code.
    """
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE_CHARS))


def normalize_code(c: Column | str) -> Column:
    """Product code: trimmed, then every inner U+0020 space removed."""
    return F.replace(strip_text(c), F.lit(" "), F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """Null for an empty string, else the value."""
    c = _col(c)
    return F.when(c != "", c)


def is_number_trimmed(t: Column) -> Column:
    """True when already-trimmed text parses as a finite number (null is false)."""
    return F.coalesce(t.rlike(NUMBER_PATTERN) & (F.abs(t.try_cast("double")) < F.lit(_INFINITY)), F.lit(False))


def is_number(c: Column | str) -> Column:
    """True when the trimmed text parses as a finite number (null is false)."""
    return is_number_trimmed(strip_text(c))


def number_from_trimmed(t: Column, default: float | None = 0.0) -> Column:
    """NUMBER of already-trimmed text: the finite double it spells, else `default`."""
    parsed = F.when(is_number_trimmed(t), t.try_cast("double"))
    return parsed if default is None else F.coalesce(parsed, F.lit(float(default)))


def parse_number(t: Column) -> Column:
    """Already-trimmed text that looks like a number, as a double (may be infinite)."""
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def finite_or(x: Column, default: float = 0.0) -> Column:
    """`x` when it is a finite double, else `default`."""
    return F.coalesce(F.when(F.abs(x) < F.lit(_INFINITY), x), F.lit(float(default)))


def to_number(c: Column | str, default: float | None = 0.0) -> Column:
    """Lenient DOUBLE parse; junk, null and non-finite values become `default`."""
    return number_from_trimmed(strip_text(c), default)


def truncate(c: Column | str) -> Column:
    """DOUBLE to BIGINT toward zero; out-of-range values become null."""
    return _col(c).try_cast("bigint")


def to_integer(c: Column | str, default: int | None = 0) -> Column:
    """Lenient BIGINT parse: the number truncated toward zero, else `default`."""
    parsed = truncate(to_number(c, None))
    return parsed if default is None else F.coalesce(parsed, F.lit(int(default)))


def clean_barcode(c: Column | str) -> Column:
    """Barcode text: null to '', trimmed, spaces removed, one trailing '.0' dropped."""
    squeezed = F.replace(strip_text(F.coalesce(_col(c).cast("string"), F.lit(""))), F.lit(" "), F.lit(""))
    return F.regexp_replace(squeezed, r"\.0$", "")


def json_stock_value(c: Column | str) -> Column:
    """Stock from the text of a JSON value.

    A JSON number is truncated toward zero; a JSON string whose trimmed
    content is an optionally signed run of digits gives that integer. Null,
    other strings and anything else give null, so callers can skip the entry.
    """
    t = strip_text(c)
    inner = strip_text(F.regexp_extract(t, r'^"(.*)"$', 1))
    as_number = F.when(t.rlike(JSON_NUMBER_PATTERN), truncate(t.try_cast("double")))
    as_string = F.when(
        t.startswith('"') & t.endswith('"') & (F.length(t) >= 2) & inner.rlike(JSON_DIGIT_STRING_PATTERN),
        inner.try_cast("bigint"),
    )
    return F.coalesce(as_number, as_string)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)
