"""Parsing of raw export text into typed values.

All functions return ``Column`` expressions built from Spark's own
functions, so they stay inside whole-stage code generation and never call
into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns are anchored with \z, the very end of the text (Java's $ would
# also accept a trailing line break).

# A decimal number: optional sign, digits, optional fraction, with white
# space around it allowed. Group 1 is the signed integer part.
DECIMAL_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*\z"

# A calendar date written yyyy-MM-dd.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A valid flight number: one to four ASCII digits, nothing else.
FLIGHT_NUMBER_TEXT = r"^[0-9]{1,4}\z"

# A whole number, for airport id text.
WHOLE_NUMBER_TEXT = r"^\s*([+-]?[0-9]+)\s*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_int(c: str | Column) -> Column:
    """Decimal text truncated toward zero to int; anything else is null.

    ``'1.00'`` gives 1, ``'12.90'`` gives 12, ``'-7.00'`` gives -7; ``'n/a'``,
    blanks, text with inner spaces and values out of int range give null.
    Truncating the integer part of the text avoids ANSI cast errors and
    never rounds.
    """
    # The anchored pattern yields '' for anything that is not a decimal
    # number, and '' casts to null, so one regex pass does both jobs.
    return F.regexp_extract(_col(c), DECIMAL_TEXT, 1).try_cast("int")


def text_to_long(c: str | Column) -> Column:
    """Whole-number text (white space around it allowed) as bigint, else null."""
    return F.regexp_extract(_col(c), WHOLE_NUMBER_TEXT, 1).try_cast("bigint")


def parse_date_prefix(c: str | Column) -> Column:
    """The first ten characters read as a yyyy-MM-dd calendar date, else null.

    ``'2017-04-12T00:00:00'`` parses; ``'2019-02-29'``, ``'4/23/2018 12:00:00 AM'``
    and null give null. Works on text and on date columns alike.
    """
    head = F.substring(_col(c).cast("string"), 1, 10)
    return F.when(head.rlike(ISO_DATE_TEXT), head.try_cast("date"))


def date_from_parts(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """The date year-month-day from three integer columns, null unless it exists.

    A missing part, month 13 or 29 February of a common year give null;
    nothing rolls over into the next month.
    """
    y, m, d = _col(year), _col(month), _col(day)
    in_range = (y.between(1, 9999) & m.between(1, 12) & d.between(1, 31))
    text = F.concat(
        F.lpad(y.cast("string"), 4, "0"), F.lit("-"),
        F.lpad(m.cast("string"), 2, "0"), F.lit("-"),
        F.lpad(d.cast("string"), 2, "0"),
    )
    return F.when(in_range, text.try_cast("date"))


def is_flight_number(c: str | Column) -> Column:
    """True when the text is one to four ASCII digits; null text is false."""
    return F.coalesce(_col(c).rlike(FLIGHT_NUMBER_TEXT), F.lit(False))


def normalise_code(c: str | Column) -> Column:
    """Typed codes compared loosely: surrounding spaces removed, upper case."""
    return F.upper(F.trim(_col(c)))


def normalise_flight_number(c: str | Column) -> Column:
    """Typed flight number without surrounding spaces or leading zeros ('0' if all zeros)."""
    t = F.trim(_col(c))
    stripped = F.regexp_replace(t, r"^0+", "")
    return F.when(t.isNull(), None).when((stripped == "") & (t != ""), F.lit("0")).otherwise(stripped)
