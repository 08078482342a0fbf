"""Parsing of numbers held as text, with the rules of the shop's columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain or exponent-notation decimal number: 12, -5.00, 7., .5, 1e3, 2.5E-1.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# The milliseconds from the years 1 to 9999, which every reader of timestamps can hold.
FIRST_MILLI, LAST_MILLI = -62135596800000, 253402300799999

# White space of any kind, not only spaces.
BLANKS = " \t\n\r\f\v"

# decimal(10,2) holds magnitudes below 10^8 after rounding to cents.
MONEY_LIMIT = 100000000


def strip(text: Column) -> Column:
    """Text without the white space around it."""
    return F.trim(text, F.lit(BLANKS))


def timestamp_from_millis(ms: Column) -> Column:
    """The time of epoch milliseconds; null outside the years 1 to 9999."""
    return F.timestamp_millis(F.when(ms.between(FIRST_MILLI, LAST_MILLI), ms))


def money_text(raw: Column) -> tuple[Column, Column, Column]:
    """Parse a money amount written as text.

    Returns ``(blank, amount, fits)``: ``blank`` is true for null or empty
    text (surrounding spaces ignored); ``amount`` is the value rounded half
    up to cents as ``decimal(10,2)`` (null when it does not parse or fit);
    ``fits`` is true when the text is blank or a number that fits.
    """
    text = F.trim(raw)
    blank = raw.isNull() | (text == F.lit(""))
    exact = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,18)"))
    cents = F.round(exact, 2)
    ok_number = exact.isNotNull() & (F.abs(cents) < F.lit(MONEY_LIMIT))
    amount = F.when(ok_number, cents.cast("decimal(10,2)"))
    fits = blank | ok_number
    return blank, amount, fits
