"""Lenient parsing of feed text into numbers, flags, dates and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridewise.schemas import WHITESPACE

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent. NaN, infinities and thousands separators do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]$"
_MAX_DOUBLE = 1.7976931348623157e308
# How nearly all values are written; they need no stripping and no further test.
_SHORT_NUMBER = r"\A[0-9]{1,15}(?:\.[0-9]{1,15})?\z"
_FULL_DATE = r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"
_FULL_TIME = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def parse_number(col: Column) -> Column:
    """The stripped text as a double when it is a plain decimal number, else NULL."""
    text = F.btrim(col, F.lit(WHITESPACE))
    value = text.try_cast("double")
    return F.when(col.rlike(_SHORT_NUMBER), col.try_cast("double")).when(
        text.rlike(NUMBER_PATTERN) & (F.abs(value) <= _MAX_DOUBLE), value)


def flag_is_set(col: Column) -> Column:
    """True only when the flag parses to exactly 1; NULL and anything else is unset."""
    return F.coalesce(parse_number(col) == F.lit(1.0), F.lit(False))


def flag_to_int(col: Column) -> Column:
    """The parsed flag truncated toward zero; missing or unparseable text gives 0."""
    return F.coalesce(parse_number(col).try_cast("int"), F.lit(0))


def parse_booking_date(col: Column) -> Column:
    """``yyyy-M-d`` naming a real calendar date, else NULL."""
    text = F.btrim(col, F.lit(WHITESPACE))
    real_year = ~text.startswith("0000")
    return F.when(col.rlike(_FULL_DATE), col.try_cast("date")).when(text.rlike(DATE_PATTERN) & real_year, text.try_cast("date"))


def parse_booking_time(col: Column) -> Column:
    """``H:m:s`` with hour 0-23 and minute and second 0-59, as ``HH:mm:ss``; else NULL."""
    text = F.btrim(col, F.lit(WHITESPACE))
    padded = F.when(F.length(text) == 8, text).otherwise(F.regexp_replace(text, r"\b([0-9])\b", "0$1"))
    return F.when(col.rlike(_FULL_TIME), col).when(text.rlike(TIME_PATTERN), padded)
