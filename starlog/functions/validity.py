"""Validity rules for rating fields, typed or still text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlog.functions._util import as_col

# Valid scores: 0.5 to 5 in steps of 0.5.
VALID_SCORES = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
MIN_TS = 1
# Largest epoch-seconds value taken as seconds; larger ones are milliseconds.
MAX_TS = 9999999999

# Anchored with \z: in Java regular expressions $ also matches before a
# final line break, which would let "42\n" pass as an integer.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def is_valid_score(rating) -> Column:
    """True when the score is exactly one of the valid half-star values."""
    return as_col(rating).isin(*VALID_SCORES)


def is_valid_ts(ts) -> Column:
    """True when ``ts`` is a plausible epoch-seconds value."""
    return as_col(ts).between(MIN_TS, MAX_TS)


def is_integer_text(text) -> Column:
    """Base-10 integer text: an optional sign and digits, no blanks."""
    return as_col(text).rlike(INTEGER_TEXT)


def is_decimal_text(text) -> Column:
    """Plain decimal text such as ``4``, ``3.5`` or ``.5``; no exponent."""
    return as_col(text).rlike(DECIMAL_TEXT)


def to_long(text) -> Column:
    """Integer text as a 64-bit value; null when it is not one or overflows."""
    t = as_col(text)
    return F.when(is_integer_text(t), t.try_cast("bigint"))
