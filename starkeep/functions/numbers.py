"""Lenient conversion of number text, as found in hand-made CSV files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# After trimming spaces: an optional sign, digits, and an optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def is_number_text(text: Column) -> Column:
    """True when ``text`` (trimmed of spaces) is a plain decimal number."""
    return F.trim(text).rlike(NUMBER_PATTERN)


def lenient_number(text: Column, type_name: str) -> Column:
    """Convert number text to the integer type ``type_name``, truncating fractions toward zero.

    Anything that is not a plain decimal number (``x``, ``n/a``, ``1e2``) and
    any value outside the target type's range gives NULL; NULL stays NULL.
    """
    trimmed = F.trim(text)
    whole = F.regexp_extract(trimmed, "^[+-]?[0-9]+", 0)
    return F.when(trimmed.rlike(NUMBER_PATTERN), whole.try_cast(type_name))
