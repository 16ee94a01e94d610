"""Derived sales columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def model_category(model_id: Column | str) -> Column:
    """Text before the first hyphen; the whole id without one, '' if it starts
    with one, NULL for NULL. Case and spaces are kept."""
    return F.substring_index(_col(model_id), "-", 1)


def revenue_per_unit(revenue: Column | str, units: Column | str) -> Column:
    """Unrounded revenue per unit as a double; NULL for a NULL operand or zero units."""
    return F.try_divide(_col(revenue).cast("double"), _col(units).cast("double"))


def cast_to_string(value: Column | str) -> Column:
    """Render a number as its shortest decimal text (a leading '-' when negative)."""
    return _col(value).cast("string")
