"""High-water marks and half-open string ranges.

The mark column is an opaque id compared as a string in binary order. Bounds
are passed to Spark as literals, so a Parquet or JDBC scan receives them as
pushed filters and skips row groups (or rows, in the database) outside the range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_range(column: str, low: str | None, high: str | None) -> Column:
    """``low < column <= high``; a missing bound is open, NULL never qualifies."""
    c = F.col(column)
    cond = c.isNotNull()
    if low is not None:
        cond = cond & (c > F.lit(low))
    if high is not None:
        cond = cond & (c <= F.lit(high))
    return cond


def range_filter(df: DataFrame, column: str, low: str | None, high: str | None) -> DataFrame:
    """Keep rows with ``low < column <= high`` in binary string order."""
    return df.where(in_range(column, low, high))


def high_water_mark(df: DataFrame, column: str, out_col: str = "max_date_id") -> DataFrame:
    """One row: the greatest non-NULL value of ``column``; NULL on empty input."""
    return df.agg(F.max(column).alias(out_col))


def collect_high_water_mark(df: DataFrame, column: str) -> str | None:
    """The greatest value of ``column`` as a Python value (a single row reaches the driver)."""
    return high_water_mark(df, column, "m").collect()[0]["m"]
