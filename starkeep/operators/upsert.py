"""Upserts computed as DataFrames: ``(target ANTI JOIN source) UNION ALL source``.

Matched target rows are replaced by the source row, unmatched target rows
stay, source-only rows are inserted and nothing is deleted. A source that
holds one key twice has no single answer, so it is rejected before merging.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """The upsert source holds a key more than once."""


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if two rows of ``df`` share ``keys`` (NULLs equal).

    One aggregation over the source; only a sample duplicate reaches the driver.
    """
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        values = {k: dup[0][k] for k in keys}
        raise DuplicateKeyError(f"upsert source repeats key {values} ({dup[0]['count']} rows)")


def scd1_upsert(
    target: DataFrame, source: DataFrame, key: str, check_unique: bool = True
) -> DataFrame:
    """Type-1 merge on one business key: update matches, insert new, delete nothing."""
    if check_unique:
        assert_unique_keys(source, [key])
    kept = target.join(source.select(key), key, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def composite_key_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], check_unique: bool = True
) -> DataFrame:
    """Merge on several keys, NULL matching NULL; matched rows take the source's values."""
    if check_unique:
        assert_unique_keys(source, keys)
    t = target.alias("_sk_t")
    s = source.select(*keys).alias("_sk_s")
    cond = [F.col(f"_sk_t.{k}").eqNullSafe(F.col(f"_sk_s.{k}")) for k in keys]
    kept = t.join(s, cond, "left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))
