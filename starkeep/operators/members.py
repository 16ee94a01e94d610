"""Dimension members: distinct members, key lookup, new and existing members,
and dense surrogate keys that continue after the stored maximum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.operators.ordered import number_rows


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep and order ``columns``."""
    return df.select(*columns)


def distinct_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows over ``columns``; NULLs equal each other, every spelling kept."""
    return df.select(*columns).distinct()


def latest_members(
    rows: DataFrame,
    key: str,
    attributes: Sequence[str],
    recency: Sequence[str],
) -> DataFrame:
    """One row per non-NULL ``key`` with the attributes of its most recent row.

    The winning row has the greatest ``recency`` values, then the greatest
    attribute values (binary order, NULL lowest). The pick is one ``max`` of a
    struct, which Spark pre-aggregates in each task before the shuffle, so a
    key holding a large share of the rows costs one row per task in the shuffle.
    """
    keyed = rows.where(F.col(key).isNotNull())
    if not attributes:
        return keyed.select(key).distinct()
    pick = F.max(F.struct(*[F.col(c) for c in (*recency, *attributes)])).alias("_sk_pick")
    return keyed.groupBy(key).agg(pick).select(
        key, *[F.col(f"_sk_pick.{a}").alias(a) for a in attributes]
    )


def key_lookup(members: DataFrame, dim: DataFrame, key: str, surrogate_key: str) -> DataFrame:
    """Attach the stored surrogate key to each incoming member; NULL where new.

    Attributes come from the incoming side, the key from the stored side.
    NULL keys never match.
    """
    return members.join(dim.select(key, surrogate_key), key, "left")


def existing_members(looked_up: DataFrame, surrogate_key: str) -> DataFrame:
    """Key-lookup rows that found a stored key."""
    return looked_up.where(F.col(surrogate_key).isNotNull())


def new_members(members: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Incoming members with no stored row (a NULL key is always new)."""
    return members.join(dim.select(key), key, "left_anti")


def next_surrogate_key(dim: DataFrame, surrogate_key: str) -> DataFrame:
    """One row, ``next_key``: the stored maximum key plus 1, or 1 when empty."""
    return dim.agg((F.coalesce(F.max(surrogate_key), F.lit(0)) + 1).cast("bigint").alias("next_key"))


def collect_next_key(dim: DataFrame, surrogate_key: str) -> int:
    return int(next_surrogate_key(dim, surrogate_key).collect()[0]["next_key"])


def assign_surrogate_keys(
    new: DataFrame,
    key: str,
    surrogate_key: str,
    start: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number new members densely from ``start`` in ascending ``key`` order.

    The keys are gap-free and independent of partitioning (see ``number_rows``).
    """
    return number_rows(new, [key], surrogate_key, start=start, num_partitions=num_partitions)


def union_members(existing: DataFrame, keyed_new: DataFrame) -> DataFrame:
    """Members that kept their stored keys plus newly keyed members, by column name."""
    return existing.unionByName(keyed_new.select(*existing.columns))
