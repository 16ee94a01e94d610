"""Order-dependent computations that stay distributed.

A window with ``ORDER BY`` and no ``PARTITION BY`` moves every row into one
task. The operators here give the same answers without that:

* ``number_rows`` is a global ``row_number()`` (dense, gap-free keys);
* ``running_max_before`` is an exclusive running maximum;
* ``running_total_before`` is an exclusive running sum.

All range-partition the rows by the order columns (adaptive execution sizes
the ranges) and checkpoint them, so that the sampled range bounds, partition
ids and positions are fixed. Each
partition then reports one small summary (its row count or its maximum),
which the driver folds into one carry value per partition. The carries form a
table with one row per partition, so their size is bounded by the partition
count, not by the data, and they are broadcast back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkeep.session import materialize

_PID = "_sk_pid"
_POS = "_sk_pos"
_CARRY = "_sk_carry"
# monotonically_increasing_id() puts the partition index above bit 33.
_POSITION_BITS = 33


def _by_range(df: DataFrame, exprs: list[Column], num_partitions: int | None) -> DataFrame:
    """Range-partition ``df``; without a count, adaptive execution sizes the partitions.

    Coalescing merges only adjacent ranges, so the global order is kept, and
    partition ids are read after it.
    """
    if num_partitions:
        return df.repartitionByRange(num_partitions, *exprs)
    return df.repartitionByRange(*exprs)


def _order_exprs(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    out_col: str,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = ``start`` + the 0-based rank of each row under ``order``.

    ``order`` must be a total order (no two rows equal in it) for the numbers
    to be repeatable. The result equals ``row_number() OVER (ORDER BY ...)``
    plus ``start - 1`` and does not depend on how the input is partitioned.
    """
    spark = df.sparkSession
    columns = df.columns
    exprs = _order_exprs(order)
    frozen = materialize(
        _by_range(df, exprs, num_partitions)
        .sortWithinPartitions(*exprs)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    counts = sorted(
        (r[_PID], r["count"]) for r in frozen.groupBy(_PID).count().collect()
    )
    carries, total = [], 0
    for pid, count in counts:
        carries.append((pid, total))
        total += count
    carry_df = spark.createDataFrame(carries, f"{_PID} int, {_CARRY} bigint")
    position = F.col(_POS) - F.shiftleft(F.col(_PID).cast("bigint"), _POSITION_BITS)
    return (
        frozen.join(F.broadcast(carry_df), _PID)
        .withColumn(out_col, (F.lit(start) + F.col(_CARRY) + position).cast("bigint"))
        .select(*columns, out_col)
    )


def running_max_before(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be unique in ``df`` (aggregate first). NULL values are
    ignored; the first row, or one with only NULLs before it, gets NULL.
    """
    spark = df.sparkSession
    columns = df.columns
    frozen = materialize(
        _by_range(df, [F.col(order_col).asc_nulls_first()], num_partitions).withColumn(
            _PID, F.spark_partition_id()
        )
    )
    tops = sorted(
        (r[_PID], r["top"])
        for r in frozen.groupBy(_PID).agg(F.max(value_col).alias("top")).collect()
    )
    carries, best = [], None
    for pid, top in tops:
        carries.append((pid, best))
        if top is not None and (best is None or top > best):
            best = top
    value_type = dict(df.dtypes)[value_col]
    carry_df = spark.createDataFrame(carries, f"{_PID} int, {_CARRY} {value_type}")
    local = F.max(value_col).over(
        Window.partitionBy(_PID)
        .orderBy(F.col(order_col).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        frozen.withColumn("_sk_local", local)
        .join(F.broadcast(carry_df), _PID)
        .withColumn(out_col, F.greatest(F.col("_sk_local"), F.col(_CARRY)))
        .select(*columns, out_col)
    )


def running_total_before(df: DataFrame, order: Sequence[str], value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over all rows that come earlier under ``order``.

    ``order`` must be unique in ``df`` (aggregate first), and ``value_col`` a
    whole number without NULLs; the first row gets 0.
    """
    exprs = _order_exprs(order)
    columns = df.columns
    frozen = materialize(_by_range(df, exprs, None).withColumn(_PID, F.spark_partition_id()))
    sums = sorted((r[_PID], r["total"]) for r in frozen.groupBy(_PID).agg(F.sum(value_col).alias("total")).collect())
    carries, total = [], 0
    for pid, part in sums:
        carries.append((pid, total))
        total += part
    carry_df = df.sparkSession.createDataFrame(carries, f"{_PID} int, {_CARRY} bigint")
    earlier = Window.partitionBy(_PID).orderBy(*exprs).rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum(value_col).over(earlier), F.lit(0))
    return (
        frozen.withColumn("_sk_local", local)
        .join(F.broadcast(carry_df), _PID)
        .withColumn(out_col, (F.col("_sk_local") + F.col(_CARRY)).cast("bigint"))
        .select(*columns, out_col)
    )
