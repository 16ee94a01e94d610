"""Top-k per group with ties, without funnelling a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    k: int,
    id_cols: Sequence[str],
    rank_col: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """Rows whose rank within their group is at most ``k``.

    rank = 1 + the number of rows of the group with a strictly greater
    ``value_col``, so ties share a rank and more than ``k`` rows can qualify.
    ``value_col`` must not be NULL; ``id_cols`` make the rows of a group unique.

    Each group is first split into ``buckets`` sub-groups by a hash of the id;
    every sub-group keeps its k best rows. The k-th best value of a group is
    always among those candidates, so the per-group threshold is exact, and
    every row at or above it is then kept.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    order = [F.col(value_col).desc(), *[F.col(c).asc_nulls_first() for c in id_cols]]
    salted = df.withColumn("_sk_bucket", F.pmod(F.xxhash64(*id_cols), F.lit(n)))
    local = salted.withColumn(
        "_sk_rn", F.row_number().over(Window.partitionBy(*group_cols, "_sk_bucket").orderBy(*order))
    ).where(F.col("_sk_rn") <= k)
    best = local.withColumn(
        "_sk_rn", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    ).where(F.col("_sk_rn") == k)
    # Groups with fewer than k rows have no k-th row: every row of them qualifies.
    thresholds = (
        local.groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("_sk_n"))
        .join(best.select(*group_cols, F.col(value_col).alias("_sk_floor")), list(group_cols), "left")
    )
    kept = df.join(thresholds, list(group_cols)).where(
        (F.col("_sk_n") < k) | (F.col(value_col) >= F.col("_sk_floor"))
    )
    ranked = kept.withColumn(
        rank_col, F.rank().over(Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc()))
    )
    return ranked.select(*df.columns, rank_col)
