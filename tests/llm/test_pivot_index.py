"""Vectors that are stored more than once."""

from __future__ import annotations

from pyspark.sql import functions as F

from starkeep.llm.pivot_index import nearest


def test_copies_of_a_query_hide_nothing(spark):
    rows = [(0, [3.0, 1.0])] * 7 + [(i, [float(i), 1.0]) for i in range(1, 9)] + [(8, [8.0, 1.0])]
    found = nearest(spark.createDataFrame(rows, "vec_id bigint, vector array<double>"), F.col("vec_id") == 0, k=3).collect()
    assert sorted((row.rank, row.vec_id, row.score) for row in found) == [(1, 8, 25), (2, 7, 22), (3, 6, 19)]
