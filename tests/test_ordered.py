"""Distributed numbering and prefix maximum equal their single-window definitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starkeep.operators.ordered import number_rows, running_max_before


@pytest.mark.parametrize("partitions", [None, 1, 3, 17])
def test_number_rows_equals_row_number(spark, partitions):
    rng = random.Random(5)
    keys = sorted({f"K{rng.randint(0, 10**6):07d}" for _ in range(3000)}) + ["", "Ö", "DT001", "DT01"]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    got = {r.k: r.n for r in number_rows(df, ["k"], "n", start=41, num_partitions=partitions).collect()}
    want = {
        r.k: r.n
        for r in df.withColumn("n", F.row_number().over(Window.orderBy("k")) + 40).collect()
    }
    assert got == want


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert number_rows(df, ["k"], "n").count() == 0


@pytest.mark.parametrize("partitions", [None, 2, 9])
def test_running_max_before_equals_window(spark, partitions):
    rng = random.Random(11)
    rows = [(i, None if rng.random() < 0.2 else f"DT{rng.randint(0, 99999):05d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "t long, v string").repartition(5)
    got = {r.t: r.m for r in running_max_before(df, "t", "v", "m", num_partitions=partitions).collect()}
    w = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    want = {r.t: r.m for r in df.withColumn("m", F.max("v").over(w)).collect()}
    assert got == want
