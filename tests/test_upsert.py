"""Upserts: duplicate source keys are rejected; merges equal a dictionary update."""

import random

import pytest

from starkeep.operators.upsert import DuplicateKeyError, composite_key_upsert, scd1_upsert

DIM = "Branch_ID string, BranchName string, Branch_Dim_Key bigint"


def test_scd1_rejects_repeated_source_key(spark):
    target = spark.createDataFrame([("BR01", "North", 1)], DIM)
    source = spark.createDataFrame([("BR02", "South", 2), ("BR02", "Bayside", 2)], DIM)
    with pytest.raises(DuplicateKeyError):
        scd1_upsert(target, source, "Branch_ID")


def test_composite_rejects_repeated_null_key(spark):
    schema = "a bigint, b bigint, v bigint"
    target = spark.createDataFrame([(1, 1, 10)], schema)
    source = spark.createDataFrame([(None, 2, 1), (None, 2, 5)], schema)
    with pytest.raises(DuplicateKeyError):
        composite_key_upsert(target, source, ["a", "b"])


def test_scd1_updates_inserts_and_keeps(spark):
    target = spark.createDataFrame([("BR01", "North", 1), ("BR02", "South", 2)], DIM)
    source = spark.createDataFrame([("BR02", "Bayside", 2), ("BR03", "East", 3)], DIM)
    got = sorted(tuple(r) for r in scd1_upsert(target, source, "Branch_ID").collect())
    assert got == [("BR01", "North", 1), ("BR02", "Bayside", 2), ("BR03", "East", 3)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_composite_merge_equals_dict_update(spark, seed):
    rng = random.Random(seed)

    def key():
        return tuple(None if rng.random() < 0.2 else rng.randint(0, 4) for _ in range(2))

    target = {key(): rng.randint(0, 99) for _ in range(40)}
    source = {key(): rng.randint(100, 199) for _ in range(25)}
    schema = "a bigint, b bigint, v bigint"
    t = spark.createDataFrame([(*k, v) for k, v in target.items()], schema)
    s = spark.createDataFrame([(*k, v) for k, v in source.items()], schema)
    got = sorted((tuple(r) for r in composite_key_upsert(t, s, ["a", "b"]).collect()), key=repr)
    want = sorted(((*k, v) for k, v in {**target, **source}.items()), key=repr)
    assert got == want
