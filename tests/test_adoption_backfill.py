"""Adopted dimensions, late lines, waiting files and the branch history, against SQL and on made-up rows."""

import datetime as dt

import pytest

from starkeep.plans import adoption, branch_history, landing_runs
from starkeep.plans.declarations import table_or_empty_job
from starkeep.plans.incremental import read_mark
from starkeep.schema import DIM_BRANCH, DIMENSIONS, SILVER_SCHEMA
from tests.oracle import assert_same_rows

CASES = [
    (adoption.adopt_stored_dimensions, adoption.ADOPT_STORED_DIMENSIONS_SQL),
    (branch_history.branch_type2_dimension, branch_history.BRANCH_TYPE2_DIMENSION_SQL),
    (landing_runs.landing_to_gold, landing_runs.LANDING_TO_GOLD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "medium"])
def test_job_matches_sql(spark, odd_dir, medium_dir, which, job, sql):
    data_dir = odd_dir if which == "odd" else medium_dir
    assert assert_same_rows(job(spark, data_dir), data_dir, sql) > 0


def test_adoption_repairs_shared_keys(spark):
    # Made up: b and c share a key, d has none, a is only in the source.
    stored = spark.createDataFrame(
        [("b", "old b", 7), ("c", "old c", 7), ("d", "old d", None), ("e", "old e", 3)], "Branch_ID string, BranchName string, Branch_Dim_Key bigint"
    )
    row = dict.fromkeys(SILVER_SCHEMA.names)
    silver = spark.createDataFrame(
        [tuple((row | {"Branch_ID": b, "BranchName": n, "Date_ID": "DT00001"}).values()) for b, n in (("a", "new a"), ("c", None))], SILVER_SCHEMA
    )
    found = {tuple(r) for r in adoption.adopted_dimension(stored, silver, DIM_BRANCH).collect()}
    assert found == {("b", "old b", 7), ("e", "old e", 3), ("a", "new a", 8), ("c", None, 9), ("d", "old d", 10)}


def test_names_that_return_open_new_versions(spark):
    days = [("x", "DT1", None), ("x", "DT2", " North "), ("x", "DT3", "NORTH"), ("x", "DT4", "south"), ("x", "DT5", None), ("x", "DT6", "north"), ("y", "DT1", None)]
    found = branch_history.dated_versions(spark.createDataFrame(days, "Branch_ID string, Date_ID string, BranchName string"))
    assert sorted((r.Branch_ID, r.Date_ID, r.BranchName, r.version) for r in found.collect()) == [
        ("x", "DT1", "north", 1), ("x", "DT2", "north", 1), ("x", "DT3", "north", 1), ("x", "DT4", "south", 2),
        ("x", "DT5", "south", 2), ("x", "DT6", "north", 3), ("y", "DT1", None, 1),
    ]


def test_missing_tables_read_as_empty_ones(spark, odd_dir):
    found = {(r.table_name, r.position): (r.column_name, r.data_type, r.filled) for r in table_or_empty_job(spark, odd_dir).collect()}
    for spec in DIMENSIONS:
        columns = [spec.surrogate_key, spec.business_key, *spec.attributes]
        stored = spec.name in ("dim_model", "dim_branch")
        for position, column in enumerate(columns, 1):
            name, kind, filled = found.pop((spec.name, position))
            assert (name, kind) == (column, "bigint" if column == spec.surrogate_key else "string")
            assert (filled > 0) == stored
    assert not found
