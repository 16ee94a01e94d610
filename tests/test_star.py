"""Dimensions, keys, upserts and the fact, checked against plain SQL in DuckDB."""

import pytest
from starkeep.operators.ranges import range_filter
from starkeep.plans import dimensions as dims
from starkeep.plans import facts
from starkeep.plans.silver import sales_silver
from starkeep.plans.warehouse import Warehouse
from starkeep.schema import FACT_COLUMNS
from tests.oracle import assert_same_rows

CASES = [
    (dims.dim_model, dims.DIM_MODEL_SQL),
    (dims.dim_branch, dims.DIM_BRANCH_SQL),
    (dims.dim_dealer, dims.DIM_DEALER_SQL),
    (dims.dim_date, dims.DIM_DATE_SQL),
    (dims.key_lookup, dims.KEY_LOOKUP_SQL),
    (dims.existing_members, dims.EXISTING_MEMBERS_SQL),
    (dims.new_members, dims.NEW_MEMBERS_SQL),
    (dims.next_surrogate_key, dims.NEXT_SURROGATE_KEY_SQL),
    (dims.assign_surrogate_keys, dims.ASSIGN_SURROGATE_KEYS_SQL),
    (dims.union_members, dims.UNION_MEMBERS_SQL),
    (dims.scd1_upsert_job, dims.SCD1_UPSERT_SQL),
    (dims.empty_dimension, dims.EMPTY_DIMENSION_SQL),
    (facts.fact_sales, facts.FACT_SALES_SQL),
    (facts.star_join_job, facts.STAR_JOIN_SQL),
    (facts.composite_key_upsert_job, facts.COMPOSITE_KEY_UPSERT_SQL),
    (facts.unmatched_fact_keys, facts.UNMATCHED_FACT_KEYS_SQL),
    (facts.fact_silver_reconcile, facts.FACT_SILVER_RECONCILE_SQL),
    (facts.table_overwrite_job, facts.TABLE_OVERWRITE_SQL),
    (facts.table_scan_job, dims.DIM_DEALER_SQL),
    (facts.star_revenue_by_branch_category, facts.STAR_REVENUE_BY_BRANCH_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "medium"])
def test_star_matches_sql(spark, odd_dir, medium_dir, which, job, sql):
    data_dir = odd_dir if which == "odd" else medium_dir
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("keys_per_partition", [1, 64])
def test_fact_merge_rewrites_overlapping_partitions(spark, odd_dir, keys_per_partition):
    wh = Warehouse.scratch(spark, "overlap")
    wh = Warehouse(spark, wh.root, wh.database, keys_per_partition)
    silver = sales_silver(spark, odd_dir)
    dims.load_dimensions(wh, silver)
    facts.load_fact(wh, range_filter(silver, "Date_ID", None, "DT02200"))
    facts.load_fact(wh, range_filter(silver, "Date_ID", "DT02100", None))
    fact = spark.table(wh.table(facts.FACT_NAME)).select(*FACT_COLUMNS)
    assert_same_rows(fact, odd_dir, facts.COMPOSITE_KEY_UPSERT_SQL)
