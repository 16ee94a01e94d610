"""Queries without a fixed result: estimates, an open choice of rows, a replay with stops."""

from pyspark.sql import functions as F

from starkeep.plans import dimensions, reports
from starkeep.plans.silver import sales_silver
from starkeep.sources.tables import read_sales


def test_distinct_dealers_within_five_percent(spark, odd_dir):
    got = {r.Branch_ID: r.dealers for r in reports.approx_distinct_dealers_by_branch(spark, odd_dir).collect()}
    exact = {
        r.Branch_ID: r.n
        for r in read_sales(spark, odd_dir)
        .where(F.col("Branch_ID").isNotNull())
        .groupBy("Branch_ID")
        .agg(F.countDistinct("Dealer_ID").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for branch, n in exact.items():
        assert abs(got[branch] - n) <= 0.05 * n, (branch, got[branch], n)


def test_quantiles_within_one_percent_of_rank(spark, odd_dir):
    got = {r.Model_Category: r for r in reports.approx_revenue_per_unit_quantiles(spark, odd_dir).collect()}
    values = (
        sales_silver(spark, odd_dir)
        .where(F.col("Revenue_Per_Unit").isNotNull() & F.col("Model_Category").isNotNull())
        .groupBy("Model_Category")
        .agg(F.sort_array(F.collect_list("Revenue_Per_Unit")).alias("v"))
        .collect()
    )
    assert set(got) == {r.Model_Category for r in values}
    for row in values:
        v, n = row.v, len(row.v)
        est = got[row.Model_Category]
        assert est.n == n
        for q, x in ((0.5, est.p50), (0.9, est.p90)):
            lo = sum(1 for y in v if y < x)
            hi = sum(1 for y in v if y <= x)
            target = q * n
            assert x in v
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (row.Model_Category, q, x, lo, hi, n)


def test_limit_rows_are_dimension_rows(spark, odd_dir):
    dim = {tuple(r) for r in dimensions.dim_model(spark, odd_dir).collect()}
    sample = [tuple(r) for r in dimensions.limit_rows(spark, odd_dir).collect()]
    assert len(sample) == min(100, len(dim)) == len(set(sample))
    assert set(sample) <= dim
