"""Reports over silver, checked against plain SQL in DuckDB."""

import pytest

from starkeep.plans import reports
from tests.oracle import assert_same_rows

CASES = [
    (reports.units_by_branch_year, reports.UNITS_BY_BRANCH_YEAR_SQL),
    (reports.revenue_by_category_year, reports.REVENUE_BY_CATEGORY_YEAR_SQL),
    (reports.top_dealers_by_revenue, reports.TOP_DEALERS_BY_REVENUE_SQL),
    (reports.branch_name_history, reports.BRANCH_NAME_HISTORY_SQL),
    (reports.monthly_units_running_total, reports.MONTHLY_UNITS_RUNNING_TOTAL_SQL),
    (reports.branch_year_over_year, reports.BRANCH_YEAR_OVER_YEAR_SQL),
    (reports.revenue_rollup_year_month, reports.REVENUE_ROLLUP_YEAR_MONTH_SQL),
    (reports.units_pivot_by_month, reports.UNITS_PIVOT_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, odd_dir, job, sql):
    assert assert_same_rows(job(spark, odd_dir), odd_dir, sql) > 0


def test_units_report_order(spark, medium_dir):
    rows = reports.units_by_branch_year(spark, medium_dir).collect()
    keys = [(r.Year is not None, r.Year or 0, r.Total_Units is None, -(r.Total_Units or 0)) for r in rows]
    assert keys == sorted(keys)
    assert_same_rows(reports.units_by_branch_year(spark, medium_dir), medium_dir,
                     reports.UNITS_BY_BRANCH_YEAR_SQL)
