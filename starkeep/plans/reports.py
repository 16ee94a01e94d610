"""Analytical reports over silver.

Each job takes the folder holding the source tables and returns a lazy
DataFrame. The aggregations pre-aggregate in every task before their shuffle,
so a branch or dealer that holds a large share of the rows costs one partial
row per task, not a hot reducer. The ``*_SQL`` constants state the same
results in plain SQL over a ``car_sales`` view; the tests run them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkeep.operators.topk import top_k_with_ties
from starkeep.plans.silver import SILVER_CTE_SQL, sales_silver


def units_report(silver: DataFrame) -> DataFrame:
    """Units sold per year and branch name, by year, then units descending."""
    return (
        silver.groupBy("Year", "BranchName")
        .agg(F.sum("Units_Sold").alias("Total_Units"))
        .orderBy(F.col("Year").asc_nulls_first(), F.col("Total_Units").desc_nulls_last())
    )


def units_by_branch_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report: total units per year and branch name, as named at sale time."""
    return units_report(sales_silver(spark, data_dir))


UNITS_BY_BRANCH_YEAR_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT Year, BranchName, CAST(SUM(Units_Sold) AS BIGINT) AS Total_Units
FROM silver GROUP BY Year, BranchName
ORDER BY Year ASC NULLS FIRST, Total_Units DESC NULLS LAST"""


def revenue_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and sale lines per model category and year."""
    return sales_silver(spark, data_dir).groupBy("Model_Category", "Year").agg(
        F.sum("Revenue").alias("Revenue"),
        F.sum("Units_Sold").alias("Units_Sold"),
        F.count(F.lit(1)).alias("sale_lines"),
    )


REVENUE_BY_CATEGORY_YEAR_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT Model_Category, Year, CAST(SUM(Revenue) AS BIGINT) AS Revenue,
       CAST(SUM(Units_Sold) AS BIGINT) AS Units_Sold, COUNT(*) AS sale_lines
FROM silver GROUP BY Model_Category, Year"""


def top_dealers_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` dealers with the highest revenue in each year (ties share a rank)."""
    per_dealer = (
        sales_silver(spark, data_dir)
        .where(F.col("Year").isNotNull() & F.col("Dealer_ID").isNotNull())
        .groupBy("Year", "Dealer_ID")
        .agg(F.sum("Revenue").alias("Revenue"))
        .where(F.col("Revenue").isNotNull())
    )
    return top_k_with_ties(per_dealer, ["Year"], "Revenue", k, ["Dealer_ID"]).select(
        "Year", "Dealer_ID", "Revenue", "rank"
    )


TOP_DEALERS_BY_REVENUE_SQL = f"""WITH {SILVER_CTE_SQL},
per_dealer AS (
  SELECT Year, Dealer_ID, CAST(SUM(Revenue) AS BIGINT) AS Revenue FROM silver
  WHERE Year IS NOT NULL AND Dealer_ID IS NOT NULL GROUP BY Year, Dealer_ID
  HAVING SUM(Revenue) IS NOT NULL
), ranked AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY Year ORDER BY Revenue DESC) AS INTEGER) AS rank
  FROM per_dealer
)
SELECT Year, Dealer_ID, Revenue, rank FROM ranked WHERE rank <= 10"""


def branch_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches seen under several names (trimmed, case-folded), with each name's date span."""
    names = (
        sales_silver(spark, data_dir)
        .where(F.col("Branch_ID").isNotNull() & F.col("BranchName").isNotNull())
        .withColumn("name", F.lower(F.trim(F.col("BranchName"))))
        .groupBy("Branch_ID", "name")
        .agg(
            F.min("Date_ID").alias("first_date_id"),
            F.max("Date_ID").alias("last_date_id"),
            F.count(F.lit(1)).alias("sale_lines"),
        )
    )
    # After the aggregation a branch holds one row per name, so this window is small.
    return (
        names.withColumn("_names", F.count(F.lit(1)).over(Window.partitionBy("Branch_ID")))
        .where(F.col("_names") >= 2)
        .drop("_names")
    )


BRANCH_NAME_HISTORY_SQL = """WITH names AS (
  SELECT Branch_ID, lower(trim(BranchName)) AS name, min(Date_ID) AS first_date_id,
         max(Date_ID) AS last_date_id, COUNT(*) AS sale_lines
  FROM car_sales WHERE Branch_ID IS NOT NULL AND BranchName IS NOT NULL
  GROUP BY Branch_ID, lower(trim(BranchName))
)
SELECT * FROM names WHERE Branch_ID IN (
  SELECT Branch_ID FROM names GROUP BY Branch_ID HAVING COUNT(*) >= 2)"""


def monthly_units_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per branch and month, with the running total within each year."""
    monthly = (
        sales_silver(spark, data_dir)
        .where(F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull() & F.col("Month").isNotNull())
        .groupBy("Branch_ID", "Year", "Month")
        .agg(F.sum(F.coalesce(F.col("Units_Sold"), F.lit(0))).alias("units"))
    )
    running = Window.partitionBy("Branch_ID", "Year").orderBy("Month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("running_units", F.sum("units").over(running))


MONTHLY_UNITS_RUNNING_TOTAL_SQL = f"""WITH {SILVER_CTE_SQL},
monthly AS (
  SELECT Branch_ID, Year, Month, CAST(SUM(COALESCE(Units_Sold, 0)) AS BIGINT) AS units
  FROM silver WHERE Branch_ID IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL
  GROUP BY Branch_ID, Year, Month
)
SELECT Branch_ID, Year, Month, units,
       CAST(SUM(units) OVER (PARTITION BY Branch_ID, Year ORDER BY Month
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_units
FROM monthly"""


def branch_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per branch and year with the change from the branch's previous year."""
    yearly = (
        sales_silver(spark, data_dir)
        .where(F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull())
        .groupBy("Branch_ID", "Year")
        .agg(F.sum(F.coalesce(F.col("Revenue"), F.lit(0))).alias("revenue"))
    )
    prev = yearly.select(
        "Branch_ID",
        (F.col("Year") + 1).cast("smallint").alias("Year"),
        F.col("revenue").alias("prev_revenue"),
    )
    ratio = F.when(
        F.col("prev_revenue") != 0,
        (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"),
    )
    return yearly.join(prev, ["Branch_ID", "Year"], "left").select(
        "Branch_ID", "Year", "revenue", "prev_revenue", ratio.alias("change_ratio")
    )


BRANCH_YEAR_OVER_YEAR_SQL = f"""WITH {SILVER_CTE_SQL},
yearly AS (
  SELECT Branch_ID, Year, CAST(SUM(COALESCE(Revenue, 0)) AS BIGINT) AS revenue
  FROM silver WHERE Branch_ID IS NOT NULL AND Year IS NOT NULL GROUP BY Branch_ID, Year
)
SELECT y.Branch_ID, y.Year, y.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(y.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END
         AS change_ratio
FROM yearly y LEFT JOIN yearly p ON p.Branch_ID = y.Branch_ID AND p.Year = y.Year - 1"""


def revenue_rollup_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by (year, month), per year and overall; ``level`` tells rolled-up NULLs apart."""
    return (
        sales_silver(spark, data_dir)
        .rollup("Year", "Month")
        .agg(
            F.sum("Revenue").alias("revenue"),
            (F.lit(2) - F.grouping("Year") - F.grouping("Month")).cast("int").alias("level"),
        )
        .select("Year", "Month", "level", "revenue")
    )


REVENUE_ROLLUP_YEAR_MONTH_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT Year, Month, CAST(2 - GROUPING(Year) - GROUPING(Month) AS INTEGER) AS level,
       CAST(SUM(Revenue) AS BIGINT) AS revenue
FROM silver GROUP BY ROLLUP (Year, Month)"""


MONTHS = list(range(1, 13))


def units_pivot_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per year with one column per calendar month (m01 .. m12)."""
    pivoted = (
        sales_silver(spark, data_dir)
        .where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
        .groupBy("Year")
        .pivot("Month", MONTHS)
        .agg(F.sum("Units_Sold"))
    )
    return pivoted.select("Year", *[F.col(str(m)).alias(f"m{m:02d}") for m in MONTHS])


UNITS_PIVOT_BY_MONTH_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT Year, {", ".join(f"CAST(SUM(CASE WHEN Month = {m} THEN Units_Sold END) AS BIGINT) AS m{m:02d}" for m in MONTHS)}
FROM silver WHERE Year IS NOT NULL AND Month IS NOT NULL GROUP BY Year"""


def approx_distinct_dealers_by_branch(
    spark: SparkSession, data_dir: str, rsd: float = 0.01
) -> DataFrame:
    """Estimated number of distinct dealers per branch (HyperLogLog++, ``rsd`` relative error)."""
    return (
        sales_silver(spark, data_dir)
        .where(F.col("Branch_ID").isNotNull())
        .groupBy("Branch_ID")
        .agg(F.approx_count_distinct("Dealer_ID", rsd).cast("double").alias("dealers"))
    )


def approx_revenue_per_unit_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimated median and 90th percentile of revenue per unit per model category.

    ``percentile_approx`` merges quantile sketches built in every task, so a
    large category is never sorted in one place; its rank error is at most
    1/``accuracy`` of the group size.
    """
    return (
        sales_silver(spark, data_dir)
        .where(F.col("Revenue_Per_Unit").isNotNull() & F.col("Model_Category").isNotNull())
        .groupBy("Model_Category")
        .agg(
            F.percentile_approx("Revenue_Per_Unit", [0.5, 0.9], accuracy).alias("_q"),
            F.count(F.lit(1)).alias("n"),
        )
        .select("Model_Category", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "n")
    )
