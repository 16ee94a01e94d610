"""A branch dimension that keeps every name with its period of validity (type 2).

A branch's name on a day key is the greatest of the names on its sales there,
without regard to case and outer spaces; days without a name take a
neighbour's. Every unbroken run of one name is a version with its own surrogate
key. Each sale refers to the version that was valid on its day, whatever name
the sale itself carries.

Versions are found from one row per branch and day, so a branch with a large
share of all sales has no more rows than there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkeep.operators.ordered import number_rows
from starkeep.plans.warehouse import Warehouse
from starkeep.session import materialize
from starkeep.sources.tables import read_sales

DIMENSION, SALES = "dim_branch_version", "sales_by_branch_version"
VERSION_KEY = "Branch_Version_Key"


def dated_versions(sales: DataFrame) -> DataFrame:
    """(Branch_ID, Date_ID, BranchName, version) for every day on which a branch sold."""
    name = F.lower(F.trim("BranchName"))
    days = sales.groupBy("Branch_ID", "Date_ID").agg(F.max(name).alias("BranchName"))
    in_order = Window.partitionBy("Branch_ID").orderBy("Date_ID")
    earlier = F.last("BranchName", ignorenulls=True).over(in_order)
    later = F.first("BranchName", ignorenulls=True).over(in_order.rowsBetween(0, Window.unboundedFollowing))
    named = days.withColumn("BranchName", F.coalesce(earlier, later))
    changed = F.when(F.col("BranchName").eqNullSafe(F.lag("BranchName").over(in_order)), 0).otherwise(1)
    # the first day always opens version 1, also where the branch has no name at all
    opens = F.when(F.row_number().over(in_order) == 1, 1).otherwise(changed)
    return named.withColumn("opens", opens).withColumn("version", F.sum("opens").over(in_order).cast("int")).drop("opens")


def store_branch_versions(wh: Warehouse, sales: DataFrame) -> None:
    """Write the dimension, and the sales with the key of their version; rows without branch or day stay out."""
    sales = sales.where("Branch_ID IS NOT NULL AND Date_ID IS NOT NULL")
    days = materialize(dated_versions(sales))
    following = Window.partitionBy("Branch_ID").orderBy("version")
    versions = (
        days.groupBy("Branch_ID", "version")
        .agg(F.first("BranchName").alias("BranchName"), F.min("Date_ID").alias("valid_from"))
        .withColumn("valid_to", F.lead("valid_from").over(following))
    )
    wh.publish(number_rows(versions, ["Branch_ID", "version"], VERSION_KEY), DIMENSION)
    keys = wh.spark.table(wh.table(DIMENSION)).select("Branch_ID", "version", VERSION_KEY)
    keyed_days = days.join(keys, ["Branch_ID", "version"]).select("Branch_ID", "Date_ID", VERSION_KEY)
    measures = sales.select("Branch_ID", "Date_ID", "Revenue", "Units_Sold")
    wh.publish(measures.join(keyed_days, ["Branch_ID", "Date_ID"]).select(VERSION_KEY, "Date_ID", "Revenue", "Units_Sold"), SALES)


def branch_type2_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every branch's name with the sales made under it."""
    wh = Warehouse.scratch(spark, "branch-versions")
    store_branch_versions(wh, read_sales(spark, data_dir))
    sold = spark.table(wh.table(SALES)).groupBy(VERSION_KEY).agg(
        F.count(F.lit(1)).alias("sale_lines"), F.sum("Revenue").alias("Revenue"), F.sum("Units_Sold").alias("Units_Sold")
    )
    return spark.table(wh.table(DIMENSION)).join(sold, VERSION_KEY).select(
        "Branch_ID", "version", "BranchName", "valid_from", "valid_to", "sale_lines", "Revenue", "Units_Sold"
    )


BRANCH_TYPE2_DIMENSION_SQL = """WITH days AS (
  SELECT Branch_ID, Date_ID, max(lower(trim(BranchName))) AS name, count(*) AS n,
         sum(Revenue) AS r, sum(Units_Sold) AS u
  FROM car_sales WHERE Branch_ID IS NOT NULL AND Date_ID IS NOT NULL GROUP BY ALL),
named AS (
  SELECT * REPLACE (COALESCE(last_value(name IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING),
                             first_value(name IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS name)
  FROM days WINDOW w AS (PARTITION BY Branch_ID ORDER BY Date_ID)),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w THEN 1 ELSE 0 END AS opens
  FROM named WINDOW w AS (PARTITION BY Branch_ID ORDER BY Date_ID)),
versions AS (SELECT *, CAST(sum(opens) OVER (PARTITION BY Branch_ID ORDER BY Date_ID) AS INT) AS version FROM marked)
SELECT Branch_ID, version, any_value(name) AS BranchName, min(Date_ID) AS valid_from,
       lead(min(Date_ID)) OVER (PARTITION BY Branch_ID ORDER BY version) AS valid_to,
       CAST(sum(n) AS BIGINT) AS sale_lines, CAST(sum(r) AS BIGINT) AS Revenue, CAST(sum(u) AS BIGINT) AS Units_Sold
FROM versions GROUP BY Branch_ID, version"""
