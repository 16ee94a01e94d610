"""Row-level jobs over the source table: derived columns, projection, ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.functions.sales import cast_to_string, model_category, revenue_per_unit
from starkeep.operators.members import distinct_members, project
from starkeep.schema import SOURCE_COLUMNS
from starkeep.sources.tables import read_sales


def model_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's Model_ID with its category (text before the first hyphen)."""
    return read_sales(spark, data_dir).select(
        "Model_ID", model_category("Model_ID").alias("Model_Category")
    )


MODEL_CATEGORY_SQL = "SELECT Model_ID, split_part(Model_ID, '-', 1) AS Model_Category FROM car_sales"


def cast_to_string_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold rendered as text."""
    return read_sales(spark, data_dir).select(cast_to_string("Units_Sold").alias("Units_Sold"))


CAST_TO_STRING_SQL = "SELECT CAST(Units_Sold AS VARCHAR) AS Units_Sold FROM car_sales"


def revenue_per_unit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded revenue per unit for every sale line."""
    return read_sales(spark, data_dir).select(
        "Revenue", "Units_Sold", revenue_per_unit("Revenue", "Units_Sold").alias("Revenue_Per_Unit")
    )


REVENUE_PER_UNIT_SQL = """SELECT Revenue, Units_Sold,
       CAST(Revenue AS DOUBLE) / NULLIF(CAST(Units_Sold AS DOUBLE), 0) AS Revenue_Per_Unit
FROM car_sales"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date_ID, Branch_ID, Units_Sold and Revenue of every row, in that order."""
    return project(read_sales(spark, data_dir), ["Date_ID", "Branch_ID", "Units_Sold", "Revenue"])


PROJECT_COLUMNS_SQL = "SELECT Date_ID, Branch_ID, Units_Sold, Revenue FROM car_sales"


def multi_key_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows by year ascending (NULL first), then revenue descending (NULL last).

    A global sort: Spark samples range bounds and sorts each range in its own task.
    """
    return (
        read_sales(spark, data_dir)
        .select(*SOURCE_COLUMNS)
        .orderBy(F.col("Year").asc_nulls_first(), F.col("Revenue").desc_nulls_last())
    )


MULTI_KEY_SORT_SQL = f"""SELECT {", ".join(SOURCE_COLUMNS)} FROM car_sales
ORDER BY Year ASC NULLS FIRST, Revenue DESC NULLS LAST"""


def distinct_branch_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (Branch_ID, BranchName) spelling of the source."""
    return distinct_members(read_sales(spark, data_dir), ["Branch_ID", "BranchName"])


DISTINCT_BRANCH_NAMES_SQL = "SELECT DISTINCT Branch_ID, BranchName FROM car_sales"
