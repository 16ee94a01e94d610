"""Silver: bronze rows plus the model category and revenue per unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.functions.sales import model_category, revenue_per_unit
from starkeep.schema import SOURCE_COLUMNS
from starkeep.session import work_dir
from starkeep.sources.parquet import parquet_overwrite
from starkeep.sources.tables import read_sales


def silver_frame(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Silver columns for source rows (plus ``extra`` columns): no filtering or deduplication."""
    return rows.select(
        *SOURCE_COLUMNS,
        model_category("Model_ID").alias("Model_Category"),
        revenue_per_unit("Revenue", "Units_Sold").alias("Revenue_Per_Unit"),
        *extra,
    )


def sales_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over every row of the typed source table."""
    return silver_frame(read_sales(spark, data_dir))


def write_silver(bronze_rows: DataFrame, silver_path: str) -> DataFrame:
    """Rebuild the silver folder from ``bronze_rows``; returns the folder's content."""
    parquet_overwrite(silver_frame(bronze_rows), silver_path)
    return bronze_rows.sparkSession.read.parquet(silver_path)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from all source rows taken as bronze, stored as a Parquet folder."""
    return write_silver(read_sales(spark, data_dir), f"{work_dir(spark, 'silver')}/silver")


def silver_cte(rows: str = "car_sales") -> str:
    """Silver in SQL, as a common table expression named ``silver`` over ``rows``."""
    return f"""silver AS (
  SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year,
         BranchName, DealerName, Product_Name,
         split_part(Model_ID, '-', 1) AS Model_Category,
         CAST(Revenue AS DOUBLE) / NULLIF(CAST(Units_Sold AS DOUBLE), 0) AS Revenue_Per_Unit
  FROM {rows}
)"""


SILVER_CTE_SQL = silver_cte()

BUILD_SILVER_SQL = f"WITH {SILVER_CTE_SQL} SELECT * FROM silver"


def parquet_overwrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver to a folder, then overwrite the folder with the 2024 rows only.

    The second result is computed from the source table, not from the folder,
    so overwriting the folder it replaces is safe.
    """
    folder = f"{work_dir(spark, 'overwrite')}/silver"
    silver = sales_silver(spark, data_dir)
    parquet_overwrite(silver, folder)
    parquet_overwrite(silver.where(F.col("Year") == 2024), folder)
    return spark.read.parquet(folder)


PARQUET_OVERWRITE_SQL = f"WITH {SILVER_CTE_SQL} SELECT * FROM silver WHERE Year = 2024"
