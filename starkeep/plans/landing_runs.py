"""From waiting landing files to the sales fact: the load that a new set of files sets off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.functions.sales import revenue_per_unit
from starkeep.operators.star import broadcast_members
from starkeep.plans.facts import FACT_NAME
from starkeep.plans.incremental import Extraction, run_all
from starkeep.plans.ingest import LOAD_LANDING_CSV_SQL, load_landing
from starkeep.plans.warehouse import Warehouse
from starkeep.schema import BUSINESS_KEYS, DIM_BRANCH, DIM_DEALER, DIM_MODEL, DIMENSIONS, SALES_TABLE_SCHEMA, SOURCE_COLUMNS
from starkeep.sources.tables import read_landing_lines, read_sales


def load_files_to_gold(wh: Warehouse, lines: DataFrame) -> Extraction:
    """Append landing lines to the warehouse's source table, then extract past the mark and load silver and gold."""
    load_landing(lines, wh.source_path, f"{wh.root}/quarantine")
    return run_all(wh, wh.spark.read.schema(SALES_TABLE_SCHEMA).parquet(wh.source_path))


def described_fact(wh: Warehouse) -> DataFrame:
    """The stored fact by business ids, with the current category and names."""
    out = wh.spark.table(wh.table(FACT_NAME))
    for spec in DIMENSIONS:
        out = out.join(broadcast_members(wh.spark.table(wh.table(spec.name))), spec.surrogate_key, "left")
    names = [name for spec in (DIM_MODEL, DIM_BRANCH, DIM_DEALER) for name in spec.attributes]
    per_unit = revenue_per_unit("Revenue", "Units_Sold").alias("Revenue_Per_Unit")
    return out.select(*BUSINESS_KEYS, *names, "Revenue", "Units_Sold", per_unit)


def landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history in a first run, the waiting files in a second, and return the fact."""
    wh = Warehouse.scratch(spark, "landing-to-gold")
    history = read_sales(spark, data_dir).select(*[F.col(f.name).cast(f.dataType) for f in SALES_TABLE_SCHEMA.fields])
    history.write.parquet(wh.source_path)
    run_all(wh, spark.read.parquet(wh.source_path))
    load_files_to_gold(wh, read_landing_lines(spark, data_dir))
    return described_fact(wh)


_NAMES = {"Model_ID": "split_part(Model_ID, '-', 1)", "Branch_ID": "BranchName", "Dealer_ID": "DealerName"}
_LATEST_SQL = ",\n".join(
    f"latest_{key} AS (SELECT {key} AS id, {name} AS name FROM extracted WHERE {key} IS NOT NULL "
    f"QUALIFY ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY Date_ID DESC, {name} DESC NULLS LAST) = 1)"
    for key, name in _NAMES.items()
)
LANDING_TO_GOLD_SQL = f"""WITH landed AS ({LOAD_LANDING_CSV_SQL}),
extracted AS (
  SELECT {", ".join(SOURCE_COLUMNS)} FROM car_sales WHERE Date_ID IS NOT NULL
  UNION ALL SELECT {", ".join(SOURCE_COLUMNS)} FROM landed WHERE Date_ID > (SELECT max(Date_ID) FROM car_sales)),
{_LATEST_SQL},
fact AS (SELECT {", ".join(BUSINESS_KEYS)}, CAST(SUM(Revenue) AS BIGINT) AS Revenue, CAST(SUM(Units_Sold) AS BIGINT) AS Units_Sold
         FROM extracted GROUP BY {", ".join(BUSINESS_KEYS)})
SELECT {", ".join(BUSINESS_KEYS)}, m.name AS Model_Category, b.name AS BranchName, d.name AS DealerName, Revenue, Units_Sold,
       CAST(Revenue AS DOUBLE) / NULLIF(CAST(Units_Sold AS DOUBLE), 0) AS Revenue_Per_Unit
FROM fact LEFT JOIN latest_Model_ID m ON m.id = Model_ID LEFT JOIN latest_Branch_ID b ON b.id = Branch_ID
LEFT JOIN latest_Dealer_ID d ON d.id = Dealer_ID"""
