"""The sales warehouse's data model: source schema, layers and star schema.

Sales column names are defined here and used by the sales jobs in ``plans``.
The operators in ``operators`` are schema-generic and take column names as
arguments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The twelve source columns, in source (CSV and table) order.
SOURCE_COLUMNS = [
    "Branch_ID",
    "Dealer_ID",
    "Model_ID",
    "Revenue",
    "Units_Sold",
    "Date_ID",
    "Day",
    "Month",
    "Year",
    "BranchName",
    "DealerName",
    "Product_Name",
]

# Columns the typed source table records about where and when a row arrived.
LINEAGE_COLUMNS = ["source_file", "line_no", "loaded_at"]

# Numeric source columns and their types; every other source column is a string.
NUMERIC_TYPES = {
    "Revenue": "bigint",
    "Units_Sold": "bigint",
    "Day": "smallint",
    "Month": "smallint",
    "Year": "smallint",
}

_SPARK_TYPES = {"bigint": LongType(), "smallint": ShortType()}

SOURCE_SCHEMA = StructType(
    [
        StructField(name, _SPARK_TYPES.get(NUMERIC_TYPES.get(name, ""), StringType()), True)
        for name in SOURCE_COLUMNS
    ]
)

LINEAGE_SCHEMA = StructType(
    [
        StructField("source_file", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("loaded_at", TimestampType(), True),
    ]
)

SALES_TABLE_SCHEMA = StructType(LINEAGE_SCHEMA.fields + SOURCE_SCHEMA.fields)

WATER_MARK_SCHEMA = StructType([StructField("last_load", StringType(), True)])

# The column that orders extractions: an opaque, fixed-width string id.
MARK_COLUMN = "Date_ID"

SILVER_COLUMNS = SOURCE_COLUMNS + ["Model_Category", "Revenue_Per_Unit"]

SILVER_SCHEMA = StructType(
    SOURCE_SCHEMA.fields
    + [StructField("Model_Category", StringType(), True), StructField("Revenue_Per_Unit", DoubleType(), True)]
)

MEASURES = ["Revenue", "Units_Sold"]


@dataclass(frozen=True)
class DimensionSpec:
    """How one type-1 dimension is derived from silver.

    ``recency`` orders a member's rows when its attributes differ: the row
    with the greatest recency values wins, then the greatest attribute values.
    """

    name: str
    business_key: str
    surrogate_key: str
    attributes: tuple[str, ...] = ()
    recency: tuple[str, ...] = (MARK_COLUMN,)

    @property
    def columns(self) -> list[str]:
        return [self.business_key, *self.attributes, self.surrogate_key]


DIM_MODEL = DimensionSpec("dim_model", "Model_ID", "Model_Dim_Key", ("Model_Category",))
DIM_BRANCH = DimensionSpec("dim_branch", "Branch_ID", "Branch_Dim_Key", ("BranchName",))
DIM_DEALER = DimensionSpec("dim_dealer", "Dealer_ID", "Dealer_Dim_Key", ("DealerName",))
DIM_DATE = DimensionSpec("dim_date", "Date_ID", "Date_Dim_Key", ())

DIMENSIONS = (DIM_MODEL, DIM_BRANCH, DIM_DEALER, DIM_DATE)

# Short names used in reports that list the dimensions.
DIMENSION_LABELS = {"dim_model": "model", "dim_branch": "branch", "dim_dealer": "dealer", "dim_date": "date"}

FACT_KEYS = [d.surrogate_key for d in DIMENSIONS]
FACT_COLUMNS = ["Revenue", "Units_Sold", "Revenue_Per_Unit", *FACT_KEYS]
BUSINESS_KEYS = [d.business_key for d in DIMENSIONS]
