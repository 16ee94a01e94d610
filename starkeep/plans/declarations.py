"""Declaring the warehouse's tables, reading tables that may be missing, and key stability."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkeep.plans.dimensions import dimension_schema, load_dimension
from starkeep.plans.silver import sales_silver
from starkeep.plans.warehouse import Warehouse
from starkeep.schema import DIM_BRANCH, DIM_MODEL, DIMENSIONS, SOURCE_COLUMNS, SOURCE_SCHEMA, WATER_MARK_SCHEMA
from starkeep.session import work_dir
from starkeep.sources.tables import create_database, create_table, read_sales, read_table, read_water_mark


def filled_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: its position, type and number of non-NULL values."""
    out = None
    for name, table in tables.items():
        counts = table.agg(*(F.count(column).alias(column) for column in table.columns))
        rows = counts.select(
            F.explode(
                F.array(
                    *(
                        F.struct(
                            F.lit(name).alias("table_name"),
                            F.lit(position).alias("position"),
                            F.lit(column).alias("column_name"),
                            F.lit(kind).alias("data_type"),
                            F.col(column).alias("filled"),
                        )
                        for position, (column, kind) in enumerate(table.dtypes, 1)
                    )
                )
            ).alias("c")
        ).select("c.*")
        out = rows if out is None else out.unionByName(rows)
    return out


def table_or_empty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all four dimensions by name after a load that stored only two of them."""
    wh = Warehouse.scratch(spark, "half-loaded")
    silver = sales_silver(spark, data_dir)
    for spec in (DIM_MODEL, DIM_BRANCH):
        load_dimension(wh, silver, spec)
    read = {s.name: wh.read(s.name, dimension_schema(s)) for s in DIMENSIONS}
    return filled_columns({s.name: read[s.name].select(s.surrogate_key, s.business_key, *s.attributes) for s in DIMENSIONS})


def declare_layers(spark: SparkSession, prefix: str, root: str) -> dict[str, str]:
    """Create the source, silver and gold schemas and the two source tables where they are missing.

    Schema names start with ``prefix``, so that several warehouses can share a
    catalog. Returns the full names of the tables.
    """
    for layer in ("source", "silver", "gold"):
        create_database(spark, f"{prefix}{layer}", f"{root}/{layer}")
    tables = {"sales_data": SOURCE_SCHEMA, "water_mark": WATER_MARK_SCHEMA}
    for name, schema in tables.items():
        create_table(spark, f"{prefix}source.{name}", schema, f"{root}/source/{name}")
    return {name: f"{prefix}source.{name}" for name in tables}


def create_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare schemas and tables, fill the tables, and declare again; the rows must stay."""
    root = work_dir(spark, "declared")
    prefix = re.sub("[^0-9a-z]", "_", root.rsplit("/", 1)[-1].lower()) + "_"
    names = declare_layers(spark, prefix, root)
    read_sales(spark, data_dir).select(*SOURCE_COLUMNS).write.insertInto(names["sales_data"])
    read_water_mark(spark, data_dir).select("last_load").write.insertInto(names["water_mark"])
    declare_layers(spark, prefix, root)
    return filled_columns({name: spark.table(full) for name, full in names.items()})


def changed_keys(loads: DataFrame) -> DataFrame:
    """Members whose surrogate key differs from the one in the latest earlier load that holds them.

    Gaining or losing a key (NULL) is a change. A member has one row per load,
    so each window holds one member's history.
    """
    history = Window.partitionBy("dimension", "business_id").orderBy("loaded_at")
    compared = loads.select(
        "dimension",
        "business_id",
        F.lag("loaded_at").over(history).alias("previous_loaded_at"),
        "loaded_at",
        F.lag("dim_key").over(history).alias("previous_key"),
        "dim_key",
    )
    return compared.where(F.col("previous_loaded_at").isNotNull() & ~F.col("previous_key").eqNullSafe(F.col("dim_key")))


def dimension_key_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a surrogate key in the stored loads of the dimensions."""
    return changed_keys(read_table(spark, data_dir, "dimension_loads"))


DIMENSION_KEY_STABILITY_SQL = """SELECT dimension, business_id, previous_loaded_at, loaded_at, previous_key, dim_key
FROM (SELECT *, lag(loaded_at) OVER w AS previous_loaded_at, lag(dim_key) OVER w AS previous_key
      FROM dimension_loads WINDOW w AS (PARTITION BY dimension, business_id ORDER BY loaded_at))
WHERE previous_loaded_at IS NOT NULL AND previous_key IS DISTINCT FROM dim_key"""

_SOURCE_TYPES = {f.name: f.dataType.simpleString() for f in SOURCE_SCHEMA.fields}
CREATE_TABLES_SQL = " UNION ALL ".join(
    [
        f"SELECT 'sales_data' AS table_name, {i}::INT AS position, '{c}' AS column_name, '{_SOURCE_TYPES[c]}' AS data_type, "
        f"count({c}) AS filled FROM car_sales"
        for i, c in enumerate(SOURCE_COLUMNS, 1)
    ]
    + ["SELECT 'water_mark', 1, 'last_load', 'string', count(last_load) FROM water_mark"]
)
