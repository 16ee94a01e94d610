"""Taking over the dimensions of an earlier warehouse, surrogate keys included.

Reports and extracts outside the warehouse may hold surrogate keys, so members
keep the keys they had. Where an earlier warehouse gave one key to several
members, the member with the least business id keeps it. The others, members
without a key and members that only the source has are numbered after the
greatest stored key, in business-id order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.operators import members as m
from starkeep.plans.dimensions import dimension_members
from starkeep.plans.replay import warehouse_dimensions
from starkeep.plans.silver import SILVER_CTE_SQL, sales_silver
from starkeep.plans.warehouse import Warehouse
from starkeep.schema import DIMENSION_LABELS, DIMENSIONS, DimensionSpec
from starkeep.session import materialize
from starkeep.sources.tables import read_table


def latest_load(loads: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One dimension as its latest load left it, in the warehouse's columns."""
    own = loads.where(F.col("dimension") == DIMENSION_LABELS[spec.name])
    latest = own.agg(F.max("loaded_at").alias("loaded_at"))
    return own.join(F.broadcast(latest), "loaded_at").select(
        F.col("business_id").alias(spec.business_key),
        *[F.col("attribute").alias(a) for a in spec.attributes],
        F.col("dim_key").alias(spec.surrogate_key),
    )


def adopted_dimension(stored: DataFrame, silver: DataFrame, spec: DimensionSpec) -> DataFrame:
    """``stored`` with unique keys and with the members of ``silver``, whose attributes win."""
    bk, sk = spec.business_key, spec.surrogate_key
    owners = stored.where(F.col(sk).isNotNull()).groupBy(sk).agg(F.min(bk).alias(bk))
    old = stored.select(bk, *[F.col(a).alias(f"_old_{a}") for a in spec.attributes])
    both = dimension_members(silver, spec).withColumn("_incoming", F.lit(True)).join(old, bk, "full")
    attributes = [F.when(F.col("_incoming"), F.col(a)).otherwise(F.col(f"_old_{a}")).alias(a) for a in spec.attributes]
    members = materialize(both.select(bk, *attributes).join(owners, bk, "left").select(*spec.columns))
    without_key = members.where(F.col(sk).isNull()).drop(sk)
    numbered = m.assign_surrogate_keys(without_key, bk, sk, m.collect_next_key(stored, sk))
    return m.union_members(members.where(F.col(sk).isNotNull()), numbered)


def adopt_dimensions(wh: Warehouse, loads: DataFrame, silver: DataFrame) -> None:
    """Store all four dimensions in ``wh``; facts can be loaded onto them afterwards."""
    for spec in DIMENSIONS:
        wh.publish(adopted_dimension(latest_load(loads, spec), silver, spec), spec.name)


def adopt_stored_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take over the latest stored dimensions and load the source's members onto them."""
    wh = Warehouse.scratch(spark, "adopted")
    adopt_dimensions(wh, read_table(spark, data_dir, "dimension_loads"), sales_silver(spark, data_dir))
    return warehouse_dimensions(wh)


def _adopted_sql(spec: DimensionSpec) -> str:
    bk, label = spec.business_key, DIMENSION_LABELS[spec.name]
    attribute = spec.attributes[0] if spec.attributes else "CAST(NULL AS VARCHAR)"
    return f"""SELECT '{label}' AS dimension, business_id, attribute,
  CAST(COALESCE(own_key, top + ROW_NUMBER() OVER (PARTITION BY own_key IS NULL ORDER BY business_id)) AS BIGINT) AS dim_key
FROM (
  SELECT COALESCE(s.business_id, i.business_id) AS business_id,
         CASE WHEN i.business_id IS NULL THEN s.attribute ELSE i.attribute END AS attribute, own_key,
         (SELECT COALESCE(max(dim_key), 0) FROM latest WHERE dimension = '{label}') AS top
  FROM (SELECT business_id, attribute,
               CASE WHEN business_id = min(business_id) OVER (PARTITION BY dim_key) THEN dim_key END AS own_key
        FROM latest WHERE dimension = '{label}') s
  FULL JOIN (SELECT {bk} AS business_id, {attribute} AS attribute FROM silver WHERE {bk} IS NOT NULL
             QUALIFY ROW_NUMBER() OVER (PARTITION BY {bk} ORDER BY Date_ID DESC NULLS LAST, {attribute} DESC NULLS LAST) = 1) i
  ON s.business_id = i.business_id)"""


ADOPT_STORED_DIMENSIONS_SQL = f"""WITH {SILVER_CTE_SQL},
latest AS (SELECT * FROM dimension_loads QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY dimension))
{" UNION ALL ".join(f"({_adopted_sql(spec)})" for spec in DIMENSIONS)}"""
