"""Type-1 dimensions with stable, dense surrogate keys.

Loading a dimension from silver:

1. pick one row per business key (most recent by ``Date_ID``, then greatest
   attribute) -- one pre-aggregated ``groupBy``;
2. look the members up in the stored dimension: existing members keep their
   key and take the incoming attributes; new members are numbered from the
   stored maximum plus 1 in ascending business-key order, which makes keys
   repeatable and independent of partitioning;
3. merge the two into the stored dimension (update matches, insert new,
   keep members absent from the input) and publish it atomically.

NULL business keys make no member. A rerun on the same input changes nothing
and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starkeep.operators import members as m
from starkeep.operators.ranges import range_filter
from starkeep.operators.upsert import scd1_upsert
from starkeep.plans.silver import SILVER_CTE_SQL, sales_silver, silver_frame
from starkeep.plans.warehouse import Warehouse
from starkeep.schema import DIM_BRANCH, DIM_DATE, DIM_DEALER, DIM_MODEL, DIMENSIONS, DimensionSpec
from starkeep.session import materialize
from starkeep.sources.tables import empty_like, read_sales, read_water_mark


def dimension_schema(spec: DimensionSpec) -> StructType:
    return StructType(
        [StructField(spec.business_key, StringType(), True)]
        + [StructField(a, StringType(), True) for a in spec.attributes]
        + [StructField(spec.surrogate_key, LongType(), True)]
    )


def dimension_members(silver: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per non-NULL business key with its chosen attributes."""
    return m.latest_members(silver, spec.business_key, spec.attributes, spec.recency)


def incoming_with_keys(
    stored: DataFrame, members: DataFrame, spec: DimensionSpec
) -> tuple[DataFrame, DataFrame]:
    """Split incoming members into (existing with stored keys, new with fresh keys)."""
    bk, sk = spec.business_key, spec.surrogate_key
    existing = m.existing_members(m.key_lookup(members, stored, bk, sk), sk).select(*spec.columns)
    new = m.new_members(members, stored, bk)
    if new.limit(1).count() == 0:
        # Nothing to number: skip the range partitioning and its checkpoint.
        return existing, empty_like(members.sparkSession, dimension_schema(spec))
    start = m.collect_next_key(stored, sk)
    keyed = m.assign_surrogate_keys(new, bk, sk, start).select(*spec.columns)
    return existing, keyed


def merge_dimension(stored: DataFrame, silver: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The stored dimension after a type-1 load of ``silver``'s members."""
    return _merge(stored.select(*spec.columns), materialize(dimension_members(silver, spec)), spec, False)[0]


def _merge(
    stored: DataFrame, members: DataFrame, spec: DimensionSpec, detect_changes: bool = True
) -> tuple[DataFrame, bool]:
    existing, keyed = incoming_with_keys(stored, members, spec)
    source = m.union_members(existing, keyed)
    merged = scd1_upsert(stored, source, spec.business_key, check_unique=False)
    return merged, (_changes(stored, existing, keyed, spec) if detect_changes else True)


def _changes(stored: DataFrame, existing: DataFrame, keyed: DataFrame, spec: DimensionSpec) -> bool:
    if keyed.limit(1).count() > 0:
        return True
    if not spec.attributes:
        return False
    old = stored.select(spec.business_key, *[F.col(a).alias(f"_old_{a}") for a in spec.attributes])
    same = F.lit(True)
    for a in spec.attributes:
        same = same & F.col(a).eqNullSafe(F.col(f"_old_{a}"))
    return existing.join(old, spec.business_key).where(~same).limit(1).count() > 0


def build_dimension(silver: DataFrame, spec: DimensionSpec) -> DataFrame:
    """A dimension loaded from ``silver`` into an empty dimension."""
    return merge_dimension(empty_like(silver.sparkSession, dimension_schema(spec)), silver, spec)


def load_dimension(wh: Warehouse, silver: DataFrame, spec: DimensionSpec) -> bool:
    """Load ``silver``'s members into the warehouse's dimension; True if it changed."""
    stored = wh.read(spec.name, dimension_schema(spec))
    first_load = not wh.exists(spec.name)
    merged, changed = _merge(stored, materialize(dimension_members(silver, spec)), spec, not first_load)
    if changed:
        wh.publish(merged, spec.name)
        return True
    return False


def load_dimensions(wh: Warehouse, silver: DataFrame) -> dict[str, bool]:
    """Load all four dimensions (before any fact load)."""
    return {spec.name: load_dimension(wh, silver, spec) for spec in DIMENSIONS}


def _built_dimension_job(spark: SparkSession, data_dir: str, spec: DimensionSpec) -> DataFrame:
    wh = Warehouse.scratch(spark, spec.name)
    load_dimension(wh, sales_silver(spark, data_dir), spec)
    return spark.table(wh.table(spec.name)).select(*spec.columns)


def dim_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model dimension over all source rows, written as a catalog table."""
    return _built_dimension_job(spark, data_dir, DIM_MODEL)


def dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch dimension (type 1: latest name) over all source rows."""
    return _built_dimension_job(spark, data_dir, DIM_BRANCH)


def dim_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealer dimension (type 1: latest name) over all source rows."""
    return _built_dimension_job(spark, data_dir, DIM_DEALER)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension: one key per Date_ID, no calendar attributes."""
    return _built_dimension_job(spark, data_dir, DIM_DATE)


def dimension_sql(spec: DimensionSpec, rows: str = "silver") -> str:
    """SQL for a dimension built from ``rows`` into an empty dimension."""
    bk, sk = spec.business_key, spec.surrogate_key
    attrs = "".join(f", {a}" for a in spec.attributes)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in (*spec.recency, *spec.attributes))
    return f"""SELECT {bk}{attrs}, CAST(ROW_NUMBER() OVER (ORDER BY {bk}) AS BIGINT) AS {sk} FROM (
  SELECT {bk}{attrs}, ROW_NUMBER() OVER (PARTITION BY {bk} ORDER BY {order}) AS _rn
  FROM {rows} WHERE {bk} IS NOT NULL) WHERE _rn = 1"""


DIM_MODEL_SQL = f"WITH {SILVER_CTE_SQL} {dimension_sql(DIM_MODEL)}"
DIM_BRANCH_SQL = f"WITH {SILVER_CTE_SQL} {dimension_sql(DIM_BRANCH)}"
DIM_DEALER_SQL = f"WITH {SILVER_CTE_SQL} {dimension_sql(DIM_DEALER)}"
DIM_DATE_SQL = f"WITH {SILVER_CTE_SQL} {dimension_sql(DIM_DATE)}"


# ---------------------------------------------------------------------------
# One incremental step, split at the stored mark: the dimension stored from
# the earlier rows, and the members of the new rows above the mark.


def stored_mark(spark: SparkSession, data_dir: str) -> str | None:
    """The greatest ``last_load`` of the bookmark table; None means no lower bound."""
    return read_water_mark(spark, data_dir).agg(F.max("last_load").alias("m")).collect()[0]["m"]


def split_at_mark(rows: DataFrame, mark: str | None) -> tuple[DataFrame, DataFrame]:
    """(rows with Date_ID <= mark, rows above it); with no mark every dated row is new."""
    earlier = range_filter(rows, "Date_ID", None, mark) if mark is not None else rows.limit(0)
    return earlier, range_filter(rows, "Date_ID", mark, None)


def _step(spark: SparkSession, data_dir: str, spec: DimensionSpec):
    earlier, new = split_at_mark(silver_frame(read_sales(spark, data_dir)), stored_mark(spark, data_dir))
    return build_dimension(earlier, spec), new


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming (model, category) pairs above the mark with their stored key, NULL if new."""
    stored, new = _step(spark, data_dir, DIM_MODEL)
    incoming = m.distinct_members(new, ["Model_ID", "Model_Category"])
    return m.key_lookup(incoming, stored, "Model_ID", "Model_Dim_Key")


def existing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming models that already have a stored key."""
    return m.existing_members(key_lookup(spark, data_dir), "Model_Dim_Key")


def new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming models with no stored key (a NULL id counts once)."""
    stored, new = _step(spark, data_dir, DIM_MODEL)
    incoming = m.distinct_members(new, ["Model_ID", "Model_Category"])
    return m.new_members(incoming, stored, "Model_ID")


def next_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first key to give new branches after the earlier rows were loaded."""
    stored, _ = _step(spark, data_dir, DIM_BRANCH)
    return m.next_surrogate_key(stored, "Branch_Dim_Key")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense keys for branches first seen above the mark, after the stored maximum."""
    stored, new = _step(spark, data_dir, DIM_BRANCH)
    fresh = m.new_members(dimension_members(new, DIM_BRANCH).select("Branch_ID"), stored, "Branch_ID")
    start = m.collect_next_key(stored, "Branch_Dim_Key")
    return m.assign_surrogate_keys(fresh, "Branch_ID", "Branch_Dim_Key", start)


def union_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming branches with their stored or newly assigned keys, names from the new rows."""
    stored, new = _step(spark, data_dir, DIM_BRANCH)
    existing, keyed = incoming_with_keys(stored, materialize(dimension_members(new, DIM_BRANCH)), DIM_BRANCH)
    return m.union_members(existing, keyed)


def scd1_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming branches into the stored branch dimension and publish it."""
    stored, new = _step(spark, data_dir, DIM_BRANCH)
    existing, keyed = incoming_with_keys(stored, materialize(dimension_members(new, DIM_BRANCH)), DIM_BRANCH)
    merged = scd1_upsert(stored, m.union_members(existing, keyed), "Branch_ID")
    wh = Warehouse.scratch(spark, "scd1")
    wh.publish(merged, DIM_BRANCH.name)
    return spark.table(wh.table(DIM_BRANCH.name))


def empty_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """An empty relation shaped like the model dimension, key first.

    Built from silver with a placeholder key and an always-false filter, so
    its columns follow silver's; Catalyst folds it into an empty relation
    without scanning anything.
    """
    silver = sales_silver(spark, data_dir)
    return silver.select(
        F.lit(None).cast("bigint").alias("Model_Dim_Key"), "Model_ID", "Model_Category"
    ).where(F.lit(False))


def limit_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Any ``n`` rows of the model dimension, for inspection."""
    return dim_model(spark, data_dir).limit(n)


# SQL for the steps above. ``split`` holds the mark; with no mark, every dated row is new.
_SPLIT_SQL = f"""{SILVER_CTE_SQL},
mark AS (SELECT max(last_load) AS m FROM water_mark),
earlier AS (SELECT s.* FROM silver s, mark WHERE s.Date_ID <= mark.m),
newer AS (SELECT s.* FROM silver s, mark WHERE s.Date_ID > mark.m OR (mark.m IS NULL AND s.Date_ID IS NOT NULL))"""

KEY_LOOKUP_SQL = f"""WITH {_SPLIT_SQL},
stored AS ({dimension_sql(DIM_MODEL, 'earlier')}),
incoming AS (SELECT DISTINCT Model_ID, Model_Category FROM newer)
SELECT i.Model_ID, i.Model_Category, s.Model_Dim_Key FROM incoming i
LEFT JOIN stored s ON i.Model_ID = s.Model_ID"""

EXISTING_MEMBERS_SQL = f"SELECT * FROM ({KEY_LOOKUP_SQL}) WHERE Model_Dim_Key IS NOT NULL"

NEW_MEMBERS_SQL = f"""SELECT Model_ID, Model_Category FROM ({KEY_LOOKUP_SQL})
WHERE Model_Dim_Key IS NULL"""

NEXT_SURROGATE_KEY_SQL = f"""WITH {_SPLIT_SQL},
stored AS ({dimension_sql(DIM_BRANCH, 'earlier')})
SELECT CAST(COALESCE(max(Branch_Dim_Key), 0) + 1 AS BIGINT) AS next_key FROM stored"""

_BRANCH_SOURCE_SQL = f"""stored AS ({dimension_sql(DIM_BRANCH, 'earlier')}),
incoming AS ({dimension_sql(DIM_BRANCH, 'newer')}),
top AS (SELECT COALESCE(max(Branch_Dim_Key), 0) AS k FROM stored),
fresh AS (SELECT i.Branch_ID, i.BranchName,
                 CAST(top.k + ROW_NUMBER() OVER (ORDER BY i.Branch_ID) AS BIGINT) AS Branch_Dim_Key
          FROM incoming i, top WHERE i.Branch_ID NOT IN (SELECT Branch_ID FROM stored)),
source AS (SELECT i.Branch_ID, i.BranchName, s.Branch_Dim_Key FROM incoming i JOIN stored s USING (Branch_ID)
           UNION ALL SELECT * FROM fresh)"""

UNION_MEMBERS_SQL = f"WITH {_SPLIT_SQL},\n{_BRANCH_SOURCE_SQL}\nSELECT * FROM source"

ASSIGN_SURROGATE_KEYS_SQL = f"WITH {_SPLIT_SQL},\n{_BRANCH_SOURCE_SQL}\nSELECT Branch_ID, Branch_Dim_Key FROM fresh"

SCD1_UPSERT_SQL = f"""WITH {_SPLIT_SQL},
{_BRANCH_SOURCE_SQL}
SELECT * FROM stored WHERE Branch_ID NOT IN (SELECT Branch_ID FROM source)
UNION ALL SELECT * FROM source"""

EMPTY_DIMENSION_SQL = """SELECT CAST(NULL AS BIGINT) AS Model_Dim_Key, CAST(NULL AS VARCHAR) AS Model_ID,
       CAST(NULL AS VARCHAR) AS Model_Category WHERE false"""
