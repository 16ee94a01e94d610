"""The sales fact: measures at the grain of the four surrogate keys.

Silver rows are first summed per combination of the four business ids. That
aggregation runs partially in every task, so the rows that reach the
dimension lookups are already at the fact grain. Since every dimension is
loaded from the same silver first, distinct id combinations map to distinct
key combinations. The stored fact is then merged on the four keys (NULL
matching NULL): matched measures are replaced, never added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from starkeep.functions.sales import revenue_per_unit
from starkeep.operators.ranges import range_filter
from starkeep.operators.star import broadcast_members, star_join
from starkeep.operators.upsert import composite_key_upsert
from starkeep.plans.dimensions import (
    build_dimension,
    dimension_schema,
    dimension_sql,
    load_dimension,
    load_dimensions,
)
from starkeep.plans.silver import SILVER_CTE_SQL, sales_silver
from starkeep.plans.warehouse import Warehouse
from starkeep.schema import BUSINESS_KEYS, DIM_BRANCH, DIM_DEALER, DIMENSIONS, FACT_COLUMNS, FACT_KEYS
from starkeep.sources.tables import (
    create_partitioned_table,
    partition_values,
    replace_partitions,
    table_overwrite,
    table_property,
)
from starkeep.session import materialize, work_dir

FACT_NAME = "fact_sales"
# The fact's partition column: a run of consecutive date keys.
FACT_PARTITION = "date_block"
# The table property that holds how many date keys a partition spans.
SPAN_PROPERTY = "date_keys_per_partition"

FACT_SCHEMA = StructType(
    [
        StructField("Revenue", LongType(), True),
        StructField("Units_Sold", LongType(), True),
        StructField("Revenue_Per_Unit", DoubleType(), True),
    ]
    + [StructField(k, LongType(), True) for k in FACT_KEYS]
)


def _lookups(dims: dict[str, DataFrame]) -> list[tuple[DataFrame, str, str]]:
    return [(dims[s.name], s.business_key, s.surrogate_key) for s in DIMENSIONS]


def fact_rows(silver: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact row per combination of the four ids, with summed measures and keys."""
    grain = silver.groupBy(*BUSINESS_KEYS).agg(
        F.sum("Revenue").alias("Revenue"), F.sum("Units_Sold").alias("Units_Sold")
    )
    keyed = star_join(grain, _lookups(dims), keep=["Revenue", "Units_Sold"])
    return keyed.select(
        "Revenue",
        "Units_Sold",
        revenue_per_unit("Revenue", "Units_Sold").alias("Revenue_Per_Unit"),
        *FACT_KEYS,
    )


def keyed_silver(silver: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every silver row with its four surrogate keys instead of the ids (no aggregation)."""
    return star_join(silver, _lookups(dims), keep=["Revenue", "Units_Sold", "Revenue_Per_Unit"])


def merge_fact(stored: DataFrame, source: DataFrame, check_unique: bool = True) -> DataFrame:
    """The stored fact after merging ``source`` on the four keys."""
    return composite_key_upsert(stored.select(*FACT_COLUMNS), source.select(*FACT_COLUMNS), FACT_KEYS, check_unique)


def stored_dimensions(wh: Warehouse) -> dict[str, DataFrame]:
    return {s.name: broadcast_members(wh.read(s.name, dimension_schema(s))) for s in DIMENSIONS}


def partition_digests(fact: DataFrame) -> DataFrame:
    """One row per fact partition that tells its rows from any others: their number and summed hashes."""
    digest = F.sum(F.xxhash64(*FACT_COLUMNS).cast("decimal(38,0)"))
    return fact.groupBy(FACT_PARTITION).agg(F.count("*").alias("n"), digest.alias("digest"))


def load_fact(wh: Warehouse, silver: DataFrame) -> bool:
    """Merge ``silver`` into the warehouse's fact (dimensions must be loaded first).

    The fact is partitioned by ``date_block``, a run of consecutive date keys
    (see ``Warehouse.date_keys_per_partition``). The first load creates the
    table; a later load rewrites only the partitions its rows fall in: the
    stored rows there that the load does not replace, plus the load's rows.
    An incremental batch brings only new dates, whose keys lie above every
    stored one, so it adds new partitions and rewrites at most the last,
    partly filled one; the cost of a run follows its batch, not the size of
    the fact. The table records how many keys a partition spans, and later
    loads follow it whatever the warehouse was opened with. Partitions whose
    rows stay the same are not rewritten. Returns True if the table changed.
    """
    name = wh.table(FACT_NAME)
    exists = wh.exists(FACT_NAME)
    span = table_property(wh.spark, name, SPAN_PROPERTY) if exists else wh.date_keys_per_partition
    if span is None:
        raise ValueError(f"{name} has no table property {SPAN_PROPERTY}: set it to the number of date keys in each partition")
    span = int(span)
    block = F.floor(F.col("Date_Dim_Key") / F.lit(span)).cast("bigint")
    source = fact_rows(silver, stored_dimensions(wh)).withColumn(FACT_PARTITION, block)
    if not exists:
        properties = {SPAN_PROPERTY: str(span)}
        create_partitioned_table(source, name, wh.table_path(FACT_NAME), FACT_PARTITION, properties)
        return True
    # A merge reads the load's rows several times: compute them once.
    source = materialize(source)
    touched = [r[0] for r in source.select(FACT_PARTITION).distinct().collect()]
    if not touched:
        return False
    existing = partition_values(wh.spark, name, FACT_PARTITION, int)
    overlap = [v for v in touched if v in existing]
    rows = source.select(*FACT_COLUMNS, FACT_PARTITION)
    if overlap:
        # Uniqueness holds by construction: ids are grouped and map one-to-one to keys.
        in_overlap = F.col(FACT_PARTITION).isin([v for v in overlap if v is not None])
        if None in overlap:
            in_overlap = in_overlap | F.col(FACT_PARTITION).isNull()
        stored = wh.spark.table(name).where(in_overlap)
        merged = merge_fact(stored, source, check_unique=False).withColumn(FACT_PARTITION, block)
        rows = materialize(merged.select(*FACT_COLUMNS, FACT_PARTITION))
        changed = partition_digests(rows).exceptAll(partition_digests(stored)).select(FACT_PARTITION)
        changed = [r[0] for r in changed.collect()]
        if not changed:
            return False
        in_changed = F.col(FACT_PARTITION).isin([v for v in changed if v is not None])
        rows = rows.where(in_changed | F.col(FACT_PARTITION).isNull() if None in changed else in_changed)
    replace_partitions(
        rows,
        name,
        wh.table_path(FACT_NAME),
        FACT_PARTITION,
        existing,
    )
    return True


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four dimensions and the fact from all source rows; return the stored fact."""
    wh = Warehouse.scratch(spark, "fact")
    silver = sales_silver(spark, data_dir)
    load_dimensions(wh, silver)
    load_fact(wh, silver)
    return spark.table(wh.table(FACT_NAME)).select(*FACT_COLUMNS)


def star_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver row with surrogate keys in place of its four business ids."""
    silver = sales_silver(spark, data_dir)
    wh = Warehouse.scratch(spark, "star")
    load_dimensions(wh, silver)
    return keyed_silver(silver, stored_dimensions(wh))


def composite_key_upsert_job(
    spark: SparkSession, data_dir: str, target_high: str = "DT02200", source_low: str = "DT02100"
) -> DataFrame:
    """Merge a fact built above ``source_low`` into one built up to ``target_high``, then publish."""
    silver = sales_silver(spark, data_dir)
    wh = Warehouse.scratch(spark, "fact-merge")
    load_dimensions(wh, silver)
    dims = stored_dimensions(wh)
    target = fact_rows(range_filter(silver, "Date_ID", None, target_high), dims)
    source = fact_rows(range_filter(silver, "Date_ID", source_low, None), dims)
    # The merge reads its source for the key check and on both sides: compute it once.
    wh.publish(merge_fact(target, materialize(source)), FACT_NAME)
    return spark.table(wh.table(FACT_NAME)).select(*FACT_COLUMNS)


def unmatched_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with a missing key, and their revenue, for each dimension."""
    fact = fact_sales(spark, data_dir)
    labels = {"Model_Dim_Key": "model", "Branch_Dim_Key": "branch", "Dealer_Dim_Key": "dealer", "Date_Dim_Key": "date"}
    aggs = []
    for key in FACT_KEYS:
        missing = F.col(key).isNull()
        aggs += [
            F.count(F.when(missing, 1)).alias(f"n_{key}"),
            F.sum(F.when(missing, F.col("Revenue"))).alias(f"r_{key}"),
        ]
    totals = fact.agg(*aggs)
    stacked = ", ".join(f"'{labels[k]}', n_{k}, r_{k}" for k in FACT_KEYS)
    return totals.selectExpr(f"stack({len(FACT_KEYS)}, {stacked}) AS (dimension, fact_rows, revenue)")


def fact_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Date_ID, silver's totals next to the fact's totals, and whether they match."""
    silver = sales_silver(spark, data_dir)
    wh = Warehouse.scratch(spark, "reconcile")
    load_dimensions(wh, silver)
    load_fact(wh, silver)
    fact = spark.table(wh.table(FACT_NAME))
    dim_date = spark.table(wh.table("dim_date"))
    from_silver = silver.groupBy("Date_ID").agg(
        F.sum("Revenue").alias("silver_revenue"), F.sum("Units_Sold").alias("silver_units")
    )
    from_fact = (
        fact.groupBy("Date_Dim_Key")
        .agg(F.sum("Revenue").alias("fact_revenue"), F.sum("Units_Sold").alias("fact_units"))
        .join(dim_date, "Date_Dim_Key", "left")
        .select("Date_ID", "fact_revenue", "fact_units")
    )
    both = from_silver.join(from_fact, from_silver["Date_ID"].eqNullSafe(from_fact["Date_ID"]), "full")
    date_id = F.coalesce(from_silver["Date_ID"], from_fact["Date_ID"])
    matches = F.col("silver_revenue").eqNullSafe(F.col("fact_revenue")) & F.col("silver_units").eqNullSafe(
        F.col("fact_units")
    )
    return both.select(
        date_id.alias("Date_ID"), "silver_revenue", "fact_revenue", "silver_units", "fact_units",
        matches.alias("matches"),
    )


def table_overwrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the branch dimension under a name at a path, then replace it with the 2024-only one."""
    silver = sales_silver(spark, data_dir)
    root = work_dir(spark, "named-table")
    name = "starkeep_named_" + root.rsplit("-", 1)[-1] + ".dim_branch"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]} LOCATION '{root}/catalog'")
    table_overwrite(build_dimension(silver, DIM_BRANCH), name, f"{root}/dim_branch")
    # The 2024 dimension is computed from silver, not from the table, so the
    # table can be replaced in place.
    table_overwrite(build_dimension(silver.where(F.col("Year") == 2024), DIM_BRANCH), name, f"{root}/dim_branch")
    return spark.table(name)


def table_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dealer dimension under a qualified name and read it back by that name."""
    wh = Warehouse.scratch(spark, "dealer-table")
    load_dimension(wh, sales_silver(spark, data_dir), DIM_DEALER)
    return spark.table(wh.table(DIM_DEALER.name))


def _dims_sql(rows: str = "silver") -> str:
    return ",\n".join(f"{s.name} AS ({dimension_sql(s, rows)})" for s in DIMENSIONS)


def _fact_sql(rows: str) -> str:
    joins = "\n".join(
        f"LEFT JOIN {s.name} ON g.{s.business_key} = {s.name}.{s.business_key}" for s in DIMENSIONS
    )
    keys = ", ".join(f"{s.name}.{s.surrogate_key}" for s in DIMENSIONS)
    return f"""SELECT g.Revenue, g.Units_Sold,
       CAST(g.Revenue AS DOUBLE) / NULLIF(CAST(g.Units_Sold AS DOUBLE), 0) AS Revenue_Per_Unit, {keys}
FROM (SELECT {", ".join(BUSINESS_KEYS)}, CAST(SUM(Revenue) AS BIGINT) AS Revenue,
             CAST(SUM(Units_Sold) AS BIGINT) AS Units_Sold
      FROM {rows} GROUP BY {", ".join(BUSINESS_KEYS)}) g
{joins}"""


FACT_SALES_SQL = f"WITH {SILVER_CTE_SQL},\n{_dims_sql()}\n{_fact_sql('silver')}"

STAR_JOIN_SQL = f"""WITH {SILVER_CTE_SQL},
{_dims_sql()}
SELECT s.Revenue, s.Units_Sold, s.Revenue_Per_Unit, {", ".join(f"{d.name}.{d.surrogate_key}" for d in DIMENSIONS)}
FROM silver s
{chr(10).join(f"LEFT JOIN {d.name} ON s.{d.business_key} = {d.name}.{d.business_key}" for d in DIMENSIONS)}"""

COMPOSITE_KEY_UPSERT_SQL = f"""WITH {SILVER_CTE_SQL},
{_dims_sql()},
target_rows AS (SELECT * FROM silver WHERE Date_ID <= 'DT02200'),
source_rows AS (SELECT * FROM silver WHERE Date_ID > 'DT02100'),
target AS ({_fact_sql('target_rows')}),
source AS ({_fact_sql('source_rows')})
SELECT * FROM target t WHERE NOT EXISTS (
  SELECT 1 FROM source s WHERE {" AND ".join(f"t.{k} IS NOT DISTINCT FROM s.{k}" for k in FACT_KEYS)})
UNION ALL SELECT * FROM source"""

UNMATCHED_FACT_KEYS_SQL = f"""WITH {SILVER_CTE_SQL},
{_dims_sql()},
fact AS ({_fact_sql('silver')})
{" UNION ALL ".join(
    f"SELECT '{label}' AS dimension, COUNT(*) FILTER (WHERE {key} IS NULL) AS fact_rows, "
    f"CAST(SUM(Revenue) FILTER (WHERE {key} IS NULL) AS BIGINT) AS revenue FROM fact"
    for label, key in zip(("model", "branch", "dealer", "date"), FACT_KEYS))}"""

FACT_SILVER_RECONCILE_SQL = f"""WITH {SILVER_CTE_SQL},
{_dims_sql()},
fact AS ({_fact_sql('silver')}),
s AS (SELECT Date_ID, CAST(SUM(Revenue) AS BIGINT) AS silver_revenue,
             CAST(SUM(Units_Sold) AS BIGINT) AS silver_units FROM silver GROUP BY Date_ID),
f AS (SELECT d.Date_ID, CAST(SUM(fact.Revenue) AS BIGINT) AS fact_revenue,
             CAST(SUM(fact.Units_Sold) AS BIGINT) AS fact_units
      FROM fact LEFT JOIN dim_date d ON fact.Date_Dim_Key = d.Date_Dim_Key GROUP BY d.Date_ID)
SELECT COALESCE(s.Date_ID, f.Date_ID) AS Date_ID, silver_revenue, fact_revenue, silver_units, fact_units,
       (silver_revenue IS NOT DISTINCT FROM fact_revenue AND silver_units IS NOT DISTINCT FROM fact_units)
         AS matches
FROM s FULL JOIN f ON s.Date_ID IS NOT DISTINCT FROM f.Date_ID"""

TABLE_OVERWRITE_SQL = f"""WITH {SILVER_CTE_SQL}, rows_2024 AS (SELECT * FROM silver WHERE Year = 2024)
{dimension_sql(DIM_BRANCH, 'rows_2024')}"""


def star_revenue(wh: Warehouse) -> DataFrame:
    """Revenue, units and fact rows per current branch name and model category.

    A report over the stored star: the fact joined to the branch and model
    dimensions, so every branch is reported under its latest name (type 1),
    however it was spelled at sale time. Fact rows without a branch or model
    key form their own NULL groups.
    """
    spark = wh.spark
    fact = spark.table(wh.table(FACT_NAME))
    branch = spark.table(wh.table(DIM_BRANCH.name)).select("Branch_Dim_Key", "BranchName")
    model = spark.table(wh.table("dim_model")).select("Model_Dim_Key", "Model_Category")
    return (
        fact.join(branch, "Branch_Dim_Key", "left")
        .join(model, "Model_Dim_Key", "left")
        .groupBy("BranchName", "Model_Category")
        .agg(
            F.sum("Revenue").alias("Revenue"),
            F.sum("Units_Sold").alias("Units_Sold"),
            F.count(F.lit(1)).alias("fact_rows"),
        )
    )


def star_revenue_by_branch_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star from all source rows, then report revenue by current branch name and category."""
    wh = Warehouse.scratch(spark, "star-report")
    silver = sales_silver(spark, data_dir)
    load_dimensions(wh, silver)
    load_fact(wh, silver)
    return star_revenue(wh)


STAR_REVENUE_BY_BRANCH_CATEGORY_SQL = f"""WITH {SILVER_CTE_SQL},
{_dims_sql()},
fact AS ({_fact_sql('silver')})
SELECT b.BranchName, m.Model_Category, CAST(SUM(f.Revenue) AS BIGINT) AS Revenue,
       CAST(SUM(f.Units_Sold) AS BIGINT) AS Units_Sold, COUNT(*) AS fact_rows
FROM fact f LEFT JOIN dim_branch b ON f.Branch_Dim_Key = b.Branch_Dim_Key
LEFT JOIN dim_model m ON f.Model_Dim_Key = m.Model_Dim_Key
GROUP BY b.BranchName, m.Model_Category"""
