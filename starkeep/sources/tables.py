"""Parquet tables in a folder, and named catalog tables with atomic publishing.

Parquet tables reject MERGE and UPDATE, so every table change in this library
is computed as a new DataFrame. ``publish_table`` writes it to a new version
folder and then repoints the catalog entry with ``ALTER TABLE ... SET
LOCATION``: readers see the old or the new version, never a mix, and a plan
that reads the old version is never overwritten underneath itself. The scheme
assumes one writer per table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed source table: lineage columns plus the twelve sales columns."""
    return read_table(spark, data_dir, "car_sales")


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landing CSV files, one row per physical line."""
    return read_table(spark, data_dir, "landing_lines")


def read_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row extraction bookmark."""
    return read_table(spark, data_dir, "water_mark")


def quote_name(name: str) -> str:
    """Back-quote each part of a qualified table name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by its qualified name."""
    return spark.table(name)


def empty_like(spark: SparkSession, schema: StructType) -> DataFrame:
    """A zero-row relation with the given columns.

    Catalyst folds it into an empty local relation, so joins and unions
    against it cost nothing.
    """
    return spark.createDataFrame([], schema)


def table_or_empty(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """Read ``name`` if the catalog has it, else an empty relation of ``schema``."""
    if spark.catalog.tableExists(name):
        return spark.table(name).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return empty_like(spark, schema)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a schema (database) if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_table(spark: SparkSession, name: str, schema: StructType, path: str) -> None:
    """Declare an external Parquet table at ``path`` if it does not exist yet."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({columns}) USING parquet LOCATION '{path}'"
    )


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder a catalog table currently points at, or None if it does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").where(
        F.col("col_name") == "Location"
    ).collect()
    return rows[0]["data_type"] if rows else None


def table_overwrite(df: DataFrame, name: str, path: str) -> None:
    """Create or replace the catalog table ``name`` with ``df``, stored at ``path``."""
    df.write.format("parquet").mode("overwrite").option("path", path).saveAsTable(name)


def publish_table(df: DataFrame, name: str, base_path: str) -> str:
    """Atomically make ``df`` the content of the catalog table ``name``.

    The rows go to a new folder ``<base_path>/v-<id>``; the table is created
    there or repointed to it only after the write has committed. Returns the
    new folder.
    """
    spark = df.sparkSession
    target = f"{base_path.rstrip('/')}/v-{uuid.uuid4().hex[:16]}"
    df.write.format("parquet").mode("errorifexists").save(target)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION '{target}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {quote_name(name)} USING parquet LOCATION '{target}'")
    return target


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_literal(value) -> str:
    return "NULL" if value is None else repr(value) if isinstance(value, str) else str(value)


def write_partitions(df: DataFrame, root: str, column: str) -> None:
    """Write ``df`` below ``root``, partitioned by ``column``.

    Rows are brought together by partition first, so that not every task adds a
    file to every partition; adaptive execution splits large partitions again.
    """
    df.hint("rebalance", F.col(column)).write.format("parquet").partitionBy(column).save(root)


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """The value of a catalog table's property, or None."""
    found = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").collect()}
    return found.get(key)


def create_partitioned_table(
    df: DataFrame, name: str, base_path: str, column: str, properties: dict[str, str] | None = None
) -> str:
    """Write ``df`` partitioned by ``column`` and register it, all partitions at once."""
    spark = df.sparkSession
    root = f"{base_path.rstrip('/')}/w-{uuid.uuid4().hex[:16]}"
    write_partitions(df, root, column)
    fields = [f for f in df.schema.fields if f.name != column] + [df.schema[column]]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    listed = ", ".join(f"'{key}' = '{value}'" for key, value in (properties or {}).items())
    spark.sql(
        f"CREATE TABLE {quote_name(name)} ({columns}) USING parquet PARTITIONED BY (`{column}`) LOCATION '{root}'"
        + (f" TBLPROPERTIES ({listed})" if listed else "")
    )
    spark.sql(f"ALTER TABLE {quote_name(name)} RECOVER PARTITIONS")
    return root


def partition_values(spark: SparkSession, name: str, column: str, cast) -> set:
    """The values of ``column`` that have a registered partition (None for the NULL partition)."""
    values = set()
    for row in spark.sql(f"SHOW PARTITIONS {quote_name(name)}").collect():
        raw = row[0].split("=", 1)[1]
        values.add(None if raw == NULL_PARTITION else cast(raw))
    return values


def replace_partitions(df: DataFrame, name: str, base_path: str, column: str, existing: set) -> str:
    """Write ``df``'s partitions to a new folder and point the table's partitions at them.

    New partitions are added in one statement, so a batch that only adds
    partitions appears to readers all at once; partitions that already exist
    are switched one statement each.
    """
    spark = df.sparkSession
    root = f"{base_path.rstrip('/')}/w-{uuid.uuid4().hex[:16]}"
    write_partitions(df, root, column)
    written = {r[0] for r in df.select(column).distinct().collect()}

    def folder(value) -> str:
        return f"{root}/{column}={NULL_PARTITION if value is None else value}"

    added = [v for v in written if v not in existing]
    if added:
        specs = " ".join(
            f"PARTITION (`{column}` = {_partition_literal(v)}) LOCATION '{folder(v)}'" for v in added
        )
        spark.sql(f"ALTER TABLE {quote_name(name)} ADD {specs}")
    for v in written:
        if v in existing:
            spark.sql(
                f"ALTER TABLE {quote_name(name)} PARTITION (`{column}` = {_partition_literal(v)}) "
                f"SET LOCATION '{folder(v)}'"
            )
    spark.catalog.refreshTable(name)
    return root
