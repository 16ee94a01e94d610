"""Parquet folders: scans, SQL over a path, overwrites and bronze batch folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

BATCH_PARTITION = "batch"
INITIAL_BATCH = "initial"


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read every Parquet file in a folder as one relation."""
    return spark.read.parquet(path)


def parquet_sql_scan(spark: SparkSession, path: str, columns: str = "*") -> DataFrame:
    """Query a Parquet folder in SQL by its path, without registering a table."""
    return spark.sql(f"SELECT {columns} FROM parquet.`{path}`")


def parquet_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole content of a Parquet folder with ``df``.

    ``df`` must not read ``path`` itself: Spark deletes the old files before
    the new ones are written.
    """
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def batch_name(lower_bound: str | None) -> str:
    """Folder value for the batch extracted above ``lower_bound``.

    A batch is named after its lower bound, which is known before the copy
    starts, so a retried copy replaces its earlier attempt even if the source
    maximum moved in between. The first batch, with no lower bound, has a
    fixed name.
    """
    return INITIAL_BATCH if lower_bound is None else f"after_{lower_bound}"


def batch_path(bronze_path: str, lower_bound: str | None) -> str:
    return f"{bronze_path.rstrip('/')}/{BATCH_PARTITION}={batch_name(lower_bound)}"


def parquet_batch_sink(df: DataFrame, bronze_path: str, lower_bound: str | None) -> str:
    """Land one extracted batch as Snappy Parquet in its own batch folder.

    The folder is overwritten, so a retry after a failure replaces, rather
    than adds to, the earlier attempt. Returns the batch folder.
    """
    target = batch_path(bronze_path, lower_bound)
    df.write.mode("overwrite").option("compression", "snappy").parquet(target)
    return target


def read_batches(spark: SparkSession, path: str, schema: StructType, with_batch: bool = False) -> DataFrame:
    """All batch folders under ``path`` as one relation of ``schema``.

    The schema is given, so an empty layer reads as zero rows; the batch
    partition column is kept only when asked for.
    """
    full = StructType(schema.fields + [StructField(BATCH_PARTITION, StringType(), True)])
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    return df if with_batch else df.drop(BATCH_PARTITION)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; any other trouble with the storage is raised."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
