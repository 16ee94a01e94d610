"""Where one warehouse keeps its layers.

A warehouse is a root folder on shared storage plus a catalog schema:

* ``<root>/bronze/batch=<name>/`` -- one Snappy Parquet folder per extracted batch;
* ``<root>/silver/batch=<name>/`` -- silver, partitioned like bronze;
* ``<schema>.water_mark``        -- the one-row extraction bookmark;
* ``<schema>.dim_*``, ``<schema>.fact_sales`` -- the star schema.

Catalog tables are published atomically (see ``sources.tables.publish_table``).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starkeep.schema import SALES_TABLE_SCHEMA, SILVER_SCHEMA, SOURCE_SCHEMA, WATER_MARK_SCHEMA
from starkeep.session import work_dir
from starkeep.sources.parquet import BATCH_PARTITION, INITIAL_BATCH, path_exists, read_batches
from starkeep.sources.tables import create_database, create_table, publish_table, table_location, table_or_empty


@dataclass(frozen=True)
class Warehouse:
    """A warehouse's root folder and catalog schema.

    ``date_keys_per_partition`` sets how many consecutive date keys share one
    partition of a new fact table: 1 gives daily partitions (right for large
    facts); larger values keep small facts from splitting into many tiny files.
    The table keeps the number it was created with.
    """

    spark: SparkSession
    root: str
    database: str
    date_keys_per_partition: int = 64

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, database: str, date_keys_per_partition: int = 64
    ) -> "Warehouse":
        """Open (creating if needed) the warehouse at ``root`` with catalog schema ``database``."""
        root = root.rstrip("/")
        create_database(spark, database, f"{root}/catalog")
        wh = cls(spark, root, database, date_keys_per_partition)
        wh._ensure_bronze()
        return wh

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A new, empty warehouse below the session's checkpoint folder."""
        root = work_dir(spark, label)
        database = "starkeep_" + re.sub(r"[^0-9a-zA-Z]", "_", root.rsplit("/", 1)[-1]).lower()
        return cls.open(spark, root, database)

    @property
    def bronze_path(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver_path(self) -> str:
        return f"{self.root}/silver"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def read(self, name: str, schema: StructType) -> DataFrame:
        """A stored table, or an empty relation of ``schema`` if it does not exist yet."""
        return table_or_empty(self.spark, self.table(name), schema)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(name))

    def publish(self, df: DataFrame, name: str) -> str:
        return publish_table(df, self.table(name), self.table_path(name))

    def location(self, name: str) -> str | None:
        return table_location(self.spark, self.table(name))

    def _ensure_bronze(self) -> None:
        # An empty first batch folder carries the schema, so bronze can be read
        # before anything was extracted. The first real batch replaces it.
        initial = f"{self.bronze_path}/{BATCH_PARTITION}={INITIAL_BATCH}"
        # Only a missing folder means a new warehouse; a failed read is an error.
        if not path_exists(self.spark, self.bronze_path):
            self.spark.createDataFrame([], SOURCE_SCHEMA).write.parquet(initial)

    @property
    def source_path(self) -> str:
        return f"{self.root}/source/car_sales"

    def declare_tables(self) -> None:
        """Declare the typed source table and the empty state table, if they do not exist.

        Repeating the declaration changes nothing. The state table starts as an
        empty version folder that later publishes replace.
        """
        create_table(self.spark, self.table("car_sales"), SALES_TABLE_SCHEMA, self.source_path)
        create_table(
            self.spark, self.table("water_mark"), WATER_MARK_SCHEMA, f"{self.table_path('water_mark')}/v-empty"
        )

    def bronze(self, with_batch: bool = False) -> DataFrame:
        """All bronze rows (with the batch partition column if asked for)."""
        return read_batches(self.spark, self.bronze_path, SOURCE_SCHEMA, with_batch)

    def silver(self) -> DataFrame:
        """All silver rows."""
        return read_batches(self.spark, self.silver_path, SILVER_SCHEMA)
