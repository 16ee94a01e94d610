"""Units sold per year and branch name, maintained as source rows stream in.

The streaming aggregation keeps one state row per (Year, BranchName). In
update mode each micro-batch emits the groups it changed, which are merged
into the result table on both keys (NULL matching NULL) and published
atomically; a replayed batch merges the same totals again, so a restart from
the checkpoint never counts a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, ShortType, StringType, StructField, StructType

from starkeep.operators.upsert import composite_key_upsert
from starkeep.plans.silver import silver_frame
from starkeep.plans.warehouse import Warehouse

RESULT_TABLE = "units_by_branch_year"
KEYS = ["Year", "BranchName"]
RESULT_SCHEMA = StructType(
    [
        StructField("Year", ShortType(), True),
        StructField("BranchName", StringType(), True),
        StructField("Total_Units", LongType(), True),
    ]
)


def units_updates(stream: DataFrame) -> DataFrame:
    """The streaming aggregation: total units per year and branch name of silver rows."""
    return silver_frame(stream).groupBy(*KEYS).agg(F.sum("Units_Sold").alias("Total_Units"))


def merge_updates(wh: Warehouse, updates: DataFrame) -> None:
    stored = wh.read(RESULT_TABLE, RESULT_SCHEMA)
    wh.publish(composite_key_upsert(stored, updates.select(*stored.columns), KEYS, check_unique=False), RESULT_TABLE)


def start_units_stream(
    stream: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start maintaining the units report in ``wh`` from a stream of source rows."""
    writer = (
        units_updates(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, i: merge_updates(wh, df))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
