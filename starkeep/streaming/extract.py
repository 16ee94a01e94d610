"""Extraction past the mark on a stream of loads.

Each micro-batch is handled by ``foreachBatch``: rows above the mark in force
when their load arrived go to ``<bronze>/batch_id=<n>``, then the new state
goes to ``<marks>/batch_id=<n>``. A load can span several files and so several
micro-batches; the state therefore keeps the last load's time and the mark from
before that load, by which its later files are judged too. Both writes are
keyed by the batch id and the state before a batch is read from earlier batch
ids, so when Spark replays an uncommitted batch after a restart it rewrites the
same folders with the same rows: nothing is lost or repeated.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starkeep.schema import MARK_COLUMN
from starkeep.sources.parquet import path_exists

BATCH_COLUMN = "batch_id"


class MarkState(NamedTuple):
    """The mark after all loads so far, the last load's time in microseconds, and the mark before that load."""

    mark: str | None = None
    last_load: int | None = None
    mark_before_load: str | None = None


STATE_TYPE = "mark string, last_load bigint, mark_before_load string"


def state_before(spark: SparkSession, marks_path: str, batch_id: int) -> MarkState:
    """The state left by the latest batch before ``batch_id``; empty before the first.

    Only a missing folder means that there is no state: a failed read is raised.
    """
    previous = f"{marks_path}/{BATCH_COLUMN}={batch_id - 1}"
    if path_exists(spark, previous):
        return MarkState(*spark.read.schema(STATE_TYPE).parquet(previous).first())
    if not path_exists(spark, marks_path):
        return MarkState()
    states = spark.read.schema(f"{STATE_TYPE}, {BATCH_COLUMN} bigint").parquet(marks_path)
    latest = states.where(F.col(BATCH_COLUMN) < batch_id).orderBy(F.desc(BATCH_COLUMN)).drop(BATCH_COLUMN).first()
    return MarkState(*latest) if latest else MarkState()


def marks_per_load(batch: DataFrame, state: MarkState) -> DataFrame:
    """(load, top, mark) for each load of the batch: its greatest id and the mark when it arrived.

    The window runs over one row per load of the batch, which the trigger size
    bounds.
    """
    per_load = batch.groupBy(F.unix_micros("loaded_at").alias("load")).agg(F.max(MARK_COLUMN).alias("top"))
    earlier = F.max("top").over(Window.orderBy("load").rowsBetween(Window.unboundedPreceding, -1))
    continued = F.col("load").eqNullSafe(F.lit(state.last_load).cast("bigint"))
    stored = F.when(continued, F.lit(state.mark_before_load).cast("string")).otherwise(F.lit(state.mark).cast("string"))
    return per_load.select("load", "top", F.greatest(earlier, stored).alias("mark"))


def rows_past_mark(batch: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows of ``batch`` above the mark in force when their load arrived."""
    d = F.col(MARK_COLUMN)
    keep = d.isNotNull() & (F.col("_mark").isNull() | (d > F.col("_mark")))
    marks = marks.select(F.col("load").alias("_load"), F.col("mark").alias("_mark"))
    return batch.join(marks, F.unix_micros("loaded_at") == F.col("_load")).where(keep).select(*batch.columns)


def extract_batch(batch: DataFrame, batch_id: int, bronze_path: str, marks_path: str) -> None:
    """Handle one micro-batch: write its rows past the mark, then its new state."""
    spark = batch.sparkSession
    state = state_before(spark, marks_path, batch_id)
    marks = marks_per_load(batch, state)
    rows_past_mark(batch, marks).write.mode("overwrite").parquet(f"{bronze_path}/{BATCH_COLUMN}={batch_id}")
    top, last = marks.agg(F.max("top"), F.max(F.struct("load", "mark"))).first()
    after = max((m for m in (state.mark, top) if m is not None), default=None)
    if last is not None and (state.last_load is None or last["load"] > state.last_load):
        state = MarkState(after, last["load"], last["mark"])
    else:
        state = state._replace(mark=after)
    spark.createDataFrame([state], STATE_TYPE).coalesce(1).write.mode("overwrite").parquet(
        f"{marks_path}/{BATCH_COLUMN}={batch_id}"
    )


def start_extract_stream(
    stream: DataFrame, bronze_path: str, marks_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start extracting past the mark from a stream of source rows."""
    writer = (
        stream.writeStream.foreachBatch(lambda df, i: extract_batch(df, i, bronze_path, marks_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_extracted(spark: SparkSession, bronze_path: str, columns: list[str]) -> DataFrame:
    """Every row the stream copied to bronze."""
    return spark.read.option("basePath", bronze_path).parquet(bronze_path).select(*columns)


def current_mark(spark: SparkSession, marks_path: str) -> str | None:
    return state_before(spark, marks_path, 1 << 62).mark
