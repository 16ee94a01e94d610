"""Ingesting landing CSV files as they appear in a landing folder.

The file source records every file it has handed out in its checkpoint, so
each file is ingested once, across restarts too. Every micro-batch takes as many
waiting files as its size allows and is parsed like a batch load (header binding, typing, quarantine) and written to
``<source>/batch_id=<n>`` and ``<quarantine>/batch_id=<n>``; a replayed batch
overwrites its own folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starkeep.plans.ingest import checked_lines, split_landing
from starkeep.schema import SOURCE_COLUMNS
from starkeep.session import materialize
from starkeep.streaming.common import BYTES_PER_TRIGGER


def landing_lines_stream(
    spark: SparkSession, folder: str, name_prefix: str = "", bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """(file_name, line_no, line) for files arriving in ``folder``, one whole file per row first.

    ``file_name`` is ``name_prefix`` followed by the file's base name.
    """
    files = (
        spark.readStream.option("maxBytesPerTrigger", bytes_per_trigger)
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )
    name = F.concat(F.lit(name_prefix), F.element_at(F.split(F.col("path"), "/"), -1))
    return files.select(
        name.alias("file_name"), F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line")
    ).select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def ingest_batch(lines: DataFrame, batch_id: int, source_path: str, quarantine_path: str) -> None:
    # Parse once: both folders are written from it.
    good, bad = split_landing(lines, materialize(checked_lines(lines)))
    stamp = dt.datetime.now(dt.timezone.utc)
    good.select("source_file", "line_no", F.lit(stamp).cast("timestamp").alias("loaded_at"), *SOURCE_COLUMNS).write.mode(
        "overwrite"
    ).parquet(f"{source_path}/batch_id={batch_id}")
    bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")


def start_landing_ingest(
    lines: DataFrame, source_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start ingesting a stream of landing lines into the source and quarantine folders."""
    writer = lines.writeStream.foreachBatch(
        lambda df, i: ingest_batch(df, i, source_path, quarantine_path)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
