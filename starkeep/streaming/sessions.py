"""Sessions of user events, kept up to date as events arrive.

A user's event belongs to the session of the event before it unless more than
six hours lie between them. Spark keeps the open window of every session in its
checkpointed state, so a restarted stream goes on where it stopped. There is no
watermark: however late an event is, it is counted, and it can join two sessions
into one. Events that arrive again count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starkeep.plans.warehouse import Warehouse

RESULT_TABLE = "event_sessions"
#: Windows that only touch are one session, so an event exactly six hours later still belongs to it.
GAP = "6 hours"


def sessions(events: DataFrame) -> DataFrame:
    """(user_id, session_start, session_end, events, purchases) of events with a user and a time."""
    purchase = F.when(F.col("event_type") == "purchase", F.col("event_id"))
    return (
        events.where("user_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy("user_id", F.session_window("ts", GAP))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.size(F.collect_set("event_id")).cast("bigint").alias("events"),
            F.size(F.collect_set(purchase)).cast("bigint").alias("purchases"),
        )
        .drop("session_window")
    )


def start_session_stream(events: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start publishing all sessions known so far to ``RESULT_TABLE`` after every micro-batch."""

    def publish(found: DataFrame, batch: int) -> None:
        wh.publish(found, RESULT_TABLE)
        # a stream works in a session of its own: let the warehouse's session see the new version too
        wh.spark.catalog.refreshTable(wh.table(RESULT_TABLE))

    writer = (
        sessions(events)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


EVENT_SESSIONS_SQL = """WITH seen AS (
  SELECT *, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 6 HOUR THEN 0 ELSE 1 END AS opens
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM seen)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, session"""
