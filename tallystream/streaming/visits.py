"""Visits reported by a stream, each once it is over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators.ingest import VALID, classify_messages
from tallystream.streaming.state import ROCKSDB_PROVIDER, applied_at_start, start_settings
from tallystream.streaming.streams import sink_to_folder

VISITS = "user_id INT, start_ms BIGINT, end_ms BIGINT, num_actions BIGINT"


def finished_visits(messages: DataFrame, pause_ms: int = 1_800_000) -> DataFrame:
    """A stream of visits (user_id, start_ms, end_ms, num_actions) from a stream of ``messages``.

    A visit is a run of a user's valid messages without a pause of more than ``pause_ms`` between
    arrivals. It is over, and leaves the state, once any message arrives later than that after
    its last one. Messages have to come in order of ``publish_time``, at least from one
    micro-batch to the next; what comes later than a finished visit's end is left out.
    """
    arrival = F.timestamp_millis(F.unix_millis("publish_time"))
    rows = classify_messages(messages).withColumn("arrival", arrival).withWatermark("arrival", "0 seconds")
    valid = F.col("status") == VALID
    # Messages without a valid event move time on, so they are dropped only after the grouping:
    # an earlier filter would be pushed below the watermark.
    visits = rows.groupBy(F.session_window("arrival", f"{pause_ms + 1} milliseconds").alias("visit"), F.when(valid, F.col("user_id")).alias("user_id"))
    found = visits.agg(F.count_if(valid).alias("num_actions")).where("num_actions > 0")
    end = F.unix_millis("visit.end") - F.lit(pause_ms + 1)
    return found.select("user_id", F.unix_millis("visit.start").alias("start_ms"), end.alias("end_ms"), "num_actions")


def report_finished_visits(
    spark: SparkSession, messages: DataFrame, *, path: str, checkpoint: str, pause_ms: int = 1_800_000, state_partitions: int | None = None
) -> None:
    """Write each visit once to the folder ``path`` as it ends, until the waiting messages are drained.

    Open visits stay in the checkpoint, and a later call goes on with them.
    """
    with applied_at_start(spark, start_settings(spark, ROCKSDB_PROVIDER, state_partitions)):
        sink_to_folder(finished_visits(messages, pause_ms), path, checkpoint)
