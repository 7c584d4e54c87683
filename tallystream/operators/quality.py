"""Ingestion health reports over the raw queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.operators.ingest import BAD, MISSING, UNDECODABLE, VALID


def payload_quality_by_batch(classified: DataFrame) -> DataFrame:
    """Per arrival batch: all rows, and how many were missing, undecodable, bad or valid.

    Input: :func:`~tallystream.operators.ingest.classify_messages` output with ``batch_ms``.
    """
    def n(status: str):
        return F.count_if(F.col("status") == status).cast("bigint")

    return classified.groupBy("batch_ms").agg(
        F.count(F.lit(1)).alias("row_count"),
        n(MISSING).alias("null_data"),
        n(UNDECODABLE).alias("undecodable"),
        n(BAD).alias("bad"),
        n(VALID).alias("valid"),
    )


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Message ids delivered more than once: rows, distinct ack ids, highest attempt.

    Two aggregation steps, each combined map-side: first per (message, ack), then per
    message. A message redelivered very many times is spread over tasks by its ack ids
    and reaches the second shuffle as one partial row per task.
    """
    rows = messages.select("message_id", "ack_id", "delivery_attempt")
    per_ack = rows.groupBy("message_id", "ack_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("delivery_attempt").alias("attempt")
    )
    per_message = per_ack.groupBy("message_id").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("acks"),
        F.max("attempt").alias("max_attempt"),
    )
    return per_message.where(F.col("deliveries") > 1)


def quarantine_reasons_by_batch(classified: DataFrame) -> DataFrame:
    """Per arrival batch and reason: how many decodable bodies were not valid events.

    Input: :func:`~tallystream.operators.ingest.classify_messages` output with ``batch_ms``.
    """
    bad = classified.where(F.col("status") == BAD)
    return bad.groupBy("batch_ms", "reason").agg(F.count(F.lit(1)).alias("bodies"))


def event_lateness_by_batch(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per arrival batch: how far action times lag behind arrival, in milliseconds.

    Lateness is ``publish_time`` minus the action's ``ts_ms`` (negative for times in the
    future); events without a time are left out. Count, minimum and maximum are exact; the
    median and the 95th percentile come from ``percentile_approx`` sketches with rank error
    about 1 / ``accuracy``, merged map-side like any aggregate.
    """
    late = events.where(F.col("ts_ms").isNotNull()).select(
        "batch_ms", (F.unix_millis("publish_time") - F.col("ts_ms")).alias("lateness_ms")
    )
    return late.groupBy("batch_ms").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("lateness_ms").alias("min_ms"),
        F.percentile_approx("lateness_ms", 0.5, accuracy).alias("p50_ms"),
        F.percentile_approx("lateness_ms", 0.95, accuracy).alias("p95_ms"),
        F.max("lateness_ms").alias("max_ms"),
    )
