"""Typed actions to queue messages: compact JSON bodies, base64 on the wire."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions import encode_event_json, encode_payload


def encode_actions_json(actions: DataFrame) -> DataFrame:
    """``action_id`` and the compact JSON body of each action."""
    body = encode_event_json(F.col("user_id"), F.col("event_type"), F.col("ts_ms"))
    return actions.select("action_id", body.alias("payload"))


def actions_to_messages(actions: DataFrame, id_col: str = "action_id") -> DataFrame:
    """One message per action: ``message_id`` from the action's unique id, ``data`` the
    base64 of its JSON body. Repeated content stays repeated."""
    body = encode_event_json(F.col("user_id"), F.col("event_type"), F.col("ts_ms"))
    return actions.select(F.col(id_col).cast("string").alias("message_id"), encode_payload(body).alias("data"))


def canonical_messages(events: DataFrame) -> DataFrame:
    """Re-encode valid (stamped) events as canonical messages, keeping each envelope's
    ``message_id``, ``ack_id`` and ``publish_time``."""
    body = encode_event_json(F.col("user_id"), F.col("event_type"), F.col("ts_ms"))
    return events.select("message_id", "ack_id", encode_payload(body).alias("data"), "publish_time")
