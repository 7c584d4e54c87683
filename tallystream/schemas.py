"""Fixed schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Queue envelopes as pulled; data is the base64 body.
MESSAGES = StructType(
    [
        StructField("message_id", StringType()),
        StructField("ack_id", StringType()),
        StructField("data", StringType()),
        StructField("publish_time", TimestampType()),
        StructField("receiver", IntegerType()),
        StructField("delivery_attempt", IntegerType()),
        StructField(
            "attributes",
            ArrayType(StructType([StructField("key", StringType()), StructField("value", StringType())])),
        ),
    ]
)

# Typed actions waiting to be published.
OUTGOING_ACTIONS = StructType(
    [
        StructField("action_id", LongType()),
        StructField("user_id", IntegerType()),
        StructField("event_type", StringType()),
        StructField("ts_ms", LongType()),
    ]
)

KEY = ["project", "namespace", "kind", "user_id"]
PREFIX = ["project", "namespace", "kind"]

# Stored per-user totals; note and tier belong to other jobs and are carried along.
USER_STATS = StructType(
    [
        StructField("project", StringType()),
        StructField("namespace", StringType()),
        StructField("kind", StringType()),
        StructField("user_id", IntegerType()),
        StructField("num_actions", LongType()),
        StructField("updated", TimestampType()),
        StructField("note", StringType()),
        StructField("tier", StringType()),
    ]
)
STATS_COLUMNS = [f.name for f in USER_STATS.fields]

# Change log of running totals, one row per changed key per micro-batch.
STAT_CHANGES = StructType(
    [
        StructField("query_id", StringType()),
        StructField("batch_id", LongType()),
        StructField("project", StringType()),
        StructField("namespace", StringType()),
        StructField("kind", StringType()),
        StructField("user_id", IntegerType()),
        StructField("num_actions", LongType()),
        StructField("emitted", TimestampType()),
    ]
)

# Valid events after ingestion.
EVENTS = StructType(
    [
        StructField("message_id", StringType()),
        StructField("ack_id", StringType()),
        StructField("publish_time", TimestampType()),
        StructField("user_id", IntegerType()),
        StructField("event_type", StringType()),
        StructField("ts_ms", LongType()),
    ]
)

# Envelopes whose body decodes but is not a valid event.
QUARANTINE = StructType(
    [
        StructField("message_id", StringType()),
        StructField("ack_id", StringType()),
        StructField("publish_time", TimestampType()),
        StructField("payload", StringType()),
        StructField("reason", StringType()),
    ]
)

CHUNK_RECEIPTS = StructType(
    [
        StructField("partition_id", IntegerType()),
        StructField("chunk_no", IntegerType()),
        StructField("row_count", IntegerType()),
    ]
)

