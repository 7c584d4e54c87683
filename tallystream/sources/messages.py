"""Queue messages as a table or a stream of files.

A landing folder of Parquet files with the envelope schema stands in for the queue: a
connector (or :func:`write_messages`) drops files, and the stream reads each file once,
recording its progress in the checkpoint instead of acknowledging messages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream import schemas

MESSAGE_COLUMNS = [f.name for f in schemas.MESSAGES.fields]


def read_messages(
    spark: SparkSession,
    path: str,
    *,
    stream: bool = False,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = 1000,
    max_bytes_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Messages under ``path`` with the fixed envelope schema, as a table or a stream.

    ``fmt`` and ``options`` pass through to the reader, so any installed queue connector
    with this schema fits. A stream reads at most ``max_files_per_trigger`` files (or
    ``max_bytes_per_trigger`` bytes) per micro-batch.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(schemas.MESSAGES).format(fmt).options(**(options or {}))
    if stream and max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    elif stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def union_streams(*streams: DataFrame) -> DataFrame:
    """UNION ALL of several message streams or tables, matched by column name.

    Nothing is deduplicated: inputs must be disjoint (for example one per reader), or every
    repeated row is counted again downstream.
    """
    if not streams:
        raise ValueError("union_streams needs at least one input")
    return reduce(lambda a, b: a.unionByName(b), streams)


def as_messages(df: DataFrame, publish_time=None, receivers: int = 4) -> DataFrame:
    """Give rows with ``message_id`` and ``data`` the full envelope schema.

    Rows without an ``ack_id`` are one delivery each, so the ack id is the message id. The
    reader is spread by a hash of the id; ``publish_time`` defaults to the current time.
    """
    when = publish_time if publish_time is not None else F.current_timestamp()
    ack = F.col("ack_id") if "ack_id" in df.columns else F.col("message_id")
    return df.select(
        F.col("message_id").cast("string"),
        ack.cast("string").alias("ack_id"),
        F.col("data").cast("string"),
        when.cast("timestamp").alias("publish_time"),
        F.pmod(F.xxhash64("message_id"), F.lit(receivers)).cast("int").alias("receiver"),
        F.lit(1).alias("delivery_attempt"),
        F.lit(None).cast(schemas.MESSAGES["attributes"].dataType).alias("attributes"),
    )


def write_messages(df: DataFrame, path: str, *, mode: str = "append") -> None:
    """Write envelope rows to a landing folder in the layout :func:`read_messages` reads."""
    df.select(*MESSAGE_COLUMNS).write.mode(mode).parquet(path)
