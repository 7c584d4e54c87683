"""Stateless streams: copy, ingest, export; and the streaming heartbeat by arrival batch."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.storagelevel import StorageLevel

from tallystream.operators.counts import assign_batches
from tallystream.operators.ingest import EVENT_COLUMNS, QUARANTINE_COLUMNS, classify_messages, stamp_missing_times
from tallystream.operators.quality import payload_quality_by_batch
from tallystream.sources.tables import read_parquet_or_empty
from tallystream.streaming.state import ROCKSDB_PROVIDER, applied_at_start, start_settings

log = logging.getLogger(__name__)


def _trigger(available_now: bool, trigger_seconds: int) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}


def _start_batches(writer: DataStreamWriter, write: Callable[[DataFrame, str], None]) -> StreamingQuery:
    """Start ``writer`` with ``write(batch, folder)`` for each micro-batch.

    The folder is named by the query's id, which its checkpoint keeps, and the batch number.
    So a replayed batch overwrites itself, and a run on a new checkpoint overwrites nothing.
    """
    started, ids = threading.Event(), []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        started.wait()
        write(batch, f"query_id={ids[0]}/batch_id={batch_id}")

    query = writer.foreachBatch(write_batch).start()
    ids.append(str(query.id))
    started.set()
    return query


def sink_to_folder(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    trigger_seconds: int = 10,
    partition_by: list[str] | None = None,
):
    """Append a stream to a Parquet folder with Spark's exactly-once file sink.

    The sink's metadata log lists committed files, and batch readers of the folder use it,
    so a restart on the same checkpoint neither loses nor repeats a row.
    """
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.trigger(**_trigger(available_now, trigger_seconds)).start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_action_events(
    spark: SparkSession,
    messages: DataFrame,
    *,
    events_path: str,
    quarantine_path: str,
    checkpoint: str,
    now_ms: int,
    available_now: bool = True,
    trigger_seconds: int = 10,
):
    """Stream envelopes into a typed event table and a quarantine table.

    Each micro-batch is decoded and validated once, kept for its two writes, and written
    into a folder of its own in each table, named by run and batch, so a replayed batch
    overwrites itself and a run on a new checkpoint adds to what is there.
    Missing and undecodable bodies are dropped; events without a time get ``now_ms``.
    """

    def write_events(batch: DataFrame, folder: str) -> None:
        classified = classify_messages(batch).where(F.col("status").isin("valid", "bad"))
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            events = stamp_missing_times(classified.where(F.col("valid")), now_ms).select(*EVENT_COLUMNS)
            events.write.mode("overwrite").parquet(f"{events_path}/{folder}")
            bad = classified.where(~F.col("valid")).select(*QUARANTINE_COLUMNS)
            bad.write.mode("overwrite").parquet(f"{quarantine_path}/{folder}")
        finally:
            classified.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    query = _start_batches(writer.trigger(**_trigger(available_now, trigger_seconds)), write_events)
    if available_now:
        query.awaitTermination()
    return query


def heartbeat_by_arrival(
    spark: SparkSession,
    events: DataFrame,
    *,
    log_path: str,
    checkpoint: str,
    window_seconds: int,
    available_now: bool = True,
    trigger_seconds: int = 10,
    late_after: str | None = None,
    state_store: str | None = ROCKSDB_PROVIDER,
    state_partitions: int | None = None,
    salt_buckets: int = 16,
):
    """Stream the distinct users per arrival batch as they arrive.

    A streaming de-duplication keeps each (arrival batch, user) pair once; every micro-batch
    writes how many new pairs each arrival batch received, and the figure of a batch is the
    sum of its increments.

    By default no watermark is set, so late rows always count and the state keeps one entry
    per (arrival batch, user) for good. With ``late_after`` (for example ``"1 hour"``) the
    state of arrival batches older than that behind the newest arrival is dropped, and rows
    arriving later than that are not counted. ``state_store`` and ``state_partitions`` apply
    to a new checkpoint, as for the counter.

    The de-duplication runs in two stages so a hot user's rows of one micro-batch do not all
    meet in one task: first per (pair, salt), the salt a hash of the row into
    ``salt_buckets`` values, then per pair over at most that many rows each.
    """
    salt = F.pmod(F.xxhash64(*events.columns), F.lit(max(salt_buckets, 1)))
    rows = events.select("publish_time", "user_id", salt.alias("_salt"))
    if late_after:
        window = F.window("publish_time", f"{window_seconds} seconds")
        keyed = rows.withWatermark("publish_time", late_after).select(window.alias("window"), "user_id", "_salt")
        key = ["window", "user_id"]
    else:
        keyed = assign_batches(rows, window_seconds).select("batch_ms", "user_id", "_salt")
        key = ["batch_ms", "user_id"]
    if salt_buckets > 1:
        keyed = keyed.dropDuplicates([*key, "_salt"])
    pairs = keyed.dropDuplicates(key)
    if late_after:
        pairs = pairs.select(F.unix_millis(F.col("window.start")).alias("batch_ms"), "user_id")

    def write_increments(batch: DataFrame, folder: str) -> None:
        grown = batch.groupBy("batch_ms").agg(F.count(F.lit(1)).alias("new_users"))
        grown.write.mode("overwrite").parquet(f"{log_path}/{folder}")
        log.info("heartbeat micro-batch written to %s/%s", log_path, folder)

    writer = (
        pairs.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(available_now, trigger_seconds))
    )
    with applied_at_start(spark, start_settings(spark, state_store, state_partitions)):
        query = _start_batches(writer, write_increments)
    if available_now:
        query.awaitTermination()
    return query


def read_heartbeat(spark: SparkSession, log_path: str) -> DataFrame:
    """Distinct users per arrival batch from the increments written so far.

    Figures of several runs add up, so give runs over the same messages a log of their own.
    """
    log = read_parquet_or_empty(spark, log_path, "batch_ms BIGINT, new_users BIGINT, query_id STRING, batch_id BIGINT")
    return log.groupBy("batch_ms").agg(F.sum("new_users").cast("bigint").alias("users_updated"))


QUALITY_LOG = (
    "batch_ms BIGINT, row_count BIGINT, null_data BIGINT, undecodable BIGINT, bad BIGINT, valid BIGINT,"
    " query_id STRING, batch_id BIGINT"
)


def quality_by_arrival(
    spark: SparkSession,
    messages: DataFrame,
    *,
    log_path: str,
    checkpoint: str,
    window_seconds: int,
    available_now: bool = True,
    trigger_seconds: int = 10,
    state_store: str | None = ROCKSDB_PROVIDER,
    state_partitions: int | None = None,
):
    """Stream the ingestion health report: per arrival batch, all envelopes and how many
    were missing, undecodable, bad or valid.

    An update-mode aggregation keeps one row per arrival batch (partial counts combine
    map-side); each micro-batch writes the batches it changed into its own folder of the
    log, and the latest row per arrival batch is the current report.
    """
    report = payload_quality_by_batch(assign_batches(classify_messages(messages), window_seconds))

    def write_changed(batch: DataFrame, folder: str) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/{folder}")
        log.info("quality micro-batch written to %s/%s", log_path, folder)

    writer = (
        report.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(available_now, trigger_seconds))
    )
    with applied_at_start(spark, start_settings(spark, state_store, state_partitions)):
        query = _start_batches(writer, write_changed)
    if available_now:
        query.awaitTermination()
    return query


def read_quality(spark: SparkSession, log_path: str) -> DataFrame:
    """The latest report of each arrival batch from the log written so far.

    Figures of several runs add up, so give runs over the same messages a log of their own.
    """
    log_rows = read_parquet_or_empty(spark, log_path, QUALITY_LOG)
    cols = ["row_count", "null_data", "undecodable", "bad", "valid"]
    latest = F.max_by(F.struct(*cols), F.col("batch_id"))
    runs = log_rows.groupBy("batch_ms", "query_id").agg(latest.alias("r"))
    return runs.groupBy("batch_ms").agg(*[F.sum(f"r.{c}").cast("bigint").alias(c) for c in cols])
