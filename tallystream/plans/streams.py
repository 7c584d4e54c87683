"""Streaming jobs over a folder of tables: each drains what is there and returns its output.

The table files in the folder are the stream's input (a landing folder in production).
Every run gets a fresh checkpoint and output folder under the session's shared folder.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.config import JobConfig, new_run_dir
from tallystream.schemas import KEY, MESSAGES, QUARANTINE
from tallystream.operators import ingest, publish, repair, stats
from tallystream.operators.history import DAY_MS
from tallystream.plans.batch import publish_to
from tallystream.sources.chunked import write_in_chunks
from tallystream.sources.entity_store import EntityStore, read_entities
from tallystream.sources.messages import MESSAGE_COLUMNS, as_messages, read_messages, union_streams, write_messages
from tallystream.sources.stats_store import current_stats, read_change_log, read_stats, write_stats_partitioned
from tallystream.sources.tables import narrow_source, read_parquet_or_empty, read_table, spread_if_narrow, stream_table
from tallystream.streaming import counter, visits
from tallystream.streaming.streams import (
    heartbeat_by_arrival,
    ingest_action_events as ingest_stream,
    quality_by_arrival,
    read_heartbeat,
    read_quality,
    sink_to_folder,
)


def _messages_stream(spark: SparkSession, data_dir: str, cfg: JobConfig) -> DataFrame:
    """The queued messages as a stream; batches from few, unsplittable files are spread
    over the cluster's cores before decoding."""
    stream = stream_table(spark, data_dir, "messages", max_files_per_trigger=cfg.max_files_per_trigger)
    spread = narrow_source(spark, data_dir, "messages")
    return stream.repartition(spread) if spread else stream


def _count(spark: SparkSession, data_dir: str, *, strict: bool = False, quarantine: bool = True):
    """Count the queued messages, with bad bodies set aside in a quarantine table or not."""
    cfg = JobConfig.from_session(spark)
    run_dir = new_run_dir(spark, "action-counter")
    aside = f"{run_dir}/quarantine" if quarantine and not strict else None
    return cfg, _run_counter(spark, _messages_stream(spark, data_dir, cfg), cfg, run_dir, strict=strict, quarantine=aside)


def _state_partitions(spark: SparkSession) -> int:
    """One state partition per core: each run of a plan starts a fresh checkpoint."""
    return spark.sparkContext.defaultParallelism


def _run_counter(spark: SparkSession, stream: DataFrame, cfg: JobConfig, run_dir: str, **options) -> counter.CounterRun:
    if "store" not in options:
        options["change_log"] = f"{run_dir}/changes"
    return counter.run_action_counter(
        spark,
        stream,
        checkpoint=f"{run_dir}/checkpoint",
        target=cfg.target,
        now_ms=cfg.now_ms,
        state_partitions=_state_partitions(spark),
        **options,
    )


def _compacted(spark: SparkSession, data_dir: str, change_log: str) -> DataFrame:
    """Fold the run's change log into the stored table, write it as a new base, read it back."""
    out = f"{change_log.rsplit('/', 1)[0]}/stats"
    table = current_stats(read_table(spark, data_dir, "user_stats"), read_change_log(spark, change_log))
    write_stats_partitioned(table, out)
    return read_stats(spark, out)


def run_action_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restartable streaming counter over the queued messages; once the input is
    drained, the run's change log is folded into the stored table, written as the new base
    and returned."""
    _, run = _count(spark, data_dir)
    return _compacted(spark, data_dir, run.change_log)


def run_action_counter_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter in strict mode: the first bad body stops the job with an error
    naming the message (:class:`~tallystream.streaming.BadMessageError`)."""
    _, run = _count(spark, data_dir, strict=True)
    return _compacted(spark, data_dir, run.change_log)


def count_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming counter over actions that are typed already, without queue messages; its
    changed totals are folded into the stored table, which is returned."""
    cfg = JobConfig.from_session(spark)
    actions = stream_table(spark, data_dir, "outgoing_actions", max_files_per_trigger=cfg.max_files_per_trigger)
    run = _run_counter(spark, actions, cfg, new_run_dir(spark, "typed-counter"))
    return _compacted(spark, data_dir, run.change_log)


def run_counter_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming counter over a keyed store that starts with the stored table: each micro-batch
    fetches its users' entities, or creates them, and writes them back. Returns the store's content."""
    cfg = JobConfig.from_session(spark)
    run_dir = new_run_dir(spark, "counter-store")
    store = EntityStore(f"{run_dir}/entities")
    stored = spread_if_narrow(read_table(spark, data_dir, "user_stats"))
    write_in_chunks(stored, store, order_by=KEY).agg(F.sum("row_count")).collect()
    _run_counter(
        spark, _messages_stream(spark, data_dir, cfg), cfg, run_dir, store=store.batch, quarantine=f"{run_dir}/quarantine"
    )
    return read_entities(spark, store.root)


def recount_repaired_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the queued messages, repair quarantined ones whose user is still clear, and let the
    counter go on with those from its checkpoint, a day later; returns the stats table after that."""
    cfg = JobConfig.from_session(spark)
    run_dir = new_run_dir(spark, "recount")
    again, aside = f"{run_dir}/sent-again", f"{run_dir}/quarantine"
    write_messages(spark.createDataFrame([], MESSAGES), again)  # a stream needs its folder

    def count(now_ms: int) -> counter.CounterRun:
        both = union_streams(_messages_stream(spark, data_dir, cfg), read_messages(spark, again, stream=True))
        return _run_counter(spark, both, replace(cfg, now_ms=now_ms), run_dir, quarantine=aside)

    count(cfg.now_ms)
    left = repair.resend_repaired(read_parquet_or_empty(spark, aside, QUARANTINE), again)
    left.write.parquet(f"{run_dir}/still-quarantined")
    return _compacted(spark, data_dir, count(cfg.now_ms + DAY_MS).change_log)


def seed_counter_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming counter on a new checkpoint, starting from the stored totals; returns the
    stats table with what the messages added."""
    cfg = JobConfig.from_session(spark)
    run_dir = new_run_dir(spark, "seeded-counter")
    initial = read_table(spark, data_dir, "user_stats").where(stats.in_target(cfg.target))
    run = _run_counter(
        spark, _messages_stream(spark, data_dir, cfg), cfg, run_dir, initial=initial, quarantine=f"{run_dir}/quarantine"
    )
    return _compacted(spark, data_dir, run.change_log)


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of the streaming all-time count per user (the last total each user got)."""
    _, run = _count(spark, data_dir, quarantine=False)
    log = read_change_log(spark, run.change_log)
    return log.groupBy("user_id").agg(F.max_by("num_actions", F.struct("batch_id", "num_actions")).alias("num_actions"))


def write_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log the streaming counter writes: totals per micro-batch and changed user."""
    _, run = _count(spark, data_dir, quarantine=False)
    return read_change_log(spark, run.change_log).select("batch_id", "user_id", "num_actions")


def stream_reconcile_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a streaming run: per user of the target, total before and after, and whether
    the run wrote it."""
    cfg, run = _count(spark, data_dir)
    before = read_table(spark, data_dir, "user_stats")
    after = _compacted(spark, data_dir, run.change_log)
    log = read_change_log(spark, run.change_log)
    return stats.compare_before_after(before, after, log.where(stats.in_target(cfg.target)), cfg.target)


def stream_heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per arrival batch, reported by a stream as messages arrive."""
    cfg = JobConfig.from_session(spark)
    run_dir = new_run_dir(spark, "heartbeat")
    events = ingest.valid_events(_messages_stream(spark, data_dir, cfg))
    heartbeat_by_arrival(
        spark,
        events,
        log_path=f"{run_dir}/log",
        checkpoint=f"{run_dir}/checkpoint",
        window_seconds=cfg.window_seconds,
        state_partitions=_state_partitions(spark),
    )
    return read_heartbeat(spark, f"{run_dir}/log")


def stream_payload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingestion health report per arrival batch, kept current by a stream."""
    cfg = JobConfig.from_session(spark)
    run_dir = new_run_dir(spark, "quality")
    quality_by_arrival(
        spark,
        _messages_stream(spark, data_dir, cfg),
        log_path=f"{run_dir}/log",
        checkpoint=f"{run_dir}/checkpoint",
        window_seconds=cfg.window_seconds,
        state_partitions=_state_partitions(spark),
    )
    return read_quality(spark, f"{run_dir}/log")


def ingest_action_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue into a typed event table (and a quarantine table); return the events."""
    cfg = JobConfig.from_session(spark)
    run_dir = new_run_dir(spark, "ingest")
    ingest_stream(
        spark,
        _messages_stream(spark, data_dir, cfg),
        events_path=f"{run_dir}/events",
        quarantine_path=f"{run_dir}/quarantine",
        checkpoint=f"{run_dir}/checkpoint",
        now_ms=cfg.now_ms,
    )
    return read_parquet_or_empty(spark, f"{run_dir}/events", _EVENTS_WITH_BATCH).select(*ingest.EVENT_COLUMNS)


_EVENTS_WITH_BATCH = (
    "message_id STRING, ack_id STRING, publish_time TIMESTAMP, user_id INT, event_type STRING, ts_ms BIGINT,"
    " query_id STRING, batch_id BIGINT"
)


def report_finished_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits that are over by the last message, reported by a stream as they end."""
    cfg = JobConfig.from_session(spark)
    run_dir = new_run_dir(spark, "visits")
    messages = _messages_stream(spark, data_dir, cfg)
    visits.report_finished_visits(
        spark, messages, path=f"{run_dir}/visits", checkpoint=f"{run_dir}/checkpoint", state_partitions=_state_partitions(spark)
    )
    return read_parquet_or_empty(spark, f"{run_dir}/visits", visits.VISITS)


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the queue through a stream in bounded portions into a folder, exactly once."""
    cfg = JobConfig.from_session(spark)
    run_dir = new_run_dir(spark, "read-stream")
    sink_to_folder(_messages_stream(spark, data_dir, cfg), f"{run_dir}/out", f"{run_dir}/checkpoint")
    return read_parquet_or_empty(spark, f"{run_dir}/out", MESSAGES).select(
        "message_id", "ack_id", "data", "publish_time", "receiver", "delivery_attempt"
    )


def union_receiver_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stream per reader (0 to 3), unioned without de-duplication."""
    cfg = JobConfig.from_session(spark)
    run_dir = new_run_dir(spark, "union")
    streams = [_messages_stream(spark, data_dir, cfg).where(F.col("receiver") == r) for r in range(4)]
    sink_to_folder(union_streams(*streams).select(*MESSAGE_COLUMNS), f"{run_dir}/out", f"{run_dir}/checkpoint")
    return read_parquet_or_empty(spark, f"{run_dir}/out", MESSAGES).select("message_id", "ack_id", "data")


def stream_publish_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export newly arriving actions as messages through a stream."""
    cfg = JobConfig.from_session(spark)
    run_dir = new_run_dir(spark, "publish-stream")
    actions = stream_table(spark, data_dir, "outgoing_actions", max_files_per_trigger=cfg.max_files_per_trigger)
    messages = as_messages(publish.actions_to_messages(actions))
    sink_to_folder(messages, f"{run_dir}/outbox", f"{run_dir}/checkpoint")
    return read_parquet_or_empty(spark, f"{run_dir}/outbox", MESSAGES).select("message_id", "data")


def roundtrip_published_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the actions, read the messages back as a stream, decode and validate them."""
    cfg = JobConfig.from_session(spark)
    run_dir = new_run_dir(spark, "roundtrip")
    publish_to(spark, read_table(spark, data_dir, "outgoing_actions"), f"{run_dir}/outbox", cfg.now_ms)
    ingest_stream(
        spark,
        read_messages(spark, f"{run_dir}/outbox", stream=True, max_files_per_trigger=cfg.max_files_per_trigger),
        events_path=f"{run_dir}/events",
        quarantine_path=f"{run_dir}/quarantine",
        checkpoint=f"{run_dir}/checkpoint",
        now_ms=cfg.now_ms,
    )
    return read_parquet_or_empty(spark, f"{run_dir}/events", _EVENTS_WITH_BATCH).select("user_id", "event_type", "ts_ms")
