"""Batch jobs and reports over the message archive and the stats tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.config import JobConfig, new_run_dir
from tallystream.operators import counts, ingest, publish, quality, stats
from tallystream.schemas import CHUNK_RECEIPTS, KEY, QUARANTINE
from tallystream.sources.chunked import FolderStore, write_in_chunks
from tallystream.sources.messages import as_messages, read_messages, write_messages
from tallystream.sources.stats_store import read_stats, write_stats_partitioned
from tallystream.sources.tables import read_parquet_or_empty, read_table, spread_if_narrow


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message archive, spread over the cluster's cores when it scans narrow, for
    jobs that decode and parse every body."""
    return spread_if_narrow(read_table(spark, data_dir, "messages"))


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.valid_events(_messages(spark, data_dir))


def _valid_batched(spark: SparkSession, data_dir: str, cfg: JobConfig) -> DataFrame:
    return counts.assign_batches(_valid(spark, data_dir), cfg.window_seconds)


def _checked_once(spark: SparkSession, data_dir: str, run_dir: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of all valid events. The archive is parsed once, into a table split
    by ``status``, which holds the bad bodies too."""
    checked = ingest.checked_messages(_messages(spark, data_dir), keep)
    checked.write.partitionBy("status").parquet(f"{run_dir}/checked")
    return spark.read.schema(checked.schema).parquet(f"{run_dir}/checked").where(F.col("status") == ingest.VALID).select(*keep)


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.total_actions_per_user(_valid(spark, data_dir))


# Ingestion steps


def drop_missing_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes with a body: non-null data that decodes from base64 (either alphabet)."""
    messages = _messages(spark, data_dir)
    return ingest.drop_missing_payloads(messages).select("message_id", "ack_id", "data")


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded UTF-8 text of every non-null body; null where the data is not base64."""
    messages = _messages(spark, data_dir)
    return ingest.decode_payloads(messages).select("message_id", "ack_id", "payload")


def parse_action_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict parse of all decoded bodies: any bad body fails the job. On an archive
    holding bad bodies the expected outcome is that error."""
    decoded = ingest.decode_payloads(_messages(spark, data_dir))
    return ingest.strict_events(decoded, payload="payload").select("user_id", "event_type", "ts_ms")


def stamp_missing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events with a missing time stamped with the configured clock."""
    cfg = JobConfig.from_session(spark)
    stamped = ingest.stamp_missing_times(_valid(spark, data_dir), cfg.now_ms)
    return stamped.select("ack_id", "user_id", "ts_ms", "stamped")


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write envelopes with a decodable but invalid body to their own table and return it."""
    path = f"{new_run_dir(spark, 'quarantine')}/quarantine"
    ingest.quarantined(_messages(spark, data_dir)).write.parquet(path)
    return read_parquet_or_empty(spark, path, QUARANTINE)


def assign_arrival_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every envelope with the start of its tumbling arrival-time batch."""
    cfg = JobConfig.from_session(spark)
    messages = read_table(spark, data_dir, "messages").select("message_id", "ack_id", "publish_time")
    return counts.assign_batches(messages, cfg.window_seconds).drop("publish_time")


def encode_actions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact JSON body of each outgoing action."""
    return publish.encode_actions_json(read_table(spark, data_dir, "outgoing_actions"))


# Counts


def total_actions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter's one query as a batch: all-time valid events per user."""
    return _totals(spark, data_dir)


def count_actions_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events per user within each arrival batch."""
    cfg = JobConfig.from_session(spark)
    return counts.count_actions_per_batch(_valid_batched(spark, data_dir, cfg))


def count_updated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heartbeat as a batch query: distinct users per arrival batch."""
    cfg = JobConfig.from_session(spark)
    return counts.count_updated_users(counts.count_actions_per_batch(_valid_batched(spark, data_dir, cfg)))


def running_action_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time count per user after each arrival batch in which the user acted.

    The per-batch counts are written once and read by both levels of the running sum, so
    the archive is scanned and parsed once.
    """
    cfg = JobConfig.from_session(spark)
    path = f"{new_run_dir(spark, 'running')}/deltas"
    counts.count_actions_per_batch(_valid_batched(spark, data_dir, cfg)).write.parquet(path)
    return counts.running_action_totals(spark.read.schema("batch_ms BIGINT, user_id INT, delta BIGINT").parquet(path))


def merge_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-reader partial counts merged into one total per user."""
    partials = counts.partial_counts(_valid_with_receiver(spark, data_dir), "receiver")
    return counts.merge_action_counts(partials)


def _valid_with_receiver(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.valid_events(_messages(spark, data_dir), columns=["receiver", "user_id"])


def user_share_of_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's count of valid events and share of all valid events."""
    return counts.user_share_of_messages(_totals(spark, data_dir))


def approx_users_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per arrival batch (HyperLogLog sketches)."""
    cfg = JobConfig.from_session(spark)
    return counts.approx_users_per_batch(_valid_batched(spark, data_dir, cfg))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users with a valid event in the whole archive."""
    return counts.approx_distinct_users(_valid(spark, data_dir))


# Stats table


def with_entity_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user totals addressed by the configured store key."""
    cfg = JobConfig.from_session(spark)
    return stats.with_entity_key(_totals(spark, data_dir), cfg.target)


def lookup_stats_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counted user's stored entity, or a new default one."""
    cfg = JobConfig.from_session(spark)
    changes = stats.with_entity_key(_totals(spark, data_dir), cfg.target)
    return stats.lookup_or_default(changes, read_table(spark, data_dir, "user_stats"), cfg.now_ms, cfg.target)


def upsert_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the newest micro-batch of the change log to the stats table, then write the
    result keyed by project, namespace and kind, and return it.

    ``tallystream.query_id`` and ``tallystream.batch_id`` in the session conf pick another batch.
    """
    cfg = JobConfig.from_session(spark)
    query_id = spark.conf.get("tallystream.query_id", None)
    batch_id = spark.conf.get("tallystream.batch_id", None)
    changes = stats.latest_batch_changes(
        read_table(spark, data_dir, "stat_changes"), query_id, None if batch_id is None else int(batch_id)
    )
    table = stats.upsert_stats(read_table(spark, data_dir, "user_stats"), changes, cfg.now_ms)
    path = f"{new_run_dir(spark, 'upsert')}/stats"
    write_stats_partitioned(table, path)
    return read_stats(spark, path)


def compact_stats_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the whole change log into the stats table; written out as the new base."""
    table = stats.compact_changelog(read_table(spark, data_dir, "user_stats"), read_table(spark, data_dir, "stat_changes"))
    path = f"{new_run_dir(spark, 'compact')}/stats"
    write_stats_partitioned(table, path)
    return read_stats(spark, path)


def reconcile_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose stored total differs from the recount of the archive."""
    cfg = JobConfig.from_session(spark)
    return stats.reconcile_totals(read_table(spark, data_dir, "user_stats"), _totals(spark, data_dir), cfg.target)


def find_total_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-log rows whose total fell below the key's previous total."""
    return stats.find_total_regressions(read_table(spark, data_dir, "stat_changes"))


def stats_by_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities, totals, null totals and last write per (project, namespace, kind)."""
    return stats.stats_by_namespace(read_table(spark, data_dir, "user_stats"))


def write_stats_partitioned_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stats table split by key prefix, then read back the configured prefix only."""
    cfg = JobConfig.from_session(spark)
    path = f"{new_run_dir(spark, 'stats-split')}/stats"
    write_stats_partitioned(read_table(spark, data_dir, "user_stats"), path)
    return read_stats(spark, path, cfg.target)


def write_stats_in_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows a backfill changes to a keyed folder store, 500 rows per commit,
    and return the receipts (written out once, then read back)."""
    cfg = JobConfig.from_session(spark)
    rows = stats.updated_rows(read_table(spark, data_dir, "user_stats"), _totals(spark, data_dir), cfg.target, cfg.now_ms)
    run_dir = new_run_dir(spark, "chunks")
    receipts = write_in_chunks(rows, FolderStore(f"{run_dir}/store"), order_by=KEY)
    receipts.write.parquet(f"{run_dir}/receipts")
    return read_parquet_or_empty(spark, f"{run_dir}/receipts", CHUNK_RECEIPTS)


def backfill_action_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counting job over the whole archive at once, with the streaming job's result.

    Bad bodies go to a quarantine table; the new stats table is written split by key
    prefix and returned.
    """
    cfg = JobConfig.from_session(spark)
    run_dir = new_run_dir(spark, "backfill")
    totals = counts.total_actions_per_user(_checked_once(spark, data_dir, run_dir, ["user_id"]))
    table = stats.upsert_target_totals(read_table(spark, data_dir, "user_stats"), totals, cfg.target, cfg.now_ms)
    write_stats_partitioned(table, f"{run_dir}/stats")
    return read_stats(spark, f"{run_dir}/stats")


# Reports on the queue


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message ids delivered more than once."""
    return quality.redelivery_report(read_table(spark, data_dir, "messages"))


def payload_quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival batch: missing, undecodable, bad and valid envelopes."""
    cfg = JobConfig.from_session(spark)
    classified = ingest.classify_messages(_messages(spark, data_dir))
    return quality.payload_quality_by_batch(counts.assign_batches(classified, cfg.window_seconds))


def quarantine_reasons_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival batch and reason: bodies that decoded but were not valid events."""
    cfg = JobConfig.from_session(spark)
    classified = ingest.classify_messages(_messages(spark, data_dir))
    return quality.quarantine_reasons_by_batch(counts.assign_batches(classified, cfg.window_seconds))


def event_lateness_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival batch: lag of action times behind arrival (exact bounds, approximate
    median and 95th percentile)."""
    cfg = JobConfig.from_session(spark)
    events = ingest.valid_events(_messages(spark, data_dir), columns=["publish_time", "ts_ms"])
    return quality.event_lateness_by_batch(counts.assign_batches(events, cfg.window_seconds))


# Exports


def publish_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export outgoing actions as messages to an outbox folder; return what was written."""
    cfg = JobConfig.from_session(spark)
    outbox = f"{new_run_dir(spark, 'publish')}/outbox"
    publish_to(spark, read_table(spark, data_dir, "outgoing_actions"), outbox, cfg.now_ms)
    return read_messages(spark, outbox).select("message_id", "data")


def publish_to(spark: SparkSession, actions: DataFrame, outbox: str, now_ms: int) -> None:
    """Write actions as messages, published at ``now_ms``, in the layout the counter reads."""
    messages = as_messages(publish.actions_to_messages(actions), publish_time=F.timestamp_millis(F.lit(now_ms)))
    write_messages(messages, outbox)


def republish_canonical_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-emit every valid event as a canonical, time-stamped message; bad bodies are
    quarantined and missing ones dropped."""
    cfg = JobConfig.from_session(spark)
    run_dir = new_run_dir(spark, "republish")
    events = _checked_once(spark, data_dir, run_dir, ingest.EVENT_COLUMNS)
    canonical = publish.canonical_messages(ingest.stamp_missing_times(events, cfg.now_ms))
    write_messages(as_messages(canonical, publish_time=F.col("publish_time")), f"{run_dir}/outbox")
    return read_messages(spark, f"{run_dir}/outbox").select("message_id", "data")
