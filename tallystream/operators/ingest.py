"""From queue envelopes to typed events: drop, decode, validate, quarantine, stamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions import decode_payload, is_base64, stamp_time
from tallystream.functions.events import body_fields, parse_body

EVENT_COLUMNS = ["message_id", "ack_id", "publish_time", "user_id", "event_type", "ts_ms"]
QUARANTINE_COLUMNS = ["message_id", "ack_id", "publish_time", "payload", "reason"]

MISSING, UNDECODABLE, BAD, VALID = "missing", "undecodable", "bad", "valid"


def drop_missing_payloads(messages: DataFrame, data: str = "data") -> DataFrame:
    """Envelopes that carry a body: non-null ``data`` that decodes from base64.

    The empty string decodes to an empty body and is kept; the body is not checked here.
    """
    return messages.where(is_base64(F.col(data)))


def decode_payloads(messages: DataFrame, data: str = "data", out: str = "payload") -> DataFrame:
    """Rows with non-null ``data`` plus ``payload``, their decoded UTF-8 text.

    ``payload`` is null when ``data`` is not base64; malformed bytes become U+FFFD.
    """
    return messages.where(F.col(data).isNotNull()).withColumn(out, decode_payload(F.col(data)))


def parse_payloads(df: DataFrame, payload: str = "payload", repair: bool = False) -> DataFrame:
    """Add ``user_id``, ``event_type``, ``ts_ms``, ``valid`` and ``reason`` from ``payload``.

    The body is parsed once, in a projection, and the fields come out of a one-row
    generator (``inline``) over that parse. A filter on the fields cannot be pushed below
    a generator, so the optimizer cannot copy the parse into each predicate that reads it.
    ``repair`` accepts some bad bodies (see :func:`~tallystream.functions.events.body_fields`).
    """
    parsed = df.withColumn("_body", parse_body(F.col(payload)))
    fields = body_fields(F.col("_body"), F.col(payload), repair)
    keep = [c for c in df.columns if c not in fields]
    one_row = F.inline(F.array(F.struct(*[col.alias(name) for name, col in fields.items()])))
    return parsed.select(*keep, one_row)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every envelope with its decoded ``payload``, typed fields and ``status``.

    ``status`` is ``missing`` (null data), ``undecodable`` (not base64), ``bad`` (the body
    is not a valid event; ``reason`` says why) or ``valid``. No row is dropped.
    """
    typed = parse_payloads(messages.withColumn("payload", decode_payload(F.col("data"))))
    status = (
        F.when(F.col("data").isNull(), F.lit(MISSING))
        .when(F.col("payload").isNull(), F.lit(UNDECODABLE))
        .when(F.col("valid"), F.lit(VALID))
        .otherwise(F.lit(BAD))
    )
    return typed.withColumn("status", status)


def _decodable(messages: DataFrame) -> DataFrame:
    # Filtering on the status, which comes out of the generator, keeps the decode and the
    # parse in one projection below it.
    return classify_messages(messages).where(F.col("status").isin(VALID, BAD))


def valid_events(
    messages: DataFrame, now_ms: Column | int | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Typed events of the envelopes whose body is valid; repeats and redeliveries kept.

    With ``now_ms`` set, events without a time get it (see :func:`stamp_missing_times`).
    ``columns`` picks the output columns (default: the event table's), envelope ones included.
    """
    events = _decodable(messages).where(F.col("valid"))
    if now_ms is not None:
        now = now_ms if isinstance(now_ms, Column) else F.lit(now_ms)
        events = events.withColumn("ts_ms", stamp_time(F.col("ts_ms"), now))
    return events.select(*(columns or EVENT_COLUMNS))


def quarantined(messages: DataFrame) -> DataFrame:
    """Envelopes whose data decodes but whose body is not a valid event, with a reason."""
    return _decodable(messages).where(~F.col("valid")).select(*QUARANTINE_COLUMNS)


def checked_messages(messages: DataFrame, keep: list[str] = EVENT_COLUMNS) -> DataFrame:
    """Valid and bad messages from one parse, told apart by ``status``.

    Valid rows hold the columns ``keep`` and bad ones those of the quarantine; the others are
    null. Written split by ``status``, both tables come from a single pass over the queue.
    """
    both = [c for c in keep if c in QUARANTINE_COLUMNS]
    valid = [F.when(F.col("valid"), F.col(c)).alias(c) for c in keep if c not in both]
    bad = [F.when(~F.col("valid"), F.col(c)).alias(c) for c in QUARANTINE_COLUMNS if c not in both]
    return _decodable(messages).select(*both, *valid, *bad, "status")


def strict_events(messages: DataFrame, payload: str | None = None) -> DataFrame:
    """Typed events that fail the job on the first bad body, for pipelines that must not skip input.

    Envelopes without a decodable body are dropped silently. The check sits in a filter, so
    it runs even when only ``user_id`` is selected downstream. With ``payload`` set, the
    input already holds decoded text in that column.
    """
    if payload is None:
        typed, present = _decodable(messages), F.lit(True)
    else:
        # Rows without text are skipped inside the same filter, which reads the generator's
        # output and so stays above it: the text is decoded once.
        typed, present = parse_payloads(messages, payload), F.col(payload).isNotNull()
    ids = [c for c in ("message_id", "ack_id") if c in messages.columns]
    where = F.concat_ws(" ", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c), F.lit("null"))) for c in ids])
    error = F.raise_error(F.concat(F.lit("bad message body ("), F.col("reason"), F.lit(") "), where))
    keep = F.when(~present, F.lit(False)).when(F.col("valid"), F.lit(True)).otherwise(error.cast("boolean"))
    return typed.where(keep)


def stamp_missing_times(events: DataFrame, now_ms: Column | int, ts: str = "ts_ms") -> DataFrame:
    """Fill a missing event time with ``now_ms`` and flag the stamped rows.

    Existing times, even 0, very old or in the future, are kept.
    """
    now = now_ms if isinstance(now_ms, Column) else F.lit(now_ms)
    return events.withColumns({"stamped": F.col(ts).isNull(), ts: stamp_time(F.col(ts), now)})
