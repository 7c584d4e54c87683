"""Column expressions: payload decoding, event validation, JSON encoding and time helpers.

All are built-in Spark SQL functions, so they run inside whole-stage code generation.
"""

from tallystream.functions.events import (
    EVENT_FIELDS,
    body_fields,
    encode_event_json,
    stamp_time,
)
from tallystream.functions.payloads import decode_payload, encode_payload, is_base64
from tallystream.functions.time import arrival_batch_ms, epoch_ms

__all__ = [
    "EVENT_FIELDS",
    "arrival_batch_ms",
    "body_fields",
    "decode_payload",
    "encode_event_json",
    "encode_payload",
    "epoch_ms",
    "is_base64",
    "stamp_time",
]
