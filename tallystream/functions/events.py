"""Event bodies: validation of decoded JSON text, and the compact JSON encoding.

A body is a valid event when it is exactly one JSON object (double quotes, any white space
and key order, unknown keys ignored) whose ``userId`` is a JSON integer within 32 bits,
whose ``eventId`` is present as a string or null, and whose ``timestamp`` is absent, null or
a JSON integer within 64 bits. Field names match exactly.

The body is parsed once into a VARIANT. It is wrapped in a one-element JSON array first,
because the parser stops after the first complete value: wrapping turns most trailing text
into a syntax error, and the checks on a second element and on the closing brace catch the
rest. ``schema_of_variant`` tells a JSON integer (BIGINT) from a fraction (DECIMAL or
DOUBLE), a string or a nested value, which a typed ``from_json`` cannot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire names of the event body, in the order the encoder writes them.
WIRE_NAMES = ("userId", "eventId", "timestamp")
EVENT_FIELDS = ("user_id", "event_type", "ts_ms")

_JSON_INTEGER = "BIGINT"
_JSON_NULL = "VOID"
_JSON_STRING = "STRING"
_END = "~end of body~"


def parse_body(payload: Column) -> Column:
    """VARIANT of ``[payload, end mark]``, or null when that is not valid JSON (duplicate keys included).

    The parser ignores what follows the first value. A payload that closes the array itself
    therefore loses the end mark, which tells it from a single object.
    """
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f',"{_END}"]')))


def _get(body: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(body, f"$[0]{path}", type_)


def body_fields(body: Column, payload: Column, repair: bool = False) -> dict[str, Column]:
    """Typed fields and validity of a parsed body.

    ``body`` is the column produced by :func:`parse_body` (materialize it as its own column
    first so the text is parsed once); ``payload`` is the decoded text. Returns columns
    ``user_id`` INT, ``event_type`` STRING, ``ts_ms`` BIGINT (null when absent or null),
    ``valid`` BOOLEAN and ``reason`` STRING (null exactly for valid bodies).

    With ``repair`` a ``userId`` that is a string of digits counts as that number, and a
    ``timestamp`` that is not an integer as absent.
    """
    user_v = _get(body, ".userId")
    event_v = _get(body, ".eventId")
    ts_v = _get(body, ".timestamp")
    user_t = F.schema_of_variant(user_v)
    event_t = F.schema_of_variant(event_v)
    ts_t = F.schema_of_variant(ts_v)
    user_id = _get(body, ".userId", "int")
    ts_ms = _get(body, ".timestamp", "bigint")
    user_ok = user_t == _JSON_INTEGER
    ts_ok = ts_v.isNull() | ts_t.isin(_JSON_INTEGER, _JSON_NULL)
    if repair:
        user_ok |= (user_t == _JSON_STRING) & _get(body, ".userId", "string").rlike(r"^[0-9]+\z")
        # An integer too large for 64 bits is one nevertheless, and no other type shows so many digits.
        ts_ok |= ts_t.isin(_JSON_STRING, "BOOLEAN") | ~F.coalesce(_get(body, ".timestamp", "string").rlike(r"^-?[0-9]{19,}$"), F.lit(False))
        ts_ms = F.when(ts_t == _JSON_INTEGER, ts_ms)
    ends_with_brace = payload.rlike(r"\}[ \t\r\n]*$")
    single = F.coalesce(F.try_variant_get(body, "$[1]", "string") == _END, F.lit(False))

    valid = (
        body.isNotNull()
        & single
        & ends_with_brace
        & user_ok
        & user_id.isNotNull()
        & event_v.isNotNull()
        & event_t.isin(_JSON_STRING, _JSON_NULL)
        & ts_ok
    )
    top_t = F.schema_of_variant(_get(body, ""))
    why = (
        F.when(body.isNull(), F.lit("not valid JSON"))
        .when(~top_t.startswith("OBJECT"), F.lit("not a JSON object"))
        .when(~single | ~ends_with_brace, F.lit("text after the JSON object"))
        .when(user_v.isNull() | (user_t == _JSON_NULL), F.lit("userId missing or null"))
        .when(user_t != _JSON_INTEGER, F.lit("userId is not an integer"))
        .when(user_id.isNull(), F.lit("userId outside 32 bits"))
        .when(event_v.isNull(), F.lit("eventId missing"))
        .when(~event_t.isin(_JSON_STRING, _JSON_NULL), F.lit("eventId is not a string"))
        .otherwise(F.lit("timestamp is not an integer"))
    )
    return {
        "user_id": user_id,
        "event_type": _get(body, ".eventId", "string"),
        "ts_ms": ts_ms,
        "valid": F.coalesce(valid, F.lit(False)),
        "reason": F.when(~F.coalesce(valid, F.lit(False)), why),
    }


def encode_event_json(user_id: Column, event_type: Column, ts_ms: Column) -> Column:
    """Compact JSON ``{"userId":U,"eventId":E,"timestamp":T}``, keys in that order.

    Nulls are written as ``null``, never omitted. Strings escape only what JSON requires.
    """
    body = F.struct(
        user_id.cast("int").alias(WIRE_NAMES[0]),
        event_type.cast("string").alias(WIRE_NAMES[1]),
        ts_ms.cast("bigint").alias(WIRE_NAMES[2]),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def stamp_time(ts_ms: Column, now_ms: Column) -> Column:
    """The event time, or ``now_ms`` when the body carried none. Existing times are kept."""
    return F.coalesce(ts_ms, now_ms)
