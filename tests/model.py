"""Brute-force model of the jobs in plain Python, row by row, for comparing with Spark.

Validity follows the stated rule directly: the standard library's base64 and strict
``json.loads`` (which rejects trailing text, single quotes, NaN and raw control
characters), then type checks on the three fields.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ALPHABET = re.compile(r"^[A-Za-z0-9+/_-]*$")


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def micros(ts: datetime | None) -> int | None:
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    d = ts - EPOCH
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def millis(ts: datetime) -> int:
    return micros(ts) // 1000


def decode(data: str | None) -> str | None:
    """UTF-8 text of base64 data (either alphabet, padding optional), else None."""
    if data is None:
        return None
    body = data.rstrip("=")
    pad = len(data) - len(body)
    if not _ALPHABET.match(body) or pad > 2 or len(body) % 4 == 1:
        return None
    if pad and (len(body) + pad) % 4:
        return None
    std = body.replace("-", "+").replace("_", "/")
    try:
        raw = base64.b64decode(std + "=" * (-len(std) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None
    return raw.decode("utf-8", "replace")


class _Dup(ValueError):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup("duplicate key")
    return dict(pairs)


def _reject(token):
    raise ValueError(token)


def _is_int(v, bits):
    return isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)


def parse(text: str):
    """(user_id, event_type, ts_ms) of a valid body, else None."""
    try:
        obj = json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_reject)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    user = obj.get("userId")
    if not _is_int(user, 32):
        return None
    if "eventId" not in obj or not (obj["eventId"] is None or isinstance(obj["eventId"], str)):
        return None
    ts = obj.get("timestamp")
    if ts is not None and not _is_int(ts, 64):
        return None
    return user, obj["eventId"], ts


def classify(row: dict) -> dict:
    out = dict(row)
    payload = decode(row["data"])
    out["payload"] = payload
    fields = parse(payload) if payload is not None else None
    out["status"] = (
        "missing" if row["data"] is None else "undecodable" if payload is None else "bad" if fields is None else "valid"
    )
    out["user_id"], out["event_type"], out["ts_ms"] = fields if fields else (None, None, None)
    return out


def classified(folder: str) -> list[dict]:
    return [classify(r) for r in load(folder, "messages")]


def batch_ms(ts: datetime, seconds: int) -> int:
    ms = millis(ts)
    return ms - ms % (seconds * 1000)


def valid(rows):
    return [r for r in rows if r["status"] == "valid"]


def totals(rows) -> dict[int, int]:
    return dict(Counter(r["user_id"] for r in valid(rows)))


def deltas(rows, seconds) -> dict[tuple[int, int], int]:
    return dict(Counter((batch_ms(r["publish_time"], seconds), r["user_id"]) for r in valid(rows)))


def running(rows, seconds) -> list[tuple]:
    by_user = defaultdict(list)
    for (b, u), n in deltas(rows, seconds).items():
        by_user[u].append((b, n))
    out = []
    for u, items in by_user.items():
        acc = 0
        for b, n in sorted(items):
            acc += n
            out.append((b, u, acc))
    return out


KEY = ("project", "namespace", "kind", "user_id")


def key(r):
    return tuple(r[k] for k in KEY)


def stats_row(r):
    return (
        r["project"], r["namespace"], r["kind"], r["user_id"], r["num_actions"],
        micros(r["updated"]), r["note"], r["tier"],
    )


def upsert_target(stats, counted: dict[int, int], target, now_us) -> list[tuple]:
    """Stats table after setting the counted totals under ``target``."""
    out = []
    seen = set()
    for r in stats:
        k = key(r)
        if k[:3] == target and k[3] in counted:
            seen.add(k[3])
            out.append((*target, k[3], counted[k[3]], now_us, r["note"], r["tier"]))
        else:
            out.append(stats_row(r))
    for u, n in counted.items():
        if u not in seen:
            out.append((*target, u, n, now_us, None, None))
    return out


def upsert_changes(stats, changes: dict[tuple, tuple[int, int]]) -> list[tuple]:
    """Stats after setting (num_actions, updated_us) for each changed key."""
    out = []
    seen = set()
    for r in stats:
        k = key(r)
        if k in changes:
            seen.add(k)
            n, u = changes[k]
            out.append((*k, n, u, r["note"], r["tier"]))
        else:
            out.append(stats_row(r))
    for k, (n, u) in changes.items():
        if k not in seen:
            out.append((*k, n, u, None, None))
    return out


def multiset(rows) -> Counter:
    return Counter(tuple(r) for r in rows)
