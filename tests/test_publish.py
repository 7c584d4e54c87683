"""Exports and round trips of the wire format."""

import base64
import json
import os
from collections import Counter

import pytest

from tallystream.config import JobConfig
from tallystream.plans import batch, streams
from tests import model
from tests.conftest import data_root
from tests.helpers import rows

CFG = JobConfig()


def folders():
    root = data_root()
    return [f for f in (f"{root}/sf0.01", f"{root}/odd") if os.path.isdir(f)]


def body(r):
    return json.dumps(
        {"userId": r["user_id"], "eventId": r["event_type"], "timestamp": r["ts_ms"]},
        ensure_ascii=False,
        separators=(",", ":"),
    )


@pytest.fixture(scope="module", params=folders(), ids=lambda f: os.path.basename(f))
def actions(request):
    return request.param, model.load(request.param, "outgoing_actions")


def test_encode_actions_json(spark, actions):
    folder, acts = actions
    assert rows(batch.encode_actions_json(spark, folder)) == Counter((a["action_id"], body(a)) for a in acts)


def test_golden_body(spark):
    df = spark.createDataFrame([(7, 1, "view", 1490159332314)], "action_id long, user_id int, event_type string, ts_ms long")
    from tallystream.operators.publish import encode_actions_json

    assert encode_actions_json(df).collect()[0][1] == '{"userId":1,"eventId":"view","timestamp":1490159332314}'


@pytest.mark.parametrize("job", [batch.publish_actions, streams.stream_publish_actions], ids=["batch", "stream"])
def test_publish(spark, actions, job):
    folder, acts = actions
    out = job(spark, folder).collect()
    assert len(out) == len(acts)
    assert len({m for m, _ in out}) == len(out) and all(m is not None for m, _ in out)
    assert all("\n" not in d for _, d in out)
    assert Counter(base64.b64decode(d).decode("utf-8") for _, d in out) == Counter(body(a) for a in acts)


def test_roundtrip_published_actions(spark, actions):
    folder, acts = actions
    want = Counter(
        (a["user_id"], a["event_type"], CFG.now_ms if a["ts_ms"] is None else a["ts_ms"])
        for a in acts
        if a["user_id"] is not None
    )
    assert rows(streams.roundtrip_published_actions(spark, folder)) == want


def test_republish_canonical_messages(spark, actions):
    folder, _ = actions
    msgs = model.classified(folder)
    want = Counter(
        (r["message_id"], body({**r, "ts_ms": CFG.now_ms if r["ts_ms"] is None else r["ts_ms"]})) for r in model.valid(msgs)
    )
    got = Counter((m, base64.b64decode(d).decode("utf-8")) for m, d in batch.republish_canonical_messages(spark, folder).collect())
    assert got == want


def test_stream_copies(spark, actions):
    folder, _ = actions
    msgs = model.load(folder, "messages")
    cols = ["message_id", "ack_id", "data", "publish_time", "receiver", "delivery_attempt"]
    want = Counter(tuple(model.micros(r[c]) if c == "publish_time" else r[c] for c in cols) for r in msgs)
    assert rows(streams.read_message_stream(spark, folder)) == want
    assert rows(streams.union_receiver_streams(spark, folder)) == Counter((r["message_id"], r["ack_id"], r["data"]) for r in msgs)
