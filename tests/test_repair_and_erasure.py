"""The entity store, repaired messages and erased users, against plain Python."""

import base64
import json
import os
from collections import Counter
from datetime import datetime, timezone

import pytest

from tallystream.config import JobConfig
from tallystream.operators.erasure import messages_without_users
from tallystream.operators.repair import repaired_messages, resend_repaired
from tallystream.plans import streams
from tallystream.schemas import MESSAGES, QUARANTINE, USER_STATS
from tallystream.sources.messages import read_messages, write_messages
from tests import model
from tests.conftest import data_root
from tests.helpers import rows

NOON = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)
CLOCK = JobConfig().now_ms


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


# Made-up bodies of faulty producers, and the event that each is repaired to.
BODIES = {
    '{"userId":"12","eventId":"view","timestamp":5}': (12, "view", 5),
    '{"userId":"007","eventId":null}': (7, None, None),
    '{"userId":1,"eventId":"view","timestamp":"5"}': (1, "view", None),
    '{"userId":1,"eventId":"view","timestamp":5.5}': (1, "view", None),
    '{"userId":1,"eventId":"view","timestamp":1.0}': (1, "view", None),
    '{"userId":"1","eventId":"view","timestamp":[5]}': (1, "view", None),
    '{"userId":"1","eventId":"view","timestamp":true}': (1, "view", None),
    '{"userId":1,"eventId":"view","timestamp":123456789012345678901}': None,
    '{"userId":"-1","eventId":"view"}': None,
    '{"userId":" 1","eventId":"view"}': None,
    '{"userId":"1\\n","eventId":"view"}': None,
    '{"userId":"","eventId":"view"}': None,
    '{"userId":"99999999999","eventId":"view"}': None,
    '{"userId":1.5,"eventId":"view"}': None,
    '{"userId":"1","eventId":5}': None,
    '{"userId":"1"}': None,
    '{"userId":"1","eventId":"view"} x': None,
    "": None,
}


def test_repaired_bodies(spark):
    made = [(str(i), str(i), NOON, text, "bad") for i, text in enumerate(BODIES)]
    got = {int(r.message_id): model.parse(model.decode(r.data)) for r in repaired_messages(spark.createDataFrame(made, QUARANTINE)).collect()}
    assert got == {i: event for i, event in enumerate(BODIES.values()) if event}


def test_nothing_is_sent_twice(spark, scratch):
    texts = ['{"userId":"1","eventId":"view"}'] * 2 + ["not JSON"] * 2
    bad = spark.createDataFrame([(t[:1], t[:1], NOON, t, "bad") for t in texts], QUARANTINE)
    write_messages(spark.createDataFrame([], MESSAGES), f"{scratch}/again")
    for _ in range(2):
        left = resend_repaired(bad, f"{scratch}/again")
        assert [r.payload for r in left.collect()] == ["not JSON"] * 2
        assert read_messages(spark, f"{scratch}/again").count() == 2


def _repaired_user(row):
    """The user of a bad message after its repair, else None."""
    try:
        value = json.loads(row["payload"], object_pairs_hook=model._no_dupes, parse_constant=model._reject)
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    user, time = value.get("userId"), value.get("timestamp")
    if isinstance(user, str) and user.isascii() and user.isdigit():
        value["userId"] = int(user)
    if not isinstance(time, int) or isinstance(time, bool):
        value.pop("timestamp", None)
    event = model.parse(json.dumps(value))
    return event and event[0]


def test_recount_repaired_messages(spark, folder):
    messages = model.classified(folder)
    repaired = Counter(u for u in (_repaired_user(r) for r in messages if r["status"] == "bad") if u is not None)
    assert repaired
    counted = model.totals(messages)
    target = JobConfig().target
    prefix = (target.project, target.namespace, target.kind)
    first = model.upsert_target(model.load(folder, "user_stats"), counted, prefix, CLOCK * 1000)
    later = {u: counted.get(u, 0) + n for u, n in repaired.items()}
    kept = {r[:4]: r for r in first}
    for u, n in later.items():
        kept[(*prefix, u)] = (*prefix, u, n, (CLOCK + 86_400_000) * 1000, *kept.get((*prefix, u), (None,) * 8)[6:])
    assert rows(streams.recount_repaired_messages(spark, folder)) == Counter(kept.values())


def test_bad_messages_that_name_an_erased_user(spark):
    # Made-up bodies; the first ones name user 7.
    naming = ["{'userId':7}", '{"userId" :\n"7","eventId":1}', '{"userId":7', '{"userId":7,"eventId":"view"}']
    others = ['{"userId":70', '{"userId":7.5}', '{"userId":"70"}', '{"userid":7}', '{"userId":17}', "7", '{"userId":1,"eventId":"\'userId\':7"}']
    data = [base64.b64encode(t.encode()).decode() for t in naming + others] + [None, "not base64!"]
    made = [(str(i), str(i), d, NOON, 0, 1, None) for i, d in enumerate(data)]
    left = messages_without_users(spark.createDataFrame(made, MESSAGES), [7])
    assert sorted(int(r.message_id) for r in left.collect()) == list(range(len(naming), len(data)))
