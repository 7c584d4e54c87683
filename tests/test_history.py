"""Event history, visits, retention and restored totals, against plain Python over all rows."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tallystream.operators import history, ingest
from tallystream.operators.stats import add_run_totals
from tallystream.plans import batch, streams
from tallystream.sources.tables import read_table
from tests.conftest import data_root

EVENTS = "message_id string, ack_id string, publish_time timestamp, user_id int, event_type string, ts_ms bigint"
NOON = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)  # a Sunday


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def events(spark, folder):
    rows = ingest.valid_events(read_table(spark, folder, "messages"))
    return [r.asDict() for r in rows.withColumn("arrival", F.unix_millis("publish_time")).collect()]


def first_deliveries(events):
    found = {}
    for e in sorted(events, key=lambda e: (e["publish_time"], e["ack_id"])):
        found.setdefault(e["message_id"], (e["user_id"], e["event_type"], e["arrival"] if e["ts_ms"] is None else e["ts_ms"]))
    return found


def visits(actions, pause=1_800_000):
    times, found = defaultdict(list), []
    for user, ts in actions:
        times[user].append(ts)
    for user, all_times in times.items():
        run = []
        for ts in sorted(all_times):
            if run and ts - run[-1] > pause:
                found.append((user, run[0], run[-1], len(run)))
                run = []
            run.append(ts)
        found.append((user, run[0], run[-1], len(run)))
    return sorted(found)


def test_loading_the_same_events_again_adds_no_rows(spark, scratch):
    rows = [("a", "2", NOON, 1, "late", 5), ("a", "1", NOON, 1, None, None), ("b", "3", NOON, 2, "x", 2**63 - 1), ("c", "4", NOON, 2, "x", -1)]
    loaded = spark.createDataFrame(rows, EVENTS)
    once = history.event_history(loaded)
    again = history.event_history(once.unionByName(loaded))
    want = {("a", None, 1772366400000), ("b", "x", 2**63 - 1), ("c", "x", -1)}
    for table in (once, again):
        assert {(r["message_id"], r["event_type"], r["ts_ms"]) for r in table.collect()} == want and table.count() == 3
    history.write_event_history(once, f"{scratch}/history")
    assert {d for d in os.listdir(f"{scratch}/history") if d.startswith("day")} == {
        "day=2026-03-01", "day=1969-12-31", "day=__HIVE_DEFAULT_PARTITION__"
    }


def test_visits_cross_midnight_and_bear_extreme_times(spark):
    day = 86_400_000
    # The pause of exactly half an hour over midnight does not part a visit; one more ms does.
    times = [-(2**63), -900_000, 900_000, 900_000, day - 1, day - 1 + 1_800_000, day + 3_600_000, 3 * day, 2**63 - 1]
    table = spark.createDataFrame([(1, t) for t in times], "user_id int, ts_ms bigint")
    assert sorted(map(tuple, history.user_sessions(table).collect())) == visits((1, t) for t in times)
    assert history.user_sessions(table.limit(0)).count() == 0


def test_restored_totals_add_up_the_runs(spark):
    def key(user):
        return ("p", "", "K", user)

    names = "project string, namespace string, kind string, user_id int, num_actions bigint"
    stored = spark.createDataFrame(
        [(*key(1), 10, NOON, "a", None), (*key(2), None, None, "b", None), (*key(3), 7, NOON, None, "t")],
        f"{names}, updated timestamp, note string, tier string",
    )
    late = NOON + timedelta(hours=1)
    log = [
        (*key(1), 4, late, "q1", 0), (*key(1), 6, NOON, "q1", 1), (*key(1), 6, NOON, "q1", 1),  # the clock ran backwards
        (*key(1), 2, NOON, "q2", 0), (*key(2), 3, NOON, "q2", 0), (*key(4), 1, NOON, "q2", 0),
    ]
    changes = spark.createDataFrame(log, f"{names}, emitted timestamp, query_id string, batch_id bigint")
    got = {r["user_id"]: (r["num_actions"], r["updated"].hour, r["note"], r["tier"]) for r in add_run_totals(stored, changes).collect()}
    assert got == {1: (18, 13, "a", None), 2: (3, 12, "b", None), 3: (7, 12, None, "t"), 4: (1, 12, None, None)}


def test_typed_events_count_like_their_messages(spark, folder):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in streams.count_typed_events(spark, folder).collect()}
    actions = Counter(r["user_id"] for r in read_table(spark, folder, "outgoing_actions").collect() if r["user_id"] is not None)
    for r in read_table(spark, folder, "user_stats").collect():
        if tuple(r)[:3] != ("actv-demo-41207", "example", "ExampleUserStats") or r["user_id"] not in actions:
            assert got.pop(tuple(r)[:4]) == tuple(r)[4:]
    assert {k[3]: v[0] for k, v in got.items()} == actions
