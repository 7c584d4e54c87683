"""Active users, funnels, totals at actions, pruned logs and finished visits, against plain Python."""

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tallystream.config import StatsTarget
from tallystream.operators import activity, ingest
from tallystream.operators.history import event_history
from tallystream.plans import streams
from tallystream.sources.messages import read_messages, write_messages
from tallystream.sources.tables import read_table
from tallystream.streaming.visits import VISITS, report_finished_visits
from tests.conftest import data_root

DAY = 86_400_000
NOON = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)
TARGET = StatsTarget("p", "n", "K")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def arrivals(spark, folder):
    """(arrival in epoch ms, user or None) of all messages."""
    rows = ingest.classify_messages(read_table(spark, folder, "messages"))
    user = F.when(F.col("status") == ingest.VALID, F.col("user_id"))
    return sorted(((r[0], r[1]) for r in rows.select(F.unix_millis("publish_time"), user).collect()), key=lambda r: r[0])


def funnel(rows, within=DAY):
    users = defaultdict(lambda: [set(), set(), set()])
    for user, kind, ts in rows:
        if kind == "view":
            likes = [t for u, k, t in rows if u == user and k == "like" and ts < t <= ts + within]
            comments = [t for u, k, t in rows if u == user and k == "comment" and likes and min(likes) < t <= ts + within]
            for reached, found in zip(users[ts // DAY * DAY], (True, likes, comments), strict=True):
                if found:
                    reached.add(user)
    return sorted((day, kind, len(s)) for day, sets in users.items() for kind, s in zip(("view", "like", "comment"), sets, strict=True))


def test_funnel_bounds_and_ties(spark):
    pick = random.Random(3)
    times = [0, 1, 1, 5, DAY - 1, DAY, DAY + 1, 2 * DAY, -1, -DAY]
    rows = [(pick.randrange(4), pick.choice(["view", "like", "comment", "Like", None]), pick.choice(times)) for _ in range(60)]
    table = spark.createDataFrame(rows, "user_id int, event_type string, ts_ms bigint")
    assert sorted(map(tuple, activity.action_funnel(table).collect())) == funnel(rows)
    assert sorted(map(tuple, activity.action_funnel(table, within_ms=5).collect())) == funnel(rows, 5)


def test_totals_at_actions(spark):
    pick = random.Random(5)
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    key = ("p", "n", "K")
    moments = [timedelta(days=pick.randrange(4), microseconds=pick.choice([0, 1, 999, 1000, 1001, 5000])) for _ in range(60)]
    log = [("q", pick.randrange(3), *(key if i % 9 else ("p", "", "K")), pick.randrange(3), i, start + m) for i, m in enumerate(moments)]
    stored = [(*key, u, 1000 + u, start + timedelta(microseconds=1500) if u else None, None, None) for u in (0, 2, 7)]
    ms = int(start.timestamp() * 1000)
    actions = [(i, pick.choice([0, 1, 2, 7, None]), "x", pick.choice([None, ms - 1, *range(ms, ms + 7), ms + DAY, ms + 2 * DAY + 1])) for i in range(120)]

    def total(user, ts):
        if user is None or ts is None:
            return None
        now = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=ts)
        past = [(r[7], r[1], r[6]) for r in log if r[2:5] == key and r[5] == user and r[7] <= now]
        return max(past)[2] if past else next((s[4] for s in stored if s[3] == user and s[5] and s[5] <= now), None)

    changes = "query_id string, batch_id bigint, project string, namespace string, kind string, user_id int, num_actions bigint, emitted timestamp"
    table = "project string, namespace string, kind string, user_id int, num_actions bigint, updated timestamp, note string, tier string"
    got = activity.totals_at_actions(
        spark.createDataFrame(actions, "action_id bigint, user_id int, event_type string, ts_ms bigint"),
        spark.createDataFrame(stored, table), spark.createDataFrame(log + log[:5], changes), TARGET,
    )
    assert sorted(map(tuple, got.collect())) == [(i, u, ts, total(u, ts)) for i, u, _, ts in actions]


def over(arrivals, pause=1_800_000):
    times = defaultdict(list)
    for ms, user in arrivals:
        if user is not None:
            times[user].append(ms)
    found = []
    for user, all_times in times.items():
        run = [all_times[0]]
        for ms in [*all_times[1:], None]:
            if ms is None or ms - run[-1] > pause:
                found.append((user, run[0], run[-1], len(run)))
                run = []
            run.append(ms)
    return sorted(v for v in found if arrivals[-1][0] - v[2] > pause)


def test_finished_visits(spark, folder, arrivals):
    assert sorted(map(tuple, streams.report_finished_visits(spark, folder).collect())) == over(arrivals)


def test_visits_are_reported_once_across_restarts(spark, folder, arrivals, scratch):
    messages = read_table(spark, folder, "messages")
    cuts = [0, arrivals[len(arrivals) // 3][0], arrivals[len(arrivals) // 2][0], arrivals[-1][0] + 1]
    for start, end in zip(cuts, cuts[1:], strict=False):
        write_messages(messages.where(F.unix_millis("publish_time").between(start, end - 1)), f"{scratch}/landing")
        waiting = read_messages(spark, f"{scratch}/landing", stream=True)
        report_finished_visits(spark, waiting, path=f"{scratch}/visits", checkpoint=f"{scratch}/checkpoint", state_partitions=2)
    assert sorted(map(tuple, spark.read.schema(VISITS).parquet(f"{scratch}/visits").collect())) == over(arrivals)
