"""Stats-store operators on small hand-made tables."""

from datetime import datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallystream.config import StatsTarget
from tallystream.operators import ingest, publish, stats
from tallystream.sources.stats_store import read_stats, write_stats_partitioned

STATS = (
    "project string, namespace string, kind string, user_id int, num_actions bigint, updated timestamp,"
    " note string, tier string"
)
T1 = datetime(2026, 1, 1, tzinfo=timezone.utc)
T1_NAIVE = T1.replace(tzinfo=None)
T2_MS = 2000
T2_NAIVE = datetime(1970, 1, 1, 0, 0, 2)


@pytest.fixture
def table(spark):
    # Keys that differ only by case, white space or an empty namespace, made up for the test.
    return spark.createDataFrame(
        [
            ("p", "example", "K", 1, 10, T1, "a", None),
            ("p", "", "K", 1, 5, T1, None, "t"),
            ("p", "Example", "K", 1, 6, T1, None, None),
            ("p", "example ", "K", 1, 7, T1, None, None),
            ("p", "example", "K", 2, None, None, "b", None),
        ],
        STATS,
    )


def as_dict(df):
    return {tuple(r)[:4]: tuple(r)[4:] for r in df.collect()}


def test_upsert_sets_inserts_keeps_and_is_idempotent(spark, table):
    changes = spark.createDataFrame([("p", "example", "K", 1, 4), ("p", "", "K", 3, 1)], "project string, namespace string, kind string, user_id int, num_actions bigint")
    once = stats.upsert_stats(table, changes, T2_MS)
    got = as_dict(once)
    assert got[("p", "example", "K", 1)] == (4, T2_NAIVE, "a", None)
    assert got[("p", "", "K", 3)] == (1, T2_NAIVE, None, None)
    assert got[("p", "", "K", 1)] == (5, T1_NAIVE, None, "t")
    assert got[("p", "Example", "K", 1)] == (6, T1_NAIVE, None, None)
    assert got[("p", "example ", "K", 1)] == (7, T1_NAIVE, None, None)
    assert got[("p", "example", "K", 2)] == (None, None, "b", None)
    assert len(got) == 6 == once.count()
    twice = stats.upsert_stats(once, changes, T2_MS)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_target_upsert_and_lookup_match_exact_keys(spark, table):
    totals = spark.createDataFrame([(1, 9), (4, 2)], "user_id int, num_actions bigint")
    target = StatsTarget("p", "", "K")
    got = as_dict(stats.upsert_target_totals(table, totals, target, T2_MS))
    assert got[("p", "", "K", 1)] == (9, T2_NAIVE, None, "t")
    assert got[("p", "", "K", 4)] == (2, T2_NAIVE, None, None)
    assert got[("p", "example", "K", 1)] == (10, T1_NAIVE, "a", None)
    keyed = stats.with_entity_key(totals, target)
    looked = {r["user_id"]: (r["num_actions"], r["created"]) for r in stats.lookup_or_default(keyed, table, T2_MS).collect()}
    assert looked == {1: (5, False), 4: (2, True)}


def test_compaction_orders_by_time_not_size(spark, table):
    changes = spark.createDataFrame(
        [
            ("q1", 5, "p", "example", "K", 1, 50, datetime(2026, 3, 2, tzinfo=timezone.utc)),
            ("q1", 5, "p", "example", "K", 1, 50, datetime(2026, 3, 2, tzinfo=timezone.utc)),
            ("q2", 0, "p", "example", "K", 1, 3, datetime(2026, 3, 3, tzinfo=timezone.utc)),
            ("q2", 1, "p", "", "K", 9, 1, datetime(2026, 3, 3, tzinfo=timezone.utc)),
        ],
        "query_id string, batch_id long, project string, namespace string, kind string, user_id int, num_actions bigint, emitted timestamp",
    )
    got = as_dict(stats.compact_changelog(table, changes))
    assert got[("p", "example", "K", 1)] == (3, datetime(2026, 3, 3), "a", None)
    assert got[("p", "", "K", 9)] == (1, datetime(2026, 3, 3), None, None)
    regress = stats.find_total_regressions(changes).collect()
    assert [(r["query_id"], r["previous"], r["num_actions"]) for r in regress] == [("q2", 50, 3)]


def test_partitioned_write_keeps_the_empty_namespace(spark, table, scratch):
    write_stats_partitioned(table, f"{scratch}/stats")
    for ns in ("", "example", "Example", "example "):
        part = read_stats(spark, f"{scratch}/stats", StatsTarget("p", ns, "K")).collect()
        assert part and all(r["namespace"] == ns for r in part)
    assert sorted(map(tuple, read_stats(spark, f"{scratch}/stats").collect())) == sorted(map(tuple, table.collect()))


TEXT = st.one_of(st.none(), st.text(st.characters(blacklist_categories=("Cs",)), max_size=40))
ACTION = st.tuples(st.integers(-(2**31), 2**31 - 1), TEXT, st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ACTION, min_size=1, max_size=20))
def test_encode_then_parse_is_the_identity(spark, actions):
    rows = [(i, u, e, t) for i, (u, e, t) in enumerate(actions)]
    df = spark.createDataFrame(rows, "action_id long, user_id int, event_type string, ts_ms long")
    messages = publish.actions_to_messages(df).withColumn("ack_id", F.col("message_id"))
    back = ingest.valid_events(messages, columns=["message_id", "user_id", "event_type", "ts_ms"]).collect()
    assert sorted((int(r[0]), r[1], r[2], r[3]) for r in back) == sorted(rows)


def test_compact_store_writes_a_new_base_and_refolding_changes_nothing(spark, table, scratch):
    from tallystream.sources.stats_store import compact_store, write_change_batch

    changes = spark.createDataFrame(
        [("p", "example", "K", 1, 12, datetime(2026, 3, 1, tzinfo=timezone.utc), datetime(2026, 3, 1, tzinfo=timezone.utc))],
        "project string, namespace string, kind string, user_id int, num_actions bigint, updated timestamp, emitted timestamp",
    )
    write_change_batch(changes, f"{scratch}/log", "run-1", 0)
    compact_store(spark, table, f"{scratch}/log", f"{scratch}/base-1")
    base = read_stats(spark, f"{scratch}/base-1")
    assert as_dict(base)[("p", "example", "K", 1)] == (12, datetime(2026, 3, 1), "a", None)
    compact_store(spark, base, f"{scratch}/log", f"{scratch}/base-2")
    assert sorted(map(tuple, read_stats(spark, f"{scratch}/base-2").collect())) == sorted(map(tuple, base.collect()))


def test_regressions_and_running_totals_across_chunks(spark):
    from tallystream.operators.counts import running_action_totals

    def at(minute):
        return datetime(2026, 3, 1, 0, minute, tzinfo=timezone.utc)

    # One key changing every minute across many one-minute chunks, restarted twice.
    rows = [("q1", b, "p", "example", "K", 1, b + 1, at(b)) for b in range(10)]
    rows += [("q2", b, "p", "example", "K", 1, b + 1, at(10 + b)) for b in range(5)]
    rows += [("q3", 0, "p", "example", "K", 1, 1, at(15)), ("q3", 0, "p", "example", "K", 1, 1, at(15))]
    changes = spark.createDataFrame(
        rows, "query_id string, batch_id long, project string, namespace string, kind string, user_id int, num_actions bigint, emitted timestamp"
    )
    for chunk in (60_000, 180_000, 86_400_000):
        got = [(r["query_id"], r["previous"], r["num_actions"]) for r in stats.find_total_regressions(changes, chunk_ms=chunk).collect()]
        assert sorted(got) == [("q2", 10, 1), ("q3", 5, 1)], chunk
    deltas = spark.createDataFrame([(b * 1000, u, 1 + (b + u) % 3) for b in range(20) for u in (1, 2) if (b * u) % 3 != 1], "batch_ms long, user_id int, delta long")
    acc, want = {}, set()
    for b, u, d in sorted(tuple(r) for r in deltas.collect()):
        acc[u] = acc.get(u, 0) + d
        want.add((b, u, acc[u]))
    for chunk in (1000, 3000, 7000, 86_400_000):
        assert {tuple(r) for r in running_action_totals(deltas, chunk_ms=chunk).collect()} == want, chunk


def test_partitioned_write_round_trips_awkward_key_values(spark, scratch):
    # Namespaces made up for the test, with characters that folder names must escape.
    names = ["a/b", "x=y", "50%", " lead", "ünï", "tab\there", "__HIVE_DEFAULT_PARTITION__", "~"]
    rows = [("p", ns, "K", i, i, T1, None, None) for i, ns in enumerate(names)]
    table = spark.createDataFrame(rows, STATS)
    write_stats_partitioned(table, f"{scratch}/stats")
    for i, ns in enumerate(names):
        got = read_stats(spark, f"{scratch}/stats", StatsTarget("p", ns, "K")).collect()
        assert [(r["namespace"], r["user_id"]) for r in got] == [(ns, i)], ns
