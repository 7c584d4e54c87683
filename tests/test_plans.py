"""Physical plans: no Python on the hot path, one parse per body, shuffles only where needed."""

import os
import re

import pytest

from tallystream.config import JobConfig
from tallystream.operators import stats
from tallystream.plans import batch
from tallystream.sources.tables import read_table
from tests.conftest import data_root

CFG = JobConfig()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def hash_exchanges(text: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", text))


@pytest.fixture(autouse=True)
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_total_count_parses_once_and_shuffles_once(spark, folder):
    text = plan(batch.total_actions_per_user(spark, folder))
    assert text.count("parseJson") == 1
    assert hash_exchanges(text) == 1
    assert "partial_count" in text
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|MapInPandas|PythonUDF)", text)
    assert "ReadSchema: struct<data:string>" in text


def test_no_python_in_the_streaming_counter_plan(spark, folder):
    from tallystream.operators.ingest import valid_events
    from tallystream.sources.tables import stream_table

    events = valid_events(stream_table(spark, folder, "messages"))
    totals = events.groupBy("user_id").count()
    text = totals._jdf.queryExecution().analyzed().toString()
    assert "PythonUDF" not in text and "pythonUDF" not in text


def test_target_upsert_reuses_the_aggregation_partitioning(spark, folder):
    totals = batch.total_actions_per_user(spark, folder)
    table = stats.upsert_target_totals(read_table(spark, folder, "user_stats"), totals, CFG.target, CFG.now_ms)
    text = plan(table)
    # One shuffle for the count, one for the stored rows of the prefix; none for the rest.
    assert hash_exchanges(text) == 2
    assert "EqualTo(project,actv-demo-41207)" in text


def test_lookup_pushes_the_prefix_to_the_scan(spark, folder):
    text = plan(batch.lookup_stats_or_default(spark, folder))
    assert "EqualTo(namespace,example)" in text


def test_compaction_shuffles_each_side_once(spark, folder):
    table = stats.compact_changelog(read_table(spark, folder, "user_stats"), read_table(spark, folder, "stat_changes"))
    assert hash_exchanges(plan(table)) == 2


def test_wide_inputs_are_not_spread(spark, scratch):
    from tallystream.sources.tables import spread_if_narrow

    target = spark.sparkContext.defaultParallelism
    spark.range(0, 10_000, numPartitions=target * 2).write.parquet(f"{scratch}/wide")
    wide = spark.read.parquet(f"{scratch}/wide")
    assert spread_if_narrow(wide) is wide
    narrow = wide.coalesce(1)
    assert spread_if_narrow(narrow).rdd.getNumPartitions() == target


def test_two_level_windows_do_not_recompute_their_input(spark, folder):
    running = plan(batch.running_action_totals(spark, folder))
    assert running.count("parseJson") == 0 and running.count("FileScan") == 2
    regressions = plan(batch.find_total_regressions(spark, folder))
    assert regressions.count("FileScan") == 1 and "ReusedExchange" in regressions


def test_user_share_reads_the_archive_once(spark, folder):
    text = plan(batch.user_share_of_messages(spark, folder))
    assert text.count("FileScan") == 1 and "ReusedExchange" in text and text.count("parseJson") == 1


def test_valid_and_bad_messages_come_from_one_parse(spark, folder):
    from tallystream.operators.ingest import checked_messages

    text = plan(checked_messages(read_table(spark, folder, "messages")))
    assert text.count("parseJson") == 1 and text.count("FileScan") == 1
