"""Per-user action counts: per arrival batch, all-time, running, merged and approximate.

Action type and event time never matter: only arrival and user are read, and every
delivery counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions import arrival_batch_ms


def assign_batches(df: DataFrame, seconds: int = 10, arrival: str = "publish_time") -> DataFrame:
    """Add ``batch_ms``: the tumbling arrival-time window of ``seconds`` holding each row."""
    return df.withColumn("batch_ms", arrival_batch_ms(F.col(arrival), seconds))


def count_actions_per_batch(events: DataFrame) -> DataFrame:
    """One row per (batch_ms, user_id) present, ``delta`` = events in that batch.

    Partial counts are combined map-side before the shuffle, so a hot user sends one row
    per task and batch, not one per event.
    """
    return events.groupBy("batch_ms", "user_id").agg(F.count(F.lit(1)).alias("delta"))


def total_actions_per_user(events: DataFrame) -> DataFrame:
    """All-time number of events per user; users without events get no row."""
    return events.groupBy("user_id").agg(F.count(F.lit(1)).alias("num_actions"))


def user_share_of_messages(totals: DataFrame) -> DataFrame:
    """Each user's share of all valid events, to spot a hot key before it skews a job.

    The overall total is a scalar subquery, computed once by its own small aggregation and
    used as a value, so no row is joined with another and nothing goes through one task.
    """
    overall = totals.select(F.sum("num_actions")).scalar()
    return totals.select("user_id", "num_actions", (F.col("num_actions") / overall).cast("double").alias("share"))


def partial_counts(events: DataFrame, part: str) -> DataFrame:
    """Counts per user within each value of ``part`` (for example one per reader)."""
    return events.groupBy(part, "user_id").agg(F.count(F.lit(1)).alias("num_actions"))


def merge_action_counts(*partials: DataFrame) -> DataFrame:
    """Add partial per-user counts from any number of inputs; a missing side counts 0.

    Associative and commutative: any grouping or order of the partials gives the same rows.
    """
    if not partials:
        raise ValueError("merge_action_counts needs at least one input")
    rows = partials[0].select("user_id", "num_actions")
    for other in partials[1:]:
        rows = rows.unionByName(other.select("user_id", "num_actions"))
    return rows.groupBy("user_id").agg(F.sum("num_actions").cast("bigint").alias("num_actions"))


def count_updated_users(deltas: DataFrame) -> DataFrame:
    """Heartbeat per batch: distinct users whose total changed, from per-batch counts."""
    return deltas.groupBy("batch_ms").agg(F.count(F.lit(1)).alias("users_updated"))


def _chunk(ts_ms, chunk_ms: int):
    if chunk_ms <= 0:
        raise ValueError("chunk length must be positive")
    return ts_ms - F.pmod(ts_ms, F.lit(chunk_ms))


def running_action_totals(deltas: DataFrame, chunk_ms: int = 86_400_000) -> DataFrame:
    """All-time count per user after each batch in which the user acted.

    A prefix sum in two levels, so no task holds more than one time chunk of a user, however
    hot the user: the running sum within (user, chunk of ``chunk_ms``), plus the sum of the
    user's earlier chunks, taken from one row per (user, chunk). ``deltas`` is read twice,
    so pass a stored table (or a checkpoint) rather than a plan that recomputes its input.
    """
    rows = deltas.select("batch_ms", "user_id", "delta").withColumn("_chunk", _chunk(F.col("batch_ms"), chunk_ms))
    inside = Window.partitionBy("user_id", "_chunk").orderBy("batch_ms").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = rows.withColumn("_inside", F.sum("delta").over(inside))
    sums = rows.groupBy("user_id", "_chunk").agg(F.sum("delta").alias("_sum"))
    earlier = Window.partitionBy("user_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("user_id", "_chunk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    joined = rows.join(offsets, ["user_id", "_chunk"])
    return joined.select("batch_ms", "user_id", (F.col("_offset") + F.col("_inside")).cast("bigint").alias("num_actions"))


def _distinct_users(lg_k: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("approx_users")


def approx_users_per_batch(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per batch with HyperLogLog sketches of ``2 ** lg_k`` buckets.

    The standard error is about ``1.04 / sqrt(2 ** lg_k)``: 0.8% by default.
    """
    return events.groupBy("batch_ms").agg(_distinct_users(lg_k))


def approx_distinct_users(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """One row: estimated distinct users overall; the sketches merge in a single small task."""
    return events.agg(_distinct_users(lg_k))
