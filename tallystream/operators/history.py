"""The lasting record of what users did: one row per message, visits and weekly retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000
WEEK_MS = 7 * DAY_MS
FIRST_MONDAY_MS = 4 * DAY_MS  # 1970-01-05
# Times that have a date between the years 1 and 9999.
DATED_MS = (-62_135_596_800_000, 253_402_300_799_999)


def event_history(events: DataFrame) -> DataFrame:
    """One row per message id, however often the message was delivered or stored.

    Of several rows the earliest delivery counts, then the smaller ack id. An event without a
    time gets that of its arrival. Applied to its own result and the same events again, it
    gives the same rows.
    """
    row = F.struct("ack_id", "publish_time", "user_id", "event_type", F.coalesce("ts_ms", F.unix_millis("publish_time")).alias("ts_ms"))
    first = F.min_by(row, F.struct("publish_time", "ack_id"))
    return events.groupBy("message_id").agg(first.alias("_first")).select("message_id", "_first.*")


def utc_day(ts_ms: Column) -> Column:
    """The UTC date of a time in epoch ms; null outside the years 1 to 9999."""
    return F.when(ts_ms.between(*DATED_MS), F.date_from_unix_date(F.floor(ts_ms / F.lit(DAY_MS)).cast("int")))


def write_event_history(history: DataFrame, path: str) -> None:
    """Write the table in one folder for each UTC day of the action.

    Rows are gathered by day, so that a day has few files; Spark splits large days again.
    """
    days = history.withColumn("day", utc_day(F.col("ts_ms")))
    days.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(path)


def _sessions(parts: DataFrame, by: list[str], pause_ms: int) -> DataFrame:
    """Join the ``parts`` (start_ms, end_ms, num_actions) of each group that no long pause separates."""
    ordered = Window.partitionBy(*by).orderBy("start_ms")
    wide = "decimal(20,0)"  # times may lie further apart than a bigint holds
    pause = F.col("start_ms").cast(wide) - F.lag("end_ms").over(ordered).cast(wide)
    numbered = parts.withColumn("_new", F.when(pause > pause_ms, 1).otherwise(0)).withColumn("_session", F.sum("_new").over(ordered))
    return numbered.groupBy(*by, "_session").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("num_actions").alias("num_actions")
    ).drop("_session")


def user_sessions(history: DataFrame, pause_ms: int = 1_800_000) -> DataFrame:
    """Visits: runs of a user's actions without a pause of more than ``pause_ms``.

    Actions are grouped within each user's day first, and what is left of the days is joined
    then. So a user with very many actions spreads over as many tasks as days.
    """
    actions = history.groupBy("user_id", "ts_ms").agg(F.count("*").alias("num_actions"))
    daily = actions.select("user_id", F.expr(f"ts_ms div {DAY_MS}").alias("_day"), F.col("ts_ms").alias("start_ms"), F.col("ts_ms").alias("end_ms"), "num_actions")
    parts = _sessions(daily, ["user_id", "_day"], pause_ms).drop("_day")
    return _sessions(parts, ["user_id"], pause_ms).select("user_id", "start_ms", "end_ms", "num_actions")


def weekly_retention(events: DataFrame) -> DataFrame:
    """Of the users first active in a week (from Monday, UTC): how many were in each later one.

    Arrival counts, not the action's own time. Each task keeps a user's weeks once, so one
    shuffle by user carries no more than that.
    """
    arrival = F.unix_millis("publish_time")
    monday = arrival - F.pmod(arrival - F.lit(FIRST_MONDAY_MS), F.lit(WEEK_MS))
    weeks = events.select("user_id", monday.alias("week")).groupBy("user_id").agg(F.collect_set("week").alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
    return active.groupBy(
        utc_day(F.col("cohort")).alias("cohort_week"),
        ((F.col("week") - F.col("cohort")) / F.lit(WEEK_MS)).cast("int").alias("weeks_later"),
    ).agg(F.count("*").alias("users"))
