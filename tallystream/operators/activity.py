"""Active users over rolling periods, action funnels, and totals as of each action."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.config import StatsTarget
from tallystream.operators.history import DAY_MS, utc_day
from tallystream.operators.stats import in_target

PERIODS = (1, 7, 28)  # days


def active_days(events: DataFrame) -> DataFrame:
    """(user_id, day) for each UTC day on which an event of the user arrived."""
    return events.select("user_id", utc_day(F.unix_millis("publish_time")).alias("day")).distinct()


def last_active_days(days: DataFrame, last_seen: DataFrame | None = None) -> DataFrame:
    """(user_id, day) with each user's latest day, of ``days`` and of an earlier such table.

    This is all that the figures of later days need to know about earlier ones.
    """
    both = days if last_seen is None else days.unionByName(last_seen)
    return both.groupBy("user_id").agg(F.max("day").alias("day"))


def rolling_active_users(days: DataFrame, last_seen: DataFrame | None = None, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """``day`` and ``users_<n>d``, the distinct users active in the ``n`` days that end with it.

    There is a row for each day from the first to the last one of ``days`` (user_id, day), or
    from the one after ``last_seen`` where that is given (see :func:`last_active_days`). Rows of
    ``days`` that are not later than that are ignored, so a day counts once it is complete.

    An active day makes its user count until the period is over or the user's next active day
    takes over, so each one adds a rise and a fall for each period, whatever its length.
    """
    seen = days.withColumn("old", F.lit(False))
    bounds = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    if last_seen is not None:
        known = last_seen.agg(F.max("day").alias("known"))
        seen = seen.crossJoin(F.broadcast(known)).where("known is null or day > known").drop("known")  # one row
        seen = seen.unionByName(last_seen.withColumn("old", F.lit(True)))
        bounds = bounds.crossJoin(F.broadcast(known)).select(F.coalesce(F.date_add("known", 1), "first").alias("first"), "last")
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    spans = seen.withColumn("next", following)
    edges = []
    for n in periods:
        end = F.least(F.date_add("day", n), F.coalesce("next", F.date_add("day", n)))
        edges += [F.struct(F.col("day").alias("at"), F.lit(n).alias("n"), F.lit(1).alias("change"))]
        edges += [F.struct(end.alias("at"), F.lit(n).alias("n"), F.lit(-1).alias("change"))]
    changes = spans.select(F.inline(F.array(*edges)))
    daily = changes.groupBy("at").agg(*[F.sum(F.when(F.col("n") == n, F.col("change")).otherwise(0)).alias(f"c{n}") for n in periods])
    calendar = bounds.where("first <= last").select(F.explode(F.sequence("first", "last")).alias("at"), F.lit(True).alias("wanted"))
    # One row for each day from here on, so a single running sum will do.
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.sum(F.coalesce(f"c{n}", F.lit(0))).over(so_far).cast("bigint").alias(f"users_{n}d") for n in periods]
    return daily.join(calendar, "at", "full").select(F.col("at").alias("day"), "wanted", *sums).where("wanted").drop("wanted")


def action_funnel(history: DataFrame, steps: tuple[str, ...] = ("view", "like", "comment"), within_ms: int = DAY_MS) -> DataFrame:
    """``day_ms``, ``event_type``, ``users``: how many users got as far as each of the ``steps``.

    A chain starts with any first step and belongs to its UTC day. Each further step comes later
    than the one before it, and all lie within ``within_ms`` of the first. Step names compare
    exactly and other actions do not matter. Days without a first step have no rows.

    A user's actions are dealt out by periods of that length. An action also serves the period
    before its own, so every chain lies in one part, and a user with very many actions is spread
    over as many tasks as there are periods.
    """
    period = F.floor(F.col("ts_ms") / F.lit(within_ms)).cast("bigint")
    first = F.col("event_type") == steps[0]
    actions = history.where(F.col("event_type").isin(*steps)).select("user_id", "event_type", "ts_ms").distinct()
    parts = actions.withColumn("part", F.explode(F.when(first, F.array(period)).otherwise(F.array(period, period - 1))))
    later = Window.partitionBy("user_id", "part").orderBy(F.desc("ts_ms")).rangeBetween(Window.unboundedPreceding, -1)
    # From the last step backwards: the earliest times at which the rest of the chain can be done.
    rest = F.array().cast("array<bigint>")
    for i in range(len(steps) - 1, 0, -1):
        parts = parts.withColumn("rest", rest)
        done = F.when(F.col("event_type") == steps[i], F.concat(F.array("ts_ms"), "rest"))
        rest = F.coalesce(F.min(done).over(later), F.array().cast("array<bigint>"))
    parts = parts.withColumn("rest", rest).where(first)
    reached = F.size(F.filter("rest", lambda t: t - F.col("ts_ms") <= within_ms)) + 1
    day = F.col("ts_ms") - F.pmod("ts_ms", F.lit(DAY_MS))
    users = parts.groupBy(day.alias("day_ms"), "user_id").agg(F.max(reached).alias("reached"))
    counts = [F.struct(F.lit(s).alias("event_type"), F.count_if(F.col("reached") > i).alias("users")) for i, s in enumerate(steps)]
    return users.groupBy("day_ms").agg(F.array(*counts).alias("steps")).select("day_ms", F.inline("steps"))


def totals_at_actions(actions: DataFrame, stats: DataFrame, changes: DataFrame, target: StatsTarget) -> DataFrame:
    """``action_id``, ``user_id``, ``ts_ms`` and ``total``: what the user's stored total was at that moment.

    It is that of the latest of ``changes`` emitted by then, on a tie that of the later batch and
    then the larger one. Before the first change it is the one in ``stats`` if written by then,
    else null, as for actions without user or time. Totals of other targets never serve.

    A user's actions and changes are ordered within each day first; what a day starts with comes
    from one row for each earlier day. So a very active user spreads over as many tasks as days.
    """
    # A change serves all whole milliseconds from the next one on.
    log = changes.where(in_target(target)).select(
        "user_id", F.ceil(F.unix_micros("emitted") / F.lit(1000)).cast("bigint").alias("at"), F.lit(0).alias("kind"),
        F.unix_micros("emitted").alias("us"), "batch_id", F.col("num_actions").alias("total"), F.lit(None).cast("bigint").alias("action_id"),
    )
    nothing = F.lit(None).cast("bigint")
    timed = actions.where("user_id is not null and ts_ms is not null").select(
        "user_id", F.col("ts_ms").alias("at"), F.lit(1).alias("kind"),
        nothing.alias("us"), nothing.alias("batch_id"), nothing.alias("total"), "action_id",
    )
    rows = log.unionByName(timed).withColumn("day", F.expr(f"at div {DAY_MS} - if(at % {DAY_MS} < 0, 1, 0)"))
    order = ["at", "kind", "us", "batch_id", "total"]
    today = Window.partitionBy("user_id", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("today", F.last("total", ignorenulls=True).over(today)).where("kind = 1")
    ends = rows.groupBy("user_id", "day").agg(F.max(F.when(F.col("kind") == 0, F.struct(*order))).alias("end"))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("user_id", "day", F.last("end.total", ignorenulls=True).over(before).alias("before"))
    stored = stats.where(in_target(target)).select("user_id", F.col("num_actions").alias("stored"), F.unix_micros("updated").alias("written"))
    in_time = F.ceil(F.col("written") / F.lit(1000)) <= F.col("at")
    known = found.join(starts, ["user_id", "day"]).join(stored, "user_id", "left").select(
        "action_id", "user_id", F.col("at").alias("ts_ms"), F.coalesce("today", "before", F.when(in_time, F.col("stored"))).alias("total")
    )
    rest = actions.where("user_id is null or ts_ms is null").select("action_id", "user_id", "ts_ms", nothing.alias("total"))
    return known.unionByName(rest)
