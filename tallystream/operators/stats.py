"""The keyed stats table: addressing, lookup, upsert, compaction of changes and checks.

Keys are (project, namespace, kind, user_id) and compare exactly: case and white space
matter, and the empty namespace is a value of its own. Properties the counting job does
not own (``note``, ``tier``) travel with the stored row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.config import StatsTarget
from tallystream.schemas import KEY, PREFIX, STATS_COLUMNS


def _ms_to_ts(value: Column | int) -> Column:
    col = value if isinstance(value, Column) else F.lit(value)
    return F.timestamp_millis(col)


def in_target(target: StatsTarget) -> Column:
    return (
        (F.col("project") == F.lit(target.project))
        & (F.col("namespace") == F.lit(target.namespace))
        & (F.col("kind") == F.lit(target.kind))
    )


def with_entity_key(totals: DataFrame, target: StatsTarget) -> DataFrame:
    """Address per-user totals by the store key; values are used exactly as given."""
    return totals.select(
        F.lit(target.project).alias("project"),
        F.lit(target.namespace).alias("namespace"),
        F.lit(target.kind).alias("kind"),
        F.col("user_id").cast("int"),
        F.col("num_actions").cast("bigint"),
    )


def lookup_or_default(
    changes: DataFrame, stats: DataFrame, now_ms: Column | int, target: StatsTarget | None = None
) -> DataFrame:
    """Each change with its stored entity: a hit returns the stored row unchanged
    (``created`` false), a miss a new row with the incoming total and ``now``.

    One join replaces one store request per changed key. A marker column tells a miss from
    a stored row whose values are null. When all changes share one key prefix, pass it as
    ``target``: the stored side is then filtered at the scan (or pruned to its folder).
    """
    if target is not None:
        stats = stats.where(in_target(target))
    stored = stats.select(
        *KEY,
        F.col("num_actions").alias("_stored_n"),
        F.col("updated").alias("_stored_u"),
        "note",
        "tier",
        F.lit(True).alias("_found"),
    )
    joined = changes.select(*KEY, "num_actions").join(stored, KEY, "left")
    created = F.col("_found").isNull()
    return joined.select(
        *KEY,
        F.when(created, F.col("num_actions")).otherwise(F.col("_stored_n")).alias("num_actions"),
        F.when(created, _ms_to_ts(now_ms)).otherwise(F.col("_stored_u")).alias("updated"),
        "note",
        "tier",
        created.alias("created"),
    )


def upsert_stats(stats: DataFrame, changes: DataFrame, updated: Column | int) -> DataFrame:
    """Apply changed totals to the stats table and return the whole new table.

    For each changed key ``num_actions`` is set (not added) and ``updated`` set to
    ``updated`` (epoch ms, or a column of ``changes``); missing keys are inserted with null
    properties; every other row and property is kept and nothing is deleted. ``changes``
    must hold one row per key. Applying the same changes twice gives the same table. One full
    outer join does it, so both inputs are computed once.
    """
    upd = updated if isinstance(updated, Column) else _ms_to_ts(updated)
    marked = changes.select(
        *KEY,
        F.col("num_actions").cast("bigint").alias("_new_n"),
        upd.cast("timestamp").alias("_new_u"),
        F.lit(True).alias("_hit"),
    )
    hit = F.col("_hit").isNotNull()
    return stats.select(*STATS_COLUMNS).join(marked, KEY, "full").select(
        *KEY,
        F.when(hit, F.col("_new_n")).otherwise(F.col("num_actions")).alias("num_actions"),
        F.when(hit, F.col("_new_u")).otherwise(F.col("updated")).alias("updated"),
        "note",
        "tier",
    )


def upsert_target_totals(stats: DataFrame, totals: DataFrame, target: StatsTarget, now_ms: Column | int) -> DataFrame:
    """Write all-time totals per user under one key prefix into the stats table.

    Rows outside the prefix pass through untouched without a shuffle. Inside it, the join
    is on ``user_id`` alone, so the totals keep the partitioning of their aggregation and
    only the stored rows of the prefix are shuffled.
    """
    stats = stats.select(*STATS_COLUMNS)
    keep = stats.where(~in_target(target))
    mine = stats.where(in_target(target)).drop(*PREFIX)
    new = totals.select("user_id", F.col("num_actions").cast("bigint").alias("_new_n"), F.lit(True).alias("_hit"))
    joined = mine.join(new, "user_id", "full")
    hit = F.col("_hit").isNotNull()
    merged = joined.select(
        F.lit(target.project).alias("project"),
        F.lit(target.namespace).alias("namespace"),
        F.lit(target.kind).alias("kind"),
        "user_id",
        F.when(hit, F.col("_new_n")).otherwise(F.col("num_actions")).alias("num_actions"),
        F.when(hit, _ms_to_ts(now_ms)).otherwise(F.col("updated")).alias("updated"),
        "note",
        "tier",
    )
    return keep.unionByName(merged)


def updated_rows(stats: DataFrame, totals: DataFrame, target: StatsTarget, now_ms: Column | int) -> DataFrame:
    """The rows an upsert of ``totals`` under ``target`` writes: one per counted user, with
    the new total, ``updated`` = now, and the stored row's other properties (else null)."""
    stored = stats.where(in_target(target)).select("user_id", "note", "tier")
    rows = totals.select("user_id", F.col("num_actions").cast("bigint")).join(stored, "user_id", "left")
    return rows.select(
        F.lit(target.project).alias("project"),
        F.lit(target.namespace).alias("namespace"),
        F.lit(target.kind).alias("kind"),
        "user_id",
        "num_actions",
        _ms_to_ts(now_ms).alias("updated"),
        "note",
        "tier",
    )


def latest_per_key(changes: DataFrame, order: list[str], keep: list[str], per: tuple[str, ...] = ()) -> DataFrame:
    """For each key (and value of ``per``), the ``keep`` columns of its greatest row by
    ``order`` (lexicographic).

    ``max_by`` over a struct is an ordinary aggregate, so replays and hot keys are combined
    map-side before the shuffle.
    """
    best = F.max_by(F.struct(*keep), F.struct(*order))
    return changes.groupBy(*KEY, *per).agg(best.alias("_best")).select(*KEY, *per, *[F.col(f"_best.{c}").alias(c) for c in keep])


def compact_changelog(
    stats: DataFrame,
    changes: DataFrame,
    *,
    order: tuple[str, ...] = ("emitted", "batch_id", "num_actions"),
    updated: str = "emitted",
) -> DataFrame:
    """Fold a change log into the stats table: the current total per key.

    The latest change of a key (greatest ``order``) sets ``num_actions`` and ``updated``;
    replayed rows change nothing, and a later run's smaller total wins over an earlier
    larger one because only time orders changes.
    """
    keep = ["num_actions"] if updated == "num_actions" else ["num_actions", updated]
    latest = latest_per_key(changes, list(order), keep)
    # The latest changes are grouped by key already, so the full join shuffles only the table.
    return upsert_stats(stats, latest, F.col(updated))


def add_run_totals(stats: DataFrame, changes: DataFrame) -> DataFrame:
    """The stats table with the totals of all runs in a change log added to the stored ones.

    For runs that each counted from zero over messages of their own, as after restarts without
    a checkpoint. ``stats`` is the table from before the first of them; a missing row or value
    counts 0. A run's total is that of its greatest batch, so replayed rows change nothing.
    """
    last = F.max_by("num_actions", F.struct("batch_id", "emitted", "num_actions"))
    runs = changes.groupBy(*KEY, "query_id").agg(last.alias("_run"), F.max("emitted").alias("_emitted"))
    counted = runs.groupBy(*KEY).agg(F.sum("_run").alias("_counted"), F.max("_emitted").alias("_emitted"))
    hit = F.col("_counted").isNotNull()
    return stats.select(*STATS_COLUMNS).join(counted, KEY, "full").select(
        *KEY,
        F.when(hit, F.coalesce("num_actions", F.lit(0)) + F.col("_counted")).otherwise(F.col("num_actions")).alias("num_actions"),
        F.when(hit, F.col("_emitted")).otherwise(F.col("updated")).alias("updated"),
        "note",
        "tier",
    )


def prune_changes(changes: DataFrame) -> DataFrame:
    """The rows of a change log that later compaction and restoring need: two a day at most.

    For each run, key and UTC day of ``emitted`` these are the row with the greatest batch and the
    one written last, which often are one. Pruning again changes nothing. A hot key sends one row
    from each task.
    """
    day = F.floor(F.unix_micros("emitted") / F.lit(86_400_000_000)).cast("bigint")
    row = F.struct(*changes.columns)
    by_batch = F.max_by(row, F.struct("batch_id", "emitted", "num_actions"))
    by_time = F.max_by(row, F.struct("emitted", "batch_id", "num_actions"))
    kept = changes.groupBy("query_id", *KEY, day.alias("_day")).agg(F.array_distinct(F.array(by_batch, by_time)).alias("_rows"))
    return kept.select(F.inline("_rows"))


def latest_batch_changes(changes: DataFrame, query_id: str | None = None, batch_id: int | None = None) -> DataFrame:
    """The changes of one micro-batch, one row per key (latest ``emitted``, then greatest total).

    ``query_id`` and ``batch_id`` each narrow the log if given; the newest batch of what
    remains is taken, found by a one-row aggregate that is joined back (broadcast).
    """
    if query_id is not None:
        changes = changes.where(F.col("query_id") == query_id)
    if batch_id is not None:
        changes = changes.where(F.col("batch_id") == batch_id)
    if query_id is not None and batch_id is not None:
        rows = changes
    else:
        newest = changes.agg(
            F.max_by(F.struct("query_id", "batch_id"), F.struct("emitted", "batch_id", "query_id")).alias("b")
        ).select(F.col("b.query_id").alias("query_id"), F.col("b.batch_id").alias("batch_id"))
        rows = changes.join(F.broadcast(newest), ["query_id", "batch_id"], "left_semi")
    return latest_per_key(rows, ["emitted", "num_actions"], ["num_actions", "emitted"])


def reconcile_totals(stats: DataFrame, totals: DataFrame, target: StatsTarget) -> DataFrame:
    """Users whose stored total under ``target`` differs from the recounted one.

    ``stored`` is null without an entity or value and always differs; ``counted`` is 0 for a
    user without events.
    """
    stored = stats.where(in_target(target)).select("user_id", F.col("num_actions").alias("stored"))
    counted = totals.select("user_id", F.col("num_actions").alias("counted"))
    both = stored.join(counted, "user_id", "full").withColumn("counted", F.coalesce("counted", F.lit(0)).cast("bigint"))
    return both.where(F.col("stored").isNull() | (F.col("stored") != F.col("counted"))).select(
        "user_id", "stored", "counted"
    )


def find_total_regressions(changes: DataFrame, chunk_ms: int = 86_400_000) -> DataFrame:
    """Changes whose total fell below the key's previous change, the mark of a restart
    without checkpoint.

    A key's distinct rows are ordered by emitted, batch id, total (then run id); identical
    replays count once. The comparison runs in two levels, so no task holds more than one
    time chunk (``chunk_ms`` of emitted time) of a key, however hot the key: the previous
    row within (key, chunk), and for a chunk's first row the last total of the key's nearest
    earlier chunk, taken from one row per (key, chunk).
    """
    cols = [*KEY, "query_id", "batch_id", "emitted", "num_actions"]
    order = ["emitted", "batch_id", "num_actions", "query_id"]
    # Key and order columns are never null in a change log; stating it once keeps both uses
    # of ``rows`` identical (the join would infer it for one side only), so Spark reads and
    # shuffles the log once.
    not_null = [F.col(c).isNotNull() for c in cols]
    rows = changes.select(*cols).where(reduce(lambda a, b: a & b, not_null))
    rows = rows.dropDuplicates(cols).withColumn("_chunk", _chunk_of(F.col("emitted"), chunk_ms))
    inside = Window.partitionBy(*KEY, "_chunk").orderBy(*order)
    rows = rows.withColumns({"_prev": F.lag("num_actions").over(inside), "_pos": F.row_number().over(inside)})
    last = rows.groupBy(*KEY, "_chunk").agg(F.max_by("num_actions", F.struct(*order)).alias("_last"))
    carry = last.select(*KEY, "_chunk", F.lag("_last").over(Window.partitionBy(*KEY).orderBy("_chunk")).alias("_carry"))
    rows = rows.join(carry, [*KEY, "_chunk"], "left")
    previous = F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    return (
        rows.withColumn("previous", previous)
        .where(F.col("num_actions") < F.col("previous"))
        .select(*KEY, "query_id", "batch_id", "emitted", "previous", "num_actions")
    )


def _chunk_of(ts: Column, chunk_ms: int) -> Column:
    if chunk_ms <= 0:
        raise ValueError("chunk length must be positive")
    ms = F.unix_millis(ts)
    return ms - F.pmod(ms, F.lit(chunk_ms))


def stats_by_namespace(stats: DataFrame) -> DataFrame:
    """Per (project, namespace, kind): entities, summed totals, null totals, last write."""
    return stats.groupBy(*PREFIX).agg(
        F.count(F.lit(1)).alias("entities"),
        F.coalesce(F.sum("num_actions"), F.lit(0)).cast("bigint").alias("total_actions"),
        F.count_if(F.col("num_actions").isNull()).cast("bigint").alias("null_totals"),
        F.max("updated").alias("last_updated"),
    )


def compare_before_after(before: DataFrame, after: DataFrame, touched: DataFrame, target: StatsTarget) -> DataFrame:
    """Per user of ``target``: total before and after a run, and whether the run wrote it.

    ``touched`` holds the ``user_id`` values the run changed.
    """
    b = before.where(in_target(target)).select("user_id", F.col("num_actions").alias("before"))
    a = after.where(in_target(target)).select("user_id", F.col("num_actions").alias("after"))
    t = touched.select("user_id").distinct().withColumn("touched", F.lit(True))
    rows = b.join(a, "user_id", "full").join(t, "user_id", "left")
    return rows.select("user_id", "before", "after", F.coalesce("touched", F.lit(False)).alias("touched"))
