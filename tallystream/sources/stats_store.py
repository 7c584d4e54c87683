"""The stats table on plain Parquet: a partitioned base table and a change log.

Parquet has no MERGE, so an upsert is kept as a change log: each micro-batch overwrites
its own folder ``query_id=<run>/batch_id=<n>`` with the totals it changed. A replayed
batch rewrites the same folder, and the cost of a batch follows its changed keys, not the
table size. The current table is the base folded with the log
(:func:`~tallystream.operators.stats.compact_changelog`); writing that out as a new base
is the compaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from tallystream.config import StatsTarget
from tallystream.operators.stats import compact_changelog, latest_per_key
from tallystream.schemas import PREFIX, STATS_COLUMNS, USER_STATS

# Folder names carry the key parts with a one-character prefix: Spark stores an empty
# partition value as null, and the empty namespace must stay a value of its own.
DIR_MARK = "~"
DIR_COLUMNS = {c: f"{c}_dir" for c in PREFIX}

CHANGE_LOG = StructType(
    [
        *[f for f in USER_STATS.fields if f.name in ("project", "namespace", "kind", "user_id", "num_actions", "updated")],
        StructField("emitted", USER_STATS["updated"].dataType),
        StructField("query_id", StringType()),
        StructField("batch_id", LongType()),
    ]
)


def write_stats_partitioned(stats: DataFrame, path: str, *, mode: str = "overwrite") -> None:
    """Write the stats table split into one folder per (project, namespace, kind).

    The key columns stay inside the files too, so every row reads back unchanged. The
    partitioned writer sorts locally by folder; no shuffle, so a prefix holding most users
    is written by all tasks in parallel.
    """
    dirs = [F.concat(F.lit(DIR_MARK), F.col(c)).alias(d) for c, d in DIR_COLUMNS.items()]
    stats.select(*STATS_COLUMNS, *dirs).write.mode(mode).partitionBy(*DIR_COLUMNS.values()).parquet(path)


def read_stats(spark: SparkSession, path: str, target: StatsTarget | None = None) -> DataFrame:
    """Read a partitioned stats folder; with ``target``, only that prefix's folder is listed."""
    schema = StructType([*USER_STATS.fields, *[StructField(d, StringType()) for d in DIR_COLUMNS.values()]])
    df = spark.read.schema(schema).parquet(path)
    if target is not None:
        wanted = {"project": target.project, "namespace": target.namespace, "kind": target.kind}
        for c, d in DIR_COLUMNS.items():
            df = df.where(F.col(d) == F.lit(DIR_MARK + wanted[c]))
    return df.select(*STATS_COLUMNS)


def write_change_batch(changes: DataFrame, log: str, query_id: str, batch_id: int, *, files: int | None = None) -> None:
    """Overwrite the log folder of one micro-batch with its changed totals (idempotent)."""
    cols = [c for c in CHANGE_LOG.fieldNames() if c not in ("query_id", "batch_id")]
    rows = changes.select(*cols)
    (rows.coalesce(files) if files else rows).write.mode("overwrite").parquet(
        f"{log}/query_id={query_id}/batch_id={batch_id}"
    )


def read_change_log(spark: SparkSession, log: str) -> DataFrame:
    """All changes in a log folder, with ``query_id`` and ``batch_id`` from the folder names."""
    try:
        return spark.read.schema(CHANGE_LOG).option("basePath", log).parquet(log)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CHANGE_LOG)


def current_stats(stats: DataFrame, changes: DataFrame) -> DataFrame:
    """The stats table as of the newest change: base folded with the log.

    Within a run the greatest batch number counts, whatever the clock said. Write times order
    only the runs, so a later run wins even when its batch numbers restarted from 0.
    """
    last = latest_per_key(changes, ["batch_id", "emitted"], ["num_actions", "updated", "emitted"], per=("query_id",))
    return compact_changelog(stats, last, order=("emitted", "query_id"), updated="updated")


def compact_store(spark: SparkSession, base: DataFrame, log: str, out: str, folded: dict[str, int] | None = None) -> dict[str, int]:
    """Write the current table (``base`` folded with the change log at ``log``) to ``out``,
    split by key prefix, as the new base. Returns the last batch of each run that is done with.

    Pass that as ``folded`` the next time, with the new base, and only later batches are read.
    A run's newest batch may still be being written, so it is read again then; folding the same
    changes twice gives the same table. Runs must follow each other, not write side by side.

    Nothing is deleted. A log that does not exist is an error, since a mistyped path would
    otherwise write an unchanged table.
    """
    changes = spark.read.schema(CHANGE_LOG).option("basePath", log).parquet(log)
    for query_id, batch_id in (folded or {}).items():
        changes = changes.where((F.col("query_id") != query_id) | (F.col("batch_id") > batch_id))
    write_stats_partitioned(current_stats(base, changes), out)
    newest = changes.groupBy("query_id").agg(F.max("batch_id").alias("batch_id")).collect()  # one row for each run
    return (folded or {}) | {r["query_id"]: r["batch_id"] - 1 for r in newest}
