"""Tables stored as ``<folder>/<name>.parquet`` with fixed schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystream import schemas

SCHEMAS: dict[str, StructType] = {
    "messages": schemas.MESSAGES,
    "outgoing_actions": schemas.OUTGOING_ACTIONS,
    "user_stats": schemas.USER_STATS,
    "stat_changes": schemas.STAT_CHANGES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table with its fixed schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A Parquet folder a job wrote, or an empty table when no batch wrote to it yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Round-robin a batch input that scans as fewer partitions than the cluster has cores.

    A Parquet file is split by row groups, so a small table stored as one row group is read
    by one task; the per-row decoding that follows would then use one core. Inputs of many
    files already scan as many partitions and are returned unchanged, without a shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def narrow_source(spark: SparkSession, folder: str, name: str) -> int | None:
    """For a stream over ``folder``: the partition count to spread its batches to, or None
    when a scan of the table already yields enough partitions (a planning step, no job)."""
    target = spark.sparkContext.defaultParallelism
    return target if read_table(spark, folder, name).rdd.getNumPartitions() < target else None


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    *,
    max_files_per_trigger: int | None = 1000,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a table's files in ``folder``, in bounded portions per trigger.

    The path is a glob that only the table matches, because a file source accepts a single
    file only that way; a table that is a folder of files is read alike. New files are picked
    up as they land. Offsets are kept in the checkpoint. A limit in bytes replaces the one in
    files, since Spark takes only one.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    elif max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
