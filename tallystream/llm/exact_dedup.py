"""Exact de-duplication by distributed radix partitioning, most significant bytes first.

Rows start in one group per (byte length, leading bytes). Every round splits the groups that
still hold several rows by their next bytes, and each round reads a longer run of bytes than
the last. A group is done when it holds one row or its texts have ended; what is then still
together is equal byte for byte, so no digest decides equality.

Groups are only ever counted (summed per task before the shuffle) and joined back to their
rows, which lets Spark split a group that holds a large part of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.corpus import read_corpus, stored, text_or_empty

FIRST_BYTES = 64
GROWTH = 32


def _split(rows: DataFrame, keys: list[str]) -> DataFrame:
    """A new label for every group of ``keys`` with more than one row."""
    groups = rows.groupBy(*keys).agg(F.count("*").alias("__n")).where("__n > 1").drop("__n")
    return stored(groups.withColumn("__next", F.monotonically_increasing_id()), "radix-groups")


def group_equal_texts(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when their UTF-8 bytes are; null counts as the empty text. The row with
    the largest id of a group stays (null ids are smaller than all others). Of repeated rows
    with the same id and text exactly one stays. An empty table gives an empty result.
    Columns of ``docs`` named like an added one are replaced.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    keyed = docs.withColumns({"__bytes": F.length(body), "__slice": F.substring(body, 1, FIRST_BYTES)})
    keys = ["__bytes", "__slice"]
    # The only pass that moves whole rows, as a merge join at every size: Spark can split a hot
    # group's rows there. Row numbers hold from here on, as they are written.
    table = stored(
        keyed.join(_split(keyed, keys).hint("merge"), keys, "left").drop("__slice").withColumn("__row", F.monotonically_increasing_id()),
        "radix-rows",
    )
    shared = table.where(F.col("__next").isNotNull())
    open_rows = shared.select("__row", F.col("__next").alias("__group"), "__bytes")
    longest = shared.agg(F.max("__bytes")).first()[0] or 0
    ended, offset, width = [], FIRST_BYTES, FIRST_BYTES * GROWTH
    while offset < longest:
        ended.append(open_rows.where(F.col("__bytes") <= offset).select("__row", "__group"))
        slices = shared.where(F.col("__bytes") > offset).select("__row", F.substring(body, offset + 1, width).alias("__slice"))
        rows = open_rows.where(F.col("__bytes") > offset).join(slices, "__row")
        keys = ["__group", "__slice"]
        open_rows = stored(
            rows.join(_split(rows, keys), keys).select("__row", F.col("__next").alias("__group"), "__bytes"), "radix-open"
        )
        offset, width = offset + width, width * GROWTH
    ended.append(open_rows.select("__row", "__group"))

    # Labels are unique within a round only, so the round is part of the final one.
    members = None
    for i, part in enumerate(ended):
        part = part.withColumn("__round", F.lit(i))
        members = part if members is None else members.unionByName(part)
    members = stored(members.join(shared.select("__row", F.col(id).alias("__id")), "__row"), "radix-members")
    best = members.groupBy("__round", "__group").agg(
        F.max(F.struct("__id", "__row")).alias("__best"), F.count("*").alias("__size")
    )
    copies = members.join(best, ["__round", "__group"]).select("__row", "__best", "__size").where("__size > 1")
    single = table.where(F.col("__next").isNull()).select(
        *docs.columns,
        F.col(id).alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
    )
    alone = F.col("__size").isNull()  # split off in a later round
    return single.unionByName(
        table.where(F.col("__next").isNotNull()).join(copies, "__row", "left").select(
            *docs.columns,
            F.when(alone, F.col(id)).otherwise(F.col("__best.__id")).alias("keep_id"),
            F.coalesce("__size", F.lit(1)).cast("long").alias("group_size"),
            (alone | (F.col("__best.__row") == F.col("__row"))).alias("kept"),
        )
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: which copy of its text stays, and how many there are."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", text_or_empty().alias("text"))
    grouped = group_equal_texts(docs.withColumn("text_sha256", F.sha2("text", 256)))
    return grouped.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
