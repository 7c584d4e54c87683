"""Removal of lines that repeat across documents, such as menus, licences and signatures.

Lines are exploded, normalised and hashed. Distinct documents are counted per hash, and the
positions of lines over the threshold are gathered per document, where the rest is put back
together in order. Only hashes and positions are shuffled per line; each text moves once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.corpus import ascii_lower, read_corpus, stored

BLANKS = " \t\n\x0b\x0c\r"
MIN_CHARS = 20
MIN_DOCUMENTS = 3


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def drop_repeated_lines(
    docs: DataFrame,
    text: str = "text",
    id: str = "doc_id",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """``docs`` with ``text`` rid of repeated lines, plus ``n_lines`` (before) and ``n_dropped``.

    A line whose key has ``min_chars`` code points or more and occurs in ``min_documents``
    documents or more stays only in the document with the largest id that holds it. Null and
    empty texts are one empty line. Rows that repeat an id count as one document; a null id
    is a document of its own, smaller than all others. Columns of ``docs`` named like an
    added one are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped").withColumn(text, F.coalesce(F.col(text), F.lit("")))
    names = docs.columns
    this = {"__id": F.col(id), "__text": F.xxhash64(text)}  # a row, also where an id repeats
    lines = (
        docs.select(*(c.alias(n) for n, c in this.items()), F.posexplode(F.split(text, "\n", -1)).alias("__pos", "__line"))
        .select("__id", "__text", "__pos", line_key(F.col("__line")).alias("__key"))
        .where(F.char_length("__key") >= min_chars)
        # Two independent 64-bit hashes: no collisions to expect among trillions of lines.
        .select("__id", "__text", "__pos", F.xxhash64("__key").alias("__h1"), F.xxhash64(F.lit(1), "__key").alias("__h2"))
    )
    # Written first, so that both sides of the join below are plain reads: only then can Spark
    # split the rows of a very frequent line.
    repeated = stored(
        lines.groupBy("__h1", "__h2", "__id").agg(F.lit(1).alias("__one"))
        .groupBy("__h1", "__h2").agg(F.count("*").alias("__n"), F.max("__id").alias("__last"))
        .where(F.col("__n") >= min_documents).drop("__n"),
        "repeated-lines",
    )
    dropped = (
        lines.join(repeated, ["__h1", "__h2"]).where(~F.col("__id").eqNullSafe(F.col("__last")))
        .groupBy("__id", "__text").agg(F.sort_array(F.collect_set("__pos")).alias("__cuts"))
    )
    rows = docs.withColumns({"__row_id": F.col(id), "__row_text": F.xxhash64(text)}).join(
        dropped, F.col("__row_id").eqNullSafe(F.col("__id")) & (F.col("__row_text") == F.col("__text")), "left"
    )
    # The runs of lines between two cuts are sliced out, so the work is linear in the lines.
    parts = rows.withColumn("__lines", F.split(text, "\n", -1)).withColumn("n_lines", F.size("__lines").cast("long"))
    ends = F.concat(F.array(F.lit(-1)), F.col("__cuts"), F.array(F.col("n_lines").cast("int")))
    parts = parts.withColumn("__ends", ends)
    runs = F.transform(
        F.sequence(F.lit(0), F.size("__cuts")),
        lambda i: F.slice("__lines", F.get("__ends", i) + 2, F.get("__ends", i + 1) - F.get("__ends", i) - 1),
    )
    kept = F.when(F.col("__cuts").isNull(), F.col(text)).otherwise(F.array_join(F.flatten(runs), "\n"))
    return parts.select(
        *(kept.alias(text) if n == text else F.col(n) for n in names),
        "n_lines",
        F.coalesce(F.size("__cuts"), F.lit(0)).cast("long").alias("n_dropped"),
    ).withColumn("n_dropped", F.greatest("n_dropped", F.lit(0).cast("long")))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its lines, how many of them go, and a digest of what stays."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
