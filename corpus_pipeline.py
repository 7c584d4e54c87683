"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns what the next one works on. All but the
last keep the columns of ``documents``. Stages are joined by tables in the cluster's shared
folder, so a lost executor costs no more than the stage at hand.

Null and empty texts count as clean documents; of several such rows one is left, as of other
equal texts. Further columns pass through unchanged, whatever their names. Without documents
there are no sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.corpus import read_corpus, stored
from tallystream.llm.decontaminate import find_benchmark_spans
from tallystream.llm.exact_dedup import group_equal_texts
from tallystream.llm.near_dedup import group_near_copies
from tallystream.llm.packing import pack_sequences
from tallystream.llm.toxicity import labelled_for_toxicity, score_toxicity


def _chosen(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column | str) -> DataFrame:
    """The rows of ``docs`` that meet a condition on what ``operator`` adds to them, with no column changed.

    Columns that the operators do not read are set aside under other names, since one may be
    named like a column that is added.
    """
    aside = {c: f"_own_{c}" for c in docs.columns if c not in ("doc_id", "text")}
    rows = operator(docs.withColumnsRenamed(aside)).where(condition)
    return rows.select(*(F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic. The folder's labels teach the scores."""
    labelled = labelled_for_toxicity(spark, folder, docs)
    return _chosen(docs, lambda d: score_toxicity(d, labelled), "score < 0.5")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return _chosen(docs, group_equal_texts, "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies. Rows that repeat an id and text share its fate."""
    lost = group_near_copies(docs).where(~F.col("kept")).select(F.col("doc_id").alias("__id"), F.col("node").alias("__node"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.unhex(F.md5(F.coalesce("text", F.lit("")))) == F.col("__node"))
    return docs.join(lost, same, "left_anti")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    benchmark = read_corpus(spark, folder, "benchmark")
    return _chosen(docs, lambda d: find_benchmark_spans(d, benchmark), F.size("spans") == 0)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of what is left, in sequences of at most 2048."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_copies),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; what each returns is written and read again."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
