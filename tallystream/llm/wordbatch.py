"""Words of a batch of texts as Arrow and numpy arrays, for the classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20


@dataclass
class Words:
    """``codes`` index ``distinct``; those of text i lie between ``edges[i]`` and ``edges[i + 1]``."""

    distinct: pa.Array
    codes: np.ndarray
    edges: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))


def release_memory() -> None:
    """Hand freed memory back to the system: a Python worker lives on and would keep it through later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slices(batches: Iterator[pa.RecordBatch], rows: int = 2000, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds the memory that their words take.

    A batch has at most ``rows`` rows and ``most`` bytes of text, or one row with more.
    """
    for batch in batches:
        sizes = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
                sizes += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = min(at + rows, max(at + 1, int(np.searchsorted(ends, before + most, side="right"))))
            yield batch.slice(at, end - at)
            at = end
        release_memory()


def split_words(texts: pa.Array) -> Words:
    """White-space separated words; null and empty texts have none."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = split.flatten().dictionary_encode()
    lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths)]))


def hashed(words: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit key for each word, the same in every process."""
    if not len(words):
        return np.zeros(0, np.int64)
    keys = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
    return (keys * np.uint64(2 * seed + 1) ^ np.uint64(seed << 56)).view(np.int64)


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label) of at most about ``most`` labelled documents, chosen by a hash of the id.

    The bound keeps the chosen labels small enough to send to every executor, so that the
    texts need not be shuffled. Labels that are null are left out; ids must be unique.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label")).where("label is not null")
    total = known.count()
    if total > most:
        known = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(1_000_000 * most / total))
    return docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("_id")).select("text", "label")


def best_cut(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score that parts the labels with fewest errors, halfway between two texts."""
    order = np.argsort(scores)
    scores, labels = scores[order], labels[order]
    if not labels.any() or labels.all():
        return 0.5
    errors = np.cumsum(labels) + (1 - labels).sum() - np.cumsum(1 - labels)
    errors = np.where(np.append(np.diff(scores) > 0, False), errors, len(labels) + 1)
    i = int(np.argmin(errors))
    return float(scores[i] + scores[i + 1]) / 2 if errors[i] <= len(labels) else 0.5


def moved(score: str, cut: float, to: float) -> Column:
    """A score from 0 to 1, stretched on both sides so that ``cut`` becomes ``to``."""
    value = F.col(score)
    return F.when(value < cut, value / cut * to).otherwise(to + (value - cut) / (1 - cut) * (1 - to))
