"""Text quality by a factorisation machine.

The features of a text are its hashed distinct words, statistics of its structure and its
size. Besides a weight each, features have a short vector, and the product of two vectors is
the weight of the pair. The sum over all pairs equals half of the squared sum minus the sum of
squares, so a score takes time linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.corpus import read_corpus
from tallystream.llm.wordbatch import best_cut, hashed, labelled_rows, moved, split_words

LABELLED_ROWS = 12_000
WORD_BUCKETS = 1 << 15
BINS = 16
FACTORS = 8
SLICE = 1000  # texts turned into features at a time

# Kinds of bytes: lower, upper, digit, blank, line end, common signs, other signs, not ASCII.
_KIND = np.full(256, 6, np.uint8)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 0, 1, 2, 7
_KIND[[32, 9]], _KIND[[10, 13]] = 3, 4
_KIND[[*b".,;:'\"!?-()"]] = 5
_STATISTICS = 8 + 6
SIZE = WORD_BUCKETS + _STATISTICS * BINS


@dataclass
class Features:
    """Feature numbers and values of all texts, one after the other; each text has some."""

    index: np.ndarray
    value: np.ndarray
    starts: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts)), np.diff(np.append(self.starts, len(self.index))))

    def take(self, chosen: np.ndarray) -> Features:
        lengths = np.diff(np.append(self.starts, len(self.index)))[chosen]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) - np.repeat(ends - lengths - self.starts[chosen], lengths)
        return Features(self.index[at], self.value[at], ends - lengths)


def features(texts: pa.Array) -> Features:
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    kinds = _KIND[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]]
    filled, size = np.flatnonzero(np.diff(edges)), np.diff(edges)
    counts = np.zeros((8, n))
    if len(filled):
        for kind in range(8):
            counts[kind, filled] = np.add.reduceat(kinds == kind, edges[filled] - edges[0], dtype=np.int64)
    words = split_words(texts)
    text, per_text = words.text_of, np.diff(words.edges)
    held = np.unique(text * WORD_BUCKETS + (hashed(pc.utf8_lower(words.distinct)) % WORD_BUCKETS)[words.codes])
    row, distinct = held // WORD_BUCKETS, np.bincount(held // WORD_BUCKETS, minlength=n)
    some = np.maximum(per_text, 1)
    statistics = [
        *np.sqrt(counts / np.maximum(size, 1)) * BINS,
        np.log2(size + 1),
        np.log2(per_text + 1),
        (size - counts[3] - counts[4]) / some,  # length of a word
        distinct / some * (BINS - 1),
        np.log2(per_text / (counts[4] + 1) + 1) * 2,  # words in a line
        counts[1] / some * 8,
    ]
    bins = np.clip(np.array(statistics), 0, BINS - 1).astype(np.int64)
    fixed = (WORD_BUCKETS + np.arange(_STATISTICS)[:, None] * BINS + bins).T
    index = np.concatenate([held % WORD_BUCKETS, fixed.ravel()])
    value = np.concatenate([1 / np.sqrt(distinct[row]), np.full(fixed.size, _STATISTICS**-0.5)])
    order = np.argsort(np.concatenate([row, np.repeat(np.arange(n), _STATISTICS)]), kind="stable")
    lengths = distinct + _STATISTICS
    return Features(index[order], value[order].astype(np.float32), np.cumsum(lengths) - lengths)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of each text, with the sums and products that the gradient needs."""
        products = self.factors[x.index] * x.value[:, None]
        sums = np.add.reduceat(products, x.starts, axis=0)
        squares = np.add.reduceat(products**2, x.starts, axis=0)
        linear = np.add.reduceat(self.weights[x.index] * x.value, x.starts)
        return self.bias + linear + (sums**2 - squares).sum(axis=1) / 2, sums, products

    def scores(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x)[0], -30, 30)))

    @classmethod
    def fit(cls, x: Features, labels: np.ndarray, rounds: int = 12, batch: int = 256, step: float = 0.1) -> FactorisationMachine:
        """Log-loss with both labels of equal weight, by adaptive gradient steps."""
        random = np.random.default_rng(0)
        model = cls(0.0, np.zeros(SIZE), random.normal(0, 0.05, (SIZE, FACTORS)))
        seen = np.full((SIZE, FACTORS + 1), 1e-3)
        share = labels.mean()
        if not 0 < share < 1:
            model.bias, model.factors = (4.0 if share == 1 else -4.0), np.zeros((SIZE, FACTORS))
            return model
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        for _ in range(rounds):
            order = random.permutation(len(labels))
            for chosen in np.split(order, range(batch, len(order), batch)):
                part = x.take(chosen)
                margin, sums, products = model.margins(part)
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) * weight[chosen]
                row = part.rows()
                pull = (error[row] * part.value)[:, None]
                each = np.concatenate([pull, pull * (sums[row] - products)], axis=1)
                used, local = np.unique(part.index, return_inverse=True)
                slope = np.stack([np.bincount(local, c, len(used)) for c in each.T], axis=1) / len(chosen)
                slope[:, 0] += 1e-5 * model.weights[used]
                slope[:, 1:] += 1e-5 * model.factors[used]
                seen[used] += slope**2
                change = step * slope / np.sqrt(seen[used])
                model.weights[used] -= change[:, 0]
                model.factors[used] -= change[:, 1:]
                model.bias -= step * error.mean()
        return model


def train(labelled: DataFrame) -> tuple[FactorisationMachine, float]:
    """A model and the score that parts the labels best, from a bounded number of texts.

    The cut is found on every fifth text, which the model has not seen.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                x = features(part.column("text"))
                offsets = pa.array(np.append(x.starts, len(x.index)), pa.int32())
                columns = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (x.index.astype(np.int32), x.value)]
                yield pa.RecordBatch.from_arrays([*columns, part.column("label")], ["index", "value", "label"])

    rows = labelled.mapInArrow(extract, "index array<int>, value array<float>, label int").toArrow().combine_chunks()
    labels = rows["label"].to_numpy()
    if not len(labels):
        return FactorisationMachine(0.0, np.zeros(SIZE), np.zeros((SIZE, FACTORS))), 0.5
    index, value = (rows[c].combine_chunks() for c in ("index", "value"))
    lengths = pc.list_value_length(index).to_numpy()
    x = Features(index.flatten().to_numpy(), value.flatten().to_numpy(), np.cumsum(lengths) - lengths)
    held = np.arange(len(labels)) % 5 == 4
    fitted = np.flatnonzero(~held)
    model = FactorisationMachine.fit(x.take(fitted), labels[fitted])
    return model, best_cut(model.scores(x.take(np.flatnonzero(held))), labels[held]) if held.any() else 0.5


def score_quality(docs: DataFrame, labelled: DataFrame, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely the text is of good quality.

    ``labelled`` has ``text`` and ``label`` (1: good) of a bounded number of texts. The score
    that parts the labels best becomes ``threshold``. Null counts as the empty text, which is
    scored by its statistics. Without labels all scores are equal. Repeated rows get equal
    scores. A column named like the added one is replaced.
    """
    docs = docs.drop("score")
    model, cut = train(labelled)
    model = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                scores = pa.array(model.value.scores(features(part.column(text))), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, "score"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(score, f"{kinds}, score double").withColumn("score", moved("score", cut, threshold))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality; ids whose CRC-32, as text, leaves 2 by 4 are never learned from."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    labels = read_corpus(spark, folder, "labels").where(fold != 2)
    scored = score_quality(docs, labelled_rows(docs, labels, "quality", LABELLED_ROWS)).drop("text")
    return scored.select("doc_id", (fold == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
