"""Near copies of texts, found by Order MinHash and verified by banded alignment.

A text's five-word runs are labelled with their occurrence. Each of several hash functions
picks the two runs with the smallest values and keeps them in the order of the text, so texts
agree in such a pair only if they share the runs and their order: a sign of a small edit
distance. Texts that agree are aligned word by word within a band as wide as the edits that
are allowed, and groups are the connected components of the verified links.

Equal texts are one node throughout. In a bucket every text is compared with two centres only,
which links a large group by work in proportion to its size. Where a long passage is shared by
unrelated texts, they meet in one bucket but match neither centre. What such a text does not
share with its centre is then sketched anew, which splits the bucket, and each part gets new
centres. This goes on until no part holds texts that have not met.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.corpus import read_corpus, stored
from tallystream.llm.wordbatch import hashed, slices, split_words

RUN = 5  # words
SKETCHES = 64  # finds nine in ten pairs whose edit similarity is just 0.8, and more of closer ones
FURTHER = 16  # sketches of what a text does not share with a centre
SHARED = 0.15  # of a text's runs; below it, the first sketches hold enough runs of its own
SIMILARITY = 0.8
_CHUNK = 8192
_SEEDS = np.random.default_rng(7).integers(1, 2**63, SKETCHES, dtype=np.uint64)[:, None]
_FACTORS = (_SEEDS >> np.uint64(20)).astype(np.uint32) | np.uint32(1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number for each word, without regard to case, and where each text begins and ends."""
    words = split_words(texts)
    return hashed(pc.utf8_lower(words.distinct))[words.codes].view(np.uint64), words.edges


def labelled_runs(words: np.ndarray, size: int = RUN) -> np.ndarray:
    """A number for each run of ``size`` words, distinct for repeated ones; a shorter text is one run."""
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for i in range(size):
        runs = runs * _ODD + words[i : len(words) - size + 1 + i]
    runs = _mix(runs)
    order = np.argsort(runs, kind="stable")
    same = np.flatnonzero(runs[order][1:] == runs[order][:-1]) + 1
    if len(same):
        first = np.arange(len(runs))
        first[same] = 0
        occurrence = np.arange(len(runs)) - np.maximum.accumulate(first)
        again = order[same]
        runs[again] = _mix(runs[again] + occurrence[same].astype(np.uint64) * _ODD)
    return runs


def _scattered(runs: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """32 bits for each run under each function; half-width numbers make this several times faster."""
    value = (runs >> np.uint64(32)).astype(np.uint32)[None, :] * factors
    value ^= value >> np.uint32(15)
    value *= np.uint32(0x2C1B3C6D)
    return value


def sketch(words: np.ndarray) -> np.ndarray:
    """One key for each hash function; none for a text without words."""
    runs = labelled_runs(words)
    if not len(runs):
        return np.zeros(0, np.int64)
    values, places, row = [], [], np.arange(SKETCHES)
    for at in range(0, len(runs), _CHUNK):
        value = _scattered(runs[at : at + _CHUNK], _FACTORS)
        for _ in range(2):
            least = value.argmin(axis=1)
            values.append(value[row, least])
            places.append(least + at)
            value[row, least] = np.uint32(2**32 - 1)
    best = np.argsort(np.array(values), axis=0, kind="stable")[:2]
    first, last = np.sort(np.array(places)[best, row], axis=0)
    return _mix(_mix(runs[first] ^ _SEEDS[:, 0]) * _ODD + runs[last]).view(np.int64)


def sketch_rest(runs: np.ndarray, centre: np.ndarray, name: bytes) -> np.ndarray:
    """Keys from the least of the ``runs`` that ``centre`` lacks, valid only beside the centre of that ``name``.

    There are none if the centre has less than ``SHARED`` of the runs.
    """
    seeds = _mix(np.frombuffer(name[:8], np.uint64) + _SEEDS[:FURTHER, 0])
    rest = runs[~np.isin(runs, centre)]
    if len(rest) > (1 - SHARED) * len(runs):
        return seeds[:0].view(np.int64)
    if not len(rest):
        return seeds[:1].view(np.int64)
    value = _scattered(rest, (seeds >> np.uint64(20)).astype(np.uint32)[:, None] | np.uint32(1))
    return _mix(rest[value.argmin(axis=1)] ^ seeds).view(np.int64)


def edit_distance_within(a: list, b: list, most: int) -> bool:
    """Whether no more than ``most`` insertions, deletions and changes turn ``a`` into ``b``.

    Only cells up to ``most`` off the diagonal are computed, one column at a time, as the bits
    of whole numbers that hold the differences between neighbouring cells.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return False
    start = 0
    while start < len(b) and a[start] == b[start]:
        start += 1
    end = 0
    while end < len(b) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if len(a) <= most:
        return True
    where: dict = defaultdict(int)
    for i, word in enumerate(a):
        where[word] |= 1 << i
    width = 2 * most + 2
    full = (1 << width) - 1
    up, down = full ^ ((1 << (width - most - 1)) - 1), 0
    distance, offset, top, side = most, most + 1 - width, 1 << (width - 1), 1 << (width - 2)
    for i, word in enumerate(b):
        match = where.get(word, 0)
        match = (match >> offset if offset >= 0 else match << -offset) & full
        diagonal = ((((match & up) + up) ^ up) | match | down) & full
        right_up = (down | ~(diagonal | up)) & full
        right_down = diagonal & up
        if i < len(a) - most:
            distance += not diagonal & top
        else:
            distance += bool(right_up & side) - bool(right_down & side)
            side >>= 1
        shifted = diagonal >> 1
        up, down = (right_down | ~(shifted | right_up)) & full, shifted & right_up
        offset += 1
    return distance <= most


def similar(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether the edit distance in words is at most ``1 - similarity`` of the longer text."""
    longer = max(len(a), len(b))
    most = int((1 - similarity) * longer + 1e-9)
    if longer - min(len(a), len(b)) > most:
        return False
    distinct, counts = np.unique(a, return_counts=True)
    others, more = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(distinct, others, assume_unique=True, return_indices=True)
    if longer - np.minimum(counts[i], more[j]).sum() > most:  # too few words in common
        return False
    return edit_distance_within(a.tolist(), b.tolist(), most)


def components(links: DataFrame) -> DataFrame:
    """(node, root) for all nodes of ``links`` (a, b); the root is the smallest node connected.

    Every round hangs the larger neighbours of each node on the smallest one, then the smaller
    ones, until nothing changes. Results of a round are written, not kept in memory.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")), "least-neighbours").withColumn("m", F.least("a", "m"))
        hung = both.join(least, "a")
        if larger:
            new = hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            new = hung.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        return stored(new.where("a > b").distinct(), "component-links")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "component-links")
    before, now = None, state(edges)
    while now != before:
        edges = star(star(edges, larger=True), larger=False)
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _sketches(docs: DataFrame) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, edges = word_numbers(batch.column("text"))
            keys = [sketch(words[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            offsets = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
            column = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("node"), column], ["id", "node", "keys"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(compute, f"id {kind}, node binary, keys array<long>")


def _numbered_words(nodes: DataFrame, docs: DataFrame, holders: DataFrame) -> DataFrame:
    """(node, words) of the ``nodes``; ``words`` has a number for each word in 4 bytes."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, edges = word_numbers(batch.column("text"))
            words = (_mix(words) >> np.uint64(32)).astype(np.uint32)
            column = pa.array([words[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("node"), column], ["id", "node", "words"])

    # One row of each text that takes part; the id is null where all rows of a text lack one.
    wanted = holders.join(nodes, "node", "left_semi").select(F.col("id").alias("_id"), F.col("node").alias("_node"))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("node") == F.col("_node"))
    numbered = docs.mapInArrow(number, f"id {docs.schema['id'].dataType.simpleString()}, node binary, words binary")
    texts = numbered.join(wanted.hint("merge"), same, "left_semi").select("node", "words")
    return stored(texts.dropDuplicates(["node"]), "candidate-words")


def _compared(pairs: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b, crowded) of nodes with ``close``: whether their texts are similar enough.

    Where they are not and the pair is ``crowded``, ``rest`` has further keys for ``a`` beside ``b``.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            close, rests = [], []
            for wa, wb, centre, crowded in zip(*(batch.column(c).to_pylist() for c in ("wa", "wb", "b", "crowded")), strict=True):
                one, two = np.frombuffer(wa, np.uint32), np.frombuffer(wb, np.uint32)
                close.append(similar(one, two, similarity))
                further = crowded and not close[-1]
                rests.append(sketch_rest(*(labelled_runs(t.astype(np.uint64)) for t in (one, two)), centre) if further else None)
            columns = [batch.column("a"), batch.column("b"), pa.array(close, pa.bool_()), pa.array(rests, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "close", "rest"])

    first = pairs.join(words.select(F.col("node").alias("b"), F.col("words").alias("wb")), "b")
    both = first.join(words.select(F.col("node").alias("a"), F.col("words").alias("wa")), "a")
    schema = "a binary, b binary, close boolean, rest array<long>"
    return stored(both.select("a", "b", "wa", "wb", "crowded").mapInArrow(align, schema), "compared-texts")


def _meetings(keys: DataFrame) -> DataFrame:
    """Pairs (a, b) of each node in a bucket of ``keys`` (node, key) with the bucket's two centres.

    ``crowded`` tells that ``b`` is the first centre of a bucket that also holds pairs without a centre.
    """
    buckets = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n"))
    centres = stored(buckets.where("low < high"), "bucket-centres")
    many = (F.col("n") > 3) & (F.col("centre") == F.col("low"))
    met = keys.join(centres, "key").withColumn("centre", F.explode(F.array("low", "high"))).withColumn("crowded", many)
    pairs = met.where("node != centre").groupBy(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b"))
    return pairs.agg(F.max("crowded").alias("crowded"))


def _links(keys: DataFrame, docs: DataFrame, holders: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of nodes with similar texts, among those that share one of ``keys`` (node, key)."""
    def nodes(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()

    pairs = stored(_meetings(keys), "candidates")
    words = _numbered_words(nodes(pairs), docs, holders)
    new = known = _compared(pairs, words, similarity)
    while True:
        # Copies have mostly the same first centre, so one of a text's centres is enough.
        rests = new.where("rest is not null").groupBy(F.col("a").alias("node")).agg(F.min_by("rest", "b").alias("rest"))
        keys = rests.select("node", F.explode("rest").alias("key"))
        pairs = stored(_meetings(keys).join(known.select("a", "b"), ["a", "b"], "left_anti"), "candidates")
        if pairs.isEmpty():
            return known.where("close").select("a", "b")
        words = stored(words.join(nodes(pairs), "node", "left_semi"), "candidate-words")  # later texts are among these
        new = _compared(pairs, words, similarity)
        known = known.unionByName(new)


def group_near_copies(docs: DataFrame, text: str = "text", id: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """(``id``, ``node``, ``group_id``, ``group_size``, ``kept``) for every row of ``docs``.

    ``node`` is the MD5 of the text. Rows are in a group if their texts are equal or linked,
    directly or over others, by an edit distance of at most ``1 - similarity`` of the longer
    text's words. ``group_id`` is the smallest id of the group and the row with the largest id
    is ``kept``. Null counts as the empty text; texts without words are grouped only if equal.
    Rows that repeat an id and text share one fate. A null id is smaller than all others, and
    the group's only id where all are null. Other columns are not used.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id).alias("id"), F.unhex(F.md5(body)).alias("node"), body.alias("text"))
    sketches = stored(_sketches(rows), "text-sketches")
    holders = stored(sketches.groupBy("node").agg(F.max("id").alias("id"), F.first("keys").alias("keys")), "distinct-texts")
    keys = holders.select("node", F.explode("keys").alias("key"))
    roots = components(_links(keys, rows, holders.select("id", "node"), similarity))
    grouped = stored(
        sketches.select("id", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "grouped-texts"
    )
    groups = stored(
        grouped.groupBy("root").agg(F.min("id").alias("group_id"), F.max("id").alias("last"), F.count("*").alias("group_size")),
        "near-groups",
    )
    return grouped.join(groups, "root").select(
        F.col("id").alias(id), "node", "group_id", "group_size", F.col("id").eqNullSafe(F.col("last")).alias("kept")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its group of near copies, the group's size and whether it stays."""
    return group_near_copies(read_corpus(spark, folder, "documents")).drop("node")
