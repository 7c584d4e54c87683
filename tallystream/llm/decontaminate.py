"""Search for benchmark passages in a corpus with one Aho-Corasick automaton.

The automaton holds every window of ten consecutive words of the benchmark, each word as a code
of two characters, which takes a fraction of the memory that its letters would. Each text is
normalised and scanned once, and what is found is mapped back to words and characters of the
original text. The corpus is never shuffled.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.corpus import read_corpus, stored

WINDOW = 10
#: Benchmark characters in one automaton, which bounds the broadcast and the memory of each Python
#: worker: about 125 bytes a character, so 250 MB.
BLOCK_CHARS = 2_000_000
SPANS = "array<struct<item_id:{}, first_word:int, last_word:int, start:int, end:int>>"

# Words are runs of 0-9, letters and everything outside ASCII. In UTF-8 all bytes from 0x80 on
# belong to the latter, so bytes can be mapped without decoding them.
_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_UNKNOWN = "\0\0"  # stands for every word that the benchmark lacks
_automata: dict[str, tuple] = {}


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, A-Z in lower case."""
    return text.translate(_TO_WORDS).split()


def _code(number: int) -> str:
    """Two characters for a word. The first is never one that a second can be, so only whole words match."""
    return chr(1 + number % 256) + chr(257 + number // 256)


def windows(text: str, codes: dict[bytes, str], size: int = WINDOW) -> set[str]:
    """All runs of ``size`` words; a shorter text with any word is one run. New words get their ``codes``."""
    found = [codes.setdefault(w, _code(len(codes))) for w in words(text.encode())]
    return {"".join(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def _automaton(patterns) -> tuple:
    """The automaton of a broadcast, built once for each Python worker."""
    if patterns.id not in _automata:
        _automata.clear()
        codes, found = patterns.value
        built = ahocorasick.Automaton()
        for i, (window, _) in enumerate(found):
            built.add_word(window, i)
        if len(built):
            built.make_automaton()
        _automata[patterns.id] = built, codes, [items for _, items in found], [len(w) // 2 for w, _ in found]
    return _automata[patterns.id]


class _Shared:
    """A broadcast value with an id that holds in every process."""

    def __init__(self, spark: SparkSession, value: tuple):
        self.sent = spark.sparkContext.broadcast(value)
        self.id = uuid.uuid4().hex

    @property
    def value(self) -> tuple:
        return self.sent.value


def _spans(text: str, raw: bytes, patterns) -> tuple[int, list[dict]]:
    automaton, codes, items, lengths = _automaton(patterns)
    found = words(raw)
    if not found or not len(automaton):
        return len(found), []
    hits = list(automaton.iter("".join(map(codes.get, found, repeat(_UNKNOWN)))))
    if not hits:
        return len(found), []
    runs: dict = defaultdict(list)  # by item, windows that overlap or touch become one span
    for last, pattern in hits:
        end = last // 2
        begin = end - lengths[pattern] + 1
        for item in items[pattern]:
            if runs[item] and begin <= runs[item][-1][1] + 1:
                runs[item][-1][0] = min(begin, runs[item][-1][0])
                runs[item][-1][1] = end
            else:
                runs[item].append([begin, end])
    at = [m.span() for m in _WORD.finditer(text)]
    return len(found), [
        {"item_id": item, "first_word": a, "last_word": b, "start": at[a][0], "end": at[b][1]}
        for item, spans in runs.items()
        for a, b in spans
    ]


def find_benchmark_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text", size: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words`` and ``spans``: where benchmark items occur in each text.

    A span names the item, its first and last word in the text (from 0) and the characters
    they cover (end exclusive). An item of fewer than ``size`` words must occur whole. Null
    and empty texts and items have no words. Repeated items count once per ``item_id``.
    A benchmark beyond ``BLOCK_CHARS`` is searched in blocks, one pass each.
    Columns of ``docs`` named like an added one are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "spans")
    kind = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    result = docs.withColumns({"n_words": F.lit(0).cast("long"), "spans": F.array().cast(SPANS.format(kind))})
    schema = result.schema
    for block in range(blocks):
        codes: dict[bytes, str] = {}
        by_window: dict[str, set] = defaultdict(set)
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        for item in part.toLocalIterator():
            for window in windows(item["text"], codes, size):
                by_window[window].add(item["item_id"])
        patterns = _Shared(spark, (codes, sorted((w, list(i)) for w, i in by_window.items())))
        result = (result if block == 0 else stored(result, "benchmark-spans")).mapInArrow(_scan(text, patterns), schema)
    return result


def _scan(name: str, patterns):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(name).to_pylist()
            found = [_spans(t or "", (t or "").encode(), patterns) for t in texts]
            at = {n: i for i, n in enumerate(batch.schema.names)}
            columns = list(batch.columns)
            kind = batch.schema.field("spans").type
            old = columns[at["spans"]].to_pylist()
            columns[at["n_words"]] = pa.array([n for n, _ in found], pa.int64())
            columns[at["spans"]] = pa.array([a + b for a, (_, b) in zip(old, found, strict=True)], kind)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return scan


def hit_words(spans: Column) -> Column:
    """How many words the spans cover together."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["first_word"].alias("a"), s["last_word"].alias("b"))))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("end"))
    return F.aggregate(
        ordered,
        zero,
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(s["a"] - 1, acc["end"]))).cast("long").alias("n"),
            F.greatest(acc["end"], s["b"]).alias("end"),
        ),
        lambda acc: acc["n"],
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: how much of it comes from which benchmark items."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_spans(docs, read_corpus(spark, folder, "benchmark")).select("doc_id", "n_words", "spans")
    items = F.array_sort(F.array_distinct(F.transform("spans", lambda s: s["item_id"].cast("string"))))
    return found.select(
        "doc_id",
        "n_words",
        hit_words(F.col("spans")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
