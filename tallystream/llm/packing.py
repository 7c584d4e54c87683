"""Packing of tokenised texts into training sequences by vector bin packing.

Every sequence has three limits at once: tokens, segments and loss-bearing tokens. The next
piece for a sequence is the one whose demands best match the room that is left, by dot
product. Each task packs its own rows in a pool of bounded size, so nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.corpus import read_corpus
from tallystream.llm.wordbatch import slices

END_TOKEN = 1
POOL = 512  # pieces a task chooses from
CACHED_WORDS = 1_000_000
LEARNT_WORDS = 10_000  # at once, since ids take many times their memory until they are in an array

# A word of Latin letters, then ASCII signs. Both parts are tokenised independently.
_SIMPLE = r"^(?P<word>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<signs>[!-/:-@\[-`{-~]*)$"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokenizer:
    """Token ids of whole texts from a vocabulary whose tokens never cross white space.

    Distinct words are tokenised once and kept in Arrow arrays, at most ``CACHED_WORDS`` of
    them; the ids of a text are then gathered for all its words at once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(path)
        self.letters = str.maketrans({chr(b): c for b, c in _byte_letters().items()})
        self.clear()

    def clear(self) -> None:
        self.words = pa.array([], pa.string())
        self.starts, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def _pieces(self, parts: pa.Array) -> dict[str, list[int]]:
        """Ids of lower-case runs that are one piece each for the vocabulary's merges."""
        model, letters = self.full.model, self.letters
        return {p: [t.id for t in model.tokenize(p.encode().decode("latin-1").translate(letters))] for p in parts.unique().to_pylist()}

    def _tokenized(self, new: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The ``new`` words in another order, how many ids each has, and all ids one after the other."""
        parts = pc.extract_regex(new, _SIMPLE)
        simple = pc.is_valid(parts)
        known = parts.filter(simple)
        word, signs = pc.utf8_lower(known.field("word")), known.field("signs")
        a, b = self._pieces(word), self._pieces(signs)
        b[""] = []
        ids = [a[x] + b[y] for x, y in zip(word.to_pylist(), signs.to_pylist(), strict=True)]
        rest = new.filter(pc.invert(simple))
        ids += [e.ids for e in self.full.encode_batch_fast(rest.to_pylist(), add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int32, len(ids))
        return pa.concat_arrays([new.filter(simple), rest]), counts, np.fromiter((i for x in ids for i in x), np.uint32, counts.sum())

    def _learn(self, new: pa.Array) -> None:
        found = [self._tokenized(new.slice(at, LEARNT_WORDS)) for at in range(0, len(new), LEARNT_WORDS)]
        words, counts, ids = zip(*found, strict=True) if found else ((), (), ())
        self.words = pa.concat_arrays([self.words, *words])
        self.counts = np.concatenate([self.counts, *counts])
        self.ids = np.concatenate([self.ids, *ids])
        self.starts = np.cumsum(self.counts, dtype=np.int64) - self.counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and how many each text has. Null has none."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        at = pc.index_in(words, self.words)
        if at.null_count:
            if len(self.words) + at.null_count > CACHED_WORDS:
                self.clear()
                self._learn(words)
            else:
                self._learn(words.filter(pc.is_null(at)))
            at = pc.index_in(words, self.words)
        word = at.to_numpy(zero_copy_only=False)[coded.indices.to_numpy(zero_copy_only=False)] if len(words) else np.zeros(0, np.int64)
        counts = self.counts[word]
        ends = np.cumsum(counts)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts - self.starts[word], counts)]
        per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        edges = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(per_text)])]
        return ids.astype(np.uint32), np.diff(edges)


@dataclass
class Piece:
    """A run of one row's tokens; those from position ``loss_from`` of the row on bear loss."""

    row: object
    start: int
    ids: np.ndarray
    total: int
    loss_from: int

    def demand(self) -> tuple[int, int]:
        return len(self.ids), max(0, self.start + len(self.ids) - max(self.start, self.loss_from))

    def fitting(self, tokens: int, loss: int) -> int:
        """The longest beginning that needs no more than ``tokens`` and ``loss``."""
        return min(len(self.ids), tokens, max(0, self.loss_from - self.start) + loss)

    def cut(self, n: int) -> tuple[Piece, Piece]:
        first = Piece(self.row, self.start, self.ids[:n], self.total, self.loss_from)
        return first, Piece(self.row, self.start + n, self.ids[n:], self.total, self.loss_from)


class Packer:
    """Fills sequences from a pool of pieces; ``done`` holds (sequence, offset, piece)."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence = limits, first_sequence
        self.pool: list[Piece] = []
        self.done: list[tuple[int, int, Piece]] = []

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.limits.tokens:  # full sequences of their own
            n = piece.fitting(self.limits.tokens, self.limits.loss_tokens)
            if n < self.limits.tokens:
                break
            first, piece = piece.cut(n)
            self._close([first])
        if len(piece.ids):
            self.pool.append(piece)
        if len(self.pool) >= 2 * POOL:
            self.pack(POOL)

    def _close(self, chosen: list[Piece]) -> None:
        offset = 0
        for piece in chosen:
            self.done.append((self.sequence, offset, piece))
            offset += len(piece.ids)
        self.sequence += 1

    def pack(self, leave: int = 0) -> None:
        """Pack until no more than ``leave`` pieces are in the pool."""
        limits = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        pool = self.pool
        demand = np.array([(t, 1, s) for t, s in (p.demand() for p in pool)], float).reshape(-1, 3) / limits
        free = np.ones(len(pool), bool)
        while free.sum() > leave:
            room, chosen, size = np.ones(3), [], 0
            while size < self.limits.tokens and free.any() and room[1] * limits[1] >= 0.5:
                match = np.where(free, demand @ room, -1.0)
                fits = free & (demand <= room + 1e-9).all(axis=1)
                i = int(np.argmax(np.where(fits, match, -1.0) if fits.any() else match))
                piece, whole = pool[i], bool(fits[i])
                if not whole:  # nothing fits whole: the best match is cut to fill the rest
                    n = piece.fitting(self.limits.tokens - size, round(room[2] * limits[2]))
                    if not n:
                        break
                    piece, pool[i] = piece.cut(n)
                    demand[i] = np.array([pool[i].demand()[0], 1, pool[i].demand()[1]]) / limits
                free[i] = not whole
                chosen.append(piece)
                size += len(piece.ids)
                tokens, loss = piece.demand()
                room = room - np.array([tokens, 1, loss]) / limits
            # A sequence that cannot be filled is closed at powers of two, which need no padding.
            while chosen and size < self.limits.tokens:
                target, part, held = 1 << (size.bit_length() - 1), [], 0
                while held < target:
                    piece = chosen.pop(0)
                    if held + len(piece.ids) > target:
                        piece, rest = piece.cut(target - held)
                        chosen.insert(0, rest)
                    part.append(piece)
                    held += len(piece.ids)
                self._close(part)
                size -= target
            if chosen:
                self._close(chosen)
        self.pool = [p for p, f in zip(pool, free, strict=True) if f]


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    text: str = "text",
    id: str = "doc_id",
    loss_from: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """One row for each piece of a text placed in a sequence.

    Columns: ``id``, ``start`` (tokens of its text before it), ``length``, ``ids`` (binary,
    little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in it.
    Each text ends with token 1, so a null or empty text is that token alone; an empty table
    gives no rows. ``tokenizer`` is a vocabulary file that every executor can read.
    ``loss_from`` names a column with the first token that bears loss (null: 0), such as the
    length of a prompt. Rows may repeat; each is packed. Other columns are not used.
    Texts longer than a sequence are cut, and another text only to fill a sequence's rest.
    """
    lead = F.coalesce(F.col(loss_from), F.lit(0)) if loss_from else F.lit(0)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), lead.cast("long").alias("lead"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"`{id}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        key_type = None
        for batch in slices(batches):
            key_type = batch.schema.field("id").type
            ids, counts = _tokenizer(tokenizer).encode(batch.column("text"))
            ends = np.cumsum(counts)
            keys, leads = batch.column("id").to_pylist(), batch.column("lead").to_pylist()
            for key, lead, end, n in zip(keys, leads, ends.tolist(), counts.tolist(), strict=True):
                packer.add(Piece(key, 0, np.append(ids[end - n : end], np.uint32(END_TOKEN)), n + 1, lead))
            yield table(packer, key_type)
        packer.pack()
        if packer.done:
            yield table(packer, key_type)

    def table(packer: Packer, key_type: pa.DataType) -> pa.RecordBatch:
        done, packer.done = packer.done, []
        longs = zip(*((p.start, len(p.ids), p.total, s, o) for s, o, p in done), strict=True) if done else [[]] * 5
        start, length, total, sequence, offset = (pa.array(x, pa.int64()) for x in longs)
        ids = pa.array([p.ids.astype("<u4").tobytes() for _, _, p in done], pa.binary())
        keys = pa.array([p.row for _, _, p in done], key_type)
        return pa.RecordBatch.from_arrays(
            [keys, start, length, ids, total, sequence, offset],
            [id, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )

    return rows.mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence and a checksum of its ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_sequences(read_corpus(spark, folder, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
